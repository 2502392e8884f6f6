"""Apply Python functions to text in size-limited slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.documents import quoted, text_or_empty

# Small enough for the arrays built from one slice to fit in the CPU cache.
_SLICE_BYTES = 128 * 2**10
_ROW_BYTES = 64


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[list[pa.Array], list[str]]]:
    """Yield ``(other columns, texts)`` slices from batches whose last column is UTF-8 bytes.

    A slice holds its first text plus at most ``slice_bytes`` bytes. Invalid bytes become U+FFFD.
    """
    for batch in batches:
        *other_columns, texts = batch.columns
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
        starts = np.flatnonzero(np.diff(sizes.cumsum() // slice_bytes, prepend=-1))
        for start, stop in pairwise([*starts, len(texts)]):
            decoded = [
                raw.decode(errors="replace") for raw in texts[start:stop].to_pylist()
            ]
            yield [column[start:stop] for column in other_columns], decoded


def map_texts(
    docs: DataFrame,
    func: Callable[[list[str]], Sequence],
    result_ddl: str,
    keep_columns: Sequence[str],
    text: Column | None = None,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the texts and return ``keep_columns`` followed by the result columns.

    ``func`` takes the texts of one slice and returns one sequence per column in ``result_ddl``.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    passthrough = [
        quoted(name) for name in keep_columns if name.lower() not in result_schema.names
    ]
    schema = StructType([*docs.select(*passthrough).schema, *result_schema])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for other_columns, texts in iter_text_slices(batches, slice_bytes):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), result_types)
            ]
            yield pa.RecordBatch.from_arrays(other_columns + results, schema.names)
        # Release memory, as this worker may sit idle during stages where the JVM needs it.
        pa.default_memory_pool().release_unused()

    input_df = docs.select(
        *passthrough, (text_or_empty() if text is None else text).cast("binary")
    )
    return input_df.toDF(*map(str, range(len(passthrough) + 1))).mapInArrow(
        map_batches, schema
    )
