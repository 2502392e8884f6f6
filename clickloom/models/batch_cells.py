"""Vectorized lookup of cells (feature index/value pairs) for Arrow batches in a Spark task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_FIELDS = ("feature_idx", "feature_value")
CELLS_SCHEMA = "feature_idx array<int>, feature_value array<double>"


class BlockTable(NamedTuple):
    """Lookup table for one block, sorted by encoded key. ``columns`` are the input key columns."""

    columns: Sequence[str]
    known: list[pa.Array]
    codes: np.ndarray
    indices: np.ndarray
    weights: np.ndarray


def build_block_table(
    entries: pa.Table, block_no: int, key_cols: Sequence[str]
) -> tuple:
    """Build :class:`BlockTable` fields as a plain tuple, since broadcasts do not ship classes."""
    block_entries = entries.filter(pc.equal(entries["block_no"], block_no))
    keys = [
        block_entries[name].combine_chunks()
        for name in ("key", "sub_key")[: len(key_cols)]
    ]
    vocabularies = [pc.unique(key) for key in keys]
    codes = _encode_keys(keys, vocabularies)
    order = np.argsort(codes)
    cells = (
        block_entries[name].to_numpy()[order] for name in ("feature_idx", "weight")
    )
    return key_cols, vocabularies, codes[order], *cells


def add_cells(
    tables: Broadcast[list[tuple]],
    keep: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``keep`` columns and ``cells``, merged with lookup matches and sorted by index."""
    block_tables = [BlockTable(*fields) for fields in tables.value]
    for batch in batches:
        row_indices, input_cells = _flatten_column(batch["cells"])
        parts = [
            (row_indices, *(input_cells.field(name).to_numpy() for name in CELL_FIELDS))
        ]
        parts += (
            _lookup_cells(batch, table) for table in block_tables if len(table.codes)
        )
        row_indices, feature_indices, values = map(np.concatenate, zip(*parts))
        order = np.argsort((row_indices << 32) + feature_indices, kind="stable")
        offsets = pa.array(
            np.searchsorted(row_indices[order], np.arange(len(batch) + 1)), pa.int32()
        )
        sorted_fields = (feature_indices[order].astype(np.int32), values[order])
        arrays = [pa.ListArray.from_arrays(offsets, items) for items in sorted_fields]
        cells = pa.StructArray.from_arrays(arrays, CELL_FIELDS)
        yield batch.select(keep).append_column("cells", cells)


def _flatten_column(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a scalar or list column into ``(row_indices, values)``."""
    row_indices = np.arange(len(column), dtype=np.int64)
    if not pa.types.is_nested(column.type):
        return row_indices, column
    return (
        np.repeat(row_indices, pc.list_value_length(column).fill_null(0).to_numpy()),
        column.flatten(),
    )


def _encode_keys(
    keys: Sequence[pa.Array], vocabularies: Sequence[pa.Array]
) -> np.ndarray:
    """Encode each key as an integer. Out-of-vocabulary keys get a code that matches no entry."""
    codes = np.zeros(len(keys[0]), np.int64)
    for key, vocabulary in zip(keys, vocabularies):
        positions = pc.index_in(key, vocabulary).fill_null(len(vocabulary))
        codes = codes * (len(vocabulary) + 1) + positions.to_numpy()
    return codes


def _lookup_cells(batch: pa.RecordBatch, table: BlockTable) -> tuple[np.ndarray, ...]:
    """Return the row index, feature index and value of each of a batch's matches in ``table``."""
    (row_indices, *_), keys = zip(
        *(_flatten_column(batch[column]) for column in table.columns)
    )
    codes = _encode_keys(keys, table.known)
    starts, stops = (
        np.searchsorted(table.codes, codes, side) for side in ("left", "right")
    )
    counts = stops - starts
    positions = np.repeat(stops - np.cumsum(counts), counts) + np.arange(counts.sum())
    return (
        np.repeat(row_indices, counts),
        table.indices[positions],
        table.weights[positions],
    )
