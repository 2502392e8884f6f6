"""Corpus column helpers, and the keys that identify texts and rows in narrow tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_KEY_BYTES = 16


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(column: str = "text") -> Column:
    """Return the first 128 bits of the text's SHA-256, enough to make collisions negligible."""
    return F.substring(F.unhex(F.sha2(text_or_empty(column), 256)), 1, _KEY_BYTES)


def row_key(text_hash: Column, *columns: str) -> Column:
    """Build a non-null composite key from the text hash and ``columns``."""
    return F.concat(text_hash, F.to_json(F.struct(*columns)).cast("binary"))


def pack_distinct_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``row_key``, nesting each row in a ``row`` struct to avoid name collisions."""
    key = row_key(text_key(), *columns).alias("row_key")
    return docs.select(key, F.struct("*").alias("row")).dropDuplicates(["row_key"])


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unpack_rows(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending the columns in ``results``."""
    columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *columns, *(value.alias(name) for name, value in results.items())
    )
