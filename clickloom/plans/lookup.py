"""Lookup joins that handle any lookup table size and skewed join keys.

Dictionaries, rate tables and profiles all grow with the log, so each table is measured before it
is broadcast. If it is too large, only the rows for hot keys are broadcast, and the remaining keys
use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from clickloom.plans.scratch import materialize

BROADCAST_SETTING = "spark.clickloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

_FIELD_BYTES = 16
_ROW_BYTES = 32

# Limits on the number of hot keys, tried in order until their lookup rows can be broadcast.
_HOT_KEY_LIMITS = (1_000_000, 100_000, 10_000, 1_000)

# Joins that share a broadcast may together use at most the broadcast limit divided by this value.
_PARTITIONS_PER_BROADCAST = 8


@dataclass(frozen=True)
class SizedTable:
    """A table that is cheap to re-read, with upper bounds on row count and variable-size bytes."""

    frame: DataFrame
    rows: int
    payload_bytes: int

    def derive(self, df: DataFrame) -> SizedTable:
        """Reuse the size bounds for a derived DataFrame that adds no rows or variable-size data."""
        return SizedTable(df, self.rows, self.payload_bytes)

    def select(self, *columns: str | Column) -> SizedTable:
        """Apply a projection, which must not add variable-size data."""
        return self.derive(self.frame.select(*columns))

    def where(self, condition: Column) -> SizedTable:
        """Filter rows, re-measuring the result if the full table is too large to broadcast."""
        filtered_df = self.frame.where(condition)
        return (
            self.derive(filtered_df)
            if self.fits_broadcast()
            else measure_table(filtered_df)
        )

    def fits_broadcast(self, n_copies: int = 1) -> bool:
        """Whether ``times`` hash tables of it stay within ``spark.clickloom.broadcastBytes``."""
        limit = self.frame.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        row_bytes = _ROW_BYTES + _FIELD_BYTES * len(self.frame.columns)
        return n_copies * (self.rows * row_bytes + self.payload_bytes) <= int(limit)


def _estimate_payload_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc
            + _FIELD_BYTES
            + _estimate_payload_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_payload_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        size = key_bytes + _estimate_payload_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StructType):
        size = sum(
            _FIELD_BYTES + _estimate_payload_bytes(value[f.name], f.dataType)
            for f in data_type
        )
    else:
        return F.lit(0)
    return F.coalesce(size, F.lit(0))


def payload_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the bytes ``df`` uses beyond its fixed-size fields."""
    non_numeric = (
        field for field in df.schema if not isinstance(field.dataType, NumericType)
    )
    return F.sum(
        sum(
            (_estimate_payload_bytes(F.col(f.name), f.dataType) for f in non_numeric),
            F.lit(0),
        )
    )


def measure_table(df: DataFrame) -> SizedTable:
    """Measure the row count and payload bytes of an already materialized table."""
    n_rows, n_bytes = df.agg(F.count("*"), payload_bytes(df)).collect()[0]
    return SizedTable(df, n_rows, n_bytes or 0)


def materialize_and_measure(df: DataFrame) -> SizedTable:
    """Materialize ``df`` and measure its size."""
    return measure_table(materialize(df))


def select_broadcastable_partitions(
    table: SizedTable, column: str, partitions: Sequence
) -> list:
    """Return the ``partitions`` (values of ``column``) that fit together in one broadcast."""
    if table.fits_broadcast():
        return list(partitions)
    total = SizedTable(table.frame, 0, 0)
    over_limit = set()
    for partition, n_rows, n_bytes in _get_partition_sizes(table, column, partitions):
        total = SizedTable(
            table.frame, total.rows + n_rows, total.payload_bytes + n_bytes
        )
        if not total.fits_broadcast():
            over_limit.add(partition)
    return [partition for partition in partitions if partition not in over_limit]


def plan_broadcast_groups(
    table: SizedTable, column: str, partitions: Sequence
) -> list[list]:
    """Group ``partitions`` into shared broadcasts, assuming each is joined separately.

    A broadcast's full size counts against task memory once per join that uses it, so only small
    partitions share one.
    """
    if table.fits_broadcast(_PARTITIONS_PER_BROADCAST * len(partitions)):
        return [list(partitions)]
    groups = [[]]
    total = SizedTable(table.frame, 0, 0)
    for partition, n_rows, n_bytes in _get_partition_sizes(table, column, partitions):
        total = SizedTable(
            table.frame, total.rows + n_rows, total.payload_bytes + n_bytes
        )
        if groups[-1] and not total.fits_broadcast(
            _PARTITIONS_PER_BROADCAST * (len(groups[-1]) + 1)
        ):
            groups.append([])
            total = SizedTable(table.frame, n_rows, n_bytes)
        groups[-1].append(partition)
    return groups


def _get_partition_sizes(
    table: SizedTable, column: str, partitions: Sequence
) -> list[tuple]:
    """Return ``(partition, row count, payload bytes)`` tuples, smallest first."""
    filtered_df = table.frame.where(F.col(column).isin(*partitions))
    size_rows = (
        filtered_df.groupBy(column)
        .agg(F.count("*"), payload_bytes(filtered_df))
        .collect()
    )
    sizes = {p: (p, 0, 0) for p in partitions} | {
        row[0]: tuple(row) for row in size_rows
    }
    return sorted(sizes.values(), key=lambda size: (*size[1:], size[0]))


def lookup_join(
    fact_df: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
    usage: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``fact_df.join(table, keys, how)`` for inner, left, semi and anti joins.

    If the per-key ``n_rows`` counts of ``fact_df`` are already available, pass them as ``usage``.
    This avoids recounting when the lookup table is large and does not affect the result.
    """
    if not isinstance(table, SizedTable):
        table = materialize_and_measure(table)
    if table.fits_broadcast():
        return fact_df.join(F.broadcast(table.frame), list(keys), how)
    if usage is None:
        usage = materialize(fact_df.groupBy(*keys).agg(F.count("*").alias("n_rows")))
    return _hot_key_split_join(fact_df, table.frame, usage, list(keys), how)


def join_stats(
    stats_df: DataFrame, table: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Inner join like :func:`lookup_join`, for an aggregate with few rows per key (no skew)."""
    lookup_df = (
        F.broadcast(table.frame)
        if table.fits_broadcast()
        else table.frame.hint("merge")
    )
    return stats_df.join(lookup_df, list(keys))


def attach_group_totals(
    df: DataFrame, keys: Sequence[str], **aggs: Column
) -> SizedTable:
    """Add numeric group aggregates to each row, without shuffling a whole group to one task."""
    table = materialize_and_measure(df)
    totals_df = table.frame.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    if table.fits_broadcast():
        return table.derive(lookup_join(table.frame, table.derive(totals_df), keys))
    return table.derive(materialize(lookup_join(table.frame, totals_df, keys)))


def _hot_key_split_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    usage: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    """Broadcast join the hot keys and sort-merge join the evenly distributed remainder.

    The hot keys fall back to a salted join if their lookup rows are too large to broadcast.
    """
    # Cast first, because equal keys only hash to the same value if their types match.
    key_hash = F.xxhash64(
        *(F.col(key).cast(fact_df.schema[key].dataType) for key in keys)
    )
    total_rows = usage.agg(F.sum("n_rows")).first()[0] or 0
    # Fewer than n keys can each hold more than 1/n of the rows, which bounds these broadcasts.
    hot_key_counts = usage.where(F.col("n_rows") > total_rows / _HOT_KEY_LIMITS[0])
    hot_key_counts = materialize(
        hot_key_counts.select(key_hash.alias("_key_hash"), "n_rows")
    )

    def filter_by_hot_keys(df: DataFrame, key_limit: int, join_type: str) -> DataFrame:
        hot_keys = hot_key_counts.where(
            F.col("n_rows") > total_rows / key_limit
        ).select("_key_hash")
        return df.join(F.broadcast(hot_keys), key_hash == F.col("_key_hash"), join_type)

    for key_limit in _HOT_KEY_LIMITS:
        hot_lookup = measure_table(
            filter_by_hot_keys(lookup_df, key_limit, "left_semi")
        )
        if hot_lookup.fits_broadcast():
            break
    hot_facts = filter_by_hot_keys(fact_df, key_limit, "left_semi")
    if not hot_lookup.fits_broadcast():
        hot_joined = _salted_join(hot_facts, hot_lookup.frame, keys, how)
    elif how in ("inner", "left_semi"):
        hot_joined = fact_df.join(F.broadcast(hot_lookup.frame), keys, how)
    else:
        hot_joined = hot_facts.join(F.broadcast(hot_lookup.frame), keys, how)
    cold_lookup = filter_by_hot_keys(lookup_df, key_limit, "left_anti").hint("merge")
    return hot_joined.unionByName(
        filter_by_hot_keys(fact_df, key_limit, "left_anti").join(cold_lookup, keys, how)
    )


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with one salt value per shuffle partition, replicating the lookup rows for each salt."""
    n_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.hash(*fact_df.columns), F.lit(n_salts))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
