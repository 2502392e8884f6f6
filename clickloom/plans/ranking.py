"""Row numbers and running totals over groups of any size.

A window function would sort a whole group in one task. Instead, rows are range-partitioned, each
partition is aggregated independently, and only the per-partition summaries are combined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.plans.lookup import SizedTable, lookup_join, payload_bytes
from clickloom.plans.reshape import literal_array, literal_map, create_local_df
from clickloom.plans.scratch import materialize


@dataclass(frozen=True)
class IndexedRows(SizedTable):
    """A table with a row index. ``rows`` is exact, and ``sizes`` holds the row count per group."""

    sizes: Counter


def add_row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    within: str | None = None,
) -> IndexedRows:
    """Add a contiguous zero-based row index ordered by ``order_by``, which must have no ties.

    The index restarts for each value of ``within``. That column must have low cardinality, such
    as a table's column names, but each group may have any number of rows.
    """
    group_cols = [within] if within else []
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned_df.groupBy("_range", *group_cols).agg(
        F.min("_seq").alias("first"),
        F.count("*").alias("rows"),
        payload_bytes(df).alias("payload"),
    )

    partition_offsets = {}
    group_offsets = {}
    sizes = Counter()
    n_bytes = 0
    for stats in sorted(partition_stats.collect(), key=lambda row: row["first"]):
        group = stats[within] if within else None
        partition_offsets.setdefault(stats["_range"], sizes.total() - stats["first"])
        group_offsets.setdefault(group, sizes.total())
        sizes[group] += stats["rows"]
        n_bytes += stats["payload"]

    offsets = (
        partition_offsets.get(i, 0)
        for i in range(max(partition_offsets, default=0) + 1)
    )
    index = F.col("_seq") + literal_array(offsets, "bigint")[F.col("_range")]
    if within and group_offsets:
        index -= literal_map(group_offsets)[F.col(within)]
    return IndexedRows(
        partitioned_df.select(*df.columns, index.alias(output_col)),
        sizes.total(),
        n_bytes,
        sizes,
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    count_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``count_col`` over the group's preceding rows. The order must have no ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = ["_range", *within]

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(count_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(count_col)

    subtotals = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(count_col).alias(count_col)
    )
    if within:
        offsets_df = subtotals.select(
            *partition_keys, sum_preceding(within, ["_range"]).alias("_carried")
        )
    else:
        partition_sums = dict(sorted(subtotals.collect()))
        offsets = zip(partition_sums, accumulate(partition_sums.values(), initial=0))
        offsets_df = create_local_df(
            df.sparkSession, offsets, "_range int, _carried bigint"
        )
    return lookup_join(partitioned_df, offsets_df, partition_keys).select(
        *df.columns,
        (F.col("_carried") + sum_preceding(partition_keys, order_by)).alias(output_col),
    )
