"""Dictionary-encode categorical values as dense integers, in order of first appearance.

MLlib's StringIndexer orders by frequency or alphabetically and holds every value in one process.
Here the dictionary is a DataFrame, built for all columns in one pass over the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import category_value, is_clicked, is_labelled
from clickloom.operators.prepare import ROW_ORDER
from clickloom.plans.lookup import lookup_join, select_broadcastable_partitions
from clickloom.plans.ranking import IndexedRows, add_row_index
from clickloom.plans.reshape import VALUE_KEY, literal_array, literal_map, melt_values
from clickloom.schema import ROW_KEY
from clickloom.settings import MAKE_BUCKET, MAKE_CAP

FIRST_SEEN_COLUMNS = ("first_appended", "first_row_no")


def first_seen_aggregates() -> list[Column]:
    """Return aggregate expressions that locate a group's first row.

    Taking the minimum of a struct is equivalent, but would force a sort-based aggregation.
    """
    min_non_appended_row_no = F.min(F.when(~F.col("appended"), F.col("row_no")))
    return [
        F.min("appended").alias("first_appended"),
        F.coalesce(min_non_appended_row_no, F.min("row_no")).alias("first_row_no"),
    ]


def count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and first occurrence of each distinct value in each column."""
    melted_df = melt_values(df, columns, keep=ROW_ORDER)
    return melted_df.groupBy(*VALUE_KEY).agg(
        F.count("*").alias("n_rows"), *first_seen_aggregates()
    )


def build_dictionary(
    df: DataFrame, columns: Sequence[str], ascending: Sequence[str] = ()
) -> IndexedRows:
    """Assign zero-based codes per column in first-seen order, or numerically for ``ascending``."""
    sort_key = F.when(
        F.col("column_name").isin(*ascending),
        F.col("category_value").try_cast("double"),
    )
    counts_df = count_column_values(df, columns)
    return add_row_index(
        counts_df, [sort_key, *FIRST_SEEN_COLUMNS], "code", within="column_name"
    )


def encode_first_seen(
    df: DataFrame,
    dictionary: IndexedRows,
    columns: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Replace ``columns`` with their codes. ``keep_cols`` pass through and must be a unique key.

    Rows are shuffled at most once, and only if a column has too many values to broadcast.
    """
    broadcast_cols = select_broadcastable_partitions(dictionary, "column_name", columns)
    joined_df = df.select(
        *keep_cols, *(category_value(df, name).alias(name) for name in columns)
    )
    if shuffle_cols := [name for name in columns if name not in broadcast_cols]:
        codes_df = dictionary.select(*VALUE_KEY, "code").where(
            F.col("column_name").isin(shuffle_cols)
        )
        encoded_df = lookup_join(
            melt_values(df, shuffle_cols, keep_cols), codes_df, VALUE_KEY, "left"
        )
        code = F.col("code").cast("int")
        pivot_aggs = [
            F.max(F.when(F.col("column_name") == name, code)).alias(name)
            for name in shuffle_cols
        ]
        joined_df = (
            encoded_df.drop("category_value")
            .unionByName(joined_df.drop(*shuffle_cols), allowMissingColumns=True)
            .groupBy(*keep_cols)
            .agg(*pivot_aggs, *(F.max(name).alias(name) for name in broadcast_cols))
        )

    # Use the same join key format for all columns so the joins reuse a single broadcast.
    codes_df = dictionary.frame.where(F.col("column_name").isin(broadcast_cols)).select(
        F.concat_ws("=", *VALUE_KEY), F.col("code").cast("int")
    )
    join_keys = {
        f"{name}_entry": F.concat(F.lit(f"{name}="), name) for name in broadcast_cols
    }
    joined_df = joined_df.withColumns(join_keys).drop(*broadcast_cols)
    for join_key, name in zip(join_keys, broadcast_cols):
        joined_df = joined_df.join(
            F.broadcast(codes_df.toDF(join_key, name)), join_key, "left"
        )
    return joined_df.select(*keep_cols, *columns)


def cap_codes(
    df: DataFrame, input_col: str, output_col: str, cap: int = MAKE_CAP
) -> DataFrame:
    """Add a copy of a code column in which all codes at or above ``cap`` share one bucket."""
    return df.withColumn(output_col, F.least(F.col(input_col), F.lit(cap)).cast("int"))


def compute_block_offsets(dictionary: IndexedRows, columns: Sequence[str]) -> list[int]:
    """Return the start offset of each column's block in the concatenated feature vector."""
    return [0, *accumulate(dictionary.sizes[column] for column in columns)][:-1]


def one_hot_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the one-hot feature index for each row and column, in a shared index space."""
    dictionary = build_dictionary(df, columns)
    offsets = literal_map(
        dict(zip(columns, compute_block_offsets(dictionary, columns)))
    )
    feature_idx = (offsets[F.col("column_name")] + F.col("code")).alias("feature_idx")
    melted_df = melt_values(df, columns, keep=ROW_KEY)
    lookup_df = dictionary.select(*VALUE_KEY, feature_idx)
    indexed_df = lookup_join(melted_df, lookup_df, VALUE_KEY, usage=dictionary.frame)
    return indexed_df.select(*ROW_KEY, "column_name", "feature_idx")


def get_first_seen_makes(df: DataFrame) -> list[str]:
    """Return the first ``MAKE_CAP`` device makes to appear, each of which gets its own bucket."""
    makes_df = (
        df.groupBy("make")
        .agg(*first_seen_aggregates())
        .orderBy(*FIRST_SEEN_COLUMNS)
        .limit(MAKE_CAP)
    )
    return [row["make"] for row in makes_df.collect()]


def with_make_bucket(df: DataFrame, first_seen_makes: Sequence[str]) -> DataFrame:
    """Add the make's index in ``first_seen_makes``, or ``MAKE_CAP`` for any other make."""
    # array_position returns 0 if the make is not found, which pmod maps to the last bucket.
    position = F.array_position(
        literal_array(first_seen_makes, "string"), F.col("make")
    )
    return df.withColumn(
        MAKE_BUCKET, F.pmod(position - 1, F.lit(MAKE_CAP + 1)).cast("int")
    )


def describe_make_buckets(df: DataFrame) -> DataFrame:
    """Summarise each make bucket with its first make and its make, row and click counts."""
    makes_df = df.groupBy("make").agg(
        *first_seen_aggregates(),
        F.count("*").alias("n_rows"),
        F.count_if(is_labelled()).alias("labelled_rows"),
        F.count_if(is_clicked()).alias("n_clicks"),
    )
    encoded_df = add_row_index(makes_df, FIRST_SEEN_COLUMNS, "code").frame
    return (
        cap_codes(encoded_df, "code", MAKE_BUCKET)
        .groupBy(MAKE_BUCKET)
        .agg(
            F.min_by("make", "code").alias("first_make"),
            F.count("*").alias("n_makes"),
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "labelled_rows", "n_clicks")
            ),
        )
    )
