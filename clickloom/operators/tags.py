"""Tokenization, vocabulary building and multi-hot encoding for viewer tags.

The vocabulary is a table in code point order with no size limit. MLlib's CountVectorizer would
order it by frequency and cap it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import (
    explode_distinct_tokens,
    is_clicked,
    is_labelled,
    tokens,
)
from clickloom.operators.stats import base_rate
from clickloom.plans.lookup import lookup_join, materialize_and_measure
from clickloom.plans.ranking import IndexedRows, add_row_index
from clickloom.plans.reshape import fill_missing_groups
from clickloom.schema import ROW_KEY
from clickloom.settings import TAGS


def explode_tokens(df: DataFrame, column: str = TAGS) -> DataFrame:
    """Return one row per token occurrence, with its position within the impression."""
    return df.select(*ROW_KEY, F.posexplode(tokens(column)).alias("token_no", "token"))


def row_tokens(
    df: DataFrame, keep: Sequence[str] = (), column: str = TAGS
) -> DataFrame:
    """Return one row per impression and distinct token."""
    return df.select(*keep, explode_distinct_tokens(column).alias("token"))


def count_rows_per_token(df: DataFrame, column: str = TAGS) -> DataFrame:
    """Count the impressions that contain each token (its document frequency)."""
    return (
        row_tokens(df, column=column).groupBy("token").agg(F.count("*").alias("n_rows"))
    )


def index_tokens(token_counts: DataFrame, min_rows: int) -> IndexedRows:
    """Index the tokens with a count of at least ``min_rows``, in code point order."""
    return add_row_index(
        token_counts.where(F.col("n_rows") >= min_rows), ["token"], "token_idx"
    )


def build_vocabulary(df: DataFrame, min_rows: int, column: str = TAGS) -> IndexedRows:
    """Return ``(token, n_rows, token_idx)`` for the tokens in at least ``min_rows`` impressions."""
    return index_tokens(count_rows_per_token(df, column), min_rows)


def multi_hot_encode(
    df: DataFrame, vocabulary: IndexedRows, column: str = TAGS
) -> DataFrame:
    """Return one row per impression and vocabulary token it contains, ignoring term frequency."""
    token_index = vocabulary.select("token", "token_idx")
    matched_df = lookup_join(row_tokens(df, ROW_KEY, column), token_index, ["token"])
    return matched_df.select(*ROW_KEY, "token_idx", "token")


def sweep_thresholds(df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute the vocabulary size, non-zero count and row coverage at each minimum frequency."""
    token_counts = materialize_and_measure(count_rows_per_token(df))
    # A row is covered if and only if its most frequent token is in the vocabulary.
    max_count_per_row = (
        lookup_join(row_tokens(df, ROW_KEY), token_counts, ["token"])
        .groupBy(*ROW_KEY)
        .agg(F.max("n_rows").alias("n_rows"))
    )
    token_metrics = token_counts.frame.select(
        "n_rows", F.lit(1).alias("n_tokens"), F.col("n_rows").alias("n_ones")
    )
    row_metrics = max_count_per_row.select("n_rows", F.lit(1).alias("covered_rows"))
    metric_columns = ("n_tokens", "n_ones", "covered_rows")
    report = (
        token_metrics.unionByName(row_metrics, allowMissingColumns=True)
        .withColumn("min_rows", F.explode(F.lit(list(thresholds))))
        .where(F.col("n_rows") >= F.col("min_rows"))
        .groupBy("min_rows")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    return fill_missing_groups(report, "min_rows", thresholds, zeros=metric_columns)


def token_click_stats(df: DataFrame, min_rows: int) -> DataFrame:
    """Compute each vocabulary token's click rate and its lift over the base rate."""
    click_rate = F.try_divide("n_clicks", "impressions")
    return (
        row_tokens(df, ["label"])
        .groupBy("token")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_labelled()).alias("impressions"),
            F.count_if(is_clicked()).alias("n_clicks"),
        )
        .where(F.col("n_rows") >= min_rows)
        .select(
            "token",
            "impressions",
            "n_clicks",
            click_rate.alias("click_rate"),
            F.try_divide(click_rate, F.lit(base_rate(df))).alias("lift"),
        )
    )
