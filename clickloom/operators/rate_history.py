"""Pooled click rates that exclude a row's own fold or day to prevent label leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import to_utc_date
from clickloom.functions.metrics import pooled_rate
from clickloom.operators.rates import PAIR_KEY, SRC_KEY, melt_pairs, pair_count_aggs
from clickloom.plans.lookup import lookup_join
from clickloom.plans.scratch import materialize
from clickloom.schema import ROW_KEY
from clickloom.settings import RatePair


def out_of_group_stats(
    df: DataFrame, pairs: Sequence[RatePair], group_col: str, earlier_only: bool = False
) -> DataFrame:
    """Compute in-group counts and out-of-group totals for each value pair and group.

    ``group_col`` is a low-cardinality column, such as a fold or a date. The log is aggregated once,
    and the totals are derived by subtraction over windows with one row per group.
    """
    group_counts = materialize(
        melt_pairs(df, pairs, keep=["label", group_col])
        .groupBy(*PAIR_KEY, group_col)
        .agg(*pair_count_aggs())
        .withColumnsRenamed({"pair_rows": "own_rows", "pair_clicks": "own_clicks"})
    )

    def out_of_group_totals(keys: Sequence[str], prefix: str) -> list[Column]:
        window = Window.partitionBy(*keys)
        window = window.orderBy(group_col) if earlier_only else window
        return [
            (F.sum(f"own_{metric}").over(window) - F.col(f"own_{metric}")).alias(
                f"{prefix}_{metric}"
            )
            for metric in ("rows", "clicks")
        ]

    src_totals = (
        group_counts.groupBy(*SRC_KEY, group_col)
        .agg(
            F.sum("own_rows").alias("own_rows"), F.sum("own_clicks").alias("own_clicks")
        )
        .select(*SRC_KEY, group_col, *out_of_group_totals(SRC_KEY, "src"))
    )
    return lookup_join(group_counts, src_totals, [*SRC_KEY, group_col]).select(
        "*", *out_of_group_totals(PAIR_KEY, "pair")
    )


def _out_of_group_rates(
    df: DataFrame, pairs: Sequence[RatePair], group_col: str, earlier_only: bool
) -> DataFrame:
    rates = out_of_group_stats(df, pairs, group_col, earlier_only).select(
        *PAIR_KEY, group_col, "src_rows", "pair_rows", pooled_rate().alias("rate")
    )
    return lookup_join(
        melt_pairs(df, pairs, keep=[*ROW_KEY, "label", group_col]),
        rates,
        [*PAIR_KEY, group_col],
    )


def compute_out_of_fold_rates(df: DataFrame, pairs: Sequence[RatePair]) -> DataFrame:
    """Compute the rate per impression and pair from labelled rows with a different ``fold``."""
    return _out_of_group_rates(df, pairs, "fold", earlier_only=False)


def compute_prior_day_rates(df: DataFrame, pairs: Sequence[RatePair]) -> DataFrame:
    """Compute the rate per impression and pair from labelled rows on earlier UTC dates."""
    dated_df = df.withColumn("log_date", to_utc_date())
    return _out_of_group_rates(dated_df, pairs, "log_date", earlier_only=True)
