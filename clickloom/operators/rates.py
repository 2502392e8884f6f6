"""Pooled click rates of key pairs, and the features derived from them.

All pairs share one long-format table keyed by ``PAIR_KEY``, so any number of pairs takes one
aggregation to fit and one join to apply. A training row's rate includes its own label, and this
leakage makes validation losses optimistic; see :mod:`clickloom.operators.rate_history` for
variants that exclude it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.metrics import pooled_rate
from clickloom.functions.values import is_clicked, is_labelled
from clickloom.operators.dictionary import compute_block_offsets, build_dictionary
from clickloom.plans.lookup import SizedTable, attach_group_totals, lookup_join
from clickloom.plans.reshape import VALUE_KEY, literal_array, melt_keys
from clickloom.plans.together import run_concurrently
from clickloom.schema import ROW_KEY
from clickloom.settings import NUMERICS, RatePair

SRC_KEY = ("pair_no", "src_value")
PAIR_KEY = (*SRC_KEY, "dest_value")


def melt_pairs(
    df: DataFrame, pairs: Sequence[RatePair], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per impression and pair, with the pair's two values as strings."""
    return melt_keys(
        df, {i: (p.src, p.dest) for i, p in enumerate(pairs)}, PAIR_KEY, keep
    )


def item_for_pair(items: Iterable[str | int], item_type: str = "string") -> Column:
    """Return the element of ``items`` indexed by each row's ``pair_no``."""
    return literal_array(items, item_type)[F.col("pair_no")]


def pair_name_columns(pairs: Sequence[RatePair]) -> list[Column]:
    """Return expressions that map ``pair_no`` to ``src_column`` and ``dest_column``."""
    return [
        item_for_pair(pair.src for pair in pairs).alias("src_column"),
        item_for_pair(pair.dest for pair in pairs).alias("dest_column"),
    ]


def pair_count_aggs() -> list[Column]:
    """Return aggregate expressions that count a group's labelled rows and clicks."""
    return [
        F.count_if(is_labelled()).alias("pair_rows"),
        F.count_if(is_clicked()).alias("pair_clicks"),
    ]


def pair_click_stats(
    df: DataFrame, pairs: Sequence[RatePair], **conditions: Column
) -> DataFrame:
    """Count labelled rows, clicks and rows matching each named condition, per value pair."""
    melted = melt_pairs(df.withColumns(conditions), pairs, keep=["label", *conditions])
    condition_counts = (F.count_if(name).alias(name) for name in conditions)
    return melted.groupBy(*PAIR_KEY).agg(*pair_count_aggs(), *condition_counts)


def attach_parent_stats(
    stats: DataFrame, src_key: Sequence[str] = SRC_KEY
) -> SizedTable:
    """Add the totals of each pair's source key and the resulting pooled rate."""
    totals = attach_group_totals(
        stats, src_key, src_rows=F.sum("pair_rows"), src_clicks=F.sum("pair_clicks")
    )
    return totals.select("*", pooled_rate().alias("rate"))


def pooled_ctr(df: DataFrame, pairs: Sequence[RatePair]) -> SizedTable:
    """Build the rate table, with one row per value pair that occurs in the labelled rows."""
    return attach_parent_stats(pair_click_stats(df.where(is_labelled()), pairs))


def lookup_rate(keyed_df: DataFrame, rates: SizedTable) -> DataFrame:
    """Left join the rate table on ``PAIR_KEY``, adding ``seen`` and ``rate``.

    An unseen pair has rate 0, even if its source key is known.
    """
    joined = lookup_join(keyed_df, rates.select(*PAIR_KEY, "rate"), PAIR_KEY, "left")
    return joined.withColumn("seen", F.col("rate").isNotNull()).fillna(0.0, ["rate"])


def ctr_weighted_one_hot(df: DataFrame, pairs: Sequence[RatePair]) -> DataFrame:
    """One-hot encode the ``src`` value for each impression and pair, weighted by its click rate.

    Each pair has a block with a slot per ``src`` value; the blocks follow the order of ``pairs``.
    """
    src_cols = [pair.src for pair in pairs]
    slots, rates = run_concurrently(
        df.sparkSession,
        [
            lambda: build_dictionary(
                df, list(dict.fromkeys(src_cols)), ascending=NUMERICS
            ),
            lambda: attach_parent_stats(
                pair_click_stats(df, pairs, n_rows=F.lit(True))
            ),
        ],
    )
    # Join the slots to the rate table first, so the impressions are joined only once.
    slot_key = {
        "column_name": item_for_pair(src_cols),
        "category_value": F.col("src_value"),
    }
    feature_idx = item_for_pair(
        compute_block_offsets(slots, src_cols), "bigint"
    ) + F.col("code")
    encoded_rates = lookup_join(
        rates.frame.withColumns(slot_key), slots.select(*VALUE_KEY, "code"), VALUE_KEY
    )
    entries = encoded_rates.select(*PAIR_KEY, feature_idx.alias("feature_idx"), "rate")
    joined = lookup_join(
        melt_pairs(df, pairs, keep=ROW_KEY), entries, PAIR_KEY, usage=rates.frame
    )
    return joined.select(*ROW_KEY, "pair_no", "feature_idx", "rate")


def compute_context_means(
    df: DataFrame, pairs: Sequence[RatePair], rates: SizedTable
) -> SizedTable:
    """Average each rate block over the impressions that share a context value, in long format.

    An impression has 0 in the slots of other ``src`` values, so each slot's sum is divided by the
    size of the whole context group, including unlabelled rows.
    """
    blocks = [
        (pair_no, pair, context)
        for pair_no, pair in enumerate(pairs)
        for context in pair.contexts
    ]
    keys = {
        i: (pair.src, pair.dest, context) for i, (_, pair, context) in enumerate(blocks)
    }
    melted = melt_keys(df, keys, ("_block", "src_value", "dest_value", "context_value"))
    combinations = melted.groupBy(*melted.columns).count()
    combinations = combinations.withColumns(
        {
            "pair_no": F.lit([pair_no for pair_no, _, _ in blocks])[F.col("_block")],
            "context_column": F.lit([context for _, _, context in blocks])[
                F.col("_block")
            ],
        }
    )
    group_cols = ("pair_no", "context_column", "context_value")
    slot_totals = (
        lookup_rate(combinations, rates)
        .groupBy(*group_cols, "src_value")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.col("count") * F.col("rate")).alias("total"),
        )
    )
    mean_rate = (F.col("total") / F.col("group_rows")).alias("mean_rate")
    with_group_sizes = attach_group_totals(
        slot_totals, group_cols, group_rows=F.sum("n_rows")
    )
    return with_group_sizes.select(*group_cols, "src_value", "group_rows", mean_rate)
