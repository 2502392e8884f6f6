"""Evaluate rate pairs without fitting a model.

All rows with the same value pair get the same estimate, so losses are computed from aggregated
pair counts. Only greedy selection, which combines pairs, rescans the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import to_utc_date
from clickloom.functions.metrics import TIE_DECIMALS, pooled_rate, total_log_loss
from clickloom.functions.values import is_labelled
from clickloom.operators.rate_history import out_of_group_stats
from clickloom.operators.rates import (
    attach_parent_stats,
    lookup_rate,
    melt_pairs,
    pair_click_stats,
    pair_name_columns,
    pooled_ctr,
)
from clickloom.operators.stats import base_rate, daily_rates
from clickloom.plans.lookup import lookup_join
from clickloom.plans.reshape import fill_missing_groups, create_local_df
from clickloom.plans.scratch import materialize
from clickloom.schema import MISSING, SORT_KEY
from clickloom.settings import HOLDOUT_DAY, RatePair


def _mask_day_labels(df: DataFrame, day: int) -> DataFrame:
    """Return the labelled rows with one day's labels moved to ``hidden_click``."""
    is_holdout = F.col("day") == day
    return df.where(is_labelled()).withColumns(
        {
            "hidden_click": F.when(is_holdout, F.col("label")),
            "label": F.when(is_holdout, MISSING).otherwise(F.col("label")),
        }
    )


def candidate_pairs(pairs: Sequence[RatePair]) -> list[RatePair]:
    """Return the Cartesian product of the ``src`` and ``dest`` columns, excluding self-pairs."""
    sources = sorted({p.src for p in pairs})
    destinations = sorted({p.dest for p in pairs})
    return [
        RatePair(src, dest) for src in sources for dest in destinations if src != dest
    ]


def compute_rate_coverage(df: DataFrame, pairs: Sequence[RatePair]) -> DataFrame:
    """Count appended rows per pair that have a usable rate, and those that do not, by cause."""
    stats = attach_parent_stats(
        pair_click_stats(df, pairs, to_score=F.col("appended"))
    ).frame
    is_seen = F.col("pair_rows") > 0
    outcomes = {
        "unknown_src": F.col("src_rows") == 0,
        "unknown_pair": (F.col("src_rows") > 0) & ~is_seen,
        "zero_rate": is_seen & (F.col("src_clicks") == 0),
        "positive_rate": is_seen & (F.col("src_clicks") > 0),
    }
    report = stats.groupBy("pair_no").agg(
        *(
            F.sum(F.when(condition, F.col("to_score"))).alias(name)
            for name, condition in outcomes.items()
        )
    )
    report = fill_missing_groups(
        report, "pair_no", range(len(pairs)), zeros=list(outcomes)
    )
    return report.select(*pair_name_columns(pairs), *outcomes)


def measure_label_leakage(df: DataFrame, pairs: Sequence[RatePair]) -> DataFrame:
    """Compare the in-sample and leave-one-out log loss of each pair's rate.

    Rows whose value pair occurs only once have no leave-one-out rate and are only counted.
    """
    n_rows = F.col("pair_rows")
    clicks = F.col("pair_clicks")
    pooled_clicks = F.col("src_clicks") + clicks
    other_rows = F.col("src_rows") + n_rows - 2
    in_sample_loss = total_log_loss(n_rows, clicks, F.col("rate"))
    leave_one_out_loss = total_log_loss(
        clicks, clicks, F.try_divide(pooled_clicks - 2, other_rows)
    )
    leave_one_out_loss += total_log_loss(
        n_rows - clicks, F.lit(0), F.try_divide(pooled_clicks, other_rows)
    )

    is_repeated = n_rows > 1
    repeated_rows = F.sum(F.when(is_repeated, n_rows))
    report = (
        pooled_ctr(df, pairs)
        .frame.groupBy("pair_no")
        .agg(
            F.count_if(~is_repeated).alias("lone_rows"),
            repeated_rows.alias("shared_rows"),
            (F.sum(F.when(is_repeated, in_sample_loss)) / repeated_rows).alias(
                "own_loss"
            ),
            (F.sum(F.when(is_repeated, leave_one_out_loss)) / repeated_rows).alias(
                "left_out_loss"
            ),
        )
    )
    report = fill_missing_groups(
        report, "pair_no", range(len(pairs)), zeros=["lone_rows", "shared_rows"]
    )
    return report.select(*pair_name_columns(pairs), *report.columns[1:])


def compute_daily_holdout_losses(df: DataFrame, pairs: Sequence[RatePair]) -> DataFrame:
    """Compute the log loss per date and pair, using rates fitted on all other dates."""
    dated_df = df.where(is_labelled()).withColumn("log_date", to_utc_date())
    fallback = daily_rates(df).where(F.col("other_rate").isNotNull())
    stats = out_of_group_stats(dated_df, pairs, "log_date")
    estimate = pooled_rate(unseen=F.col("other_rate"))
    loss = total_log_loss(F.col("own_rows"), F.col("own_clicks"), estimate)
    report = (
        lookup_join(stats, fallback.select("log_date", "other_rate"), ["log_date"])
        .groupBy("log_date", "pair_no")
        .agg(
            F.sum("own_rows").alias("impressions"),
            F.sum(
                F.when(F.col("pair_rows") == 0, F.col("own_rows")).otherwise(0)
            ).alias("unseen_rows"),
            (F.sum(loss) / F.sum("own_rows")).alias("log_loss"),
        )
    )
    return report.select(
        "log_date", *pair_name_columns(pairs), "impressions", "unseen_rows", "log_loss"
    )


def screen_pairs(
    df: DataFrame, pairs: Sequence[RatePair], day: int = HOLDOUT_DAY
) -> DataFrame:
    """Rank pairs by the log loss of their individual rates on a held-out day of the month.

    Value pairs unseen in training fall back to the overall training click rate.
    """
    masked_df = _mask_day_labels(df, day)
    holdout_click = F.col("hidden_click")
    stats = pair_click_stats(
        masked_df,
        pairs,
        held_rows=holdout_click.isNotNull(),
        held_clicks=holdout_click == 1,
    )
    estimate = pooled_rate(unseen=F.lit(base_rate(masked_df)))
    loss = F.sum(total_log_loss(F.col("held_rows"), F.col("held_clicks"), estimate))
    unseen_rows = F.when(F.col("pair_rows") == 0, F.col("held_rows")).otherwise(0)
    report = (
        attach_parent_stats(stats)
        .frame.where((F.col("held_rows") > 0) & estimate.isNotNull())
        .groupBy("pair_no")
        .agg(
            F.sum(unseen_rows).alias("unseen_rows"),
            (loss / F.sum("held_rows")).alias("log_loss"),
        )
        .select(*pair_name_columns(pairs), "unseen_rows", "log_loss")
    )
    # One entry per candidate pair, so the whole ranking fits in one array.
    entry = F.struct(F.round("log_loss", TIE_DECIMALS), *report.columns)
    return (
        report.agg(F.sort_array(F.collect_list(entry)).alias("ranking"))
        .select(F.posexplode("ranking").alias("ahead", "entry"))
        .select(
            *(f"entry.{name}" for name in report.columns),
            (F.col("ahead") + 1).alias("place"),
        )
    )


def _estimate_holdout_rates(
    masked_df: DataFrame, pairs: Sequence[RatePair], fallback_rate: float
) -> DataFrame:
    """Group holdout rows by all pair columns, returning counts and each pair's rate estimate."""
    columns = list(
        dict.fromkeys(column for pair in pairs for column in (pair.src, pair.dest))
    )
    combinations = (
        masked_df.where(F.col("hidden_click").isNotNull())
        .groupBy("log_name", *columns)
        .agg(
            F.min("row_no").alias("row_no"),
            F.count("*").alias("n_rows"),
            F.sum("hidden_click").alias("n_clicks"),
        )
    )
    id_cols = (*SORT_KEY, "n_rows", "n_clicks")
    melted = melt_pairs(combinations, pairs, keep=id_cols)
    estimate = F.when(F.col("seen"), F.col("rate")).otherwise(fallback_rate)
    pair_estimates = (
        F.expr(f"max(estimate) FILTER (WHERE pair_no = {i})") for i in range(len(pairs))
    )
    return (
        lookup_rate(melted, pooled_ctr(masked_df, pairs))
        .withColumn("estimate", estimate)
        .groupBy(*id_cols)
        .agg(F.array(*pair_estimates).alias("estimates"))
        .drop(*SORT_KEY)
    )


def order_pairs_greedily(
    df: DataFrame, pairs: Sequence[RatePair], day: int = HOLDOUT_DAY
) -> DataFrame:
    """Order pairs by greedy forward selection on the holdout log loss of their mean rate."""
    masked_df = _mask_day_labels(df, day)
    training_rate = base_rate(masked_df)
    steps, selected = [], []
    if training_rate is not None:
        holdout_df = materialize(
            _estimate_holdout_rates(masked_df, pairs, training_rate)
        )
        while len(selected) < len(pairs) and (
            best := _find_best_next_pair(holdout_df, selected)
        ):
            pair_no, loss = best
            selected.append(pair_no)
            steps.append((len(selected), pairs[pair_no].src, pairs[pair_no].dest, loss))
    schema = "step_no int, src_column string, dest_column string, log_loss double"
    return create_local_df(df.sparkSession, steps, schema)


def _find_best_next_pair(
    holdout_df: DataFrame, selected: Sequence[int]
) -> tuple[int, float] | None:
    """Evaluate all remaining pairs in one pass and return the best one's index and loss."""
    selected_sum = F.expr(" + ".join(["0D", *(f"estimates[{i}]" for i in selected)]))
    mean_rate = (F.col("chosen_sum") + F.col("estimate")) / (len(selected) + 1)
    loss = F.sum(total_log_loss(F.col("n_rows"), F.col("n_clicks"), mean_rate)) / F.sum(
        "n_rows"
    )
    return (
        holdout_df.select(
            "n_rows",
            "n_clicks",
            selected_sum.alias("chosen_sum"),
            F.posexplode("estimates").alias("pair_no", "estimate"),
        )
        .where(~F.col("pair_no").isin(*selected))
        .groupBy("pair_no")
        .agg(loss.alias("log_loss"))
        .orderBy(F.round("log_loss", TIE_DECIMALS), "pair_no")
        .first()
    )
