"""Queries for pooled click-through rates (CTR): lookup tables, features and pair diagnostics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.clock import SECONDS_PER_DAY, floor_to_period
from clickloom.jobs.incremental import PairRateStore
from clickloom.operators import rate_diagnostics, rates
from clickloom.operators.folds import assign_folds
from clickloom.operators.prepare import split_labelled
from clickloom.operators.rate_history import (
    compute_out_of_fold_rates,
    compute_prior_day_rates,
)
from clickloom.plans.scratch import new_scratch_path
from clickloom.queries.inputs import (
    load_combined_logs,
    bucketed,
    load_holdout_split,
    labelled_rows,
    load_training_log,
)
from clickloom.schema import ROW_KEY
from clickloom.settings import RATE_PAIRS, RatePair
from clickloom.sources.tables import write_table

ADVERTISER_SLOT = RatePair("advert_id", "inner_slot_id")


def pooled_pair_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute CTR tables for all rate pairs, pooling each pair with its source key's totals."""
    rates_df = rates.pooled_ctr(
        bucketed(load_training_log(spark, sf_dir)), RATE_PAIRS
    ).frame
    count_cols = ("pair_rows", "pair_clicks", "src_rows", "src_clicks")
    return rates_df.select(
        *rates.pair_name_columns(RATE_PAIRS),
        "src_value",
        "dest_value",
        *count_cols,
        "rate",
    )


def holdout_rate_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the pooled advertiser-slot CTR for each impression on the holdout day."""
    train_df, holdout_df = split_labelled(load_holdout_split(spark, sf_dir).rows)
    melted_df = rates.melt_pairs(
        holdout_df, [ADVERTISER_SLOT], keep=["row_no", "instance_id"]
    )
    rates_df = rates.lookup_rate(
        melted_df, rates.pooled_ctr(train_df, [ADVERTISER_SLOT])
    )
    return rates_df.select("row_no", "instance_id", "seen", "rate")


def ctr_feature_bank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each impression as one-hot features weighted by pooled CTR."""
    return rates.ctr_weighted_one_hot(
        bucketed(load_combined_logs(spark, sf_dir)), RATE_PAIRS
    )


def ctr_context_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average the CTR feature block over the impressions of each OS version and device model."""
    logs_df = load_holdout_split(spark, sf_dir).rows
    pairs = [RatePair("creative_width", "app_id", contexts=("osv", "model"))]
    means_df = rates.compute_context_means(
        logs_df, pairs, rates.pooled_ctr(logs_df, pairs)
    ).frame
    width_col = F.col("src_value").cast("int").alias("creative_width")
    return means_df.select(
        "context_column", "context_value", width_col, "group_rows", "mean_rate"
    )


def out_of_fold_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the out-of-fold advertiser-slot CTR for each labelled row."""
    input_cols = (*ROW_KEY, "label", ADVERTISER_SLOT.src, ADVERTISER_SLOT.dest)
    folds_df = assign_folds(labelled_rows(spark, sf_dir).select(*input_cols))
    rates_df = compute_out_of_fold_rates(folds_df, [ADVERTISER_SLOT])
    return rates_df.select("row_no", F.col("label").alias("click"), "fold", "rate")


def past_days_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each impression's campaign-slot CTR from prior dates, simulating a daily refresh."""
    pairs = [RatePair("campaign_id", "inner_slot_id")]
    rates_df = compute_prior_day_rates(load_combined_logs(spark, sf_dir), pairs)
    return rates_df.select(*ROW_KEY, "src_rows", "pair_rows", "rate")


def merge_daily_pair_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a campaign-app CTR table by date, retry the last date, and return the table."""
    pair = RatePair("campaign_id", "app_id")
    output_dir = new_scratch_path(spark, "daily-rates")
    labelled_df = labelled_rows(spark, sf_dir)
    # Partition by day so that partition pruning limits each merge to a single day's data.
    projected_df = labelled_df.select(
        pair.src, pair.dest, "label", floor_to_period(SECONDS_PER_DAY).alias("midnight")
    )
    partitioned_df = write_table(
        projected_df, f"{output_dir}/days", partition_by="midnight"
    )
    day_starts = sorted(
        row["midnight"]
        for row in partitioned_df.select("midnight").distinct().collect()
    )

    store = PairRateStore(spark, f"{output_dir}/rates", pair)
    for day_start in [*day_starts, max(day_starts, default=0)]:
        log_date = datetime.fromtimestamp(day_start, timezone.utc).date()
        store.merge(partitioned_df.where(F.col("midnight") == day_start), log_date)
    return store.read()


def unseen_pair_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each rate pair's CTR coverage of the scoring log, with lookup misses by reason."""
    return rate_diagnostics.compute_rate_coverage(
        bucketed(load_combined_logs(spark, sf_dir)), RATE_PAIRS
    )


def pair_screening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank candidate pairs by holdout log loss, using each pair's CTR as the only predictor."""
    candidates = rate_diagnostics.candidate_pairs(RATE_PAIRS)
    return rate_diagnostics.screen_pairs(
        bucketed(load_training_log(spark, sf_dir)), candidates
    )


def leave_one_day_out_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute leave-one-day-out log loss per pair to check sensitivity to the holdout date."""
    return rate_diagnostics.compute_daily_holdout_losses(
        bucketed(load_training_log(spark, sf_dir)), RATE_PAIRS
    )


def rate_leakage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure label leakage per pair: the validation bias when a row's CTR uses its own label."""
    return rate_diagnostics.measure_label_leakage(
        bucketed(load_training_log(spark, sf_dir)), RATE_PAIRS
    )


def greedy_pair_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the rate pairs by greedy forward selection to find a small predictive subset."""
    return rate_diagnostics.order_pairs_greedily(
        bucketed(load_training_log(spark, sf_dir)), RATE_PAIRS
    )
