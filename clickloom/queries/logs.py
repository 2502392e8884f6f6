"""Queries for ingesting, validating, profiling and splitting the impression logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.jobs.exports import write_by_split, write_holdout
from clickloom.jobs.ingest import LogArchive
from clickloom.operators import stats
from clickloom.operators.folds import assign_folds
from clickloom.operators.validation import find_violations
from clickloom.plans.scratch import new_scratch_path
from clickloom.queries.inputs import (
    load_combined_logs,
    load_holdout_split,
    labelled_rows,
)
from clickloom.schema import ROW_KEY, SCORE_LOG, SCORE_LOG_SCHEMA, TRAIN_LOG
from clickloom.settings import CATEGORIES, NUMERICS
from clickloom.sources.delimited import audit_files
from clickloom.sources.inferred import InferredTables
from clickloom.sources.tables import read_table, write_table

REPORT_ZONES = ("UTC", "Asia/Shanghai", "America/New_York")


def _load_archive(spark: SparkSession, sf_dir: str) -> LogArchive:
    archive = LogArchive(spark, new_scratch_path(spark, "log-archive"))
    archive.load(read_table(spark, sf_dir, "log_lines"))
    return archive


def ingest_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw log files into an archive and return the valid impressions as typed rows."""
    return _load_archive(spark, sf_dir).accepted()


def quarantined_log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quarantined lines with their file, text and rejection reason, for fixing upstream."""
    return _load_archive(spark, sf_dir).quarantined()


def audit_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's missing header columns and invalid lines by reason, before ingestion."""
    return audit_files(read_table(spark, sf_dir, "log_lines"))


def infer_log_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw log files with schema inference and report each file's columns and types."""
    tables = InferredTables(spark, new_scratch_path(spark, "inferred"))
    tables.load(read_table(spark, sf_dir, "log_lines"))
    return tables.report()


def prepare_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both logs to one null-free table, adding label, day, hour and top-level industry."""
    logs_df = load_combined_logs(spark, sf_dir).drop("appended")
    stored_df = write_by_split(logs_df, new_scratch_path(spark, "impressions"))
    derived_cols = ("advert_industry_inner_1", "day", "hour", "label", "split")
    return stored_df.select("log_name", *SCORE_LOG_SCHEMA.names, *derived_cols)


def validate_impression_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return rows with a missing or conflicting label, duplicate ID or null industry."""
    train_df, score_df = (
        read_table(spark, sf_dir, name) for name in (TRAIN_LOG, SCORE_LOG)
    )
    return write_table(
        find_violations(train_df, score_df), new_scratch_path(spark, "findings")
    )


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count nulls per log and column, omitting columns with no nulls."""

    def count_log_nulls(log_name: str) -> DataFrame:
        null_counts_df = stats.count_nulls(read_table(spark, sf_dir, log_name))
        return null_counts_df.select(F.lit(log_name).alias("log_name"), "*")

    return count_log_nulls(TRAIN_LOG).union(count_log_nulls(SCORE_LOG))


def category_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cardinality and mode per categorical column, to size feature blocks and spot skew."""
    return stats.compute_cardinalities(load_combined_logs(spark, sf_dir), CATEGORIES)


def category_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure distribution drift per categorical column between the training and scoring logs."""
    return stats.compute_drift(load_combined_logs(spark, sf_dir), CATEGORIES)


def daily_base_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each date's CTR and the baseline log loss when that date is held out."""
    return stats.daily_rates(labelled_rows(spark, sf_dir))


def local_hour_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count impressions and clicks by local day and hour in each reporting time zone."""
    return stats.hourly_traffic(labelled_rows(spark, sf_dir), REPORT_ZONES)


def key_click_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute impressions, clicks and CTR for each value of each categorical column."""
    return stats.value_click_stats(labelled_rows(spark, sf_dir), CATEGORIES)


def attach_group_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each impression with the mean creative size and hour of its ad slot."""
    logs_df = load_combined_logs(spark, sf_dir)
    group_key = "inner_slot_id"
    means = stats.compute_group_means(logs_df, group_key, NUMERICS)
    return stats.attach_group_profile(
        logs_df.select(*ROW_KEY, group_key), means, group_key
    ).drop(group_key)


def holdout_day_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the holdout split and its ground truth separately, and return them joined.

    Rows from the holdout day have their labels masked and are ordered last.
    """
    masked_df, truth_df = write_holdout(
        load_holdout_split(spark, sf_dir), new_scratch_path(spark, "holdout")
    )
    clicks_df = truth_df.select("row_no", F.col("click").alias("true_click"))
    return masked_df.join(clicks_df, "row_no", "left").select(
        "row_no", "instance_id", "label", "true_click", "new_position"
    )


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign labelled rows to five shuffled, deterministic folds, stratified by label."""
    labelled_df = labelled_rows(spark, sf_dir).select(*ROW_KEY, "instance_id", "label")
    return assign_folds(labelled_df).select(
        "row_no", "instance_id", F.col("label").alias("click"), "fold"
    )
