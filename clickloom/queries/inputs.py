"""Loaders for the cleaned query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.dictionary import get_first_seen_makes, with_make_bucket
from clickloom.operators.prepare import (
    Holdout,
    clean_impressions,
    holdout_day,
    with_log_metadata,
    union_logs,
    filter_known_clicks,
)
from clickloom.schema import SCORE_LOG, TRAIN_LOG
from clickloom.settings import HOLDOUT_DAY
from clickloom.sources.tables import read_table


def load_combined_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the full training log with the scoring log appended."""
    train_df, score_df = (
        read_table(spark, sf_dir, name) for name in (TRAIN_LOG, SCORE_LOG)
    )
    return clean_impressions(union_logs(train_df, score_df))


def load_training_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the full training log, including unlabelled rows."""
    return clean_impressions(with_log_metadata(read_table(spark, sf_dir, TRAIN_LOG)))


def labelled_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the training log rows whose click is 0 or 1."""
    labelled_df = filter_known_clicks(read_table(spark, sf_dir, TRAIN_LOG))
    return clean_impressions(with_log_metadata(labelled_df))


def load_holdout_split(spark: SparkSession, sf_dir: str) -> Holdout:
    """Load the labelled rows, with ``HOLDOUT_DAY`` as the holdout set."""
    return holdout_day(read_table(spark, sf_dir, TRAIN_LOG), HOLDOUT_DAY)


def bucketed(df: DataFrame) -> DataFrame:
    """Add the device make bucket, based on the first-seen makes in ``df`` itself."""
    return with_make_bucket(df, get_first_seen_makes(df))
