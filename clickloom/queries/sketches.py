"""Low-cost, sketch-based estimates of feature cardinalities and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import sketches
from clickloom.plans.scratch import new_scratch_path
from clickloom.queries.inputs import load_combined_logs, bucketed, load_training_log
from clickloom.settings import CATEGORIES, NUMERICS, RATE_PAIRS, BoostingParams
from clickloom.sources.tables import write_table


def approx_feature_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each category dictionary, each rate table and the tag set."""
    return sketches.estimate_sizes(
        bucketed(load_combined_logs(spark, sf_dir)), CATEGORIES, RATE_PAIRS
    )


def approx_category_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each categorical column's daily cardinality growth from persisted sketches."""
    daily_sketches_df = sketches.daily_sketches(
        load_training_log(spark, sf_dir), CATEGORIES
    )
    return sketches.estimate_cardinality_growth(
        write_table(daily_sketches_df, new_scratch_path(spark, "daily-sketches"))
    )


def approx_frequent_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tags present in at least 1% of impressions without counting the long tail."""
    frequent_df = sketches.find_frequent_tokens(
        load_combined_logs(spark, sf_dir), per_mille=10
    )
    return frequent_df.toDF("token", "estimated_rows")


def approx_feature_bin_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the edges of 150 quantile bins for each numeric feature and click rate."""
    train_df = bucketed(load_training_log(spark, sf_dir))
    return sketches.compute_bin_edges(
        train_df, NUMERICS, RATE_PAIRS, BoostingParams().bins
    )
