"""User tag queries: tokenization, vocabularies and multi-hot features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.incremental import TagCountStore, build_vocabulary_mapping
from clickloom.operators import tags
from clickloom.plans.scratch import new_scratch_path
from clickloom.queries.inputs import load_combined_logs
from clickloom.schema import SCORE_LOG, TRAIN_LOG
from clickloom.settings import BACKTEST_FEATURES, SCORING_FEATURES
from clickloom.sources.tables import read_table

SWEPT_THRESHOLDS = (1, 2, 5, 20, 200, 2000)


def tokenize_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each impression's tag text into lowercase tokens with their positions."""
    return tags.explode_tokens(load_combined_logs(spark, sf_dir))


def tag_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the scoring vocabulary: tokens in at least 20 impressions, indexed alphabetically."""
    vocabulary = tags.build_vocabulary(
        load_combined_logs(spark, sf_dir), SCORING_FEATURES.min_tag_rows
    )
    return vocabulary.frame.select("token", "token_idx", "n_rows")


def tag_multi_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multi-hot encode each impression's tags, using tokens found in at least 200 impressions."""
    logs_df = load_combined_logs(spark, sf_dir)
    return tags.multi_hot_encode(
        logs_df, tags.build_vocabulary(logs_df, BACKTEST_FEATURES.min_tag_rows)
    )


def tag_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature count and row coverage at each minimum tag frequency."""
    return tags.sweep_thresholds(load_combined_logs(spark, sf_dir), SWEPT_THRESHOLDS)


def tag_click_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vocabulary tag's click rate and its lift over the overall rate."""
    return tags.token_click_stats(
        load_combined_logs(spark, sf_dir), SCORING_FEATURES.min_tag_rows
    )


def refresh_tag_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the newer log into stored tag counts, and map old vocabulary indexes to new ones."""
    store = TagCountStore(spark, new_scratch_path(spark, "tag-counts"))
    store.merge(read_table(spark, sf_dir, TRAIN_LOG), TRAIN_LOG)
    old_counts = store.read()
    store.merge(read_table(spark, sf_dir, SCORE_LOG), SCORE_LOG)
    return build_vocabulary_mapping(
        old_counts, store.read(), SCORING_FEATURES.min_tag_rows
    )
