"""Queries for preference profiles and their multi-hop propagation across grouping keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.preferences import (
    build_chain_profiles,
    build_preference_features,
    compute_value_shares,
)
from clickloom.queries.inputs import load_combined_logs
from clickloom.settings import PREFERENCE_CHAINS, PreferenceChain

APP_CATEGORY = "app_cate_id"


def _app_category() -> Column:
    return F.col("prop_value").cast("bigint").alias(APP_CATEGORY)


def _union_hops(
    logs_df: DataFrame,
    key_paths: Sequence[tuple[str, ...]],
    hop_label_fn: Callable[[tuple[str, ...]], Column],
) -> DataFrame:
    profiles = build_chain_profiles(
        logs_df, [PreferenceChain(APP_CATEGORY, keys) for keys in key_paths]
    )
    hop_dfs = (
        profile.frame.select(
            hop_label_fn(hop.keys), "key_value", _app_category(), "share"
        )
        for hop, profile in profiles.items()
    )
    return reduce(DataFrame.union, hop_dfs)


def preference_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each device model's distribution of impressions across app categories."""
    shares_df = compute_value_shares(
        load_combined_logs(spark, sf_dir), APP_CATEGORY, "model"
    ).frame
    return shares_df.select(
        F.col("key_value").alias("model"), _app_category(), "n_rows", "share"
    )


def chained_preference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile advertisers, ad slots and creatives by their audience's app-category preferences."""
    key_paths = [chain.keys for chain in PREFERENCE_CHAINS]
    logs_df = load_combined_logs(spark, sf_dir)
    return _union_hops(
        logs_df, key_paths, lambda keys: F.lit(">".join(keys)).alias("hop_path")
    )


def preference_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate app-category shares over six hops, alternating between creatives and ad slots."""
    key_paths = [("creative_id", "inner_slot_id") * 3]
    logs_df = load_combined_logs(spark, sf_dir)
    return _union_hops(logs_df, key_paths, lambda keys: F.lit(len(keys)).alias("hop"))


def attach_preference_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich impressions with their ad slot's creative-type shares and their mean by device make."""
    chain = PreferenceChain("creative_type", ("inner_slot_id", "make"))
    return build_preference_features(load_combined_logs(spark, sf_dir), [chain])
