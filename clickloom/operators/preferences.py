"""Preference profiles: the distribution of a property's values over each key's impressions.

A profile is a long-format table ``(key_value, prop_value, share)`` with zeros omitted. Propagating
it to another key (one hop) is a sparse matrix product. No labels are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import category_value
from clickloom.plans.lookup import (
    SizedTable,
    attach_group_totals,
    lookup_join,
    materialize_and_measure,
)
from clickloom.plans.together import run_concurrently
from clickloom.schema import ROW_KEY
from clickloom.settings import PreferenceChain


def compute_value_shares(df: DataFrame, prop_col: str, key_col: str) -> SizedTable:
    """Compute the row count and share of each ``prop_col`` value within each ``key_col`` group."""
    counts = df.groupBy(
        category_value(df, key_col).alias("key_value"),
        category_value(df, prop_col).alias("prop_value"),
    ).agg(F.count("*").alias("n_rows"))
    share = (F.col("n_rows") / F.col("key_rows")).alias("share")
    totals = attach_group_totals(counts, ["key_value"], key_rows=F.sum("n_rows"))
    return totals.select("key_value", "prop_value", "n_rows", share)


def _propagate_profile(profile: SizedTable, key_shares: SizedTable) -> SizedTable:
    """Average a profile by a new key, weighting each old key by its share of the new key's rows."""
    weights = key_shares.frame.select(
        F.col("key_value").alias("new_key"),
        F.col("prop_value").alias("key_value"),
        F.col("share").alias("weight"),
    )
    return materialize_and_measure(
        lookup_join(weights, profile, ["key_value"])
        .groupBy(F.col("new_key").alias("key_value"), "prop_value")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("share"))
    )


def get_chain_prefixes(chains: Sequence[PreferenceChain]) -> list[PreferenceChain]:
    """Return every prefix of every chain, deduplicating prefixes that chains have in common."""
    return list(
        dict.fromkeys(
            PreferenceChain(chain.prop, chain.keys[: i + 1])
            for chain in chains
            for i in range(len(chain.keys))
        )
    )


def build_chain_profiles(
    df: DataFrame, chains: Sequence[PreferenceChain]
) -> dict[PreferenceChain, SizedTable]:
    """Build the profile for each prefix of each chain.

    After the first hop, a profile is the mean of the previous hop's shares over a key's rows, not
    the key's own property distribution. The log is aggregated once per pair of adjacent columns.
    """
    column_pairs = {
        prefix: (prefix.prop, *prefix.keys)[-2:]
        for prefix in get_chain_prefixes(chains)
    }
    distinct_pairs = list(dict.fromkeys(column_pairs.values()))
    share_tables = run_concurrently(
        df.sparkSession,
        [lambda pair=pair: compute_value_shares(df, *pair) for pair in distinct_pairs],
    )
    shares_by_pair = dict(zip(distinct_pairs, share_tables))

    profiles = {}
    for prefix, pair in column_pairs.items():
        if len(prefix.keys) == 1:
            profiles[prefix] = shares_by_pair[pair].select(
                "key_value", "prop_value", "share"
            )
        else:
            profiles[prefix] = _propagate_profile(
                profiles[PreferenceChain(prefix.prop, prefix.keys[:-1])],
                shares_by_pair[pair],
            )
    return profiles


def build_preference_features(
    df: DataFrame, chains: Sequence[PreferenceChain]
) -> DataFrame:
    """Return each impression's nonzero shares as ``<prop>_<value>_mean_<key>[_mean_<key>...]``."""

    def join_profile(prefix: PreferenceChain, profile: SizedTable) -> DataFrame:
        name_suffix = "".join(f"_mean_{key}" for key in prefix.keys)
        keyed_df = df.select(
            *ROW_KEY, category_value(df, prefix.keys[-1]).alias("key_value")
        )
        return lookup_join(keyed_df, profile, ["key_value"]).select(
            *ROW_KEY,
            F.concat(F.lit(f"{prefix.prop}_"), "prop_value", F.lit(name_suffix)).alias(
                "feature_name"
            ),
            F.col("share").alias("feature_value"),
        )

    profiles = build_chain_profiles(df, chains)
    return reduce(
        DataFrame.union,
        (join_profile(prefix, profile) for prefix, profile in profiles.items()),
    )
