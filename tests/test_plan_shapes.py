"""Physical plans prune columns, push down filters and avoid unnecessary shuffles of impressions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from clickloom.models.examples import to_examples
from clickloom.operators.dictionary import (
    build_dictionary,
    count_column_values,
    encode_first_seen,
)
from clickloom.operators.features import fit_features
from clickloom.operators.rates import pair_click_stats
from clickloom.plans.lookup import BROADCAST_SETTING
from clickloom.queries.inputs import load_combined_logs, bucketed, labelled_rows
from clickloom.settings import (
    CATEGORIES,
    RATE_PAIRS,
    SCORING_FEATURES,
    FeatureSpec,
    RatePair,
)


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_pair_stats_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    stats = pair_click_stats(
        labelled_rows(spark, small_dir), [RatePair("advert_id", "app_id")]
    )
    assert (
        "ReadSchema: struct<advert_id:bigint,app_id:bigint,click:int>"
        in get_executed_plan(stats)
    )
    assert "PushedFilters: [In(click, [0,1])]" in get_executed_plan(stats)


def test_pair_stats_and_value_counts_each_use_one_shuffle(spark, small_dir):
    df = bucketed(labelled_rows(spark, small_dir))
    for counts_df in (
        pair_click_stats(df, RATE_PAIRS),
        count_column_values(df, CATEGORIES),
    ):
        plan = get_executed_plan(counts_df)
        assert (
            plan.count("FileScan") == plan.count("Exchange") == 1
            and "partial_count" in plan
        )


def test_matrix_uses_one_broadcast_join_and_label_totals_avoid_file_scan(
    spark, small_dir
):
    features = fit_features(load_combined_logs(spark, small_dir), SCORING_FEATURES)
    operators = re.findall(
        r"\w*(?:Join|Exchange)\b", get_executed_plan(features.matrix().cells)
    )
    assert operators == ["BroadcastHashJoin", "BroadcastExchange"]
    assert "FileScan" not in get_executed_plan(features.label_totals().cells)


def test_all_columns_are_encoded_from_one_broadcast(spark, small_dir):
    df = load_combined_logs(spark, small_dir)
    encoded_df = encode_first_seen(
        df, build_dictionary(df, CATEGORIES), CATEGORIES, ["row_no"]
    )
    encoded_df.collect()
    assert get_executed_plan(encoded_df).count("ReusedExchange") == len(CATEGORIES) - 1


def test_small_block_vectors_are_built_without_shuffling_rows(spark, small_dir):
    df = labelled_rows(spark, small_dir)
    spec = FeatureSpec(RATE_PAIRS[:2], categories=("os",))
    examples = to_examples(fit_features(df, spec), df)
    examples.collect()
    assert get_executed_plan(examples).count("FileScan") == 1
    assert get_executed_plan(examples).count("ReusedExchange") == 2
    assert "hashpartitioning(row_no" not in get_executed_plan(examples)


def test_high_cardinality_column_does_not_prevent_broadcasting_others(
    spark, small_dir, configure
):
    df = labelled_rows(spark, small_dir)
    columns = ("os", "instance_id", "nnt")
    features = fit_features(df, FeatureSpec(categories=columns))
    dictionary = build_dictionary(df, columns)

    def build_results() -> list:
        encoded_df = encode_first_seen(df, dictionary, columns, ["row_no"])
        return [to_examples(features, df), encoded_df]

    expected = [sorted(result.collect()) for result in build_results()]
    configure(BROADCAST_SETTING, 20_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    results = build_results()
    broadcast_keys = [
        re.findall(r"BroadcastHashJoin \[(\w*entry\w*)", get_executed_plan(result))
        for result in results
    ]
    assert broadcast_keys == [["entry_2", "entry_0"], ["nnt_entry", "os_entry"]]
    assert [sorted(result.collect()) for result in results] == expected
