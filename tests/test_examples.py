"""Feature vectors match the feature matrix and are built with little memory and no shuffle."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clickloom.models.examples import store_examples, to_examples
from clickloom.operators.features import fit_features
from clickloom.plans.lookup import (
    BROADCAST_SETTING,
    plan_broadcast_groups,
    materialize_and_measure,
)
from clickloom.queries.inputs import load_combined_logs, labelled_rows
from clickloom.settings import RATE_PAIRS, FeatureSpec
from tests.test_plan_shapes import get_executed_plan

SPEC = FeatureSpec(
    RATE_PAIRS[:4], numerics=("hour",), categories=("os", "make"), min_tag_rows=5
)


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return fit_features(labelled_rows(spark, small_dir), SPEC)


@pytest.fixture(scope="module")
def matrix_cells(fitted) -> list[tuple]:
    return sorted(
        fitted.matrix().cells.select("row_no", "feature_idx", "feature_value").collect()
    )


def collect_feature_entries(examples) -> list[tuple]:
    return sorted(
        (row.row_no, *entry)
        for row in examples.collect()
        for entry in zip(row.features.indices, row.features.values)
    )


def test_tag_and_block_lookups_use_broadcast_joins_on_bigint_keys(fitted, matrix_cells):
    examples = to_examples(fitted, fitted.rows)
    assert collect_feature_entries(examples) == matrix_cells
    plan = get_executed_plan(examples)
    assert plan.count("FileScan") == 1 and "hashpartitioning(row_no" not in plan
    key_types = re.findall(
        r"HashedRelationBroadcastMode\(\w+\(input\[\d+, (\w+), \w+\]\)", plan
    )
    assert key_types == ["bigint"] * 6


def test_hash_collisions_do_not_change_features(fitted, matrix_cells, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda text: F.length(text).cast("bigint"))
    assert collect_feature_entries(to_examples(fitted, fitted.rows)) == matrix_cells


def test_store_examples_avoids_json_parsing_for_large_blocks(
    fitted, matrix_cells, as_if_large, monkeypatch
):
    monkeypatch.delattr(F, "from_json")
    assert collect_feature_entries(store_examples(fitted, fitted.rows)) == matrix_cells


def test_empty_vocabulary_produces_no_feature_entries(fitted):
    features = fit_features(fitted.rows, FeatureSpec(min_tag_rows=10**9))
    assert collect_feature_entries(to_examples(features, fitted.rows)) == []


def test_only_small_parts_share_a_broadcast(spark, configure):
    part = (
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(3 + F.col("id") % 2)
        .alias("part")
    )
    table = materialize_and_measure(spark.range(1003).select(part))
    assert plan_broadcast_groups(table, "part", range(6)) == [[0, 1, 2, 3, 4, 5]]
    configure(BROADCAST_SETTING, 100_000)
    assert plan_broadcast_groups(table, "part", range(6)) == [[5, 0, 1, 2], [3], [4]]


def test_large_block_shuffles_limit_rows_per_partition(
    spark, small_dir, fitted, configure, monkeypatch
):
    configure(BROADCAST_SETTING, 20_000)
    monkeypatch.setattr("clickloom.models.examples._REGROUPED_ROWS_PER_TASK", 50)
    df = load_combined_logs(spark, small_dir)
    examples = to_examples(fitted, df)
    cells = fitted.transform(df).cells
    expected = sorted(cells.select("row_no", "feature_idx", "feature_value").collect())
    assert collect_feature_entries(examples) == expected
    num_partitions = max(df.count() // 50 + 1, spark.sparkContext.defaultParallelism)
    shuffles = re.findall(
        r"hashpartitioning\(row_no[^)]* (\d+)\)", get_executed_plan(examples)
    )
    assert shuffles == [str(num_partitions)] * 2
