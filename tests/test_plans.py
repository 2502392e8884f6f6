"""Lookup joins, rankings and scratch storage behave consistently across execution strategies."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickloom.plans.lookup import (
    BROADCAST_SETTING,
    attach_group_totals,
    lookup_join,
    measure_table,
)
from clickloom.plans.ranking import add_row_index, add_exclusive_prefix_sum
from clickloom.plans.reshape import create_local_df, melt_keys
from clickloom.plans.scratch import (
    new_scratch_path,
    get_scratch_dir,
    materialize_to_parquet,
)
from clickloom.plans.together import run_concurrently
from tests.compare import assert_same_rows

N_FACT_ROWS = 6000
BROADCAST_LIMITS = {
    "broadcast": 10**8,
    "busy keys broadcast": 20_000,
    "busy keys salted": 0,
}


@pytest.fixture
def facts(spark):
    """Build a skewed table where a matched and an unmatched key each cover a third of the rows."""
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 3 == 1, -5)
        .otherwise(F.col("id"))
    )
    return spark.range(N_FACT_ROWS).select("id", F.nullif(key, F.lit(2)).alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(8000).selectExpr("int(id div 2) AS key", "hex(id) AS text")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", BROADCAST_LIMITS.values(), ids=BROADCAST_LIMITS)
def test_lookup_join_matches_standard_join(configure, facts, table, how, limit):
    configure(BROADCAST_SETTING, limit)
    assert_same_rows(
        lookup_join(facts, table, ["key"], how), facts.join(table, "key", how)
    )


@pytest.mark.parametrize("limit", [20_000, 0])
def test_hot_keys_are_spread_across_partitions(
    as_if_large, configure, facts, table, limit
):
    configure(BROADCAST_SETTING, limit)
    joined_df = lookup_join(facts.repartition(8), table, ["key"], "left")
    partition_counts = joined_df.groupBy("key", F.spark_partition_id()).agg(
        F.count_distinct("id").alias("n")
    )
    assert partition_counts.agg(F.max("n")).first()[0] < N_FACT_ROWS / 3 / 2


def test_size_estimate_includes_strings_and_nested_values(spark, configure):
    configure(BROADCAST_SETTING, 5000)
    long_text = F.repeat(F.lit("x"), 10_000)
    for value in (
        long_text,
        F.array(F.struct(long_text)),
        F.create_map(F.lit(1), long_text),
    ):
        assert not measure_table(
            spark.range(1).select(value.alias("v"))
        ).fits_broadcast()
    assert measure_table(spark.range(1).select(F.lit("x").alias("v"))).fits_broadcast()


def test_group_totals_match_window_sum(as_if_large, facts):
    non_null_df = facts.dropna()
    expected = non_null_df.select(
        "key", "id", F.sum("id").over(Window.partitionBy("key")).alias("total")
    )
    assert_same_rows(
        attach_group_totals(non_null_df, ["key"], total=F.sum("id")).frame, expected
    )


def test_row_index_matches_window_row_number(spark, as_if_large):
    df = spark.range(3000).selectExpr("id", "if(id > 9, 'big', 'few') AS g")
    order_by = [F.hash("id").desc(), F.col("id")]
    indexed = add_row_index(df, order_by, "no", within="g")
    expected_index = F.row_number().over(Window.partitionBy("g").orderBy(*order_by)) - 1
    assert_same_rows(indexed.frame, df.withColumn("no", expected_index.cast("bigint")))
    assert indexed.sizes == {"big": 2990, "few": 10}
    assert indexed.frame.rdd.getNumPartitions() > 1


def test_row_index_handles_empty_input(spark):
    indexed = add_row_index(spark.range(0), ["id"], "no")
    assert indexed.rows == 0 and indexed.frame.collect() == []


@pytest.mark.parametrize("within", [[], ["g"]])
def test_exclusive_prefix_sum_matches_window_sum(spark, as_if_large, within):
    df = spark.range(3000).select("id", (F.col("id") % 3 == 0).alias("g"))
    expected_sum = F.sum("id").over(Window.partitionBy(*within).orderBy("id")) - F.col(
        "id"
    )
    assert_same_rows(
        add_exclusive_prefix_sum(df, ["id"], "id", "t", within),
        df.withColumn("t", expected_sum),
    )


def test_melt_keys_pads_short_keys_and_casts_values_to_strings(spark):
    df = create_local_df(spark, [(True, None)], "flag boolean, size int")
    melted_df = melt_keys(df, {3: ["flag", "size"], 7: ["size"]}, ["no", "a", "b"])
    assert melted_df.collect() == [(3, "1", "-1"), (7, "-1", "")]


def test_scratch_files_are_written_to_shared_directory(spark):
    scratch_dir = get_scratch_dir(spark).removeprefix("file:")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        scratch_dir in path
        for path in materialize_to_parquet(spark.range(5)).inputFiles()
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / spark.range(0).count()])
