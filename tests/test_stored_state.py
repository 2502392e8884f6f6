"""Stores merge each batch exactly once and never return stale or uncommitted data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from clickloom.jobs.exports import write_by_split, write_holdout
from clickloom.jobs.incremental import DictionaryStore, PairRateStore, TagCountStore
from clickloom.operators.prepare import (
    clean_impressions,
    holdout_day,
    with_log_metadata,
)
from clickloom.plans.reshape import create_local_df
from clickloom.settings import RatePair
from clickloom.sources.versions import IncrementalTable
from tests.made_up import make_impression, seconds, make_spark_df
from tests.stops import stopped_before_commit


def make_cleaned_impressions(spark, *rows: dict):
    return clean_impressions(with_log_metadata(make_spark_df(spark, "train_log", rows)))


def test_compaction_preserves_upserts_and_earlier_snapshots(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), ["key"], max_parts=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshots = []
    for i in range(4):
        table.add(
            create_local_df(spark, [(None, i), (i // 2, i)], "key int, value int")
        )
        snapshots.append(table.read())
    assert dict(snapshots[-1].collect()) == {None: 3, 0: 1, 1: 3}
    assert dict(snapshots[0].collect()) == {None: 0, 0: 0}
    assert len(table.folder.latest().manifest["parts"]) == 2


def test_dictionary_codes_are_stable_across_merges(spark, tmp_path):
    store = DictionaryStore(spark, str(tmp_path), ["make"])
    store.merge(
        make_cleaned_impressions(
            spark, make_impression(5, make="b"), make_impression(9, make="a")
        ),
        load=1,
    )
    next_batch = make_cleaned_impressions(
        spark,
        make_impression(3, make="c"),
        make_impression(1, make="a"),
        make_impression(2),
    )
    with stopped_before_commit():
        store.merge(next_batch, load=2)
    assert store.merge(next_batch, load=2) and not store.merge(next_batch, load=2)
    assert store.read().orderBy("code").drop("column_name").collect() == [
        ("b", 0, 1, 1, 1),
        ("a", 1, 1, 2, 2),
        ("-1", 2, 2, 2, 1),
        ("c", 3, 2, 2, 1),
    ]


def test_tag_count_merge_is_idempotent(spark, tmp_path):
    store = TagCountStore(spark, str(tmp_path))
    store.merge(
        make_cleaned_impressions(spark, make_impression(1, user_tags="aa,bb")), "first"
    )
    next_batch = make_cleaned_impressions(
        spark, make_impression(1, user_tags="BB,bb,cc")
    )
    with stopped_before_commit():
        store.merge(next_batch, "second")
    assert store.merge(next_batch, "second") and not store.merge(next_batch, "second")
    assert dict(store.read().collect()) == {"aa": 1, "bb": 2, "cc": 1}


def test_inactive_pair_rate_reflects_updated_campaign_totals(spark, tmp_path):
    store = PairRateStore(spark, str(tmp_path), RatePair("campaign_id", "app_id"))
    day1, day2 = date(2025, 11, 1), date(2025, 11, 2)
    store.merge(
        make_cleaned_impressions(
            spark, make_impression(1, campaign_id=7, app_id=1, click=1)
        ),
        day1,
    )
    next_batch = make_cleaned_impressions(
        spark, make_impression(2, campaign_id=7, app_id=2, click=0)
    )
    with stopped_before_commit():
        store.merge(next_batch, day2)
    assert store.merge(next_batch, day2) and not store.merge(next_batch, day2)
    assert store.deliveries() == ["2025-11-01", "2025-11-02"]
    expected = [(7, 1, 1, 1, 1, day1, 2 / 3), (7, 2, 1, 0, 1, day2, 1 / 3)]
    assert sorted(store.read().collect()) == expected


def test_each_split_can_be_read_independently(spark, tmp_path):
    write_by_split(
        make_cleaned_impressions(
            spark, make_impression(1, click=0), make_impression(2)
        ),
        f"{tmp_path}/t",
    )
    assert spark.read.parquet(f"{tmp_path}/t/split=score").select(
        "row_no"
    ).collect() == [(2,)]


def test_masked_log_does_not_leak_holdout_labels(spark, tmp_path):
    rows = [
        make_impression(1, time=seconds(11, 1, 20), click=1),
        make_impression(2, click=1),
    ]
    holdout = holdout_day(
        make_spark_df(spark, "train_log", rows), 2, zone="Asia/Shanghai"
    )
    write_holdout(holdout, str(tmp_path))
    masked_df = spark.read.parquet(f"{tmp_path}/masked")
    assert "click" not in masked_df.columns
    assert masked_df.orderBy("new_position").select("row_no", "label").collect() == [
        (2, 1),
        (1, -1),
    ]
    assert spark.read.parquet(f"{tmp_path}/truth").select(
        "row_no", "click"
    ).collect() == [(1, 1)]
