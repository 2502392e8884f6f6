"""Check mix targets against hand-computed values and that the schedule tracks them throughout."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pytest import approx

from clickloom.llm import mixing
from clickloom.llm.mixing import cycling_weights, plan_mix
from clickloom.llm.queries import source_mix
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, add_conflicting_columns

# Of the 20,000-word budget, "b" is capped at 600, then "a" at 6,000. The rest is split 1:1:2.
SIZES = {"B": 9000, "a": 2000, "b": 200, "é": 4800, None: 4000}
TARGETS = {"B": 3350, "a": 6000, "b": 600, "é": 3350, None: 6700}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for source, remaining in SIZES.items():
        while size := min(remaining, rng.randint(1, 90)):
            rows.append((len(rows), "w w\x0b" * size, "en", source, 0))
            remaining -= size
    return documents(spark, rows)


def make_mix_plan(docs) -> mixing.MixPlan:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "MIN_SLOTS", 1)
        return plan_mix(docs, cycling_weights(1, 2, 3), block_words=20)


@pytest.fixture(scope="module")
def mix(docs) -> mixing.MixPlan:
    return make_mix_plan(docs)


def test_caps_targets_at_three_epochs_and_redistributes_excess(mix):
    usage = mix.usage()
    sources = (
        usage.groupBy("source", "source_size", "target").agg(F.sum("taken")).collect()
    )
    assert len(sources) == len(SIZES)
    for source, size, target, taken in sources:
        assert (size, target) == (SIZES[source], approx(TARGETS[source]))
        assert taken == TARGETS[source]
    assert usage.where("taken > 3 * size").isEmpty()


def test_slots_are_equal_sized_and_track_target_proportions(mix):
    slots = (
        mix.schedule.groupBy("slot", "source")
        .agg(F.sum("n_words"))
        .orderBy("slot")
        .collect()
    )
    slot_counts = Counter()
    for slot, source, n_words in slots:
        slot_counts[source] += 1
        assert n_words == min(20, TARGETS[source] - 20 * (slot_counts[source] - 1))
        assert slot_counts[source] == approx(
            (slot + 1) * TARGETS[source] / 20_000, abs=4
        )
    assert len({slot for slot, *_ in slots}) == len(slots) >= 995


def test_sources_smaller_than_a_block_meet_targets_under_skew(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MIN_SLOTS", 1)
    rows = [(i, "w " * 100, "en", f"small{i:02}", 0) for i in range(60)]
    rows += [(i, "w " * 1000, "en", "hot", 0) for i in range(100, 400)]
    rows += [(i, "w " * 100, "en", "light", 0) for i in range(400, 440)]
    docs = documents(spark, rows)
    mix = plan_mix(docs, F.when(F.col("source") == "light", 1).otherwise(583))
    assert mix.block_words == 2048

    small_targets = {f"small{i:02}": 300 for i in range(60)}
    taken_by_source = mix.usage().groupBy("source").agg(F.sum("taken"))
    assert dict(taken_by_source.collect()) == small_targets | {
        "hot": 291_500,
        "light": 500,
    }
    mixed_rows = mix.apply(docs).where("doc_id < 60").select("doc_id", "slot").collect()
    assert Counter(row.doc_id for row in mixed_rows) == dict.fromkeys(range(60), 3)
    # The small sources are spread over all 204 slots.
    counts_by_quarter = Counter(slot // 51 for _, slot in set(mixed_rows))
    assert counts_by_quarter == approx(dict.fromkeys(range(4), 15), abs=3)


def test_no_word_is_scheduled_twice_in_an_epoch(mix):
    positions = F.explode(
        F.sequence("first_word", F.col("first_word") + F.col("n_words") - 1)
    )
    scheduled = mix.schedule.select("doc_id", "epoch", "size", positions).collect()
    assert len(set(scheduled)) == len(scheduled)
    assert all(0 <= position < size for *_, size, position in scheduled)


def test_schedule_is_independent_of_partitioning(docs, mix, as_if_large):
    assert_same_rows(make_mix_plan(docs.repartition(5)).schedule, mix.schedule)


def test_repeats_edge_case_rows_intact_and_skips_unweighted_sources(spark):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    mix = plan_mix(docs, F.when(F.col("source") == "web", 1))
    usage = mix.usage().collect()
    assert (
        len(usage) == len(set(EDGE_CASE_ROWS))
        and max(row.size for row in usage) == 100_000
    )
    assert {row.doc_id: row.taken for row in usage if row.taken} == {
        4: 27,
        2**63 - 1: 3,
    }
    actual = Counter(
        (row[:5], row.epoch, row.size) for row in mix.apply(docs).collect()
    )
    assert actual == Counter(
        (EDGE_CASE_ROWS[i], epoch, "extra") for i in (3, 8) for epoch in range(3)
    )


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, []), cycling_weights(1))
    assert mix.usage().isEmpty() and mix.apply(documents(spark, [])).isEmpty()


def test_source_mix_meets_targets_within_tolerance(spark, small_dir):
    usage = source_mix(spark, small_dir).toPandas()
    sources = usage.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources["target"].sum() == approx(usage["size"].sum())
    assert list(sources["taken"]) == approx(list(sources["target"]), rel=0.01)
