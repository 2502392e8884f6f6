"""Test features against hand-computed values for ten synthetic rows."""

from __future__ import annotations

import pytest
from pytest import approx

from clickloom.operators.dictionary import build_dictionary, cap_codes
from clickloom.operators.evaluation import log_loss
from clickloom.operators.features import fit_features
from clickloom.operators.preferences import build_chain_profiles
from clickloom.operators.prepare import with_log_metadata
from clickloom.operators.rates import (
    compute_context_means,
    ctr_weighted_one_hot,
    pooled_ctr,
)
from clickloom.operators.tags import build_vocabulary, multi_hot_encode
from clickloom.plans.reshape import create_local_df
from clickloom.settings import FeatureSpec, PreferenceChain, RatePair

ROWS = [
    (1, "b", "x", "o1", "aa,bb", 1),
    (2, "b", "x", "o2", "AA,aa,cc", 0),
    (3, "b", "y", "o1", "bb,z", 0),
    (4, "a", "x", "o1", None, 1),
    (5, "a", "y", "o2", "aa,d_1", 1),
    (6, "a", "y", "o2", "", 0),
    (7, None, "y", "o1", "bb-cc", 0),
    (8, "b", "x", "o2", "d_1", -1),
    (9, "a", "z", "o1", "ee", -1),
    (10, "c", "x", "o2", "aa", -1),
]
PAIR = RatePair("src", "dest")
CHAIN = PreferenceChain("dest", ("src", "other"))


@pytest.fixture(scope="module")
def rows(spark):
    schema = "row_no bigint, src string, dest string, other string, user_tags string, label int"
    return with_log_metadata(create_local_df(spark, ROWS, schema).repartition(3))


def collect_as_dict(df, *columns: str) -> dict:
    """Collect the last of the given columns into a dict keyed by the preceding columns."""
    return {
        row[:-1] if len(row) > 2 else row[0]: row[-1]
        for row in df.select(*columns).collect()
    }


def test_codes_follow_first_appearance_and_can_be_capped(rows):
    codes_df = cap_codes(build_dictionary(rows, ["src"]).frame, "code", "capped", cap=2)
    assert collect_as_dict(codes_df, "category_value", "code") == {
        "b": 0,
        "a": 1,
        "-1": 2,
        "c": 3,
    }
    assert collect_as_dict(codes_df, "category_value", "capped") == {
        "b": 0,
        "a": 1,
        "-1": 2,
        "c": 2,
    }


def test_pooled_ctr_combines_pair_and_source_key_counts(rows):
    rates = collect_as_dict(
        pooled_ctr(rows, [PAIR]).frame, "src_value", "dest_value", "rate"
    )
    expected = {("b", "x"): 0.4, ("b", "y"): 0.25, ("a", "x"): 0.75, ("a", "y"): 0.6}
    assert rates == expected | {("-1", "y"): 0}


def test_unseen_pair_has_zero_rate_at_its_source_feature_index(rows):
    encoded_rows = ctr_weighted_one_hot(rows, [PAIR]).orderBy("row_no").collect()
    assert [row.rate for row in encoded_rows] == [
        0.4,
        0.4,
        0.25,
        0.75,
        0.6,
        0.6,
        0,
        0.4,
        0,
        0,
    ]
    assert [row.feature_idx for row in encoded_rows] == [0, 0, 0, 1, 1, 1, 2, 0, 1, 3]


def test_log_loss_clips_zero_rate(rows):
    predictions_df = ctr_weighted_one_hot(rows, [PAIR]).join(
        rows.where("label >= 0"), "row_no"
    )
    loss = (
        predictions_df.withColumnRenamed("label", "click")
        .agg(log_loss("rate"))
        .first()[0]
    )
    assert loss == approx(0.489942, abs=1e-6)


def test_context_means_divide_by_context_row_count(rows):
    pairs = [RatePair("src", "dest", contexts=("other",))]
    means_df = compute_context_means(rows, pairs, pooled_ctr(rows, pairs)).frame.where(
        "mean_rate > 0"
    )
    expected = {
        ("o1", "b"): 0.13,
        ("o1", "a"): 0.15,
        ("o2", "b"): 0.16,
        ("o2", "a"): 0.24,
    }
    assert collect_as_dict(
        means_df, "context_value", "src_value", "mean_rate"
    ) == approx(expected)


def test_second_hop_averages_first_hop_profiles(rows):
    first_hop, second_hop = (
        collect_as_dict(profile.frame, "key_value", "prop_value", "share")
        for profile in build_chain_profiles(rows, [CHAIN]).values()
    )
    assert [first_hop["a", value] for value in "xyz"] == [0.25, 0.5, 0.25]
    assert [second_hop["o1", value] for value in "xyz"] == approx([0.4, 0.5, 0.1])
    assert [second_hop["o2", value] for value in "xyz"] == approx([0.6, 0.3, 0.1])


def test_feature_matrix_has_one_block_per_hop(rows):
    matrix = fit_features(rows, FeatureSpec(preferences=(CHAIN,))).matrix()
    cells = collect_as_dict(
        matrix.cells.where("row_no = 1"), "feature_idx", "feature_value"
    )
    assert cells == approx({0: 0.75, 1: 0.25, 3: 0.4, 4: 0.5, 5: 0.1})


def test_tags_are_counted_once_per_row_including_unlabelled_rows(rows):
    vocabulary = build_vocabulary(rows, min_rows=2)
    expected = [("aa", 4, 0), ("bb", 3, 1), ("cc", 2, 2), ("d_1", 2, 3)]
    assert sorted(vocabulary.frame.collect()) == expected
    encoded_df = multi_hot_encode(rows, vocabulary).where("row_no IN (2, 9)")
    assert sorted(encoded_df.select("row_no", "token_idx").collect()) == [
        (2, 0),
        (2, 2),
    ]
