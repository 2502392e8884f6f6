"""Replays reuse precomputed key counts and look up only the features their models need."""

from __future__ import annotations

import pytest
from clickloom.models.examples import store_examples, to_examples
from clickloom.operators import features
from clickloom.operators.features import count_keys_by, fit_features
from clickloom.queries.inputs import labelled_rows
from clickloom.settings import MAKE_BUCKET, FeatureSpec, RatePair
from clickloom.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_examples import collect_feature_entries

PAIRS = (RatePair("nnt", MAKE_BUCKET), RatePair(MAKE_BUCKET, "os"))
SPEC = FeatureSpec(PAIRS, numerics=("hour",), categories=("make",), min_tag_rows=5)


@pytest.fixture(scope="module")
def late_hours(spark, small_dir):
    return fit_features(labelled_rows(spark, small_dir).where("hour > 3"), SPEC)


def test_fit_from_precomputed_counts_matches_fit_from_rows(
    spark, small_dir, late_hours
):
    counts_df = count_keys_by(labelled_rows(spark, small_dir), SPEC, "hour").where(
        "hour > 3"
    )
    fitted_from_counts = fit_features(late_hours.rows, SPEC, counts_df)
    assert_same_rows(fitted_from_counts.key_stats, late_hours.key_stats)
    assert_same_rows(fitted_from_counts.entries.frame, late_hours.entries.frame)


@pytest.mark.parametrize("build", [store_examples, to_examples])
def test_feature_subset_preserves_values_and_indices(late_hours, build):
    cells = late_hours.matrix().cells.select("row_no", "feature_idx", "feature_value")
    feature_subset = late_hours.only_features(range(0, late_hours.layout.width, 2))
    expected = sorted(cells.where("feature_idx % 2 = 0").collect())
    assert collect_feature_entries(build(feature_subset, late_hours.rows)) == expected
