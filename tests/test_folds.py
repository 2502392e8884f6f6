"""Folds are stratified, shuffled and deterministic; out-of-fold rates exclude their own fold."""

from __future__ import annotations
from clickloom.queries.inputs import labelled_rows
from clickloom.queries.logs import stratified_folds
from clickloom.queries.rates import out_of_fold_rates


def test_folds_are_stratified_by_click_and_shuffled(spark, odd_dir):
    folds = stratified_folds(spark, odd_dir).toPandas().sort_values("row_no")
    assert len(folds) == labelled_rows(spark, odd_dir).count()
    for _, stratum in folds.groupby("click"):
        sizes = stratum["fold"].value_counts()
        assert sorted(sizes.index) == [0, 1, 2, 3, 4] and sizes.max() - sizes.min() <= 1
        assert (stratum["fold"].diff() % 5).value_counts(normalize=True).max() < 0.35


def test_out_of_fold_rates_match_reference_calculation(spark, odd_dir):
    df = labelled_rows(spark, odd_dir)
    rows = out_of_fold_rates(spark, odd_dir).join(df, "row_no").collect()
    assert len(rows) == df.count()
    for row in rows:
        ad_rows = [
            r for r in rows if r.advert_id == row.advert_id and r.fold != row.fold
        ]
        pair_rows = [r for r in ad_rows if r.inner_slot_id == row.inner_slot_id]
        assert row.rate == (
            sum(r.click for r in ad_rows + pair_rows) / len(ad_rows + pair_rows)
            if pair_rows
            else 0
        )
