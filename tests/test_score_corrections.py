"""Blending and recalibration achieve a log loss no worse than a fine grid search."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from clickloom.functions.metrics import NotConvergedError
from clickloom.operators.blending import (
    find_best_blend,
    compute_paired_differences,
    list_run_names,
)
from clickloom.operators.evaluation import get_matched_scores
from clickloom.operators.recalibration import fit_calibration_params
from clickloom.plans.reshape import create_local_df
from clickloom.queries.scores import blend_run_weights, recalibrate_run_scores
from clickloom.sources.tables import read_table
from tests.compare import log_loss

MATCHED_SCORES_SCHEMA = (
    "run_name string, instance_id bigint, click int, predicted_score double"
)
SIMPLEX = (
    np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)]) / 100
)


@pytest.fixture(scope="module")
def matched(spark, medium_dir):
    scores, log = (
        read_table(spark, medium_dir, name) for name in ("shadow_scores", "train_log")
    )
    return get_matched_scores(scores, log).toPandas()


def make_matched_scores_df(spark, clicks, **scores_by_run):
    rows = [
        (name, instance_id, int(click), float(score))
        for name, scores in scores_by_run.items()
        for instance_id, (click, score) in enumerate(zip(clicks, scores))
    ]
    return create_local_df(spark, rows, MATCHED_SCORES_SCHEMA)


def assert_blend_optimal(report, clicks: np.ndarray, scores: np.ndarray) -> None:
    report = report.orderBy("run_name").toPandas()
    weights = report["weight"].to_numpy()
    loss = report["blend_loss"][0]
    assert weights.min() >= 0 and weights.sum() == approx(1)
    assert set(report["n_ids"]) == {len(clicks)}
    assert list(report["run_loss"]) == approx(
        [log_loss(clicks, run) for run in scores.T]
    )
    assert loss == approx(log_loss(clicks, scores @ weights))
    assert loss <= min(
        log_loss(clicks, scores @ grid_point) for grid_point in SIMPLEX
    ) * (1 + 1e-5)


def assert_correction_optimal(fit, clicks: np.ndarray, scores: np.ndarray) -> None:
    p = np.clip(scores, 1e-15, 1 - 1e-15)

    def compute_loss(intercept: float, slope: float) -> float:
        return log_loss(
            clicks, 1 / (1 + np.exp(-intercept - slope * np.log(p / (1 - p))))
        )

    grid_losses = [
        compute_loss(a, b)
        for a in np.arange(-1.5, 1.5, 0.05)
        for b in np.arange(-1, 4, 0.05)
    ]
    assert (fit.n_ids, fit.loss_before) == (
        len(clicks),
        approx(log_loss(clicks, scores)),
    )
    assert fit.loss_after == approx(compute_loss(fit.intercept, fit.slope))
    assert fit.loss_after <= min(grid_losses) * (1 + 1e-5)


def test_blend_of_stored_runs_is_optimal(spark, medium_dir, matched):
    pivoted = matched.pivot(index=["instance_id", "click"], columns="run_name")[
        "predicted_score"
    ]
    pivoted = pivoted.dropna()
    clicks = pivoted.index.get_level_values("click").to_numpy()
    assert_blend_optimal(
        blend_run_weights(spark, medium_dir), clicks, pivoted.to_numpy()
    )


def test_blend_handles_duplicate_runs_and_overconfident_random_run(spark):
    rng = np.random.default_rng(0)
    p = rng.random(300)
    clicks = rng.random(300) < p
    binary_scores = rng.integers(0, 2, 300)
    report = find_best_blend(
        make_matched_scores_df(spark, clicks, a=p, b=p, c=binary_scores),
        ["a", "b", "c"],
    )
    assert_blend_optimal(
        report, clicks.astype(int), np.column_stack([p, p, binary_scores])
    )


def test_blend_is_empty_when_runs_share_no_ids(spark):
    assert find_best_blend(
        make_matched_scores_df(spark, [1], a=[0.5]), ["a", "b"]
    ).isEmpty()


def test_calibration_of_stored_runs_is_optimal(spark, medium_dir, matched):
    fits = recalibrate_run_scores(spark, medium_dir).collect()
    assert {fit.run_name for fit in fits} == set(matched["run_name"])
    for fit in fits:
        run = matched[matched["run_name"] == fit.run_name]
        assert_correction_optimal(
            fit, run["click"].to_numpy(), run["predicted_score"].to_numpy()
        )


@pytest.mark.parametrize("wrongly_certain", [1, 4, 30])
def test_calibration_handles_underconfident_run_with_zero_scores(
    spark, wrongly_certain
):
    rng = np.random.default_rng(1)
    log_odds = rng.normal(size=500)
    clicks = (rng.random(500) < 1 / (1 + np.exp(-2.5 * log_odds))).astype(int)
    scores = 1 / (1 + np.exp(-log_odds))
    scores[np.flatnonzero(clicks)[:wrongly_certain]] = 0
    (fit,) = fit_calibration_params(
        make_matched_scores_df(spark, clicks, a=scores)
    ).collect()
    assert_correction_optimal(fit, clicks, scores)


def test_calibration_is_null_for_separable_runs_and_omits_single_class_runs(spark):
    runs = {
        "apart": [0.1, 0.5, 0.5, 0.9],
        "reversed": [0.9, 0.8, 0.2, 0.1],
        "one_sided": [0.3],
    }
    fits = fit_calibration_params(make_matched_scores_df(spark, [0, 0, 1, 1], **runs))
    calibrations = fits.select("run_name", "intercept", "slope", "loss_after").collect()
    assert sorted(calibrations) == [
        ("apart", None, None, None),
        ("reversed", None, None, None),
    ]


def test_supports_large_number_of_runs(spark):
    rng = np.random.default_rng(2)
    clicks = np.arange(40) % 2
    scores = rng.uniform(0.2, 0.8, (201, 40))
    matched_df = make_matched_scores_df(
        spark, clicks, **{f"run{i:03}": run for i, run in enumerate(scores)}
    )
    assert compute_paired_differences(matched_df).count() == 201 * 200 // 2
    assert (
        fit_calibration_params(matched_df).where("loss_after <= loss_before").count()
        == 201
    )
    blend = find_best_blend(matched_df, list_run_names(matched_df)).toPandas()
    assert blend["blend_loss"][0] == approx(
        log_loss(clicks, blend["weight"].to_numpy() @ scores)
    )
    assert blend["blend_loss"][0] <= blend["run_loss"].min()


def test_blend_and_calibration_raise_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("clickloom.operators.blending._MAX_STEPS", 1)
    monkeypatch.setattr("clickloom.operators.recalibration._MAX_PASSES", 1)
    matched_df = make_matched_scores_df(
        spark, [0, 1, 0, 1], a=[0.1, 0.3, 0.4, 0.9], b=[0.5, 0.9, 0.2, 0.3]
    )
    with pytest.raises(NotConvergedError):
        find_best_blend(matched_df, ["a", "b"])
    with pytest.raises(NotConvergedError):
        fit_calibration_params(matched_df)
