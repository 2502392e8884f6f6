"""Tests for model training and scoring on synthetic data with known click probabilities."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from clickloom.functions.metrics import NotConvergedError
from clickloom.functions.vectors import to_sparse_vector
from clickloom.models.boosting import (
    ClickModel,
    best_iteration,
    fit_trees,
    fit_with_early_stopping,
    next_fit_rounds,
    stratified_sample,
)
from clickloom.models.linear import score_with_logistic_regression
from clickloom.plans.reshape import create_local_df
from clickloom.plans.scratch import materialize_to_parquet
from clickloom.settings import BoostingParams
from tests.compare import log_loss

FEATURE_ENTRIES_TYPE = "array<struct<feature_idx: bigint, feature_value: double>>"
EARLY_STOPPING_CONFIG = BoostingParams(
    rounds=2000, patience=8, leaves=8, first_rounds=6
)


def make_examples_df(spark, matrix: np.ndarray, labels: np.ndarray, stride: int = 1):
    """Build labelled sparse vectors, mapping matrix column ``n`` to feature ``n * stride``."""
    rows = [
        (
            "log",
            i,
            int(label),
            [(int(j) * stride, float(row[j])) for j in np.flatnonzero(row)],
        )
        for i, (row, label) in enumerate(zip(matrix, labels))
    ]
    df = create_local_df(
        spark,
        rows,
        f"log_name string, row_no bigint, label int, features {FEATURE_ENTRIES_TYPE}",
    )
    num_features = matrix.shape[1] * stride
    return materialize_to_parquet(
        df.withColumn("features", to_sparse_vector(F.col("features"), num_features))
    )


def collect_ordered_scores(scored_df) -> np.ndarray:
    return np.array(
        [row.predicted_score for row in scored_df.orderBy("row_no").collect()]
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Generate click data with a binary main effect and a numeric-by-binary interaction."""
    rng = np.random.default_rng(3)
    matrix = np.column_stack([rng.random(3000), rng.random((3000, 30)) < 0.3])
    true_probs = 0.1 + 0.3 * matrix[:, 1] + 0.5 * matrix[:, 2] * (matrix[:, 0] > 0.6)
    labels = (rng.random(3000) < true_probs).astype(int)
    return (
        make_examples_df(spark, matrix, labels, stride=50_000_000),
        labels,
        true_probs,
    )


def split_synthetic_data(planted) -> tuple:
    return planted[0].where("row_no >= 1000"), planted[0].where("row_no < 1000")


@pytest.fixture(scope="module")
def validated(planted):
    return fit_with_early_stopping(
        *split_synthetic_data(planted), EARLY_STOPPING_CONFIG
    )


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([3, 2, 1], (3, None)),
        ([2, 1, 1, 1, 0], (2, 4)),
        ([2, 3, 1, 3], (3, None)),
        ([], (1, None)),
    ],
)
def test_patience_counts_from_the_earliest_best_round(losses, expected):
    assert best_iteration(losses, patience=2) == expected


def test_trees_approach_optimal_loss_with_a_billion_features(planted, validated):
    _, labels, true_probs = planted
    optimal_loss, baseline_loss = (
        log_loss(labels[:1000], p) for p in (true_probs[:1000], labels[1000:].mean())
    )
    assert validated.best_loss < optimal_loss + 0.15 * (baseline_loss - optimal_loss)


def test_loss_curve_ends_at_early_stopping_round(validated):
    assert (
        len(validated.valid_losses)
        == len(validated.train_losses)
        == validated.best_round + 8
    )
    assert (
        validated.best_round
        == np.argmin(validated.valid_losses) + 1
        == validated.model.rounds
    )
    assert validated.train_losses[-1] < validated.train_losses[0]
    assert len(set(validated.train_losses)) == len(validated.train_losses)


def test_loss_curve_is_capped_at_max_rounds(planted, validated):
    capped_fit = fit_with_early_stopping(
        *split_synthetic_data(planted), replace(EARLY_STOPPING_CONFIG, rounds=7)
    )
    assert capped_fit.valid_losses == approx(validated.valid_losses[:7])


def test_trees_learn_feature_interactions(spark):
    click_counts = {(0, 0): 100, (0, 1): 500, (1, 0): 700, (1, 1): 300}
    labels = np.concatenate(
        [np.arange(1000) < clicks for clicks in click_counts.values()]
    )
    examples = make_examples_df(
        spark, np.repeat(list(click_counts), 1000, axis=0), labels
    )
    model = fit_trees(examples)
    assert model.rounds == 100
    assert log_loss(labels, collect_ordered_scores(model.predict(examples))) < 0.58


def test_truncated_model_reproduces_recorded_losses(planted, validated):
    examples, labels, _ = planted
    for round_no in (1, (validated.best_round + 1) // 2, validated.best_round):
        scores = collect_ordered_scores(
            validated.model.as_of(round_no).predict(examples)
        )
        valid_loss = validated.valid_losses[round_no - 1]
        train_loss = validated.train_losses[round_no - 1]
        assert log_loss(labels[:1000], scores[:1000]) == approx(valid_loss)
        assert log_loss(labels[1000:], scores[1000:]) == approx(train_loss)


def test_reloaded_model_gives_same_scores_without_python_udfs(
    planted, tmp_path, validated
):
    validated.model.save(f"{tmp_path}/model")
    scored_df = ClickModel.load(f"{tmp_path}/model").predict(planted[0])
    assert list(collect_ordered_scores(scored_df)) == list(
        collect_ordered_scores(validated.model.predict(planted[0]))
    )
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_fit_is_independent_of_partitioning(planted):
    examples = planted[0]
    params = BoostingParams(rounds=4, fit_rows=1000)
    models = [fit_trees(df, params) for df in (examples, examples.repartition(5))]
    assert models[0].losses(examples) == approx(models[1].losses(examples), rel=1e-12)


def test_cache_eviction_during_fit_does_not_change_model(spark, planted):
    examples = planted[0]
    params = BoostingParams(rounds=6)
    expected_losses = fit_trees(examples, params).losses(examples)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit_trees, examples, params)
        while wait([future], timeout=0.2).not_done:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert future.result().losses(examples) == approx(expected_losses, rel=1e-12)


def test_stratified_sample_preserves_click_rate(planted):
    examples, labels, _ = planted
    first, second = (
        stratified_sample(examples, 300, seed).toPandas() for seed in (1, 2)
    )
    assert len(first) in (299, 300) and first["label"].sum() == labels.sum() // 10
    assert len(set(first["row_no"]) & set(second["row_no"])) < 60
    assert stratified_sample(examples, 3000, 1).count() == 3000


def test_boosting_does_not_overshoot_on_imbalanced_labels(spark):
    rng = np.random.default_rng(4)
    matrix = rng.random((20_000, 1)) < 0.02
    labels = rng.random(20_000) < np.where(matrix[:, 0], 0.3, 0.003)
    examples = make_examples_df(spark, matrix, labels)
    scores = collect_ordered_scores(
        fit_trees(examples, BoostingParams(fit_rows=20_000)).predict(examples)
    )
    assert scores[matrix[:, 0]].mean() == approx(labels[matrix[:, 0]].mean(), abs=0.03)


def test_tiny_input_gives_constant_model_and_empty_input_raises(spark):
    examples = make_examples_df(
        spark, np.array([[0.0], [0.0], [1.0]]), np.array([0, 0, 0])
    )
    scores = collect_ordered_scores(
        fit_trees(examples, BoostingParams(rounds=1)).predict(examples)
    )
    assert scores == approx([1 / (1 + np.exp(2))] * 3)
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_trees(examples.limit(0))


def test_fit_can_be_restricted_to_feature_subset(planted):
    model = fit_trees(
        planted[0], BoostingParams(rounds=1), among=[range(1), range(10**8, 10**8 + 1)]
    )
    assert model.slicer.getIndices() == [0, 10**8]


def test_logistic_regression_converges_to_regularised_optimum(spark, monkeypatch):
    rng = np.random.default_rng(5)
    matrix = np.column_stack(
        [np.ones(400), rng.random((400, 60)) < np.geomspace(0.003, 0.5, 60)]
    )
    labels = (rng.random(400) < 0.15 + 0.5 * matrix[:, -1]).astype(int)
    design = np.column_stack([np.ones(400), matrix])
    weights = np.zeros(62)
    penalty = np.diag([0.0] + [5.0] * 61)
    for _ in range(20):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)

    examples = make_examples_df(spark, matrix, labels)
    assert collect_ordered_scores(
        score_with_logistic_regression(examples, examples)
    ) == approx(p, abs=1e-3)
    assert score_with_logistic_regression(
        examples.where("label = 0"), examples
    ).isEmpty()
    monkeypatch.setattr("clickloom.models.linear._MAX_STEPS", 2)
    with pytest.raises(NotConvergedError):
        score_with_logistic_regression(examples, examples)


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([abs(round_no - 350) for round_no in range(1, 401)], 600),
        ([1 / round_no**2 for round_no in range(1, 401)], 800),
        ([-np.log(round_no) for round_no in range(1, 401)], 1600),
    ],
)
def test_refit_round_count_depends_on_loss_curve(losses, expected):
    assert next_fit_rounds(losses, patience=100) == expected


def test_train_losses_are_lazily_computed_once_up_to_stopping_round(
    planted, monkeypatch
):
    calls, original_losses = [], ClickModel.losses

    def spy_losses(model: ClickModel, examples) -> list[float]:
        calls.append((examples.count(), model.rounds))
        return original_losses(model, examples)

    monkeypatch.setattr(ClickModel, "losses", spy_losses)
    params = BoostingParams(rounds=8, patience=1, learning_rate=1.0)
    fit = fit_with_early_stopping(*split_synthetic_data(planted), params)
    assert calls == [(1000, 8)]
    assert len(fit.curve()) == len(fit.train_losses) == fit.best_round + 1 < 8
    assert calls == [(1000, 8), (2000, fit.best_round + 1)]


def test_losses_match_mllib_without_calling_evaluate_each_iteration(spark, monkeypatch):
    rng = np.random.default_rng(6)
    matrix = (
        rng.normal(size=(600, 4)) * (rng.random((600, 4)) < 0.6) * [1, 1e-6, 1e9, 1]
    )
    labels = rng.random(600) < np.where(matrix[:, 0] < -0.5, 0.8, 0.2)
    examples = make_examples_df(spark, matrix, labels, stride=3)
    model = fit_trees(examples, BoostingParams(rounds=3))
    doubled_losses = model.trees.evaluateEachIteration(model.slicer.transform(examples))
    monkeypatch.delattr(type(model.trees), "evaluateEachIteration")
    assert model.losses(examples) == approx(
        [loss / 2 for loss in doubled_losses], rel=1e-12
    )
