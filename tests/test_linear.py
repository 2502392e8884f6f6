"""Logistic regression matches MLlib on synthetic data with few steps and compact gradients."""

from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pytest import approx

from clickloom.models.linear import score_with_logistic_regression
from tests.test_models import make_examples_df, collect_ordered_scores


def test_wide_model_fit_collects_two_bytes_per_feature_per_step(spark, monkeypatch):
    rng, stride = np.random.default_rng(7), 3000
    ad_ids = rng.zipf(1.3, 1500) % 90
    matrix = np.column_stack(
        [np.eye(9)[ad_ids // 10], np.eye(90)[ad_ids], rng.normal(size=1500)]
    )
    matrix[:10] = 0
    labels = rng.random(1500) < 0.1 + 0.2 * (ad_ids % 3)
    estimator = LogisticRegression(regParam=5 / 1500, standardization=False, tol=1e-10)
    model = estimator.fit(make_examples_df(spark, matrix, labels).coalesce(1))
    expected = 1 / (
        1 + np.exp(-matrix @ model.coefficients.toArray() - model.intercept)
    )
    payload_sizes, original_collect = [], RDD.collect

    def spy_collect(rdd: RDD) -> list:
        payload_sizes.append(len(pickle.dumps(rows := original_collect(rdd))))
        return rows

    monkeypatch.setattr(RDD, "collect", spy_collect)
    monkeypatch.setattr("clickloom.models.linear._FREQUENT_COLUMNS", 20)
    wide_df = make_examples_df(spark, matrix, labels, stride).repartition(4)
    assert collect_ordered_scores(
        score_with_logistic_regression(wide_df, wide_df)
    ) == approx(expected, abs=1e-4)
    gradient_sizes = payload_sizes[2:]
    assert (
        0 < len(gradient_sizes) < 50
        and max(gradient_sizes) < 2.1 * matrix.shape[1] * stride
    )


def test_fits_dense_collinear_features_without_l2_and_requires_binary_labels(spark):
    samples = [(0, 0), (0, 0), (0, 0), (0, 1), (2, 0), (2, 1), (2, -1)]
    rows = [(i, label, Vectors.dense(x, x, 0)) for i, (x, label) in enumerate(samples)]
    examples = spark.createDataFrame(rows, ["row_no", "label", "features"]).coalesce(1)
    scored_df = score_with_logistic_regression(
        examples.where("label >= 0"), examples, l2=0
    )
    assert collect_ordered_scores(scored_df) == approx([0.25] * 4 + [0.5] * 3, abs=1e-5)
    with pytest.raises(ValueError, match="0 or 1"):
        score_with_logistic_regression(examples, examples)
