"""Compare and blend ensembles on the impressions they have in common."""

from __future__ import annotations

from operator import add, mul

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.metrics import (
    NotConvergedError,
    clip_probability,
    row_log_loss,
)
from clickloom.plans.reshape import literal_array, create_local_df
from clickloom.plans.scratch import materialize

# Stop once the loss is provably within this relative tolerance of the optimum.
_TOLERANCE = 1e-6
_MAX_STEPS = 100
_STEP_SIZES = (1.0, 0.9, 0.5, 0.2, 0.05, 0.005)


def list_run_names(scores_df: DataFrame) -> list[str]:
    """Return the distinct run names, sorted by code point."""
    return sorted(
        row["run_name"] for row in scores_df.select("run_name").distinct().collect()
    )


def _loss(probability: Column) -> Column:
    return row_log_loss(F.col("click"), probability)


def _collect_by_run(value: Column) -> Column:
    """Aggregate a group into an array of ``(run_name, value)`` structs sorted by run name."""
    return F.sort_array(F.collect_list(F.struct("run_name", value.alias("value"))))


def compute_paired_differences(matched_df: DataFrame) -> DataFrame:
    """Compute each run pair's mean loss difference and its standard error on their common IDs.

    Run pairs are generated per ID and partially aggregated before they are shuffled.
    """
    first_loss = F.col("first.value")
    second_loss = F.col("second.value")
    difference = first_loss - second_loss
    return (
        matched_df.groupBy("instance_id")
        .agg(_collect_by_run(_loss(F.col("predicted_score"))).alias("losses"))
        .select("losses", F.posexplode("losses").alias("place", "first"))
        .withColumn(
            "second", F.explode(F.slice("losses", F.col("place") + 2, F.size("losses")))
        )
        .withColumns(
            {
                "first_run": F.col("first.run_name"),
                "second_run": F.col("second.run_name"),
            }
        )
        .groupBy("first_run", "second_run")
        .agg(
            F.count("*").alias("n_ids"),
            F.avg(first_loss).alias("first_loss"),
            F.avg(second_loss).alias("second_loss"),
            F.avg(difference).alias("mean_diff"),
            (F.stddev_samp(difference) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def find_best_blend(matched_df: DataFrame, run_names: list[str]) -> DataFrame:
    """Find the blend weights that minimise log loss on the IDs scored by every run.

    ``run_names`` must be sorted by code point. Each iteration collects one value per pair of runs.
    """
    schema = "run_name string, weight double, n_ids bigint, run_loss double, blend_loss double"
    scores_df = materialize(
        matched_df.where(F.col("run_name").isin(run_names))
        .groupBy("instance_id", "click")
        .agg(_collect_by_run(F.col("predicted_score"))["value"].alias("scores"))
        .where(F.size("scores") == len(run_names))
        .drop("instance_id")
    )
    n_ids = scores_df.count()
    if n_ids == 0:
        return create_local_df(matched_df.sparkSession, [], schema)
    run_losses = scores_df.agg(
        Summarizer.mean(array_to_vector(F.transform("scores", _loss)))
    ).first()[0]
    weights, blend_loss = _minimise(scores_df, len(run_names))
    report_rows = [
        (run_name, float(weight), n_ids, float(run_loss), blend_loss)
        for run_name, weight, run_loss in zip(run_names, weights, run_losses)
    ]
    return create_local_df(matched_df.sparkSession, report_rows, schema)


def _blend(weights: np.ndarray) -> Column:
    terms = F.zip_with("scores", literal_array(weights.tolist(), "double"), mul)
    return F.aggregate(terms, F.lit(0.0), add)


def _minimise(df: DataFrame, n_runs: int) -> tuple[np.ndarray, float]:
    """Run Newton's method on the simplex, with two aggregations per iteration."""

    def select_best_weights(candidates: list[np.ndarray]) -> tuple[np.ndarray, float]:
        blends = {f"blend_{i}": _blend(weights) for i, weights in enumerate(candidates)}
        losses = (
            df.withColumns(blends)
            .agg(*(F.avg(_loss(F.col(b))) for b in blends))
            .first()
        )
        return min(zip(candidates, losses), key=lambda pair: pair[1])

    weights, loss = select_best_weights([np.full(n_runs, 1 / n_runs)])
    for _ in range(_MAX_STEPS):
        gradient, hessian = _gradient_and_hessian(df, weights)
        # The loss is convex, so the Frank-Wolfe duality gap bounds any further improvement.
        if gradient @ weights - gradient.min() <= _TOLERANCE * loss:
            return weights, loss
        direction = _minimise_quadratic(weights, gradient, hessian) - weights
        new_weights, new_loss = select_best_weights(
            [weights + size * direction for size in _STEP_SIZES]
        )
        if new_loss >= loss:
            return weights, loss
        weights, loss = new_weights, new_loss
    raise NotConvergedError(f"the blend still improves after {_MAX_STEPS} steps")


def _gradient_and_hessian(
    df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def likelihood(probability: Column) -> Column:
        p = clip_probability(probability)
        return F.when(F.col("click") == 1, p).otherwise(1 - p)

    ratios = F.transform(
        "scores", lambda score: likelihood(score) / likelihood(F.col("blended"))
    )
    products = array_to_vector(F.transform("ratios", lambda x: x * F.col("ratio")))
    run_stats_df = (
        df.withColumn("blended", _blend(weights))
        .withColumn("ratios", ratios)
        .select("ratios", F.posexplode("ratios").alias("run_no", "ratio"))
        .groupBy("run_no")
        .agg(F.avg("ratio"), Summarizer.mean(products))
    )
    _, mean_ratios, hessian_rows = zip(*sorted(run_stats_df.collect()))
    return -np.array(mean_ratios), np.array([row.toArray() for row in hessian_rows])


def _minimise_quadratic(
    initial_weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimise the local quadratic model on the simplex by pairwise coordinate descent."""
    weights = initial_weights.copy()
    for _ in range(100 * len(initial_weights)):
        model_grad = gradient + hessian @ (weights - initial_weights)
        src = np.argmax(np.where(weights > 0, model_grad, -np.inf))
        dest = np.argmin(model_grad)
        curvature = hessian[src, src] + hessian[dest, dest] - 2 * hessian[src, dest]
        delta = min(
            weights[src], (model_grad[src] - model_grad[dest]) / max(curvature, 1e-12)
        )
        weights[src] -= delta
        weights[dest] += delta
    return weights
