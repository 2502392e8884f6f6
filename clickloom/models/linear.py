"""Logistic regression click model: the cheap baseline that boosted trees should beat.

MLlib's solver collects eight bytes per feature per iteration and needs hundreds of iterations on
nearly collinear indicators. This solver also uses L-BFGS, but is preconditioned with the Gram
matrix of the frequent features and collects two bytes per feature. Spark sums losses and gradients
in full precision over every row, so the optimum is the same. Scoring is delegated to MLlib.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.metrics import NotConvergedError
from clickloom.functions.values import is_clicked
from clickloom.functions.vectors import vector_cells
from clickloom.models import row_blocks

_MAX_STEPS = 1000

# Stop when the last _HISTORY_SIZE steps improve the loss by at most _TOLERANCE * initial loss.
_HISTORY_SIZE = 20
_TOLERANCE = 1e-7

# Relative improvements below this are indistinguishable from rounding error in the summed loss.
_ROUNDING_TOLERANCE = 1e-13

# The preconditioner's Gram matrix covers this many frequent columns and groups of rare columns.
# Both affect only the number of iterations.
_FREQUENT_COLUMNS = 2048
_RARE_COLUMN_GROUPS = 256

Preconditioner = Callable[[np.ndarray], np.ndarray]


def score_with_logistic_regression(
    training_df: DataFrame, scoring_df: DataFrame, l2: float = 5.0
) -> DataFrame:
    """Fit a logistic regression on the unscaled sparse features and score ``scoring_df``.

    The model minimises the summed log loss plus ``l2 / 2`` times the squared weights; the
    intercept is not regularised. The result is empty unless the training data has both classes.
    """
    vector = F.unwrap_udt("features")
    is_valid_label = F.col("label").isin(0, 1)
    size = F.ifnull(vector["size"], F.size(vector["values"]))
    aggregates = (
        F.count("*"),
        F.count_if(is_clicked()),
        F.count_if(is_valid_label),
        F.max(size),
    )
    n_rows, n_clicks, n_valid, n_features = training_df.agg(*aggregates).first()
    if not 0 < n_clicks < n_rows:
        return scoring_df.limit(0).withColumn(
            "predicted_score", F.lit(None).cast("double")
        )
    if n_valid < n_rows or l2 < 0:
        raise ValueError("training labels must be 0 or 1, and l2 must not be negative")
    weights = _fit(training_df, n_features + 1, n_clicks / n_rows, l2)
    scored_df = _build_model(training_df.sparkSession, weights).transform(scoring_df)
    click_probability = vector_to_array("probability")[1].alias("predicted_score")
    return scored_df.select(*scoring_df.columns, click_probability)


def _build_model(spark: SparkSession, weights: np.ndarray) -> LogisticRegressionModel:
    """Build an MLlib model from ``weights`` using a constructor only available in Scala."""
    coefficients = _py2java(spark.sparkContext, DenseVector(weights[1:]))
    jvm_class = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    return LogisticRegressionModel(
        jvm_class("linear_click_model", coefficients, float(weights[0]))
    )


def _fit(
    training_df: DataFrame, n_weights: int, click_rate: float, l2: float
) -> np.ndarray:
    """Fit the model and return the intercept followed by the feature weights."""
    sparse_df = training_df.select("label", *vector_cells("features"))
    packed = sparse_df.mapInArrow(row_blocks.pack_blocks, "block binary").rdd
    blocks = packed.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        sum_sq = _collect_sums(blocks, partial(row_blocks.sum_squares, n_weights))
        if not np.isfinite(sum_sq).all():
            raise ValueError("features must be finite")
        groups = blocks.context.broadcast(_group_columns(sum_sq))
        precond = _build_preconditioner(
            blocks, groups, sum_sq, click_rate * (1 - click_rate), l2
        )
        initial_weights = np.zeros(n_weights)
        initial_weights[0] = math.log(click_rate / (1 - click_rate))
        return _minimise(
            partial(_loss_and_gradient, blocks, groups, l2), precond, initial_weights
        )
    finally:
        blocks.unpersist()


def _reduce_slices(blocks: RDD, sum_fn: Callable) -> RDD:
    return blocks.mapPartitions(sum_fn).reduceByKey(
        add, math.isqrt(blocks.getNumPartitions()) | 1
    )


def _collect_sums(blocks: RDD, sum_fn: Callable) -> np.ndarray:
    return np.concatenate(
        [part for _, part in sorted(_reduce_slices(blocks, sum_fn).collect())]
    )


def _group_columns(sum_sq: np.ndarray) -> np.ndarray:
    """Assign a group ID to the intercept, each frequent column and each range of rare columns."""
    is_frequent = np.zeros(len(sum_sq), bool)
    is_frequent[[0, *np.argsort(-sum_sq, kind="stable")[:_FREQUENT_COLUMNS]]] = True
    rank = np.cumsum(is_frequent)
    group_keys = np.where(
        is_frequent, rank, -(rank * _RARE_COLUMN_GROUPS // _FREQUENT_COLUMNS)
    )
    return np.unique(group_keys, return_inverse=True)[1]


def _build_preconditioner(
    blocks: RDD,
    groups: Broadcast[np.ndarray],
    sum_sq: np.ndarray,
    variance: float,
    l2: float,
) -> Preconditioner:
    """Approximate the intercept-only inverse Hessian: dense across groups, diagonal within."""
    group_ids = groups.value
    sizes = np.bincount(groups.value)
    hessian = np.zeros((len(sizes), len(sizes)))
    upper_indices = np.triu_indices(len(sizes))
    gram_upper = _collect_sums(blocks, partial(row_blocks.sum_products, groups))
    hessian[upper_indices] = hessian.T[upper_indices] = variance * gram_upper
    # Keep the Hessian invertible with all-zero or duplicate columns, even when l2 is 0.
    ridge = l2 or 1e-6
    hessian[np.diag_indices(len(sizes))] += ridge * sizes + 1e-10 * hessian.diagonal()
    inverse = np.linalg.inv(hessian)
    inv_diag = (sizes[group_ids] > 1) / (variance * sum_sq + ridge)
    return (
        lambda vector: (inverse @ np.bincount(group_ids, vector))[group_ids]
        + inv_diag * vector
    )


def _loss_and_gradient(
    blocks: RDD, groups: Broadcast[np.ndarray], l2: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the regularised loss and gradient over all rows, with exact per-group sums."""
    bc_weights = blocks.context.broadcast(weights)
    try:
        summed = _reduce_slices(blocks, partial(row_blocks.sum_gradients, bc_weights))
        slices = summed.map(
            partial(row_blocks.finish_gradient, bc_weights, groups, l2)
        ).collect()
    finally:
        bc_weights.destroy()
    group_ids = groups.value
    sizes = np.bincount(groups.value)
    gradient = np.zeros(len(weights))
    group_sums = np.zeros(len(sizes))
    for start, loss, (nonzero_groups, exact_sums), scale, quantised in slices:
        gradient[start : start + len(quantised)] = scale * quantised.astype(float)
        group_sums[nonzero_groups] += exact_sums
    gradient += ((group_sums - np.bincount(group_ids, gradient)) / sizes)[group_ids]
    return loss + l2 / 2 * (weights[1:] @ weights[1:]), gradient


def _minimise(
    objective: Callable, precond: Preconditioner, weights: np.ndarray
) -> np.ndarray:
    """Run preconditioned L-BFGS from ``weights`` with a backtracking line search."""
    loss, gradient = objective(weights)
    losses = [loss]
    history = deque(maxlen=_HISTORY_SIZE)
    step = -precond(gradient)
    for _ in range(_MAX_STEPS):
        expected_decrease = -(step @ gradient)
        if expected_decrease <= _ROUNDING_TOLERANCE * losses[0]:
            return weights
        new_loss, new_gradient = objective(weights + step)
        if (decrease := loss - new_loss) < 1e-4 * expected_decrease:
            step *= max(expected_decrease / (2 * (expected_decrease - decrease)), 0.1)
            continue
        grad_diff = new_gradient - gradient
        if (curvature := step @ grad_diff) > 0:
            history.append(
                (step.astype(np.float32), grad_diff.astype(np.float32), curvature)
            )
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
        if (
            len(losses) > _HISTORY_SIZE
            and losses[-_HISTORY_SIZE] - loss <= _TOLERANCE * losses[0]
        ):
            return weights
        step = _compute_lbfgs_step(gradient, history, precond)
    raise NotConvergedError(f"the linear model still improves after {_MAX_STEPS} steps")


def _compute_lbfgs_step(
    gradient: np.ndarray, history: Sequence[tuple], precond: Preconditioner
) -> np.ndarray:
    """Compute the quasi-Newton step with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    direction = precond(direction)
    if history:
        _, grad_diff, curvature = history[-1]
        direction *= curvature / (grad_diff @ precond(grad_diff))
    for step, grad_diff, curvature in history:
        direction += (alphas.pop() - grad_diff @ direction / curvature) * step
    return direction
