"""Platt scaling: logistic calibration of each ensemble's log odds."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickloom.functions.metrics import (
    CLIP_EPSILON,
    NotConvergedError,
    logit,
    row_log_loss,
    sigmoid,
)
from clickloom.operators.evaluation import log_loss
from clickloom.plans.reshape import create_local_df
from clickloom.plans.scratch import materialize

# Once the slope exceeds 1, clipping caps the loss for scores of exactly 0 or 1, which can create
# a second local minimum. Start one search on each side of that boundary.
_INITIAL_SLOPES = (0.0, 1.5)
_TOLERANCE = 1e-7
_MAX_PASSES = 80


@dataclass
class _NewtonSearch:
    """The state of one damped Newton search for a run's ``(intercept, slope)``."""

    run: str
    best: np.ndarray
    step: np.ndarray
    loss: float = math.inf
    promised_gain: float = math.inf

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    @property
    def finished(self) -> bool:
        return self.promised_gain < _TOLERANCE * self.loss

    def advance(self, trial_result: Row) -> None:
        if trial_result["loss"] >= self.loss:
            self.step, self.promised_gain = self.step / 4, self.promised_gain / 4
            return
        self.best, self.loss = self.trial, trial_result["loss"]
        gradient = np.array(trial_result["gradient"])
        self.step = (
            -np.linalg.pinv(np.reshape(trial_result["hessian"], (2, 2))) @ gradient
        )
        self.promised_gain = -gradient @ self.step


def fit_calibration_params(matched_df: DataFrame) -> DataFrame:
    """Fit the intercept and slope that minimise calibrated log loss for each run with both classes.

    Both are null if the run's scores separate the classes, because no minimum exists in that case.
    All runs are fitted together, with one aggregation per Newton step.
    """
    log_odds = logit(F.col("predicted_score")).alias("x")
    predictions = materialize(
        matched_df.select("run_name", "click", "predicted_score", log_odds)
    )
    pos_logits, neg_logits = (
        F.when(F.col("click") == click, F.col("x")) for click in (1, 0)
    )
    classes_overlap = (F.min(pos_logits) < F.max(neg_logits)) & (
        F.max(pos_logits) > F.min(neg_logits)
    )
    summaries = (
        predictions.groupBy("run_name")
        .agg(F.count("*"), log_loss(), classes_overlap.alias("overlap"))
        .where(F.col("overlap").isNotNull())
        .collect()
    )

    searches = [
        _NewtonSearch(
            summary["run_name"], best=np.array([0.0, slope]), step=np.zeros(2)
        )
        for summary in summaries
        if summary["overlap"]
        for slope in _INITIAL_SLOPES
    ]
    for _ in range(_MAX_PASSES):
        active_searches = [search for search in searches if not search.finished]
        if not active_searches:
            break
        for result in _evaluate_trial_points(predictions, active_searches):
            active_searches[result["search_no"]].advance(result)
    if unconverged_runs := [search.run for search in searches if not search.finished]:
        raise NotConvergedError(
            f"no correction for {unconverged_runs[0]!r} in {_MAX_PASSES} passes"
        )

    report = []
    for run, n_ids, loss_before, _ in summaries:
        best_search = min(
            (s for s in searches if s.run == run), key=lambda s: s.loss, default=None
        )
        intercept, slope = best_search.best.tolist() if best_search else (None, None)
        report.append(
            (
                run,
                n_ids,
                intercept,
                slope,
                loss_before,
                best_search.loss if best_search else None,
            )
        )
    schema = (
        "run_name string, n_ids bigint, intercept double, slope double, "
        "loss_before double, loss_after double"
    )
    return create_local_df(matched_df.sparkSession, report, schema)


def _evaluate_trial_points(
    predictions: DataFrame, searches: list[_NewtonSearch]
) -> list[Row]:
    """Compute the loss, gradient and Hessian at each search's trial point."""
    trials = create_local_df(
        predictions.sparkSession,
        [(i, search.run, *search.trial.tolist()) for i, search in enumerate(searches)],
        "search_no int, run_name string, intercept double, slope double",
    )
    x, p = F.col("x"), F.col("p")
    is_unclipped = p.between(CLIP_EPSILON, 1 - CLIP_EPSILON)
    error = F.when(is_unclipped, p - F.col("click")).otherwise(0.0)
    variance = p * (1 - p)
    return (
        predictions.join(F.broadcast(trials), "run_name")
        .withColumn("p", sigmoid(F.col("intercept") + F.col("slope") * x))
        .groupBy("search_no")
        .agg(
            F.avg(row_log_loss(F.col("click"), p)).alias("loss"),
            F.array(F.avg(error), F.avg(error * x)).alias("gradient"),
            F.array(*(F.avg(variance * term) for term in (1, x, x, x * x))).alias(
                "hessian"
            ),
        )
        .collect()
    )
