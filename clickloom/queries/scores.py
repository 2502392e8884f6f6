"""Queries that average, export and evaluate the fold scores of previous ensemble runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import blending, evaluation
from clickloom.operators.recalibration import fit_calibration_params
from clickloom.plans.scratch import new_scratch_path
from clickloom.schema import TRAIN_LOG
from clickloom.sources.score_files import read_run_scores, write_run_scores
from clickloom.sources.tables import read_table

SEGMENT_COLUMNS = ("advert_id", "app_cate_id", "inner_slot_id")


def _load_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "shadow_scores")


def _load_matched_scores(
    spark: SparkSession, sf_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    train_df = read_table(spark, sf_dir, TRAIN_LOG)
    return evaluation.get_matched_scores(
        _load_scores(spark, sf_dir), train_df, extra_columns
    )


def _list_run_names(spark: SparkSession, sf_dir: str) -> list[str]:
    return blending.list_run_names(
        evaluation.filter_valid_scores(_load_scores(spark, sf_dir))
    )


def export_ensemble_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each ensemble's mean scores to timestamped CSV and read them back."""
    ensemble_df = evaluation.average_fold_scores(_load_scores(spark, sf_dir))
    return read_run_scores(
        spark, write_run_scores(ensemble_df, new_scratch_path(spark, "exports"))
    )


def fold_score_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean predicted probability per fold model and ensemble as a sanity check."""
    return evaluation.compute_mean_scores(
        evaluation.average_fold_scores(_load_scores(spark, sf_dir))
    )


def align_scores_with_truth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join ensemble scores to ground-truth clicks, with a status explaining unmatched scores."""
    ensemble_df = evaluation.average_fold_scores(_load_scores(spark, sf_dir))
    joined_df = evaluation.join_ground_truth(
        ensemble_df, read_table(spark, sf_dir, TRAIN_LOG)
    )
    return joined_df.select(
        "run_name", "instance_id", "n_folds", "predicted_score", "click", "status"
    )


def ensemble_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ensemble's log loss, click rate, mean score and constant-baseline loss."""
    return evaluation.compute_run_losses(_load_matched_scores(spark, sf_dir))


def fold_model_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log loss and exact AUC of each fold model, with each run's mean loss."""
    return evaluation.compute_fold_metrics(_load_matched_scores(spark, sf_dir))


def segment_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ensemble log loss by advertiser, app category and ad slot to find weak segments."""
    return evaluation.compute_segment_losses(
        _load_matched_scores(spark, sf_dir, SEGMENT_COLUMNS), SEGMENT_COLUMNS
    )


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted probability with observed click rate in ten equal-width score buckets."""
    return evaluation.build_calibration_table(_load_matched_scores(spark, sf_dir))


def compare_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run pair's mean loss difference and its standard error on shared impressions."""
    return blending.compute_paired_differences(_load_matched_scores(spark, sf_dir))


def blend_run_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the weighted average of all ensembles that minimizes log loss."""
    return blending.find_best_blend(
        _load_matched_scores(spark, sf_dir), _list_run_names(spark, sf_dir)
    )


def recalibrate_run_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an intercept and slope per ensemble to calibrate its scores to observed clicks."""
    return fit_calibration_params(_load_matched_scores(spark, sf_dir))
