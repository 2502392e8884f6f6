"""Average fold model scores and evaluate them against ground-truth click labels.

Input scores are rows of ``(run_name, instance_id, fold, score)``, where a run is one ensemble.
Scores and labels are each deduplicated by ID before the join, so duplicates on either side
cannot cause fan-out or skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.metrics import row_log_loss, total_log_loss
from clickloom.plans.ranking import add_exclusive_prefix_sum
from clickloom.plans.reshape import VALUE_KEY, melt_values
from clickloom.settings import FOLDS

ENSEMBLE_FOLD = -1


def filter_valid_scores(scores_df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Keep rows with a score in [0, 1] and a valid fold index."""
    return scores_df.where(
        F.col("score").between(0, 1) & F.col("fold").between(0, n_folds - 1)
    )


def average_fold_scores(scores_df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Return ``fold_scores`` with their non-null count and mean for each run and ID.

    Each fold maps to one array element, which also deduplicates rows without a second shuffle.
    """
    fold_aggs = [
        F.max(F.when(F.col("fold") == fold, F.col("score"))) for fold in range(n_folds)
    ]
    n_scores = sum(score.isNotNull().cast("int") for score in fold_aggs)
    mean = sum(F.coalesce(score, F.lit(0.0)) for score in fold_aggs) / n_scores
    fold_scores = F.array(*fold_aggs)
    # Clamp the mean so rounding error cannot push it outside the range of the fold scores.
    mean = F.least(F.greatest(mean, F.array_min(fold_scores)), F.array_max(fold_scores))
    return (
        filter_valid_scores(scores_df, n_folds)
        .groupBy("run_name", "instance_id")
        .agg(
            fold_scores.alias("fold_scores"),
            n_scores.alias("n_folds"),
            mean.alias("predicted_score"),
        )
    )


def explode_fold_scores(averaged_df: DataFrame) -> DataFrame:
    """Explode ``fold_scores`` into one row per ``fold`` with a non-null ``score``."""
    exploded_df = averaged_df.select(
        "*", F.posexplode("fold_scores").alias("fold", "score")
    )
    return exploded_df.where(F.col("score").isNotNull())


def extract_ground_truth(log_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return each ID's maximum valid click label, with ``keep_cols`` from its first raw log row."""
    click = F.max(F.when(F.col("click").isin(0, 1), F.col("click"))).alias("click")
    first_values = (F.min_by(column, "row_no").alias(column) for column in keep_cols)
    return log_df.groupBy("instance_id").agg(click, *first_values)


def join_ground_truth(averaged_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Left join the click labels and add a ``status`` of matched, unlabelled or unknown."""
    status = F.when(F.isnull("click"), "unlabelled").otherwise("matched")
    labels_df = extract_ground_truth(log_df).withColumn("status", status)
    return averaged_df.join(labels_df, "instance_id", "left").fillna(
        "unknown", ["status"]
    )


def get_matched_scores(
    scores_df: DataFrame, log_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Join the averaged scores to their click labels, keeping only labelled IDs."""
    labels_df = extract_ground_truth(log_df, keep_cols).where(
        F.col("click").isNotNull()
    )
    return average_fold_scores(scores_df).join(labels_df, "instance_id")


def log_loss(score_col: str = "predicted_score") -> Column:
    """Return an aggregate expression for the mean log loss of ``score_col`` against ``click``."""
    return F.avg(row_log_loss(F.col("click"), F.col(score_col)))


def score_summary_aggregates() -> list[Column]:
    """Return aggregates for click rate, mean score (ideally near the click rate) and log loss."""
    return [
        F.avg("click").alias("base_rate"),
        F.avg("predicted_score").alias("mean_score"),
        log_loss().alias("log_loss"),
    ]


def compute_mean_scores(averaged_df: DataFrame) -> DataFrame:
    """Compute the mean score of each fold model and of each ensemble (reported as fold -1)."""
    scores = F.posexplode(F.array_prepend("fold_scores", F.col("predicted_score")))
    return (
        averaged_df.select("run_name", scores.alias("place", "score"))
        .where(F.col("score").isNotNull())
        .groupBy("run_name", (F.col("place") + ENSEMBLE_FOLD).alias("fold"))
        .agg(F.count("*").alias("n_ids"), F.avg("score").alias("mean_score"))
    )


def compute_run_losses(matched_df: DataFrame) -> DataFrame:
    """Compute each ensemble's log loss and that of a constant click-rate baseline."""
    base_rate = F.col("base_rate")
    return (
        matched_df.groupBy("run_name")
        .agg(F.count("*").alias("n_ids"), *score_summary_aggregates())
        .withColumn("constant_loss", total_log_loss(F.lit(1), base_rate, base_rate))
    )


def compute_segment_losses(
    matched_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute each ensemble's log loss for every value of each segment column."""
    return (
        melt_values(
            matched_df, segment_cols, keep=["run_name", "click", "predicted_score"]
        )
        .groupBy("run_name", *VALUE_KEY)
        .agg(F.count("*").alias("n_ids"), *score_summary_aggregates())
        .withColumnRenamed("category_value", "segment_value")
    )


def compute_fold_metrics(matched_df: DataFrame) -> DataFrame:
    """Compute the log loss and exact ROC AUC of each fold model.

    AUC is derived from the number of negatives below each distinct score; ties count as half.
    """
    model_key = ["run_name", "fold"]
    counts_df = (
        explode_fold_scores(matched_df)
        .groupBy(*model_key, "score")
        .agg(
            F.sum("click").alias("clicked"),
            F.sum(1 - F.col("click")).alias("unclicked"),
        )
    )
    n_pos = F.col("clicked")
    n_neg = F.col("unclicked")
    n_ids = F.sum(n_pos + n_neg)
    u_statistic = F.sum(n_pos * (F.col("unclicked_below") + n_neg / 2))
    return (
        add_exclusive_prefix_sum(
            counts_df, ["score"], "unclicked", "unclicked_below", within=model_key
        )
        .groupBy(*model_key)
        .agg(
            n_ids.alias("n_ids"),
            F.sum(n_pos).alias("n_clicks"),
            (F.sum(total_log_loss(n_pos + n_neg, n_pos, F.col("score"))) / n_ids).alias(
                "log_loss"
            ),
            F.try_divide(u_statistic, F.sum(n_pos).cast("double") * F.sum(n_neg)).alias(
                "auc"
            ),
        )
        .withColumn(
            "run_mean_loss", F.avg("log_loss").over(Window.partitionBy("run_name"))
        )
    )


def build_calibration_table(matched_df: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Compute the mean score and observed click rate per run and equal-width fold score bucket."""
    bucket = F.least(F.floor(F.col("score") * n_buckets), F.lit(n_buckets - 1)).cast(
        "int"
    )
    n_run_scores = F.sum("n_scores").over(Window.partitionBy("run_name"))
    return (
        explode_fold_scores(matched_df)
        .groupBy("run_name", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("n_scores"),
            F.sum("click").alias("n_clicks"),
            F.avg("score").alias("mean_score"),
            F.avg("click").alias("click_rate"),
        )
        .withColumn("score_share", F.col("n_scores") / n_run_scores)
    )
