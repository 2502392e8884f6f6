"""Streaming jobs over per-fold scores: ensemble scoring and loss monitoring."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.clock import SECONDS_PER_HOUR, floor_to_period
from clickloom.functions.metrics import row_log_loss
from clickloom.operators.evaluation import filter_valid_scores
from clickloom.operators.prepare import filter_known_clicks
from clickloom.plans.reshape import literal_map
from clickloom.settings import FOLDS
from clickloom.streaming.sink import Sink

_MONITOR_KEY = ("run_name", "hour_start")
_NUM_SALTS = 4


def emit_ensemble_scores(
    scores: DataFrame, sink: Sink, folds: int = FOLDS
) -> StreamingQuery:
    """Append each impression's mean score exactly once, when all of its fold scores have arrived.

    The state holds one row per run and id, with each fold's score and the batch it first arrived
    in. A later duplicate updates the row in a batch newer than all of those, so it emits nothing.
    """

    def min_per_fold(column: str) -> list[Column]:
        return [
            F.min(F.when(F.col("fold") == fold, F.col(column))) for fold in range(folds)
        ]

    has_new_fold = F.array_max(F.array(*min_per_fold("batch_time"))) == F.max(
        "batch_time"
    )
    ensemble_scores = (
        filter_valid_scores(scores, folds)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("run_name", "instance_id")
        .agg(
            (sum(min_per_fold("score")) / folds).alias("predicted_score"),
            has_new_fold.alias("has_news"),
        )
        .where(F.col("predicted_score").isNotNull() & F.col("has_news"))
        .drop("has_news")
    )
    return sink.write(ensemble_scores, "update")


def find_skewed_ids(log: DataFrame, salts: int = _NUM_SALTS) -> dict[int, int]:
    """Return the required salt count for each id in a static log that needs more than ``salts``.

    Each such id exceeds one task's share of the rows, so there are fewer skewed ids than shuffle
    partitions.
    """
    n_buckets = salts * int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_salts = F.ceil(
        F.count("*") * n_buckets / max(log.count(), n_buckets)
    ).alias("needed")
    return dict(
        log.groupBy("instance_id")
        .agg(required_salts)
        .where(F.col("needed") > salts)
        .collect()
    )


def monitor_scores(
    scores: DataFrame,
    log: DataFrame,
    sink: Sink,
    salts: int = _NUM_SALTS,
    crowded: Mapping[int, int] | None = None,
    folds: int = FOLDS,
) -> StreamingQuery:
    """Join fold scores to labelled impressions, in either arrival order, and maintain hourly sums.

    Each id's log rows are salted across ``salts`` join keys, and its few scores are replicated to
    each key. ``crowded``, from :func:`find_skewed_ids`, overrides the salt count for skewed ids,
    which can spread them across the whole cluster. The state depends on both settings, so they are
    persisted on the first start and reused on restart.
    """
    requested_config = json.dumps([salts, list((crowded or {}).items())])
    salts, salt_overrides = json.loads(
        sink.note(log.sparkSession, "salts", requested_config)
    )
    salts_for_id = literal_map(dict(salt_overrides)).cast("map<bigint, int>")[
        F.col("instance_id")
    ]
    n_salts = F.coalesce(salts_for_id, F.lit(salts))
    labels = filter_known_clicks(log).select(
        "instance_id",
        F.pmod(F.hash("row_no"), n_salts).alias("salt"),
        floor_to_period(SECONDS_PER_HOUR).alias("hour_start"),
        "click",
    )
    replicated_scores = (
        filter_valid_scores(scores, folds)
        .dropDuplicates(["run_name", "instance_id", "fold"])
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )

    def merge_with_stored_totals(batch_df: DataFrame) -> DataFrame:
        batch_sums = batch_df.groupBy(*_MONITOR_KEY).agg(
            F.count("*").alias("n_matches"),
            F.sum("click").alias("click_sum"),
            F.sum("score").alias("score_sum"),
            F.sum(row_log_loss(F.col("click"), F.col("score"))).alias("loss_sum"),
        )
        table = sink.table(log.sparkSession)
        if not table.progress():
            return batch_sums
        sum_exprs = (
            F.sum(name).alias(name)
            for name in batch_sums.columns
            if name not in _MONITOR_KEY
        )
        return (
            batch_sums.unionByName(table.read()).groupBy(*_MONITOR_KEY).agg(*sum_exprs)
        )

    joined_df = replicated_scores.join(labels, ["instance_id", "salt"])
    return sink.write(joined_df, "append", _MONITOR_KEY, merge_with_stored_totals)


def read_hourly_losses(spark: SparkSession, sink: Sink) -> DataFrame:
    """Return the click rate, mean score and log loss per run and hour from a monitor's sink."""
    metric_to_sum = {
        "base_rate": "click_sum",
        "mean_score": "score_sum",
        "log_loss": "loss_sum",
    }
    return sink.read(spark).select(
        *_MONITOR_KEY,
        "n_matches",
        *(
            (F.col(total) / F.col("n_matches")).alias(name)
            for name, total in metric_to_sum.items()
        ),
    )
