"""Streaming queries that each run until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.saved_model import train_model
from clickloom.plans.scratch import new_scratch_path
from clickloom.schema import SCORE_LOG, TRAIN_LOG
from clickloom.settings import (
    BASE_FEATURES,
    SAVED_MODEL_BOOSTING,
    SCORING_FEATURES,
    RatePair,
)
from clickloom.sources.tables import read_table, stream_table
from clickloom.streaming import scores, serving, traffic
from clickloom.streaming.sink import Sink


def stream_pooled_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the pooled click rate per advertiser and ad slot."""
    sink = Sink(new_scratch_path(spark, "pooled-rates"))
    pair = RatePair("advert_id", "inner_slot_id")
    traffic.track_pair_counts(
        stream_table(spark, sf_dir, TRAIN_LOG), sink, pair
    ).awaitTermination()
    return traffic.read_current_rates(spark, sink, pair)


def stream_recent_pair_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pooled click rates per campaign and app category in 24h windows sliding by 6h."""
    sink = Sink(new_scratch_path(spark, "recent-rates"))
    pair = RatePair("campaign_id", "app_cate_id")
    log_stream = stream_table(spark, sf_dir, TRAIN_LOG)
    traffic.track_recent_pair_counts(log_stream, sink, pair).awaitTermination()
    return traffic.read_current_rates(spark, sink, pair).drop("src_rows", "src_clicks")


def stream_hourly_slot_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute impression counts and click rate per ad slot and event-time hour."""
    sink = Sink(new_scratch_path(spark, "hourly-ctr"))
    traffic.track_hourly_ctr(
        stream_table(spark, sf_dir, TRAIN_LOG), sink
    ).awaitTermination()
    return sink.read(spark)


def stream_tag_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tag vocabulary incrementally, adding each tag once it reaches 20 impressions."""
    sink = Sink(new_scratch_path(spark, "vocabulary"))
    log_stream = stream_table(spark, sf_dir, TRAIN_LOG)
    traffic.track_vocabulary(
        log_stream, sink, SCORING_FEATURES.min_tag_rows
    ).awaitTermination()
    return sink.read(spark)


def stream_new_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect ads, slots, devices and other categorical values not seen in the training log."""
    sink = Sink(new_scratch_path(spark, "new-values"))
    log_stream = stream_table(spark, sf_dir, SCORE_LOG)
    train_df = read_table(spark, sf_dir, TRAIN_LOG)
    traffic.track_new_values(log_stream, sink, train_df).awaitTermination()
    return sink.read(spark)


def stream_rate_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich incoming impressions with pooled click rates computed from the training log."""
    sink = Sink(new_scratch_path(spark, "rate-features"))
    log_stream = stream_table(spark, sf_dir, SCORE_LOG)
    train_df = read_table(spark, sf_dir, TRAIN_LOG)
    serving.enrich_with_rates(log_stream, sink, train_df).awaitTermination()
    return sink.read(spark)


def stream_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model, then use it to score incoming impressions."""
    sink = Sink(new_scratch_path(spark, "live-scores"))
    model_dir = new_scratch_path(spark, "live-model")
    train_df = read_table(spark, sf_dir, TRAIN_LOG)
    train_model(spark, train_df, model_dir, BASE_FEATURES, SAVED_MODEL_BOOSTING)
    log_stream = stream_table(spark, sf_dir, SCORE_LOG)
    serving.score_impression_stream(log_stream, sink, model_dir).awaitTermination()
    return sink.read(spark)


def stream_fold_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each ensemble score as soon as all five fold scores have arrived."""
    sink = Sink(new_scratch_path(spark, "released-scores"))
    scores.emit_ensemble_scores(
        stream_table(spark, sf_dir, "shadow_scores"), sink
    ).awaitTermination()
    return sink.read(spark)


def stream_score_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly log loss per run from a stream-stream join of scores and clicks."""
    sink = Sink(new_scratch_path(spark, "score-monitor"))
    log_stream = stream_table(spark, sf_dir, TRAIN_LOG)
    score_stream = stream_table(spark, sf_dir, "shadow_scores")
    skewed_ids = scores.find_skewed_ids(read_table(spark, sf_dir, TRAIN_LOG))
    scores.monitor_scores(
        score_stream, log_stream, sink, crowded=skewed_ids
    ).awaitTermination()
    return scores.read_hourly_losses(spark, sink)
