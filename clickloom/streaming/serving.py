"""Streaming enrichment and scoring of impressions with rates and models fit on a training log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.jobs.saved_model import load_scorer
from clickloom.operators.dictionary import get_first_seen_makes, with_make_bucket
from clickloom.operators.prepare import (
    clean_impressions,
    with_log_metadata,
    select_spec_columns,
)
from clickloom.operators.rates import lookup_rate, melt_pairs, pooled_ctr
from clickloom.settings import RATE_PAIRS, FeatureSpec, RatePair
from clickloom.streaming.sink import Sink


def enrich_with_rates(
    log: DataFrame,
    sink: Sink,
    training_log: DataFrame,
    pairs: Sequence[RatePair] = RATE_PAIRS,
) -> StreamingQuery:
    """Append one row per impression and pair, with the rate from the static training log."""
    training_df = clean_impressions(with_log_metadata(training_log))
    makes = get_first_seen_makes(training_df)
    rates = pooled_ctr(with_make_bucket(training_df, makes), pairs)

    def with_rates(batch_df: DataFrame) -> DataFrame:
        pairs_df = melt_pairs(
            with_make_bucket(batch_df, makes), pairs, keep=["row_no", "instance_id"]
        )
        return lookup_rate(pairs_df, rates).select(
            "row_no", "pair_no", "instance_id", "rate"
        )

    # Column pruning does not cross foreachBatch, so drop unused columns from the stream itself.
    pruned_df = select_spec_columns(
        clean_impressions(with_log_metadata(log)), FeatureSpec(rate_pairs=tuple(pairs))
    )
    return sink.write(pruned_df, "append", per_batch=with_rates)


def score_impression_stream(
    log: DataFrame, sink: Sink, model_dir: str
) -> StreamingQuery:
    """Append each impression's click probability from a saved model.

    The model version is pinned on the first start, so restarts use it even if a newer one exists.
    """
    spark = log.sparkSession
    scorer = load_scorer(spark, model_dir)
    if (
        pinned_version := sink.note(spark, "model_version", scorer.version)
    ) != scorer.version:
        scorer = load_scorer(spark, model_dir, pinned_version)
    return sink.write(log, "append", per_batch=scorer.score)
