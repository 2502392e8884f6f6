"""Score document toxicity with a convolutional classifier and apply per-language thresholds.

The network is trained on a bounded sample of the labelled documents. Its size is fixed, so it is
broadcast and texts are scored without a shuffle. Thresholds are calibrated on all labelled data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import map_texts
from clickloom.llm.convnet import Weights, predict, train, hash_word_buckets
from clickloom.llm.documents import quoted, text_key, text_or_empty
from clickloom.plans.lookup import lookup_join
from clickloom.plans.scratch import materialize_to_parquet

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 20
# Penalize each 0.1 of deviation as one error, to keep rare languages near the default threshold.
_ERRORS_PER_UNIT = 10


def detect_toxicity(
    docs: DataFrame,
    labelled_docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    **fit_kwargs: int,
) -> DataFrame:
    """Return each row's ``keep`` columns, ``lang``, ``score``, ``threshold`` and ``rejected``.

    ``labelled_docs`` is the output of :func:`label_documents`, and ``fit_kwargs`` are passed to
    :func:`fit_classifier`. Scores depend only on the text, and rows at or above their threshold
    are rejected. Null or unlabelled languages use the default threshold. Empty texts get the same
    score as texts with no informative words, as do all texts if there are no labels. Duplicate
    rows are preserved.
    """
    weights = fit_classifier(labelled_docs, **fit_kwargs)
    thresholds = calibrate_thresholds(
        score_toxicity(labelled_docs, weights, ["lang", "toxic"])
    )
    keep_cols = (
        name
        for name in (*keep, "lang")
        if name.lower() not in ("threshold", "rejected")
    )
    scored_docs = score_toxicity(docs, weights, list(dict.fromkeys(keep_cols)))
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return lookup_join(scored_docs, thresholds, ["lang"], "left").select(
        *map(quoted, scored_docs.columns),
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def label_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize documents with a ``toxic`` label of 0 or 1. Conflicting labels resolve to 1."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), F.col("lang").cast("string")
    )
    derived_cols = {"text_key": text_key(), "n_chars": F.length("text")}
    return materialize_to_parquet(
        lookup_join(texts, doc_labels, ["doc_id"]).withColumns(derived_cols)
    )


def fit_classifier(
    labelled_docs: DataFrame,
    max_rows: int = 6000,
    max_chars: int = 32 * 2**20,
    seed: int = 0,
) -> Weights:
    """Train on distinct, untruncated texts, up to ``max_rows`` and ``max_chars`` in total.

    Each class gets half of each limit and is sampled in text hash order.
    """
    texts, labels = [], []
    for label in (0, 1):
        candidates = labelled_docs.where(
            (F.col("toxic") == label) & (F.col("n_chars") <= max_chars // 2)
        )
        text_lengths = candidates.select("text_key", "n_chars").distinct()
        sampled_rows = text_lengths.orderBy("text_key").take(max_rows // 2)
        running_totals = accumulate(row["n_chars"] for row in sampled_rows)
        sample_keys = [
            row["text_key"]
            for row, total in zip(sampled_rows, running_totals)
            if total <= max_chars // 2
        ]
        if sample_keys:
            sample = (
                candidates.where(F.col("text_key") <= sample_keys[-1])
                .select("text")
                .distinct()
            )
            texts += [
                hash_word_buckets([row["text"]])[0] for row in sorted(sample.collect())
            ]
            labels += [label] * (len(texts) - len(labels))
    return train(texts, np.array(labels, int), seed)


def score_toxicity(
    docs: DataFrame, weights: Weights, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and a ``score`` from 0 to 1 for its full text."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    return map_texts(
        docs,
        lambda texts: [predict(broadcast_weights.value, hash_word_buckets(texts))],
        "score double",
        keep,
    )


def calibrate_thresholds(scored_docs: DataFrame) -> DataFrame:
    """Find the score ``threshold`` per ``lang`` that minimizes errors against ``toxic`` labels.

    Distance from the default is penalized, and remaining ties go to the lower threshold.
    """
    threshold = F.col("step") / _THRESHOLD_STEPS
    is_misclassified = (F.col("score_step") >= F.col("step")) != (F.col("toxic") == 1)
    cost = F.col("errors") + _ERRORS_PER_UNIT * F.abs(threshold - DEFAULT_THRESHOLD)
    return (
        scored_docs.withColumn("score_step", F.floor(F.col("score") * _THRESHOLD_STEPS))
        .groupBy("lang", "toxic", "score_step")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "step")
        .agg(
            F.sum(F.when(is_misclassified, F.col("n_rows")).otherwise(0)).alias(
                "errors"
            )
        )
        .groupBy("lang")
        .agg(F.min_by(threshold, F.struct(F.round(cost, 6), "step")).alias("threshold"))
    )
