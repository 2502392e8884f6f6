"""Check held-out accuracy, gradients against finite differences, and hand-computed thresholds."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pytest import approx

from clickloom.llm import convnet, toxicity
from clickloom.llm.queries import toxicity_scores
from clickloom.plans.reshape import create_local_df
from tests.llm.made_up import (
    TOXIC_WORDS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_texts(count: int, seed: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    labels = (np.arange(count) % 5 == 0).astype(int)
    parts = (
        [
            generate_text(rng, 20),
            *rng.sample(TOXIC_WORDS, 3 * label),
            generate_text(rng, 20),
        ]
        for label in labels
    )
    return [" ".join(rng.sample(words, len(words))) for words in parts], labels


@pytest.fixture(scope="module")
def labelled(spark):
    texts, labels = make_labelled_texts(150, seed=1)
    label_rows = [
        *enumerate(labels.tolist(), 100),
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
    ]
    docs = add_conflicting_columns(documents(spark, make_document_rows(texts)))
    return toxicity.label_documents(
        docs, add_conflicting_columns(create_local_df(spark, label_rows, LABEL_SCHEMA))
    )


@pytest.fixture(scope="module")
def random_weights() -> convnet.Weights:
    rng = np.random.default_rng(0)
    weights = convnet.train([], np.zeros(0, int))
    weights["embeddings"] = rng.normal(0, 0.1, weights["embeddings"].shape)
    weights["embeddings"][convnet.NUM_BUCKETS] = 0
    return {name: values.astype(float) for name, values in weights.items()}


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scores = toxicity_scores(spark, medium_dir).toPandas()
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    assert scores["doc_id"].is_unique and scores["score"].between(0, 1).all()
    assert (scores["predicted"] == (scores["score"] >= 0.7)).all()
    positive_rate = (
        scores.query("held_out").merge(labels).groupby("toxic")["predicted"].mean()
    )
    assert positive_rate[1] > 0.8 and positive_rate[0] < 0.03


def test_multi_word_filters_learn_word_order():
    rng = random.Random(2)
    labels = np.arange(4400) % 2
    phrases = ("dog hot", "hot dog")
    texts = convnet.hash_word_buckets(
        [
            f"{generate_text(rng, 4)} {phrases[y]} {generate_text(rng, 4)}"
            for y in labels
        ]
    )
    weights = convnet.train(texts[:4000], labels[:4000])
    assert (
        np.mean((convnet.predict(weights, texts[4000:]) > 0.5) == labels[4000:]) > 0.95
    )


def test_gradients_match_finite_differences(random_weights):
    texts, labels = make_labelled_texts(6, seed=3)
    texts = convnet.hash_word_buckets(texts)
    weights = random_weights
    gradients, buckets, word_gradients = convnet.compute_gradients(
        weights, texts, labels
    )
    gradients["embeddings"] = np.zeros_like(weights["embeddings"])
    np.add.at(gradients["embeddings"], buckets, word_gradients[..., None, :])
    for name, gradient in gradients.items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        losses = []
        for sign in (1, -1):
            p = convnet.predict(weights | {name: weights[name] + sign * step}, texts)
            losses.append(-np.log(np.where(labels, p, 1 - p)).mean())
        assert (losses[0] - losses[1]) / 2 == approx(
            (gradient * step).sum(), rel=0.02
        ), name


def test_scores_are_independent_of_chunking_and_batching(random_weights, monkeypatch):
    texts = convnet.hash_word_buckets(
        ["", "one", *make_labelled_texts(5, seed=4)[0], "!"]
    )
    unbatched_scores = [convnet.predict(random_weights, [text])[0] for text in texts]
    monkeypatch.setattr(convnet, "_CHUNK_WORDS", 7)
    assert convnet.predict(random_weights, texts) == approx(unbatched_scores, rel=1e-5)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, labelled):
    rows = [
        *EDGE_CASE_ROWS,
        (7, f"{LONG_TEXT} {' '.join(TOXIC_WORDS).upper()}!", None, None, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    scored_rows = toxicity.detect_toxicity(docs, labelled, keep=docs.columns).collect()
    assert [tuple(row[:5]) for row in scored_rows] == rows
    assert [row.doc_id for row in scored_rows if row.rejected] == [7]
    assert scored_rows[0].score == scored_rows[1].score < 0.2
    assert {(row.threshold, row["a.b`c"]) for row in scored_rows} == {(0.7, "extra")}


def test_rejects_no_documents_without_labels(spark, labelled):
    docs = documents(spark, make_document_rows(TOXIC_WORDS))
    empty_df = labelled.limit(0)
    assert not any(
        row.rejected for row in toxicity.detect_toxicity(docs, empty_df).collect()
    )
    assert toxicity.detect_toxicity(docs.limit(0), empty_df).isEmpty()


def test_training_sample_respects_max_rows_and_max_chars(labelled, monkeypatch):
    assert dict(labelled.groupBy("toxic").count().collect()) == {0: 120, 1: 30}
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels, seed: np.bincount(labels).tolist()
    )
    assert toxicity.fit_classifier(labelled, max_rows=80) == [40, 30]
    assert toxicity.fit_classifier(labelled, max_chars=1200) == [2, 2]


def test_calibrated_thresholds_minimise_errors_per_language(spark):
    rows = [
        ("de", 1, 0.42),
        ("de", 0, 0.1),
        ("fr", 1, 0.99),
        ("fr", 0, 0.82),
        ("en", 0, 0.1),
    ] * 9
    scored_df = create_local_df(
        spark, [*rows, ("es", 1, 0.2)], "lang string, toxic int, score double"
    )
    expected = {"de": 0.4, "fr": 0.85, "en": 0.7, "es": 0.7}
    assert dict(toxicity.calibrate_thresholds(scored_df).collect()) == expected
