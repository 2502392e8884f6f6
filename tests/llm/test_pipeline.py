"""Check each pipeline stage's output on a corpus with edge-case rows and on an empty corpus."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from clickloom.llm.documents import DOCUMENT_COLUMNS
from clickloom.llm.queries import read_documents
from clickloom.plans.scratch import materialize_to_parquet
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def after(spark, medium_dir) -> dict[str, list]:
    """Collect output rows by stage. Each stage receives extra columns with conflicting names."""
    docs = (
        read_documents(spark, medium_dir)
        .where("doc_id > 4")
        .union(documents(spark, EDGE_CASE_ROWS))
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(DOCUMENT_COLUMNS)
        docs = materialize_to_parquet(
            stage(spark, add_conflicting_columns(docs), medium_dir)
        )
        results[name] = docs.collect()
    return results


def test_toxicity_stage_drops_toxic_and_preserves_clean_documents(
    spark, medium_dir, after
):
    labels = (
        spark.read.parquet(f"{medium_dir}/labels.parquet")
        .where("doc_id > 4")
        .toPandas()
    )
    is_kept = labels["doc_id"].isin([row.doc_id for row in after["toxicity"]])
    assert (
        is_kept[labels["toxic"] == 1].mean() < 0.1
        and is_kept[labels["toxic"] == 0].mean() > 0.97
    )
    assert (
        Counter(EDGE_CASE_ROWS) <= Counter(after["toxicity"]) <= Counter(after["input"])
    )


def test_line_dedup_reduces_line_document_frequency_below_five(after):
    def max_doc_frequency(rows: list) -> int:
        texts = {row.text or "" for row in rows}
        counts = Counter(
            line for text in texts for line in set(text.split("\n")) if line.strip()
        )
        return max(counts.values())

    assert (
        max_doc_frequency(after["line_dedup"])
        < 5
        < max_doc_frequency(after["toxicity"])
    )
    assert len(after["line_dedup"]) == len(after["toxicity"])
    assert all(row.n_chars == len(row.text) for row in after["line_dedup"] if row.text)


def test_near_dedup_keeps_one_document_per_cluster(after):
    texts = [row.text or "" for row in after["near_dedup"]]
    distinct_before = len({row.text or "" for row in after["line_dedup"]})
    assert 0.9 * distinct_before < len(texts) == len(set(texts)) < distinct_before
    assert set(after["near_dedup"]) <= set(after["line_dedup"]) and LONG_TEXT in texts


def test_mixing_repeats_whole_documents_and_bpe_encodes_every_row(after):
    repeats = Counter(after["mixing"])
    assert set(repeats) < set(after["near_dedup"]) and max(repeats.values()) == 3
    assert Counter(row.doc_id for row in after["bpe"]) == Counter(
        r.doc_id for r in after["mixing"]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in after["bpe"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in tokens.columns and tokens.isEmpty()
