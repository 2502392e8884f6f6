"""Tests for paragraph-multiset fingerprints and incremental updates without the original text."""

from __future__ import annotations

from pyspark.sql import functions as F
from pytest import approx

from clickloom.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    update_fingerprint,
)
from clickloom.plans.reshape import create_local_df
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    physical_plan,
    add_conflicting_columns,
)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = ["a\nb", "b\n\na\n", "a\nb\na", "a\na\nb", "ab", "a\nb ", "a\n" * 70_000]
    rows = EDGE_CASE_ROWS + make_document_rows([*texts, LONG_TEXT + "."])
    result_df = fingerprint_documents(add_conflicting_columns(documents(spark, rows)))
    fingerprints = [row.fingerprint for row in result_df.collect()]
    multisets = [sorted(filter(None, (text or "").split("\n"))) for _, text, *_ in rows]
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        multisets.index(m) for m in multisets
    ]
    assert fingerprints[0] == "0" * 512 and {len(fp) for fp in fingerprints} == {512}
    assert not any(node in physical_plan(result_df) for node in ("Python", "Exchange"))
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nc", "d\na", "b", "a\na\nc\nd"),
        ("a\nb", None, "b\na", ""),
        (None, "é", "", "é"),
        ("x\n" * 200_000, "y", "x\n" * 199_999, "y\nx"),
    ]
    df = create_local_df(
        spark, edits, "old string, inserted string, deleted string, new string"
    )
    updated = update_fingerprint(
        fingerprint(F.col("old")), F.col("inserted"), F.col("deleted")
    )
    assert df.select(updated == fingerprint(F.col("new"))).collect() == [(True,)] * len(
        edits
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    def make_paragraphs(start: int) -> str:
        return "\n".join(map(str, range(start, start + 100)))

    pairs = [(make_paragraphs(0), make_paragraphs(shift)) for shift in (0, 5, 33, 100)]
    df = create_local_df(spark, [*pairs, ("", None), ("", "a")], "a string, b string")
    actual = df.select(
        fingerprint_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
    ).collect()
    assert [value for (value,) in actual] == approx(
        [1, 95 / 105, 67 / 133, 0, 1, 0], abs=0.15
    )
    assert actual[0] == actual[4] == (1.0,) and actual[1][0] < 1
