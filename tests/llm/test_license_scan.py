"""Test diagonal-voting license matching against a naive phrase search and on edited notices."""

from __future__ import annotations

import random

import pytest

from clickloom.llm.license_scan import scan_licenses
from clickloom.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    physical_plan,
    add_conflicting_columns,
)


def test_phrase_spans_match_naive_search(spark):
    templates = (*BASE_PHRASES, LicenseTemplate("echo", "la la la la"))
    fragments = [
        "under the",
        "mit",
        "license",
        "apache license",
        "version 2",
        "cc by",
        "nc",
        "la la",
    ]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(150)]
    results = scan_licenses(
        documents(spark, make_document_rows(texts, 0)), templates
    ).collect()
    assert len(results) == len(texts)
    for doc_id, n_words, licenses in results:
        words = texts[doc_id].split()
        assert n_words == len(words)
        assert licenses == [
            (start, start + len(phrase.split()), template_idx, label, 1.0)
            for start in range(len(words))
            for template_idx, (label, phrase) in enumerate(templates)
            if words[start : start + len(phrase.split())] == phrase.split()
        ]


def test_merges_adjacent_diagonals_into_one_span_for_edited_notice(spark):
    notice = LICENSE_NOTICES[0].text
    edited = notice.replace("any person", "any natural or legal person").replace(
        "modify, ", ""
    )
    clauses = notice.split(", ")
    texts = [
        f"Intro. {edited}",
        ", ".join(clauses[:3]),
        f" {'and so on ' * 5}".join(clauses),
    ]
    edited_row, *fragment_rows = sorted(
        scan_licenses(documents(spark, make_document_rows(texts))).collect()
    )
    (match,) = edited_row.licenses
    assert (match.label, match.first_word, match.end_word) == (
        "mit",
        1,
        edited_row.n_words,
    )
    assert 0.9 < match.score < 1
    assert [row.licenses for row in fragment_rows] == [[], []]


def test_handles_edge_case_rows_and_unicode_lookalikes(spark):
    texts = [f"{LONG_TEXT} (CC_BY-NC)", "under the mİt license", "cc by nc "]
    scanned_df = scan_licenses(
        add_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS + make_document_rows(texts))
        )
    )
    results = scanned_df.collect()
    assert len(results) == len(set(EDGE_CASE_ROWS)) + len(texts)
    assert [(row.doc_id, m.first_word) for row in results for m in row.licenses] == [
        (100, 100_000)
    ]
    assert {row.n_words for row in results if row.doc_id in (1, 2, 3)} == {0}
    assert "Python" not in physical_plan(scanned_df)
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("short", "MIT license")])
