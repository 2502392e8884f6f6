"""Check the keyword-prefiltered scanner against a plain regex scan. All secrets are fake."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from string import ascii_lowercase, ascii_uppercase, digits

import pytest

from clickloom.llm.queries import read_documents, secret_spans
from clickloom.llm.secret_scan import BASE_RULES, RULES, SecretScanner, scan_secrets
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    add_conflicting_columns,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def checked_token(body: str) -> str:
    crc = zlib.crc32(body.encode())
    alphabet = digits + ascii_uppercase + ascii_lowercase
    return f"npm_{body}" + "".join(
        alphabet[crc // 62**power % 62] for power in range(5, -1, -1)
    )


def test_spans_match_reference_scan_on_random_text():
    fragments = [
        *(
            "token",
            "ToKen",
            "secre",
            "secret",
            "passwd",
            "password",
            "api_key",
            "APIKEY",
            "AKIA",
        ),
        *("akia", "to\u212aen", "=", "=", ":", " ", '"', "'", "\n", "İ", "𠀡"),
        *("0123abcd" * 2, "XYZ789"),
    ]
    rng = random.Random(0)
    scanner = SecretScanner(BASE_RULES)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)]
    assert [scanner.scan(text) for text in texts] == [
        reference_scan(text) for text in texts
    ]
    assert {kind for text in texts for kind, *_ in reference_scan(text)} == set(
        REFERENCE_RULES
    )


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("checked_token", checked_token("MadeUp" * 5)),
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_detects_secret_only_when_checksum_is_valid(kind, secret):
    scanner = SecretScanner(RULES)
    assert scanner.scan(f"𠀡é {secret}, so") == [(kind, 3, 3 + len(secret))]
    assert scanner.scan(f"𠀡é {secret[:-1]}7, so") == []


@pytest.mark.parametrize(
    ("kind", "before", "secret", "after"),
    [
        ("card", "since 2024 ", "4111 1111 1111 1111", " 0328"),
        ("iban", "", "BE68 5390 0754 7034", " BIC MADEUP22"),
        ("iban", "", "BE68539007547034", " 1500 EUR"),
        ("iban", "FY24 ", "GB82 WEST 1234 5698 7654 32", ""),
    ],
)
def test_detects_checksummed_secret_despite_adjacent_words(kind, before, secret, after):
    spans = SecretScanner(RULES).scan(before + secret + after)
    assert spans == [(kind, len(before), len(before + secret))]


def test_matches_private_key_as_single_span():
    key = "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    assert SecretScanner(RULES).scan(f"{key}\n{key[:40]}") == [
        ("private_key", 0, len(key))
    ]


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            EDGE_CASE_ROWS + make_document_rows([f"{LONG_TEXT} token={'a' * 40}"]),
        )
    )
    *edge_case_rows, long_row = (
        scan_secrets(docs, keep=docs.columns).select("doc_id", "secrets").collect()
    )
    assert edge_case_rows == [(row[0], []) for row in EDGE_CASE_ROWS]
    start = len(LONG_TEXT) + 1
    assert long_row.secrets == [
        ("assign", start, start + 46),
        ("hex", start + 6, start + 46),
    ]
    assert scan_secrets(docs.limit(0)).isEmpty()


def test_report_hashes_and_counts_base_rule_spans(spark, medium_dir):
    texts = dict(read_documents(spark, medium_dir).select("doc_id", "text").collect())
    report = secret_spans(spark, medium_dir).collect()
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        spans = [":".join(map(str, span)) for span in reference_scan(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
