"""Line deduplication removes injected boilerplate, even with variable fields, and nothing else."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clickloom.llm.line_dedup import drop_recurring_lines, find_recurring_templates
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    track_scans,
    add_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter"


@pytest.fixture(scope="module")
def corpus() -> dict[str, str]:
    """Map each input text to its expected text after boilerplate removal."""
    rng, texts = random.Random(0), {}
    for i in range(24):
        author = ("ada", "bo", generate_text(rng, 1))[i % 3]
        body = [
            f"Posted by {generate_text(rng, 8)}",
            "",
            f"{i} {i * i} | 7",
            generate_text(rng, 30),
            " ",
        ]
        body += ["Only four texts have this line."] * (3 if i < 4 else 0)
        byline = f"Posted by {author} in the {generate_text(rng, 1)}  forum on 2026-01-{i:02} today"
        texts["\n".join([byline, *body, f"Page {i} of 24", FOOTER, FOOTER])] = (
            "\n".join(body)
        )
    return texts | {FOOTER: "", f"{LONG_TEXT}\n{FOOTER}\r": LONG_TEXT}


def test_templates_generalise_names_and_numbers(spark, corpus):
    templates = find_recurring_templates(documents(spark, make_document_rows(corpus)))
    assert dict(templates.select("template", "n_texts").collect()) == {
        "Posted by <*> in the <*> forum on <*> today": 24,
        "Page <*> of <*>": 24,
        FOOTER: 26,
    }


def test_drops_only_boilerplate_and_preserves_duplicate_documents(spark, corpus):
    rows = EDGE_CASE_ROWS + make_document_rows(
        [*corpus, *["A text\nthat has many copies."] * 9, FOOTER]
    )
    cleaned_df = drop_recurring_lines(add_conflicting_columns(documents(spark, rows)))
    assert cleaned_df.columns[5:] == list(CONFLICTING_COLUMNS)
    actual = cleaned_df.collect()
    # An edge-case row with a lower ID also contains the long text's 200 passages.
    expected_texts = corpus | {f"{LONG_TEXT}\n{FOOTER}\r": ""}
    expected = (
        (doc_id, expected_texts.get(text, text), *rest) for doc_id, text, *rest in rows
    )
    assert Counter(row[:5] for row in actual) == Counter(expected)
    assert Counter(row.n_dropped for row in actual) == {
        0: len(EDGE_CASE_ROWS) + 9,
        1: 2,
        4: 24,
        201: 1,
    }


def test_keep_first_preserves_first_document_without_broadcast(
    spark, corpus, configure
):
    configure("spark.clickloom.broadcastBytes", 1000)
    blank_cases = {None: None, "": "", f" \n{FOOTER}\nThe end.": " \nThe end."}
    docs, n_scans = track_scans(
        documents(spark, make_document_rows([*corpus, *blank_cases]))
    )
    cleaned_df = drop_recurring_lines(docs, keep_first=True)
    first, *others = (row.text for row in sorted(cleaned_df.collect()))
    assert (
        first == next(iter(corpus))
        and others == list((corpus | blank_cases).values())[1:]
    )
    assert n_scans() <= 5


@pytest.mark.parametrize("keep_first", [False, True])
def test_keeps_shared_long_line_only_in_first_document(spark, keep_first):
    # All lines are synthetic. The two variants share a template that occurs in only four texts.
    rng = random.Random(1)
    long_line = generate_text(rng, 60)
    prefix = generate_text(rng, 20)
    duplicate = generate_text(rng, 60)
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E40)))
    shared_lines = [
        long_line,
        f"{generate_text(rng, 8)} 1999",
        f"{prefix} this",
        f"{prefix} that",
        cjk_line,
    ]
    cases = [(duplicate, duplicate)] * 2
    for i, line in enumerate(shared_lines):
        first_text = f"{generate_text(rng, 9)}\n{line}"
        unique_line = generate_text(rng, 9)
        later_text = f"{line}\n{unique_line}\n {line.replace(' ', '  ')}\r"
        cases += [(first_text, first_text), (later_text, unique_line)] * (1 + i % 2)
    for i in range(2):
        incidental_overlap = f"{duplicate} {i}\nA short line.\n| 0 | 0 | 0 | 0 | 0 |"
        cases.append((incidental_overlap, incidental_overlap))
    docs = documents(spark, make_document_rows(text for text, _ in cases))

    actual = sorted(drop_recurring_lines(docs, keep_first=keep_first).collect())
    expected = [(cleaned, 0 if cleaned == text else 2) for text, cleaned in cases]
    assert [(row.text, row.n_dropped) for row in actual] == expected


def test_reports_each_recurring_passage_once(spark):
    rng = random.Random(2)
    rare = generate_text(rng, 60)
    common = generate_text(rng, 60)
    texts = [
        f"{line}\n{generate_text(rng, 9)}" for line in [rare] * 2 + [f"{common} 7"] * 5
    ]
    templates = (
        find_recurring_templates(documents(spark, make_document_rows(texts)))
        .orderBy("first_id")
        .collect()
    )
    assert templates == [(rare, 2, 100), (f"{common} <*>", 5, 102)]


def test_longer_templates_allow_more_variable_fields(spark):
    # The bylines are synthetic. The last line of each text is mostly unique.
    rng = random.Random(3)
    byline = "Posted by {} {} from {} in the {} forum"
    notice = f"{generate_text(rng, 2)} " + " ".join(
        f"{generate_text(rng, 2)} {{}}" for _ in range(20)
    )
    unique_lines = [f"It is said that {generate_text(rng, 6)}" for _ in range(5)]
    texts = [
        f"{byline}\n{notice}\n{line}".format(*generate_text(rng, 24).split())
        for line in unique_lines
    ]
    actual = sorted(
        drop_recurring_lines(documents(spark, make_document_rows(texts))).collect()
    )
    assert [row.text for row in actual] == unique_lines


def test_empty_input_returns_empty_output(spark):
    assert drop_recurring_lines(documents(spark, [])).isEmpty()
