"""Near-duplicates are detected and their passages preserved without running Python on executors."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import GroupedData
from pytest import approx

import corpus_pipeline
from clickloom.llm.probminhash import probability_jaccard, build_shingle_bags
from clickloom.llm.shingle_similarity import compute_pair_similarities
from clickloom.plans.reshape import create_local_df
from tests.llm.made_up import documents, make_document_rows, generate_text


def test_pair_similarities_match_probability_jaccard(spark):
    # The synthetic texts use a small vocabulary so that shingles repeat.
    rng = random.Random(0)
    vocabulary = ["Über", "über,", "b2", "_c_"]
    texts = [" ".join(rng.choices(vocabulary, k=size)) for size in (9, 40, 41, 300)]
    texts += ["Two words", "two, WORDS!", "", "?"]
    bags = build_shingle_bags(texts, 3)
    pairs = list(combinations(range(len(texts)), 2))
    actual_df = compute_pair_similarities(
        create_local_df(spark, enumerate(texts), "text_key int, text string"),
        create_local_df(spark, pairs, "first int, second int"),
        shingle_words=3,
    )
    expected = {(a, b): probability_jaccard(bags[a], bags[b]) for a, b in pairs}
    assert {
        tuple(sorted(row[:2])): row.similarity for row in actual_df.collect()
    } == approx(
        {pair: similarity for pair, similarity in expected.items() if similarity}
    )


def test_line_dedup_preserves_near_duplicates_without_python_udfs(spark, monkeypatch):
    # Synthetic texts: an original, a near-duplicate and a text that quotes one passage.
    rng = random.Random(1)
    lines = [generate_text(rng, 40) for _ in range(6)]
    unique_line = generate_text(rng, 200)
    original = "\n".join(lines)
    near_dup = "\n".join([*lines, generate_text(rng, 5)])
    docs = documents(
        spark,
        make_document_rows(
            [original, near_dup, near_dup, f"{lines[2]}\n{unique_line}", None]
        ),
    )
    monkeypatch.setattr(type(docs), "mapInArrow", None)
    monkeypatch.setattr(GroupedData, "applyInArrow", None)
    actual = sorted(corpus_pipeline.strip_boilerplate(spark, docs, "").collect())
    assert [row.text for row in actual] == [
        original,
        near_dup,
        near_dup,
        unique_line,
        None,
    ]
