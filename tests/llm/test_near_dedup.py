"""Check signatures, similarities and clusters against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from clickloom.llm.components import connected_components
from clickloom.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from clickloom.llm.probminhash import (
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
    find_spanning_edges,
)
from clickloom.plans.reshape import create_local_df
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    track_scans,
    add_conflicting_columns,
)


def shingles(text: str, size: int) -> Counter:
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    )


def similarity(x: Counter, y: Counter) -> float:
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weights.items())
        for (xi, yi), count in weights.items()
        if xi and yi
    )


def find_component_roots(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_clusters(texts: list[str], shingle_size: int) -> list[int]:
    bags = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if similarity(bags[a], bags[b]) >= 0.8 - 1e-9]
    return find_component_roots(len(texts), edges)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def weighted_texts() -> list[str]:
    rng = random.Random(0)
    return [" ".join(rng.choices("abcdef", k=rng.randint(1, 25))) for _ in range(40)]


def test_signature_match_rate_approximates_exact_similarity(weighted_texts):
    bags = build_shingle_bags(weighted_texts, 1)
    signatures = compute_signatures(bags, 4000)
    for a, b in combinations(range(len(bags)), 2):
        exact = similarity(
            shingles(weighted_texts[a], 1), shingles(weighted_texts[b], 1)
        )
        assert probability_jaccard(bags[a], bags[b]) == approx(exact)
        assert np.mean(signatures[a] == signatures[b]) == approx(exact, abs=0.04)
    assert (compute_signatures(bags[7:8], 4000) == signatures[7]).all()


def test_spanning_edges_preserve_connected_components(weighted_texts):
    n_texts = len(weighted_texts)
    bags = build_shingle_bags(weighted_texts, 1)
    edges = list(
        find_spanning_edges(bags, np.arange(n_texts), np.ones(n_texts, bool), 0.8)
    )
    expected = brute_force_clusters(weighted_texts, 1)
    assert find_component_roots(n_texts, edges) == expected
    assert 0 < len(edges) == n_texts - len(set(expected)) < n_texts - 1


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(70, 99)), (65, 65)]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "a long, b long")
        ).frame.collect()
    )
    assert [roots.get(node, node) for node in range(100)] == find_component_roots(
        100, edges
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_clusters_match_brute_force(spark, configure, is_large):
    rng = random.Random(2)
    passage = generate_text(rng, 80)
    original = generate_text(rng, 120)
    edit_chain = [generate_text(rng, 70)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    # These texts share most LSH buckets, but only the near-duplicate pairs meet the threshold.
    overlapping = [f"{passage} {generate_text(rng, 12)}" for _ in range(40)]
    near_duplicates = [f"{text} {generate_text(rng, 1)}" for text in overlapping[::4]]
    variants = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(60)]
    texts = [
        *edit_chain,
        *overlapping,
        *near_duplicates,
        *variants,
        "Too short.",
        "too, SHORT",
        "too short too",
    ]
    rng.shuffle(texts)

    settings = NearDuplicateSettings()
    if is_large:
        configure("spark.clickloom.broadcastBytes", 8000)
        settings = NearDuplicateSettings(bands=12, band_rows=1, tile_chars=20_000)
    docs, n_scans = track_scans(documents(spark, make_document_rows(texts, 0)))
    clusters_df = find_near_duplicates(docs, settings).drop("text_key")
    roots = brute_force_clusters(texts, 5)
    expected = [(i, root, roots.count(root), i == root) for i, root in enumerate(roots)]
    assert sorted(clusters_df.collect()) == expected
    assert n_scans() <= (3 if is_large else 2)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    partial_overlap = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(
        random.Random(3), 40_000
    )
    rows = EDGE_CASE_ROWS + make_document_rows(
        [f"{LONG_TEXT} more", partial_overlap, "a TEXT without an id"]
    )
    docs = add_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {row for row in rows if row[0] not in (2, 100, None)}
    assert Counter(row[:5] for row in deduped_df.collect()) == Counter(expected)


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
