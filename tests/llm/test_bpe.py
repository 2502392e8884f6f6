"""Tests for BPE encoding against tiktoken and a reference merge loop, and for decoding to bytes."""

from __future__ import annotations

import hashlib
import random
import sys
from itertools import batched, pairwise, product

import pytest
import tiktoken

from clickloom.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from clickloom.llm.queries import read_documents, token_round_trip
from clickloom.llm.rank_queue import merge_pairs, build_pair_table
from clickloom.plans.reshape import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return load_vocabulary(spark)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while ranks.keys() & (pairs := [left + right for left, right in pairwise(parts)]):
        _, index = min(
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        )
        parts[index : index + 2] = [pairs[index]]
    return [ranks[part] for part in parts]


def test_merge_pairs_matches_reference_for_any_rank_order():
    rng = random.Random(0)
    single_bytes = [bytes([byte]) for byte in range(256)]
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    for _ in range(150):
        ranks = dict(
            zip(single_bytes + rng.sample(tokens, 40), rng.sample(range(300_000), 296))
        )
        pieces = [
            bytes(rng.choices(b"aab", k=rng.randint(1, 40)))
            for _ in range(rng.randrange(9))
        ]
        ids, offsets = merge_pairs(pieces, ranks, build_pair_table(ranks))
        actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert actual == [reference_bpe_merge(piece, ranks) for piece in pieces]


def test_encoding_matches_tiktoken_on_edge_cases_and_long_pre_tokens(
    spark, vocabulary, library_ids
):
    texts = [
        "It's  they'LL\t\r\n\n 1234 ½ <|endoftext|>   ",
        "a \x1c\x1d b \x85\xa0\u2028\u3000 c\u0301 \x00 ﬁ 日本語 🎯🎯",
        "a" * 20_001 + " " * 5000 + "=" * 7777,
        generate_text(random.Random(1), 5000).replace(" ", ""),
    ]
    rows = EDGE_CASE_ROWS + make_document_rows(texts)
    docs = add_conflicting_columns(documents(spark, rows))
    encoded = encode_documents(docs, vocabulary, docs.columns, decode=True)
    expected = [
        (doc_id, library_ids(text or ""), (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    assert encoded.select("doc_id", "token_ids", "decoded").collect() == expected
    assert encode_documents(docs.limit(0), vocabulary).isEmpty()


def test_pre_tokenization_matches_tiktoken_for_every_code_point(
    spark, vocabulary, library_ids
):
    # A symbol or mark consumes the apostrophe; after a letter or number, 's is a contraction.
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in chunk) for chunk in batched(code_points, 4096)
    ]
    encoded = encode_documents(
        documents(spark, make_document_rows(texts, 0)), vocabulary
    ).toArrow()
    actual = dict(zip(*encoded.to_pydict().values()))
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if actual[doc_id] != library_ids(text)
    ] == []


def test_decodes_stored_token_ids_without_source_text(spark, vocabulary, library_ids):
    rows = [(library_ids("né 🎯"),), ([],), (None,), ([1, 50_256],), ([-1],), ([None],)]
    tokens_df = create_local_df(spark, rows, "token_ids array<int>").coalesce(1)
    decoded = decode_documents(tokens_df, vocabulary)
    assert [row.decoded for row in decoded.collect()] == [
        "né 🎯".encode(),
        b"",
        *[None] * 4,
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_report_hashes_token_ids_and_decoded_bytes(
    spark, small_dir, library_ids
):
    def compute_summary(text: str) -> tuple:
        ids = library_ids(text)
        hash_inputs = (" ".join(map(str, ids)), text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = [
        (d.doc_id, *compute_summary(d.text))
        for d in read_documents(spark, small_dir).collect()
    ]
    assert sorted(token_round_trip(spark, small_dir).collect()) == sorted(expected)
