"""Byte-level BPE encoding and decoding using a published table of merge ranks.

Each task splits its texts into pre-tokens and runs BPE merges on the uncached ones with
:mod:`clickloom.llm.rank_queue`. Only the vocabulary is broadcast, and there is no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.batches import map_texts
from clickloom.llm.pre_tokens import split_text
from clickloom.llm.rank_queue import merge_pairs, build_pair_table
from clickloom.sources import files

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization for the 50k vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The merge queue has a fixed cost per rank per slice, so use large slices to amortize it.
_SLICE_BYTES = 4 * 2**20

# A task clears its cache when the token IDs exceed this size (about 50 MB of pre-tokens).
_CACHE_BYTES = 6 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which also serve as token IDs, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )


def load_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``.

    A URI is read through Spark's file systems; a plain path is read locally on the driver.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    content = files.read_text(spark, path) if "://" in path else Path(path).read_text()
    entries = (line.split() for line in content.splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep_columns: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row without special tokens, returning ``keep_columns`` and ``token_ids``.

    ``decode`` adds ``decoded``, the IDs decoded back to bytes, in the same pass. Empty text yields
    no IDs, pairs of equal rank merge left to right, and duplicate rows are preserved.
    """
    ranks = vocabulary.ranks
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (ranks, build_pair_table(ranks))
    )
    encoder = _Encoder(vocabulary.pattern)
    decode_table = _build_decode_table(ranks)

    def encode(texts: list[str]) -> list[pa.Array]:
        ids = encoder.encode(texts, *broadcast_vocab.value)
        return [ids, _decode(ids, decode_table)] if decode else [ids]

    result_ddl = (
        "token_ids array<int>, decoded binary" if decode else "token_ids array<int>"
    )
    return map_texts(docs, encode, result_ddl, keep_columns, slice_bytes=_SLICE_BYTES)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes in ``decoded``. Null input or an unknown ID yields null."""
    decode_table = _build_decode_table(vocabulary.ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(ids, decode_table) for ids in batches)

    return encoded_df.withColumn("decoded", decode("token_ids"))


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


class _Encoder:
    """Per-task BPE encoder that caches token IDs by pre-token, indexed in first-seen order."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._forget()

    def _forget(self) -> None:
        self._numbers = _PreTokenIndex()
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: list[str], ranks: dict[bytes, int], pair_table: tuple
    ) -> pa.ListArray:
        get_index = self._numbers.__getitem__
        split_texts = (split_text(self._pattern, text) for text in texts)
        cache_indices = [
            np.fromiter(map(get_index, pre_tokens), np.int32)
            for pre_tokens in split_texts
        ]

        uncached = [
            pre_token.encode()
            for pre_token in islice(self._numbers, len(self._ids), None)
        ]
        ids, offsets = merge_pairs(uncached, ranks, pair_table)
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(offsets, ids)]
        )

        id_lists = self._ids.take(np.concatenate(cache_indices))
        if self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        text_offsets = np.cumsum([0, *map(len, cache_indices)])
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(text_offsets), id_lists.values
        )


class _PreTokenIndex(dict):
    def __missing__(self, pre_token: str) -> int:
        self[pre_token] = index = len(self)
        return index


def _decode(ids: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    in_range = pc.and_(
        pc.greater_equal(ids.values, 0), pc.less(ids.values, len(decode_table))
    )
    token_bytes = decode_table.take(pc.if_else(in_range, ids.values, None))
    decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes), b"")
    return pc.if_else(ids.is_valid(), decoded, None)
