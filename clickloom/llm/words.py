"""Vectorized word hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15

# Long texts are hashed in chunks split at word boundaries.
_CHUNK_PATTERN = re.compile(r".{1,262144}[^\W_]*|\A\Z", re.DOTALL)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def compute_hash_powers(count: int) -> np.ndarray:
    """Return the first ``count`` powers of the odd hash base, modulo 2^64."""
    return np.full(count, _HASH_BASE, np.uint64).cumprod()


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of 32-bit Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_words(
    texts: Sequence[str], prefix_lengths: Sequence[int | None] = (None,)
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of lowercased alphanumeric words, and each text's offsets into them.

    There is one row of hashes per prefix length. A length of None hashes the whole word.
    """
    lowercased = [text.lower() for text in texts]
    word_starts, hashes = [], []
    for chunk in _CHUNK_PATTERN.finditer(" ".join(lowercased)):
        code_points = to_code_points(chunk[0])
        is_word_char = np.strings.isalnum(code_points.view("U1"))
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
        word_starts.append(boundaries[::2] + chunk.start())
        hashes.append(
            _hash_spans(code_points, boundaries[::2], boundaries[1::2], prefix_lengths)
        )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in lowercased)])
    return np.hstack(hashes), np.concatenate(word_starts).searchsorted(text_starts)


def _hash_spans(
    code_points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    prefix_lengths: Sequence[int | None],
) -> np.ndarray:
    """Compute each span's polynomial hash from prefix sums, normalized for its start offset."""
    powers = compute_hash_powers(len(code_points) + 1)
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    scales = powers[len(code_points) - starts] * np.uint64(
        pow(_HASH_BASE, -len(code_points), 2**64)
    )

    def hash_prefixes(length: int | None) -> np.ndarray:
        stops = ends if length is None else np.minimum(ends, starts + length)
        return mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * scales + np.uint64(length or 0)
        )

    return np.array([hash_prefixes(length) for length in prefix_lengths])
