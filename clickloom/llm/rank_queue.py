"""Byte-pair encoding (BPE) merges driven by a priority queue over merge ranks.

A batch of pre-tokens shares one linked list and one queue, which holds a bucket of list positions
per rank. The lowest non-empty bucket is merged in one vectorized step. Pre-tokens are never
rescanned for their best pair, so a megabyte without spaces costs no more than a megabyte of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

_WORD_BITS = 64
_NO_RANK = 2**31 - 1


class RankQueue:
    """Bucket queue of positions by rank. A 64-ary hierarchical bitmap tracks non-empty buckets."""

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while n_ranks > 1 or not self._levels:
            n_ranks = -(-n_ranks // _WORD_BITS)
            self._levels.append([0] * n_ranks)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position by rank, skipping those with ``_NO_RANK``."""
        order = ranks.argsort()[: np.count_nonzero(ranks != _NO_RANK)]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._flip(rank)
            self._buckets[rank].append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest-ranked bucket until none remain, using one find-first-set per level."""
        while self._buckets:
            rank = 0
            for words in reversed(self._levels):
                rank = rank * _WORD_BITS + (words[rank] & -words[rank]).bit_length() - 1
            self._flip(rank)
            yield rank, np.concatenate(self._buckets.pop(rank))

    def _flip(self, index: int) -> None:
        """Toggle a bucket's bit, propagating upward when a word becomes empty or non-empty."""
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] ^= 1 << bit
            if words[index] & ~(1 << bit):
                break


def build_pair_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of all mergeable token pairs and the ranks of the merged tokens."""
    pairs = sorted(
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    keys, merged_ranks = zip(*pairs, (2**63 - 1, _NO_RANK))
    return np.array(keys), np.array(merged_ranks, np.int32)


def merge_pairs(
    pieces: Sequence[bytes],
    ranks: dict[bytes, int],
    pair_table: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return a flat array of token ids with the pre-token boundary offsets.

    For pre-tokens not in the vocabulary, the lowest-ranked adjacent pair is merged, leftmost first,
    until no mergeable pair remains. ``pair_rank`` holds the current rank of the pair at each
    position; queue entries that do not match it are stale.
    """
    pair_keys, merged_ranks = pair_table

    def lookup_rank(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = pair_keys.searchsorted(keys)
        return np.where(pair_keys[indices] == keys, merged_ranks[indices], _NO_RANK)

    tokens, separators = _initialise_byte_tokens(pieces, ranks)
    positions = np.arange(len(tokens), dtype=np.int32)
    next_pos, prev_pos = positions + 1, positions - 1
    pair_rank = lookup_rank(tokens[:-1], tokens[1:])
    queue = RankQueue(max(ranks.values()) + 1)
    queue.push(pair_rank, positions)

    for rank, queued in queue.drain():
        starts = np.sort(queued[pair_rank[queued] == rank])
        if not len(starts):
            continue
        merge_pos = _drop_overlapping_pairs(starts, next_pos)
        removed_pos = next_pos[merge_pos]
        left_pos = prev_pos[merge_pos]
        right_pos = next_pos[removed_pos]
        # For adjacent merges, the left neighbor of the second is the result of the first.
        adjacent = np.flatnonzero(right_pos[:-1] == merge_pos[1:])
        left_tokens = tokens[left_pos]
        left_pos[adjacent + 1], left_tokens[adjacent + 1] = merge_pos[adjacent], rank
        left_ranks = lookup_rank(left_tokens, rank)
        right_ranks = lookup_rank(rank, tokens[right_pos])

        # If a merge creates a lower-ranked pair, requeue the later merges so that pair goes first.
        if len(
            preempting := np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
        ):
            queue.push(
                pair_rank[deferred := starts[starts > merge_pos[preempting[0]]]],
                deferred,
            )
            merges = np.array(
                [merge_pos, removed_pos, left_pos, right_pos, left_ranks, right_ranks]
            )
            merge_pos, removed_pos, left_pos, right_pos, left_ranks, right_ranks = (
                merges[:, : preempting[0] + 1]
            )

        tokens[merge_pos], next_pos[merge_pos], prev_pos[right_pos] = (
            rank,
            right_pos,
            merge_pos,
        )
        tokens[removed_pos] = pair_rank[removed_pos] = _NO_RANK
        pair_rank[merge_pos], pair_rank[left_pos] = right_ranks, left_ranks
        queue.push(
            np.concatenate([left_ranks, right_ranks]),
            np.concatenate([left_pos, merge_pos]),
        )

    is_token = tokens != _NO_RANK
    return tokens[is_token], is_token.cumsum(dtype=np.int32)[separators]


def _initialise_byte_tokens(
    pieces: Sequence[bytes], ranks: dict[bytes, int]
) -> tuple[np.ndarray, ...]:
    """Return the initial tokens, with separators around each piece, and the separator positions."""
    piece_ranks = np.array([ranks.get(piece, _NO_RANK) for piece in pieces], np.int32)
    masked_pieces = [b"?" if piece in ranks else piece for piece in pieces]
    separators = np.cumsum([0, *(len(piece) + 1 for piece in masked_pieces)])
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    tokens = byte_ranks[np.frombuffer(b" ".join([b"", *masked_pieces, b""]), np.uint8)]
    tokens[separators] = _NO_RANK
    tokens[separators[:-1][piece_ranks != _NO_RANK] + 1] = piece_ranks[
        piece_ranks != _NO_RANK
    ]
    return tokens, separators


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, leftmost first, in each run of overlapping pairs (e.g. ``aaaa``)."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return starts[(indices - run_starts) % 2 == 0]
