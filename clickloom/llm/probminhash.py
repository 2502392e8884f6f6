"""ProbMinHash signatures (Ertl, 2020) and the probability Jaccard similarity that they estimate.

A text is a bag of word shingles, each weighted by how often it occurs. Where no shingle repeats,
the probability Jaccard similarity (Moulton and Jiang, 2018) equals the ordinary one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from clickloom.llm.words import hash_words, compute_hash_powers, mix64

_ROUNDING_TOLERANCE = 1e-9


class ShingleBag(NamedTuple):
    """The ascending hashes of a text's distinct shingles, and how often each occurs."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: Sequence[str], size: int) -> list[ShingleBag]:
    """The shingles of ``size`` words in each text. A shorter text is one, and an empty one none."""
    (words,), bounds = hash_words(texts)
    hashes = np.append(words, np.zeros(size, np.uint64))
    factors = compute_hash_powers(size)
    rolling = sum(hashes[step : step - size] * factors[step] for step in range(size))

    def shingles(start: int, stop: int) -> np.ndarray:
        if 0 < stop - start < size:
            return (hashes[start:stop] * factors[: stop - start]).sum(keepdims=True)
        return rolling[start : max(start, stop - size + 1)]

    return [
        ShingleBag(*np.unique(shingles(*span), return_counts=True))
        for span in pairwise(bounds)
    ]


def compute_signatures(bags: Sequence[ShingleBag], n_registers: int) -> np.ndarray:
    """A row of registers per bag. Two rows agree in each with the probability of their similarity.

    Every shingle seeds a Poisson process at the rate of its weight, whose arrivals go to random
    registers, and a register keeps the shingle that arrives first. A process stops once it is later
    than all its bag's registers, so the work is about one draw per shingle and a few per register.
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    waits = 1 / np.concatenate([bag.weights for bag in bags])
    owners = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    clocks = np.zeros(len(shingles))
    earliest = np.full(len(bags) * n_registers, np.inf)
    winners = np.zeros(len(earliest), np.uint64)

    drawn = 0
    while len(shingles):
        # Rounds grow, since a bag of a few shingles needs hundreds of arrivals from each.
        arrival_nos = np.arange(drawn, drawn := drawn + 1 + drawn // 2, dtype=np.uint64)
        bits = mix64(shingles + mix64(arrival_nos + 1)[:, None])
        uniform = ((bits >> 32).view(np.int64) + 0.5) / 2**32
        times = clocks - waits * np.log(uniform).cumsum(axis=0)
        registers = owners * n_registers + (
            (bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(earliest, registers.ravel(), times.ravel())
        leading = np.flatnonzero(times == earliest[registers])
        winners[registers.ravel()[leading]] = shingles[leading % len(shingles)]

        live = np.flatnonzero(
            times[-1] < earliest.reshape(len(bags), -1).max(axis=1)[owners]
        )
        shingles = shingles[live]
        waits = waits[live]
        owners = owners[live]
        clocks = times[-1, live]
    return winners.reshape(len(bags), n_registers)


def compute_band_keys(
    bags: Sequence[ShingleBag], bands: int, rows: int
) -> list[np.ndarray]:
    """Per bag, a 64-bit key for each band of ``rows`` registers. An empty bag has no keys."""
    mixed = mix64(
        compute_signatures(bags, bands * rows) + compute_hash_powers(bands * rows)
    )
    keys = mixed.reshape(len(bags), bands, rows).sum(axis=2).view(np.int64)
    return [row if len(bag.shingles) else row[:0] for row, bag in zip(keys, bags)]


def probability_jaccard(first: ShingleBag, second: ShingleBag) -> float:
    """The sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    In the order of ``x / y``, that maximum is the second term before ``i`` and the first after it.
    """
    _, here, there = np.intersect1d(
        first.shingles, second.shingles, assume_unique=True, return_indices=True
    )
    order = np.argsort(first.weights[here] / second.weights[there])
    x = first.weights[here][order]
    y = second.weights[there][order]
    x_from = first.weights.sum() - x.cumsum() + x
    y_before = second.weights.sum() - y.sum() + y.cumsum() - y
    return float(np.sum(1 / (x_from / x + y_before / y)))


def could_match[Shares](a: Shares, b: Shares, threshold: float) -> Shares:
    """Whether two bags can reach ``threshold`` if shares ``a`` and ``b`` of them are in common.

    Their similarity is at most ``ab / (a + b - ab)``. This works on arrays and on columns.
    """
    return (a > 0) & (a * b >= (threshold - _ROUNDING_TOLERANCE) * (a + b - a * b))


def find_spanning_edges(
    bags: Sequence[ShingleBag], groups: np.ndarray, probes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Pairs of ``groups`` that some probing bag joins by a similarity of at least ``threshold``.

    Bags whose groups are joined already are not compared, so there are fewer links than groups.
    A bound rules out nearly all other pairs in bulk.
    """
    sizes = np.array([len(bag.shingles) for bag in bags])
    starts = sizes.cumsum() - sizes
    shares = np.concatenate([bag.weights / bag.weights.sum() for bag in bags])
    distinct, ids = np.unique(
        np.concatenate([bag.shingles for bag in bags]), return_inverse=True
    )
    own_shares = np.zeros(len(distinct))
    groups = groups.copy()
    enough = threshold - _ROUNDING_TOLERANCE

    for probe in np.flatnonzero(probes):
        span = slice(starts[probe], starts[probe] + sizes[probe])
        own_shares[ids[span]] = shares[span]
        matched = own_shares[ids]
        own_shares[ids[span]] = 0
        a = np.add.reduceat(matched, starts)
        b = np.add.reduceat(shares * (matched > 0), starts)
        for other in np.flatnonzero(
            could_match(a, b, threshold) & (groups != groups[probe])
        ):
            ours, theirs = groups[probe], groups[other]
            if (
                ours != theirs
                and probability_jaccard(bags[probe], bags[other]) >= enough
            ):
                groups[groups == theirs] = ours
                yield ours, theirs
