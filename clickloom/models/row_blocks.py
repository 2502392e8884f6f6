"""Per-partition aggregations for the linear model, computed over compact sparse row blocks.

Column 0 is the intercept and is 1 in every row. Feature ``n`` is column ``n + 1``.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-column sums are shuffled and reduced in slices of this many columns.
_SLICE_COLUMNS = 2**18


class RowBlock(NamedTuple):
    """A block of sparse rows with dictionary-encoded column indices.

    ``lengths`` holds the number of entries per row, and ``places`` holds each entry's index into
    ``columns``. If every value is 1, ``values`` is stored as a single element.
    """

    labels: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    places: np.ndarray
    values: np.ndarray


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pickle each batch of ``label``, ``indices`` and ``values`` as ``RowBlock`` fields."""
    for batch in filter(len, batches):
        lengths = pc.list_value_length(batch["indices"]).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        encoded = pc.dictionary_encode(pa.array(np.insert(indices + 1, offsets, 0)))
        columns = encoded.dictionary.to_numpy()
        values = np.insert(values, offsets, 1)
        codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(columns)))
        values = values[:1] if (values == 1).all() else values
        fields = (batch["label"].to_numpy(), lengths + 1, columns, codes, values)
        yield pa.record_batch({"block": [pickle.dumps(fields)]})


def sum_squares(
    width: int, blocks: Iterable[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each column's sum of squares, in slices."""
    sums = np.zeros(width)
    for block in map(RowBlock._make, blocks):
        squares = np.broadcast_to(block.values**2, block.places.shape)
        sums[block.columns] += np.bincount(block.places, squares)
    return _iter_slices(sums)


def sum_products(
    groups: Broadcast[np.ndarray], blocks: Iterable[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Return the upper triangle of the Gram matrix of the columns summed by group, in slices."""
    n_groups = int(groups.value.max()) + 1
    cross_terms = np.zeros(n_groups * n_groups)
    sum_sq = np.zeros(n_groups)
    for block in map(RowBlock._make, blocks):
        group_ids = groups.value[block.columns].astype(np.intp)[block.places]
        sum_sq += np.bincount(
            group_ids, np.broadcast_to(block.values**2, group_ids.shape), n_groups
        )
        offsets = np.cumsum(block.lengths) - block.lengths
        for length in np.unique(block.lengths):
            idx = np.arange(length)[:, None] + offsets[block.lengths == length]
            entry_groups = group_ids[idx]
            values = block.values[idx] if len(block.values) > 1 else None
            for i in range(1, length):
                products = 1.0 if values is None else (values[:i] * values[i]).ravel()
                np.add.at(
                    cross_terms,
                    (entry_groups[:i] * n_groups + entry_groups[i]).ravel(),
                    products,
                )
    cross_terms = cross_terms.reshape(n_groups, n_groups)
    return _iter_slices(
        (cross_terms + cross_terms.T + np.diag(sum_sq))[np.triu_indices(n_groups)]
    )


def sum_gradients(
    weights: Broadcast[np.ndarray], blocks: Iterable[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Return the gradient of the summed log loss in slices, with the loss appended to each."""
    loss, gradient = 0.0, np.zeros(len(weights.value))
    for block in map(RowBlock._make, blocks):
        codes = block.places.astype(np.intp)
        offsets = np.cumsum(block.lengths) - block.lengths
        terms = _multiply_by_values(block, weights.value[block.columns].take(codes))
        log_odds = np.add.reduceat(terms, offsets)
        softplus = np.logaddexp(0, log_odds)
        loss += (softplus - block.labels * log_odds).sum()
        residuals = np.repeat(np.exp(log_odds - softplus) - block.labels, block.lengths)
        gradient[block.columns] += np.bincount(
            codes, _multiply_by_values(block, residuals)
        )
    return ((start, np.append(part, loss)) for start, part in _iter_slices(gradient))


def finish_gradient(
    weights: Broadcast[np.ndarray],
    groups: Broadcast[np.ndarray],
    l2: float,
    summed: tuple,
) -> tuple:
    """Add the L2 penalty to a gradient slice and quantise it to float16.

    Returns the slice offset, loss, exact per-group sums, scale factor and quantised entries. The
    penalty is added first so that the entries, and their rounding error, shrink near the optimum.
    """
    start, sums = summed
    columns = np.arange(start, start + len(sums) - 1)
    gradient = sums[:-1] + l2 * (columns > 0) * weights.value[columns]
    group_sums = np.bincount(groups.value[columns], gradient)
    nonzero_groups = np.flatnonzero(group_sums)
    scale = np.abs(gradient).max() / 2**15 or 1.0
    sparse_group_sums = (nonzero_groups.astype(np.uint16), group_sums[nonzero_groups])
    return (
        start,
        sums[-1],
        sparse_group_sums,
        scale,
        (gradient / scale).astype(np.float16),
    )


def _multiply_by_values(block: RowBlock, factors: np.ndarray) -> np.ndarray:
    return factors * block.values if len(block.values) > 1 else factors


def _iter_slices(sums: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (i, sums[i : i + _SLICE_COLUMNS]) for i in range(0, len(sums), _SLICE_COLUMNS)
    )
