"""Compute the log loss after each boosting round, summed over Arrow batches in a Spark task.

MLlib's ``evaluateEachIteration`` searches a row's sparse vector at every node of every tree. This
module evaluates each split for a whole batch, reading only the rows where its feature is present,
and caches the result for all trees with the same split.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS_SCHEMA = "n_rows bigint, losses array<double>"

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Maximum number of per-row split decisions cached by a task, at one byte each.
_MAX_DECISIONS = 64 * 2**20


class Tree(NamedTuple):
    """Decision tree in pre-order. Nodes are ``(feature, threshold)`` or indices into ``leaves``."""

    nodes: list[tuple[int, float] | int]
    leaves: np.ndarray


def parse_trees(
    model: GBTClassificationModel, feature_indices: Sequence[int]
) -> list[Tree]:
    """Parse a model's trees, mapping columns to ``feature_indices``. Leaves sum to the log odds."""
    trees = []
    tree_dumps = model.toDebugString.split("  Tree ")[1:]
    for tree_dump, weight in zip(tree_dumps, model.treeWeights, strict=True):
        nodes, leaves = [], []
        for column, threshold, prediction in _NODE_PATTERN.findall(tree_dump):
            if prediction:
                nodes.append(len(leaves))
                leaves.append(2 * weight * float(prediction))
            else:
                nodes.append((feature_indices[int(column)], float(threshold)))
        if len(nodes) != 2 * len(leaves) - 1:
            raise ValueError("a tree has splits that are not thresholds")
        trees.append(Tree(nodes, np.array(leaves)))
    return trees


def sum_losses(
    trees: list[Tree], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the log loss for each round into a single ``SUMS_SCHEMA`` row.

    Input batches must have ``label``, ``indices`` and ``values`` columns.
    """
    used_features = sorted(
        {node[0] for tree in trees for node in tree.nodes if isinstance(node, tuple)}
    )
    n_rows, loss_sums = 0, np.zeros(len(trees))
    for batch in batches:
        memoize = lru_cache(_MAX_DECISIONS // max(len(batch), 1))
        goes_left = memoize(
            partial(
                _goes_left, _extract_feature_columns(batch, used_features), len(batch)
            )
        )
        log_odds = np.zeros(len(batch))
        sign = 1.0 - 2.0 * batch["label"].to_numpy()
        for i, tree in enumerate(trees):
            log_odds += tree.leaves.take(_find_leaves(tree, goes_left))
            neg_margin = sign * log_odds
            loss_sums[i] += (
                np.maximum(neg_margin, 0).sum()
                + np.log1p(np.exp(-np.abs(neg_margin))).sum()
            )
        n_rows += len(batch)
    yield pa.record_batch({"n_rows": [n_rows], "losses": [loss_sums]})


def _extract_feature_columns(
    batch: pa.RecordBatch, features: Sequence[int]
) -> dict[int, tuple]:
    """Map each feature to its sparse column, as ``(row_indices, values)``."""
    indices, values = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    row_indices = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["indices"]).to_numpy()
    )
    order = np.argsort(indices)
    indices, row_indices, values = indices[order], row_indices[order], values[order]
    spans = map(
        slice, *(np.searchsorted(indices, features, side) for side in ("left", "right"))
    )
    return {
        feature: (row_indices[span], values[span])
        for feature, span in zip(features, spans)
    }


def _goes_left(
    columns: dict[int, tuple], n_rows: int, feature: int, threshold: float
) -> np.ndarray:
    """Evaluate a split, returning 1 for rows that go to the left child and 0 otherwise."""
    row_indices, values = columns[feature]
    decisions = np.full(n_rows, 0 <= threshold)
    decisions[row_indices] = values <= threshold
    return decisions.view(np.int8)


def _find_leaves(
    tree: Tree, goes_left: Callable[[int, float], np.ndarray]
) -> np.ndarray:
    """Return each row's leaf index by evaluating the tree bottom-up."""
    index_type = np.min_scalar_type(-len(tree.leaves)).type
    subtrees = []
    for node in reversed(tree.nodes):
        if isinstance(node, tuple):
            left, right = subtrees.pop(), subtrees.pop()
            subtrees.append(right + goes_left(*node) * (left - right))
        else:
            subtrees.append(index_type(node))
    return subtrees.pop()
