"""Loss curves evaluate each split once per batch, regardless of how many trees share it."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from clickloom.models import batch_losses
from clickloom.models.batch_losses import Tree, sum_losses


@pytest.mark.parametrize(("room", "n_decided"), [(6, 4), (3, 20)])
def test_caches_split_decisions_across_trees_up_to_cache_limit(
    monkeypatch, room, n_decided
):
    monkeypatch.setattr(batch_losses, "_MAX_DECISIONS", room)
    monkeypatch.setattr(
        batch_losses, "_goes_left", split_spy := Mock(wraps=batch_losses._goes_left)
    )
    tree = Tree([(7, 0.5), 0, (7, 1.5), 1, 2], np.array([-0.1, 0.2, 0.3]))
    columns = {
        "label": [0, 1, 0],
        "indices": [[], [7], [7]],
        "values": [[], [1.0], [2.0]],
    }
    batch = pa.record_batch(columns)
    (sums,) = sum_losses([tree] * 5, [batch, batch.take([2, 0, 1])])
    expected = 2 * np.logaddexp(0, np.outer(range(1, 6), [-0.1, -0.2, 0.3])).sum(axis=1)
    assert sums["losses"][0].as_py() == approx(expected, rel=1e-12)
    assert split_spy.call_count == n_decided
