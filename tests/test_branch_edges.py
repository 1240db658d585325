"""Test that parallel pooling branches reuse the sort order of a partition's edges."""

import numpy as np
import pyarrow as pa

from hostweave.models.edge_table import Part
from hostweave.models.pooling import Pooling, ParallelPooling, SoftmaxPooling


def test_edges_are_sorted_once_per_direction_for_all_branches(monkeypatch):
    src = np.array([0, 1, 2, 0, 1])
    dst = np.array([0, 1, 2, 2, 2])
    weights = {
        "symmetric": np.ones(5),
        "mean": (src != dst) / 2,
        "own": (src == dst) * 1.0,
    }
    partition = Part.of(pa.table({"src": src, "dst": dst, **weights}), all_send=True)
    sort_calls = []
    original_argsort = np.argsort
    branches = [Pooling(["symmetric"]), SoftmaxPooling(), Pooling(["own", "mean"])]
    pooling = ParallelPooling(members=branches, in_widths=[1, 3, 1], widths=[1, 1, 2])
    messages = np.ones((3, 5))
    monkeypatch.setattr(
        np, "argsort", lambda keys: sort_calls.append(keys) or original_argsort(keys)
    )
    result = pooling.partial(partition, messages)
    pooling.backward(partition, messages, result, np.ones((3, 4)))
    np.testing.assert_allclose(
        pooling.pooled(result), [[1, 1, 1, 0], [1, 1, 1, 0], [3, 1, 1, 1]]
    )
    assert len(sort_calls) == 2
