"""Tests for the argmax sender IDs stored by max pooling: tie-breaking and integer width."""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pytest

from hostweave.models.blocks import Blocks
from hostweave.models.edge_table import EdgeTable, Part
from hostweave.models.pooling import MaxPooling, pool_blocks
from hostweave.models.vectors import Vectors
from hostweave.operators.graph import HostGraph, host_graph
from tests.building import make_flows, frame


@pytest.mark.parametrize("senders", [1, 2, 256, 257])
def test_argmax_breaks_ties_by_smallest_id(senders):
    edges = {
        "src": np.arange(senders) * 3,
        "dst": [0] * senders,
        "mean": [1.0] * senders,
        "own": [0.0] * senders,
    }
    messages = np.random.default_rng(0).integers(0, 90, (senders, 40)).astype(float)
    result = MaxPooling().partial(Part.of(pa.table(edges), all_send=False), messages)
    np.testing.assert_array_equal(result["winners"], [3 * messages.argmax(axis=0)])


@pytest.mark.parametrize("first_id, size", [(0, 4), (2**31 - 1, 8)])
def test_training_argmax_uses_32_bits_unless_ids_need_64(spark, first_id, size):
    graph = host_graph(frame(spark, make_flows([(0, 1), (1, 2), (2, 0)])))
    nodes = graph.nodes.withColumn("node_id", graph.nodes.node_id + first_id)
    edges = graph.edges.withColumns(
        {id_col: graph.edges[id_col] + first_id for id_col in ("src_id", "dst_id")}
    )
    blocks = Blocks.of(EdgeTable.of(HostGraph(nodes, edges), width=1))
    vectors = Vectors(blocks.packed(nodes.selectExpr("node_id", "array(1D) AS vector")))
    with ExitStack() as cleanup:
        table = pool_blocks(vectors, MaxPooling(), cleanup).table
        argmax_ids = table.reduced(
            lambda rows: list(rows["result"]["winners"].ravel()),
            list.__add__,
            [],
            cleanup,
        )
    assert sorted(argmax_ids) == [first_id, first_id + 1, first_id + 2] and {
        id_.itemsize for id_ in argmax_ids
    } == {size}
