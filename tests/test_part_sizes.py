"""Tests that the number of vectors per task stays bounded when edge density is skewed."""

import numpy as np

from hostweave.models.edge_table import EdgeTable, PartSizes
from hostweave.models.pooling import MaxPooling, pool
from hostweave.models.vectors import ROW_BATCH_SIZE, Vectors
from hostweave.operators.graph import host_graph
from tests.brute_force import Graph
from tests.building import make_flows, frame
from tests.test_layers import collect_matrix, vector_table


def test_splits_partitions_with_many_hosts_without_changing_pooling_results(spark):
    clique_edges = [(src, dst) for src in range(20) for dst in range(20)]
    flows = make_flows(
        clique_edges + [(f"far{n:03d}a", f"far{n:03d}b") for n in range(130)]
    )
    edges = EdgeTable.of(
        host_graph(frame(spark, flows)), width=2, sizes=PartSizes(vector_cells=100)
    )
    host_counts = [
        len({*partition.src, *partition.dst})
        for _, partition in edges.rows.toPandas().groupby("part")
    ]
    assert len(host_counts) == edges.parts < 10 and max(host_counts) <= 60
    sender_mask = Graph(flows).adjacency.T > 0
    values = np.random.default_rng(0).normal(size=(len(sender_mask), 2))
    maxima = [
        values[row].max(axis=0) if row.any() else np.zeros(2) for row in sender_mask
    ]
    pooled = pool(
        edges, Vectors(edges.aligned(vector_table(spark, values))), MaxPooling()
    ).computed()
    np.testing.assert_array_equal(collect_matrix(pooled), np.hstack([values, maxima]))


def test_embeddings_are_computed_in_bounded_batches(spark):
    edges = EdgeTable.of(host_graph(frame(spark, make_flows([(0, 1)]))), width=1)
    table = edges.aligned(vector_table(spark, np.zeros((5 * ROW_BATCH_SIZE, 1))))
    batch_sizes = Vectors(table).then(lambda matrix, _: matrix + len(matrix)).computed()
    assert collect_matrix(batch_sizes).max() == ROW_BATCH_SIZE
