"""Tests for individual layer operations on plain DataFrames."""

import re

import numpy as np
import pytest
from pyspark.errors import PythonException

from hostweave.models.aggregates import batch_moments, mean_pool
from hostweave.models.dense import batch_normalize, dense_transform
from hostweave.models.dropout import Dropout
from hostweave.models.edge_table import EdgeTable, PartSizes
from hostweave.models.lstm import Lstm
from hostweave.models.pooling import MaxPooling, Pooling, SoftmaxPooling, pool
from hostweave.models.recurrence import Recurrence
from hostweave.models.vectors import Vectors
from hostweave.operators.graph import host_graph
from tests import dense_models
from tests.brute_force import Graph
from tests.building import make_flows, frame

# A server with high in-degree, a scanner with high out-degree, a chain, a self-loop and a host with no incoming edges.
HUB_EDGES = [pair for n in range(40) for pair in ((n, "server"), ("scanner", n))]
FLOWS = make_flows([*HUB_EDGES, *((n, n + 1) for n in range(20)), (3, 3)])
DENSE_GRAPH = Graph(FLOWS)
VALUES = np.random.default_rng(0).normal(size=(len(DENSE_GRAPH.ips), 6))


@pytest.fixture(scope="module")
def edges(spark):
    return EdgeTable.of(
        host_graph(frame(spark, FLOWS)), width=1, sizes=PartSizes(most_cells=36)
    )


def vector_table(spark, values=VALUES):
    return frame(spark, list(enumerate(values)), "node_id bigint, vector array<double>")


def collect_matrix(df, order_by="node_id") -> np.ndarray:
    return np.array(
        [row.vector for row in sorted(df.collect(), key=lambda row: row[order_by])]
    )


def pooled(spark, edges, pooling, values=VALUES):
    return pool(
        edges, Vectors(edges.aligned(vector_table(spark, values))), pooling
    ).computed()


def test_partitions_are_balanced_and_hub_edges_are_split(edges):
    rows = edges.rows.toPandas()
    assert (
        edges.parts == 4
        and len(rows) == np.maximum(DENSE_GRAPH.adjacency, np.eye(len(VALUES))).sum()
    )
    assert rows.groupby("part").size().max() <= 38
    for is_hub_edge in (
        rows.dst == DENSE_GRAPH.ids["hserver"],
        rows.src == DENSE_GRAPH.ids["hscanner"],
    ):
        assert rows[is_hub_edge].groupby("part").size().max() <= 15


def test_weighted_sum_and_max_pooling_over_senders(spark, edges):
    sender_mask = DENSE_GRAPH.adjacency.T > 0
    means = sender_mask @ VALUES / np.maximum(sender_mask.sum(axis=1, keepdims=True), 1)
    maxima = [
        VALUES[row].max(axis=0) if row.any() else np.zeros(6) for row in sender_mask
    ]
    np.testing.assert_allclose(
        collect_matrix(pooled(spark, edges, Pooling(["own", "mean"]))),
        np.hstack([VALUES, means]),
    )
    np.testing.assert_array_equal(
        collect_matrix(pooled(spark, edges, MaxPooling())), np.hstack([VALUES, maxima])
    )


def test_partial_softmaxes_merge_exactly_with_large_scores(spark, edges):
    messages = VALUES * [1, 900, 1, 900, 1, 1]
    raw_scores = messages[:, None, :2] + messages[None, :, 2:4]
    is_neighbour = (
        np.maximum(DENSE_GRAPH.adjacency.T, np.eye(len(messages)))[..., None] > 0
    )
    scores = np.where(is_neighbour, np.maximum(raw_scores, 0.2 * raw_scores), -np.inf)
    attention = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
    actual = collect_matrix(pooled(spark, edges, SoftmaxPooling(heads=2), messages))
    np.testing.assert_allclose(
        actual, (attention * messages[:, 4:]).sum(axis=1), rtol=1e-10
    )


def test_layer_shuffles_vectors_twice_without_shuffling_edges(spark, edges, capsys):
    first_layer = pool(edges, Vectors(edges.aligned(vector_table(spark))), Pooling())
    pool(edges, first_layer, Pooling()).table.explain()
    exchanges = re.findall(r"Exchange (\w+)", capsys.readouterr().out)
    assert exchanges == ["hashpartitioning", "shufflepartitionidpassthrough"] * 2 + [
        "hashpartitioning"
    ]


def test_rejects_vector_table_with_missing_host(spark, edges):
    with pytest.raises(PythonException, match="one row for every host"):
        pooled(spark, edges, Pooling(), VALUES[:-1]).collect()


def test_dense_transform_with_activation_and_dropout(spark):
    weight = VALUES[:4]
    bias = VALUES[4, :4]
    dropout = Dropout(0.5, seed=1)
    df = vector_table(spark).selectExpr("*", "'kept' AS note")
    linear = VALUES @ weight.T + bias
    np.testing.assert_allclose(
        collect_matrix(dense_transform(df, weight, bias)), linear
    )
    dropout_df = dense_transform(df.repartition(3), weight, bias, "elu", dropout)
    mask = dropout.factors("", linear, np.arange(len(VALUES)))
    np.testing.assert_allclose(
        collect_matrix(dropout_df),
        np.where(linear > 0, linear, np.expm1(linear)) * mask,
    )
    assert dropout_df.columns == df.columns


def test_batch_moments_are_numerically_stable_with_large_offset(spark):
    df = vector_table(spark, VALUES + 1e6).repartition(3)
    moments = batch_moments(df)
    assert moments.rows == len(VALUES) and batch_moments(df.limit(0)).rows == 0
    np.testing.assert_allclose(moments.variance, VALUES.var(axis=0), rtol=1e-8)
    expected = (
        2 * (VALUES - VALUES.mean(axis=0)) / np.sqrt(VALUES.var(axis=0) + 1e-5) + 3
    )
    np.testing.assert_allclose(
        collect_matrix(batch_normalize(df, moments, 2.0, 3.0)), expected, atol=1e-7
    )


def test_mean_pooling_by_arbitrary_key(spark):
    means = mean_pool(
        vector_table(spark).repartition(3).selectExpr("node_id % 2 AS graph", "vector"),
        "graph",
    )
    np.testing.assert_allclose(
        collect_matrix(means, "graph"),
        [VALUES[::2].mean(axis=0), VALUES[1::2].mean(axis=0)],
    )


def test_lstm_splits_sequence_across_rows_and_matches_unsegmented_run(spark):
    lstm = Lstm("reader", 6, 2)
    rng = np.random.default_rng(1)
    tensors = {name: rng.normal(size=shape) for name, shape in lstm.shapes().items()}
    steps = vector_table(spark).selectExpr(
        "0L AS sequence", "node_id AS position", f"{len(VALUES)} AS length", "*"
    )
    recurrence = Recurrence.of((lstm,), tensors, segment_steps=16)
    segments = recurrence.segments(steps)
    assert sorted(len(row.inputs) // 6 for row in segments.collect()) == [10, 16, 16]
    outputs = collect_matrix(recurrence.outputs(segments), "position")
    np.testing.assert_allclose(
        outputs, dense_models.lstm(tensors, "reader", VALUES), atol=1e-12
    )
