"""Compare models on a partitioned graph with a split hub against dense reference models on the full graph."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from hostweave.models import network
from hostweave.models.architecture import Architecture, Model
from hostweave.models.dropout import Dropout
from hostweave.models.edge_table import PartSizes
from hostweave.models.scoring import score_hosts
from hostweave.models.store import load_saved_model
from hostweave.operators.graph import host_graph
from hostweave.sources.tables import read_table
from tests import dense_models
from tests.brute_force import Graph
from tests.building import frame, make_hub_network

FLOWS = make_hub_network()
DENSE_GRAPH = Graph(FLOWS)
Y = np.array([host["y"] for host in DENSE_GRAPH.hosts()])

ARCHITECTURES = {
    "gcn without normalisation": Architecture(
        "gcn", hidden_dim=4, num_layers=2, batch_norm=False
    ),
    "gat": Architecture("gat", hidden_dim=3, num_heads=2),
    "sage max": Architecture("sage", hidden_dim=4, num_layers=2, aggregator="max"),
    "sage lstm": Architecture("sage", hidden_dim=3, num_layers=2, aggregator="lstm"),
    "hybrid": Architecture("hybrid", hidden_dim=4, num_layers=2),
}


@pytest.fixture(scope="module")
def graph(spark):
    base_graph = host_graph(frame(spark, FLOWS))
    return base_graph.with_nodes(
        base_graph.nodes.withColumn("split_name", F.lit("train"))
    )


def random_model(architecture: Architecture) -> Model:
    rng = np.random.default_rng(3)
    tensors = {
        name: rng.normal(0, 0.4, shape) for name, shape in architecture.shapes().items()
    }
    variances = {
        name: np.exp(value) for name, value in tensors.items() if name.endswith(".var")
    }
    return Model(architecture, tensors | variances)


def small_partition_sizes(architecture: Architecture) -> PartSizes:
    return PartSizes(most_cells=28 * architecture.width())


@pytest.fixture(autouse=True)
def short_segments(monkeypatch):
    # With the LSTM aggregator, the hub's senders span three segments.
    monkeypatch.setattr(network, "SEGMENT_SENDERS", 9)


def dense_embeddings(architecture, tensors, training=False):
    inputs = dense_models.model_input(DENSE_GRAPH.hosts(), architecture.input_features)
    model_type = architecture.model_type
    aggregator = architecture.aggregator
    return dense_models.embed(
        tensors, model_type, aggregator, DENSE_GRAPH.adjacency, inputs, training
    )


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_partitioned_scoring_matches_dense_embeddings(graph, name):
    model = random_model(ARCHITECTURES[name])
    scores = (
        score_hosts(graph, model, small_partition_sizes(model.architecture))
        .orderBy("node_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.embedding for row in scores],
        dense_embeddings(model.architecture, model.tensors),
    )


def test_dropout_preserves_mean_and_varies_by_epoch():
    template = np.zeros((2000, 30))
    ids = np.arange(2000)
    first, second = (
        Dropout(0.25, 42, epoch).factors("conv1", template, ids) for epoch in (1, 2)
    )
    assert first.mean() == pytest.approx(1, abs=0.01)
    assert ((first == 0) & (second == 0)).mean() == pytest.approx(0.25**2, abs=0.005)
    np.testing.assert_array_equal(
        Dropout(0.25, 42, 1).factors("conv1", template[:2], ids[[9, 4]]), first[[9, 4]]
    )


def test_rejects_invalid_saved_models(spark, tiny_tables):
    models, tensors = (
        read_table(spark, tiny_tables, name)
        for name in ("saved_models", "model_tensors")
    )
    with pytest.raises(LookupError, match="no saved model"):
        load_saved_model(models, tensors, "absent")
    with pytest.raises(ValueError, match="lacks the tensor norm2.var"):
        load_saved_model(models, tensors.filter("tensor_name != 'norm2.var'"), "gcn")
    with pytest.raises(ValueError, match="conv1.weight has the shape"):
        load_saved_model(models, tensors.withColumn("shape", F.reverse("shape")), "gcn")
    with pytest.raises(ValueError, match="do not fill the shape"):
        load_saved_model(
            models, tensors.withColumn("weights", F.slice("weights", 1, 1)), "gcn"
        )
