"""Tests for attention with heads wider than the input, checked against the dense reference implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostweave.models.architecture import Architecture
from hostweave.models.scoring import embed_hosts
from hostweave.operators.graph import host_graph
from tests.building import frame
from tests.measuring import stages_run
from tests.test_layers import collect_matrix
from tests.test_models import FLOWS, Y, dense_embeddings, random_model


@pytest.fixture(scope="module")
def graph(spark):
    base_graph = host_graph(frame(spark, FLOWS))
    return base_graph.with_nodes(
        base_graph.nodes.withColumn("split_name", F.lit("train"))
    )


def test_three_layers_shuffle_full_width_vectors_only_once(spark, graph):
    model = random_model(Architecture("gat", hidden_dim=64, num_heads=16))
    with stages_run(spark) as stages:
        embeddings_df = embed_hosts(graph, model)
    np.testing.assert_allclose(
        collect_matrix(embeddings_df),
        dense_embeddings(model.architecture, model.tensors),
    )
    assert (
        sum(stage.shuffleWriteBytes() > len(Y) * 64 * 16 * 8 / 2 for stage in stages)
        == 1
    )
