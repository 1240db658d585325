"""Tests for sampled shortest paths on graphs too large for a single task."""

import pytest

from hostweave.operators import centrality, region_search, wave_search
from hostweave.operators.graph import GraphSettings, host_graph
from tests.building import make_flows, frame, make_hub_network
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("directed, lanes", [(False, 9), (True, 256)])
def test_partitioned_bfs_gives_same_estimates_without_pairwise_rows(
    spark, monkeypatch, directed, lanes
):
    flows = make_hub_network(hosts=30, flows=260) + make_flows([("x", "y"), ("y", "z")])
    graph = host_graph(frame(spark, flows), GraphSettings(directed=directed))
    expected = centrality.with_path_centralities(graph, samples=12).toArrow()
    monkeypatch.setattr(region_search, "REGION_ARCS", 20)
    monkeypatch.setattr(wave_search, "PART_ARCS", 40)
    monkeypatch.setattr(wave_search, "LANES", lanes)
    monkeypatch.delattr(centrality, "shortest_paths")
    assert_same_rows(centrality.with_path_centralities(graph, samples=12), expected)
