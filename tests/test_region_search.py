"""Tests for blockwise shortest-path search and its pairwise fallback for oversized reachable regions."""

import pytest

from hostweave import scratch
from hostweave.operators import region_search
from hostweave.operators.centrality import with_path_centralities
from hostweave.operators.graph import address_graph
from tests.brute_force import Graph
from tests.building import make_flows, frame, make_hub_network
from tests.comparing import assert_same_rows
from tests.measuring import stages_run

PATH_COLUMNS = ("ip", "reached_by", "total_distance", "betweenness", "closeness")


@pytest.fixture(autouse=True)
def no_table_is_small(monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)


def test_connected_pairs_are_not_shuffled(spark):
    flows = make_flows(
        [
            pair
            for client in range(300)
            for pair in ((client, "server"), ("server", client))
        ]
    )
    graph = address_graph(frame(spark, flows))
    with stages_run(spark) as stages:
        actual = with_path_centralities(graph)
    assert_same_rows(
        actual.select(*PATH_COLUMNS), Graph(flows).hosts(centralities=True)
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 300 * 300 / 4


def test_oversized_blocks_fall_back_to_pairwise_search(spark, monkeypatch):
    monkeypatch.setattr(region_search, "REGION_ARCS", 12)
    monkeypatch.setattr(region_search, "BLOCK_SOURCES", 2)
    flows = make_hub_network(hosts=9, flows=45) + make_flows(
        [("v", "w"), ("w", "x"), ("x", "y"), ("y", "z"), (2, "x")]
    )
    actual = with_path_centralities(address_graph(frame(spark, flows)), bucket_arcs=2)
    assert_same_rows(
        actual.select(*PATH_COLUMNS), Graph(flows).hosts(centralities=True)
    )
