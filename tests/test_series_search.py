"""Tests for shortest paths in per-window graphs, where small graphs are searched without joins."""

from hostweave import scratch
from hostweave.operators import region_search
from hostweave.operators.centrality import with_path_centralities
from hostweave.operators.graph import address_graph
from tests.brute_force import Graph
from tests.building import SMALL_FLOW_SCHEMA, make_flows, frame, make_hub_network
from tests.comparing import assert_same_rows
from tests.measuring import stages_run
from tests.test_region_search import PATH_COLUMNS


def build_windowed_graph(spark, windows):
    flows = [
        flow | {"time_window": window}
        for window, window_flows in enumerate(windows)
        for flow in window_flows
    ]
    return address_graph(
        frame(spark, flows, f"{SMALL_FLOW_SCHEMA}, time_window bigint"),
        keys=("time_window",),
    )


def assert_exact_path_metrics(actual, windows):
    actual = actual.checkpoint()
    for window, window_flows in enumerate(windows):
        window_metrics = actual.filter(f"time_window = {window}").select(*PATH_COLUMNS)
        assert_same_rows(window_metrics, Graph(window_flows).hosts(centralities=True))


def test_long_paths_in_small_graphs_do_not_need_a_stage_per_hop(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    windows = [
        make_flows([(n, n + 1) for n in range(12)]),
        make_hub_network(9, 45),
        make_flows([(0, 0)]),
    ]
    graph = build_windowed_graph(spark, windows)
    with stages_run(spark) as stages:
        actual = with_path_centralities(graph)
    assert_exact_path_metrics(actual, windows)
    assert len(stages) < 30


def test_only_oversized_graphs_fall_back_to_blockwise_search(spark, monkeypatch):
    monkeypatch.setattr(region_search, "REGION_ARCS", 40)
    monkeypatch.setattr(region_search, "BLOCK_SOURCES", 2)
    star_edges = [
        pair for client in range(5) for pair in ((client, "server"), ("server", client))
    ]
    windows = [
        make_flows(star_edges),
        make_flows([(0, 1), (0, 2), (1, 3), (2, 3), (3, 4)]),
    ]
    graph = build_windowed_graph(spark, windows)
    _, oversized = region_search.small_graph_path_sums(graph.links(), graph.keys, 1000)
    assert [row.time_window for row in oversized.collect()] == [0]
    assert_exact_path_metrics(with_path_centralities(graph), windows)
