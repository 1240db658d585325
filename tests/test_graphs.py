import random

import numpy as np
import pytest

from hostweave import scratch
from hostweave.operators.centrality import find_equivalent_hosts, with_path_centralities
from hostweave.operators.components import (
    label_components,
    strong_components,
    weak_components,
)
from hostweave.operators.graph import GraphSettings, address_graph, host_graph
from hostweave.operators.graph_statistics import graph_statistics
from hostweave.operators.path_search import Arcs, distance_sums
from hostweave.plans.graph_building import snapshot_graphs
from hostweave.session import iterative_session
from hostweave.sources.reports import figures
from tests.brute_force import Graph, snapshots
from tests.building import SIX_HOST_FLOWS, make_flows, frame, make_hub_network
from tests.comparing import assert_same_rows, collect_sorted_rows

PATH_COLUMNS = ("ip", "reached_by", "total_distance", "betweenness", "closeness")


@pytest.mark.parametrize(
    "settings, edges, between_a_and_b",
    [
        (GraphSettings(aggregate_edges=False, min_flows=5), 7, (0, 1, 1, 7)),
        (GraphSettings(directed=False), 6, (0, 1, 1, 5)),
        (GraphSettings(directed=False, min_flows=2), 1, (0, 1, 2, 10)),
        (GraphSettings(directed=False, aggregate_edges=False), 6, (0, 1, 1, 5)),
    ],
)
def test_graph_settings_control_edge_aggregation(
    spark, settings, edges, between_a_and_b
):
    actual = collect_sorted_rows(
        host_graph(frame(spark, SIX_HOST_FLOWS), settings).edges
    )
    assert len(actual) == edges and actual[0][:4] == between_a_and_b


def expected_components(graph: Graph, same_component: np.ndarray) -> list[dict]:
    components = [
        [graph.ips[member] for member in np.flatnonzero(row)] for row in same_component
    ]
    return [
        {"ip": ip, "component": min(members), "component_size": len(members)}
        for ip, members in zip(graph.ips, components)
    ]


def test_weak_components_spanning_multiple_tasks(spark):
    node_ids = random.Random(0).sample(range(151), 151)
    chains = [(node_ids[n], node_ids[n + 1]) for n in range(150) if n != 100]
    flows = make_flows(chains + [(7, f"spoke{n}") for n in range(70)] + [("x", "x")])
    reference = Graph(flows, directed=False)
    actual = label_components(
        weak_components(address_graph(frame(spark, flows)), task_links=30)
    )
    assert_same_rows(
        actual, expected_components(reference, reference.shortest_paths()[0] >= 0)
    )


def test_strong_components_when_graph_exceeds_single_task(spark):
    rings = [
        (f"{n}.{ring}", f"{(n + 1) % 3}.{ring}") for ring in range(6) for n in range(3)
    ]
    bridges = [(f"0.{ring}", 0) for ring in range(3)] + [
        (0, f"0.{ring}") for ring in range(3, 6)
    ]
    flows = make_flows(
        rings
        + bridges
        + [pair for n in range(1, 12) for pair in ((0, n), (n, 0))]
        + [(3, "sink")]
    )
    reference = Graph(flows)
    reachable = reference.shortest_paths()[0] >= 0
    actual = label_components(
        strong_components(address_graph(frame(spark, flows)), task_links=8)
    )
    assert_same_rows(actual, expected_components(reference, reachable & reachable.T))


def test_strong_components_when_graph_fits_single_task(spark):
    rng = random.Random(1)
    ring = [(f"r{n}", f"r{(n + 1) % 60}") for n in range(60)]
    flows = make_flows(
        ring + [(n, n + rng.randint(-4, 6)) for n in range(200) for _ in range(2)]
    )
    reference = Graph(flows)
    reachable = reference.shortest_paths()[0] >= 0
    actual = label_components(strong_components(address_graph(frame(spark, flows))))
    assert_same_rows(actual, expected_components(reference, reachable & reachable.T))


def with_equivalent_hosts(flows: list[dict]) -> list[dict]:
    """Add flows for clients with identical out-neighbors (including sinks) and sinks with identical in-neighbors."""
    client_edges = [
        (f"client{n}", server)
        for n in range(4)
        for server in (1, 2, "printer0", "printer1")
    ]
    leaf_edges = [(f"leaf{n}", 3) for n in range(3)]
    extra_flows = make_flows(
        [*client_edges, *leaf_edges, *((4, f"printer{n}") for n in range(3))]
    )
    return flows + [flow | {"row_id": 1000 + flow["row_id"]} for flow in extra_flows]


def test_only_sources_or_sinks_with_identical_neighbors_are_equivalent(spark):
    classes = find_equivalent_hosts(
        address_graph(
            frame(spark, with_equivalent_hosts(make_hub_network(hosts=8, flows=50)))
        ).links()
    ).toPandas()
    equivalent_groups = sorted(
        sorted(group)
        for _, group in classes.node_id.groupby(classes.twins.map(tuple))
        if len(group) > 1
    )
    expected_sizes = {"client": 4, "leaf": 3, "printer": 2}
    assert equivalent_groups == [
        [f"h{kind}{n}" for n in range(size)] for kind, size in expected_sizes.items()
    ]


@pytest.mark.parametrize(
    "directed, broadcast_bytes, pairs_per_task",
    [(True, -1, 1000), (False, 1 << 20, 150)],
)
def test_path_centralities_with_split_hubs(
    spark, monkeypatch, directed, broadcast_bytes, pairs_per_task
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    flows = with_equivalent_hosts(make_hub_network(hosts=14, flows=50))
    graph = address_graph(frame(spark, flows), directed)
    expected = Graph(flows, directed).hosts(centralities=True)
    actual = with_path_centralities(graph, pairs_per_task=pairs_per_task, bucket_arcs=2)
    assert_same_rows(actual.select(*PATH_COLUMNS), expected)
    closeness_only = with_path_centralities(
        graph, betweenness=False, pairs_per_task=pairs_per_task, bucket_arcs=2
    )
    assert_same_rows(
        closeness_only.select("ip", "reached_by", "total_distance", "closeness"),
        expected,
    )


def test_multi_job_path_search_leaves_caller_session_unchanged(spark):
    session = spark.newSession()
    flows = make_flows([(n, n + 1) for n in range(21)] + [(3, "detour"), ("detour", 5)])
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    conf_before = session.conf.getAll
    actual = with_path_centralities(address_graph(frame(session, flows)))
    assert_same_rows(
        actual.select(*PATH_COLUMNS), Graph(flows).hosts(centralities=True)
    )
    assert session.conf.getAll == conf_before and actual.sparkSession is session


def test_distance_sums_packs_64_sources_per_row(spark):
    ids = iterative_session(spark, 2).range(1, 128)
    star_edges = ids.selectExpr(
        "stack(2, id, 0L, 0L, id) AS (src, dst)", "1D AS rate", "1D AS worth"
    )
    partial_sums, row_count = distance_sums(
        Arcs.of(star_edges, 256),
        ids.selectExpr("id AS host", "1L AS weight", "0D AS draw"),
    )
    assert row_count == 2 * 128
    assert collect_sorted_rows(
        partial_sums.groupBy("host").sum("reached_by", "total_distance")
    ) == [
        (0, 127, 127),
        *((host, 126, 252) for host in range(1, 128)),
    ]


def test_graph_metrics_are_computed_per_snapshot(spark):
    flows = make_hub_network(hosts=7, flows=45)
    references = {
        window: Graph(window_flows) for window, window_flows in snapshots(flows).items()
    }
    min_edges = min(
        int(reference.adjacency.sum() - reference.adjacency.trace())
        for reference in references.values()
    )
    graphs = snapshot_graphs(frame(spark, flows), GraphSettings(centralities=False))
    expected = [
        host | {"time_window": window}
        for window, reference in references.items()
        for host in reference.hosts(True)
    ]
    assert_same_rows(
        with_path_centralities(graphs).select("time_window", *PATH_COLUMNS), expected
    )
    task_local, contracted = (
        label_components(weak_components(graphs, edges_per_task))
        for edges_per_task in (1000, min_edges)
    )
    assert_same_rows(task_local, contracted)


def test_sampled_directed_centralities_are_accurate_when_sources_far_exceed_sample_size(
    spark,
):
    flows = make_hub_network(hosts=700, flows=6000)
    reference = Graph(flows)
    exact = reference.centralities()
    estimate = (
        with_path_centralities(host_graph(frame(spark, flows)), 128)
        .toPandas()
        .set_index("ip")
        .loc[reference.ips]
    )
    assert np.median(exact["reached_by"]) > 5 * 128
    assert np.isclose(estimate.closeness, exact["closeness"]).mean() < 0.1
    assert np.isclose(estimate.closeness, exact["closeness"], rtol=0.15).mean() >= 0.95
    assert (
        abs(estimate.betweenness - exact["betweenness"]).sum()
        <= 0.35 * exact["betweenness"].sum()
    )


def test_sampled_undirected_centralities_are_accurate_when_hosts_far_exceed_sample_size(
    spark,
):
    flows = make_hub_network(hosts=700, flows=2400)
    reference = Graph(flows, directed=False)
    exact = reference.centralities()
    graph = host_graph(frame(spark, flows), GraphSettings(directed=False))
    estimate = (
        with_path_centralities(graph, samples=128)
        .toPandas()
        .set_index("ip")
        .loc[reference.ips]
    )
    assert not np.allclose(estimate.closeness, exact["closeness"])
    np.testing.assert_allclose(estimate.closeness, exact["closeness"], rtol=0.1)
    np.testing.assert_allclose(estimate.betweenness, exact["betweenness"], atol=0.05)
    assert estimate.betweenness.sum() == pytest.approx(
        exact["betweenness"].sum(), rel=0.1
    )
