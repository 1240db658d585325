"""Test edge partitioning for training on offices whose hosts have their own external peers and share one server."""

from hostweave.models.blocks import BLOCK_SIZES
from hostweave.models.edge_table import EdgeTable
from hostweave.operators.graph import host_graph
from tests.building import make_flows, frame

OFFICES = [
    [f"in{office:02d}.{host_index}" for host_index in range(8)] for office in range(70)
]
INTERNAL_EDGES = [
    (src, dst)
    for office in OFFICES
    for src in office
    for dst in office[:3]
    if src != dst
]
EXTERNAL_EDGES = [
    (host, f"out{peer_index}.{host[::-1]}")
    for office in OFFICES
    for host in office
    for peer_index in range(2)
]
PAIRS = (
    INTERNAL_EDGES
    + EXTERNAL_EDGES
    + [(host, "server") for office in OFFICES for host in office]
)


def test_external_hosts_are_colocated_with_their_neighbors(spark):
    graph = host_graph(frame(spark, make_flows(PAIRS)))
    edges = EdgeTable.of(graph, 4096, BLOCK_SIZES)
    host_count = graph.nodes.count()
    assert edges.rows.count() == len(PAIRS) + host_count
    assert edges.parts >= 4 and edges.routes["hosts"].count() < 1.05 * host_count
    assert (
        edges.rows.groupBy("part").count().toPandas()["count"].max()
        < 1.5 * (len(PAIRS) + host_count) / edges.parts
    )
