"""Tests for executor disk cleanup after building graph snapshots."""

import time

from hostweave.operators.graph import GraphSettings
from hostweave.plans.graph_building import snapshot_graphs
from tests.building import frame, make_hub_network
from tests.measuring import list_shuffle_files


def test_building_snapshots_leaves_no_shuffle_files(spark):
    flows = frame(spark, make_hub_network(40, 90))
    initial_files = list_shuffle_files(spark)
    snapshots = snapshot_graphs(flows, GraphSettings(centralities=False))
    # Executors delete shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - initial_files
    assert (
        snapshots.nodes.sparkSession is spark and snapshots.edges.sparkSession is spark
    )
    total_out_degree = sum(host.out_degree for host in snapshots.nodes.collect())
    assert (
        total_out_degree == sum(edge.weight for edge in snapshots.edges.collect()) > 0
    )
