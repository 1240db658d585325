"""Test skewed joins where one host is on a third of all edges, with broadcast joins and AQE skew handling disabled."""

import pytest
from pyspark.sql import functions as F

from hostweave import scratch
from hostweave.operators.clustering import with_clustering
from hostweave.operators.graph import host_graph, with_node_ids
from hostweave.operators.hubs import HostLookup
from hostweave.operators.traversal import propagate_minima
from hostweave.session import iterative_session
from tests.brute_force import Graph
from tests.building import frame, make_hub_network
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def no_table_is_small(monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)


def test_node_id_join_spreads_hub_edges_across_partitions(spark):
    ids = iterative_session(spark, 12).range(30_000)
    edges = ids.selectExpr(
        "string(id) AS src_ip", "string(if(id % 3 = 0, 0, id - 1)) AS dst_ip"
    )
    edges_with_ids = with_node_ids(
        edges, ids.selectExpr("string(id) AS ip", "id AS node_id")
    )
    match_count_expr = F.expr(
        "count_if(src_id = bigint(src_ip) AND dst_id = bigint(dst_ip))"
    )
    partition_stats = (
        edges_with_ids.groupBy(F.spark_partition_id())
        .agg(F.count("*"), match_count_expr)
        .collect()
    )
    assert (
        sum(size for _, size, _ in partition_stats)
        == sum(matches for *_, matches in partition_stats)
        == 30_000
    )
    assert max(size for _, size, _ in partition_stats) < 4000


def test_clustering_coefficient_with_split_hub(spark):
    flows = make_hub_network(hosts=14, flows=60)
    actual = with_clustering(host_graph(frame(iterative_session(spark, 3), flows)))
    assert_same_rows(
        actual.select("ip", "clustering"), Graph(flows).hosts(centralities=True)
    )


def test_minima_propagate_through_split_hub(spark):
    session = iterative_session(spark, 3)
    edges = frame(
        session,
        [(1, 5), (7, 0), *((5, leaf) for leaf in range(8, 40))],
        "src bigint, dst bigint",
    )
    minima = propagate_minima(
        edges, session.range(40).selectExpr("id AS node_id", "id AS lowest")
    )
    assert collect_sorted_rows(minima) == [
        (host, 1 if host == 5 or host >= 8 else host) for host in range(40)
    ]


def test_minima_size_estimate_does_not_compound_across_iterations(spark):
    chain = spark.range(6).selectExpr("id AS src", "id + 1 AS dst")
    minima = propagate_minima(
        chain, spark.range(7).selectExpr("id AS node_id", "id AS lowest")
    )
    assert collect_sorted_rows(minima) == [(host, 0) for host in range(7)]
    assert minima._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20


def test_lookup_above_threshold_is_not_broadcast_despite_small_file_size(spark, capsys):
    lookup = HostLookup(
        scratch.staged(spark.range(50).selectExpr("id AS node_id", "1 AS degree")),
        "degree",
    )
    edges = spark.range(49).selectExpr("id AS src", "id + 1 AS dst")
    lookup.join(edges, {"src": "node_id"}, ["degree"], spread_by="dst").explain()
    assert "SortMergeJoin" in capsys.readouterr().out
