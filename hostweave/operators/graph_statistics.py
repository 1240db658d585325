"""Summary statistics for a host graph. Degree here counts edges, not flows, and a self-loop counts twice."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.operators.components import strong_components, weak_components
from hostweave.operators.graph import HostGraph
from hostweave.operators.reshaping import merge_summaries
from hostweave.scratch import broadcast_if_small, reliable_checkpoint
from hostweave.session import run_concurrently


def with_degrees(graph: HostGraph) -> DataFrame:
    """Return the nodes with ``degree``, ``attack_degree`` (attack edges only) and ``strength`` (weighted degree)."""
    endpoints = graph.edges.selectExpr(
        "explode(array(src_id, dst_id)) AS node_id", "is_attack", "weight"
    )
    degrees = endpoints.groupBy("node_id").agg(
        F.count("*").alias("degree"),
        F.sum("is_attack").alias("attack_degree"),
        F.sum("weight").alias("strength"),
    )
    return graph.nodes.join(degrees, "node_id", "left").fillna(
        0, ["degree", "attack_degree", "strength"]
    )


def with_risk_tiers(graph: HostGraph) -> DataFrame:
    """Return the nodes with their ``degree`` and a risk ``tier`` based on ``attack_ratio``."""
    tier = (
        F.when(F.col("attack_ratio") > 0.5, "high")
        .when(F.col("attack_ratio") > 0, "some")
        .otherwise("benign")
    )
    return (
        with_degrees(graph).drop("attack_degree", "strength").withColumn("tier", tier)
    )


def graph_summary(graph: HostGraph) -> DataFrame:
    """Compute the size, density, degree statistics and attack ratios of each graph."""
    summary = (
        with_degrees(graph)
        .groupBy(*graph.keys)
        .agg(
            F.expr("count(*) AS hosts"),
            F.expr("coalesce(sum(degree) div 2, 0) AS edges"),
            F.expr("coalesce(bigint(sum(strength) / 2), 0) AS num_flows"),
            F.expr("avg(degree) AS degree_mean"),
            F.expr("stddev_pop(degree) AS degree_std"),
            F.expr("min(degree) AS degree_min"),
            F.expr("max(degree) AS degree_max"),
            # The exact median buffers one count per distinct degree, and m edges give at most 2 sqrt(m) distinct degrees.
            F.expr("median(degree) AS degree_median"),
            F.expr("count_if(attack_ratio > 0) AS malicious_hosts"),
            F.expr("coalesce(sum(attack_degree) div 2, 0) AS malicious_edges"),
        )
    )
    directions = 1 if graph.directed else 2
    return summary.selectExpr(
        "*",
        f"if(hosts < 2, 0, {directions} * edges / (double(hosts) * (hosts - 1))) AS density",
        "coalesce(try_divide(malicious_hosts, hosts), 0) AS host_attack_ratio",
        "coalesce(try_divide(malicious_edges, edges), 0) AS edge_attack_ratio",
        f"{graph.directed} AS directed",
    )


def graph_statistics(graph: HostGraph, count_strong: bool = True) -> DataFrame:
    """Return ``graph_summary`` with counts of ``weak_components`` and, if directed and enabled, ``strong_components``."""
    algorithms = {"weak_components": weak_components}
    if graph.directed and count_strong:
        algorithms["strong_components"] = strong_components
    memberships = run_concurrently(
        graph.nodes.sparkSession,
        *(partial(func, graph) for func in algorithms.values()),
    )
    counts = [
        membership.groupBy(*graph.keys).agg(F.count_distinct("component").alias(name))
        for name, membership in zip(algorithms, memberships)
    ]
    return merge_summaries(graph_summary(graph), *counts, keys=graph.keys)


def top_degree_subgraph(graph: HostGraph, max_hosts: int = 100) -> HostGraph:
    """Return the subgraph induced by the highest-degree hosts, with risk tiers and edge line widths from 1 to 4."""
    ranked = with_risk_tiers(graph).orderBy(F.desc("degree"), "node_id")
    hosts = reliable_checkpoint(
        ranked.limit(max_hosts).select(
            "node_id", "ip", "degree", "attack_ratio", "tier"
        )
    )
    edges = graph.edges.select("src_id", "dst_id", F.col("weight").cast("bigint"))
    lookup = broadcast_if_small(hosts)
    for endpoint in ("src", "dst"):
        endpoints = lookup.selectExpr(
            f"node_id AS {endpoint}_id",
            f"ip AS {endpoint}_ip",
            f"tier AS {endpoint}_tier",
        )
        edges = edges.join(endpoints, f"{endpoint}_id")
    edges = reliable_checkpoint(edges)
    max_weight = edges.select(F.max("weight")).scalar()
    return HostGraph(
        hosts,
        edges.withColumn("relative_weight", 1 + 3 * F.col("weight") / max_weight),
        graph.directed,
    )
