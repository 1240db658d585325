"""Queries that build the host graph and compute its statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostweave.operators import edges, graph_statistics as statistics, histograms, hosts
from hostweave.operators.graph import (
    GraphSettings,
    HostGraph,
    address_graph,
    host_graph,
    with_self_loops,
)
from hostweave.plans.graph_building import build_graph, publish_graph
from hostweave.plans.graph_merging import (
    initialize_graph_store,
    merge_feed,
    read_merged_edges,
)
from hostweave.scratch import reliable_checkpoint, scratch_path
from hostweave.sources.tables import read_table

MIN_FLOWS = 2

_SIZE_AND_DEGREE_COLUMNS = (
    "hosts",
    "edges",
    "density",
    "degree_mean",
    "degree_std",
    "degree_min",
    "degree_max",
    "degree_median",
)


def host_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a contiguous integer node ID to each IP address."""
    return hosts.host_vertices(read_table(spark, tables, "flows"))


def host_traffic_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each host's flow counts, attack ratio, traffic volume, port diversity and class label."""
    return hosts.host_traffic(read_table(spark, tables, "flows"))


def hosts_by_attack_involvement(spark: SparkSession, tables: str) -> DataFrame:
    """Return host traffic features sorted by descending attack ratio."""
    return host_traffic_features(spark, tables).orderBy(F.desc("attack_ratio"), "ip")


def approx_port_diversity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute flow counts and approximate distinct port counts per host."""
    return hosts.approximate_port_diversity(read_table(spark, tables, "flows"))


def aggregate_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate flows into one edge per source-destination pair, with eight traffic attributes."""
    return edges.edge_attributes(edges.edge_totals(read_table(spark, tables, "flows")))


def edge_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edge list keyed by node IDs, with five features per edge."""
    return host_graph(read_table(spark, tables, "flows")).edges


def self_loop_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edge list with a self-loop added for each host."""
    graph = host_graph(read_table(spark, tables, "flows"))
    return with_self_loops(graph).select(
        "src_id", "dst_id", "added", *graph.edges.columns[2:]
    )


def min_flow_graph(
    spark: SparkSession, tables: str, min_flows: int = MIN_FLOWS
) -> DataFrame:
    """Count each host's remaining edges and flows after pruning edges with fewer than ``min_flows`` flows."""
    return edges.pruning_report(
        edges.edge_totals(read_table(spark, tables, "flows")), min_flows
    )


def min_flow_edges(
    spark: SparkSession, tables: str, min_flows: int = MIN_FLOWS
) -> DataFrame:
    """Return the edges retained by the pruning in ``min_flow_graph``, with five features each."""
    return edges.frequent_edges(
        edges.edge_totals(read_table(spark, tables, "flows")), min_flows
    )


def last_flow_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Build edges using only the last flow of each source-destination pair."""
    return edges.last_flow_edges(read_table(spark, tables, "flows")).drop("last_seen")


def undirected_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return one undirected edge per pair of hosts with flows in either direction."""
    directed_edges = edges.edge_features(
        edges.edge_totals(read_table(spark, tables, "flows"))
    )
    return edges.undirected_edges(directed_edges).withColumnsRenamed(
        {"src_ip": "ip_low", "dst_ip": "ip_high"}
    )


def build_host_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write the host graph, then return its nodes with 15 features and a class label each."""
    return build_graph(
        read_table(spark, tables, "flows"), scratch_path(spark, "graph")
    ).nodes


def graph_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ``edge_features`` edge list after writing the graph and reading it back."""
    return publish_graph(
        host_graph(read_table(spark, tables, "flows")), scratch_path(spark, "graph")
    ).edges


def merge_feed_into_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the feed into the graph built from the flows and return each stored edge with its merge action."""
    store_path = scratch_path(spark, "growing-graph")
    initialize_graph_store(read_table(spark, tables, "flows"), store_path)
    merge_feed(read_table(spark, tables, "flow_feed"), store_path)
    return read_merged_edges(spark, store_path)


def graph_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute size, density, degree statistics, component counts and attack ratios for the directed graph."""
    return statistics.graph_statistics(
        address_graph(read_table(spark, tables, "flows"))
    ).select(
        *_SIZE_AND_DEGREE_COLUMNS,
        "weak_components",
        "strong_components",
        "malicious_hosts",
        "malicious_edges",
        "host_attack_ratio",
        "edge_attack_ratio",
    )


def undirected_graph_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute size, density, degree and component statistics for the undirected graph without single-flow edges."""
    graph = address_graph(
        read_table(spark, tables, "flows"), directed=False, min_flows=MIN_FLOWS
    )
    return statistics.graph_statistics(graph).selectExpr(
        *_SIZE_AND_DEGREE_COLUMNS, "weak_components AS components"
    )


def host_risk_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each host's degree, attack ratio and risk tier."""
    tiers = statistics.with_risk_tiers(
        address_graph(read_table(spark, tables, "flows"))
    )
    return tiers.select("ip", "degree", "attack_ratio", "tier")


def host_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 50-bin histograms of host degree and attack ratio."""
    return histograms.host_histograms(
        reliable_checkpoint(host_risk_tiers(spark, tables))
    )


def _top_degree_graph(spark: SparkSession, tables: str) -> HostGraph:
    graph = host_graph(
        read_table(spark, tables, "flows"), GraphSettings(edge_features=False)
    )
    return statistics.top_degree_subgraph(graph)


def top_degree_subgraph(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges among the 100 highest-degree hosts, with risk tiers and line widths for plotting."""
    subgraph_edges = _top_degree_graph(spark, tables).edges
    return subgraph_edges.select(
        "src_ip", "dst_ip", "weight", "relative_weight", "src_tier", "dst_tier"
    )


def top_degree_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 hosts in ``top_degree_subgraph``, including isolated nodes."""
    return _top_degree_graph(spark, tables).nodes
