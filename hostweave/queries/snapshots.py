"""Queries that group flows into five-minute tumbling windows and build a host graph snapshot for each."""

from pyspark.sql import DataFrame, SparkSession

from hostweave.operators.edges import edge_features, edge_totals
from hostweave.operators.graph import address_graph
from hostweave.operators.graph_statistics import graph_statistics
from hostweave.operators.hosts import top_port_scanners
from hostweave.operators.windows import (
    WindowSettings,
    assign_windows,
    choose_windows,
    snapshot_flows,
)
from hostweave.plans.graph_building import build_snapshots
from hostweave.scratch import scratch_path
from hostweave.sources.graph_store import read_snapshot_tables
from hostweave.sources.tables import read_table

_WINDOW_KEYS = ("time_window",)


def assign_time_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the event time and window for each flow with both IP addresses and a parseable timestamp."""
    return assign_windows(read_table(spark, tables, "flows")).select(
        "row_id", "event_time", "time_window"
    )


def select_snapshot_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Mark up to 100 evenly spaced windows as sampled, and flag those with enough flows as snapshots."""
    return choose_windows(
        assign_windows(read_table(spark, tables, "flows")),
        WindowSettings(max_snapshots=100),
    )


def snapshot_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return each snapshot's edges, with five features per edge."""
    return edge_features(
        edge_totals(snapshot_flows(read_table(spark, tables, "flows")), _WINDOW_KEYS)
    )


def snapshot_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute graph size, density, connectivity and malicious host count per snapshot."""
    graphs = address_graph(
        snapshot_flows(read_table(spark, tables, "flows")), keys=_WINDOW_KEYS
    )
    return graph_statistics(graphs, count_strong=False).selectExpr(
        "time_window",
        "num_flows",
        "hosts",
        "edges",
        "degree_mean AS avg_degree",
        "density",
        "weak_components",
        "malicious_hosts",
    )


def window_port_scanners(spark: SparkSession, tables: str) -> DataFrame:
    """Return each snapshot's top ten hosts by distinct destination ports, an indicator of port scanning."""
    return top_port_scanners(
        snapshot_flows(read_table(spark, tables, "flows")), _WINDOW_KEYS
    )


def build_temporal_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write all snapshots, then return their nodes with 15 features and a class label each."""
    snapshots_path = build_snapshots(
        read_table(spark, tables, "flows"), scratch_path(spark, "snapshots")
    )
    nodes, _ = read_snapshot_tables(spark, snapshots_path)
    return nodes
