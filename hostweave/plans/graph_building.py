"""Build and publish a host graph or a series of graph snapshots from flows."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hostweave import files
from hostweave.operators.centrality import with_centralities
from hostweave.operators.graph import (
    GraphSettings,
    HostGraph,
    host_graph,
    with_self_loops,
)
from hostweave.operators.graph_statistics import graph_statistics, top_degree_subgraph
from hostweave.operators.windows import WindowSettings, snapshot_flows
from hostweave.schema import HOST_FEATURES
from hostweave.session import run_concurrently, bind_to_session, shuffle_cleanup_session
from hostweave.sources.graph_store import read_graph, write_graph, write_snapshots
from hostweave.sources.reports import figures
from hostweave.sources.versions import current_version, new_version

log = logging.getLogger(__name__)


def featured_graph(
    flows: DataFrame,
    settings: GraphSettings = GraphSettings(),
    keys: tuple[str, ...] = (),
    order: str = "row_id",
) -> HostGraph:
    """Build the host graph with features cast to double in feature vector order, including centralities if enabled."""
    graph = host_graph(flows, settings, keys, order)
    if settings.centralities:
        graph = with_centralities(graph, settings.path_samples)
    feature_exprs = [
        f"double({name}) AS {name}"
        for name in HOST_FEATURES
        if name in graph.nodes.columns
    ]
    return graph.with_nodes(
        graph.nodes.selectExpr(*keys, "node_id", "ip", *feature_exprs, "y")
    )


def snapshot_graphs(
    flows: DataFrame,
    settings: GraphSettings = GraphSettings(),
    windows: WindowSettings = WindowSettings(),
) -> HostGraph:
    """Build an independent graph from each snapshot's flows, using one set of joins for all snapshots.

    The snapshots together have about as many host rows as flows, so the intermediate shuffle data is several times
    the size of the result and is cleaned up.
    """
    spark = flows.sparkSession
    windowed = snapshot_flows(
        bind_to_session(shuffle_cleanup_session(spark), flows), windows
    )
    graphs = featured_graph(windowed, settings, ("time_window",), "flow_order")
    return replace(
        graphs,
        nodes=bind_to_session(spark, graphs.nodes),
        edges=bind_to_session(spark, graphs.edges),
    )


def prepare_model_graph(graph: HostGraph) -> HostGraph:
    """Add self-loops if enabled in the graph settings. The added loops do not count towards features or statistics."""
    return (
        replace(graph, edges=with_self_loops(graph))
        if graph.settings.self_loops
        else graph
    )


def build_graph(
    flows: DataFrame, output: str, settings: GraphSettings = GraphSettings()
) -> HostGraph:
    """Build and publish the graph with ``statistics.json`` and the ``top_hosts`` subgraph, then read it back."""
    spark = flows.sparkSession
    graph = featured_graph(flows, settings)
    with new_version(spark, output) as version_dir:
        statistics, *_ = run_concurrently(
            spark,
            lambda: figures(graph_statistics(graph)),
            lambda: write_graph(prepare_model_graph(graph), version_dir),
            lambda: write_graph(top_degree_subgraph(graph), f"{version_dir}/top_hosts"),
        )
        log.info("Graph statistics: %s", statistics)
        files.write_json(spark, f"{version_dir}/statistics.json", statistics)
    return read_published_graph(spark, output)


def publish_graph(graph: HostGraph, output: str) -> HostGraph:
    """Publish a graph without the reports that ``build_graph`` writes, then read it back."""
    spark = graph.nodes.sparkSession
    with new_version(spark, output) as version_dir:
        write_graph(graph, version_dir)
    return read_published_graph(spark, output)


def read_published_graph(spark: SparkSession, output: str) -> HostGraph:
    return read_graph(spark, current_version(spark, output))


def build_snapshots(
    flows: DataFrame,
    output: str,
    settings: GraphSettings = GraphSettings(),
    windows: WindowSettings = WindowSettings(),
) -> str:
    """Build and publish each snapshot's full graph, and return the directory to pass to ``read_snapshot``."""
    with new_version(flows.sparkSession, output) as version_dir:
        write_snapshots(
            prepare_model_graph(snapshot_graphs(flows, settings, windows)), version_dir
        )
    return version_dir
