"""Exploratory analysis of a new capture: traffic, graph structure and class imbalance."""

from pyspark.sql import DataFrame

from hostweave.operators.graph import HostGraph, host_graph
from hostweave.operators.graph_statistics import (
    graph_summary,
    top_degree_subgraph,
    with_risk_tiers,
)
from hostweave.operators.histograms import class_histograms, host_histograms
from hostweave.operators.labels import label_dictionary, label_distribution, top_labels
from hostweave.operators.reshaping import merge_summaries
from hostweave.plans.ingestion import write_manifest
from hostweave.scratch import reliable_checkpoint
from hostweave.session import run_concurrently
from hostweave.sources.flow_files import FlowFiles
from hostweave.sources.flow_tables import read_flows, write_flows
from hostweave.sources.graph_store import write_graph
from hostweave.sources.versions import new_version


def explore(
    exports: FlowFiles, taxonomy: DataFrame, output: str, num_top_hosts: int = 50
) -> DataFrame:
    """Publish the flows, the graph and one table per chart, and return the single-row ``summary``."""
    spark = taxonomy.sparkSession
    with new_version(spark, output) as version_dir:
        write_manifest(exports, version_dir)
        write_flows(exports.flows(), f"{version_dir}/flows", "parquet")
        flows = read_flows(spark, f"{version_dir}/flows")
        labels, graph = run_concurrently(
            spark, lambda: label_dictionary(flows, taxonomy), lambda: host_graph(flows)
        )
        hosts = reliable_checkpoint(
            with_risk_tiers(graph).select("ip", "degree", "attack_ratio", "tier")
        )
        run_concurrently(
            spark,
            lambda: write_graph(graph, version_dir),
            lambda: write_graph(
                top_degree_subgraph(graph, num_top_hosts), f"{version_dir}/top_hosts"
            ),
            lambda: label_distribution(labels).write.parquet(
                f"{version_dir}/label_counts"
            ),
            lambda: top_labels(labels).write.parquet(f"{version_dir}/top_labels"),
            lambda: class_histograms(flows).write.parquet(
                f"{version_dir}/class_histograms"
            ),
            lambda: hosts.write.parquet(f"{version_dir}/host_degrees"),
            lambda: host_histograms(hosts).write.parquet(
                f"{version_dir}/host_histograms"
            ),
            lambda: _build_summary(labels, graph).write.parquet(
                f"{version_dir}/summary"
            ),
        )
    return spark.read.parquet(f"{version_dir}/summary")


def _build_summary(labels: DataFrame, graph: HostGraph) -> DataFrame:
    traffic_stats = labels.selectExpr(
        "sum(num_flows) AS records", "sum(num_flows * is_attack) AS attack_records"
    )
    graph_stats = graph_summary(graph).selectExpr(
        "hosts",
        "edges",
        "coalesce(degree_mean, 0) AS avg_degree",
        "density",
        "hosts - malicious_hosts AS benign_hosts",
        "malicious_hosts",
        "try_divide(malicious_hosts, hosts - malicious_hosts) AS imbalance_ratio",
    )
    return merge_summaries(traffic_stats, graph_stats)
