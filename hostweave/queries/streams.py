"""Queries that run each streaming job to completion on a source table and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostweave.operators.edges import EDGE_KEYS
from hostweave.queries.scoring import read_saved_model
from hostweave.schema import EDGE_FEATURES, VOLUME_MEASURES
from hostweave.scratch import scratch_path
from hostweave.sources.tables import read_table, stream_table
from hostweave.streaming import cleaning, graph, ingestion, monitor, scoring
from hostweave.streaming.runtime import await_all


def stream_ingest_flow_files(spark: SparkSession, tables: str) -> DataFrame:
    """Stream sensor files into the labelled flow table and aggregate the result by file and class."""
    output = scratch_path(spark, "live-ingestion")
    await_all(
        ingestion.start_ingestion(stream_table(spark, tables, "flow_files"), output)
    )
    return (
        ingestion.ingested_flows(spark, output)
        .groupBy("file_name", "is_attack")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("src_ip").alias("src_hosts"),
            F.expr("coalesce(sum(total_fwd_packets), 0) AS total_fwd_packets"),
        )
    )


def stream_clean_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and scale the flow feed using statistics fitted on the batch flow table."""
    output = scratch_path(spark, "live-cleaning")
    cleaning.Cleaner.fit(read_table(spark, tables, "flows")).save(
        spark, f"{output}/statistics"
    )
    await_all(
        cleaning.start_cleaning(
            stream_table(spark, tables, "flow_feed"), f"{output}/statistics", output
        )
    )
    return cleaning.cleaned_flows(spark, output).select(
        "record_id", "started_at", *EDGE_KEYS, *VOLUME_MEASURES
    )


def stream_edge_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert edges from the flow feed and return the edge table."""
    output = scratch_path(spark, "live-edges")
    await_all(graph.start_edges(stream_table(spark, tables, "flow_feed"), output))
    return (
        graph.get_edge_table(spark, output)
        .read()
        .select(*EDGE_KEYS, *EDGE_FEATURES, "last_started_at")
    )


def stream_host_features(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update host features from the flow feed and return the host table."""
    output = scratch_path(spark, "live-hosts")
    await_all(graph.start_hosts(stream_table(spark, tables, "flow_feed"), output))
    return graph.get_host_table(spark, output).read()


def stream_window_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the flow feed into edges per five-minute snapshot, including late-arriving flows."""
    output = scratch_path(spark, "live-snapshots")
    await_all(
        graph.start_window_edges(stream_table(spark, tables, "flow_feed"), output)
    )
    return graph.snapshot_edges(spark, output)


def stream_attack_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Count the feed's flows per five-minute window and attack category, with late flows counted separately."""
    output = scratch_path(spark, "live-monitor")
    taxonomy = read_table(spark, tables, "attack_taxonomy")
    await_all(
        monitor.start_monitor(
            stream_table(spark, tables, "flow_feed"), taxonomy, output
        )
    )
    return monitor.get_count_table(spark, output).read()


def stream_window_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score the hosts in each snapshot of the flow feed with the saved GCN."""
    output = scratch_path(spark, "live-scores")
    model = read_saved_model(spark, tables, "gcn")
    await_all(
        scoring.start_scoring(stream_table(spark, tables, "flow_feed"), model, output)
    )
    return scoring.get_score_table(spark, output).read()
