"""Incrementally update edges, host features and per-window edges as flows arrive. Late flows are always included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostweave.functions.times import floor_to_window
from hostweave.operators.edges import (
    EDGE_KEYS,
    merge_totals_aggs,
    edge_features,
    edge_totals,
)
from hostweave.operators.hosts import (
    HOST_TOTALS,
    explode_flow_endpoints,
    port_count_aggs,
    profile_from_totals,
)
from hostweave.operators.reshaping import union_by_name
from hostweave.scratch import prepare_lookup_table
from hostweave.streaming.runtime import (
    StreamSettings,
    deduplicate_feed,
    deduplicate_stream,
    start_foreach_batch_with_id,
    start_foreach_batch,
)
from hostweave.streaming.upserts import HOURLY_PARTITION_EXPR, UpsertTable


def get_edge_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/edges", EDGE_KEYS)


def get_host_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/hosts", ("ip",))


def get_window_edge_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{output}/window_edges",
        ("window_start", *EDGE_KEYS),
        HOURLY_PARTITION_EXPR,
    )


def start_edges(
    feed: DataFrame, output: str, settings: StreamSettings = StreamSettings()
) -> list[StreamingQuery]:
    """Upsert each host pair's features and latest flow start time into the edge table."""
    totals = edge_totals(
        deduplicate_feed(feed), extra=[F.max("started_at").alias("last_started_at")]
    )
    table = get_edge_table(feed.sparkSession, output)
    return [
        start_foreach_batch(
            edge_features(totals), table.upsert, output, "edges", settings
        )
    ]


def start_hosts(
    feed: DataFrame, output: str, settings: StreamSettings = StreamSettings()
) -> list[StreamingQuery]:
    """Upsert each host's traffic profile into the host table.

    Streaming aggregations do not support distinct counts, and collecting a set of ports per host would create one huge
    state row for a port scanner. Instead, deduplicated port rows are unioned with the flows, so all aggregates are additive.
    """
    total_exprs = (f"{expr} AS {name}" for name, expr in HOST_TOTALS.items())
    traffic = explode_flow_endpoints(deduplicate_feed(feed)).selectExpr(
        "ip", *total_exprs
    )
    distinct_ports = deduplicate_stream(
        explode_flow_endpoints(feed).select("ip", "sent", "port").dropna()
    )
    sum_aggs = [F.sum(name).alias(name) for name in HOST_TOTALS]
    totals = (
        union_by_name([traffic, distinct_ports])
        .groupBy("ip")
        .agg(*sum_aggs, *port_count_aggs())
    )
    profiles = profile_from_totals(totals, ["ip"]).fillna(0.0, ["avg_flow_duration"])
    return [
        start_foreach_batch(
            profiles,
            get_host_table(feed.sparkSession, output).upsert,
            output,
            "hosts",
            settings,
        )
    ]


def windowed_flows(feed: DataFrame, settings: StreamSettings) -> DataFrame:
    """Drop flows with a null address or start time, and add ``window_start``."""
    valid_flows = feed.dropna(subset=[*EDGE_KEYS, "started_at"])
    return valid_flows.withColumn(
        "window_start", floor_to_window("started_at", settings.windows.seconds)
    )


def filter_windows_by_min_flows(
    df: DataFrame, flow_count_expr: str, min_flows: int
) -> DataFrame:
    """Keep rows whose window has at least ``min_flows`` flows and so qualifies as a snapshot."""
    flow_counts = df.groupBy("window_start").agg(
        F.expr(f"sum({flow_count_expr}) AS flows")
    )
    return df.join(
        prepare_lookup_table(flow_counts.filter(F.col("flows") >= min_flows)),
        "window_start",
        "left_semi",
    )


def start_window_edges(
    feed: DataFrame, output: str, settings: StreamSettings = StreamSettings()
) -> list[StreamingQuery]:
    """Merge each micro-batch into the per-window edge totals, which are kept in the table rather than the state store.

    Windows below the minimum flow count are stored too, as late flows may still bring them up to it.
    """
    table = get_window_edge_table(feed.sparkSession, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            edge_totals(batch_df, ["window_start"]), batch_id, merge_totals_aggs()
        )

    return [
        start_foreach_batch_with_id(
            windowed_flows(deduplicate_feed(feed), settings),
            merge_batch,
            output,
            "window_edges",
            settings,
        )
    ]


def snapshot_edges(
    spark: SparkSession, output: str, settings: StreamSettings = StreamSettings()
) -> DataFrame:
    """Return the edges of windows that currently have enough flows to qualify as snapshots."""
    return filter_windows_by_min_flows(
        edge_features(get_window_edge_table(spark, output).read()),
        "weight",
        settings.windows.min_flows,
    )
