"""Aggregate flows into the edges of a host graph.

``keys`` are extra grouping columns, such as a time window, that distinguish multiple graphs in one table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.functions.labels import is_attack
from hostweave.functions.sql import present, with_expressions
from hostweave.schema import EDGE_FEATURES, VOLUME_MEASURES

EDGE_KEYS = ("src_ip", "dst_ip")

# Totals per host pair: column name -> (aggregate over flows, function that merges partial totals).
_TOTALS = {
    "num_flows": ("count(*)", "sum"),
    "attack_flows": ("sum(is_attack)", "sum"),
    "fwd_packets": (f"sum({present('total_fwd_packets')})", "sum"),
    "bwd_packets": (f"sum({present('total_backward_packets')})", "sum"),
    "fwd_bytes": (f"sum({present('total_length_of_fwd_packets')})", "sum"),
    "bwd_bytes": (f"sum({present('total_length_of_bwd_packets')})", "sum"),
    "duration_sum": (f"sum({present('flow_duration')})", "sum"),
    "duration_count": (f"count({present('flow_duration')})", "sum"),
    "rate_sum": (f"sum({present('flow_bytes_s')})", "sum"),
    "rate_count": (f"count({present('flow_bytes_s')})", "sum"),
    "longest_packet": (f"max({present('max_packet_length')})", "max"),
}

_FEATURES_FROM_TOTALS = {
    "weight": "double(num_flows)",
    "total_packets": "coalesce(fwd_packets, 0) + coalesce(bwd_packets, 0)",
    "flow_duration": "coalesce(try_divide(duration_sum, duration_count), 0)",
    "bytes_per_sec": "coalesce(try_divide(rate_sum, rate_count), 0)",
    "is_attack": "int(attack_flows > 0)",
}

_OPTIONAL_INPUTS = {
    "src_port": "int",
    "dst_port": "int",
    "label": "string",
    **dict.fromkeys((*VOLUME_MEASURES, "max_packet_length"), "double"),
}


def prepare_graph_flows(flows: DataFrame) -> DataFrame:
    """Drop flows with a null address, add missing optional columns as nulls, and derive ``is_attack`` if absent."""
    missing_columns = {
        name: f"{dtype}(NULL)"
        for name, dtype in _OPTIONAL_INPUTS.items()
        if name not in flows.columns
    }
    valid_flows = with_expressions(
        flows.filter("src_ip IS NOT NULL AND dst_ip IS NOT NULL"), missing_columns
    )
    return (
        valid_flows
        if "is_attack" in flows.columns
        else valid_flows.withColumn("is_attack", is_attack())
    )


def edge_totals(
    flows: DataFrame, keys: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute totals and any ``extra`` aggregates per ordered host pair. The totals can be updated incrementally."""
    total_aggs = [
        F.expr(f"{agg_sql} AS {name}") for name, (agg_sql, _) in _TOTALS.items()
    ]
    return (
        prepare_graph_flows(flows).groupBy(*keys, *EDGE_KEYS).agg(*total_aggs, *extra)
    )


def merge_totals_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals for a host pair."""
    return [
        F.expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func) in _TOTALS.items()
    ]


def edge_features(totals: DataFrame) -> DataFrame:
    """Replace the totals with the five edge features. Features with no input values default to 0."""
    return with_expressions(totals, _FEATURES_FROM_TOTALS).drop(*_TOTALS)


def edge_attributes(totals: DataFrame) -> DataFrame:
    """Replace the totals with eight traffic attributes. Means and maxima with no input values are null."""
    return totals.selectExpr(
        *(name for name in totals.columns if name not in _TOTALS),
        "coalesce(fwd_packets, 0) AS total_fwd_packets",
        "coalesce(bwd_packets, 0) AS total_bwd_packets",
        "coalesce(fwd_bytes, 0) + coalesce(bwd_bytes, 0) AS total_bytes",
        "try_divide(duration_sum, duration_count) AS avg_flow_duration",
        "num_flows",
        "int(attack_flows > 0) AS is_attack",
        "longest_packet AS max_packet_length",
        "try_divide(rate_sum, rate_count) AS flow_bytes_per_sec",
    )


def frequent_edges(totals: DataFrame, min_flows: int) -> DataFrame:
    """Return edges with features for the ordered host pairs that have at least ``min_flows`` flows."""
    return edge_features(totals.filter(F.col("num_flows") >= min_flows))


def pruning_report(totals: DataFrame, min_flows: int) -> DataFrame:
    """Count the edges and flows that ``frequent_edges`` retains per host, along with the host's total flows."""
    endpoints = totals.selectExpr(
        "stack(2, src_ip, true, dst_ip, false) AS (ip, sent)",
        "num_flows",
        f"num_flows >= {min_flows} AS kept",
    )
    return endpoints.groupBy("ip").agg(
        F.expr("count_if(kept AND sent) AS out_edges"),
        F.expr("count_if(kept AND NOT sent) AS in_edges"),
        F.expr("sum(if(kept, num_flows, 0)) AS kept_flows"),
        F.expr("sum(num_flows) AS all_flows"),
    )


def last_flow_edges(
    flows: DataFrame, keys: Sequence[str] = (), order_col: str = "row_id"
) -> DataFrame:
    """Build one edge per host pair from its latest flow only, filling missing measures with 0."""
    fwd_packets, bwd_packets, duration, byte_rate = (
        f"coalesce({present(name)}, 0)"
        for name in (
            "total_fwd_packets",
            "total_backward_packets",
            "flow_duration",
            "flow_bytes_s",
        )
    )
    edge_exprs = {
        "last_row_id": "row_id",
        "weight": "1D",
        "total_packets": f"{fwd_packets} + {bwd_packets}",
        "flow_duration": duration,
        "bytes_per_sec": byte_rate,
        "is_attack": "is_attack",
    }
    latest_aggs = [
        F.max_by(F.expr(expr), order_col).alias(name)
        for name, expr in edge_exprs.items()
    ]
    return (
        prepare_graph_flows(flows)
        .groupBy(*keys, *EDGE_KEYS)
        .agg(*latest_aggs, F.max(order_col).alias("last_seen"))
    )


def undirected_edges(
    edges: DataFrame, keys: Sequence[str] = (), precedence: Column | None = None
) -> DataFrame:
    """Deduplicate edges to one per unordered pair, with the smaller address as ``src_ip``.

    The two directions are not summed. Features come from the direction with the higher ``precedence``, by default
    the one with the greater source address.
    """
    precedence = F.expr("src_ip > dst_ip") if precedence is None else precedence
    pairs = edges.select(
        *keys,
        F.least(*EDGE_KEYS).alias("src_ip"),
        F.greatest(*EDGE_KEYS).alias("dst_ip"),
        precedence.alias("precedence"),
        *EDGE_FEATURES,
    )
    return pairs.groupBy(*keys, *EDGE_KEYS).agg(
        *(F.max_by(name, "precedence").alias(name) for name in EDGE_FEATURES)
    )
