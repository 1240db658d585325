"""Host ID assignment and per-host traffic aggregations over flow records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostweave.functions.sql import present
from hostweave.operators.edges import prepare_graph_flows
from hostweave.operators.ranking import with_row_index

# SQL expressions evaluated per flow endpoint and summed per host.
HOST_TOTALS = {
    "out_degree": "int(sent)",
    "in_degree": "int(NOT sent)",
    "attack_as_src": "if(sent, is_attack, 0)",
    "attack_as_dst": "if(sent, 0, is_attack)",
    "fwd_packets": f"if(sent, {present('total_fwd_packets')}, NULL)",
    "bwd_packets": f"if(sent, NULL, {present('total_backward_packets')})",
    "duration_sum": f"if(sent, {present('flow_duration')}, NULL)",
    "duration_count": f"int(sent AND {present('flow_duration')} IS NOT NULL)",
}

_PROFILE_FROM_TOTALS = (
    "out_degree",
    "in_degree",
    "out_degree + in_degree AS total_degree",
    "(attack_as_src + attack_as_dst) / (out_degree + in_degree) AS attack_ratio",
    "attack_as_src",
    "attack_as_dst",
    "coalesce(fwd_packets, 0) AS total_fwd_packets",
    "coalesce(bwd_packets, 0) AS total_bwd_packets",
    "try_divide(duration_sum, duration_count) AS avg_flow_duration",
    "unique_dst_ports",
    "unique_src_ports",
    "out_degree / (in_degree + 1) AS out_in_ratio",
    "int(attack_as_src + attack_as_dst > 0) AS y",
)


def explode_flow_endpoints(flows: DataFrame) -> DataFrame:
    """Explode each flow into one row per endpoint, with the host ``ip``, a ``sent`` flag and the peer's ``port``."""
    endpoints = prepare_graph_flows(flows).selectExpr(
        "*", "explode(array(true, false)) AS sent"
    )
    return endpoints.selectExpr(
        "*", "if(sent, src_ip, dst_ip) AS ip", "if(sent, dst_port, src_port) AS port"
    )


def port_count_aggs() -> list[Column]:
    """Return the unique port count aggregates. Input must be deduplicated by host, direction and port."""
    return [
        F.expr("count_if(sent AND port IS NOT NULL) AS unique_dst_ports"),
        F.expr("count_if(NOT sent AND port IS NOT NULL) AS unique_src_ports"),
    ]


def profile_from_totals(
    totals: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Derive host features and the class ``y`` from summed ``HOST_TOTALS`` and port counts."""
    return totals.selectExpr(*passthrough_cols, *_PROFILE_FROM_TOTALS)


def _first_seen_aggs() -> list[Column]:
    return [
        F.expr("min(if(sent, seen, NULL)) AS first_sent"),
        F.expr("min(seen) AS first_seen"),
    ]


def _assign_ids_by_first_seen(hosts: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_sort_keys = hosts.withColumns(
        {
            "silent": F.isnull("first_sent"),
            "first_seen": F.coalesce("first_sent", "first_seen"),
        }
    ).drop("first_sent")
    return with_row_index(
        with_sort_keys, "node_id", [*keys, "silent", "first_seen"]
    ).drop("silent", "first_seen")


def host_vertices(
    flows: DataFrame, order_col: str = "row_id", existing: DataFrame | None = None
) -> DataFrame:
    """Assign a dense ``node_id`` to each IP: senders by first flow sent, then other hosts by first flow received.

    If ``existing`` vertices are given, only new IPs are returned and their IDs continue the sequence.
    """
    hosts = (
        explode_flow_endpoints(flows)
        .withColumn("seen", F.col(order_col))
        .groupBy("ip")
        .agg(*_first_seen_aggs())
    )
    id_offset = 0
    if existing is not None:
        hosts = hosts.join(existing, "ip", "left_anti")
        id_offset = existing.count()
    return _assign_ids_by_first_seen(hosts, ()).select(
        (F.col("node_id") + id_offset).alias("node_id"), "ip"
    )


def host_classes(flows: DataFrame) -> DataFrame:
    """Return each host's class ``y``: 1 if it sent or received an attack flow, which includes victims."""
    return (
        explode_flow_endpoints(flows).groupBy("ip").agg(F.max("is_attack").alias("y"))
    )


def _host_totals(
    flows: DataFrame, keys: Sequence[str], order_expr: Column
) -> DataFrame:
    # Pre-aggregate by port to reduce skew from busy servers and to deduplicate ports before counting them.
    per_port = (
        explode_flow_endpoints(flows)
        .groupBy(*keys, "ip", "sent", "port")
        .agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in HOST_TOTALS.items()),
            F.min(order_expr).alias("seen"),
        )
    )
    sum_aggs = [F.expr(f"sum({name}) AS {name}") for name in HOST_TOTALS]
    return per_port.groupBy(*keys, "ip").agg(
        *sum_aggs, *port_count_aggs(), *_first_seen_aggs()
    )


def host_traffic(flows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-host flow counts, attack involvement, traffic volume, port diversity and the class ``y``.

    ``avg_flow_duration`` is null if none of the host's outbound flows has a duration.
    """
    return profile_from_totals(_host_totals(flows, keys, F.lit(0)), [*keys, "ip"])


def host_traffic_with_ids(
    flows: DataFrame, keys: Sequence[str] = (), order_col: str = "row_id"
) -> DataFrame:
    """Compute ``host_traffic`` and ``host_vertices`` IDs in a single scan. IDs are consecutive across graphs."""
    totals = _host_totals(flows, keys, F.col(order_col))
    return _assign_ids_by_first_seen(
        profile_from_totals(totals, [*keys, "ip", "first_sent", "first_seen"]), keys
    )


def approximate_port_diversity(flows: DataFrame, precision: int = 13) -> DataFrame:
    """Compute exact flow counts and approximate distinct port counts per host in a single shuffle.

    Each HyperLogLog sketch has at most ``2 ** precision`` registers (about 1% error by default) and stays sparse for
    the many hosts with few ports.
    """
    return (
        explode_flow_endpoints(flows)
        .groupBy("ip")
        .agg(
            F.expr("count_if(sent) AS out_degree"),
            F.expr("count_if(NOT sent) AS in_degree"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(if(sent, port, NULL), {precision})) AS unique_dst_ports"
            ),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(if(sent, NULL, port), {precision})) AS unique_src_ports"
            ),
        )
    )


def top_port_scanners(
    flows: DataFrame, keys: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return each group's top senders by distinct destination ports, ranked from 1 with ties broken by IP."""
    senders = (
        prepare_graph_flows(flows)
        .groupBy(*keys, F.col("src_ip").alias("ip"))
        .agg(
            F.count_distinct("dst_port").alias("unique_dst_ports"),
            F.count_distinct("dst_ip").alias("unique_dst_hosts"),
            F.count("*").alias("out_degree"),
        )
    )
    # Spark also applies the rank filter before the shuffle, so each task emits at most top_n rows per group.
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("unique_dst_ports"), "ip")
    )
    ranked = senders.select(
        *keys,
        rank.alias("host_rank"),
        "ip",
        "unique_dst_ports",
        "unique_dst_hosts",
        "out_degree",
    )
    return ranked.filter(F.col("host_rank") <= top_n)
