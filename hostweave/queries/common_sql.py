"""Common table expressions (CTEs) shared by the DuckDB queries."""

from hostweave.schema import MEASURES, VOLUME_MEASURES

MEASURE_LIST = ", ".join(MEASURES)

CLEAN_LABEL = (
    r"regexp_replace(regexp_replace(label, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), "
    r"'[\x{FFFD}\x{96}\x{2013}]', '-', 'g')"
)


def _clean_flows_cte(source: str, measures: tuple[str, ...]) -> str:
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in measures
    )
    return f"""
tidy AS (
    SELECT * REPLACE ({finite_exprs}), {CLEAN_LABEL} AS clean_label,
           (clean_label IS DISTINCT FROM 'BENIGN')::INT AS is_attack
    FROM {source}
),
addressed AS (SELECT * FROM tidy WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL)"""


FLOWS = _clean_flows_cte("flows", MEASURES)
FEED = _clean_flows_cte(
    "(SELECT DISTINCT ON (record_id) * FROM flow_feed)", VOLUME_MEASURES
)

CELLS = f"""{FLOWS},
cells AS (SELECT * FROM tidy UNPIVOT INCLUDE NULLS (value FOR measure IN ({MEASURE_LIST}))),
statistics AS (
    SELECT measure, count(value) AS present, min(value) AS low, max(value) AS high, avg(value) AS mean,
           stddev_samp(value) AS std_dev, stddev_pop(value) AS deviation, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           quantile_cont(value, 0.99::DOUBLE) AS p99
    FROM cells GROUP BY measure
)"""

LABELS = f"""{FLOWS},
seen AS (
    SELECT clean_label AS label, is_attack, count(*) AS num_flows, min(row_id) AS first_row_id
    FROM tidy GROUP BY clean_label, is_attack
),
dictionary AS (
    SELECT seen.*, t.label_id IS NULL AND seen.label IS NOT NULL AS unlisted,
           CASE WHEN seen.label IS NULL THEN -1
                WHEN t.label_id IS NOT NULL THEN t.label_id
                ELSE (SELECT max(label_id) FROM attack_taxonomy)
                     + row_number() OVER (PARTITION BY unlisted ORDER BY first_row_id) END AS label_id,
           coalesce(attack_category, if(unlisted, 'Other', 'Unknown')) AS attack_category,
           coalesce(attack_severity, if(unlisted, 2, 0)) AS attack_severity
    FROM seen LEFT JOIN attack_taxonomy t USING (label)
)"""

EDGE_FEATURES = """
    count(*)::DOUBLE AS weight,
    coalesce(sum(total_fwd_packets), 0) + coalesce(sum(total_backward_packets), 0) AS total_packets,
    coalesce(avg(flow_duration), 0) AS flow_duration, coalesce(avg(flow_bytes_s), 0) AS bytes_per_sec,
    max(is_attack) AS is_attack"""

HOST_TRAFFIC = """
sent AS (
    SELECT src_ip AS ip, count(*) AS flows, sum(is_attack)::BIGINT AS attacks, sum(total_fwd_packets) AS packets,
           avg(flow_duration) AS duration, count(DISTINCT dst_port) AS ports
    FROM addressed GROUP BY src_ip
),
received AS (
    SELECT dst_ip AS ip, count(*) AS flows, sum(is_attack)::BIGINT AS attacks,
           sum(total_backward_packets) AS packets, count(DISTINCT src_port) AS ports
    FROM addressed GROUP BY dst_ip
),
traffic AS (
    SELECT ip, coalesce(s.flows, 0) AS out_degree, coalesce(r.flows, 0) AS in_degree,
           out_degree + in_degree AS total_degree,
           (coalesce(s.attacks, 0) + coalesce(r.attacks, 0)) / total_degree AS attack_ratio,
           coalesce(s.attacks, 0) AS attack_as_src, coalesce(r.attacks, 0) AS attack_as_dst,
           coalesce(s.packets, 0) AS total_fwd_packets, coalesce(r.packets, 0) AS total_bwd_packets,
           s.duration AS avg_flow_duration, coalesce(s.ports, 0) AS unique_dst_ports,
           coalesce(r.ports, 0) AS unique_src_ports, out_degree / (in_degree + 1) AS out_in_ratio,
           (attack_ratio > 0)::INT AS y
    FROM sent s FULL JOIN received r USING (ip)
)"""

GRAPH = f"""{FLOWS}, {HOST_TRAFFIC},
edges AS (SELECT src_ip, dst_ip, {EDGE_FEATURES} FROM addressed GROUP BY src_ip, dst_ip),
vertices AS (
    SELECT row_number() OVER (ORDER BY min([side, row_id])) - 1 AS node_id, ip
    FROM (SELECT unnest([src_ip, dst_ip]) AS ip, unnest([0, 1]) AS side, row_id FROM addressed) GROUP BY ip
),
tiers AS (
    SELECT ip, count(*) AS degree, attack_ratio,
           CASE WHEN attack_ratio > 0.5 THEN 'high' WHEN attack_ratio > 0 THEN 'some' ELSE 'benign' END AS tier
    FROM (SELECT unnest([src_ip, dst_ip]) AS ip FROM edges) JOIN traffic USING (ip) GROUP BY ip, attack_ratio
)"""


def reachability_cte(name: str, hosts: str, edges: str, both_ways: bool) -> str:
    """Build a recursive CTE of all ``(origin, ip)`` pairs connected by a path, including zero-length paths."""
    reverse_edges = f"UNION SELECT dst_ip, src_ip FROM {edges}" if both_ways else ""
    return f"""
{name}(origin, ip) AS (
    SELECT ip, ip FROM {hosts}
    UNION
    SELECT origin, dst_ip FROM {name} JOIN (SELECT src_ip, dst_ip FROM {edges} {reverse_edges}) ON src_ip = ip
)"""
