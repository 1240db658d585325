"""DuckDB SQL equivalents of the host graph queries."""

from hostweave.queries.common_sql import (
    EDGE_FEATURES,
    FEED,
    FLOWS,
    GRAPH,
    reachability_cte,
)
from hostweave.queries.profiling_sql import histogram_cte

_NUMBERED_EDGES = """
    SELECT s.node_id AS src_id, d.node_id AS dst_id, weight, total_packets, flow_duration, bytes_per_sec, is_attack
    FROM edges JOIN vertices s ON s.ip = src_ip JOIN vertices d ON d.ip = dst_ip"""

_DEGREE_STATS = """
    avg(degree) AS degree_mean, stddev_pop(degree) AS degree_std, min(degree) AS degree_min,
    max(degree) AS degree_max, median(degree) AS degree_median"""

_TOP_HOSTS = """
chosen AS (
    SELECT node_id, ip, degree, attack_ratio, tier FROM tiers JOIN vertices USING (ip)
    ORDER BY degree DESC, node_id LIMIT 100
)"""

HOST_VERTICES = f"WITH {GRAPH} SELECT * FROM vertices"
HOST_TRAFFIC_FEATURES = f"WITH {GRAPH} SELECT * FROM traffic"
HOST_RISK_TIERS = f"WITH {GRAPH} SELECT * FROM tiers"
NUMBERED_EDGE_FEATURES = f"WITH {GRAPH} {_NUMBERED_EDGES}"
MIN_FLOW_EDGES = f"WITH {GRAPH} SELECT * FROM edges WHERE weight >= 2"
TOP_DEGREE_HOSTS = f"WITH {GRAPH}, {_TOP_HOSTS} SELECT * FROM chosen"

AGGREGATE_EDGES = f"""
WITH {FLOWS}
SELECT src_ip, dst_ip, coalesce(sum(total_fwd_packets), 0) AS total_fwd_packets,
       coalesce(sum(total_backward_packets), 0) AS total_bwd_packets,
       coalesce(sum(total_length_of_fwd_packets), 0) + coalesce(sum(total_length_of_bwd_packets), 0) AS total_bytes,
       avg(flow_duration) AS avg_flow_duration, count(*) AS num_flows, max(is_attack) AS is_attack,
       max(max_packet_length) AS max_packet_length, avg(flow_bytes_s) AS flow_bytes_per_sec
FROM addressed GROUP BY src_ip, dst_ip"""

SELF_LOOP_EDGES = f"""
WITH {GRAPH}
SELECT src_id, dst_id, false AS added, * EXCLUDE (src_id, dst_id) FROM ({_NUMBERED_EDGES})
UNION ALL SELECT node_id, node_id, true, 1, 1, 1, 1, 1 FROM vertices"""

MIN_FLOW_GRAPH = f"""
WITH {GRAPH}
SELECT ip, (SELECT count(*) FROM edges WHERE weight >= 2 AND src_ip = ip) AS out_edges,
       (SELECT count(*) FROM edges WHERE weight >= 2 AND dst_ip = ip) AS in_edges,
       ((SELECT coalesce(sum(weight), 0) FROM edges WHERE weight >= 2 AND src_ip = ip)
        + (SELECT coalesce(sum(weight), 0) FROM edges WHERE weight >= 2 AND dst_ip = ip))::BIGINT AS kept_flows,
       total_degree AS all_flows
FROM traffic"""

LAST_FLOW_EDGES = f"""
WITH {FLOWS}
SELECT src_ip, dst_ip, row_id AS last_row_id, 1::DOUBLE AS weight,
       coalesce(total_fwd_packets, 0) + coalesce(total_backward_packets, 0) AS total_packets,
       coalesce(flow_duration, 0) AS flow_duration, coalesce(flow_bytes_s, 0) AS bytes_per_sec, is_attack
FROM addressed QUALIFY row_id = max(row_id) OVER (PARTITION BY src_ip, dst_ip)"""

UNDIRECTED_EDGES = f"""
WITH {GRAPH}
SELECT least(src_ip, dst_ip) AS ip_low, greatest(src_ip, dst_ip) AS ip_high, * EXCLUDE (src_ip, dst_ip)
FROM edges QUALIFY src_ip = max(src_ip) OVER (PARTITION BY ip_low, ip_high)"""

MERGE_FEED_INTO_GRAPH = f"""
WITH arrived AS (WITH {FEED} SELECT * FROM addressed), {GRAPH},
ids AS (
    SELECT * FROM vertices
    UNION ALL
    SELECT (SELECT count(*) FROM vertices) + row_number() OVER (ORDER BY min([side, record_id])) - 1, ip
    FROM (SELECT unnest([src_ip, dst_ip]) AS ip, unnest([0, 1]) AS side, record_id FROM arrived)
    ANTI JOIN vertices USING (ip) GROUP BY ip
)
SELECT src_ip, dst_ip, s.node_id AS src_id, d.node_id AS dst_id, {EDGE_FEATURES},
       CASE WHEN count(row_id) = 0 THEN 'inserted' WHEN count(record_id) = 0 THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM (FROM addressed UNION ALL BY NAME FROM arrived) JOIN ids s ON s.ip = src_ip JOIN ids d ON d.ip = dst_ip
GROUP BY src_ip, dst_ip, src_id, dst_id"""

GRAPH_STATISTICS = f"""
WITH RECURSIVE {GRAPH}, {reachability_cte("linked", "vertices", "edges", both_ways=True)},
{reachability_cte("reached", "vertices", "edges", both_ways=False)},
mutual AS (SELECT origin, ip FROM reached INTERSECT SELECT ip, origin FROM reached),
counts AS (
    SELECT count(*) AS hosts, (SELECT count(*) FROM edges) AS edges, {_DEGREE_STATS},
           (SELECT count(DISTINCT c) FROM (SELECT min(origin) AS c FROM linked GROUP BY ip)) AS weak_components,
           (SELECT count(DISTINCT c) FROM (SELECT min(origin) AS c FROM mutual GROUP BY ip)) AS strong_components,
           count(*) FILTER (attack_ratio > 0) AS malicious_hosts,
           (SELECT count(*) FROM edges WHERE is_attack = 1) AS malicious_edges
    FROM tiers
)
SELECT hosts, edges, if(hosts < 2, 0, edges / (hosts * (hosts - 1))) AS density, * EXCLUDE (hosts, edges),
       malicious_hosts / greatest(hosts, 1) AS host_attack_ratio,
       malicious_edges / greatest(edges, 1) AS edge_attack_ratio
FROM counts"""

UNDIRECTED_GRAPH_STATISTICS = f"""
WITH RECURSIVE {GRAPH},
kept(src_ip, dst_ip) AS (SELECT DISTINCT least(src_ip, dst_ip), greatest(src_ip, dst_ip) FROM edges WHERE weight >= 2),
{reachability_cte("linked", "vertices", "kept", both_ways=True)},
degrees AS (
    SELECT count(tip) AS degree
    FROM vertices LEFT JOIN (SELECT unnest([src_ip, dst_ip]) AS tip FROM kept) ON tip = ip GROUP BY ip
),
counts AS (
    SELECT count(*) AS hosts, (SELECT count(*) FROM kept) AS edges, {_DEGREE_STATS},
           (SELECT count(DISTINCT c) FROM (SELECT min(origin) AS c FROM linked GROUP BY ip)) AS components
    FROM degrees
)
SELECT hosts, edges, if(hosts < 2, 0, 2 * edges / (hosts * (hosts - 1))) AS density, * EXCLUDE (hosts, edges)
FROM counts"""

HOST_HISTOGRAMS = f"""
WITH {GRAPH},
observed AS (SELECT unnest(['degree', 'attack_ratio']) AS metric, unnest([degree, attack_ratio]) AS value FROM tiers),
{histogram_cte("metric")}
SELECT metric, bin, range_low, range_high, n AS hosts FROM bins"""

TOP_DEGREE_SUBGRAPH = f"""
WITH {GRAPH}, {_TOP_HOSTS}
SELECT src_ip, dst_ip, e.weight::BIGINT AS weight, 1 + 3 * e.weight / max(e.weight) OVER () AS relative_weight,
       s.tier AS src_tier, d.tier AS dst_tier
FROM edges e JOIN chosen s ON s.ip = src_ip JOIN chosen d ON d.ip = dst_ip"""
