"""DuckDB SQL equivalents of the time window and snapshot queries."""

from hostweave.queries.common_sql import EDGE_FEATURES, FLOWS

_WINDOWS = rf"""{FLOWS},
timed AS (
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
                   WHEN regexp_full_match(time_text, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d(:\d\d)?')
                   THEN try_strptime(time_text, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']) END AS event_time
    FROM addressed
),
windowed AS (
    SELECT *, (epoch_us(event_time) - min(epoch_us(event_time)) OVER ()) // 300000000 AS time_window
    FROM timed WHERE year(event_time) > 0
),
snapshots AS (SELECT * FROM windowed QUALIFY count(*) OVER (PARTITION BY time_window) >= 10)"""

ASSIGN_TIME_WINDOWS = (
    f"WITH {_WINDOWS} SELECT row_id, event_time, time_window FROM windowed"
)

SELECT_SNAPSHOT_WINDOWS = f"""
WITH {_WINDOWS},
ranked AS (
    SELECT time_window, count(*) AS num_flows, row_number() OVER (ORDER BY time_window) - 1 AS place,
           greatest(count(*) OVER () // 100, 1) AS step
    FROM windowed GROUP BY time_window
)
SELECT time_window, num_flows, place % step = 0 AND place <= 99 * step AS sampled,
       sampled AND num_flows >= 10 AS is_snapshot
FROM ranked"""

SNAPSHOT_EDGES = f"""
WITH {_WINDOWS}
SELECT time_window, src_ip, dst_ip, {EDGE_FEATURES} FROM snapshots GROUP BY time_window, src_ip, dst_ip"""

SNAPSHOT_STATISTICS = f"""
WITH RECURSIVE {_WINDOWS},
ends AS (
    SELECT DISTINCT time_window, unnest([src_ip, dst_ip]) AS ip, unnest([dst_ip, src_ip]) AS other, is_attack
    FROM snapshots
),
linked(time_window, origin, ip) AS (
    SELECT time_window, ip, ip FROM ends
    UNION
    SELECT time_window, origin, other FROM linked JOIN ends USING (time_window, ip) WHERE origin < other
),
components AS (
    SELECT time_window, count(DISTINCT component) AS weak_components
    FROM (SELECT time_window, min(origin) AS component FROM linked GROUP BY time_window, ip) GROUP BY time_window
),
members AS (
    SELECT time_window, count(DISTINCT ip) AS hosts, count(DISTINCT ip) FILTER (is_attack = 1) AS malicious_hosts
    FROM ends GROUP BY time_window
),
volumes AS (
    SELECT time_window, count(*) AS num_flows, count(DISTINCT (src_ip, dst_ip)) AS edges FROM snapshots GROUP BY 1
)
SELECT time_window, num_flows, hosts, edges, 2 * edges / hosts AS avg_degree,
       if(hosts < 2, 0, edges / (hosts * (hosts - 1))) AS density, weak_components, malicious_hosts
FROM volumes JOIN members USING (time_window) JOIN components USING (time_window)"""

WINDOW_PORT_SCANNERS = f"""
WITH {_WINDOWS}
SELECT time_window,
       (row_number() OVER (PARTITION BY time_window ORDER BY count(DISTINCT dst_port) DESC, src_ip))::INT AS host_rank,
       src_ip AS ip, count(DISTINCT dst_port) AS unique_dst_ports, count(DISTINCT dst_ip) AS unique_dst_hosts,
       count(*) AS out_degree
FROM snapshots GROUP BY time_window, src_ip QUALIFY host_rank <= 10"""
