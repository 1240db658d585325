"""DuckDB SQL queries for connected components and clustering coefficients, using brute-force enumeration."""

from hostweave.queries.common_sql import FLOWS, GRAPH, reachability_cte

_SELECT_COMPONENT_WITH_SIZE = "SELECT ip, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size"

_TRIANGLES = f"""{GRAPH},
sides AS (
    SELECT ip, other, count(*) AS ways
    FROM (SELECT unnest([src_ip, dst_ip]) AS ip, unnest([dst_ip, src_ip]) AS other FROM edges WHERE src_ip <> dst_ip)
    GROUP BY ip, other
),
around AS (SELECT ip, count(*) AS neighbours, sum(ways) AS d, count(*) FILTER (ways = 2) AS b FROM sides GROUP BY ip),
closed AS (
    SELECT u.ip, count(*) AS plain, sum(u.ways * v.ways * w.ways)::BIGINT AS weighted
    FROM sides u JOIN sides v ON v.ip = u.other AND v.ip < v.other JOIN sides w ON w.ip = v.other AND w.other = u.ip
    GROUP BY u.ip
),
measured AS (SELECT * FROM vertices LEFT JOIN around USING (ip) LEFT JOIN closed USING (ip))"""

WEAK_COMPONENTS = f"""
WITH RECURSIVE {GRAPH}, {reachability_cte("linked", "vertices", "edges", both_ways=True)}
{_SELECT_COMPONENT_WITH_SIZE} FROM linked GROUP BY ip"""

STRONG_COMPONENTS = f"""
WITH RECURSIVE {GRAPH}, {reachability_cte("reached", "vertices", "edges", both_ways=False)}
{_SELECT_COMPONENT_WITH_SIZE} FROM (SELECT origin, ip FROM reached INTERSECT SELECT ip, origin FROM reached) GROUP BY ip"""

ATTACK_COMPONENTS = f"""
WITH RECURSIVE {FLOWS},
attacks AS (
    SELECT src_ip, dst_ip, coalesce(attack_severity, if(clean_label IS NULL, 0, 2)) AS severity
    FROM addressed LEFT JOIN attack_taxonomy t ON t.label = clean_label WHERE is_attack = 1
),
involved AS (SELECT DISTINCT unnest([src_ip, dst_ip]) AS ip FROM attacks),
{reachability_cte("linked", "involved", "attacks", both_ways=True)},
members AS ({_SELECT_COMPONENT_WITH_SIZE} FROM linked GROUP BY ip)
SELECT component, component_size AS hosts, count(DISTINCT (src_ip, dst_ip)) AS edges, count(*) AS attack_flows,
       max(severity) AS max_severity
FROM attacks JOIN members ON ip = src_ip GROUP BY component, component_size"""

DIRECTED_CLUSTERING = f"""
WITH {_TRIANGLES}
SELECT ip, coalesce(weighted, 0) AS triangles, coalesce(weighted / (d * (d - 1) - 2 * b), 0) AS clustering
FROM measured"""

UNDIRECTED_CLUSTERING = f"""
WITH {_TRIANGLES}
SELECT ip, coalesce(neighbours, 0) AS neighbours, coalesce(plain, 0) AS triangles,
       coalesce(2 * plain / (neighbours * (neighbours - 1)), 0) AS clustering
FROM measured"""
