"""DuckDB SQL batch queries that reproduce the final output of the streaming jobs."""

from hostweave.queries.common_sql import EDGE_FEATURES, FEED, HOST_TRAFFIC
from hostweave.schema import VOLUME_MEASURES

_WINDOW_START = "make_timestamp((floor(epoch(started_at) / 300) * 300000000)::BIGINT) AS window_start"


def _join_quantiles_sql(source: str) -> str:
    levels = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    aggs = ", ".join(
        f"quantile_cont(value, {level}::DOUBLE) AS {name}"
        for name, level in levels.items()
    )
    return f"{source} JOIN (SELECT measure, {aggs} FROM {source} WHERE record_id IS NULL GROUP BY 1) USING (measure)"


STREAM_CLEAN_FLOWS = f"""
WITH {FEED},
raw AS (
    SELECT record_id, measure, CASE WHEN isfinite(value) THEN value END AS value
    FROM (FROM flows UNION ALL BY NAME FROM tidy)
    UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(VOLUME_MEASURES)}))
),
filled AS (SELECT record_id, measure, coalesce(value, median) AS value FROM {_join_quantiles_sql("raw")}),
tamed AS (
    SELECT record_id, measure, if(value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1), p99, value) AS value
    FROM {_join_quantiles_sql("filled")}
),
scaled AS (SELECT record_id, measure, (value - median) / if(q3 = q1, 1, q3 - q1) AS value FROM {_join_quantiles_sql("tamed")})
SELECT record_id, make_timestamp(epoch_us(started_at)) AS started_at, src_ip, dst_ip,
       {", ".join(f"max(value) FILTER (measure = '{name}') AS {name}" for name in VOLUME_MEASURES)}
FROM tidy JOIN scaled USING (record_id) GROUP BY record_id, started_at, src_ip, dst_ip"""

STREAM_EDGE_UPSERT = f"""
WITH {FEED}
SELECT src_ip, dst_ip, {EDGE_FEATURES}, make_timestamp(epoch_us(max(started_at))) AS last_started_at
FROM addressed GROUP BY src_ip, dst_ip"""

STREAM_HOST_FEATURES = f"""
WITH {FEED}, {HOST_TRAFFIC}
SELECT * REPLACE (coalesce(avg_flow_duration, 0) AS avg_flow_duration) FROM traffic"""

STREAM_WINDOW_EDGES = f"""
WITH {FEED}
SELECT window_start, src_ip, dst_ip, {EDGE_FEATURES}
FROM (SELECT *, {_WINDOW_START} FROM addressed WHERE started_at IS NOT NULL)
GROUP BY window_start, src_ip, dst_ip QUALIFY sum(count(*)) OVER (PARTITION BY window_start) >= 10"""

STREAM_ATTACK_MONITOR = f"""
WITH {FEED},
timed AS (
    SELECT src_ip, dst_ip, {_WINDOW_START}, epoch_us(exported_at) - epoch_us(window_start) > 600000000 AS late,
           coalesce(attack_category, if(clean_label IS NULL, 'Unknown', 'Other')) AS attack_category
    FROM tidy LEFT JOIN attack_taxonomy t ON t.label = clean_label WHERE started_at IS NOT NULL
)
SELECT window_start, attack_category, count(*) FILTER (NOT late) AS num_flows, count(*) FILTER (late) AS late_flows,
       count(DISTINCT src_ip) FILTER (NOT late) AS unique_src_ips,
       count(DISTINCT dst_ip) FILTER (NOT late) AS unique_dst_ips
FROM timed GROUP BY window_start, attack_category"""
