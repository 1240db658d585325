"""DuckDB SQL equivalents of the cleaning queries."""

from hostweave.queries.common_sql import CELLS, FLOWS, LABELS
from hostweave.schema import MEASURES

_FLAGS = [name for name in MEASURES if "flag" in name]
_IQR_OUTLIER = "value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)"
_ZSCORE_OUTLIER = "low < high AND abs(value - mean) > 3 * std_dev"


def _cell_transform_sql(value_expr: str) -> str:
    return f"WITH {CELLS} SELECT row_id, measure, {value_expr} AS value FROM cells JOIN statistics USING (measure)"


def _fill_with_mode_sql(name: str) -> str:
    mode_query = f"SELECT {name} FROM flows WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({name}, ({mode_query})) AS {name}"


ENCODE_LABELS = f"""
WITH {LABELS}
SELECT row_id, d.label, label_id, attack_category, attack_severity, d.is_attack
FROM tidy JOIN dictionary d ON clean_label IS NOT DISTINCT FROM d.label"""

UNLISTED_LABELS = f"WITH {LABELS} SELECT label_id, label, num_flows, first_row_id FROM dictionary WHERE unlisted"

ENGINEER_FLOW_FEATURES = f"""
WITH {FLOWS}
SELECT row_id, total_fwd_packets / nullif(total_backward_packets + 1, 0) AS fwd_bwd_packet_ratio,
       total_length_of_fwd_packets / nullif(total_length_of_bwd_packets + 1, 0) AS fwd_bwd_length_ratio,
       packet_length_std / nullif(fwd_packet_length_mean + 1, 0) AS packet_length_cv,
       {" + ".join(f"coalesce({name}, 0)" for name in _FLAGS)} AS total_flags,
       {" + ".join(f"if({name} > 0, 1, 0)" for name in _FLAGS)} AS flag_diversity,
       CASE WHEN flow_duration > -1 THEN ln(1 + flow_duration) END AS log_flow_duration
FROM tidy"""

PROTOCOL_ONE_HOT = """
SELECT row_id, 'proto_' || code AS indicator_name, (protocol IS NOT DISTINCT FROM code)::INT AS is_set
FROM (
    SELECT row_id, protocol, unnest((SELECT list(DISTINCT protocol) FROM flows WHERE protocol IS NOT NULL)) AS code
    FROM flows
)"""

IMPUTE_MEDIAN_MODE = f"""
WITH {CELLS}
SELECT row_id, {", ".join(map(_fill_with_mode_sql, ("src_ip", "dst_ip", "time_text", "label")))},
       measure, coalesce(value, median) AS value
FROM cells JOIN statistics USING (measure)"""

IMPUTE_LABEL_MEDIAN = f"""
WITH {CELLS},
per_label AS (SELECT clean_label, measure, median(value) AS fill FROM cells GROUP BY clean_label, measure),
filled AS (
    SELECT row_id, clean_label, measure, coalesce(value, fill) AS value
    FROM cells LEFT JOIN per_label USING (clean_label, measure)
),
overall AS (SELECT measure, median(value) AS fill FROM filled GROUP BY measure)
SELECT row_id, clean_label AS label, measure, coalesce(value, fill) AS value FROM filled JOIN overall USING (measure)"""

OUTLIER_COUNTS_IQR = f"""
WITH {CELLS}
SELECT measure, present, q1, q3, count(*) FILTER (value < q1 - 3 * (q3 - q1)) AS low_outliers,
       count(*) FILTER (value > q3 + 3 * (q3 - q1)) AS high_outliers
FROM cells JOIN statistics USING (measure) GROUP BY measure, present, q1, q3"""

OUTLIER_COUNTS_ZSCORE = f"""
WITH {CELLS}
SELECT measure, present, mean, std_dev, count(*) FILTER ({_ZSCORE_OUTLIER}) AS outliers
FROM cells JOIN statistics USING (measure) GROUP BY measure, present, mean, std_dev"""

REPLACE_OUTLIERS_IQR = _cell_transform_sql(f"if({_IQR_OUTLIER}, p99, value)")
REPLACE_OUTLIERS_ZSCORE = _cell_transform_sql(f"if({_ZSCORE_OUTLIER}, p99, value)")
SCALE_ROBUST = _cell_transform_sql("(value - median) / if(q3 = q1, 1, q3 - q1)")
SCALE_STANDARD = _cell_transform_sql(
    "if(low = high, value - low, (value - mean) / deviation)"
)
SCALE_MINMAX = _cell_transform_sql("(value - low) / if(low = high, 1, high - low)")
