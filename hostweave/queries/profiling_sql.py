"""DuckDB SQL equivalents of the profiling queries."""

from hostweave.queries.common_sql import CELLS, CLEAN_LABEL, FLOWS, LABELS, MEASURE_LIST
from hostweave.schema import FLOW_TYPES, MEASURES

_FLOW_COLUMNS = ", ".join(FLOW_TYPES)


def histogram_cte(keys: str) -> str:
    """Build the ``bins`` histogram CTE. Requires an ``observed`` CTE with the ``keys`` columns and ``value``."""
    return f"""
ranges AS (
    SELECT {keys}, count(*) AS present, min(value) - if(min(value) = max(value), 0.5, 0) AS range_low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS range_high
    FROM observed GROUP BY {keys}
),
counted AS (
    SELECT {keys}, least(49, floor(50 * (value - range_low) / (range_high - range_low)))::INT AS bin, count(*) AS n
    FROM observed JOIN ranges USING ({keys}) GROUP BY ALL
),
bins AS (
    SELECT * REPLACE (coalesce(n, 0) AS n)
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counted USING ({keys}, bin)
)"""


FLOW_QUALITY_REPORT = f"""
WITH {FLOWS},
totals AS (
    SELECT count(*) AS total_records,
           {" + ".join(f"count(*) - count({name})" for name in FLOW_TYPES)} AS missing_cells,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_FLOW_COLUMNS} FROM tidy)) AS duplicate_records,
           avg(is_attack) AS attack_ratio, count(DISTINCT src_ip) AS unique_src_ips,
           count(DISTINCT dst_ip) AS unique_dst_ips
    FROM tidy
)
SELECT *, 100 - 100 * missing_cells / total_records AS quality_score FROM totals"""

_NON_MEASURE_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', count(*) - count({name}), 0, 0, 0 FROM flows"
    for name in FLOW_TYPES
    if name not in MEASURES
)

MISSING_VALUE_PROFILE = f"""
WITH raw AS (
    SELECT {CLEAN_LABEL} AS clean_label, measure, value, coalesce(isfinite(value), false) AS present
    FROM flows UNPIVOT INCLUDE NULLS (value FOR measure IN ({MEASURE_LIST}))
),
assessed AS (
    SELECT *, clean_label IS NOT NULL AND bool_or(present) OVER (PARTITION BY measure, clean_label) AS by_label,
           bool_or(present) OVER (PARTITION BY measure) AS at_all
    FROM raw
),
gaps AS (
    SELECT measure AS column_name, count(*) FILTER (value IS NULL) AS null_cells,
           count(*) FILTER (NOT isfinite(value)) AS non_finite_cells,
           count(*) FILTER (NOT present AND by_label) AS filled_by_label,
           count(*) FILTER (NOT present AND NOT by_label AND at_all) AS filled_globally
    FROM assessed GROUP BY measure
    UNION ALL {_NON_MEASURE_NULL_COUNTS}
)
SELECT *, null_cells + non_finite_cells - filled_by_label - filled_globally AS missing_after FROM gaps"""

DUPLICATE_FLOWS = f"""
WITH {FLOWS}
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies
FROM tidy GROUP BY {_FLOW_COLUMNS} HAVING count(*) > 1"""

LABEL_DISTRIBUTION = f"""
WITH {LABELS}
SELECT label_id, label, attack_category, is_attack, num_flows, num_flows / sum(num_flows) OVER () AS flow_share,
       (sum(num_flows) OVER (PARTITION BY is_attack))::BIGINT AS class_flows
FROM dictionary"""

TOP_LABELS = f"""
WITH {LABELS}
SELECT (row_number() OVER (ORDER BY num_flows DESC, label_id))::INT AS label_rank, label_id, label, num_flows
FROM dictionary QUALIFY label_rank <= 10"""

CLASS_HISTOGRAMS = f"""
WITH {CELLS},
observed AS (
    SELECT measure, is_attack, value FROM cells
    WHERE value IS NOT NULL
      AND measure IN ('flow_duration', 'total_fwd_packets', 'total_backward_packets', 'flow_bytes_s')
), {histogram_cte("measure, is_attack")}
SELECT measure, is_attack, bin, range_low, range_high, n AS num_flows,
       n / (present * ((range_high - range_low) / 50)) AS density
FROM bins"""

MEASURE_QUANTILES = (
    f"WITH {CELLS} SELECT measure, present, q1, median, q3, p99 FROM statistics"
)
