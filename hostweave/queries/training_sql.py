"""DuckDB SQL for the stratified host split, class weights and host categories."""

from hostweave.queries.common_sql import GRAPH, LABELS

STRATIFIED_HOST_SPLIT = f"""
WITH {GRAPH},
ranked AS (
    SELECT ip, y, row_number() OVER (PARTITION BY y ORDER BY md5('42:' || ip)) AS place,
           count(*) OVER (PARTITION BY y) AS members, 3 * members // 5 AS trained
    FROM traffic
)
SELECT ip, y, CASE WHEN place <= trained THEN 'train' WHEN place <= trained + (members - trained) // 2 THEN 'val'
                   ELSE 'test' END AS split_name
FROM ranked"""

CLASS_WEIGHTS = f"""
WITH {GRAPH}
SELECT y, count(*) AS hosts, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight FROM traffic GROUP BY y"""

HOST_CATEGORIES = f"""
WITH {LABELS},
ends AS (
    SELECT src_ip AS ip, clean_label, is_attack FROM addressed
    UNION ALL
    SELECT dst_ip, clean_label, is_attack FROM addressed WHERE src_ip != dst_ip
),
counts AS (
    SELECT ip, attack_category, sum(ends.is_attack) AS attacks
    FROM ends JOIN dictionary ON clean_label IS NOT DISTINCT FROM label GROUP BY ip, attack_category
)
SELECT ip, if(max(attacks) > 0, first(attack_category ORDER BY attacks DESC, attack_category), 'Normal')
       AS true_category
FROM counts GROUP BY ip"""
