"""DuckDB SQL equivalent of the processed flows round-trip query."""

from hostweave.operators.features import GRAPH_MEASURES
from hostweave.queries.common_sql import FLOWS

PROCESSED_FLOWS_ROUNDTRIP = f"""
WITH {FLOWS}
SELECT row_id, nullif(src_ip, '') AS src_ip, src_port, nullif(dst_ip, '') AS dst_ip, dst_port, protocol,
       nullif(time_text, '') AS time_text, nullif(clean_label, '') AS label, is_attack, {", ".join(GRAPH_MEASURES)}
FROM tidy"""
