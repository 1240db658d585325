"""Column names and types for flow tables and host tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Measures exported by a flow sensor, in export order. Times are in microseconds and sizes are in bytes.
MEASURES = (
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "total_length_of_fwd_packets",
    "total_length_of_bwd_packets",
    "fwd_packet_length_max",
    "fwd_packet_length_min",
    "fwd_packet_length_mean",
    "bwd_packet_length_max",
    "bwd_packet_length_min",
    "bwd_packet_length_mean",
    "flow_bytes_s",
    "flow_packets_s",
    "flow_iat_mean",
    "flow_iat_std",
    "fwd_iat_total",
    "bwd_iat_total",
    "fwd_psh_flags",
    "bwd_psh_flags",
    "fwd_urg_flags",
    "bwd_urg_flags",
    "fwd_header_length",
    "bwd_header_length",
    "fwd_packets_s",
    "bwd_packets_s",
    "min_packet_length",
    "max_packet_length",
    "packet_length_mean",
    "packet_length_std",
    "packet_length_variance",
    "fin_flag_count",
    "syn_flag_count",
    "rst_flag_count",
    "psh_flag_count",
    "ack_flag_count",
    "urg_flag_count",
    "cwe_flag_count",
    "ece_flag_count",
    "down_up_ratio",
    "average_packet_size",
    "avg_fwd_segment_size",
    "avg_bwd_segment_size",
    "fwd_header_length_1",
    "fwd_avg_bytes_bulk",
    "fwd_avg_packets_bulk",
    "fwd_avg_bulk_rate",
    "bwd_avg_bytes_bulk",
    "bwd_avg_packets_bulk",
    "bwd_avg_bulk_rate",
    "subflow_fwd_packets",
    "subflow_fwd_bytes",
    "subflow_bwd_packets",
    "subflow_bwd_bytes",
    "init_win_bytes_forward",
    "init_win_bytes_backward",
    "act_data_pkt_fwd",
    "min_seg_size_forward",
    "active_mean",
    "active_std",
    "active_max",
    "active_min",
    "idle_mean",
    "idle_std",
    "idle_max",
    "idle_min",
)

# Flow volume measures. These are the only measures a live collector provides.
VOLUME_MEASURES = (
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "total_length_of_fwd_packets",
    "total_length_of_bwd_packets",
    "flow_bytes_s",
    "flow_packets_s",
)

ENDPOINT_TYPES = {
    "src_ip": "string",
    "src_port": "int",
    "dst_ip": "string",
    "dst_port": "int",
    "protocol": "int",
}

FLOW_TYPES = {
    **ENDPOINT_TYPES,
    "time_text": "string",
    **dict.fromkeys(MEASURES, "double"),
    "label": "string",
}

FEED_TYPES = {
    "record_id": "bigint",
    "exported_at": "timestamp",
    "started_at": "timestamp",
    **ENDPOINT_TYPES,
    **dict.fromkeys(VOLUME_MEASURES, "double"),
    "label": "string",
}

# Host features, in feature vector order.
HOST_FEATURES = (
    "out_degree",
    "in_degree",
    "total_degree",
    "attack_ratio",
    "attack_as_src",
    "attack_as_dst",
    "total_fwd_packets",
    "total_bwd_packets",
    "avg_flow_duration",
    "unique_dst_ports",
    "unique_src_ports",
    "betweenness",
    "closeness",
    "clustering",
    "out_in_ratio",
)

# These features are derived from labels and leak the target, so they are excluded from training by default.
ATTACK_FEATURES = ("attack_ratio", "attack_as_src", "attack_as_dst")
CENTRALITY_FEATURES = ("betweenness", "closeness", "clustering")
LABEL_FREE_FEATURES = tuple(
    name for name in HOST_FEATURES if name not in ATTACK_FEATURES
)
TRAFFIC_FEATURES = tuple(
    name for name in LABEL_FREE_FEATURES if name not in CENTRALITY_FEATURES
)

EDGE_FEATURES = (
    "weight",
    "total_packets",
    "flow_duration",
    "bytes_per_sec",
    "is_attack",
)

INDICATOR_PREFIX = "proto_"

# Numeric identifier and categorical columns, which are excluded from cleaning.
_NON_MEASURE_COLUMNS = {
    "row_id",
    "record_id",
    "src_port",
    "dst_port",
    "protocol",
    "label_id",
    "is_attack",
    "attack_severity",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def measure_columns(flows: DataFrame) -> list[str]:
    """Return the names of the numeric measure columns, including derived features."""
    return [
        field.name
        for field in flows.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in _NON_MEASURE_COLUMNS
        and not field.name.startswith(INDICATOR_PREFIX)
    ]
