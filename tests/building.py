"""Builders for small test inputs. All addresses, labels and files are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostweave.sources.tables import TABLE_SCHEMAS

SMALL_FLOW_SCHEMA = (
    "row_id bigint, src_ip string, dst_ip string, src_port int, dst_port int, total_fwd_packets double, "
    "total_backward_packets double, flow_duration double, label string, time_text string"
)

SIX_HOST_FLOWS = [
    (1, "A", "B", 1000, 80, 2, 1, 10, "BENIGN"),
    (2, "A", "B", 1001, 22, 4, 3, 30, "Bot"),
    (3, "B", "C", 1002, 80, 1, 1, 20, "BENIGN"),
    (4, "C", "A", 1003, 443, 3, 0, 40, " BENIGN"),
    (5, "C", "D", 1003, 53, 5, 2, 60, "BENIGN"),
    (6, "B", "A", 1004, 80, 1, 4, 50, "BENIGN"),
    (7, "E", "E", 1005, 80, 1, 1, 5, "BENIGN"),
    (8, "E", "F", 1006, 80, 2, 2, 15, "BENIGN"),
    (9, "G", None, 1007, 80, 1, 1, 1, "Bot"),
]


def arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, with nulls for missing fields. ``schema`` is DDL or a table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, rows: list, schema: str = SMALL_FLOW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def make_flows(pairs, seed: int = 0) -> list[dict]:
    """Generate one flow with random measures per host pair, spaced twenty seconds apart."""
    rng = random.Random(seed)
    return [
        {
            "row_id": 3 * index,
            "src_ip": f"h{src}",
            "dst_ip": f"h{dst}",
            "src_port": rng.choice([None, *range(1000, 1020)]),
            "dst_port": rng.choice([22, 53, 80, 443]),
            "total_fwd_packets": rng.choice([None, float("inf"), *range(1, 40)]),
            "total_backward_packets": rng.randrange(30),
            "flow_duration": rng.choice([float("nan"), -1, *range(10, 9000, 500)]),
            "label": rng.choice(["BENIGN"] * 14 + ["DDoS", None]),
            "time_text": f"5/3/2024 {index // 180}:{index // 3 % 60:02d}:{index % 3 * 20:02d}",
        }
        for index, (src, dst) in enumerate(pairs)
    ]


def make_hub_network(hosts: int = 30, flows: int = 90, seed: int = 0) -> list[dict]:
    """Generate random traffic where host 0 receives a third of all flows, with self-loops and a receive-only host."""
    rng = random.Random(seed)
    pairs = [
        (rng.randrange(hosts), rng.randrange(hosts) if index % 3 else 0)
        for index in range(flows)
    ]
    return make_flows([*pairs, (0, 0), (5, 5), (1, "sink"), ("alone", "alone")], seed)


def make_feed() -> list[dict]:
    """Generate a shuffled feed of 74 records plus duplicates. Some are late, one has no start time, one no source IP."""
    rng, records = random.Random(2), []
    for record_id, flow in enumerate(make_hub_network(hosts=12, flows=70)):
        started_at = datetime(2024, 3, 11, 12, tzinfo=UTC) + timedelta(
            seconds=13 * record_id
        )
        exported_at = started_at + timedelta(
            seconds=rng.choice([1, 5, 300, 600, 90_000])
        )
        records.append(
            flow
            | {
                "record_id": record_id,
                "exported_at": exported_at,
                "started_at": started_at,
            }
        )
    records[3]["started_at"] = records[4]["src_ip"] = None
    feed = records + rng.choices(records, k=25)
    rng.shuffle(feed)
    return feed


def make_sensor_file(flows: list[dict]) -> bytes:
    headers = {
        "src_ip": "Source IP",
        "dst_ip": " Destination IP",
        "src_port": " Source Port",
        "dst_port": " Destination Port",
        "time_text": "Timestamp",
        "flow_duration": " Flow Duration",
        "total_fwd_packets": " Total Fwd Packets",
        "total_backward_packets": " Total Backward Packets",
        "label": " Label",
    }
    records = [
        ["" if flow[name] is None else str(flow[name]) for name in headers] + ["6"]
        for flow in flows
    ]
    return "\n".join(
        ",".join(fields) for fields in [[*headers.values(), "Protocol"], *records]
    ).encode()
