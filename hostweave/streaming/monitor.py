"""Count live flows per window and attack category, and quarantine late records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostweave.functions.times import floor_to_window
from hostweave.operators.labels import with_attack_category
from hostweave.operators.reshaping import union_by_name
from hostweave.streaming.runtime import (
    StreamSettings,
    append_to_table,
    deduplicate_feed,
    deduplicate_stream,
    start_foreach_batch_with_id,
)
from hostweave.streaming.upserts import HOURLY_PARTITION_EXPR, UpsertTable

_KEYS = ("window_start", "attack_category")

# Maps each count column to its predicate over the union of flows and deduplicated addresses.
_COUNT_CONDITIONS = {
    "num_flows": "NOT late",
    "late_flows": "late",
    "unique_src_ips": "sent",
    "unique_dst_ips": "NOT sent",
}


def get_count_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, f"{output}/window_counts", _KEYS, HOURLY_PARTITION_EXPR)


def read_quarantined_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated records that were late or had no start time, with their rejection ``reason``."""
    return spark.read.parquet(f"{output}/set_aside")


def start_monitor(
    feed: DataFrame,
    taxonomy: DataFrame,
    output: str,
    settings: StreamSettings = StreamSettings(),
    deadline_seconds: int = 600,
) -> list[StreamingQuery]:
    """Start the queries that update the window count and quarantine tables.

    A flow is late if it was exported more than ``deadline_seconds`` after its window started. Unlike a watermark, this
    depends only on the record itself, so arrival order and batch sizes do not affect the counts.
    """

    def with_late_flag(flows: DataFrame) -> DataFrame:
        windowed_df = flows.withColumn(
            "window_start", floor_to_window("started_at", settings.windows.seconds)
        )
        delay_micros = F.unix_micros("exported_at") - F.unix_micros("window_start")
        return windowed_df.withColumn(
            "late", delay_micros > deadline_seconds * 1_000_000
        )

    timestamped_flows = deduplicate_feed(feed.filter("started_at IS NOT NULL"))
    flows = with_attack_category(with_late_flag(timestamped_flows), taxonomy)
    addresses = with_attack_category(
        with_late_flag(feed).filter("NOT late"), taxonomy
    ).selectExpr(*_KEYS, "stack(2, true, src_ip, false, dst_ip) AS (sent, ip)")
    events = union_by_name(
        [flows.select(*_KEYS, "late"), deduplicate_stream(addresses.dropna())]
    )
    table = get_count_table(feed.sparkSession, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*_KEYS).agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        table.add(
            counts, batch_id, [F.sum(name).alias(name) for name in _COUNT_CONDITIONS]
        )

    rejected_df = deduplicate_feed(
        with_late_flag(feed).filter("late OR started_at IS NULL")
    )
    rejected_df = rejected_df.select(
        *feed.columns, F.expr("if(late, 'late', 'no start') AS reason")
    )
    return [
        start_foreach_batch_with_id(
            events, merge_batch, output, "window_counts", settings
        ),
        append_to_table(rejected_df, output, "set_aside", settings),
    ]
