"""Shared helpers for starting streaming queries and deduplicating redelivered records.

A job stores its tables and its checkpoints (``progress``) in one output directory. Restarting it with that directory
resumes from the checkpoints without losing or duplicating records.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hostweave.operators.windows import WindowSettings
from hostweave.scratch import short_lived
from hostweave.session import session_settings

# State grows with the number of records, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and window settings for a streaming job.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it processes all
    available data and terminates.
    """

    interval: str | None = None
    windows: WindowSettings = WindowSettings()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, so that a plain count can replace a distinct count."""
    return _deduplicate_within_batches(df).dropDuplicates()


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once feed by ``record_id``, regardless of how late duplicates arrive."""
    return feed.dropDuplicates(["record_id"])


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Unlike an aggregation, streaming deduplication has no map-side combine, so every duplicate of a hot key
    would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def append_to_table(
    df: DataFrame, output: str, name: str, settings: StreamSettings
) -> StreamingQuery:
    """Append to the Parquet table ``name`` with exactly-once semantics."""
    return _start_query(
        df,
        df.writeStream.format("parquet").option("path", f"{output}/{name}"),
        output,
        name,
        settings,
    )


def start_foreach_batch(
    df: DataFrame, handler, output: str, name: str, settings: StreamSettings
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``handler``. It must be idempotent: the last batch may be replayed."""
    return start_foreach_batch_with_id(
        df, lambda batch_df, _: handler(batch_df), output, name, settings
    )


def start_foreach_batch_with_id(
    df: DataFrame, handler, output: str, name: str, settings: StreamSettings
) -> StreamingQuery:
    """Like ``start_foreach_batch``, but ``handler`` also receives the zero-based batch ID."""
    writer = df.writeStream.outputMode("update").foreachBatch(short_lived()(handler))
    return _start_query(df, writer, output, name, settings)


def _start_query(
    df: DataFrame,
    writer: DataStreamWriter,
    output: str,
    name: str,
    settings: StreamSettings,
) -> StreamingQuery:
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with session_settings(df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{output}/progress/{name}")
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
