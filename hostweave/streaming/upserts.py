"""Streaming upserts into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from hostweave.scratch import broadcast_if_small, reliable_checkpoint
from hostweave.sources.keyed_tables import KeyedTable, TableStore
from hostweave.sources.versions import is_published

# Partition windowed tables by hour, so old partitions are not rewritten once late flows stop arriving for them.
HOURLY_PARTITION_EXPR = "unix_seconds(window_start) div 3600"


class UpsertTable:
    """A keyed table with idempotent upserts, each of which publishes only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        part: str = "0",
        fan_in: int = 8,
    ):
        self._store = TableStore(spark, path)
        self._empty = KeyedTable(keys, part, fan_in)

    def upsert(self, df: DataFrame) -> None:
        self._store.publish({"rows": self._store.upserted(self._current(), df)})

    def add(
        self, totals: DataFrame, batch_id: int, merge_aggs: Sequence[Column]
    ) -> None:
        """Merge a micro-batch's totals into the stored totals, unless ``batch_id`` has already been committed."""
        updates = batch_totals = reliable_checkpoint(totals)
        table = self._current()
        if table.changes == batch_id:
            if batch_id:
                keys = list(table.keys)
                stored_totals = self.read(near=batch_totals).join(
                    broadcast_if_small(batch_totals.select(keys)), keys, "left_semi"
                )
                updates = (
                    stored_totals.unionByName(batch_totals)
                    .groupBy(keys)
                    .agg(*merge_aggs)
                )
            self.upsert(updates)
        elif table.changes != batch_id + 1:
            raise ValueError(
                f"{self._store.folder} holds {table.changes} batches, but its stream is at batch {batch_id}"
            )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the partitions that the rows of ``near`` belong to."""
        table = self._store.tables()["rows"]
        partitions = (
            None
            if near is None
            else {
                partition
                for (partition,) in near.selectExpr(table.part).distinct().collect()
            }
        )
        return self._store.read(table, partitions)

    def _current(self) -> KeyedTable:
        return (
            self._store.tables()["rows"]
            if is_published(self._store.spark, self._store.folder)
            else self._empty
        )
