"""Merge-on-read tables on plain Parquet that support upserts by key without a full rewrite.

An upsert appends a new sorted *run* to each affected partition (*part*), and readers select the latest row per key.
When a partition has ``fan_in`` runs in one tier, they are compacted into a single run in the next tier. Each row is
therefore rewritten a logarithmic number of times, and unaffected partitions are never rewritten.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostweave import files
from hostweave.operators.reshaping import union_by_name
from hostweave.sources.versions import RollingVersions, current_version


class Run(NamedTuple):
    part: int
    tier: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A table snapshot. ``part`` is a SQL expression that derives an integer partition ID from the ``keys``."""

    keys: Sequence[str]
    part: str = "0"
    fan_in: int = 8
    changes: int = 0
    schema: dict | None = None
    runs: Sequence[Run] = ()


class TableStore:
    """Keyed tables in one folder whose snapshots are committed together. Assumes a single writer.

    Data files are stored under ``data``. Version folders hold only manifests, so all but the latest can expire.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._versions = RollingVersions(spark, folder)
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    def tables(self) -> dict[str, KeyedTable]:
        snapshots = files.read_json(
            self.spark, f"{current_version(self.spark, self.folder)}/tables.json"
        )
        runs = {
            name: [Run(*run) for run in snapshot.pop("runs")]
            for name, snapshot in snapshots.items()
        }
        return {
            name: KeyedTable(**snapshot, runs=runs[name])
            for name, snapshot in snapshots.items()
        }

    def read(
        self, table: KeyedTable, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally restricted to the given partitions."""
        return self._newest(
            table,
            [run for run in table.runs if partitions is None or run.part in partitions],
        ).drop("_change")

    def upserted(self, table: KeyedTable, updates: DataFrame) -> KeyedTable:
        """Upsert rows with unique keys and return the new snapshot, which takes effect only once published."""
        updates = updates.withColumn("_change", F.lit(table.changes).cast("bigint"))
        table, tier = (
            replace(
                table, changes=table.changes + 1, schema=updates.schema.jsonValue()
            ),
            0,
        )
        runs = [*table.runs, *self._write(table, updates, tier)]
        while True:
            run_counts = Counter(run.part for run in runs if run.tier == tier)
            runs_to_compact = [
                run
                for run in runs
                if run.tier == tier and run_counts[run.part] >= table.fan_in
            ]
            if not runs_to_compact:
                return replace(table, runs=runs)
            tier += 1
            compacted = self._write(
                table,
                self._newest(table, runs_to_compact).repartitionByRange(*table.keys),
                tier,
            )
            runs = [*sorted(set(runs).difference(runs_to_compact)), *compacted]

    def publish(self, tables: Mapping[str, KeyedTable]) -> None:
        """Commit the table snapshots as a new version.

        Runs that this writer created and later compacted are retained for one more commit for in-flight readers.
        """
        snapshots = {name: asdict(table) for name, table in tables.items()}
        with self._versions.new_version(supersedes_earlier=True) as folder:
            files.write_json(self.spark, f"{folder}/tables.json", snapshots)
        for path in self._superseded:
            filesystem, hadoop_path = files.locate(self.spark, f"{self.folder}/{path}")
            filesystem.delete(hadoop_path, True)
        self._superseded = self._written - {
            run.path for table in tables.values() for run in table.runs
        }
        self._written -= self._superseded

    def _write(self, table: KeyedTable, df: DataFrame, tier: int) -> list[Run]:
        run_dir = f"data/{uuid.uuid4().hex}"
        sorted_df = df.withColumn("_part", F.expr(table.part)).sortWithinPartitions(
            "_part", *table.keys
        )
        sorted_df.write.partitionBy("_part").parquet(f"{self.folder}/{run_dir}")
        paths = files.glob_paths(self.spark, f"{self.folder}/{run_dir}", "_part=*")
        runs = [
            Run(int(part), tier, f"{run_dir}/_part={part}")
            for part in (path.split("=")[-1] for path in paths)
        ]
        self._written.update(run.path for run in runs)
        return runs

    def _newest(self, table: KeyedTable, runs: Sequence[Run]) -> DataFrame:
        """Return the latest row per key. Only partitions with multiple runs need a shuffle to deduplicate."""
        reader = self.spark.read.schema(StructType.fromJson(table.schema))
        run_counts = Counter(run.part for run in runs)
        single_run_paths, multi_run_paths = (
            [
                f"{self.folder}/{run.path}"
                for run in runs
                if (run_counts[run.part] > 1) == needs_merge
            ]
            for needs_merge in (False, True)
        )
        dfs = [reader.parquet(*single_run_paths)]
        if multi_run_paths:
            latest_values = [
                F.max_by(name, "_change").alias(name)
                for name in dfs[0].columns
                if name not in table.keys
            ]
            dfs.append(
                reader.parquet(*multi_run_paths)
                .groupBy(*table.keys)
                .agg(*latest_values)
            )
        return union_by_name(dfs)
