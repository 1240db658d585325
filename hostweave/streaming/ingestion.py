"""Incrementally ingest sensor files into a labelled flow table."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hostweave.functions.labels import is_attack
from hostweave.sources.flow_files import (
    FileFilter,
    FlowFiles,
    from_file_rows,
    from_listing,
)
from hostweave.sources.folders import list_folder_files
from hostweave.sources.keyed_tables import KeyedTable, TableStore
from hostweave.sources.versions import is_published
from hostweave.streaming.runtime import (
    StreamSettings,
    append_to_table,
    start_foreach_batch,
)

_EMPTY_TABLES = {
    "flows": KeyedTable(("file_name", "record_number")),
    "manifest": KeyedTable(("file_name",)),
}


@dataclass(frozen=True)
class FolderWatcher:
    """Ingests each new file in a directory once, exactly as a batch load would. Files must be added atomically.

    Each micro-batch publishes its records together with the manifest used to detect new files. Both are stored outside
    the version directories, so all but the latest version can safely expire.
    """

    spark: SparkSession
    folder: str
    output: str
    rules: FileFilter = FileFilter()

    def start(
        self, settings: StreamSettings = StreamSettings()
    ) -> list[StreamingQuery]:
        trigger_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return [
            start_foreach_batch(
                trigger_stream,
                lambda _: self.load_new_files(),
                self.output,
                "files",
                settings,
            )
        ]

    def load_new_files(self) -> None:
        new_files = list_folder_files(self.spark, self.folder)
        tables = _EMPTY_TABLES
        if is_published(self.spark, self.output):
            new_files = new_files.join(self.manifest(), "file_name", "left_anti")
            tables = self._store.tables()
        if not new_files.isEmpty():
            flow_files = from_listing(new_files, self.rules)
            # Write each batch of flows to its own partition, which is never rewritten.
            append_target = replace(tables["flows"], part=str(tables["flows"].changes))
            flows = self._store.upserted(append_target, _label_records(flow_files))
            manifest = self._store.upserted(tables["manifest"], flow_files.manifest())
            self._store.publish({"flows": flows, "manifest": manifest})

    def flows(self) -> DataFrame:
        return self._store.read(self._store.tables()["flows"])

    def manifest(self) -> DataFrame:
        return self._store.read(self._store.tables()["manifest"])

    @cached_property
    def _store(self) -> TableStore:
        return TableStore(self.spark, self.output)


def start_ingestion(
    file_stream: DataFrame,
    output: str,
    file_filter: FileFilter = FileFilter(),
    settings: StreamSettings = StreamSettings(),
) -> list[StreamingQuery]:
    """Parse a stream of ``file_name`` and ``file_bytes``, appending to ``ingested_flows`` and ``ingested_files``."""
    flow_files = from_file_rows(file_stream, file_filter)
    return [
        append_to_table(_label_records(flow_files), output, "flows", settings),
        append_to_table(flow_files.manifest(), output, "manifest", settings),
    ]


def ingested_flows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/flows")


def ingested_files(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/manifest")


def _label_records(flow_files: FlowFiles) -> DataFrame:
    return flow_files.records().withColumn("is_attack", is_attack())
