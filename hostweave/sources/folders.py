"""List a folder and read its files as byte-range splits on the executors.

Spark's built-in file sources are unsuitable for an externally populated landing folder: they skip empty files and names
starting with ``_`` or ``.``, treat ``day=1`` as a partition, and fail the whole read on a colon in a name or a single
unreadable file.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from hostweave import files, task_files
from hostweave.scratch import reliable_checkpoint, ship_package

SPLIT_BYTES = 8 << 20

_SPLITS_PER_TASK = 16
_NAMES_PER_BATCH = 10_000
_SEARCH_BYTES = 1 << 16
_MAX_SPLIT_BYTES = 1 << 29
_READ_ATTEMPTS = 3


def list_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``folder``, ``file_name`` and ``size_bytes`` of each file directly inside a folder.

    Files are opened by ``stored_name``, so callers can safely replace ``file_name`` with an alias.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    ship_package(spark)
    list_files = partial(_list_file_batches, files.qualify_path(spark, folder))
    listing = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "folder string, stored_name string, size_bytes bigint"
    )
    return reliable_checkpoint(
        listing.selectExpr("*", "stored_name AS file_name").repartition("file_name")
    )


def plan_file_splits(
    listing: DataFrame, split_bytes: int = SPLIT_BYTES
) -> tuple[DataFrame, int]:
    """Return one row per file split (``piece_start``, ``piece_end``) and the number of tasks to read them with."""
    total_bytes = listing.selectExpr("coalesce(sum(size_bytes), 0)").first()[0]
    num_tasks = max(
        total_bytes // (split_bytes * _SPLITS_PER_TASK),
        listing.sparkSession.sparkContext.defaultParallelism,
    )
    start_sql = f"explode(sequence(0, greatest(size_bytes - 1, 0), {split_bytes})) AS piece_start"
    end_sql = f"least(piece_start + {split_bytes}, size_bytes) AS piece_end"
    return listing.selectExpr("*", start_sql).selectExpr("*", end_sql), num_tasks


def read_file_splits(
    splits: DataFrame, num_tasks: int, tolerant: bool = False
) -> DataFrame:
    """Add a ``content`` column with the complete lines that start in each split.

    If ``tolerant`` is set, I/O errors are retried and then recorded in ``error`` instead of being raised.
    """
    schema = StructType(
        [
            *splits.schema,
            StructField("content", BinaryType()),
            StructField("error", StringType()),
        ]
    )
    return splits.repartition(num_tasks, "file_name", "piece_start").mapInArrow(
        partial(_read_split_batches, tolerant), schema
    )


def _list_file_batches(
    folder: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = task_files.resolve_filesystem(folder)
    file_infos = (
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(path))
        if entry.is_file
    )
    for entries in batched(file_infos, _NAMES_PER_BATCH):
        rows = [
            {"folder": folder, "stored_name": entry.base_name, "size_bytes": entry.size}
            for entry in entries
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _read_split_batches(
    tolerant: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = batch.select(
            ["folder", "stored_name", "piece_start", "piece_end", "size_bytes"]
        ).to_pylist()
        for row_index, split in enumerate(splits):
            for _ in range(_READ_ATTEMPTS):
                try:
                    content, error = _read_whole_lines(*split.values()), None
                    break
                except OSError as exc:
                    if not tolerant:
                        raise
                    content, error = None, str(exc)
            output_batch = batch.slice(row_index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
            yield output_batch.append_column("error", pa.array([error], pa.string()))


def _read_whole_lines(
    folder: str, name: str, start: int, end: int, file_size: int
) -> bytes:
    with task_files.open_file(folder, name) as file:
        if (offset := _find_line_start(file, start, end)) == end:
            return b""
        if (
            length := _find_line_start(file, end, file_size) - offset
        ) > _MAX_SPLIT_BYTES:
            raise OSError("a line is too long to be held as one value")
        return file.read_at(length, offset)


def _find_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or ``limit`` if none starts before it."""
    if position in (0, limit):
        return position
    for chunk_start in range(position - 1, limit, _SEARCH_BYTES):
        if (newline_index := file.read_at(_SEARCH_BYTES, chunk_start).find(b"\n")) >= 0:
            return min(chunk_start + newline_index + 1, limit)
    return limit
