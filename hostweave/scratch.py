"""Materialize intermediate results on the cluster's shared storage so that they survive executor loss."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from importlib import resources

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from hostweave import files
from hostweave.functions.sql import quoted

BROADCAST_BYTES = 32 << 20

_SPLIT_BYTES = 128 << 20
_contexts_with_package = weakref.WeakSet()
_ship_lock = threading.Lock()
_cleanup_callbacks = weakref.WeakKeyDictionary()
_pending_cleanups = ContextVar("removals_due")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hostweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    jdf = checkpointed_df._jdf
    _cleanup_callbacks[checkpointed_df] = _make_cleanup_callback(
        frame.sparkSession, lambda: jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def reliable_checkpoint_rdd(spark: SparkSession, records: RDD) -> RDD:
    """Materialize an RDD with a reliable checkpoint, preserving its partitioner."""
    get_checkpoint_dir(spark)
    records.checkpoint()
    records.count()
    _make_cleanup_callback(spark, records.getCheckpointFile)
    return records


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a Parquet staging table that is deleted when the application exits.

    This has more overhead than a checkpoint, but gives readers column pruning and accurate size statistics.
    A checkpoint inherits a size estimate that compounds across iterative self-joins.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "stage")
    frame.write.parquet(path)
    filesystem, hadoop_path = files.locate(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    staged_df = spark.read.schema(frame.schema).parquet(path)
    _cleanup_callbacks[staged_df] = _make_cleanup_callback(spark, lambda: path)
    return staged_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing ``reliable_checkpoint`` or ``staged`` results, which must not be read afterwards."""
    for frame in materialized_dfs:
        _cleanup_callbacks.pop(frame)()


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete all intermediate results that the current thread created inside the ``with`` block."""
    token = _pending_cleanups.set(callbacks := [])
    try:
        yield
    finally:
        _pending_cleanups.reset(token)
        for cleanup in callbacks:
            cleanup()


def only_result_kept(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to delete its intermediate results on exit, except the materialized DataFrame it returns."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with short_lived():
            result = job(*args, **kwargs)
            _pending_cleanups.get().remove(_cleanup_callbacks[result])
        _pending_cleanups.get([]).append(_cleanup_callbacks[result])
        return result

    return wrapper


def _make_cleanup_callback(
    spark: SparkSession, get_path: Callable[[], str]
) -> Callable[[], None]:
    def cleanup() -> None:
        filesystem, hadoop_path = files.locate(spark, get_path())
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)

    _pending_cleanups.get([]).append(cleanup)
    return cleanup


def create_working_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory for task files that is deleted when the application exits."""
    filesystem, hadoop_path = files.locate(spark, scratch_path(spark, prefix))
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    _make_cleanup_callback(spark, hadoop_path.toString)
    return filesystem.makeQualified(hadoop_path).toString()


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before costly per-row work. Skip large scans."""
    spark = scan.sparkSession
    input_files = scan.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(input_files) < cores
        and sum(files.size(spark, uri) for uri in input_files) < cores * _SPLIT_BYTES
    )
    return (
        reliable_checkpoint(scan.repartition(cores, scan.columns[0]))
        if is_small
        else scan
    )


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Checkpoint a lookup table with one row per join key, and broadcast it if it is small enough.

    Larger tables use a shuffle join. Checkpointing makes the table enter the join as a plain shuffle, which
    adaptive query execution (AQE) requires in order to split skewed keys on the other side.
    """
    return broadcast_if_small(reliable_checkpoint(frame))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size is within the broadcast threshold."""
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Scan a materialized DataFrame and return whether its size is within ``BROADCAST_BYTES``."""
    row_size_sql = " + ".join(
        _field_size_sql(field) for field in materialized_df.schema
    )
    return (
        materialized_df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").collect()[0][0]
        <= BROADCAST_BYTES
    )


def _field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"16 + 4 * coalesce(octet_length(to_json({name})), 0)"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed on the executors."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc not in _contexts_with_package:
            path = scratch_path(spark, __package__) + ".zip"
            files.write_bytes(spark, path, _zip_package())
            sc.addPyFile(files.qualify_path(spark, path))
            _contexts_with_package.add(sc)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    return buffer.getvalue()
