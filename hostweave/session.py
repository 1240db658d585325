"""Create Spark sessions, temporarily override their settings, and run actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Disabling artifact isolation lets sessions share Python workers and compiled code.
_WORKER_REUSE_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Each aggregate, sort and hash join in a task first zeroes a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Shared servers skew most joins keyed by host, and splitting the skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **_WORKER_REUSE_SETTINGS,
}


def build_session(
    app_name: str = "hostweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master and resources come from the cluster or ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply SQL ``settings`` to the clone only, so that concurrent queries are unaffected."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    target_conf = {**spark.conf.getAll, **_WORKER_REUSE_SETTINGS, **settings}
    # A builder can add core settings such as spark.checkpoint.dir to a running session, but ``set`` would reject them.
    with session_settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        for key, value in target_conf.items():
            if initial_conf.get(key) != value:
                session.conf.set(key, value)
    return session


def shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Create a session that deletes shuffle files after each query, for pipelines that materialize every step."""
    return clone_session(spark, _SHUFFLE_CLEANUP_SETTINGS)


def iterative_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session for an iterative job that keeps its tables co-partitioned with a fixed partition count.

    Adaptive query execution is disabled because a materialized table loses its partitioning if AQE rearranges it. The
    job handles skewed keys itself, and estimate-based broadcast joins are disabled. Shuffle files are deleted after
    each query; relying on driver garbage collection would let them accumulate with every iteration.
    """
    return clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.requireAllClusterKeysForCoPartition": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            **_SHUFFLE_CLEANUP_SETTINGS,
            # The loop plans thousands of similar queries, so disable nonessential planning work.
            "spark.sql.constraintPropagation.enabled": "false",
            "spark.sql.analyzer.failAmbiguousSelfJoin": "false",
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to another session in the same application. A union inherits the session of its left side."""
    return (
        session.range(1)
        .filter("false")
        .select()
        .unionByName(df, allowMissingColumns=True)
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that small stages do not leave cores idle."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
