"""DataFrame helpers that keep tasks balanced when keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostweave.scratch import staged
from hostweave.session import session_settings

NUM_SALTS = 256

_KEY_COUNT_BUCKETS = 4096
_KEY_SLOTS = 16_384
_MOST_SHARES = 1024
_LEAST_SHARE = 256


def stored(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` in the shared directory and clean up its shuffle files, which are no longer needed."""
    with session_settings(
        frame.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return staged(frame)


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, salting on ``spread_by`` to distribute hot keys.

    Each lookup row is replicated only for the salts that occur with its key. ``rows`` is read twice.
    """
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    salted_table = rows.select(key, "salt").distinct().join(table, key)
    return rows.join(salted_table, [key, "salt"], "left").drop("salt")


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
):
    """Join on ``keys``, salting hot keys in ``rows`` by ``spread_by`` and replicating their matches in ``table``.

    ``rows`` is read twice: it is first counted over a fixed number of hash buckets, so only skewed buckets are salted.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_SLOTS))
    buckets, counts = (
        column.to_numpy() for column in rows.groupBy(bucket).count().toArrow().columns
    )
    max_rows = max(counts.sum() // _MOST_SHARES, _LEAST_SHARE)
    hot_buckets = buckets[counts > max_rows].tolist()
    salt_counts = (counts[counts > max_rows] // max_rows + 1).tolist()
    num_salts = F.coalesce(
        F.try_element_at(
            F.map_from_arrays(integers(hot_buckets), integers(salt_counts)), bucket
        ),
        F.lit(1),
    )
    salted_table = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), num_salts))
        .join(salted_table, [*keys, "salt"], how)
        .drop("salt")
    )


def top_n_per_group(
    frame: DataFrame, group_col: str, order_by: Sequence[Column], n: int, rows: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. ``rows`` is the estimated total row count.

    Rows are ranked within salted buckets first, then per group, so each sort handles at most about ``sqrt(rows * n)``.
    """
    num_salts = math.isqrt(rows // n) + 1
    for partition_cols in (
        [group_col, F.pmod(F.xxhash64(*frame.columns), F.lit(num_salts))],
        [group_col],
    ):
        rank = (
            F.row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            .cast("bigint")
        )
        frame = frame.withColumn("rank", rank).filter(F.col("rank") <= n)
    return frame


def explode_by_count(frame: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based index in column ``name``. Large counts are split across tasks."""
    chunk_starts = F.expr(
        f"explode(sequence(0L, {count} - 1, {_KEY_COUNT_BUCKETS})) AS first"
    )
    chunks = (
        frame.filter(f"{count} > 0")
        .select("*", chunk_starts)
        .repartition(count, "first")
    )
    indices = F.expr(
        f"explode(sequence(first, least(first + {_KEY_COUNT_BUCKETS}, {count}) - 1)) AS {name}"
    )
    return chunks.select("*", indices).drop("first")


def compute_range_bounds(frame: DataFrame, key: Column, num_ranges: int) -> list[int]:
    """Return ascending bounds that split an integer key into ranges of similar row count. Hot values may repeat."""
    if num_ranges < 2:
        return []
    quantiles = F.from_json(
        F.lit(str([i / num_ranges for i in range(1, num_ranges)])), "array<double>"
    )
    return (
        frame.select(
            F.percentile_approx(key, quantiles, max(1000, 4 * num_ranges))
        ).first()[0]
        or []
    )


def integers(values: Sequence[int]) -> Column:
    """Build a bigint array literal from JSON, avoiding a JVM call per element."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def count_bounds_below(
    key: Column, bounds: Sequence[int], or_equal: bool = False
) -> Column:
    """Count how many of the ascending ``bounds`` are below ``key``, using binary search."""

    def search_step(position: Column, step: Column) -> Column:
        bound = F.get(integers(bounds), (position + step - 1).cast("int"))
        return F.when(
            bound <= key if or_equal else bound < key, position + step
        ).otherwise(position)

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(integers(steps), F.lit(0).cast("bigint"), search_step).cast(
        "int"
    )
