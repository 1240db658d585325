"""Utilities for processing array columns as matrices within a task and aggregating them across tasks."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from operator import itemgetter
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hostweave.scratch import ship_package

Tensors = Mapping[str, np.ndarray]

# A columnar batch of rows. Array columns are matrices, and struct columns are nested dictionaries.
Rows = dict[Any, Any]
Values = np.ndarray | Rows

# Maximum number of partial results per key in one aggregation. Larger counts use tree aggregation.
FAN_IN = 1024

# Number of hosts a layer processes per batch. Each step of the layer allocates another matrix with this many rows.
ROW_BATCH_SIZE = 1024

_TENSOR_CHUNK_SIZE = 2048


def to_numpy(column: pa.Array) -> np.ndarray | Rows:
    if pa.types.is_struct(column.type):
        return {
            field.name: to_numpy(values)
            for field, values in zip(column.type, column.flatten())
        }
    if pa.types.is_list(column.type):
        return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray | Rows) -> pa.Array:
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            list(map(to_arrow, values.values())), list(values)
        )
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def split_columns(matrix: np.ndarray, widths: Iterable[int]) -> list[np.ndarray]:
    """Split a matrix into consecutive column blocks of the given widths."""
    return np.hsplit(matrix, np.cumsum(list(widths))[:-1])


def concat_columns(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate matrices column-wise, the inverse of ``split_columns``. A single matrix is not copied."""
    return np.hstack(matrices) if len(matrices) > 1 else matrices[0]


def once_per_batch(read: Callable[[Rows], np.ndarray]) -> Callable[[Rows], np.ndarray]:
    """Wrap ``read`` to cache its result in the batch for later calls."""
    return lambda rows: (
        rows[read] if read in rows else rows.setdefault(read, read(rows))
    )


def taken(values: Values, indices: slice | np.ndarray) -> Values:
    return (
        {name: taken(column, indices) for name, column in values.items()}
        if isinstance(values, dict)
        else values[indices]
    )


def iter_batches(rows: Rows) -> Iterator[Rows]:
    return (
        taken(rows, slice(start, start + ROW_BATCH_SIZE))
        for start in range(0, len(rows["node_id"]), ROW_BATCH_SIZE)
    )


def make_batched_reader(
    read: Callable[[Rows], np.ndarray],
) -> Callable[[Rows], np.ndarray]:
    """Wrap ``read`` to process any number of rows, one batch at a time."""
    return lambda rows: np.vstack([read(batch) for batch in iter_batches(rows)])


@dataclass(frozen=True)
class Vectors:
    """A table with one row per ``node_id``, and the ``read`` function kernels must use to get vectors from a batch.

    Spark loses a table's partitioning information after a Python UDF, so the next join would shuffle it again. To avoid
    that, a layer's per-host operations are deferred to the next kernel that reads the table. In training, the table
    may be a ``BlockTable``.
    """

    table: DataFrame
    element_type: str = "double"
    read: Callable[[Rows], np.ndarray] = itemgetter("vector")

    def then(self, transform: Callable[[np.ndarray, Rows], np.ndarray]) -> Self:
        """Lazily apply ``transform``, which takes a batch of vectors and their source rows."""
        read = self.read
        return replace(
            self, read=once_per_batch(lambda rows: transform(read(rows), rows))
        )

    def computed(self, *passthrough_cols: str) -> DataFrame:
        """Apply the deferred transforms and return a plain vector table, keeping the integer ``passthrough_cols``."""
        ship_package(self.table.sparkSession)
        read = self.read
        names = ["node_id", *passthrough_cols]

        def read_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield batch.select(names).append_column(
                    "vector", to_arrow(read(to_numpy(batch.to_struct_array())))
                )

        schema = ", ".join(
            [
                *(f"{name} bigint" for name in names),
                f"vector array<{self.element_type}>",
            ]
        )
        return self.table.mapInArrow(read_vectors, parsed(schema))


@cache
def parsed(schema: str) -> DataType:
    """Parse a DDL schema string. The result is cached to avoid a JVM round trip in every epoch."""
    return DataType.fromDDL(schema)


def array_add_sql(left: str, right: str) -> str:
    """Return the SQL expression for the element-wise sum of two arrays."""
    return f"zip_with({left}, {right}, (x, y) -> x + y)"


def merge_partials(
    partials: DataFrame,
    keys: Sequence[str],
    merge_sql: str,
    num_partitions: int,
    output_col: str = "vector",
) -> DataFrame:
    """Merge the ``partial`` results from ``num_partitions`` partitions into one ``output_col`` value per key.

    ``merge_sql`` is the SQL expression that combines two partial results, ``a`` and ``b``.
    """
    collect_expr = _collect_partials()
    reduce_sql = (
        f"reduce(slice(listed, 2, size(listed)), listed[0], (a, b) -> {merge_sql})"
    )
    if num_partitions > FAN_IN:
        partials = partials.withColumn("sender", F.spark_partition_id())
    while num_partitions > FAN_IN:
        groups = partials.groupBy(*keys, F.expr(f"sender div {FAN_IN} AS sender")).agg(
            collect_expr
        )
        partials = groups.selectExpr(*keys, "sender", f"{reduce_sql} AS partial")
        num_partitions = math.ceil(num_partitions / FAN_IN)
    return (
        partials.groupBy(*keys)
        .agg(collect_expr)
        .selectExpr(*keys, f"{reduce_sql} AS {output_col}")
    )


@cache
def _collect_partials() -> Column:
    return F.expr("collect_list(partial) AS listed")


def sum_tensors(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Tensors], num_partitions: int
) -> Tensors:
    """Apply ``kernel`` to each batch of ``df`` and return the flattened sums of the resulting tensors.

    Each partition computes local sums, which are then aggregated in chunks. Only the totals are collected.
    """
    ship_package(df.sparkSession)

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in filter(len, batches):
            for name, tensor in kernel(batch).items():
                sums[name] = sums.get(name, 0) + np.asarray(tensor, np.float64).ravel()
        for name, values in sums.items():
            chunks = pa.ListArray.from_arrays(
                [*range(0, len(values), _TENSOR_CHUNK_SIZE), len(values)], values
            )
            yield pa.record_batch(
                {
                    "tensor": [name] * len(chunks),
                    "piece": np.arange(len(chunks)),
                    "partial": chunks,
                }
            )

    partials = df.mapInArrow(
        sum_batches, parsed("tensor string, piece bigint, partial array<double>")
    )
    totals = (
        merge_partials(
            partials, ["tensor", "piece"], array_add_sql("a", "b"), num_partitions
        )
        .toArrow()
        .sort_by("piece")
    )
    return {
        name: pc.list_flatten(
            totals["vector"].filter(pc.equal(totals["tensor"], name))
        ).to_numpy()
        for name in totals["tensor"].unique().to_pylist()
    }
