"""Building blocks for the graph algorithms. A *links* table is an edge list with columns ``src`` and ``dst``."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hostweave.operators.hubs import HostLookup
from hostweave.scratch import prepare_lookup_table, release, ship_package, staged

_MIN_LINKS_PER_TASK = 2_000
_LINKS_PER_PACKED_TASK = 200_000


def id_type(links: DataFrame) -> str:
    return dict(links.dtypes)["src"]


def factorize_links(links: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode link endpoints, returning the distinct hosts and the ``src`` and ``dst`` indices into them."""
    endpoints = pa.concat_arrays(
        links["src"].chunks + links["dst"].chunks
    ).dictionary_encode()
    src, dst = endpoints.indices.to_numpy().astype(np.int64).reshape(2, -1)
    return endpoints.dictionary, src, dst


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component, treating links as undirected."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def propagate_minima(links: DataFrame, values_df: DataFrame) -> DataFrame:
    """Replace each value column with its minimum over all hosts that can reach ``node_id``, including itself.

    Only hosts whose values decreased send messages, so the work shrinks as values converge. A hub's links are salted
    across replicas of its values. The state is ``staged`` because it is self-joined: the size estimate a checkpoint
    inherits would double its digit count on every iteration, until the driver ran out of memory.
    """
    value_cols = [name for name in values_df.columns if name != "node_id"]
    min_exprs = [F.min(name).alias(name) for name in (*value_cols, "fan_out")]
    decreased = F.expr(
        " OR ".join(f"min({name}) < min(if(own, {name}, NULL))" for name in value_cols)
    ).alias("fell")
    out_degrees_df = links.groupBy(F.col("src").alias("node_id")).agg(
        F.count("*").alias("fan_out")
    )
    state_df = staged(
        values_df.join(out_degrees_df, "node_id", "left").withColumn(
            "fell", F.lit(True)
        )
    )
    lookup = HostLookup(state_df, "coalesce(fan_out, 0)")
    while not state_df.filter("fell").isEmpty():
        messages_df = lookup.among(state_df.filter("fell")).join(
            links, {"src": "node_id"}, value_cols, spread_by="dst"
        )
        messages_df = messages_df.selectExpr(
            "dst AS node_id", *value_cols, "NULL AS fan_out", "false AS own"
        )
        current_df = state_df.selectExpr(
            "node_id", *value_cols, "fan_out", "true AS own"
        )
        previous_df = state_df
        state_df = staged(
            current_df.union(messages_df).groupBy("node_id").agg(*min_exprs, decreased)
        )
        release(previous_df)
    return state_df.drop("fell", "fan_out")


@dataclass(frozen=True)
class PackedSubgraphs:
    """Independent subgraphs, split into those that fit in one task (grouped by task) and those that do not."""

    packed: GroupedData | None
    oversized: DataFrame | None


def pack_subgraphs(
    links: DataFrame, keys: Sequence[str], max_links: int
) -> PackedSubgraphs:
    """Count the links in each subgraph identified by ``keys``, and assign those with up to ``max_links`` to tasks.

    Small subgraphs share a task. Oversized subgraphs are returned separately for a join-based algorithm.
    """
    spark = links.sparkSession
    if keys:
        sizes_df = prepare_lookup_table(
            links.groupBy(*keys).agg(F.count("*").alias("size"))
        )
        sized_links_df = links.join(sizes_df, list(keys))
    else:
        size = F.lit(links.count()).alias("size")
        sizes_df = spark.range(1, numPartitions=1).select(size)
        sized_links_df = links.select("*", size)
    within_limit = f"size <= {max_links}"
    num_links, any_oversized = sizes_df.selectExpr(
        f"sum(if({within_limit}, size, 0))", f"any(NOT {within_limit})"
    ).collect()[0]
    oversized_df = (
        sized_links_df.filter(f"NOT {within_limit}").drop("size")
        if any_oversized
        else None
    )
    if not num_links:
        return PackedSubgraphs(None, oversized_df)

    ship_package(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_links / _MIN_LINKS_PER_TASK),
    )
    num_tasks = (
        max(parallelism, math.ceil(num_links / _LINKS_PER_PACKED_TASK)) if keys else 1
    )
    task_id = F.pmod(F.hash(*keys), F.lit(num_tasks)) if keys else F.lit(0)
    assigned_df = (
        sized_links_df.filter(within_limit)
        .withColumn("task", task_id)
        .drop("size", *keys)
    )
    return PackedSubgraphs(
        assigned_df.repartitionById(num_tasks, "task").groupBy("task"), oversized_df
    )
