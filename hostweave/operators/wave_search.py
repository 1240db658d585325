"""Multi-source BFS for shortest paths from a few sources that each reach much of a large graph.

One row per (source, arc) would be far larger than the graph. Instead, each source in a batch gets a *lane* in a single
row per host. A *frontier* holds the hosts reached at a given distance: ``lanes`` is a bitmask with one bit per source,
and ``amounts`` has one value per set bit. Arcs are checkpointed once, in partitions of bounded size. Frontier rows are
replicated to the partitions that contain their host, and each partition emits one row per neighbouring host.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.operators.path_search import aggregate_path_sums
from hostweave.operators.reshaping import union_by_name
from hostweave.scratch import (
    reliable_checkpoint,
    only_result_kept,
    ship_package,
    staged,
)

MAX_SOURCES = 4096
LANES = 256
PART_ARCS = 32_768

_ROW_BATCH_SIZE = 256
_FRONTIER_SCHEMA = "host bigint, worth double, lanes binary, amounts binary"


def frontier_path_sums(
    arcs: DataFrame, sources_df: DataFrame, directed: bool, betweenness: bool
) -> list[DataFrame]:
    """Return partial path sums per ``host`` from up to ``MAX_SOURCES`` sources, each with a ``host`` and a ``draw``.

    Each arc has the ``Arcs`` columns plus ``home``, its lower-degree endpoint, used to spread hub arcs over partitions.
    """
    ship_package(arcs.sparkSession)
    partitions = _Parts.of(arcs)
    sources = sources_df.select("host", "draw").toArrow().sort_by("host")
    batch_size = math.ceil(len(sources) / math.ceil(len(sources) / LANES))
    return [
        _batch_path_sums(partitions, sources[i : i + batch_size], directed, betweenness)
        for i in range(0, len(sources), batch_size)
    ]


@dataclass(frozen=True)
class _Parts:
    """``arcs`` partitioned by ``part``, host-to-partition ``routes``, and the aggregation bucket count (``lots``)."""

    arcs: DataFrame
    routes: DataFrame
    lots: int

    @classmethod
    def of(cls, arcs: DataFrame) -> "_Parts":
        partition_id = F.expr(f"monotonically_increasing_id() div {PART_ARCS}")
        assigned_df = (
            arcs.orderBy("home", "src", "dst")
            .withColumn("part", partition_id)
            .drop("home")
        )
        partitioned_df = reliable_checkpoint(
            assigned_df.repartition("part").sortWithinPartitions("part")
        )
        endpoints_df = partitioned_df.selectExpr(
            "part AS route", "explode(array(src, dst)) AS host"
        ).distinct()
        routes_df = reliable_checkpoint(endpoints_df.repartition("host"))
        return cls(
            partitioned_df, routes_df, math.ceil(4 * routes_df.count() / PART_ARCS)
        )

    def pushed(
        self,
        frontier: DataFrame,
        masks: list[DataFrame],
        draws: np.ndarray,
        forward: bool,
    ) -> DataFrame:
        """Propagate the ``frontier`` amounts one hop along the arcs, and sum them per partition and host.

        A ``forward`` pass excludes the lanes set for a host in any of ``masks``; a backward pass keeps only those.
        """

        def expand_partition(routed_rows: pa.Table, arcs: pa.Table) -> pa.Table:
            return _expand_frontier(routed_rows, arcs, draws, forward)

        combined_df = union_by_name(
            [
                frontier.select("host", "lanes", "amounts"),
                *(mask.select("host", "lanes") for mask in masks),
            ]
        )
        routed_df = combined_df.join(self.routes.hint("shuffle_hash"), "host")
        return (
            routed_df.groupBy("route")
            .cogroup(self.arcs.groupBy("part"))
            .applyInArrow(expand_partition, _FRONTIER_SCHEMA)
        )

    def met(
        self, rows: DataFrame, kernel: Callable[[pa.Table], pa.Table], metric_col: str
    ) -> DataFrame:
        """Bucket ``rows`` by host, apply ``kernel`` per bucket, and stage the new frontier with its ``metric_col``."""
        buckets = rows.withColumn(
            "lot", F.expr(f"pmod(xxhash64(host), {self.lots})")
        ).groupBy("lot")
        return staged(
            buckets.applyInArrow(kernel, f"{_FRONTIER_SCHEMA}, {metric_col} double")
        )


@only_result_kept
def _batch_path_sums(
    partitions: _Parts, sources: pa.Table, directed: bool, betweenness: bool
) -> DataFrame:
    """Compute a batch's path sums, propagating path counts forward and downstream target weight per path backward."""
    draws = sources["draw"].to_numpy()
    lanes = len(sources)

    def sum_path_counts(rows: pa.Table) -> pa.Table:
        hosts, first_idx, path_counts = _sum_by_key(
            _decode_amounts(rows, lanes), np.arange(len(rows)), rows["host"].to_numpy()
        )
        return _build_frontier(
            hosts,
            rows["worth"].to_numpy()[first_idx],
            path_counts,
            reached_by=(path_counts > 0).sum(axis=1, dtype=float),
        )

    def accumulate_dependencies(rows: pa.Table) -> pa.Table:
        current = rows.filter(rows["reached_by"].is_valid()).sort_by("host")
        messages = rows.filter(rows["reached_by"].is_null())
        hosts = current["host"].to_numpy()
        worth = current["worth"].to_numpy()
        path_counts = _decode_amounts(current, lanes)
        receivers, _, sums = _sum_by_key(
            _decode_amounts(messages, lanes),
            np.arange(len(messages)),
            messages["host"].to_numpy(),
        )
        dependency = np.zeros_like(path_counts)
        dependency[np.searchsorted(hosts, receivers)] = sums
        weight_per_path = np.divide(
            worth[:, None],
            path_counts,
            out=np.zeros_like(path_counts),
            where=path_counts > 0,
        )
        return _build_frontier(
            hosts,
            worth,
            weight_per_path + dependency,
            through=np.einsum("ij,ij->i", path_counts, dependency),
        )

    initial_frontier = _build_frontier(
        sources["host"].to_numpy(), np.zeros(lanes), np.eye(lanes)
    )
    frontiers = [partitions.arcs.sparkSession.createDataFrame(initial_frontier)]
    while not frontiers[-1].isEmpty():
        # In an undirected graph, a hop can only revisit hosts in the current or previous frontier.
        messages_df = partitions.pushed(
            frontiers[-1],
            frontiers if directed else frontiers[-2:],
            draws,
            forward=True,
        )
        frontiers.append(partitions.met(messages_df, sum_path_counts, "reached_by"))
    partial_sums = [
        frontier.selectExpr(
            "host",
            "reached_by",
            f"{distance} * reached_by AS total_distance",
            "0D AS through",
        )
        for distance, frontier in enumerate(frontiers[1:], 1)
    ]
    backward_df = None
    for frontier in reversed(frontiers[1:-1] if betweenness else []):
        message_dfs = (
            []
            if backward_df is None
            else [partitions.pushed(backward_df, [frontier], draws, forward=False)]
        )
        backward_df = partitions.met(
            union_by_name([frontier, *message_dfs]), accumulate_dependencies, "through"
        )
        partial_sums.append(backward_df.select("host", "through"))
    return aggregate_path_sums(partial_sums)


def _expand_frontier(
    routed_rows: pa.Table, arcs: pa.Table, draws: np.ndarray, forward: bool
) -> pa.Table:
    frontier = routed_rows.filter(routed_rows["amounts"].is_valid()).sort_by("host")
    senders, (from_col, to_col) = frontier["host"].to_numpy(), (
        ("src", "dst") if forward else ("dst", "src")
    )
    arcs = arcs.filter(np.isin(arcs[from_col].to_numpy(), senders))
    sender_idx = np.searchsorted(senders, arcs[from_col].to_numpy())
    hosts, first_idx, sums = _sum_by_key(
        _decode_amounts(frontier, len(draws)), sender_idx, arcs[to_col].to_numpy()
    )
    masks = routed_rows.filter(
        routed_rows["amounts"].is_null().to_numpy()
        & np.isin(routed_rows["host"].to_numpy(), hosts)
    )
    bits = np.zeros((len(hosts), math.ceil(len(draws) / 8)), np.uint8)
    np.bitwise_or.at(
        bits,
        np.searchsorted(hosts, masks["host"].to_numpy()),
        _decode_lane_masks(masks, len(draws)),
    )
    visited = np.unpackbits(bits, axis=1, count=len(draws)).view(bool)
    active_lanes = (
        ~visited & (draws < arcs["rate"].to_numpy()[first_idx, None])
        if forward
        else visited
    )
    return _build_frontier(
        hosts, arcs["worth"].to_numpy()[first_idx], np.where(active_lanes, sums, 0)
    )


def _sum_by_key(
    rows: np.ndarray, row_idx: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``rows[row_idx]`` by ``keys``, returning the distinct keys, their first-occurrence indices and the sums."""
    order = np.argsort(keys, kind="stable")
    unique_keys, first_idx, counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    sums = np.empty((len(unique_keys), rows.shape[1]))
    row_idx = row_idx[order]
    for count in np.unique(counts):
        group_idx = np.flatnonzero(counts == count)
        batch_size = max(_ROW_BATCH_SIZE // count, 1)
        for batch in np.split(group_idx, range(batch_size, len(group_idx), batch_size)):
            sums[batch] = rows[row_idx[first_idx[batch, None] + np.arange(count)]].sum(
                axis=1
            )
    return unique_keys, order[first_idx], sums


def _build_frontier(
    hosts: np.ndarray, worth: np.ndarray, amounts: np.ndarray, **metrics: np.ndarray
) -> pa.Table:
    """Encode a frontier table, keeping only hosts with a nonzero amount in at least one lane."""
    nonzero = amounts != 0
    counts = nonzero.sum(axis=1)
    bits = np.packbits(nonzero, axis=1)
    lane_masks = _to_binary_array(bits, np.full(len(hosts), bits.shape[1]))
    packed = _to_binary_array(amounts[nonzero], 8 * counts)
    return pa.table(
        {
            "host": hosts,
            "worth": worth,
            "lanes": lane_masks,
            "amounts": packed,
            **metrics,
        }
    ).filter(counts > 0)


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())],
    )


def _decode_lane_masks(rows: pa.Table, lanes: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows["lanes"].to_numpy()), np.uint8).reshape(
        len(rows), math.ceil(lanes / 8)
    )


def _decode_amounts(rows: pa.Table, lanes: int) -> np.ndarray:
    """Decode frontier rows into a dense matrix, with zeros in the unset lanes."""
    matrix = np.zeros((len(rows), lanes))
    nonzero = np.unpackbits(_decode_lane_masks(rows, lanes), axis=1, count=lanes)
    matrix[nonzero.view(bool)] = np.frombuffer(b"".join(rows["amounts"].to_numpy()))
    return matrix
