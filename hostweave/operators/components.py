"""Weakly and strongly connected components.

Both algorithms first range-partition the links by id. Each task contracts the components within its partition,
which leaves a much smaller graph to resolve. A hub's links can span several partitions, like any other links.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.operators.graph import HostGraph
from hostweave.operators.reshaping import union_by_name
from hostweave.operators.traversal import (
    id_type,
    factorize_links,
    min_component_labels,
    pack_subgraphs,
    propagate_minima,
)
from hostweave.scratch import (
    broadcast_if_small,
    reliable_checkpoint,
    prepare_lookup_table,
    release,
    ship_package,
    staged,
)

LINKS_PER_TASK = 500_000

_MIN_LINKS_PER_PARTITION = 10_000


def weak_components(graph: HostGraph, task_links: int = LINKS_PER_TASK) -> DataFrame:
    """Return the nodes with a ``component`` id shared by hosts that are connected, ignoring edge direction."""
    return _relabel_with_leaders(
        graph.nodes,
        "node_id",
        find_weak_components(graph.links(), task_links),
        "component",
    )


def find_weak_components(
    links: DataFrame, task_links: int = LINKS_PER_TASK, iteration: int = 0
) -> DataFrame:
    """Return each linked ``node_id`` with the ``leader`` of its weakly connected component.

    Tasks choose leaders by random priority. Conflicting leaders for a host are linked in a smaller graph, which is
    contracted recursively. The host count falls by a constant fraction in expectation, regardless of graph diameter.
    Checkpoints are coalesced to the iteration's partition count, so late iterations use few tasks and files.
    """
    num_partitions = _range_partition_count(links, task_links)
    hashed_links = links.selectExpr(
        "src",
        "dst",
        *(
            f"xxhash64({endpoint}, {iteration}) AS {endpoint}_lot"
            for endpoint in ("src", "dst")
        ),
    )
    local_leaders = staged(
        _map_range_partitions(
            hashed_links,
            num_partitions,
            _local_weak_components,
            f"{_leader_schema(links)}, lot bigint",
        )
    )
    leader_aggs = F.min_by("leader", "lot").alias("leader"), F.expr(
        "min(lot) != max(lot) AS disputed"
    )
    leaders = reliable_checkpoint(
        local_leaders.groupBy("node_id").agg(*leader_aggs).coalesce(num_partitions)
    )
    has_converged = leaders.filter("disputed").isEmpty()
    leaders = leaders.drop("disputed")
    if has_converged:
        release(local_leaders)
        return leaders
    candidates = (
        local_leaders.selectExpr("node_id", "leader AS rival")
        .join(leaders, "node_id")
        .selectExpr("leader AS src", "rival")
    )
    conflicts = _relabel_with_leaders(
        candidates.distinct(), "rival", leaders, "dst"
    ).filter("src != dst")
    pairs = conflicts.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()
    contracted = reliable_checkpoint(pairs.coalesce(num_partitions))
    release(local_leaders)
    return _relabel_with_leaders(
        leaders,
        "leader",
        prepare_lookup_table(
            find_weak_components(contracted, task_links, iteration + 1)
        ),
        "leader",
    )


def strong_components(graph: HostGraph, task_links: int = LINKS_PER_TASK) -> DataFrame:
    """Return the nodes with a ``component`` id shared by mutually reachable hosts."""
    if not graph.directed:
        return weak_components(graph, task_links)
    links = reliable_checkpoint(_trim_sources_and_sinks(graph.links())[0])
    num_partitions = _range_partition_count(links, task_links)
    local_leaders = _map_range_partitions(
        links.select("src", "dst"),
        num_partitions,
        _local_strong_components,
        _leader_schema(links),
    )
    merged = reliable_checkpoint(
        local_leaders.groupBy("node_id").agg(F.min("leader").alias("leader"))
    )
    nodes = _relabel_with_leaders(graph.nodes, "node_id", merged, "component")
    if num_partitions == 1:
        return nodes
    condensed = _relabel_with_leaders(
        _relabel_with_leaders(links, "src", merged, "src"), "dst", merged, "dst"
    ).filter("src != dst")
    leaders = _find_strong_components(
        reliable_checkpoint(condensed.distinct()), graph.keys, task_links
    )
    return _relabel_with_leaders(
        nodes, "component", reliable_checkpoint(leaders), "component"
    )


def label_components(membership: DataFrame) -> DataFrame:
    """Label each host with the smallest address in its component and the component's size."""
    membership = reliable_checkpoint(membership.select("ip", "component"))
    labels = membership.groupBy("component").agg(
        F.min("ip").alias("name"), F.count("*").alias("component_size")
    )
    return membership.join(prepare_lookup_table(labels), "component").selectExpr(
        "ip", "name AS component", "component_size"
    )


def _find_strong_components(
    links: DataFrame, keys: tuple[str, ...], task_links: int
) -> DataFrame:
    """Return the ``leader`` of every host on a cycle, splitting oversized subgraphs until each fits in one task."""
    results = [links.limit(0).selectExpr("src AS node_id", "src AS leader")]
    for iteration in itertools.count():
        subgraphs = pack_subgraphs(links, keys, task_links)
        if subgraphs.packed is not None:
            results.append(
                subgraphs.packed.applyInArrow(
                    _local_strong_components, _leader_schema(links)
                )
            )
        if subgraphs.oversized is None:
            return union_by_name(results)
        resolved, links = _split_by_reachability(
            subgraphs.oversized.select("src", "dst"), iteration
        )
        results.append(resolved)
        keys = ("above", "below")


def _split_by_reachability(links: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the components resolved in this pass, of any size, and the remaining links that may lie on a cycle.

    Hosts in a component share the ancestor (``above``) and descendant (``below``) with the minimum random priority.
    A link whose endpoints differ in either cannot lie on a cycle. If both are the same host, that host is the leader.
    """
    links, internal_nodes = _trim_sources_and_sinks(links)
    links = staged(links)
    priorities = internal_nodes.selectExpr(
        "node_id",
        f"struct(xxhash64(node_id, {seed}) AS lot, node_id AS holder) AS lowest",
    )
    min_ancestors = propagate_minima(links, priorities).selectExpr(
        "node_id", "lowest.holder AS above"
    )
    reversed_links = links.selectExpr("dst AS src", "src AS dst")
    min_descendants = propagate_minima(reversed_links, priorities).selectExpr(
        "node_id", "lowest.holder AS below"
    )
    reachability = staged(min_ancestors.join(min_descendants, "node_id"))
    unresolved = reachability.filter("above != below")
    remaining = links.join(unresolved.withColumnRenamed("node_id", "src"), "src").join(
        unresolved.withColumnRenamed("node_id", "dst"), ["dst", "above", "below"]
    )
    return reachability.filter("above = below").selectExpr(
        "node_id", "above AS leader"
    ), staged(remaining)


def _trim_sources_and_sinks(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the links and hosts left after dropping send-only and receive-only hosts, which cannot lie on a cycle."""
    endpoints = links.selectExpr("stack(2, src, 1, dst, 2) AS (node_id, role)")
    internal_nodes = reliable_checkpoint(
        endpoints.groupBy("node_id")
        .agg(F.bit_or("role").alias("roles"))
        .filter("roles = 3")
        .drop("roles")
    )
    lookup = broadcast_if_small(internal_nodes)
    for endpoint in ("src", "dst"):
        links = links.join(
            lookup.withColumnRenamed("node_id", endpoint), endpoint, "left_semi"
        )
    return links, internal_nodes


def _relabel_with_leaders(
    df: DataFrame, host_col: str, leaders: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the leader of the host in ``host_col``, falling back to the host itself."""
    joined = df.join(
        leaders.selectExpr(f"node_id AS {host_col}", "leader AS _leader"),
        host_col,
        "left",
    )
    return joined.withColumn(output_col, F.coalesce("_leader", host_col)).drop(
        "_leader"
    )


def _leader_schema(links: DataFrame) -> str:
    return f"node_id {id_type(links)}, leader {id_type(links)}"


def _range_partition_count(links: DataFrame, task_links: int) -> int:
    link_count = links.count()
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(link_count / task_links),
        min(parallelism, link_count // _MIN_LINKS_PER_PARTITION),
        1,
    )


def _map_range_partitions(
    links: DataFrame,
    num_partitions: int,
    merge: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def merge_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(partition):
            yield from merge(pa.Table.from_batches(batches)).to_batches()

    ship_package(links.sparkSession)
    return links.repartitionByRange(num_partitions, "src", "dst").mapInArrow(
        merge_partition, schema
    )


def _local_weak_components(links: pa.Table) -> pa.Table:
    """Map each host to the host with the minimum priority value in its weak component within this partition."""
    hosts, src, dst = factorize_links(links)
    priorities = np.empty(len(hosts), np.int64)
    priorities[src], priorities[dst] = (
        links["src_lot"].to_numpy(),
        links["dst_lot"].to_numpy(),
    )
    priority_order = np.argsort(priorities)
    rank = np.argsort(priority_order)
    leader = priority_order[
        min_component_labels(len(hosts), rank[src], rank[dst])[rank]
    ]
    return pa.table(
        {"node_id": hosts, "leader": hosts.take(leader), "lot": priorities[leader]}
    )


def _local_strong_components(links: pa.Table) -> pa.Table:
    """Map each host on a cycle in ``links`` to its strong component's leader, as in ``_split_by_reachability``."""
    # Sort so that a retried task picks the same leaders.
    hosts, src, dst = factorize_links(
        links.sort_by([("src", "ascending"), ("dst", "ascending")])
    )
    leader = np.arange(len(hosts))
    rng = np.random.default_rng(0)
    while len(src):
        priorities = rng.permutation(len(hosts))
        forward_min = _propagate_min_priority(priorities, src, dst)
        backward_min = _propagate_min_priority(priorities, dst, src)
        resolved = (forward_min == backward_min) & (forward_min != priorities)
        leader[resolved] = np.argsort(priorities)[forward_min[resolved]]
        unresolved = (
            (forward_min[src] == forward_min[dst])
            & (backward_min[src] == backward_min[dst])
            & (forward_min[src] != backward_min[src])
        )
        src, dst = src[unresolved], dst[unresolved]
    on_cycle = np.bincount(leader)[leader] > 1
    return pa.table({"node_id": hosts, "leader": hosts.take(leader)}).filter(on_cycle)


def _propagate_min_priority(
    priorities: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum priority over each host and its ancestors. Only hosts whose value decreased are revisited."""
    out_degree = np.bincount(src, minlength=len(priorities))
    targets = dst[np.argsort(src)]
    end_offsets = np.cumsum(out_degree)
    minima = priorities.copy()
    frontier = np.flatnonzero(out_degree)
    while len(frontier):
        counts = out_degree[frontier]
        neighbours = targets[
            np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]
        candidates = np.repeat(minima[frontier], counts)
        frontier = np.unique(neighbours[candidates < minima[neighbours]])
        np.minimum.at(minima, neighbours, candidates)
    return minima
