"""Shortest paths from sources that reach a bounded part of the graph.

Sources with neighbouring addresses are grouped into *blocks*. Joins find each block's *region*, the arcs reachable from
any of its sources, using one row per (block, host) rather than per (source, host). Each block is then co-located with
its region and searched locally, so only per-host sums are shuffled, never source-host pairs. Blocks whose region is too
large for one task are returned to the caller. Block assignment affects performance only, not results.

In a series of graphs, each small graph is treated as a single region, so no joins are needed to find it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostweave.operators.path_search import PATH_SUMS, Arcs, checkpoint_with_metrics
from hostweave.operators.reshaping import union_by_name
from hostweave.operators.traversal import id_type, factorize_links
from hostweave.scratch import (
    reliable_checkpoint,
    prepare_lookup_table,
    release,
    ship_package,
)

BLOCK_SOURCES = 2048
REGION_ARCS = 500_000

# A region search is abandoned once its relay count exceeds the arc limit divided by this value.
_ARCS_PER_RELAY = 4
_ARCS_PER_TASK = 1_000_000


def regional_path_sums(
    arcs: Arcs, hosts: DataFrame, pairs_per_task: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return partial path sums per ``host``, the sources skipped because their region is too large, and their count.

    ``hosts`` must be numbered in address order. An arc into a *relay*, a host that also has outgoing arcs, carries
    that host's ``relay_degree``.
    """
    spark = hosts.sparkSession
    max_arcs = min(REGION_ARCS, pairs_per_task // 6)
    ship_package(spark)
    onward = arcs.only("relay_degree IS NOT NULL")
    sources_df = _assign_source_blocks(onward, hosts)
    starts_df = sources_df.selectExpr(
        "block AS source", "1L AS weight", "least_draw AS draw", "host"
    )
    relays_df, abandoned_dfs = _find_reachable_relays(
        onward, starts_df, max_arcs // _ARCS_PER_RELAY
    )
    arc_count_dfs = [
        sources_df.selectExpr("block", "sent", "1 AS sources"),
        relays_df.join(hosts.filter("sent > 0 AND received > 0"), "host").selectExpr(
            "source AS block", "sent"
        ),
        *(
            blocks_df.selectExpr("source AS block", f"{max_arcs + 1}L AS sent")
            for blocks_df in abandoned_dfs
        ),
    ]
    sizes_df = (
        union_by_name(arc_count_dfs)
        .groupBy("block")
        .agg(F.expr("sum(sent) AS size"), F.expr("count(sources) AS sources"))
    )
    sizes_df = reliable_checkpoint(sizes_df)
    within_limit = f"size <= {max_arcs}"
    agg_exprs = (
        f"coalesce(sum(if({within_limit}, size, 0)), 0)",
        f"coalesce(sum(if({within_limit}, 0, sources)), 0)",
    )
    num_arcs, num_skipped_sources = sizes_df.selectExpr(*agg_exprs).collect()[0]
    oversized_df = sizes_df.filter(f"NOT {within_limit}").select("block")
    eligible_df, senders_df = sources_df, starts_df.union(relays_df).selectExpr(
        "source AS block", "draw", "host"
    )
    if num_skipped_sources:
        oversized_df = prepare_lookup_table(oversized_df)
        eligible_df, senders_df = (
            df.join(oversized_df, "block", "left_anti")
            for df in (eligible_df, senders_df)
        )
    regions_df = arcs.steps(senders_df.distinct()).select(
        "block", "src", "dst", "rate", "worth"
    )
    input_df = union_by_name(
        [regions_df, eligible_df.selectExpr("block", "host AS src", "weight", "draw")]
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _block_path_sums(block, pairs_per_task)

    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_arcs / _ARCS_PER_TASK),
    )
    schema = ", ".join(["host bigint", *(f"{name} double" for name in PATH_SUMS)])
    partial_sums_df = (
        input_df.repartition(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(search_block, schema)
    )
    return (
        partial_sums_df,
        sources_df.join(oversized_df, "block", "left_semi"),
        num_skipped_sources,
    )


def small_graph_path_sums(
    links: DataFrame, keys: Sequence[str], pairs_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return exact path sums per ``node_id`` for the small graphs in a series, and the ``keys`` of the other graphs.

    A graph is small if it stays within a block's work limit, even with one source per arc.
    """
    spark = links.sparkSession
    max_arcs = min(REGION_ARCS, pairs_per_task // 6)
    ship_package(spark)
    within_limit = f"count <= {min(max_arcs, math.isqrt(BLOCK_SOURCES * max_arcs))}"
    sizes_df = reliable_checkpoint(links.groupBy(*keys).count())
    num_arcs = (
        sizes_df.filter(within_limit)
        .selectExpr("coalesce(sum(count), 0)")
        .collect()[0][0]
    )
    oversized_df = prepare_lookup_table(
        sizes_df.filter(f"NOT {within_limit}").select(*keys)
    )

    def search_graph(graph: pa.Table) -> pa.Table:
        hosts, src, dst = factorize_links(graph)
        arcs = pa.table(
            {
                "src": src,
                "dst": dst,
                "rate": np.ones(len(src)),
                "worth": np.ones(len(src)),
            }
        )
        starts = np.unique(src)
        sources = pa.table(
            {
                "src": starts,
                "weight": np.ones(len(starts)),
                "draw": np.zeros(len(starts)),
            }
        )
        sums = _block_path_sums(
            pa.concat_tables([arcs, sources], promote_options="default"), pairs_per_task
        )
        return sums.set_column(0, "node_id", hosts.take(sums["host"].to_numpy()))

    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_arcs / _ARCS_PER_TASK)
    )
    schema = ", ".join(
        [f"node_id {id_type(links)}", *(f"{name} double" for name in PATH_SUMS)]
    )
    small_graphs_df = links.join(oversized_df, list(keys), "left_anti").repartition(
        num_tasks, *keys
    )
    return (
        small_graphs_df.groupBy(*keys).applyInArrow(search_graph, schema),
        oversized_df,
    )


def _assign_source_blocks(onward: Arcs, hosts: DataFrame) -> DataFrame:
    """Return the source hosts, each with its assigned ``block`` and that block's minimum draw (``least_draw``).

    A send-only host is grouped with the lowest-degree relay it sends to, since its own address says little about
    locality. Sources with very different sampling rates are separated, as their networks differ greatly in size.
    """
    entry_relays_df = onward.rows.groupBy(F.expr("src AS host")).agg(
        F.expr("min_by(dst, relay_degree) AS entry")
    )
    sources_df = hosts.filter("sent > 0 AND draw < rate").join(
        entry_relays_df.hint("shuffle_hash"), "host", "left"
    )
    sort_key_exprs = (
        "bigint(-log2(rate)) AS band",
        "if(received = 0, coalesce(entry, host), host) AS home",
    )
    sorted_df = sources_df.selectExpr(
        "host", "sent", "weight", "draw", *sort_key_exprs
    ).orderBy("band", "home", "host")
    blocks_df = sorted_df.withColumn(
        "block",
        F.expr(f"(monotonically_increasing_id() div {BLOCK_SOURCES}) * 64 + band"),
    )
    min_draw = F.min("draw").over(Window.partitionBy("block"))
    return reliable_checkpoint(
        blocks_df.drop("band", "home").withColumn("least_draw", min_draw)
    )


def _find_reachable_relays(
    onward: Arcs, starts_df: DataFrame, max_relays: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the relays reachable from each block (keyed by ``source``), and the blocks abandoned as too large.

    Block sizes are rechecked each time the row count doubles.
    """
    columns = starts_df.columns
    abandoned_dfs = []
    check_threshold = max_relays
    first_hop_df = (
        onward.steps(starts_df)
        .withColumnRenamed("dst", "host")
        .select(*columns)
        .distinct()
    )
    state_df = onward.started(first_hop_df.withColumn("is_new", F.lit(True)))
    while True:
        previous_df = state_df
        for blocks_df in abandoned_dfs:
            state_df = state_df.join(blocks_df, "source", "left_anti")
        for _ in range(onward.hops_per_job):
            state_df = (
                onward.hop(state_df, "is_new", [])
                .groupBy(*columns)
                .agg(F.expr("min(moved) AS is_new"))
            )
        state_df, (num_rows, num_active) = checkpoint_with_metrics(
            state_df, "count(*)", "count_if(is_new)"
        )
        release(previous_df)
        if not num_active:
            return state_df.select(*columns), abandoned_dfs
        if num_rows > check_threshold:
            abandoned_dfs.append(
                prepare_lookup_table(
                    state_df.groupBy("source").count().filter(f"count > {max_relays}")
                )
            )
            check_threshold = 2 * num_rows


class _BfsLevel(NamedTuple):
    """The (``source``, ``host``) pairs at one BFS depth, and the shortest-path arcs leading to them.

    Each arc links pair index ``parent`` in the previous level to ``child``, and carries a ``share`` of the child's paths.
    """

    source: np.ndarray
    host: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    share: np.ndarray


@dataclass(frozen=True)
class _Region:
    """Arcs in CSR layout: each host has ``degree`` entries in ``dst`` and ``rate``, starting at ``first_arc``."""

    degree: np.ndarray
    first_arc: np.ndarray
    dst: np.ndarray
    rate: np.ndarray

    def levels(self, starts: np.ndarray, draws: np.ndarray) -> Iterator[_BfsLevel]:
        """Run a vectorized breadth-first search from each host in ``starts``, yielding one level at a time."""
        num_hosts = len(self.degree)
        source = np.arange(len(starts))
        host = starts
        path_counts = np.ones(len(starts))
        visited = np.zeros(len(starts) * num_hosts, bool)
        while True:
            visited[source * num_hosts + host] = True
            degree = self.degree[host]
            parent = np.repeat(np.arange(len(host)), degree)
            arc_idx = (
                np.arange(len(parent))
                + (self.first_arc[host] + degree - np.cumsum(degree))[parent]
            )
            pairs = (source * num_hosts)[parent] + self.dst[arc_idx]
            traversed = np.flatnonzero(
                ~visited[pairs] & (draws[source][parent] < self.rate[arc_idx])
            )
            if not len(traversed):
                return
            (pairs, child), parent = (
                np.unique(pairs[traversed], return_inverse=True),
                parent[traversed],
            )
            incoming_counts = path_counts[parent]
            (source, host), path_counts = np.divmod(pairs, num_hosts), np.bincount(
                child, incoming_counts
            )
            yield _BfsLevel(
                source, host, parent, child, incoming_counts / path_counts[child]
            )


def _block_path_sums(block: pa.Table, pairs_per_task: int) -> pa.Table:
    """Compute per-host path sums from a block's sources, the rows with a null ``dst`` (Brandes 2001)."""
    arcs, sources = (
        block.filter(mask).sort_by("src")
        for mask in (block["dst"].is_valid(), block["dst"].is_null())
    )
    endpoints = [
        arcs["src"].to_numpy(),
        arcs["dst"].to_numpy(),
        sources["src"].to_numpy(),
    ]
    hosts, host_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
    src, dst, starts = np.split(host_idx, [len(arcs), 2 * len(arcs)])
    degree = np.bincount(src, minlength=len(hosts))
    region = _Region(degree, np.cumsum(degree) - degree, dst, arcs["rate"].to_numpy())
    source_weights = sources["weight"].to_numpy().astype(float)
    draws = sources["draw"].to_numpy()
    target_weights, reached_by, total_distance, betweenness = np.zeros((4, len(hosts)))
    target_weights[dst] = arcs["worth"].to_numpy()
    batch_size = max(pairs_per_task // (2 * len(arcs) + len(hosts)), 1)
    for offset in range(0, len(starts), batch_size):
        levels = list(
            region.levels(
                starts[offset : offset + batch_size],
                draws[offset : offset + batch_size],
            )
        )
        parent = np.empty(0, int)
        contributions = np.empty(0)
        for distance, level in reversed(list(enumerate(levels, 1))):
            weight = source_weights[offset + level.source]
            dependency = np.bincount(parent, contributions, len(level.host))
            np.add.at(reached_by, level.host, weight)
            np.add.at(total_distance, level.host, weight * distance)
            np.add.at(betweenness, level.host, weight * dependency)
            parent = level.parent
            contributions = (
                level.share * (target_weights[level.host] + dependency)[level.child]
            )
    return pa.table(
        [hosts, reached_by, total_distance, betweenness], ["host", *PATH_SUMS]
    ).filter(reached_by > 0)
