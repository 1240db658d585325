"""Betweenness and closeness centrality, computed by breadth-first search (BFS) over batches of sources.

Send-only hosts with the same destinations are structurally equivalent, as are receive-only hosts with the same
senders. Each equivalence class (the ``twins`` column) is collapsed into one weighted host before the search.

Sources that reach a bounded subgraph are searched locally, block by block (``region_search``). The rest use a
distributed search: one row per host for a few sampled sources (``wave_search``), or one row per pair for any number
(``path_search``). Each batch is bounded in size, and is aggregated per host and released before the next one starts.

The cost of exact results grows with the number of connected pairs. With ``samples``, every source draws a number
between 0 and 1 and every host gets a sampling rate, about ``samples`` divided by the number of hosts that reach it.
A search visits a host only if its draw is below the host's rate, and is weighted by ``1 / rate`` there. Rates never
increase along an edge, so the traversed paths are exact, a host reached by few others gets exact values, and the
cost is about ``samples`` visits per edge.
"""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.operators.clustering import with_clustering
from hostweave.operators.graph import HostGraph
from hostweave.operators.hubs import HostLookup
from hostweave.operators.path_search import (
    PATH_SUMS,
    Arcs,
    accumulate_dependencies,
    distance_sums,
    shortest_paths,
    aggregate_path_sums,
)
from hostweave.operators.region_search import regional_path_sums, small_graph_path_sums
from hostweave.operators.traversal import id_type, propagate_minima
from hostweave.operators.wave_search import MAX_SOURCES, frontier_path_sums
from hostweave.scratch import (
    reliable_checkpoint,
    prepare_lookup_table,
    only_result_kept,
    release,
)
from hostweave.session import run_concurrently, iterative_session, bind_to_session

PAIRS_PER_TASK = 3_000_000
BUCKET_ARCS = 256

_REACH_HASHES = 16
_PRIME = 2**31 - 1
_BATCH_GROWTH = 8
_MIN_PAIRS_PER_TASK = 50_000
_ARCS_PER_TASK = 2_000_000
_RELAY_DEGREE = "if(relays, degree, NULL) AS relay_degree"


def with_centralities(graph: HostGraph, samples: int | None = None) -> HostGraph:
    """Add ``betweenness``, ``closeness`` and ``clustering`` to the graph's host features."""
    path_centralities, clustering = run_concurrently(
        graph.nodes.sparkSession,
        lambda: with_path_centralities(graph, samples).drop(
            "reached_by", "total_distance"
        ),
        lambda: reliable_checkpoint(
            with_clustering(graph).select("node_id", "clustering")
        ),
    )
    return graph.with_nodes(
        reliable_checkpoint(path_centralities.join(clustering, "node_id"))
    )


def with_path_centralities(
    graph: HostGraph,
    samples: int | None = None,
    betweenness: bool = True,
    pairs_per_task: int = PAIRS_PER_TASK,
    bucket_arcs: int = BUCKET_ARCS,
) -> DataFrame:
    """Return the nodes with ``closeness``, its inputs ``reached_by`` and ``total_distance``, and ``betweenness``.

    Distances are hop counts of incoming paths. Sampling requires the dense ids from ``host_graph``. Exact closeness
    without betweenness needs no path counts, so it uses a bit-parallel search with 64 sources per row.
    """
    if samples is not None and id_type(graph.links()) != "bigint":
        raise ValueError("Sampled centralities need integer node ids")

    def compute_path_sums() -> DataFrame:
        if graph.keys and samples is None:
            return _series_path_sums(graph, betweenness, pairs_per_task, bucket_arcs)
        return _path_sums(graph, samples, betweenness, pairs_per_task, bucket_arcs)

    hosts, sums = run_concurrently(
        graph.nodes.sparkSession, lambda: _with_host_count(graph), compute_path_sums
    )
    centralities = (
        hosts.join(sums, "node_id", "left")
        .fillna(0.0, PATH_SUMS)
        .selectExpr(
            *graph.nodes.columns,
            "bigint(rint(reached_by)) AS reached_by",
            "bigint(rint(total_distance)) AS total_distance",
            "if(hosts < 3, 0, through / ((hosts - 1) * (hosts - 2))) AS betweenness",
            "if(reached_by = 0, 0, reached_by / total_distance * (reached_by / (hosts - 1))) AS closeness",
        )
    )
    return centralities if betweenness else centralities.drop("betweenness")


def find_equivalent_hosts(
    links: DataFrame, keys: tuple[str, ...] = (), folds: bool = True
) -> DataFrame:
    """Return each linked ``node_id`` with its ``sent`` and ``received`` arc counts and equivalence key ``twins``.

    The key is a 128-bit hash of the neighbour set, which avoids collecting arbitrarily large adjacency lists.
    """
    endpoints = links.selectExpr(
        *keys,
        "stack(2, src, dst, true, dst, src, false) AS (node_id, neighbour, sends)",
    )
    neighbour_hashes = ", ".join(
        f"bit_xor(xxhash64({seed}, sends, neighbour))" for seed in (1, 2)
    )
    node_hashes = ", ".join(f"xxhash64({seed}, node_id)" for seed in (3, 4))
    return endpoints.groupBy(*keys, "node_id").agg(
        F.expr("count_if(sends) AS sent"),
        F.expr("count_if(NOT sends) AS received"),
        F.expr(
            f"if({folds} AND min(sends) = max(sends), array({neighbour_hashes}), array({node_hashes})) AS twins"
        ),
    )


@only_result_kept
def _series_path_sums(
    series: HostGraph, betweenness: bool, pairs_per_task: int, bucket_arcs: int
) -> DataFrame:
    """Compute exact path sums for a graph series. Only large graphs are collapsed and use the distributed search."""
    sums, oversized = small_graph_path_sums(
        series.arcs().filter("src != dst"), series.keys, pairs_per_task
    )
    if not oversized.isEmpty():
        large_graphs = replace(
            series, edges=series.edges.join(oversized, list(series.keys), "left_semi")
        )
        sums = sums.unionByName(
            _path_sums(large_graphs, None, betweenness, pairs_per_task, bucket_arcs)
        )
    return reliable_checkpoint(sums)


@only_result_kept
def _path_sums(
    graph: HostGraph,
    samples: int | None,
    betweenness: bool,
    pairs_per_task: int,
    bucket_arcs: int,
):
    spark = graph.nodes.sparkSession
    links = graph.arcs().filter("src != dst")
    members = reliable_checkpoint(
        find_equivalent_hosts(links, graph.keys, folds=samples is None)
    )
    hosts = _collapse_equivalent_hosts(
        members, links.select("src", "dst"), graph.keys, samples
    )
    # Adjacent addresses tend to reach the same hosts, so sort by IP to put them in the same block or 64-source bitmask.
    hosts = hosts.join(
        graph.nodes.select("node_id", "ip").hint("merge"), "node_id", "left"
    ).orderBy(*graph.keys, "ip")
    hosts = reliable_checkpoint(
        hosts.drop("ip").withColumn("host", F.monotonically_increasing_id())
    )
    use_bitmasks = samples is None and not betweenness
    source_count_sql = (
        "count_if(sent > 0)"
        if samples is None
        else f"least(count_if(sent > 0), {samples})"
    )
    sizes = hosts.groupBy(*graph.keys).agg(
        F.expr(f"sum(1D) * {source_count_sql} AS pairs"), F.expr("sum(sent) AS arcs")
    )
    max_pairs, arc_count = sizes.selectExpr(
        "greatest(sum(pairs), 1)", "greatest(sum(arcs), 1)"
    ).collect()[0]
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(max_pairs / _MIN_PAIRS_PER_TASK) + 1,
    )
    num_tasks = max(parallelism, math.ceil(arc_count / _ARCS_PER_TASK))
    session = iterative_session(spark, num_tasks)
    lookup = HostLookup(hosts, "weight * (sent + received)")

    src_columns = ["host AS sender", "sent + received AS sender_degree"]
    dst_columns = [
        "host",
        "rate",
        "weight / rate AS worth",
        "sent + received AS degree",
        "sent > 0 AS relays",
    ]
    indexed_links = lookup.join(
        bind_to_session(session, links), {"src": "node_id"}, src_columns, "dst"
    )
    indexed_links = lookup.join(indexed_links, {"dst": "node_id"}, dst_columns, "src")
    arc_columns = "sender AS src", "host AS dst", "rate", "worth"
    arcs = Arcs.of(
        indexed_links.selectExpr(
            *arc_columns, *([] if use_bitmasks else [_RELAY_DEGREE])
        ),
        bucket_arcs,
    )

    def search_batch(batch: DataFrame) -> tuple[list[DataFrame], int]:
        if use_bitmasks:
            partial_sums, row_count = distance_sums(arcs, batch)
            return [partial_sums], row_count
        pairs, row_count, max_distance = shortest_paths(arcs, batch, graph.directed)
        partial_sums = pairs.selectExpr(
            "host", "weight AS reached_by", "weight * distance AS total_distance"
        )
        return [
            partial_sums,
            *(
                [
                    accumulate_dependencies(arcs, pairs, max_distance).select(
                        "host", "through"
                    )
                ]
                if betweenness
                else []
            ),
        ], row_count

    hosts = bind_to_session(session, hosts)
    partial_sums, pending = [
        hosts.selectExpr("host", *(f"0D AS {name}" for name in PATH_SUMS))
    ], hosts.filter("sent > 0")
    if not use_bitmasks:
        regional_sums, pending, pending_count = regional_path_sums(
            arcs, hosts, pairs_per_task
        )
        partial_sums.append(regional_sums)
        if not pending_count:
            pending = None
        elif samples is not None and pending_count <= MAX_SOURCES:
            assigned_arcs = indexed_links.selectExpr(
                *arc_columns, "if(sender_degree < degree, sender, host) AS home"
            )
            partial_sums, pending = (
                partial_sums
                + frontier_path_sums(
                    assigned_arcs, pending, graph.directed, betweenness
                ),
                None,
            )
    sums = aggregate_path_sums(partial_sums)
    if pending is not None:
        sums = _accumulate_in_batches(
            sums,
            pending,
            search_batch,
            num_tasks * pairs_per_task,
            max_pairs,
            arc_count,
        )
    estimates = [
        "reached_by / rate AS reached_by",
        "total_distance / rate AS total_distance",
        "through",
    ]
    member_sums = lookup.with_columns_of(sums, "host").join(
        members, {"twins": "twins"}, estimates, "node_id"
    )
    return reliable_checkpoint(member_sums.select("node_id", *PATH_SUMS))


def _accumulate_in_batches(
    sums: DataFrame,
    sources: DataFrame,
    search_batch: Callable,
    row_budget: int,
    max_pairs: float,
    arc_count: int,
) -> DataFrame:
    """Search the sources in batches that produce about ``row_budget`` rows, adding to the materialized ``sums``.

    The first batch is sized for the worst case, where every host reaches every other. Batches keep blocks of 64
    consecutive sources together where possible.
    """
    bucket = F.pmod(
        F.xxhash64(F.expr("host div 64")),
        F.lit(num_buckets := math.ceil(arc_count / 64)),
    )
    batch_key = 64 * bucket + F.col("host") % 64
    batch_fraction = row_budget / max_pairs
    offset = 0
    row_counts = []

    @only_result_kept
    def accumulate_batch(start: int, end: int) -> DataFrame:
        partial_sums, row_count = search_batch(
            sources.filter(batch_key.between(start, end - 1))
        )
        row_counts.append(row_count)
        return aggregate_path_sums([sums, *partial_sums])

    while offset < 64 * num_buckets:
        start, offset = offset, offset + math.ceil(
            min(batch_fraction, 1) * 64 * num_buckets
        )
        previous_sums, sums = sums, accumulate_batch(start, offset)
        batch_fraction = (
            (offset - start)
            / (64 * num_buckets)
            * min(row_budget / max(row_counts[-1], 1), _BATCH_GROWTH)
        )
        release(previous_sums)
    return sums


def _with_host_count(graph: HostGraph) -> DataFrame:
    if not graph.keys:
        return graph.nodes.withColumn("hosts", F.lit(float(graph.nodes.count())))
    host_counts = graph.nodes.groupBy(*graph.keys).agg(
        F.expr("double(count(*)) AS hosts")
    )
    return graph.nodes.join(prepare_lookup_table(host_counts), list(graph.keys))


def _collapse_equivalent_hosts(
    members: DataFrame, links: DataFrame, keys: tuple[str, ...], samples: int | None
) -> DataFrame:
    """Return one ``node_id`` per equivalence class, with the class size as ``weight``, a ``rate`` and a ``draw``."""
    min_aggs = [
        F.expr(f"min({name}) AS {name}") for name in ("node_id", "sent", "received")
    ]
    hosts = members.groupBy(*keys, "twins").agg(*min_aggs, F.expr("count(*) AS weight"))
    if samples is None:
        return hosts.selectExpr("*", "1D AS rate", "0D AS draw")
    # MinHash estimate: the minimum over r hosts is about 1 / r. Draws use a golden-ratio sequence to cover 0..1 evenly.
    linear_hashes = [
        f"((node_id % {_PRIME} * 1103515245 + {88675123 * (n + 1)}) % {_PRIME})"
        for n in range(_REACH_HASHES)
    ]
    hashes = {
        f"hash_{n}": F.expr(f"({value} * {value} % {_PRIME} + 1) / {_PRIME}")
        for n, value in enumerate(linear_hashes)
    }
    rate_sql = (
        f"least(1D, {samples} * ({' + '.join(hashes)}) / {_REACH_HASHES}) AS rate"
    )
    draw_sql = f"node_id % {_PRIME} * 1327217885 % {_PRIME} / {_PRIME} AS draw"
    min_hashes = propagate_minima(links, members.select("node_id").withColumns(hashes))
    return hosts.join(min_hashes.selectExpr("node_id", rate_sql, draw_sql), "node_id")
