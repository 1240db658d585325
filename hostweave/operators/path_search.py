"""Multi-source breadth-first search, implemented as joins against a checkpointed table of arcs (directed edges).

Each *hop* expands the frontier along its outgoing arcs and aggregates the result with the existing state.
Small arc tables are broadcast, so hops need no shuffle and several run in one job. Larger tables are
partitioned once, with each hub's arcs salted across buckets, and only the frontier rows are shuffled to them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hostweave.operators.hubs import HUB_SHARES
from hostweave.operators.reshaping import union_by_name
from hostweave.scratch import reliable_checkpoint, is_broadcastable, release

HOPS_PER_JOB = 8
PATH_SUMS = ("reached_by", "total_distance", "through")

_SOURCE_COLUMNS = ["source", "weight", "draw"]

# Propagates path dependencies back to the hosts at one level from their successors. The bitwise complement ~host
# never matches an arc, so the copy of each row with that join key passes through unchanged.
_BACKWARD_HOP_SQL = """
SELECT /*+ SHUFFLE_HASH(arcs) */
       source, coalesce(src, host) AS host, if(src IS NULL, distance, {level}) AS distance,
       sum(through * coalesce(share, 1)) AS through
FROM (SELECT *, explode(if(distance = {level} + 1, array(~host, host), array(~host))) AS dst FROM ({farther}))
LEFT JOIN (SELECT source, dst, src, share FROM {{onward}} WHERE distance = {level}) arcs USING (source, dst)
GROUP BY 1, 2, 3"""


@dataclass(frozen=True)
class Arcs:
    """Arcs from ``src`` to ``dst``, held in ``rows``. A search traverses an arc only if ``draw`` is below ``rate``.

    ``worth`` is the weight of a path ending at ``dst``. ``hubs`` holds the number of salt ``buckets`` for each host
    with a high out-degree, and is None if the rows are broadcast.
    """

    rows: DataFrame
    hubs: DataFrame | None

    @classmethod
    def of(cls, arcs: DataFrame, arcs_per_bucket: int) -> "Arcs":
        if is_broadcastable(checkpointed := reliable_checkpoint(arcs)):
            return cls(checkpointed, None)
        buckets = F.expr(
            f"ceil(count(*) / {max(arcs_per_bucket, checkpointed.count() // HUB_SHARES)}) AS buckets"
        )
        hubs = F.broadcast(
            reliable_checkpoint(
                checkpointed.groupBy("src").agg(buckets).filter("buckets > 1")
            )
        )
        salted = checkpointed.join(hubs, "src", "left").withColumn(
            "bucket", F.expr("pmod(hash(dst), coalesce(buckets, 1))")
        )
        partitioned = reliable_checkpoint(
            salted.drop("buckets")
            .repartition("src", "bucket")
            .sortWithinPartitions("src", "bucket")
        )
        release(checkpointed)
        return cls(partitioned, hubs)

    def only(self, condition: str) -> "Arcs":
        """Filter the arcs into a separate checkpoint with the same partitioning."""
        return Arcs(reliable_checkpoint(self.rows.filter(condition)), self.hubs)

    @property
    def _join_side(self) -> DataFrame:
        return F.broadcast(self.rows) if self.hubs is None else self.rows

    @property
    def hops_per_job(self) -> int:
        return HOPS_PER_JOB if self.hubs is None else 1

    def started(self, state: DataFrame) -> DataFrame:
        """Checkpoint the initial (``source``, ``host``) state with the partitioning that hops preserve."""
        # A union preserves partitioning only if the partition columns are non-nullable in all of its inputs.
        non_nullable = state.withColumns(
            {name: F.expr(f"coalesce({name}, 0)") for name in ("source", "host")}
        )
        return reliable_checkpoint(
            non_nullable.repartition(
                *(["source"] if self.hubs is None else ["source", "host"])
            )
        )

    def steps(self, state: DataFrame) -> DataFrame:
        """Join each state row to the outgoing arcs it can traverse from its ``host``."""
        frontier = state.withColumnRenamed("host", "src")
        join_keys = ["src"]
        if self.hubs is not None:
            bucket_expr = "explode(sequence(0L, coalesce(buckets, 1) - 1)) AS bucket"
            join_keys = ["src", "bucket"]
            frontier = frontier.join(self.hubs, "src", "left").selectExpr(
                "*", bucket_expr
            )
        return frontier.join(self._join_side, join_keys).filter("draw < rate")

    def hop(
        self, state: DataFrame, frontier_predicate: str, state_cols: Sequence[str]
    ) -> DataFrame:
        """Return all state rows, plus a copy flagged ``moved`` for each arc that a frontier row traverses."""
        if self.hubs is None:
            exploded = state.selectExpr(
                "*",
                f"explode(if({frontier_predicate}, array(NULL, host), array(NULL))) AS src",
            )
            joined = exploded.join(self._join_side, "src", "left").filter(
                "src IS NULL OR draw < rate"
            )
            return joined.selectExpr(
                *_SOURCE_COLUMNS,
                *state_cols,
                "coalesce(dst, host) AS host",
                "src IS NOT NULL AS moved",
            )
        expanded = self.steps(state.filter(frontier_predicate)).selectExpr(
            *_SOURCE_COLUMNS, *state_cols, "dst AS host", "true AS moved"
        )
        return expanded.repartition("source", "host").union(
            state.selectExpr(*_SOURCE_COLUMNS, *state_cols, "host", "false")
        )


def distance_sums(arcs: Arcs, sources: DataFrame) -> tuple[DataFrame, int]:
    """Return partial sums of ``reached_by`` and ``total_distance`` per ``host``, and the final state's row count.

    The search is bit-parallel (Then et al. 2014): 64 consecutive sources of equal ``weight`` share one row per host,
    with bitmasks for the sources that have ``seen`` the host and those that ``arrived`` in the latest hop.
    """
    source_bit = "shiftleft(1L, int(host % 64))"
    columns = (
        "host div 64 AS source",
        "weight",
        "draw",
        "host",
        f"{source_bit} AS seen",
        f"{source_bit} AS arrived",
    )
    state = arcs.started(
        sources.selectExpr(*columns, "0L AS reached", "0L AS distances")
    )
    sum_aggs = [
        F.expr(f"sum(if(moved, 0, {name})) AS {name}")
        for name in ("reached", "distances")
    ]
    bitmask_aggs = [
        F.expr("bit_or(if(moved, arrived, seen)) AS seen"),
        F.expr("bit_or(if(moved, 0, seen)) AS old"),
    ]
    depth = 0
    while True:
        previous_state = state
        for depth in range(depth + 1, depth + 1 + arcs.hops_per_job):
            expanded = arcs.hop(
                state, "arrived != 0", ["seen", "arrived", "reached", "distances"]
            )
            state = (
                expanded.groupBy(*_SOURCE_COLUMNS, "host")
                .agg(*bitmask_aggs, *sum_aggs)
                .selectExpr(
                    "* EXCEPT (old, reached, distances)",
                    "seen ^ old AS arrived",
                    "reached + bit_count(seen ^ old) AS reached",
                    f"distances + {depth} * bit_count(seen ^ old) AS distances",
                )
            )
        state, (num_rows, frontier_size) = checkpoint_with_metrics(
            state, "count(*)", "count_if(arrived != 0)"
        )
        release(previous_state)
        if not frontier_size:
            partial_sums = (
                "weight * reached AS reached_by",
                "weight * distances AS total_distance",
            )
            return state.selectExpr("host", *partial_sums), num_rows


def shortest_paths(
    arcs: Arcs, sources: DataFrame, directed: bool
) -> tuple[DataFrame, int, int]:
    """Compute the ``distance`` and number of shortest ``paths`` from each ``source`` to every other reachable ``host``.

    Also returns the number of (source, host) pairs and their maximum distance.
    """
    initial_state = sources.selectExpr(
        "host AS source", "weight", "draw", "host", "0 AS distance", "1D AS paths"
    )
    batches = [arcs.started(initial_state)]
    num_pairs = 0
    depth = 0
    aggregates = [
        F.expr("min(distance + int(moved)) AS distance"),
        F.expr("coalesce(max(if(moved, NULL, paths)), sum(paths)) AS paths"),
        F.expr("min(moved) AS is_new"),
    ]
    while True:
        # In an undirected graph, a hop can go back at most one level.
        visited = reduce(DataFrame.union, batches if directed else batches[-2:])
        if depth and arcs.hops_per_job > 1:
            active_sources = (
                batches[-1]
                .filter(f"distance = {depth}")
                .select("source")
                .hint("shuffle_hash")
            )
            visited = visited.join(active_sources, "source", "left_semi")
        state = visited.filter(f"{directed} OR distance >= {depth - 1}").selectExpr(
            "*", f"distance = {depth} AS is_new"
        )
        for _ in range(arcs.hops_per_job):
            state = (
                arcs.hop(state, "is_new", ["distance", "paths"])
                .groupBy(*_SOURCE_COLUMNS, "host")
                .agg(*aggregates)
            )
        new_pairs = state.filter(f"distance > {depth}").drop("is_new")
        new_pairs, (num_rows, max_distance) = checkpoint_with_metrics(
            new_pairs, "count(*)", f"coalesce(max(distance), {depth})"
        )
        batches = [*batches, new_pairs]
        num_pairs = num_pairs + num_rows
        depth = depth + arcs.hops_per_job
        if max_distance < depth:
            return reduce(DataFrame.union, batches[1:]), num_pairs, max_distance


def accumulate_dependencies(
    arcs: Arcs, pairs: DataFrame, max_distance: int
) -> DataFrame:
    """Compute each ``source``'s weighted dependency on each ``host`` as the column ``through`` (Brandes 2001).

    One join with the ``shortest_paths`` output builds the shortest-path DAG, so the backward pass never reads the graph.
    """
    successors = pairs.selectExpr(
        "source", "host AS dst", "distance - 1 AS distance", "paths AS all_paths"
    )
    dag_arcs = arcs.steps(pairs).join(
        successors.hint("shuffle_hash"), ["source", "dst", "distance"]
    )
    dag_arcs = reliable_checkpoint(
        dag_arcs.selectExpr(
            "source",
            "src",
            "dst",
            "distance",
            "paths / all_paths AS share",
            "weight * worth AS worth",
        )
    )
    one_hop_dependency = F.expr("sum(share * worth) AS through")
    internal_hosts = reliable_checkpoint(
        dag_arcs.groupBy("source", F.expr("src AS host"), "distance").agg(
            one_hop_dependency
        )
    )
    internal_keys = internal_hosts.selectExpr("source", "host AS dst").hint(
        "shuffle_hash"
    )
    internal_arcs = reliable_checkpoint(
        dag_arcs.join(internal_keys, ["source", "dst"], "left_semi").drop("worth")
    )
    batches = [accumulated := internal_hosts.filter(f"distance = {max_distance - 1}")]
    for levels in batched(range(max_distance - 2, 0, -1), arcs.hops_per_job):
        pending = internal_hosts.filter(
            f"distance BETWEEN {levels[-1]} AND {levels[0]}"
        )
        query = reduce(
            lambda subquery, level: _BACKWARD_HOP_SQL.format(
                farther=subquery, level=level
            ),
            levels,
            "TABLE {state}",
        )
        state = pending.union(accumulated.filter(f"distance = {levels[0] + 1}"))
        accumulated = pairs.sparkSession.sql(
            query, state=state, onward=internal_arcs
        ).filter(f"distance <= {levels[0]}")
        batches.append(
            accumulated := (
                reliable_checkpoint(accumulated) if levels[-1] > 1 else accumulated
            )
        )
    return reduce(DataFrame.union, batches)


def aggregate_path_sums(partial_sums: Sequence[DataFrame]) -> DataFrame:
    """Sum partial results per ``host`` and checkpoint the totals. Each input has a subset of ``PATH_SUMS``."""
    return reliable_checkpoint(
        union_by_name(partial_sums)
        .groupBy("host")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in PATH_SUMS))
    )


def checkpoint_with_metrics(
    df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list]:
    """Checkpoint a DataFrame and observe aggregate metrics during the write."""
    observation = Observation()
    checkpointed = reliable_checkpoint(
        df.observe(observation, *(F.expr(expr).alias(expr) for expr in metric_exprs))
    )
    return checkpointed, [observation.get[expr] for expr in metric_exprs]
