"""Skew-aware joins of edges to hosts, where a single high-degree host (a *hub*) may be on a third of the edges."""

from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.scratch import is_broadcastable

# A hub is a host on more than 1 / HUB_SHARES of the edges. There are at most HUB_SHARES hubs, so they can be broadcast.
HUB_SHARES = 10_000


class HostLookup:
    """A materialized lookup table with one row per host. ``degree_sql`` is the SQL for a host's edge count.

    The table is broadcast if it is small enough. Otherwise the join is salted: each hub's row is replicated in
    proportion to its share of the edges, and its edges are distributed across the replicas.
    """

    def __init__(self, hosts: DataFrame, degree_sql: str):
        self._hosts, self._copies = hosts, None
        if not is_broadcastable(hosts):
            total_degree = hosts.selectExpr(f"greatest(sum({degree_sql}), 1)").first()[
                0
            ]
            self._copies = (
                f"greatest(ceil(({degree_sql}) / {total_degree} * {HUB_SHARES}), 1)"
            )

    def with_columns_of(self, metrics: DataFrame, join_key: str) -> "HostLookup":
        """Return a lookup with a few extra numeric columns joined in, without rechecking its size."""
        return self.among(self._hosts.join(metrics, join_key))

    def among(self, hosts: DataFrame) -> "HostLookup":
        """Reuse the join strategy for a subset of hosts with degrees and a similar row size, e.g. iteration state."""
        lookup = copy(self)
        lookup._hosts = hosts
        return lookup

    def join(
        self,
        edges: DataFrame,
        on: Mapping[str, str],
        columns: Sequence[str],
        spread_by: str,
    ) -> DataFrame:
        """Inner join to the hosts, adding the SQL expressions in ``columns``. ``on`` maps edge to host columns.

        A hub's edges are salted by hashing the ``spread_by`` column, usually the opposite endpoint.
        """
        key_exprs = [
            f"{host_column} AS {edge_column}" for edge_column, host_column in on.items()
        ]
        if self._copies is None:
            return edges.join(
                F.broadcast(self._hosts.selectExpr(*key_exprs, *columns)), list(on)
            )
        hubs = self._hosts.selectExpr(*key_exprs, f"{self._copies} AS _copies").filter(
            "_copies > 1"
        )
        salted_edges = edges.join(F.broadcast(hubs), list(on), "left").withColumn(
            "_copy", F.expr(f"pmod(xxhash64({spread_by}), coalesce(_copies, 1))")
        )
        replicas = self._hosts.selectExpr(
            *key_exprs, *columns, f"explode(sequence(0L, {self._copies} - 1)) AS _copy"
        )
        # If the session allows co-partitioning on a subset of the join keys, a side partitioned by host stays skewed.
        salted_edges, replicas = (
            side.repartition(*on, "_copy") for side in (salted_edges, replicas)
        )
        # Force a sort-merge join: the host table is known to be large, however well its files or shuffle data compress.
        return salted_edges.join(replicas.hint("merge"), [*on, "_copy"]).drop(
            "_copy", "_copies"
        )
