"""The edges of a host graph, stored once in parts of bounded size, and the cogroup that brings vectors to them.

A plain join would shuffle one vector per edge. Here a vector is shuffled once per part that needs it, and a part
answers with one partial result per host. An edge lies near the address of its less busy end: neighbouring addresses
tend to talk to each other, and the edges of a hub, incoming or outgoing, spread over all parts. For many passes it
pays to *gather* hosts first: each then counts as lying among the hosts that it talks to, whatever its own address.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hostweave.models.vectors import ROW_BATCH_SIZE, Rows, parsed, to_arrow, to_numpy
from hostweave.operators.graph import HostGraph
from hostweave.operators.hubs import HostLookup
from hostweave.operators.ranking import with_row_index
from hostweave.operators.reshaping import union_by_name
from hostweave.scratch import reliable_checkpoint, release, ship_package
from hostweave.session import iterative_session, bind_to_session

_EDGE_BATCH_SIZE = 1024

# A host with more edges belongs to no neighbourhood, so it neither moves nor draws others when hosts are gathered.
_COLOCATION_DEGREE = 512


@dataclass(frozen=True)
class PartSizes:
    """Sizes of parts in cells, which are edges times the width of a layer.

    ``most_cells`` bounds a task's work. While there are idle cores, parts shrink down to ``least_cells``. A task's
    memory goes by the hosts at the ends of its edges, so a part whose vectors come to over ``vector_cells`` is cut up.
    Every one of the ``gathering_rounds`` costs a join with the edges and leaves fewer hosts in several parts.
    """

    most_cells: int = 8_000_000
    least_cells: int = 1_000_000
    vector_cells: int = 2_000_000
    gathering_rounds: int = 0

    def parts_for(self, cells: int, cores: int) -> int:
        """Never fewer than two, so that a small graph runs the same plan as a large one."""
        return max(
            math.ceil(cells / self.most_cells),
            min(cores, math.ceil(cells / self.least_cells)),
            2,
        )


@dataclass(frozen=True)
class Part:
    """The ``edges`` of one part. ``src`` and ``dst`` are positions among the ids ``senders`` and ``receivers``."""

    edges: pa.Table
    senders: np.ndarray
    receivers: np.ndarray
    src: np.ndarray
    dst: np.ndarray

    @classmethod
    def of(cls, edges: pa.Table, all_send: bool) -> "Part":
        """With ``all_send``, the receivers are among the senders too, if only without an edge."""
        src = edges["src"].to_numpy()
        dst = edges["dst"].to_numpy()
        senders = np.union1d(src, dst) if all_send else np.unique(src)
        receivers = np.unique(dst)
        return cls(
            edges,
            senders,
            receivers,
            np.searchsorted(senders, src),
            np.searchsorted(receivers, dst),
        )

    def reversed(self) -> "Part":
        """The same edges turned round, with their weights. A gradient travels along these."""
        return self._reversed

    @cached_property
    def _reversed(self) -> "Part":
        return Part(self.edges, self.receivers, self.senders, self.dst, self.src)

    def ids(self, role: str) -> np.ndarray:
        return self.receivers if role == "receivers" else self.senders

    def weights(self, name: str) -> np.ndarray:
        return self.edges[name].to_numpy()[:, None]

    def incoming(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Receivers with equally many edges, and those edges as a matrix, so that sparse sums become dense ones."""
        return self._incoming

    @cached_property
    def _incoming(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sorted once for all the poolings that run side by side."""
        return list(self._by_degree())

    def _by_degree(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(self.dst * len(self.senders) + self.src)
        degrees = np.bincount(self.dst)
        first_edge = np.cumsum(degrees) - degrees
        for degree in np.unique(degrees[degrees > 0]):
            alike = np.flatnonzero(degrees == degree)
            step = max(_EDGE_BATCH_SIZE // degree, 1)
            for rows in np.split(alike, range(step, len(alike), step)):
                yield rows, order[first_edge[rows, None] + np.arange(degree)]

    def sums(self, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Per receiver, the weighted sum of its senders' vectors. Each column of weights has an equal slice of them."""
        sums = np.zeros((len(self.receivers), vectors.shape[1]), vectors.dtype)
        weights = weights.astype(vectors.dtype)
        for rows, edges in self.incoming():
            sent = (
                vectors[self.src[edges]]
                .reshape(*edges.shape, weights.shape[1], -1)
                .swapaxes(1, 2)
            )
            shares = np.ascontiguousarray(weights[edges].swapaxes(1, 2))
            sums[rows] = (shares[:, :, None] @ sent).reshape(len(rows), -1)
        return sums

    def sums_under(self, name: str, vectors: np.ndarray) -> np.ndarray:
        """``sums`` under the edge weights of that name. Those named ``own`` need no edge but the loops."""
        if name != "own":
            return self.sums(vectors, self.weights(name))
        own = np.zeros((len(self.receivers), vectors.shape[1]), vectors.dtype)
        loops = self.weights(name)[:, 0] > 0
        own[self.dst[loops]] = vectors[self.src[loops]]
        return own


@dataclass(frozen=True)
class EdgeTable:
    """The ``rows`` of all edges with exactly one loop per host, and the ``routes`` from hosts to their parts.

    An edge has a ``part``, ``src`` and ``dst`` and three weights: ``symmetric`` is one over the root of both ends'
    numbers of incoming edges, ``mean`` is one over the receiver's number of senders and 0 on a loop that the graph
    lacks, and ``own`` is 1 on loops only. Routes pair a ``node_id`` with each ``part`` in which it has a role: that of
    one of its ``senders``, of its ``receivers``, or of its ``hosts`` of either kind. In a series of graphs, an edge
    also has the keys of its graph.
    """

    rows: DataFrame
    routes: Mapping[str, DataFrame]
    parts: int

    @classmethod
    def of(
        cls, graph: HostGraph, width: int, sizes: PartSizes = PartSizes()
    ) -> "EdgeTable":
        """Store the edges of a graph for vectors of up to ``width`` values."""
        spark = graph.nodes.sparkSession
        ship_package(spark)
        hosts = reliable_checkpoint(_with_edge_counts(graph))
        if sizes.gathering_rounds:
            hosts = _colocate_hosts(graph, hosts, sizes.gathering_rounds)
        edge_count = hosts.selectExpr("coalesce(sum(others + 1), 0)").first()[0]
        parts = sizes.parts_for(
            edge_count * width, spark.sparkContext.defaultParallelism
        )
        session = iterative_session(spark, parts)
        order = ("home", "src", "dst")
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROW_BATCH_SIZE)
        weighted = bind_to_session(session, _weighted_edges(graph, hosts))
        ranged = (
            weighted.repartitionByRange(parts, *order)
            .sortWithinPartitions(*order)
            .drop("home")
        )
        position = {
            "part": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        placed = reliable_checkpoint(ranged.withColumns(position))
        cut, parts = _split_partitions_by_hosts(
            placed, parts, max(sizes.vector_cells // width, 2)
        )
        rows = reliable_checkpoint(
            cut.repartitionById(parts, "part").sortWithinPartitions("part")
        )
        # A cogroup could not tell its sides apart if the routes kept the edges' own column for the part.
        ends = rows.selectExpr(
            "part AS route", "stack(2, src, true, dst, false) AS (node_id, sends)"
        )
        roles = ends.groupBy("route", "node_id").agg(
            F.expr("any(sends) AS sends"), F.expr("any(!sends) AS receives")
        )
        roles = reliable_checkpoint(
            roles.repartition("node_id").sortWithinPartitions("node_id")
        )
        release(hosts, placed)
        routes = {
            "hosts": roles,
            "senders": roles.filter("sends"),
            "receivers": roles.filter("receives"),
        }
        return cls(
            rows,
            {
                role: pairs.selectExpr("node_id", "route AS part")
                for role, pairs in routes.items()
            },
            parts,
        )

    @cached_property
    def _by_part(self) -> GroupedData:
        return self.rows.groupBy("part")

    def sender_order(self) -> DataFrame:
        """The graph's own edges as steps: a receiver is a ``sequence`` of the ``node_id`` of its senders, ascending."""
        repeated = self.rows.selectExpr(
            "*", "explode(array_repeat(0, int(rint(mean * senders))))"
        )
        steps = repeated.selectExpr(
            "part", "dst AS sequence", "src AS node_id", "senders AS length"
        )
        return reliable_checkpoint(
            with_row_index(steps, "position", ["node_id"], by=["sequence"])
        )

    def aligned(self, hosts: DataFrame) -> DataFrame:
        """A table with a ``node_id`` in the session and the partitions of vector tables, which it joins unshuffled."""
        return (
            bind_to_session(self.rows.sparkSession, hosts)
            .repartition("node_id")
            .sortWithinPartitions("node_id")
        )

    def cogrouped(
        self,
        tables: Mapping[str, DataFrame],
        kernel: Callable[..., tuple],
        partial_type: str,
    ) -> DataFrame:
        """Copy the rows of ``tables`` to the parts that have their hosts in that role, and cogroup them with the edges.

        ``kernel`` takes a ``Part`` and each table's rows by ascending id, and gives ids and their ``partial`` results.
        """
        roles = list(tables)

        def run(copies: pa.Table, edges: pa.Table) -> pa.Table:
            part = Part.of(edges, all_send="hosts" in roles)
            rows = [_align_rows_to_ids(copies[role], part.ids(role)) for role in roles]
            ids, partials = kernel(part, *rows)
            return pa.table({"node_id": ids, "partial": to_arrow(partials)})

        run.__name__ = kernel.__name__
        copied = union_by_name(
            table.join(self.routes[role], "node_id").selectExpr(
                "part", f"struct(*) AS {role}"
            )
            for role, table in tables.items()
        )
        groups = (
            copied.repartitionById(self.parts, "part")
            .groupBy("part")
            .cogroup(self._by_part)
        )
        return groups.applyInArrow(
            run, parsed(f"node_id bigint, partial {partial_type}")
        )


def _split_partitions_by_hosts(
    placed: DataFrame, parts: int, most_hosts: int
) -> tuple[DataFrame, int]:
    """Cut each ``part`` by ``place`` into one for every ``most_hosts`` that it has. Also gives the new number."""
    ends = placed.selectExpr(
        "part", "place", "explode(array(src, dst)) AS node_id"
    ).groupBy("part")
    figures = map(
        F.expr, ("min(place)", "count(*) div 2", "approx_count_distinct(node_id)")
    )
    first_place, edges, pieces = np.ones((3, parts), np.int64)
    for part, first, count, hosts in ends.agg(*figures).collect():
        first_place[part], edges[part], pieces[part] = (
            first,
            count,
            math.ceil(hosts / most_hosts),
        )

    def of_part(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[part]"

    piece = f"(place - {of_part(first_place)}) * {of_part(pieces)} div {of_part(edges)}"
    renumbered = placed.withColumn(
        "part", F.expr(f"int({of_part(np.cumsum(pieces) - pieces)} + {piece})")
    )
    return renumbered.drop("place"), int(pieces.sum())


def _align_rows_to_ids(copies: pa.ChunkedArray, ids: np.ndarray) -> Rows:
    present = copies.drop_null().combine_chunks()
    rows = (
        to_numpy(present.take(np.argsort(present.field("node_id"))))
        if len(present)
        else {"node_id": ()}
    )
    if not np.array_equal(rows["node_id"], ids):
        raise ValueError(
            "A vector table must have exactly one row for every host of the graph"
        )
    return rows


def _with_edge_counts(graph: HostGraph) -> DataFrame:
    """Per host its ``address``, its ``degree``, and how many edges reach it from ``others`` and as ``loops``."""
    ends = graph.arcs().selectExpr(
        "stack(2, dst, true, src, false) AS (node_id, incoming)", "src = dst AS is_loop"
    )
    hosts = graph.nodes.select("node_id", F.struct(*graph.keys, "ip").alias("address"))
    counts = ends.groupBy("node_id").agg(
        F.expr("count(*) AS degree"),
        F.expr("count_if(incoming AND NOT is_loop) AS others"),
        F.expr("count_if(incoming AND is_loop) AS loops"),
    )
    return hosts.join(counts, "node_id", "left").fillna(
        0, ["degree", "others", "loops"]
    )


def _colocate_hosts(graph: HostGraph, hosts: DataFrame, rounds: int) -> DataFrame:
    """Replace stored hosts by ones whose ``address`` is, round after round, the median of theirs and their peers'."""
    links = _join_edge_endpoints(graph, hosts).filter(
        f"greatest(sender.degree, receiver.degree) <= {_COLOCATION_DEGREE}"
    )
    both_ways = links.selectExpr("stack(2, src, dst, dst, src) AS (node_id, peer)")
    peers = reliable_checkpoint(both_ways.union(hosts.select("node_id", "node_id")))
    median = F.expr(
        "sort_array(collect_list(address))[(count(*) - 1) div 2] AS address"
    )
    places = hosts
    for _ in range(rounds):
        of_peers = places.selectExpr("node_id AS peer", "address").hint("merge")
        places = peers.join(of_peers, "peer").groupBy("node_id").agg(median)
    gathered = reliable_checkpoint(
        hosts.drop("address").join(places.hint("merge"), "node_id")
    )
    release(hosts, peers)
    return gathered


def _join_edge_endpoints(graph: HostGraph, hosts: DataFrame) -> DataFrame:
    """The edges other than loops, with the rows of their ``sender`` and their ``receiver``."""
    links = graph.arcs().filter("src != dst")
    lookup = HostLookup(hosts, "degree")
    links = lookup.join(
        links, {"src": "node_id"}, ["struct(*) AS sender"], spread_by="dst"
    )
    return lookup.join(
        links, {"dst": "node_id"}, ["struct(*) AS receiver"], spread_by="src"
    )


def _weighted_edges(graph: HostGraph, hosts: DataFrame) -> DataFrame:
    edges = (
        _join_edge_endpoints(graph, hosts)
        .select("sender", "receiver")
        .union(hosts.selectExpr("struct(*)", "struct(*)"))
    )
    return edges.selectExpr(
        *(f"receiver.address.{key} AS {key}" for key in graph.keys),
        "sender.node_id AS src",
        "receiver.node_id AS dst",
        "receiver.others + receiver.loops AS senders",
        "1 / sqrt((sender.others + 1D) * (receiver.others + 1)) AS symmetric",
        "if(src = dst, receiver.loops, 1) / greatest(senders, 1) AS mean",
        "double(src = dst) AS own",
        "if(sender.degree < receiver.degree, sender.address, receiver.address) AS home",
    )
