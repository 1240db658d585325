"""Vector tables co-partitioned with their edges for iterative training.

A host's *home* is the edge partition that holds most of its edges. Hosts with the same home form a *block*, stored as
one matrix per column. Blocks and edge partitions share keys and a partitioner, so joining them needs no shuffle. Only
hosts with edges in several partitions are shuffled: each remote partition gets a replica and returns a partial result.

Pair RDDs are used because a DataFrame loses its partitioning after every Python step and would reshuffle all its rows.
"""

import gc
import math
import pickle
import sys
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.models.edge_table import EdgeTable, Part, PartSizes
from hostweave.models.vectors import Rows, Values, iter_batches, parsed, taken, to_numpy
from hostweave.scratch import reliable_checkpoint, reliable_checkpoint_rdd

# Each block adds a task to every step of every epoch, and stores no per-edge vectors.
BLOCK_SIZES = PartSizes(
    most_cells=64_000_000,
    least_cells=4_000_000,
    vector_cells=8_000_000,
    gathering_rounds=3,
)

# Maximum number of partial aggregates that a single task or the driver combines.
_TOTALS_BATCH_SIZE = 16


class _ColumnChunk(NamedTuple):
    """One column's ``values`` for ``ids`` in ascending order, produced by partition ``origin``."""

    origin: int
    ids: np.ndarray
    values: Values


class _RoutingTable(NamedTuple):
    """A block's ``hosts`` and the ids it sends (``lent``) and receives (``borrowed``), by role and remote partition."""

    hosts: np.ndarray
    lent: dict[str, dict[int, np.ndarray]]
    borrowed: dict[str, dict[int, np.ndarray]]


class _ChunkedColumn(NamedTuple):
    """A column stored as chunks under ``tag`` in ``sources``. ``assemble`` builds a block's values from its chunks."""

    sources: tuple[RDD, ...]
    tag: str
    assemble: Callable[[list[_ColumnChunk], Rows], Values]


@dataclass(frozen=True)
class Blocks:
    """The block layout of a graph: each host's ``home``, plus each block's routing table and edge partition.

    ``routes`` and ``parts`` hold ``(block, (tag, value))`` records. Shuffle files, cached RDDs and broadcasts created
    by a method are released when its ``cleanup`` stack is closed.
    """

    homes: DataFrame
    routes: RDD
    parts: RDD | None
    count: int

    @classmethod
    def of(cls, edges: EdgeTable) -> "Blocks":
        endpoints = edges.rows.selectExpr(
            "part AS route", "stack(2, src, true, dst, false) AS (node_id, sends)"
        )
        agg_exprs = map(
            F.expr,
            ("any(sends) AS senders", "any(!sends) AS receivers", "count(*) AS ends"),
        )
        home_expr = "max_by(route, struct(ends, xxhash64(node_id, route))) OVER (PARTITION BY node_id) AS home"
        placements = reliable_checkpoint(
            endpoints.groupBy("route", "node_id")
            .agg(*agg_exprs)
            .selectExpr("*", home_expr)
        )
        routing_df = placements.selectExpr(
            "*", "true AS hosts", "explode(array_distinct(array(route, home))) AS block"
        )
        # Max aggregation stores a sender id for every value, so use 32-bit ids when they fit.
        id_type = (
            np.int32
            if placements.filter("try_cast(node_id AS int) IS NULL").isEmpty()
            else np.int64
        )

        def build_part(_: int, rows: pa.Table) -> Part:
            part = Part.of(rows, all_send=True)
            return replace(
                part,
                edges=rows.select(["symmetric", "mean", "own"]),
                senders=part.senders.astype(id_type),
            )

        routes = _checkpoint_blocks(
            routing_df, "block", edges.parts, "routes", _build_routes
        )
        parts = _checkpoint_blocks(edges.rows, "part", edges.parts, "part", build_part)
        return cls(
            placements.filter("route = home").select("node_id", "home"),
            routes,
            parts,
            edges.parts,
        )

    def grouped(self, members: DataFrame, key: str, num_blocks: int) -> "Blocks":
        """Partition groups of hosts into ``num_blocks`` blocks without edges.

        Each row of ``members`` holds a host's group in column ``key`` and that group's block in ``{key}_home``.
        """
        columns = f"{key} AS node_id", "home AS route", f"{key}_home AS home"
        placements = reliable_checkpoint(
            members.join(self.homes, "node_id").selectExpr(*columns).distinct()
        )

        def build_group_routes(_: int, rows: pa.Table) -> _RoutingTable:
            ids, parts = (rows[name].to_numpy() for name in ("node_id", "route"))
            outbound_ids = {
                part: np.sort(ids[parts == part]) for part in np.unique(parts).tolist()
            }
            return _RoutingTable(np.unique(ids), {"members": outbound_ids}, {})

        routes = _checkpoint_blocks(
            placements, "home", num_blocks, "routes", build_group_routes
        )
        return Blocks(
            placements.select("node_id", "home").distinct(), routes, None, num_blocks
        )

    def packed(self, hosts: DataFrame) -> "BlockTable":
        """Pack ``hosts`` into checkpointed blocks. It must have one row for every ``node_id``."""
        names = [name for name in hosts.columns if name != "node_id"]
        tag = uuid.uuid4().hex

        def build_chunk(block: int, rows: pa.Table) -> _ColumnChunk:
            columns = to_numpy(
                rows.sort_by("node_id").to_struct_array().combine_chunks()
            )
            return _ColumnChunk(
                block, columns["node_id"], {name: columns[name] for name in names}
            )

        chunks = _checkpoint_blocks(
            hosts.join(self.homes, "node_id"), "home", self.count, tag, build_chunk
        )
        return BlockTable(
            self,
            {
                name: _ChunkedColumn((chunks,), tag, partial(_get_field, name))
                for name in names
            },
        )

    def along_edges(
        self,
        tables: Mapping[str, tuple["BlockTable", Callable[[Rows], Values]]],
        kernel: Callable[..., Values],
        output_role: str,
        merge: Callable[[Values, Values], Values],
        name: str,
        cleanup: ExitStack,
    ) -> "BlockTable":
        """Run ``kernel`` on each edge partition and merge the partial results per host into column ``name``.

        ``kernel`` takes a ``Part`` and, for each role in ``tables``, the values read for the hosts in that role.
        It returns values for the hosts in ``output_role``.
        """
        readers = {
            role: (table.reader(), read) for role, (table, read) in tables.items()
        }
        sources = [source for table, _ in tables.values() for source in table.sources]
        tag = uuid.uuid4().hex

        def emit_replicas(
            block: int, routes: _RoutingTable, values_by_tag: dict
        ) -> Iterator[tuple]:
            for role, (read_rows, read) in readers.items():
                if outbound_ids := routes.lent[role]:
                    ids = np.unique(np.concatenate(list(outbound_ids.values())))
                    values = read(
                        taken(
                            read_rows(values_by_tag), np.searchsorted(routes.hosts, ids)
                        )
                    )
                    yield from _scatter_rows(
                        role, _ColumnChunk(block, ids, values), outbound_ids
                    )

        def compute_partials(
            block: int, routes: _RoutingTable, values_by_tag: dict
        ) -> Iterator[tuple]:
            (part,), inputs = values_by_tag["part"], []
            for role, (read_rows, read) in readers.items():
                if sorted(chunk.origin for chunk in values_by_tag[role]) != sorted(
                    routes.borrowed[role]
                ):
                    raise RuntimeError(
                        "A part must get one piece from each block that has some of its hosts"
                    )
                if len(routes.hosts):
                    values_by_tag[role].append(
                        _ColumnChunk(
                            block, routes.hosts, read(read_rows(values_by_tag))
                        )
                    )
                inputs.append(_assemble_values(part.ids(role), values_by_tag.pop(role)))
            values_by_tag.clear()
            results = _ColumnChunk(block, part.ids(output_role), kernel(part, *inputs))
            inputs.clear()
            local_ids = {
                block: np.intersect1d(results.ids, routes.hosts, assume_unique=True)
            }
            yield from _scatter_rows(
                tag, results, local_ids | routes.borrowed[output_role]
            )

        def filter_remote(block: int, records: Iterable[tuple]) -> Iterator[tuple]:
            return (record for record in records if record[0] != block)

        replicas = self.shuffled(
            self.cogrouped(sources, emit_replicas, cleanup), cleanup
        )
        results = self.cogrouped(
            [self.parts, *sources, replicas], compute_partials, cleanup
        )
        cleanup.callback(results.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist)
        remote_results = self.shuffled(
            results.mapPartitionsWithIndex(filter_remote), cleanup
        )
        return BlockTable(
            self,
            {
                name: _ChunkedColumn(
                    (results, remote_results), tag, partial(_merge_partials, merge)
                )
            },
        )

    def cogrouped(
        self,
        sources: Iterable[RDD],
        kernel: Callable[..., Iterable],
        cleanup: ExitStack,
    ) -> RDD:
        """Cogroup ``sources`` by block and call ``kernel`` with each block's index, routing table and values by tag."""
        sc = self.routes.context
        # Broadcast explicitly because the kernel captures tensors. Spark would broadcast a large closure
        # automatically, but keep its files until garbage collection.
        broadcast_kernel = sc.broadcast(cloudpickle.dumps(kernel))
        cleanup.callback(broadcast_kernel.destroy)

        def run_kernel(block: int, records: Iterable[tuple]) -> Iterable:
            _freeze_gc(len(sys.modules))
            by_tag = defaultdict(list)
            for key, (tag, value) in records:
                if key == block:
                    by_tag[tag].append(value)
            return (
                pickle.loads(broadcast_kernel.value)(block, *by_tag["routes"], by_tag)
                if by_tag["routes"]
                else ()
            )

        combined = sc.union(list(dict.fromkeys([self.routes, *sources])))
        return combined.mapPartitionsWithIndex(run_kernel, preservesPartitioning=True)

    def shuffled(self, records: RDD, cleanup: ExitStack) -> RDD:
        """Shuffle ``records`` into partitions by their block key."""
        # Drop the partitioner inherited from the sources, or partitionBy would skip the shuffle.
        repartitioned = records.mapPartitions(iter).partitionBy(self.count, int)
        cleanup.callback(repartitioned.cleanShuffleDependencies)
        # The default serializer can read shuffle output. Declare it so that a union does not reserialize every record.
        return RDD(
            repartitioned._jrdd, repartitioned.context, repartitioned.context.serializer
        )


@dataclass(frozen=True)
class BlockTable:
    """A block-partitioned table with one row per ``node_id`` and additional ``columns``."""

    blocks: Blocks
    columns: Mapping[str, _ChunkedColumn]

    @property
    def sources(self) -> list[RDD]:
        return [source for column in self.columns.values() for source in column.sources]

    def join(self, other: "BlockTable", on: str) -> "BlockTable":
        if on != "node_id" or other.blocks is not self.blocks:
            raise ValueError(
                "Only tables of the same blocks can be joined, and only on node_id"
            )
        return replace(self, columns={**self.columns, **other.columns})

    def reader(self) -> Callable[[dict], Rows]:
        """Return a function that kernels call to assemble a block's rows from the cogrouped ``sources``."""
        columns = {
            name: (column.tag, column.assemble) for name, column in self.columns.items()
        }

        def read_rows(values_by_tag: dict) -> Rows:
            rows = {"node_id": values_by_tag["routes"][0].hosts}
            for name, (tag, assemble) in columns.items():
                rows[name] = assemble(values_by_tag[tag], rows)
            return rows

        return read_rows

    def reduced(
        self,
        kernel: Callable[[Rows], Any],
        combine: Callable,
        zero: Any,
        cleanup: ExitStack,
    ) -> Any:
        """Apply ``kernel`` to each batch of rows and tree-reduce the results in a deterministic order."""

        def reduce_batches(rows: Rows) -> Any:
            return reduce(combine, map(kernel, iter_batches(rows)), zero)

        return self.reduced_by_block(reduce_batches, combine, zero, cleanup)

    def reduced_by_block(
        self,
        kernel: Callable[[Rows], Any],
        combine: Callable,
        zero: Any,
        cleanup: ExitStack,
    ) -> Any:
        """Like ``reduced``, but pass all rows of a block to ``kernel`` at once."""
        read_rows = self.reader()
        num_partitions = self.blocks.count

        def aggregate_block(
            block: int, routes: _RoutingTable, values_by_tag: dict
        ) -> Iterator[tuple]:
            if len(routes.hosts):
                yield block, kernel(read_rows(values_by_tag))

        def combine_in_order(totals: Iterable[tuple]) -> Any:
            return reduce(
                combine,
                (total for _, total in sorted(totals, key=lambda pair: pair[0])),
                zero,
            )

        totals = self.blocks.cogrouped(self.sources, aggregate_block, cleanup)
        while num_partitions > _TOTALS_BATCH_SIZE:
            num_partitions = math.ceil(num_partitions / _TOTALS_BATCH_SIZE)
            groups = totals.partitionBy(
                num_partitions, lambda index: index // _TOTALS_BATCH_SIZE
            )
            cleanup.callback(groups.cleanShuffleDependencies)
            totals = groups.mapPartitionsWithIndex(
                lambda index, records: [(index, combine_in_order(records))]
            )
        return combine_in_order(totals.collect())

    def with_column(self, name: str, compute: Callable[[Rows], Values]) -> "BlockTable":
        """Add a lazy column, evaluated on every read by calling ``compute`` on all rows of a block."""
        return replace(
            self,
            columns={
                **self.columns,
                name: _ChunkedColumn((), name, lambda _, rows: compute(rows)),
            },
        )

    def summed_into(
        self,
        groups: Blocks,
        key: str,
        read: Callable[[Rows], np.ndarray],
        name: str,
        cleanup: ExitStack,
    ) -> "BlockTable":
        """Sum the host vectors returned by ``read`` per group into column ``name``, in double precision."""
        read_rows, tag = self.reader(), uuid.uuid4().hex

        def emit_partial_sums(
            block: int, routes: _RoutingTable, values_by_tag: dict
        ) -> Iterator[tuple]:
            if len(routes.hosts):
                vectors, order = read(rows := read_rows(values_by_tag)), np.argsort(
                    rows[key], kind="stable"
                )
                keys, offsets = np.unique(rows[key][order], return_index=True)
                sums = [
                    vectors[members].sum(axis=0, dtype=np.float64)
                    for members in np.split(order, offsets[1:])
                ]
                homes = rows[f"{key}_home"][order[offsets]]
                keys_by_block = {
                    home: keys[homes == home] for home in np.unique(homes).tolist()
                }
                yield from _scatter_rows(
                    tag, _ColumnChunk(block, keys, np.array(sums)), keys_by_block
                )

        sums = groups.shuffled(
            self.blocks.cogrouped(self.sources, emit_partial_sums, cleanup), cleanup
        )
        return BlockTable(
            groups,
            {name: _ChunkedColumn((sums,), tag, partial(_merge_partials, np.add))},
        )

    def with_lookup(
        self,
        name: str,
        key: str,
        groups: "BlockTable",
        read: Callable[[Rows], np.ndarray],
        cleanup: ExitStack,
    ) -> "BlockTable":
        """Add column ``name`` by looking up each host's ``key`` in ``groups``.

        ``read`` computes the lookup values from a whole block of ``groups`` at a time.
        """
        read_rows, tag = groups.reader(), uuid.uuid4().hex

        def emit_replicas(
            block: int, routes: _RoutingTable, values_by_tag: dict
        ) -> Iterator[tuple]:
            return _scatter_rows(
                tag,
                _ColumnChunk(block, routes.hosts, read(read_rows(values_by_tag))),
                routes.lent["members"],
            )

        def lookup_values(chunks: list[_ColumnChunk], rows: Rows) -> np.ndarray:
            keys = np.sort(np.concatenate([chunk.ids for chunk in chunks]))
            return _assemble_values(keys, chunks)[np.searchsorted(keys, rows[key])]

        replicas = self.blocks.shuffled(
            groups.blocks.cogrouped(groups.sources, emit_replicas, cleanup), cleanup
        )
        return replace(
            self,
            columns={
                **self.columns,
                name: _ChunkedColumn((replicas,), tag, lookup_values),
            },
        )


@cache
def _freeze_gc(module_count: int) -> None:
    """Exclude live objects, including loaded modules, from future garbage collections.

    Workers run GC after every task, and scanning their modules takes longer than most steps. This runs once per
    ``module_count`` because other queries can make a worker import more modules.
    """
    gc.collect()
    gc.freeze()


def _checkpoint_blocks(
    df: DataFrame,
    key: str,
    num_blocks: int,
    tag: str,
    pack: Callable[[int, pa.Table], Any],
) -> RDD:
    """Group rows by the block index in column ``key``, ``pack`` each group into a record and checkpoint the result."""

    def serialize_block(rows: pa.Table) -> pa.Table:
        block = rows[key][0].as_py()
        return pa.table(
            {"block": [block], "record": [pickle.dumps((tag, pack(block, rows)))]}
        )

    groups = df.repartitionById(num_blocks, key).groupBy(key)
    records = (
        groups.applyInArrow(serialize_block, parsed("block bigint, record binary"))
        .rdd.map(tuple)
        .partitionBy(num_blocks, int)
    )
    checkpointed = reliable_checkpoint_rdd(
        df.sparkSession, records.mapValues(pickle.loads)
    )
    records.cleanShuffleDependencies()
    return checkpointed


def _build_routes(block: int, places: pa.Table) -> _RoutingTable:
    rows = to_numpy(places.sort_by("node_id").to_struct_array().combine_chunks())

    def group_remote_ids(key: str) -> dict[str, dict[int, np.ndarray]]:
        remote_rows = {
            role: taken(rows, rows[role] & (rows[key] != block))
            for role in ("hosts", "senders", "receivers")
        }
        return {
            role: {
                part: role_rows["node_id"][role_rows[key] == part]
                for part in np.unique(role_rows[key]).tolist()
            }
            for role, role_rows in remote_rows.items()
        }

    return _RoutingTable(
        rows["node_id"][rows["route"] == rows["home"]],
        group_remote_ids("route"),
        group_remote_ids("home"),
    )


def _get_field(name: str, chunks: list[_ColumnChunk], rows: Rows) -> Values:
    if not chunks or not np.array_equal(chunks[0].ids, rows["node_id"]):
        raise ValueError(
            "A vector table must have exactly one row for every host of the graph"
        )
    return chunks[0].values[name]


def _scatter_rows(
    tag: str, chunk: _ColumnChunk, ids_by_block: Mapping[int, np.ndarray]
) -> Iterator[tuple]:
    """Yield one record per destination block, holding the rows of ``chunk`` for that block's ids."""
    for block, ids in ids_by_block.items():
        if len(ids):
            yield block, (
                tag,
                _ColumnChunk(
                    chunk.origin,
                    ids,
                    taken(chunk.values, np.searchsorted(chunk.ids, ids)),
                ),
            )


def _assemble_values(ids: np.ndarray, chunks: list[_ColumnChunk]) -> Values:
    """Gather the values for ascending ``ids`` from disjoint chunks, using zeros for missing ids."""
    values = _allocate_zeros(len(ids), chunks[0].values)
    for chunk in chunks:
        is_requested = np.isin(chunk.ids, ids, assume_unique=True)
        selection = slice(None) if is_requested.all() else is_requested
        _assign_rows(
            values,
            np.searchsorted(ids, chunk.ids[selection]),
            taken(chunk.values, selection),
        )
    return values


def _merge_partials(
    merge: Callable[[Values, Values], Values], chunks: list[_ColumnChunk], rows: Rows
) -> Values:
    """Merge partial results into one result per host.

    The result replaces the contents of ``chunks``, because the largest chunk may be modified in place.
    """
    ids, (largest, *others) = rows["node_id"], sorted(
        chunks, key=lambda chunk: (-len(chunk.ids), chunk.origin)
    )
    merged = (
        largest.values
        if len(largest.ids) == len(ids)
        else _assemble_values(ids, [largest])
    )
    has_value = np.isin(ids, largest.ids, assume_unique=True)
    for chunk in others:
        indices = np.searchsorted(ids, chunk.ids)
        overlap = has_value[indices]
        _assign_rows(merged, indices[~overlap], taken(chunk.values, ~overlap))
        if overlap.any():
            _assign_rows(
                merged,
                indices[overlap],
                merge(taken(merged, indices[overlap]), taken(chunk.values, overlap)),
            )
        has_value[indices] = True
    chunks[:] = [_ColumnChunk(largest.origin, ids, merged)]
    return merged


def _allocate_zeros(rows: int, template: Values) -> Values:
    if isinstance(template, dict):
        return {
            name: _allocate_zeros(rows, column) for name, column in template.items()
        }
    return np.zeros((rows, *template.shape[1:]), template.dtype)


def _assign_rows(target: Values, places: np.ndarray, values: Values) -> None:
    if isinstance(target, dict):
        for name, column in target.items():
            _assign_rows(column, places, values[name])
    else:
        target[places] = values
