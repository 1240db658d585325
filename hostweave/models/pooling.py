"""Neighbor pooling for message passing: vector table transformations and their gradients.

Both the forward and backward passes are a cogroup with the stored edges followed by an aggregation. A kernel reduces
each edge partition to one partial result per host, and the aggregation merges them, so no task processes all edges of
a high-degree host. Training runs the same kernels on block tables, where only hosts that span multiple partitions are
shuffled and merged.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hostweave.models.blocks import BlockTable
from hostweave.models.dropout import Dropout
from hostweave.models.edge_table import EdgeTable, Part
from hostweave.models.vectors import (
    Rows,
    Vectors,
    array_add_sql,
    make_batched_reader,
    merge_partials,
    concat_columns,
    split_columns,
)

ATTENTION_SLOPE = 0.2


@dataclass(frozen=True)
class Pooling:
    """Base pooling that concatenates one weighted sum of sender vectors for each of the edge ``weights``."""

    weights: Sequence[str] = ("mean",)

    # Whether both kernels need the vectors of both edge endpoints. If False, the backward kernel needs neither.
    reads_both_ends = False

    def partial_type(self, element_type: str) -> str:
        return f"struct<vector: array<{element_type}>>"

    def merge(self, element_type: str, a: str, b: str) -> str:
        """Return the SQL expression that merges two partial results."""
        return f"struct({array_add_sql(f'{a}.vector', f'{b}.vector')} AS vector)"

    def combined(self, a: Rows, b: Rows) -> Rows:
        """Merge two partial results in NumPy, equivalent to ``merge``."""
        return {"vector": a["vector"] + b["vector"]}

    def partial(self, partition: Part, inputs: np.ndarray) -> Rows:
        """Compute the partial result for each receiver in an edge partition."""
        return {
            "vector": concat_columns(
                [partition.sums_under(name, inputs) for name in self.weights]
            )
        }

    def pooled(self, result: Rows) -> np.ndarray:
        """Extract the pooled vectors from a merged result."""
        return result["vector"]

    def remembered(self, result: Rows) -> Rows:
        """Select the fields of a merged result that ``backward`` needs."""
        return {}

    def backward(
        self,
        partition: Part,
        inputs: np.ndarray | None,
        result: Rows,
        gradient: np.ndarray,
    ) -> np.ndarray:
        """Compute a partition's partial sender gradients from its receivers' merged result and gradient."""
        grads_by_weight = zip(np.hsplit(gradient, len(self.weights)), self.weights)
        return sum(
            partition.reversed().sums_under(name, grad)
            for grad, name in grads_by_weight
        )


def pool(edges: EdgeTable, vectors: Vectors, pooling: Pooling) -> Vectors:
    """Aggregate each host's sender vectors with ``pooling``. The vector table must be ``aligned`` with the edges."""
    read = make_batched_reader(vectors.read)
    element_type = vectors.element_type

    def compute_partials(partition: Part, input_rows: Rows):
        return partition.receivers, pooling.partial(partition, read(input_rows))

    tables = {"hosts" if pooling.reads_both_ends else "senders": vectors.table}
    partials = edges.cogrouped(
        tables, compute_partials, pooling.partial_type(element_type)
    )
    results = merge_partials(
        partials,
        ["node_id"],
        pooling.merge(element_type, "a", "b"),
        edges.parts,
        "result",
    )
    return Vectors(results, element_type, lambda rows: pooling.pooled(rows["result"]))


def pooled_means(
    edges: EdgeTable, vectors: Vectors, pooling: Pooling, key: str
) -> DataFrame:
    """Return the number of ``hosts`` and the mean pooled ``vector`` for each graph in a series.

    ``key`` must be an integer column and ``pooling`` a weighted sum. This lets each partition pre-aggregate by graph,
    which avoids shuffling per-host results.
    """
    read = make_batched_reader(vectors.read)

    def compute_partial_sums(partition: Part, input_rows: Rows):
        graph_ids = np.empty(len(partition.receivers), np.int64)
        graph_ids[partition.dst] = partition.edges[key].to_numpy()
        order = np.argsort(graph_ids, kind="stable")
        keys, offsets = np.unique(graph_ids[order], return_index=True)
        # Count each host only once, in the partition that holds its self-loop.
        host_counts = np.bincount(partition.dst, partition.weights("own")[:, 0])
        results = np.column_stack(
            [host_counts, pooling.partial(partition, read(input_rows))["vector"]]
        )
        return keys, np.array(
            [results[rows].sum(axis=0) for rows in np.split(order, offsets[1:])]
        )

    partials = edges.cogrouped(
        {"senders": vectors.table}, compute_partial_sums, "array<double>"
    )
    return merge_partials(
        partials, ["node_id"], array_add_sql("a", "b"), edges.parts, "totals"
    ).selectExpr(
        f"node_id AS {key}",
        "bigint(totals[0]) AS hosts",
        "transform(slice(totals, 2, size(totals)), total -> total / totals[0]) AS vector",
    )


def pool_blocks(vectors: Vectors, pooling: Pooling, cleanup: ExitStack) -> Vectors:
    """Pool vectors stored in a ``BlockTable``, equivalent to ``pool``."""
    tables = {
        "hosts" if pooling.reads_both_ends else "senders": (
            vectors.table,
            make_batched_reader(vectors.read),
        )
    }
    blocks = vectors.table.blocks
    results = blocks.along_edges(
        tables, pooling.partial, "receivers", pooling.combined, "result", cleanup
    )
    return Vectors(
        results, vectors.element_type, lambda rows: pooling.pooled(rows["result"])
    )


def pool_backward(
    vectors: Vectors, pooling: Pooling, cleanup: ExitStack, gradient: Vectors
) -> BlockTable:
    """Compute the input gradients from an output ``gradient`` stored alongside the result of ``pool_blocks``."""
    read_gradient = make_batched_reader(gradient.read)
    input_side = "hosts" if pooling.reads_both_ends else "senders"

    def read_receiver_rows(rows: Rows) -> Rows:
        return {
            "result": pooling.remembered(rows["result"]),
            "gradient": read_gradient(rows),
        }

    def compute_partial_gradients(
        partition: Part, receiver_rows: Rows, inputs: np.ndarray | None = None
    ) -> np.ndarray:
        return pooling.backward(
            partition, inputs, receiver_rows["result"], receiver_rows["gradient"]
        )

    tables = {"receivers": (gradient.table, read_receiver_rows)}
    if pooling.reads_both_ends:
        tables["hosts"] = vectors.table, make_batched_reader(vectors.read)
    return vectors.table.blocks.along_edges(
        tables, compute_partial_gradients, input_side, np.add, "gradient", cleanup
    )


class MaxPooling(Pooling):
    """Concatenates a host's own vector with the element-wise maximum of its senders' (zeros if it has no senders).

    The gradient of each maximum flows to the argmax sender, stored in ``winners``. Ties go to the smallest id.
    """

    def partial_type(self, element_type):
        return f"struct<own: array<{element_type}>, peak: array<{element_type}>, winners: array<bigint>>"

    def merge(self, element_type, a, b):
        keep_a = f"{a}.peak[dim] > {b}.peak[dim] OR {a}.peak[dim] = {b}.peak[dim] AND id < {b}.winners[dim]"
        return f"""struct(
            {array_add_sql(f"{a}.own", f"{b}.own")} AS own,
            zip_with({a}.peak, {b}.peak, (x, y) -> greatest(x, y)) AS peak,
            transform({a}.winners, (id, dim) -> if({keep_a}, id, {b}.winners[dim])) AS winners
        )"""

    def combined(self, a, b):
        keep_a = (a["peak"] > b["peak"]) | (a["peak"] == b["peak"]) & (
            a["winners"] < b["winners"]
        )
        argmax_ids = np.where(keep_a, a["winners"], b["winners"])
        return {
            "own": a["own"] + b["own"],
            "peak": np.maximum(a["peak"], b["peak"]),
            "winners": argmax_ids,
        }

    def partial(self, partition, inputs):
        shape = (len(partition.receivers), inputs.shape[1])
        is_edge = partition.weights("mean")[:, 0] > 0
        max_values = np.empty(shape, inputs.dtype)
        argmax_ids = np.empty(shape, partition.senders.dtype)
        for rows, incoming in partition.incoming():
            messages, last = (
                inputs[senders := partition.src[incoming]],
                incoming.shape[1] - 1,
            )
            messages[~is_edge[incoming]] = -np.inf
            max_values[rows] = row_max = messages.max(axis=1)
            # The first sender with the maximum gets the highest rank. ``argmax`` is several times slower on this axis.
            ranks = (messages == row_max[:, None]) * np.arange(
                last, -1, -1, dtype=np.min_scalar_type(last)
            )[:, None]
            row_ends = np.arange(last, senders.size, last + 1)[:, None]
            argmax_ids[rows] = partition.senders[senders].take(
                row_ends - ranks.max(axis=1)
            )
        return {
            "own": partition.sums_under("own", inputs),
            "peak": max_values,
            "winners": argmax_ids,
        }

    def pooled(self, result):
        return np.hstack(
            [result["own"], np.where(np.isneginf(result["peak"]), 0, result["peak"])]
        )

    def remembered(self, result):
        return {"winners": result["winners"]}

    def backward(self, partition, inputs, result, gradient):
        (d_self, d_max), transposed, is_edge = (
            np.hsplit(gradient, 2),
            partition.reversed(),
            partition.weights("mean") > 0,
        )
        d_inputs = transposed.sums_under("own", d_self)
        for rows, outgoing in transposed.incoming():
            is_argmax = is_edge[outgoing] & (
                result["winners"][partition.dst[outgoing]]
                == partition.senders[rows, None, None]
            )
            d_inputs[rows] += (d_max[partition.dst[outgoing]] * is_argmax).sum(axis=1)
        return d_inputs


@dataclass(frozen=True, kw_only=True)
class SoftmaxPooling(Pooling):
    """Multi-head attention pooling: the softmax-weighted mean of a host's own values and its senders' values.

    Each input vector holds the host's per-head receiver scores, its per-head sender scores, and its values by head.
    Each partition returns the weighted mean over its edges and the log-sum-exp of their scores (``log_total``), which
    is enough to recover the exact softmax over all edges.
    """

    heads: int = 1
    dropout: Dropout = Dropout()
    site: str = ""

    reads_both_ends = True

    def partial_type(self, element_type):
        return (
            f"struct<vector: array<{element_type}>, log_total: array<{element_type}>>"
        )

    def merge(self, element_type, a, b):
        log_totals = f"{a}.log_total, {b}.log_total"
        width = f"(size({a}.vector) div {self.heads})"
        a_weights = (
            f"zip_with({log_totals}, (x, y) -> {element_type}(1 / (1 + exp(y - x))))"
        )
        means = ", ".join(
            f"slice({side}.vector, head * {width} + 1, {width})" for side in (a, b)
        )
        return f"""struct(
            flatten(transform({a_weights}, (share, head) -> zip_with({means}, (x, y) -> y + share * (x - y)))) AS vector,
            zip_with({log_totals}, (x, y) -> {element_type}(greatest(x, y) + log1p(exp(-abs(x - y))))) AS log_total
        )"""

    def combined(self, a, b):
        log_total = np.logaddexp(a["log_total"], b["log_total"])
        a_weights = np.exp(a["log_total"] - log_total).repeat(
            a["vector"].shape[1] // self.heads, axis=1
        )
        return {
            "vector": b["vector"] + a_weights * (a["vector"] - b["vector"]),
            "log_total": log_total,
        }

    def remembered(self, result):
        return result

    def partial(self, partition, inputs):
        values, scores, dropout_mask = self._edge_scores(partition, inputs)
        log_total = np.empty((len(partition.receivers), self.heads), inputs.dtype)
        for rows, incoming in partition.incoming():
            max_score = scores[incoming].max(axis=1)
            log_total[rows] = max_score + np.log(
                np.exp(scores[incoming] - max_score[:, None]).sum(axis=1)
            )
        return {
            "vector": partition.sums(
                values, np.exp(scores - log_total[partition.dst]) * dropout_mask
            ),
            "log_total": log_total,
        }

    def backward(self, partition, inputs, result, gradient):
        values, scores, dropout_mask = self._edge_scores(partition, inputs)
        attention = np.exp(scores - result["log_total"][partition.dst])
        d_attention = np.empty_like(scores)
        for rows, incoming in partition.incoming():
            messages = (
                values[partition.src[incoming]]
                .reshape(*incoming.shape, self.heads, -1)
                .swapaxes(1, 2)
            )
            d_attention[incoming] = (
                messages @ gradient[rows].reshape(len(rows), self.heads, -1, 1)
            )[..., 0].swapaxes(1, 2)
        mean_d_attention = (
            (gradient * result["vector"])
            .reshape(len(gradient), self.heads, -1)
            .sum(axis=2)
        )
        d_scores = (
            attention
            * (dropout_mask * d_attention - mean_d_attention[partition.dst])
            * np.where(scores < 0, ATTENTION_SLOPE, 1)
        )
        endpoints = (
            np.searchsorted(partition.senders, partition.receivers)[partition.dst],
            partition.src,
        )
        d_host_scores = [
            np.bincount(endpoint, d_head, len(inputs)).astype(inputs.dtype)
            for endpoint in endpoints
            for d_head in d_scores.T
        ]
        return np.column_stack(
            [
                *d_host_scores,
                partition.reversed().sums(gradient, attention * dropout_mask),
            ]
        )

    def _edge_scores(
        self, partition: Part, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
        """Return the host values, plus the attention score and scaled dropout mask for each edge and head."""
        receiver_scores, sender_scores, values = np.hsplit(
            inputs, [self.heads, 2 * self.heads]
        )
        scores = (
            sender_scores[partition.src]
            + receiver_scores[
                np.searchsorted(partition.senders, partition.receivers)[partition.dst]
            ]
        )
        dropout_mask = self.dropout.factors(
            self.site,
            scores,
            partition.senders[partition.src],
            partition.receivers[partition.dst],
        )
        return values, np.maximum(scores, ATTENTION_SLOPE * scores), dropout_mask


@dataclass(frozen=True, kw_only=True)
class ParallelPooling(Pooling):
    """Runs several poolings with shared shuffles. Each maps its ``in_widths`` slice to its ``widths`` slice."""

    members: Sequence[Pooling]
    in_widths: Sequence[int]
    widths: Sequence[int]

    reads_both_ends = True

    def partial_type(self, element_type):
        return f"struct<{', '.join(f'{name}: {member.partial_type(element_type)}' for name, member in self._named())}>"

    def merge(self, element_type, a, b):
        fields = (
            f"{member.merge(element_type, f'{a}.{name}', f'{b}.{name}')} AS {name}"
            for name, member in self._named()
        )
        return f"struct({', '.join(fields)})"

    def combined(self, a, b):
        return {
            name: member.combined(a[name], b[name]) for name, member in self._named()
        }

    def remembered(self, result):
        return {name: member.remembered(result[name]) for name, member in self._named()}

    def partial(self, partition, inputs):
        return {
            name: member.partial(partition, member_inputs)
            for (name, member), member_inputs in zip(
                self._named(), split_columns(inputs, self.in_widths)
            )
        }

    def pooled(self, result):
        return np.hstack(
            [member.pooled(result[name]) for name, member in self._named()]
        )

    def backward(self, partition, inputs, result, gradient):
        member_slices = zip(
            self._named(),
            split_columns(inputs, self.in_widths),
            split_columns(gradient, self.widths),
        )
        return np.hstack(
            [
                member.backward(partition, member_inputs, result[name], grad)
                for (name, member), member_inputs, grad in member_slices
            ]
        )

    def _named(self) -> list[tuple[str, Pooling]]:
        return [
            (f"member_{index}", member) for index, member in enumerate(self.members)
        ]
