"""A model's layers as vector table transformations, chained over the edge table of one graph."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from hostweave.models.aggregates import vector_sum
from hostweave.models.architecture import Model
from hostweave.models.blocks import Blocks, BlockTable
from hostweave.models.dense import Moments, ParallelUpdates
from hostweave.models.edge_table import EdgeTable, PartSizes
from hostweave.models.layers import Dense, NeighbourSequence
from hostweave.models.lstm import Lstm
from hostweave.models.passes import Gradient, Pass, StepResult, Table, chain_steps
from hostweave.models.pooling import (
    Pooling,
    ParallelPooling,
    pool,
    pool_backward,
    pool_blocks,
)
from hostweave.models.recurrence import Recurrence
from hostweave.models.vectors import Tensors, Vectors, split_columns
from hostweave.operators.graph import HostGraph
from hostweave.scratch import reliable_checkpoint

Step = Callable[[Pass, Vectors], StepResult]

# Number of senders the LSTM aggregator processes per segment.
SEGMENT_SENDERS = 8192

_ELEMENT_TYPES = {"float32": "float", "float64": "double"}


@dataclass(frozen=True)
class LayerGroup:
    """One or more layers that run in parallel on slices of the same vectors and share their shuffles."""

    layers: Sequence[Dense]

    def apply(self, run: Pass, vectors: Vectors) -> StepResult:
        return chain_steps(vectors, partial(self.pool, run), partial(self.update, run))

    def pool(self, run: Pass, vectors: Vectors) -> StepResult:
        """Compute messages and aggregate them over the edges."""
        first = self.layers[0]
        poolings = [layer.pooling(run.dropout) for layer in self.layers]
        if isinstance(first, NeighbourSequence):
            return _pool_with_lstm(first.lstm, run, vectors)
        if poolings == [None]:
            return chain_steps(vectors)
        if len(poolings) == 1 and not first.pools_with_tensors:
            return _pool(poolings[0], run, vectors)
        message_fns = ParallelUpdates(
            [layer.offer(run.tensors) for layer in self.layers]
        )
        in_widths = [len(fn.bias) for fn in message_fns.members]
        widths = [layer.pooled_width for layer in self.layers]
        pooling = (
            ParallelPooling(members=poolings, in_widths=in_widths, widths=widths)
            if poolings[1:]
            else poolings[0]
        )
        tensors = {
            name: run.tensors[name] for layer in self.layers for name in layer.shapes()
        }
        mapper = partial(
            _collect_named_gradients,
            [partial(layer.offer_gradients, tensors) for layer in self.layers],
        )
        message_step = partial(run.per_host, updates=message_fns, named=mapper)
        if isinstance(vectors.table, DataFrame) and 2 * sum(in_widths) < sum(
            layer.in_width for layer in self.layers
        ):
            # Messages this narrow justify an extra shuffle: they are replicated to the partitions instead of the input.
            messages = run.edges.aligned(message_step(vectors)[0].computed())
            return _pool(pooling, run, Vectors(messages, vectors.element_type))
        return chain_steps(vectors, message_step, partial(_pool, pooling, run))

    def update(self, run: Pass, pooled: Vectors) -> StepResult:
        """Apply the per-host updates. In training, first run an aggregation to compute the batch norm statistics."""
        if run.training and self.layers[0].norm:
            moments = run.moments_of(self.results(run.tensors, pooled))
            widths = [layer.width for layer in self.layers]
            stats = np.vstack([moments.mean, moments.variance]) + np.zeros(sum(widths))
            for layer, (mean, variance) in zip(
                self.layers, split_columns(stats, widths)
            ):
                run.moments[layer.norm] = Moments(moments.rows, mean, variance)
        updates = [
            layer.update(run.tensors, run.dropout, run.moments.get(layer.norm))
            for layer in self.layers
        ]
        mapper = partial(
            _collect_named_gradients, [layer.update_gradients for layer in self.layers]
        )
        return run.per_host(pooled, ParallelUpdates(updates), mapper)

    def results(self, tensors: Tensors, pooled: Vectors) -> Vectors:
        """Return the layers' linear outputs before normalisation."""
        updates = ParallelUpdates([layer.update(tensors) for layer in self.layers])
        return pooled.then(lambda matrix, _: updates.linear(matrix))


@dataclass(frozen=True)
class Network:
    """The ``steps`` applied to a graph's host ``inputs``. If ``constant``, the first step has no parameters.

    Steps that only pool and update can run on block tables (``in_blocks``). If a later step regroups the hosts,
    ``groups`` holds the resulting block layout.
    """

    edges: EdgeTable
    inputs: Vectors
    steps: Sequence[Step]
    constant: bool = False
    in_blocks: bool = False
    groups: Blocks | None = None

    @classmethod
    def of(
        cls,
        graph: HostGraph,
        model: Model,
        precision: str = "float64",
        sizes: PartSizes = PartSizes(),
    ):
        """Build the network that computes the host embeddings."""
        (first, *rest), dtype = (
            map(LayerGroup, model.architecture.levels()),
            _ELEMENT_TYPES[precision],
        )
        edges = EdgeTable.of(graph, model.architecture.width(), sizes)
        num_stacks = len(first.layers)
        table = edges.aligned(
            graph.nodes.select(
                "node_id", model.inputs().cast(f"array<{dtype}>").alias("vector")
            )
        )
        inputs = Vectors(table, dtype).then(
            lambda matrix, _: np.tile(matrix, num_stacks)
        )
        steps = [first.pool, first.update, *(group.apply for group in rest)]
        constant = not any(layer.pools_with_tensors for layer in first.layers)
        return cls(
            edges,
            inputs,
            steps,
            constant,
            in_blocks=not isinstance(first.layers[0], NeighbourSequence),
        )

    def prepared(self) -> "Network":
        """Materialize the inputs for repeated passes, precomputing the first pooling if it has no parameters."""
        inputs, steps = self.inputs, self.steps
        if isinstance(inputs.table, BlockTable):
            return self
        if self.constant:
            inputs = steps[0](Pass(self.edges, {}), inputs)[0]
            steps = steps[1:]
        if self.in_blocks:
            materialized = Blocks.of(self.edges).packed(inputs.table)
        else:
            materialized = reliable_checkpoint(
                inputs.table.sortWithinPartitions("node_id")
            )
        return replace(
            self,
            inputs=replace(inputs, table=materialized),
            steps=steps,
            constant=False,
        )

    def beside_outputs(self, table: DataFrame) -> Table:
        """Materialize a table keyed by ``node_id`` so it joins this prepared network's outputs without a shuffle."""
        aligned = self.edges.aligned(table)
        return (
            (self.groups or self.inputs.table.blocks).packed(aligned)
            if self.in_blocks
            else reliable_checkpoint(aligned)
        )

    def with_step(self, step: Step) -> "Network":
        return replace(self, steps=[*self.steps, step])

    def apply(self, run: Pass) -> StepResult:
        return chain_steps(self.inputs, *(partial(step, run) for step in self.steps))


def _pool(pooling: Pooling, run: Pass, vectors: Vectors) -> StepResult:
    """Pool vectors over the edges. Only block tables support the backward pass."""
    if isinstance(vectors.table, DataFrame):
        return pool(run.edges, vectors, pooling), None
    backward = partial(pool_backward, vectors, pooling, run.cleanup)
    return run.across_hosts(
        vectors, pool_blocks(vectors, pooling, run.cleanup), backward
    )


def _collect_named_gradients(
    mappers: Sequence[Callable[[Tensors], Tensors]], gradients: Sequence[Tensors]
) -> Tensors:
    return {
        name: tensor
        for mapper, grads in zip(mappers, gradients)
        for name, tensor in mapper(grads).items()
    }


def _pool_with_lstm(lstm: Lstm, run: Pass, vectors: Vectors) -> StepResult:
    """Concatenate each host's vector with the final LSTM output over its senders, or with zeros if it has none."""
    edges = run.edges
    width = lstm.width
    array_type = f"array<{vectors.element_type}>"
    hosts = reliable_checkpoint(edges.aligned(vectors.computed()))
    sender_order = edges.sender_order()
    recurrence = Recurrence.of((lstm,), run.tensors, SEGMENT_SENDERS)
    replicas = hosts.join(edges.routes["senders"], "node_id").repartition(
        "part", "node_id"
    )
    segments = recurrence.segments(sender_order.join(replicas, ["part", "node_id"]))
    last_outputs = recurrence.last_outputs(segments).selectExpr(
        "sequence AS node_id", "position", "vector AS last"
    )
    concat_expr = f"concat(vector, cast(coalesce(last, array_repeat(0D, {width})) AS {array_type})) AS vector"

    def backward(gradient: Gradient) -> DataFrame:
        d_pooled = reliable_checkpoint(gradient.computed("position"))
        d_last = d_pooled.selectExpr(
            "node_id AS sequence",
            "position",
            f"slice(vector, -{width}, {width}) AS vector",
        )
        d_steps, d_params = recurrence.backward(
            segments, d_last.filter("position IS NOT NULL"), edges.parts
        )
        run.sums.update(d_params)
        d_senders = d_steps.join(sender_order, ["sequence", "position"]).select(
            "node_id", "vector"
        )
        partials = d_senders.union(
            d_pooled.selectExpr("node_id", f"slice(vector, 1, {width})")
        )
        return partials.groupBy("node_id").agg(
            vector_sum().cast(array_type).alias("gradient")
        )

    pooled = hosts.join(last_outputs, "node_id", "left").selectExpr(
        "node_id", concat_expr, "position"
    )
    return run.across_hosts(vectors, Vectors(pooled, vectors.element_type), backward)
