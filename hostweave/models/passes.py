"""One run of a model over a graph, and the two kinds of step that it consists of.

A step gives its vectors and a *backward* function, which turns their gradient into that of the step's input.
"""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hostweave.models.aggregates import batch_moments
from hostweave.models.blocks import BlockTable
from hostweave.models.dense import Moments, ParallelUpdates
from hostweave.models.dropout import Dropout
from hostweave.models.edge_table import EdgeTable
from hostweave.models.vectors import (
    Rows,
    Tensors,
    Vectors,
    once_per_batch,
    sum_tensors,
    to_numpy,
)

SumKernel = Callable[[Rows], Tensors]
Table = DataFrame | BlockTable


@dataclass(frozen=True)
class Gradient(Vectors):
    """The gradient of some vectors. Its table has the columns of theirs too.

    Sums that nothing waits for are ``pending``: they are taken with the next aggregate over this table.
    """

    pending: tuple[SumKernel, ...] = ()


StepResult = tuple[Vectors, Callable[[Gradient], Gradient]]


@dataclass
class Pass:
    """A ``training`` pass normalises with the ``moments`` of the graph at hand and keeps the tables that it makes.

    Going backward leaves the gradient of every tensor under its name in ``sums``.
    """

    edges: EdgeTable
    tensors: Tensors
    training: bool = False
    dropout: Dropout = Dropout()
    moments: dict[str, Moments] = field(default_factory=dict)
    sums: dict = field(default_factory=dict)
    cleanup: ExitStack = field(default_factory=ExitStack)

    def across_hosts(
        self, inputs: Vectors, outputs: Vectors, backward: Callable[[Gradient], Table]
    ) -> StepResult:
        """The step whose ``outputs`` are a new table. ``backward`` gives the ``gradient`` of each of the inputs."""

        def beside_inputs(gradient: Gradient) -> Gradient:
            self.add_up(gradient)
            table = self._kept(backward(gradient)).join(inputs.table, "node_id")
            return Gradient(table, inputs.element_type, itemgetter("gradient"))

        return (
            replace(outputs, table=self._kept(outputs.table))
            if self.training
            else outputs
        ), beside_inputs

    def per_host(
        self,
        inputs: Vectors,
        updates: ParallelUpdates,
        named: Callable[[list[Tensors]], Tensors],
    ) -> StepResult:
        """The step that applies ``updates``. ``named`` turns their gradients into those of the model's tensors."""
        read = inputs.read

        def backward(gradient: Gradient) -> Gradient:
            read_gradient, sums = gradient.read, {}

            def summands(rows: Rows) -> Tensors:
                return updates.sums(read(rows), rows["node_id"], read_gradient(rows))

            @once_per_batch
            def of_inputs(rows: Rows) -> np.ndarray:
                return updates.backward(
                    read(rows), rows["node_id"], read_gradient(rows), sums
                )

            if any(update.norm for update in updates.members):
                pending, sums = (), self.add_up(gradient, summands)
                self.sums = _sum_partials(
                    [self.sums, named(updates.gradients(sums)) if sums else {}]
                )
            else:
                pending = (
                    *gradient.pending,
                    lambda rows: named(updates.gradients(summands(rows))),
                )
            return replace(gradient, read=of_inputs, pending=pending)

        return (
            inputs.then(lambda matrix, rows: updates.outputs(matrix, rows["node_id"])),
            backward,
        )

    def add_up(self, gradient: Gradient, awaited: SumKernel | None = None) -> Tensors:
        """Take the pending sums of a gradient, and in the same aggregate any that are ``awaited``."""
        kernels = [*gradient.pending, *filter(None, [awaited])]

        def summands(rows: Rows) -> Tensors:
            return _sum_partials(kernel(rows) for kernel in kernels)

        def of_batch(batch: pa.RecordBatch) -> Tensors:
            return summands(to_numpy(batch.to_struct_array()))

        if not kernels:
            return {}
        if isinstance(gradient.table, BlockTable):
            totals = gradient.table.reduced(
                summands, _accumulate_float64, {}, self.cleanup
            )
        else:
            totals = sum_tensors(gradient.table, of_batch, self.edges.parts)
        self.sums = _sum_partials([self.sums, totals])
        return totals

    def moments_of(self, vectors: Vectors) -> Moments:
        if not isinstance(vectors.table, BlockTable):
            return batch_moments(vectors.computed())
        read, empty = vectors.read, Moments(0, 0.0, 1.0)
        return vectors.table.reduced(
            lambda rows: Moments.of(read(rows)),
            Moments.together_with,
            empty,
            self.cleanup,
        )

    def close(self) -> None:
        """Free the cached tables and the shuffle files behind them, which outlast the queries that made them."""
        self.cleanup.close()

    def _kept(self, table: Table) -> Table:
        """Cached in the order in which joins read it. A lost partition is computed again from the stored graph."""
        if isinstance(table, BlockTable):
            return table
        self.cleanup.callback(
            _release_cached, kept := table.sortWithinPartitions("node_id").persist()
        )
        return kept


def _release_cached(cached: DataFrame) -> None:
    lineage = cached.rdd
    # Only dependencies that have been looked up are cleaned, and counting partitions looks them up.
    lineage.getNumPartitions()
    cached.unpersist()
    lineage.cleanShuffleDependencies()


def _accumulate_float64(totals: Tensors, share: Tensors) -> Tensors:
    return {
        **totals,
        **{
            name: np.add(totals.get(name, 0), flat, dtype=np.float64)
            for name, flat in share.items()
        },
    }


def _sum_partials(shares: Iterable[Tensors]) -> dict[str, np.ndarray]:
    """Flat totals by name. A tensor that has a part in two steps gets a share of its gradient from each."""
    totals = {}
    for share in shares:
        for name, tensor in share.items():
            totals[name] = (
                totals[name] + np.ravel(tensor) if name in totals else np.ravel(tensor)
            )
    return totals


def chain_steps(
    vectors: Vectors, *steps: Callable[[Vectors], StepResult]
) -> StepResult:
    """Several steps as one."""
    steps_back = []
    for step in steps:
        vectors, step_back = step(vectors)
        steps_back.append(step_back)

    def backward(gradient: Gradient) -> Gradient:
        for step_back in reversed(steps_back):
            gradient = step_back(gradient)
        return gradient

    return vectors, backward
