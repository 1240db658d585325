"""Distributed LSTM forward and backward passes over sequences of any length, without collecting one in a single task.

Sequences are split into *segments*, one row each, which run in parallel starting from a zero state. A segment is
recomputed whenever its predecessor's final state changes. At convergence, every segment has the same initial state as
in a sequential run. Because an LSTM forgets old inputs, the number of iterations depends on its effective memory
rather than the sequence length. Each iteration finalises at least one more segment, so the result is exact regardless.
State gradients are propagated between segments in the same way, in reverse.

The input is a table of time steps: a ``sequence``, its ``length``, a zero-based ``position``, and a ``vector``.
Training reads one sequence many times, so it stores the segments as blocks to make each iteration a single stage.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hostweave.models.blocks import BlockTable
from hostweave.models.dropout import Dropout
from hostweave.models.lstm import Lstm
from hostweave.models.vectors import Rows, Tensors, sum_tensors, to_arrow, to_numpy
from hostweave.scratch import reliable_checkpoint, release, ship_package, staged

_SEGMENT_KEYS = ["sequence", "segment"]

# State differences below this tolerance are within the floating-point error caused by summation order.
_TOLERANCE = 1e-13
_STATE_CHANGED_SQL = f"exists(zip_with(state, handed, (a, b) -> abs(a - b) > {_TOLERANCE} * (1 + abs(b))), differs -> differs)"


@dataclass(frozen=True)
class Recurrence:
    """Stacked LSTMs and their parameter tensors, with ``dropout`` between layers."""

    lstms: tuple[Lstm, ...]
    tensors: Tensors
    segment_steps: int
    dropout: Dropout

    @classmethod
    def of(
        cls,
        lstms: tuple[Lstm, ...],
        tensors: Tensors,
        segment_steps: int,
        dropout: Dropout = Dropout(),
    ):
        """Build from a model's tensors, always using doubles because states are compared across iterations."""
        lstm_tensors = {
            name: tensors[name].astype(np.float64)
            for lstm in lstms
            for name in lstm.shapes()
        }
        return cls(lstms, lstm_tensors, segment_steps, dropout)

    def segments(self, steps: DataFrame) -> DataFrame:
        """Return one row per ``sequence`` and ``segment``, with its ``inputs`` and initial state (``start``)."""
        ship_package(steps.sparkSession)
        segments = self._cut(steps).agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(position, vector))).vector) AS inputs"
            ),
            F.expr("max(position) + 1 < max(length) AS is_continued"),
        )
        return self._handed_on(
            reliable_checkpoint(segments),
            "start",
            "is_continued",
            1,
            lambda run: run.ends,
        )

    def outputs(self, segments: DataFrame) -> DataFrame:
        """Return the top LSTM's output ``vector`` for every ``sequence`` and ``position``."""
        return self._per_step(segments, lambda run: (slice(None), run.outputs))

    def last_outputs(self, segments: DataFrame) -> DataFrame:
        """Return ``outputs`` for only the last position of each sequence."""
        return self._per_step(
            segments.filter("NOT is_continued"),
            lambda run: (np.cumsum(run.lengths) - 1, run.outputs),
        )

    def backward(
        self, segments: DataFrame, gradients: DataFrame, num_partitions: int
    ) -> tuple[DataFrame, Tensors]:
        """Compute the gradients of all input steps and parameters from the gradients of a subset of ``outputs``."""
        d_outputs = self._cut(gradients).agg(
            F.expr("collect_list(struct(position, vector)) AS owed")
        )
        with_gradients = reliable_checkpoint(
            segments.join(d_outputs, _SEGMENT_KEYS, "left")
        )
        converged = self._handed_on(
            with_gradients,
            "owed_at_end",
            "segment > 0",
            -1,
            lambda run: run.backward()[1],
        )
        d_steps = self._per_step(
            converged, lambda run: (slice(None), run.backward()[0])
        )
        return d_steps, sum_tensors(
            converged, lambda batch: _Run(self, batch).backward()[2], num_partitions
        )

    def _cut(self, steps: DataFrame) -> GroupedData:
        segment_sql = f"position div {self.segment_steps} AS segment"
        return steps.selectExpr(
            "* EXCEPT (vector)", segment_sql, "cast(vector AS array<double>)"
        ).groupBy(*_SEGMENT_KEYS)

    def _handed_on(
        self,
        segments: DataFrame,
        state_col: str,
        source_filter: str,
        offset: int,
        get_state: Callable,
    ) -> DataFrame:
        """Add ``state_col`` by propagating states between segments until they converge.

        Each segment matching ``source_filter`` passes its state to the one at ``segment + offset``.
        """

        def emit_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                target_segment = pc.add(batch["segment"], offset)
                state = to_arrow(get_state(_Run(self, batch)))
                yield pa.record_batch(
                    {
                        "sequence": batch["sequence"],
                        "segment": target_segment,
                        "handed": state,
                    }
                )

        zero_state = F.array_repeat(
            F.lit(0.0), sum(2 * lstm.width for lstm in self.lstms)
        )
        sources = segments.filter(source_filter)
        stale = sources.withColumn(state_col, zero_state)
        to_release = []
        states = stale.selectExpr(
            "sequence", f"segment + {offset} AS segment", f"{state_col} AS state"
        )
        while not stale.isEmpty():
            updates = stale.mapInArrow(
                emit_states, "sequence bigint, segment bigint, handed array<double>"
            )
            compared = states.join(updates, _SEGMENT_KEYS, "left").withColumn(
                "moved", F.expr(_STATE_CHANGED_SQL)
            )
            states = staged(
                compared.selectExpr(
                    *_SEGMENT_KEYS, "if(moved, handed, state) AS state", "moved"
                )
            )
            release(*to_release)
            changed = states.filter("moved").selectExpr(
                *_SEGMENT_KEYS, f"state AS {state_col}"
            )
            to_release = [states]
            stale = sources.join(changed, _SEGMENT_KEYS)
        if not to_release:
            return segments.withColumn(state_col, zero_state)
        with_states = segments.join(
            states.select(*_SEGMENT_KEYS, "state"), _SEGMENT_KEYS, "left"
        )
        return with_states.withColumn(state_col, F.coalesce("state", zero_state)).drop(
            "state"
        )

    def _per_step(self, segments: DataFrame, select_steps: Callable) -> DataFrame:
        def emit_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                indices, vectors = select_steps(run := _Run(self, batch))
                sequence_ids = batch["sequence"].to_numpy().repeat(run.lengths)
                columns = [
                    sequence_ids[indices],
                    run.positions[indices],
                    to_arrow(vectors[indices]),
                ]
                yield pa.record_batch(columns, ["sequence", "position", "vector"])

        return segments.mapInArrow(
            emit_steps, "sequence bigint, position bigint, vector array<double>"
        )


@dataclass(frozen=True)
class BlockSequence:
    """A sequence stored as one block per segment, with a ``step`` per position and the initial states in ``starts``.

    Each iteration collects one state per segment to the driver. Steps and their gradients stay in the blocks.
    """

    recurrence: Recurrence
    starts: np.ndarray

    @classmethod
    def of(
        cls, recurrence: Recurrence, steps: BlockTable, cleanup: ExitStack
    ) -> "BlockSequence":
        num_segments = steps.blocks.count
        sequence = cls(
            recurrence,
            np.zeros((num_segments, sum(2 * lstm.width for lstm in recurrence.lstms))),
        )
        for _ in range(num_segments - 1):
            final_states = steps.reduced_by_block(sequence._handed_on, or_, {}, cleanup)
            if (
                initial_states := _propagate_states(sequence.starts, final_states)
            ) is None:
                break
            sequence = cls(recurrence, initial_states)
        return sequence

    def outputs(self, rows: Rows) -> np.ndarray:
        """Return the top LSTM's output at every position of a block."""
        return self._run(rows).outputs

    def backward(
        self,
        steps: BlockTable,
        read_gradient: Callable[[Rows], np.ndarray],
        cleanup: ExitStack,
    ) -> tuple[Callable[[Rows], np.ndarray], Tensors]:
        """Backpropagate from ``outputs``; return a per-block input gradient function and the parameter gradients."""
        d_final_states = np.zeros_like(self.starts)

        def compute_gradients(rows: Rows) -> tuple[np.ndarray, np.ndarray, Tensors]:
            entries = pa.record_batch(
                {"position": rows["node_id"], "vector": to_arrow(read_gradient(rows))}
            )
            d_outputs = pa.ListArray.from_arrays(
                [0, len(entries)], entries.to_struct_array()
            )
            return self._run(
                rows,
                owed=d_outputs,
                owed_at_end=to_arrow(d_final_states[[self._segment(rows)]]),
            ).backward()

        def backpropagate_block(rows: Rows) -> tuple[dict, Tensors]:
            _, d_initial_states, d_tensors = compute_gradients(rows)
            return {self._segment(rows) - 1: d_initial_states[0]}, d_tensors

        def merge_gradients(left: tuple, right: tuple) -> tuple[dict, Tensors]:
            return left[0] | right[0], left[1] | {
                name: left[1].get(name, 0) + grad for name, grad in right[1].items()
            }

        while True:
            d_initial_states, d_tensors = steps.reduced_by_block(
                backpropagate_block, merge_gradients, ({}, {}), cleanup
            )
            if (updated := _propagate_states(d_final_states, d_initial_states)) is None:
                return lambda rows: compute_gradients(rows)[0], {
                    name: tensor.ravel() for name, tensor in d_tensors.items()
                }
            d_final_states = updated

    def _handed_on(self, rows: Rows) -> dict[int, np.ndarray]:
        return {self._segment(rows) + 1: self._run(rows).ends[0]}

    def _segment(self, rows: Rows) -> int:
        return int(rows["node_id"][0]) // self.recurrence.segment_steps

    def _run(self, rows: Rows, **owed: pa.Array) -> "_Run":
        segment = self._segment(rows)
        inputs = to_arrow(rows["step"].reshape(1, -1))
        columns = {
            "segment": [segment],
            "inputs": inputs,
            "start": to_arrow(self.starts[[segment]]),
            **owed,
        }
        return _Run(self.recurrence, pa.record_batch(columns))


def _propagate_states(
    states: np.ndarray, updates: dict[int, np.ndarray]
) -> np.ndarray | None:
    """Return all segment states with ``updates`` applied, or None if no state changed beyond the tolerance."""
    updated = np.array(
        [updates.get(segment, state) for segment, state in enumerate(states)]
    )
    return (
        updated
        if (abs(states - updated) > _TOLERANCE * (1 + abs(updated))).any()
        else None
    )


class _Run:
    """A forward pass over a batch of segments, holding the per-step ``outputs`` and the final states (``ends``)."""

    def __init__(self, recurrence: Recurrence, segments: pa.RecordBatch):
        lstms = recurrence.lstms
        self._tensors = recurrence.tensors
        self._segments = segments
        self.lengths = (
            pc.list_value_length(segments["inputs"]).to_numpy() // lstms[0].in_width
        )
        row_offsets = np.cumsum(self.lengths) - self.lengths
        self._shifts = (
            segments["segment"].to_numpy() * recurrence.segment_steps - row_offsets
        )
        self.positions = self._shifts.repeat(self.lengths) + np.arange(
            self.lengths.sum()
        )
        self._bounds = np.cumsum([2 * lstm.width for lstm in lstms[:-1]], dtype=int)
        self._traces = []
        final_states = []
        vectors = (
            pc.list_flatten(segments["inputs"])
            .to_numpy()
            .reshape(-1, lstms[0].in_width)
        )
        for lstm, initial_state in zip(
            lstms, np.hsplit(to_numpy(segments["start"]), self._bounds)
        ):
            dropout_mask = (
                recurrence.dropout.factors(lstm.name, vectors, self.positions)
                if final_states
                else 1.0
            )
            inputs = vectors * dropout_mask
            tape = [] if "owed" in segments.column_names else None
            vectors, final_state = lstm.forward(
                self._tensors, inputs, self.lengths, initial_state, tape
            )
            self._traces.append((lstm, inputs, tape, dropout_mask))
            final_states.append(final_state)
        self.outputs = vectors
        self.ends = np.hstack(final_states)

    def backward(self) -> tuple[np.ndarray, np.ndarray, Tensors]:
        """Return the gradients of the inputs, the initial states and the parameters."""
        gradient = np.zeros_like(self.outputs)
        d_outputs = self._segments["owed"]
        if len(entries := pc.list_flatten(d_outputs)):
            rows = (
                entries.field("position").to_numpy()
                - self._shifts[pc.list_parent_indices(d_outputs)]
            )
            gradient[rows] = to_numpy(entries.field("vector"))
        d_states = np.hsplit(to_numpy(self._segments["owed_at_end"]), self._bounds)
        d_tensors = {}
        for level, (lstm, inputs, tape, dropout_mask) in reversed(
            list(enumerate(self._traces))
        ):
            gradient, d_states[level], d_layer_tensors = lstm.backward(
                self._tensors, inputs, tape, gradient, d_states[level]
            )
            gradient = gradient * dropout_mask
            d_tensors = d_tensors | d_layer_tensors
        return gradient, np.hstack(d_states), d_tensors
