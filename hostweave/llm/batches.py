"""Running NumPy and Arrow code inside tasks, on portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from hostweave.scratch import ship_package

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Sequence]


def map_batches(
    frame: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields arrays by column name. Columns that it leaves out are null."""
    ship_package(frame.sparkSession)
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            if rows := len(next(iter(columns.values()))):
                arrays = [
                    _to_arrow_array(columns.get(field.name), field.type, rows)
                    for field in fields
                ]
                yield pa.record_batch(arrays, schema=fields)

    run.__name__ = getattr(work, "func", work).__name__.lstrip("_")
    return frame.mapInArrow(run, schema)


def _to_arrow_array(values: Sequence | None, kind: pa.DataType, rows: int) -> pa.Array:
    if values is None:
        return pa.nulls(rows, kind)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def apply_row_udf(function: Callable, result_type: str, *arguments: Column) -> Column:
    """A column of ``function`` applied to each row's arguments, which travel in Arrow batches."""
    ship_package(SparkSession.active())
    kind = to_arrow_type(DataType.fromDDL(result_type))

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(cell.as_py() for cell in row)) for row in zip(*columns)], kind
        )

    run.__name__ = getattr(function, "func", function).__name__.lstrip("_")
    return F.arrow_udf(run, result_type)(*arguments)


def binary_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array end to end, without a copy, and the offsets at which its values begin and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of a NumPy array between consecutive offsets, as a binary array over the same memory."""
    bounds = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds.buffers()[1], pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items that each span about ``size``, or one item where that is more."""
    firsts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*firsts.tolist(), len(offsets) - 1])


def iter_text_blocks(
    batches: Batches, block_bytes: int, chunk_bytes: int = 1 << 18
) -> Iterator[pa.Table]:
    """Regroup documents into tables of about ``block_bytes``, made of chunks that fit the processor's cache."""
    chunks, size = [], 0
    for batch in batches:
        # Every row counts for a few bytes, so that empty texts cannot make a block endless.
        offsets = binary_to_buffers(batch["text"])[1] + 16 * np.arange(
            batch.num_rows + 1
        )
        for first, end in iter_chunk_ranges(offsets, min(chunk_bytes, block_bytes)):
            chunks.append(batch[first:end])
            size += offsets[end] - offsets[first]
            if size >= block_bytes:
                yield pa.Table.from_batches(chunks)
                chunks, size = [], 0
    if chunks:
        yield pa.Table.from_batches(chunks)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where the runs of equal keys begin, and where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut sorted batches so that none ends inside a group. Each comes with the offsets of its groups."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        rest = batch[offsets[-2] :]
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])
