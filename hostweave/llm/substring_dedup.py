"""Exact substring deduplication using a distributed sparse suffix array (based on Lee et al. 2022).

A *window* is a substring of the minimum length. Its *anchor* is its minimizer, the inner substring with the smallest
hash. Equal windows have the same anchor at the same offset, so only suffixes that start at anchors need sorting. A
*segment* is a run of consecutive windows that share an anchor.

1. Count anchors by hash and discard the segments whose anchor occurs only once.
2. Group the remaining segments by anchor. Each task sorts the suffixes that start at the anchor, and also the reversed
   text before it. Two windows are equal if their longest common extensions in both directions cover them.
3. Salt skewed anchors to split their segments across several groups. The first occurrence of each window in such a
   group is compared again in another pass, keyed by a longer part of its content, until no key is skewed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hostweave.llm.batches import (
    Batches,
    Columns,
    binary_to_buffers,
    map_batches,
    run_offsets,
    iter_text_blocks,
    rebatch_by_group,
)
from hostweave.llm.documents import doc_id, order_id, row_hash, text_bytes
from hostweave.llm.hashing import (
    GOLDEN_GAMMA,
    sliding_uint64,
    sliding_minimum,
    substring_hashes,
)
from hostweave.llm.shuffling import stored
from hostweave.llm.suffix_sort import sort_suffixes
from hostweave.operators.reshaping import union_by_name
from hostweave.scratch import broadcast_if_small

MIN_BYTES = 100
MAX_GROUP_SEGMENTS = 1024

_ANCHOR_BYTES = 32
_POSITION_BITS = 16
_BLOCK_BYTES = 16 << 20
_DOCUMENT_KEYS = ["order_id", "row_hash"]
# Rows with content are segments, with the anchor ``lead`` bytes after ``start``. Rows without are spans to remove.
_SEGMENT_SCHEMA = "order_id bigint, row_hash bigint, start int, end int, lead int, key bigint, content binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class _WindowSettings:
    length: int

    @property
    def anchor(self) -> int:
        return min(_ANCHOR_BYTES, self.length // 2)

    @property
    def offsets(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.anchor + 1


class _Segments(NamedTuple):
    """Segments as parallel arrays. Positions are relative to the start of the text in ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lead: np.ndarray
    key: np.ndarray


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    group_pieces: int = MAX_GROUP_SEGMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed byte ``spans`` and remaining bytes (``kept``).

    A byte of the UTF-8 text is removed if it is covered by a substring of ``min_bytes`` that also starts earlier in the
    same document or in one with a smaller id. Substrings are matched against the original input and never cross
    documents, and a span may end inside a character. Null, empty and shorter texts have nothing removed. Rows with a
    null id sort last, rows that share an id are ordered by a hash, and exact duplicate rows are treated as one document
    and get the same result.
    """
    if min_bytes < 2 or group_pieces < 2:
        raise ValueError(
            "A repeat needs at least two bytes, and a group at least two pieces"
        )
    windows = _WindowSettings(min_bytes)
    texts = documents.select(doc_id(), order_id(), row_hash(documents), text_bytes())
    eligible_texts = texts.drop("doc_id").filter(F.length("text") >= min_bytes)
    candidates = eligible_texts.dropDuplicates(_DOCUMENT_KEYS).join(
        stored(_find_repeated_anchors(eligible_texts, windows)), _DOCUMENT_KEYS
    )
    pass_results = [
        stored(
            map_batches(
                candidates, partial(_extract_segments, windows=windows), _SEGMENT_SCHEMA
            )
        )
    ]
    for pass_number in count(1):
        segments = pass_results[-1].filter("key IS NOT NULL")
        skewed_keys = stored(
            segments.groupBy("key").count().filter(F.col("count") > group_pieces)
        )
        num_salts = F.coalesce(F.ceil(F.col("count") / group_pieces), F.lit(1))
        salted = segments.join(
            broadcast_if_small(skewed_keys), "key", "left"
        ).withColumns(
            {
                "salt": F.pmod(
                    F.xxhash64("row_hash", "start", F.lit(pass_number)), num_salts
                ),
                "is_crowded": num_salts > 1,
            }
        )
        partitioned = salted.drop("count").repartition("key", "salt")
        partitioned = partitioned.sortWithinPartitions(
            "key", "salt", *_DOCUMENT_KEYS, F.col("start") + F.col("lead")
        )
        compare = partial(
            _compare_segments,
            windows=windows,
            band=max(windows.offsets >> 2 * pass_number, 1),
        )
        pass_results.append(stored(map_batches(partitioned, compare, _SEGMENT_SCHEMA)))
        if skewed_keys.isEmpty():
            break
    spans = union_by_name(
        result.filter("key IS NULL").select(*_DOCUMENT_KEYS, "start", "end")
        for result in pass_results
    )
    spans_by_document = spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return map_batches(
        texts.join(spans_by_document, _DOCUMENT_KEYS, "left").drop(*_DOCUMENT_KEYS),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_repeated_anchors(texts: DataFrame, windows: _WindowSettings) -> DataFrame:
    """Return each document's anchor ``keys`` that occur more than once in the corpus."""
    schema = "order_id bigint, row_hash bigint, key bigint, is_witness boolean, is_repeated boolean"
    # Sort so that a retried task builds the same blocks.
    anchors = map_batches(
        texts.sortWithinPartitions(*_DOCUMENT_KEYS),
        partial(_extract_anchors, windows=windows),
        schema,
    )
    # Only one representative row per block is partitioned by the anchor key. The block's other rows for that anchor
    # are already known to be repeats, so they are spread out to avoid skew.
    anchor_window_spec = Window.partitionBy(
        F.when(F.col("is_witness"), F.col("key")).otherwise(
            F.xxhash64("key", "row_hash")
        )
    )
    with_counts = anchors.withColumn("holders", F.count("*").over(anchor_window_spec))
    return (
        with_counts.filter("is_repeated OR holders > 1")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_list("key").alias("keys"))
    )


def _iter_segments(texts: pa.Array, windows: _WindowSettings) -> Iterator[_Segments]:
    """Yield all segments of the texts, processing one bounded chunk of bytes at a time."""
    data, offsets = binary_to_buffers(texts)
    positions = np.arange(2**_POSITION_BITS + windows.length, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    for chunk_start in range(0, len(data) - windows.length + 1, 2**_POSITION_BITS):
        packed_bytes = sliding_uint64(
            data[
                chunk_start : chunk_start + 2**_POSITION_BITS + windows.length - 1
            ].tobytes()
        )
        hashes = packed_bytes[: len(packed_bytes) - windows.anchor + 1] * (
            GOLDEN_GAMMA << 8 * max(8 - windows.anchor, 0)
        )
        minimizers = sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], windows.offsets
        )
        run_bounds = run_offsets(minimizers)
        anchor = (minimizers[run_bounds[:-1]] & position_mask).astype(np.int64)
        row = np.searchsorted(offsets, chunk_start + anchor, side="right") - 1
        shift = chunk_start - offsets[row]
        start = np.maximum(run_bounds[:-1] + shift, 0)
        end = np.minimum(
            run_bounds[1:] + shift + windows.length - 1, offsets[row + 1] - offsets[row]
        )
        key = substring_hashes(packed_bytes, anchor, windows.anchor).view(np.int64)
        has_window = end - start >= windows.length
        yield _Segments(
            *(
                column[has_window]
                for column in (row, start, end, anchor + shift - start, key)
            )
        )


def _take_document_keys(
    batch: pa.RecordBatch | pa.Table, rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[rows] for name in _DOCUMENT_KEYS}


def _extract_anchors(batches: Batches, windows: _WindowSettings) -> Iterator[Columns]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        segment_chunks = _iter_segments(block["text"].combine_chunks(), windows)
        partial_counts = [
            _sum_counts_by_key_and_row(
                segments.key, segments.row, np.ones(len(segments.key), np.int64)
            )
            for segments in segment_chunks
        ]
        key, row, counts = _sum_counts_by_key_and_row(
            *map(np.concatenate, zip(*partial_counts))
        )
        key_bounds = run_offsets(key)
        is_representative = np.zeros(len(key), bool)
        is_representative[key_bounds[:-1]] = True
        is_repeated = np.repeat(
            np.add.reduceat(counts, key_bounds[:-1]) > 1, np.diff(key_bounds)
        )
        # Rows compress better in document order.
        order = np.argsort(row)
        flags = {
            "is_witness": is_representative[order],
            "is_repeated": is_repeated[order],
        }
        yield {**_take_document_keys(block, row[order]), "key": key[order], **flags}


def _sum_counts_by_key_and_row(
    key: np.ndarray, row: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the counts for each (key, row) pair. ``row`` must be in ascending order; the result is sorted by key."""
    order = np.argsort(key, kind="stable")
    group_starts = run_offsets(key[order], row[order])[:-1]
    return (
        key[order[group_starts]],
        row[order[group_starts]],
        np.add.reduceat(counts[order], group_starts),
    )


def _extract_segments(batches: Batches, windows: _WindowSettings) -> Iterator[Columns]:
    """Yield the segments around repeated anchors. Later duplicates within a chunk are emitted directly as spans."""
    for batch in batches:
        texts, repeated_keys = batch["text"].to_pylist(), np.sort(
            batch["keys"].flatten().to_numpy()
        )
        document_rank = np.argsort(
            np.lexsort([batch[name].to_numpy() for name in reversed(_DOCUMENT_KEYS)])
        )
        for segments in _iter_segments(batch["text"], windows):
            is_repeated = (
                repeated_keys[
                    np.searchsorted(repeated_keys, segments.key) % len(repeated_keys)
                ]
                == segments.key
            )
            row, start, end, lead, key = (column[is_repeated] for column in segments)
            locations = zip(row.tolist(), start.tolist(), end.tolist())
            content = pa.array(
                [texts[i][begin:stop] for i, begin, stop in locations], pa.binary()
            )
            corpus_order = np.lexsort([start, document_rank[row]])
            _, first_indices = np.unique(
                content.dictionary_encode().indices.to_numpy()[corpus_order],
                return_index=True,
            )
            is_first = np.zeros(len(row), bool)
            is_first[corpus_order[first_indices]] = True
            unique_segments = {
                "start": start[is_first],
                "end": end[is_first],
                "lead": lead[is_first],
                "key": key[is_first],
            }
            yield {
                **_take_document_keys(batch, row[is_first]),
                **unique_segments,
                "content": content.filter(is_first),
            }
            row, start, end = _merge_spans(
                row[~is_first], start[~is_first], end[~is_first]
            )
            yield {**_take_document_keys(batch, row), "start": start, "end": end}


def _merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them in sorted order."""
    starts = np.sort(row << 32 | start)
    ends = np.sort(row << 32 | end)
    is_boundary = np.ones(len(row) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _compare_segments(
    batches: Batches, windows: _WindowSettings, band: int
) -> Iterator[Columns]:
    """Yield spans for windows repeated within their group, and new segments for windows that need another pass."""
    for batch, group_offsets in rebatch_by_group(batches, ["key", "salt"]):
        is_window, is_repeat = _find_repeated_windows(batch, group_offsets, windows)
        anchor = batch["start"].to_numpy() + batch["lead"].to_numpy()
        # Every window in a segment contains its anchor, so any subset of them covers one contiguous span.
        row, min_offset, max_offset = _find_row_extents(is_repeat)
        span = {
            "start": anchor[row] - max_offset,
            "end": anchor[row] - min_offset + windows.length,
        }
        yield _take_document_keys(batch, row) | span
        is_unresolved = (
            is_window
            & ~is_repeat
            & batch["is_crowded"].to_numpy(zero_copy_only=False)[:, None]
        )
        if is_unresolved.any():
            yield from _split_into_bands(batch, is_unresolved, windows, band)


def _find_repeated_windows(
    segments: pa.RecordBatch, group_offsets: np.ndarray, windows: _WindowSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return two (segment, anchor offset) masks: which windows exist, and which also occur in an earlier segment."""
    data, bounds = binary_to_buffers(segments["content"])
    lead = segments["lead"].to_numpy()
    num_segments = segments.num_rows
    positions = np.arange(windows.length)
    anchor = bounds[:-1] + lead
    max_offset = windows.offsets - 1
    # Add one to each byte so that zero can serve as padding outside the segment.
    context = sliding_window_view(
        np.pad(data.astype(np.uint16) + 1, (max_offset, windows.length)),
        max_offset + windows.length,
    )
    context = context[anchor]
    suffix_lengths = (bounds[1:] - anchor)[:, None]
    forward_order, forward_lcp = sort_suffixes(
        context[:, max_offset:] * (positions < suffix_lengths), group_offsets
    )
    backward_order, backward_lcp = sort_suffixes(
        context[:, max_offset - 1 :: -1] * (positions[:max_offset] < lead[:, None]),
        group_offsets,
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    offsets = positions[: windows.offsets]
    is_window = (offsets <= lead[:, None]) & (
        windows.length - offsets <= suffix_lengths
    )
    is_repeat = np.zeros_like(is_window)
    for offset in offsets:
        rows = np.flatnonzero(is_window[:, offset])
        forward_interval = np.cumsum(forward_lcp < windows.length - offset)[
            forward_rank[rows]
        ]
        backward_interval = np.cumsum(backward_lcp < offset)[backward_rank[rows]]
        window_ids, rows = np.divmod(
            np.sort(
                (forward_interval * (num_segments + 1) + backward_interval)
                * num_segments
                + rows
            ),
            num_segments,
        )
        is_repeat[rows[1:][window_ids[1:] == window_ids[:-1]], offset] = True
    return is_window, is_repeat


def _find_row_extents(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of rows with any true value, and the first and last true column of each."""
    rows = np.flatnonzero(mask.any(axis=1))
    return (
        rows,
        mask[rows].argmax(axis=1),
        mask.shape[1] - 1 - mask[rows, ::-1].argmax(axis=1),
    )


def _split_into_bands(
    segments: pa.RecordBatch,
    is_unresolved: np.ndarray,
    windows: _WindowSettings,
    band: int,
) -> Iterator[Columns]:
    """Split unresolved windows into one segment per band of offsets, keyed by the text common to the band's windows."""
    contents = segments["content"].to_pylist()
    leads = segments["lead"].to_numpy()
    starts = segments["start"].to_numpy()
    for low in range(0, windows.offsets, band):
        high = min(low + band, windows.offsets) - 1
        row, min_offset, max_offset = _find_row_extents(
            is_unresolved[:, low : high + 1]
        )
        slice_starts, slice_ends = (
            leads[row] - low - max_offset,
            leads[row] - low - min_offset + windows.length,
        )
        selected_contents = [contents[i] for i in row.tolist()]
        shared_substrings = (
            text[lead - low : lead - high + windows.length]
            for text, lead in zip(selected_contents, leads[row].tolist())
        )
        yield {
            **_take_document_keys(segments, row),
            "start": starts[row] + slice_starts,
            "end": starts[row] + slice_ends,
            "lead": low + max_offset,
            "key": np.array(
                [xxh64_intdigest(substring, low) for substring in shared_substrings],
                np.uint64,
            ).view(np.int64),
            "content": [
                text[begin:end]
                for text, begin, end in zip(
                    selected_contents, slice_starts.tolist(), slice_ends.tolist()
                )
            ],
        }


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        spans = batch["spans"].flatten()
        rows = np.repeat(
            np.arange(batch.num_rows),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        rows, starts, ends = _merge_spans(
            rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )
        bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        output_texts = batch["text"].to_pylist()
        for row in np.unique(rows).tolist():
            span_slice, text = slice(bounds[row], bounds[row + 1]), output_texts[row]
            gaps = zip(
                [0, *ends[span_slice].tolist()],
                [*starts[span_slice].tolist(), len(text)],
            )
            output_texts[row] = b"".join(text[start:end] for start, end in gaps)
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(binary_to_buffers(batch["text"])[1]),
            "spans": pa.ListArray.from_arrays(
                bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            ),
            "kept": output_texts,
        }
