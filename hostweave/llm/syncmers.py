"""Build document fingerprints from closed syncmers (Edgar 2021) and compare them by position.

A k-byte substring (k-mer) is an *anchor* if its s-byte substring (s-mer) with the smallest hash is its first or last.
This depends only on the k-mer itself, so a passage has the same anchors wherever it appears. Any k - s consecutive
k-mers include an anchor, so every shared passage of at least 2k - s - 1 bytes is detected.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from hostweave.llm.batches import apply_row_udf
from hostweave.llm.documents import doc_id, text_bytes
from hostweave.llm.hashing import (
    GOLDEN_GAMMA,
    sliding_uint64,
    sliding_minimum,
    substring_hashes,
)

ANCHOR_BYTES = 32
SMER_BYTES = 8

# A fingerprint is a binary value containing these records in text order.
ANCHOR_DTYPE = np.dtype([("start", "<u4"), ("hash", "<u8")])

_CHUNK_BYTES = 1 << 17
_COMPARISON_SCHEMA = "struct<likeness: double, passages: array<struct<start: bigint, other_start: bigint, anchors: bigint>>>"


def fingerprint(
    text: str = "text", k: int = ANCHOR_BYTES, s: int = SMER_BYTES
) -> Column:
    """Return a column with the anchor hashes and byte offsets for the full text in the named column.

    If a text is too short to contain an anchor (for example, null or empty), the whole text is used as its only anchor.
    """
    if not 0 < s <= 8 or k <= s:
        raise ValueError(
            "Inner substrings must have 1 to 8 bytes, and anchors more than that"
        )
    return apply_row_udf(partial(closed_syncmers, k=k, s=s), "binary", text_bytes(text))


def fingerprint_documents(
    documents: DataFrame, k: int = ANCHOR_BYTES, s: int = SMER_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including null or duplicate ids; ignore other columns."""
    return documents.select(doc_id(), fingerprint("text", k, s).alias("fingerprint"))


def compare_fingerprints(one: Column, other: Column) -> Column:
    """Return the similarity (``likeness``) and shared ``passages`` of two fingerprints, or null if either is null.

    The n-th occurrence of an anchor in one text is matched with its n-th occurrence in the other. Similarity is the
    fraction of all anchors that are matched. A passage is a run of consecutive ``anchors`` with the same spacing in
    both texts.
    """
    return apply_row_udf(match_anchors, _COMPARISON_SCHEMA, one, other)


def closed_syncmers(text: bytes, k: int = ANCHOR_BYTES, s: int = SMER_BYTES) -> bytes:
    anchor_chunks = []
    for chunk_start in range(0, len(text) - k + 1, _CHUNK_BYTES):
        packed_bytes = sliding_uint64(
            text[chunk_start : chunk_start + _CHUNK_BYTES + k - 1]
        )
        smer_hashes = (
            packed_bytes[: len(packed_bytes) - s + 1] << 8 * (8 - s)
        ) * GOLDEN_GAMMA
        endpoint_min = np.minimum(smer_hashes[: s - k], smer_hashes[k - s :])
        starts = np.flatnonzero(endpoint_min == sliding_minimum(smer_hashes, k - s + 1))
        anchors = np.empty(len(starts), ANCHOR_DTYPE)
        anchors["start"], anchors["hash"] = chunk_start + starts, substring_hashes(
            packed_bytes, starts, k
        )
        anchor_chunks.append(anchors.tobytes())
    return (
        b"".join(anchor_chunks)
        or np.array([(0, xxh64_intdigest(text))], ANCHOR_DTYPE).tobytes()
    )


def match_anchors(
    one: bytes | None, other: bytes | None
) -> tuple[float, list[tuple[int, int, int]]] | None:
    if one is None or other is None:
        return None
    anchors = np.frombuffer(one, ANCHOR_DTYPE)
    other_anchors = np.frombuffer(other, ANCHOR_DTYPE)
    _, indices, other_indices = np.intersect1d(
        _compute_occurrence_keys(anchors),
        _compute_occurrence_keys(other_anchors),
        assume_unique=True,
        return_indices=True,
    )
    if not len(indices):
        return 0.0, []
    indices, other_indices = np.sort(indices), other_indices[np.argsort(indices)]
    starts = anchors["start"][indices].astype(np.int64)
    other_starts = other_anchors["start"][other_indices].astype(np.int64)
    continues_passage = (np.diff(indices) == 1) & (np.diff(starts - other_starts) == 0)
    bounds = np.flatnonzero(np.concatenate([[True], ~continues_passage, [True]]))
    passages = zip(
        starts[bounds[:-1]].tolist(),
        other_starts[bounds[:-1]].tolist(),
        np.diff(bounds).tolist(),
    )
    return 2 * len(indices) / (len(anchors) + len(other_anchors)), list(passages)


def _compute_occurrence_keys(anchors: np.ndarray) -> np.ndarray:
    """Return each anchor's hash plus the number of earlier anchors with the same hash."""
    order = np.argsort(anchors["hash"], kind="stable")
    hashes = anchors["hash"][order]
    occurrence_keys = np.empty_like(hashes)
    occurrence_keys[order] = hashes + (
        np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    ).astype(np.uint64)
    return occurrence_keys
