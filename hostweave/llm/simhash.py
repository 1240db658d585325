"""Near-duplicate detection with SimHash (Charikar 2002), using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The search indexes fingerprints by
byte position and value, counts the posting lists each pair shares, and verifies the pairs that reach that threshold.

In a single global index, each posting list would hold 1/256 of the corpus. However, at least half of the matching bytes
lie in the same half of the fingerprint, so the index is partitioned into *shards* keyed by each such byte combination,
and every near-duplicate pair shares at least one shard. Oversized shards are split recursively on their remaining bits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hostweave.llm.batches import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    apply_row_udf,
    iter_chunk_ranges,
    ragged_range,
    run_offsets,
    rebatch_by_group,
)
from hostweave.llm.documents import (
    doc_id,
    order_id,
    row_hash,
    text_bytes,
    apply_copy_counts,
)
from hostweave.llm.shuffling import integers, salted_lookup, stored
from hostweave.operators.components import find_weak_components
from hostweave.operators.reshaping import union_by_name
from hostweave.operators.traversal import min_component_labels
from hostweave.scratch import broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_ROWS = 4096

_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_PAIR_BATCH_SIZE = 1 << 20
_SHARD_KEYS = ["mask", "shard"]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on whitespace. Short texts form a single shingle; texts with no words hash to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    Near duplicates are grouped into connected components, each labelled with its smallest id, or null if all its ids
    are null. ``is_first`` flags that document and rows identical to it in every column. Null and empty texts have
    fingerprint 0 and are matched like any other; long texts are not truncated.
    """
    fingerprint = apply_row_udf(
        partial(simhash, shingle_words=shingle_words), "bigint", text_bytes()
    )
    hashed_docs = stored(
        documents.select(
            doc_id(), row_hash(documents), fingerprint.alias("fingerprint")
        )
    )
    sort_key = F.struct(
        order_id(), F.col("doc_id").isNull().alias("unnamed"), "row_hash"
    )
    nodes = stored(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("found")
        )
    )
    components = find_weak_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )
    members = nodes.join(
        components.withColumnRenamed("node_id", "fingerprint"), "fingerprint", "left"
    )
    members = stored(
        members.filter("found > 1 OR leader IS NOT NULL").withColumn(
            "leader", F.coalesce("leader", "fingerprint")
        )
    )
    canonical_docs = members.groupBy("leader").agg(F.min("first").alias("first"))
    canonical_lookup = salted_lookup(
        members.select("fingerprint", "leader"), canonical_docs, "leader", "fingerprint"
    )
    canonical_key = F.coalesce("first", sort_key)
    return salted_lookup(
        hashed_docs, canonical_lookup, "fingerprint", "row_hash"
    ).select(
        "doc_id",
        "row_hash",
        "fingerprint",
        F.when(~canonical_key["unnamed"], canonical_key["order_id"]).alias(
            "component_id"
        ),
        (canonical_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate component, preserving all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    row_counts = groups.groupBy("doc_id", "row_hash").agg(
        F.count("*").alias("found"), F.max("is_first").alias("stays")
    )
    return apply_copy_counts(
        documents, row_counts.withColumn("copies", F.col("stays").cast("int"))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``src``, ``dst`` edges that connect distinct fingerprints as all pairs within ``max_distance`` would."""
    if not 0 <= max_distance < 8 or max_shard_rows < 128:
        raise ValueError(
            "The distance must lie between 0 and 7, and a shard must hold at least 128 fingerprints"
        )
    search = partial(_search_shards, max_distance=max_distance)
    entries = _assign_subshards(
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")), [0], max_distance
    )
    edges = []
    while True:
        oversized = stored(
            entries.groupBy(*_SHARD_KEYS)
            .count()
            .filter(F.col("count") > max_shard_rows)
            .select(*_SHARD_KEYS)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        within_limit = (
            entries.join(
                oversized := broadcast_if_small(oversized), _SHARD_KEYS, "left_anti"
            )
            if masks
            else entries
        )
        shards = within_limit.repartition(*_SHARD_KEYS).sortWithinPartitions(
            *_SHARD_KEYS
        )
        edges.append(map_batches(shards, search, "src bigint, dst bigint"))
        if not masks:
            return stored(union_by_name(edges))
        entries = stored(
            _assign_subshards(
                entries.join(oversized, _SHARD_KEYS, "left_semi"), masks, max_distance
            ).distinct()
        )


def _assign_subshards(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Assign each fingerprint to one subshard per extension of its ``mask``, keyed by the masked bits."""
    extensions = F.map_from_arrays(
        integers(masks),
        F.array(*(integers(_extend_mask(mask, max_distance)) for mask in masks)),
    )
    exploded = entries.select(
        "fingerprint", F.explode(extensions[F.col("mask")]).alias("mask")
    )
    return exploded.withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Return extensions of ``mask`` such that any near-duplicate pair matching on it also matches on one of them."""
    free_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    blocks = [int(bits.sum()) for bits in np.array_split(free_bits, 8)]
    min_matching = (9 - max_distance) // 2
    return [
        mask | sum(subset)
        for half in (blocks[:4], blocks[4:])
        for subset in combinations(half, min_matching)
    ]


def _search_shards(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Find near-duplicate components in each shard and yield edges from each representative to the other members."""
    for batch, offsets in rebatch_by_group(batches, _SHARD_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        labels = np.arange(len(fingerprints))
        for left, right in _iter_candidate_pairs(
            fingerprints, batch["mask"].to_numpy(), offsets, 8 - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            labels = min_component_labels(
                len(labels), labels[left[is_match]], labels[right[is_match]]
            )[labels]
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        yield {"src": fingerprints[labels[non_roots]], "dst": fingerprints[non_roots]}


def _iter_candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, offsets: np.ndarray, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs from the same shard that match in at least ``min_shared`` byte positions."""
    num_rows = len(fingerprints)
    shard_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # Count shard-wide bytes without indexing them, but stay below min_shared so candidates still share a posting list.
    is_common = masks.view(np.uint8).reshape(num_rows, 8) == 255
    is_common &= is_common.cumsum(axis=1) < min_shared
    rows, byte_pos = np.nonzero(~is_common)
    index_keys = (shard_ids[rows] * 8 + byte_pos) * 256 + fingerprints.view(
        np.uint8
    ).reshape(num_rows, 8)[rows, byte_pos]
    sort_order = np.argsort(index_keys, kind="stable")
    list_offsets = run_offsets(index_keys[sort_order])
    sorted_pos = np.argsort(sort_order)
    postings = rows[sort_order]
    num_pairs = (
        np.repeat(list_offsets[1:], np.diff(list_offsets))[sorted_pos] - sorted_pos - 1
    )
    row_offsets = run_offsets(rows)
    common_counts = is_common.sum(axis=1)
    for start, end in iter_chunk_ranges(
        lengths_to_offsets(num_pairs)[row_offsets], _PAIR_BATCH_SIZE
    ):
        chunk = slice(row_offsets[start], row_offsets[end])
        pair_keys = (
            np.repeat(rows[chunk], num_pairs[chunk]) * num_rows
            + postings[ragged_range(sorted_pos[chunk] + 1, num_pairs[chunk])]
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(
            pairs[match_counts + common_counts[pairs // num_rows] >= min_shared],
            num_rows,
        )
