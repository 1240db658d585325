"""Compute exact counts of all frequent words and phrases, using double-array tries of the candidates.

Candidates are generated level by level, as in Apriori: a phrase is only considered if both its prefix and suffix may
be frequent. These phrases are counted by hash *bucket*, so no text is shuffled for the many that are rare. A bucket's
total is an upper bound on the count of any phrase in it (Park, Chen and Yu 1995), so no frequent phrase is missed.

For each frequent bucket, one block (its *witness*) supplies the text of a candidate. The candidates are packed into
tries, which are broadcast if small enough and matched against every block. If they are too large to broadcast, or if
the counts reveal a hash collision, each block is matched against a trie of its own candidates instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.llm.batches import (
    Batches,
    Columns,
    buffers_to_binary,
    binary_to_buffers,
    map_batches,
    lengths_to_offsets,
    run_offsets,
)
from hostweave.llm.double_array import DoubleArray
from hostweave.llm.phrase_blocks import Block, read_block_terms
from hostweave.llm.shuffling import get_shuffle_partitions, stored
from hostweave.operators.reshaping import union_by_name

_WORDS_PER_SHARD = 1_000_000
_BYTES_PER_TRIE = 12 << 20

# Each scan has an overhead that depends only on the trie size, so batch several blocks to amortize it.
_BLOCKS_PER_TRIE_SCAN = 4

# Approximate trie overhead per candidate, excluding its text.
_CANDIDATE_BYTES = 24

_BUCKET_COUNTS_SCHEMA = "shard int, block bigint, buckets binary, counts binary"
_FREQUENT_BUCKETS_SCHEMA = (
    "block bigint, buckets binary, witnessed binary, totals binary"
)
_TRIE_SCHEMA = "terms array<binary>, base array<int>, check array<int>, states array<int>, candidates array<bigint>"


@dataclass(frozen=True)
class CountSettings:
    """Phrases have up to ``max_words`` words and at least ``min_count`` occurrences.

    The other settings do not affect the result.
    """

    max_words: int = 3
    min_count: int = 10
    block_bytes: int = 4 << 20
    broadcast_bytes: int = 96 << 20
    bucket_bits: int = 64


def count_frequent_phrases(
    blocks: DataFrame, settings: CountSettings = CountSettings()
) -> DataFrame:
    """Count the frequent words and phrases in the output of ``build_word_blocks``.

    Return a materialized DataFrame of ``lang``, ``phrase`` and ``count``.
    """
    frequent_buckets = _find_frequent_buckets(blocks, settings)
    extract_fn = partial(_extract_candidates, settings)
    candidates = _cogroup_blocks(
        blocks,
        frequent_buckets.drop("buckets"),
        extract_fn,
        "terms array<binary>, total bigint",
    )
    candidates = stored(
        candidates.withColumn("candidate", F.monotonically_increasing_id())
    )
    size_expr = (
        f"aggregate(terms, {_CANDIDATE_BYTES}L, (bytes, term) -> bytes + length(term))"
    )
    estimated_bytes = candidates.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if estimated_bytes <= settings.broadcast_bytes:
        candidate_counts = _count_with_broadcast_tries(
            blocks, candidates, estimated_bytes // _BYTES_PER_TRIE + 1, settings
        )
        if candidate_counts.filter("count IS DISTINCT FROM total").isEmpty():
            return candidate_counts.drop("total")
    partial_counts = _cogroup_blocks(
        blocks,
        frequent_buckets,
        partial(_count_own_candidates, settings),
        "terms array<binary>, count bigint",
    )
    total_counts = (
        _terms_to_phrases(partial_counts)
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
    )
    return stored(total_counts.filter(F.col("count") >= settings.min_count))


def _find_frequent_buckets(blocks: DataFrame, settings: CountSettings) -> DataFrame:
    """Find the frequent ``buckets`` per ``block`` and phrase ``length``, and the ``witnessed`` ones with ``totals``."""
    total_words = (
        blocks.selectExpr("explode(lang_words) AS words")
        .selectExpr("coalesce(sum(words), 0)")
        .first()[0]
    )
    shards = max(
        math.ceil(total_words / _WORDS_PER_SHARD), get_shuffle_partitions(blocks)
    )
    levels = []
    texts = blocks.select("block", "text", "hashes")
    for length in range(1, settings.max_words + 1):
        count_fn = partial(_count_buckets, settings, length, shards)
        bucket_counts = (
            _cogroup_blocks(texts, levels[-1], count_fn, _BUCKET_COUNTS_SCHEMA)
            if levels
            else _map_blocks(texts, count_fn, _BUCKET_COUNTS_SCHEMA)
        )
        shard_groups = bucket_counts.repartitionById(shards, "shard").groupBy("shard")
        frequent_buckets = shard_groups.applyInArrow(
            lambda shard: _aggregate_shard_counts(shard, settings.min_count),
            _FREQUENT_BUCKETS_SCHEMA,
        )
        levels.append(stored(frequent_buckets.withColumn("length", F.lit(length))))
    return union_by_name(levels)


def _count_with_broadcast_tries(
    blocks: DataFrame, candidates: DataFrame, tries: int, settings: CountSettings
) -> DataFrame:
    """Count candidates by matching every block against broadcast tries.

    Candidates are partitioned by their first term, so each text position gets past the first level of at most one trie.
    """
    partitioned = candidates.withColumn(
        "trie", F.expr(f"pmod(hash(terms[0]), {tries})")
    ).repartitionById(tries, "trie")
    trie_rows = partitioned.groupBy("trie").applyInArrow(
        lambda rows: _build_trie(rows, settings.max_words), _TRIE_SCHEMA
    )
    broadcast_tries = blocks.sparkSession.sparkContext.broadcast(trie_rows.toArrow())
    count_fn = partial(
        _count_candidates, tries=broadcast_tries, depth=settings.max_words
    )
    partial_counts = map_batches(
        blocks.drop("langs", "lang_words"), count_fn, "candidate bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("candidate").agg(
        F.sum("count").alias("count")
    )
    candidate_counts = stored(
        _terms_to_phrases(
            candidates.join(total_counts, "candidate", "left").drop("candidate")
        )
    )
    broadcast_tries.destroy()
    return candidate_counts


def _terms_to_phrases(rows: DataFrame) -> DataFrame:
    words_expr = "transform(terms, term -> substring_index(string(term), ' ', 1))"
    lang_expr = "substr(string(terms[0]), instr(string(terms[0]), ' ') + 1)"
    return rows.selectExpr(
        f"{lang_expr} AS lang",
        f"array_join({words_expr}, ' ') AS phrase",
        "* EXCEPT (terms)",
    )


def _map_blocks(
    blocks: DataFrame, block_fn: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            out
            for batch in batches
            for i in range(len(batch))
            for out in block_fn(batch.slice(i, 1)).to_batches()
        )

    return blocks.mapInArrow(process_partition, schema)


def _cogroup_blocks(
    blocks: DataFrame,
    full: DataFrame,
    block_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
):
    """Apply ``block_fn`` to each block and its frequent-bucket rows from ``full``."""

    def process_group(block: pa.Table, buckets: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return block_fn(block, buckets)

    return (
        blocks.groupBy("block")
        .cogroup(full.groupBy("block"))
        .applyInArrow(process_group, schema)
    )


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(binary_to_buffers(column.combine_chunks())[0].tobytes(), dtype)


def _find_phrases_in_buckets(
    block: Block, length: int, buckets: np.ndarray, settings: CountSettings
):
    """Find the phrases of ``length`` words that hash into ``buckets``; return their starts and indices into it."""
    starts, hashes = block.phrase_hashes(length)
    indices = (
        pc.index_in(hashes >> 64 - settings.bucket_bits, pa.array(buckets))
        .fill_null(-1)
        .to_numpy()
    )
    return starts[indices >= 0], indices[indices >= 0]


def _count_buckets(
    settings: CountSettings,
    length: int,
    shards: int,
    rows: pa.Table,
    prev_level: pa.Table | None = None,
):
    """Count a block's phrases per bucket and split the counts by shard.

    If ``prev_level`` is given, only count phrases whose prefix and suffix are both in its frequent buckets.
    """
    block = Block.of(rows)
    starts, hashes = block.phrase_hashes(length)
    if prev_level is not None:
        is_frequent = np.zeros(len(block.text), bool)
        is_frequent[
            _find_phrases_in_buckets(
                block,
                length - 1,
                _binary_to_numpy(prev_level["buckets"], np.uint64),
                settings,
            )[0]
        ] = True
        hashes = hashes[is_frequent[starts] & is_frequent[starts + 1]]
    buckets, counts = np.unique(hashes >> 64 - settings.bucket_bits, return_counts=True)
    shard_ids = (
        (buckets << 64 - settings.bucket_bits >> 32) * np.uint64(shards) >> 32
    ).astype(np.int32)
    offsets = run_offsets(shard_ids)
    columns = {
        "buckets": buffers_to_binary(buckets, offsets),
        "counts": buffers_to_binary(counts.astype(np.int32), offsets),
    }
    return pa.table(
        {
            "shard": shard_ids[offsets[:-1]],
            "block": pa.repeat(rows["block"][0], len(offsets) - 1),
            **columns,
        }
    )


def _aggregate_shard_counts(bucket_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum one shard's bucket counts and return each block's frequent buckets and those it is the witness for."""
    buckets = _binary_to_numpy(bucket_counts["buckets"], np.uint64)
    counts = _binary_to_numpy(bucket_counts["counts"], np.int32)
    block_ids = (
        bucket_counts["block"]
        .to_numpy()
        .repeat(pc.binary_length(bucket_counts["counts"]).to_numpy() // counts.itemsize)
    )
    bucket_indices = pa.array(buckets).dictionary_encode().indices.to_numpy()
    totals = np.bincount(bucket_indices, counts).astype(np.int64)[bucket_indices]
    is_first = np.diff(np.maximum.accumulate(bucket_indices), prepend=-1) > 0
    frequent_indices = np.flatnonzero(totals >= min_count)
    offsets = run_offsets(block_ids[frequent_indices])
    witness_indices = frequent_indices[is_first[frequent_indices]]
    witness_offsets = lengths_to_offsets(is_first[frequent_indices])[offsets]
    witness_columns = {
        "witnessed": buffers_to_binary(buckets[witness_indices], witness_offsets),
        "totals": buffers_to_binary(totals[witness_indices], witness_offsets),
    }
    return pa.table(
        {
            "block": block_ids[frequent_indices][offsets[:-1]],
            "buckets": buffers_to_binary(buckets[frequent_indices], offsets),
            **witness_columns,
        }
    )


def _decode_phrases(terms: pa.Array, phrases: np.ndarray) -> pa.Array:
    offsets = np.arange(len(phrases) + 1, dtype=np.int32) * phrases.shape[1]
    return pa.ListArray.from_arrays(offsets, terms.take(phrases.ravel()))


def _extract_candidates(
    settings: CountSettings, rows: pa.Table, full: pa.Table
) -> pa.Table:
    block = Block.of(rows)
    terms = read_block_terms(rows)
    candidates = []
    for length in range(1, settings.max_words + 1):
        level = full.filter(pc.field("length") == length)
        starts, bucket_indices = _find_phrases_in_buckets(
            block, length, _binary_to_numpy(level["witnessed"], np.uint64), settings
        )
        phrases = block.phrases(
            starts[np.unique(bucket_indices, return_index=True)[1]], length
        )
        candidates.append(
            pa.table(
                {
                    "terms": _decode_phrases(terms, phrases),
                    "total": _binary_to_numpy(level["totals"], np.int64),
                }
            )
        )
    return pa.concat_tables(candidates)


def _build_trie(candidates: pa.Table, depth: int) -> pa.Table:
    terms = pc.list_flatten(candidates["terms"]).combine_chunks().dictionary_encode()
    sequences = np.full((len(candidates), depth), -1)
    sequences[
        np.arange(depth) < pc.list_value_length(candidates["terms"]).to_numpy()[:, None]
    ] = terms.indices
    trie, states = DoubleArray.of(sequences)
    trie_arrays = {
        "base": trie.base,
        "check": trie.check,
        "states": states.astype(np.int32),
    }
    columns = {
        "terms": terms.dictionary,
        **trie_arrays,
        "candidates": candidates["candidate"].to_numpy(),
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _count_candidates(
    batches: Batches, tries: Broadcast, depth: int
) -> Iterator[Columns]:
    """Count the occurrences of each candidate across all blocks in one partition."""
    trie_arrays = [
        [scalar.values for scalar in row] for row in zip(*tries.value.columns)
    ]
    counts = [np.zeros(len(candidates), np.int64) for *_, candidates in trie_arrays]
    blocks = (
        (Block.of(batch, row).text, read_block_terms(batch, row))
        for batch in batches
        for row in range(len(batch))
    )
    for text, block_terms in map(
        _concat_blocks, batched(blocks, _BLOCKS_PER_TRIE_SCAN)
    ):
        for (terms, base, check, states, _), total in zip(trie_arrays, counts):
            symbols = np.append(
                pc.index_in(block_terms, terms).fill_null(-1), np.int32(-1)
            )
            total += DoubleArray(
                base.to_numpy(), check.to_numpy(), len(terms), depth
            ).visits(symbols[text])[states]
        pa.default_memory_pool().release_unused()
    for (*_, candidates), total in zip(trie_arrays, counts):
        yield {"candidate": candidates.filter(total > 0), "count": total[total > 0]}


def _concat_blocks(
    blocks: Sequence[tuple[np.ndarray, pa.Array]],
) -> tuple[np.ndarray, pa.Array]:
    """Concatenate the blocks' texts and terms. Each text ends in a separator, so no phrase spans two blocks."""
    texts, terms = zip(*blocks)
    term_offsets = lengths_to_offsets(list(map(len, terms))).tolist()
    reindexed = [
        np.where(text < 0, text, text + offset)
        for text, offset in zip(texts, term_offsets)
    ]
    return np.concatenate(reindexed), pa.concat_arrays(terms)


def _count_own_candidates(
    settings: CountSettings, rows: pa.Table, full: pa.Table
) -> pa.Table:
    block = Block.of(rows)
    terms = read_block_terms(rows)
    level_counts = []
    for length in range(1, settings.max_words + 1):
        buckets = _binary_to_numpy(
            full.filter(pc.field("length") == length)["buckets"], np.uint64
        )
        phrases = block.phrases(
            _find_phrases_in_buckets(block, length, buckets, settings)[0], length
        )
        trie, states = DoubleArray.of(phrases)
        states, first_indices = np.unique(states, return_index=True)
        level_counts.append(
            pa.table(
                {
                    "terms": _decode_phrases(terms, phrases[first_indices]),
                    "count": trie.visits(block.text)[states],
                }
            )
        )
    return pa.concat_tables(level_counts)
