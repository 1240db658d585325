"""Byte-level byte-pair encoding (BPE) and decoding, using the ranks from a ``.tiktoken`` file.

Each task deduplicates the words in a block of texts. Spark's higher-order functions then apply the merges to each
distinct word in rank order and reassemble the documents from the results. Documents are never shuffled. Words that
occur in many blocks are encoded once up front and cached in a lexicon of bounded size.
"""

import base64
import heapq
import json
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostweave import task_files
from hostweave.llm.batches import (
    Batches,
    Columns,
    binary_to_buffers,
    map_batches,
    lengths_to_offsets,
    iter_text_blocks,
)
from hostweave.llm.documents import doc_id, text_bytes
from hostweave.llm.fragments import CodedTexts, split_into_fragments
from hostweave.llm.shuffling import stored
from hostweave.scratch import release, create_working_dir

Ranks = Mapping[bytes, int]

# Pre-tokenization pattern. Each match is a word, and merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The SQL merge is quadratic in word length, so longer words are split at positions that no token spans. Parts that are
# still too long, such as one repeated letter, fall back to a heap-based merge that produces the same ids.
MAX_UNSPLIT_WORD_BYTES = 256
MAX_SQL_MERGE_BYTES = 2000

BLOCK_BYTES = 8 << 20

# Maximum text size of the lexicon. With at most one id per byte, plus offsets, each task loads less than 128 MB.
LEXICON_BYTES = 12 << 20

_MAX_COUNTED_BLOCKS = 4096
_FRAGMENT_BATCH_SIZE = 1 << 14
_ID_BITS = 20
_NO_MERGE = (1 << _ID_BITS) - 1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BLOCK_SCHEMA = (
    "words array<struct<bytes: array<int>, merged: array<int>>>, "
    "documents array<struct<doc_id: bigint, runs: array<array<int>>>>"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. A rank is both the token id and its merge priority."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame,
    ranks: Ranks,
    block_bytes: int = BLOCK_BYTES,
    lexicon_bytes: int = LEXICON_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including rows with null or duplicate ids.

    Other columns are ignored. Null or empty text produces no tokens, and long text is not truncated. Text is never
    interpreted as a special token.
    """
    if (
        any(bytes([value]) not in ranks for value in range(256))
        or max(ranks.values()) >= _NO_MERGE
    ):
        raise ValueError(
            f"The vocabulary needs a token for each of the 256 bytes, and ranks below {_NO_MERGE}"
        )
    texts = documents.select(doc_id(), text_bytes())
    common_fragments = stored(
        _select_common_fragments(texts, 2 * block_bytes, lexicon_bytes)
    )
    lexicon = f"{create_working_dir(documents.sparkSession, 'lexicon')}/entries"
    entries = common_fragments.join(
        _encode_texts(common_fragments, ranks, block_bytes // 16), "doc_id"
    )
    entries.select("text", "token_ids").write.parquet(lexicon)
    release(common_fragments)
    return _encode_texts(texts, ranks, block_bytes, lexicon)


def decode(token_ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and out-of-vocabulary ids decode to U+FFFD."""
    tokens_by_id = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    vocab_json = json.dumps(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)]
    )
    # Casts between binary and string preserve the bytes, even if a token ends in the middle of a character.
    vocab = F.from_json(F.lit(vocab_json), "array<binary>").cast("array<string>")
    return F.array_join(
        F.transform(token_ids, lambda token_id: F.get(vocab, token_id)), "", "\ufffd"
    ).cast("binary")


def _select_common_fragments(
    texts: DataFrame, block_bytes: int, max_bytes: int
) -> DataFrame:
    """Return the fragments that occur in the most blocks, one document per fragment, up to ``max_bytes`` in total."""
    fragments = map_batches(
        texts,
        partial(_extract_distinct_fragments, block_bytes=block_bytes),
        "text binary",
    )
    block_count = F.least(F.count("*"), F.lit(_MAX_COUNTED_BLOCKS)).alias("blocks")
    shared = stored(
        fragments.filter(F.length("text") <= MAX_UNSPLIT_WORD_BYTES)
        .groupBy("text")
        .agg(block_count)
        .filter("blocks > 1")
    )
    # Split equally frequent fragments into hash buckets so that more of the size budget can be used.
    priority = F.pmod(F.hash("text"), F.lit(16)) - 16 * F.col("blocks")
    bucket_sizes = sorted(
        shared.groupBy(priority).agg(F.sum(F.length("text"))).collect()
    )
    running_totals = zip(bucket_sizes, accumulate(size for _, size in bucket_sizes))
    cutoff = next((row[0] for row, total in running_totals if total > max_bytes), 0)
    selected = shared.filter(priority < cutoff).repartition(
        texts.sparkSession.sparkContext.defaultParallelism, "text"
    )
    return selected.select(F.monotonically_increasing_id().alias("doc_id"), "text")


def _encode_texts(
    texts: DataFrame, ranks: Ranks, block_bytes: int, lexicon: str | None = None
) -> DataFrame:
    blocks = map_batches(
        texts,
        partial(
            _extract_distinct_words,
            ranks=ranks,
            block_bytes=block_bytes,
            lexicon=lexicon,
        ),
        _BLOCK_SCHEMA,
    )
    word_ids_sql = f"transform(words, word -> coalesce(word.merged, {_bpe_merge_sql('word.bytes', max(ranks.values()) + 1)}))"
    runs_sql = (
        "transform(document.runs, run -> if(run[0] < 0, word_ids[-1 - run[0]], run))"
    )
    documents_sql = f"transform(documents, document -> named_struct('doc_id', document.doc_id, 'runs', {runs_sql}))"
    encoded_blocks = blocks.withColumn(
        "rank_map", _build_rank_map(texts.sparkSession, ranks)
    ).selectExpr(
        "documents", f"{_let_sql('ranks', 'rank_map', word_ids_sql)} AS word_ids"
    )
    return encoded_blocks.selectExpr(f"inline({documents_sql})").select(
        "doc_id", F.flatten("runs").alias("token_ids")
    )


def _build_rank_map(spark: SparkSession, ranks: Ranks) -> Column:
    """Build a constant lookup table from each mergeable token pair to its merge rank.

    Spark map lookups are linear scans, so this is an array of small maps, indexed by the XOR of the two ids and keyed
    by the right id. It is a scalar subquery over a single-row inline table, which is sent to tasks as one byte buffer.
    A ``lit`` would be serialized object by object and printed in every plan description, all of which Spark retains.
    """
    merges = (
        (ranks[token[:split_point]], ranks[token[split_point:]], rank)
        for token, rank in ranks.items()
        for split_point in range(1, len(token))
        if token[:split_point] in ranks and token[split_point:] in ranks
    )
    left, right, merged = np.fromiter(merges, (np.int32, 3)).T
    order = np.argsort(left ^ right, kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(left ^ right, minlength=1 << (max(ranks.values()) + 1).bit_length())
    )
    buckets = pa.MapArray.from_arrays(offsets, right[order], merged[order])
    return spark.createDataFrame(
        pa.table({"rank_map": pa.ListArray.from_arrays([0, len(buckets)], buckets)})
    ).scalar()


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL for a let binding that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _concat_arrays_sql(*arrays: str) -> str:
    """Return SQL that concatenates arrays with ``flatten``, which is much faster than ``concat`` inside a lambda."""
    return f"flatten(array({', '.join(arrays)}))"


def _bpe_merge_sql(byte_ids: str, pad_id: int) -> str:
    """Return SQL that applies the BPE merges to a word's ``byte_ids``, using ``pad_id`` as a sentinel at both ends.

    Each part is packed into one integer: its id in the low bits and the rank of its merge with the next part in the
    high bits. With the part's index in between, the minimum identifies the leftmost lowest-rank merge, and that rank is
    the merged token's id. This avoids ``array_position``, which inside a lambda costs as much as the rest of a merge.
    The index is shifted as a 32-bit integer, which limits words to 2,046 bytes.
    """
    rank_shift = 2 * _ID_BITS
    unmergeable = _NO_MERGE << rank_shift

    def pack_rank(left: str, right: str) -> str:
        return f"shiftleft(bigint(coalesce(ranks[{left} ^ {right}][{right}], {_NO_MERGE})), {rank_shift})"

    def unpack_id(part: str) -> str:
        return f"int({part} & {_NO_MERGE})"

    padding = f"array({unmergeable | pad_id}L)"
    next_id = f"coalesce(get({byte_ids}, at + 1), {pad_id})"
    initial_parts = (
        f"transform({byte_ids}, (id, at) -> {pack_rank('id', next_id)} | id)"
    )
    left_neighbor = unpack_id("parts[best - 1]")
    right_neighbor = unpack_id("parts[best + 2]")
    merged_id = f"int(shiftright(parts[best], {rank_shift}))"
    updated_parts = f"array({pack_rank(left_neighbor, merged_id)} | {left_neighbor}, {pack_rank(merged_id, right_neighbor)} | {merged_id})"
    spliced = _concat_arrays_sql(
        "slice(parts, 1, best - 1)",
        updated_parts,
        "slice(parts, best + 3, size(parts))",
    )
    min_part = (
        f"array_min(transform(parts, (part, at) -> part | shiftleft(at, {_ID_BITS})))"
    )
    merge_step = _let_sql(
        "best", unpack_id(f"shiftright({min_part}, {_ID_BITS})"), spliced
    )
    return f"""aggregate(
        {byte_ids},
        {_concat_arrays_sql(padding, initial_parts, padding)},
        (parts, turn) -> if(array_min(parts) >= {unmergeable}, parts, {merge_step}),
        parts -> transform(slice(parts, 2, size(parts) - 2), part -> {unpack_id("part")})
    )"""


def _extract_distinct_fragments(
    batches: Batches, block_bytes: int
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches, block_bytes):
        yield {"text": split_into_fragments(block["text"]).distinct}


def _extract_distinct_words(
    batches: Batches, ranks: Ranks, block_bytes: int, lexicon: str | None
) -> Iterator[Columns]:
    """Yield one row per block, containing its documents and the distinct words not covered by the lexicon.

    A document is a list of runs. Each run holds either token ids from the lexicon or a single negative word reference.
    """
    lexicon_table = None
    byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
    for block in iter_text_blocks(batches, block_bytes):
        lexicon_table = (
            _read_lexicon(lexicon) if lexicon_table is None else lexicon_table
        )
        fragments = split_into_fragments(block["text"])
        matches = pc.index_in(
            lexicon_table["text"], fragments.distinct
        ).combine_chunks()
        cached_indices = matches.drop_null().to_numpy()
        uncached_indices = np.delete(np.arange(len(fragments.distinct)), cached_indices)
        words = _pretokenize(fragments.distinct.take(uncached_indices))
        parts, merged_ids, part_counts = _prepare_merge_parts(words.distinct, ranks)
        part_refs = pa.ListArray.from_arrays(
            lengths_to_offsets(part_counts), -1 - np.arange(len(parts), dtype=np.int32)
        )
        part_refs = part_refs.take(words.places)

        cached_ids = lexicon_table["token_ids"].filter(matches.is_valid()).chunks
        uncached_refs = pa.ListArray.from_arrays(
            part_refs.offsets.take(words.offsets), part_refs.values
        )
        fragment_codes = pa.concat_arrays([uncached_refs, *cached_ids])
        document_codes = fragments.expanded(
            fragment_codes.take(np.argsort(np.append(uncached_indices, cached_indices)))
        ).combine_chunks()
        data, offsets = binary_to_buffers(parts)
        yield {
            "words": _to_single_row_list(
                bytes=pa.ListArray.from_arrays(offsets, byte_ids[data]),
                merged=pa.array(merged_ids, _TOKEN_IDS_TYPE),
            ),
            "documents": _to_single_row_list(
                doc_id=block["doc_id"].combine_chunks(),
                runs=_split_into_runs(document_codes),
            ),
        }
        pa.default_memory_pool().release_unused()


def _prepare_merge_parts(
    words: pa.Array, ranks: Ranks
) -> tuple[pa.Array, list[list[int] | None], np.ndarray]:
    """Return all word parts, precomputed ids for parts that bypass the SQL merge, and the part count per word."""
    parts = []
    merged_ids = []
    part_counts = np.ones(len(words), np.int64)
    prefixes = None
    for index, word in enumerate(words.to_numpy(zero_copy_only=False)):
        if len(word) <= MAX_UNSPLIT_WORD_BYTES or word in ranks:
            parts.append(word)
            merged_ids.append([ranks[word]] if word in ranks else None)
        else:
            prefixes = prefixes or {
                token[:end] for token in ranks for end in range(1, len(token))
            }
            parts += (word_parts := split_independent_parts(word, ranks, prefixes))
            merged_ids += [
                (
                    _bpe_merge_with_heap(part, ranks)
                    if len(part) > MAX_SQL_MERGE_BYTES
                    else None
                )
                for part in word_parts
            ]
            part_counts[index] = len(word_parts)
    return pa.array(parts, pa.binary()), merged_ids, part_counts


def split_independent_parts(
    word: bytes, ranks: Ranks, prefixes: set[bytes]
) -> list[bytes]:
    """Split a word at every position that no vocabulary token spans, since no merge can cross such a position.

    ``prefixes`` contains the proper prefixes of all tokens.
    """
    split_points, max_end = [], 0
    for start in range(len(word)):
        split_points += [start] if max_end <= start else []
        end = start + 1
        while end < len(word) and word[start:end] in prefixes:
            end += 1
            max_end = max(max_end, end) if word[start:end] in ranks else max_end
    return [word[start:end] for start, end in pairwise([*split_points, len(word)])]


def _read_lexicon(folder: str | None) -> pa.Table:
    schema = pa.schema({"text": pa.binary(), "token_ids": _TOKEN_IDS_TYPE})
    if folder is None:
        return schema.empty_table()
    fs, path = task_files.resolve_filesystem(folder)
    return pq.read_table(
        path, filesystem=fs, schema=schema, use_threads=False, pre_buffer=False
    )


def _split_into_runs(documents: pa.ListArray) -> pa.ListArray:
    doc_offsets = documents.offsets.to_numpy()
    ref_positions = np.flatnonzero(documents.values.to_numpy() < 0)
    split_points = np.unique(
        np.concatenate([doc_offsets, ref_positions, ref_positions + 1])
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(split_points, doc_offsets),
        pa.ListArray.from_arrays(split_points, documents.values),
    )


def _pretokenize(fragments: pa.Array) -> CodedTexts:
    """Split each fragment into words with ``SPLIT_PATTERN``. Invalid UTF-8 bytes are treated as punctuation."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    words = [pa.array([], pa.binary())]
    counts = [np.empty(0, np.int64)]
    for start in range(0, len(fragments), _FRAGMENT_BATCH_SIZE):
        batch = fragments.slice(start, _FRAGMENT_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        )
        batch_matches = [
            find_words(fragment.decode(errors="surrogateescape")) for fragment in batch
        ]
        words.append(
            pa.array(
                [
                    word.encode(errors="surrogateescape")
                    for matches in batch_matches
                    for word in matches
                ],
                pa.binary(),
            )
        )
        counts.append(np.fromiter(map(len, batch_matches), np.int64))
    return CodedTexts.of(words, counts)


def _to_single_row_list(**fields: pa.Array) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays([0, len(entries)], entries)


def _bpe_merge_with_heap(word: bytes, ranks: Ranks) -> list[int]:
    size = len(word)
    is_start = bytearray(b"\1" * (len(word) + 2))

    def get_merge_key(start: int) -> int | None:
        end = is_start.index(1, is_start.index(1, start + 1) + 1)
        rank = ranks.get(word[start:end]) if end <= size else None
        return None if rank is None else rank * size + start

    heap = sorted(key for key in map(get_merge_key, range(size)) if key is not None)
    while heap:
        best_key = heapq.heappop(heap)
        if is_start[start := best_key % size] and get_merge_key(start) == best_key:
            is_start[is_start.index(1, start + 1)] = 0
            for neighbor in (is_start.rfind(1, 0, start), start):
                if neighbor >= 0 and (key := get_merge_key(neighbor)) is not None:
                    heapq.heappush(heap, key)
    starts = np.flatnonzero(is_start)[:-1].tolist()
    return [ranks[word[start:end]] for start, end in zip(starts, starts[1:])]
