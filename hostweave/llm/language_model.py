"""Score documents with a byte-level context-tree weighting model and an add-one smoothed unigram baseline.

Texts are tokenized by lowercasing ASCII letters, splitting on ASCII whitespace and appending the empty string as an end
token. The byte model reads each token followed by a space.

The model consists of two tables that grow with the corpus and are never collected or broadcast. To keep joins small,
documents are grouped into blocks. Each block counts its distinct words and byte n-grams, looks each one up in the model
once, and scores its documents from the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.llm.batches import (
    Batches,
    Columns,
    binary_to_buffers,
    map_batches,
    lengths_to_offsets,
    iter_chunk_ranges,
    iter_text_blocks,
)
from hostweave.llm.context_tree import compute_ngram_probabilities
from hostweave.llm.documents import doc_id, text_bytes
from hostweave.llm.fragments import BLOCK_BYTES, CodedTexts
from hostweave.llm.shuffling import stored
from hostweave.scratch import release

CONTEXT_DEPTH = 4

_TOKEN_BATCH_SIZE = 1 << 18
_BLOCK_ROW_SCHEMA = "block bigint, doc_id bigint, held_out boolean, places binary, place int, word binary, gram bigint, count bigint"
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, n_bytes bigint, score double"


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents as indices (``places``) into a per-block vocabulary, with per-block word and n-gram training counts."""

    documents: DataFrame
    words: DataFrame
    grams: DataFrame
    depth: int


@dataclass(frozen=True)
class LanguageModel:
    """The training ``count`` of each ``word`` and each ``gram`` (an n-gram of ``depth`` + 1 bytes)."""

    words: DataFrame
    grams: DataFrame
    depth: int


def build_blocked_corpus(
    documents: DataFrame,
    held_out: Column | None = None,
    depth: int = CONTEXT_DEPTH,
    block_bytes: int = BLOCK_BYTES,
) -> BlockedCorpus:
    """Encode the texts in one pass for both fitting and scoring. ``held_out`` rows are excluded from training."""
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = documents.select(doc_id(), is_held_out.alias("held_out"), text_bytes())
    block_rows = stored(
        map_batches(
            texts,
            partial(_count_blocks, depth=depth, block_bytes=block_bytes),
            _BLOCK_ROW_SCHEMA,
        )
    )
    return BlockedCorpus(
        block_rows.filter("held_out IS NOT NULL").select(
            "block", "doc_id", "held_out", "places"
        ),
        block_rows.filter("word IS NOT NULL").select("block", "place", "word", "count"),
        block_rows.filter("gram IS NOT NULL").select("block", "gram", "count"),
        depth,
    )


def fit(corpus: BlockedCorpus) -> LanguageModel:
    """Fit the model by summing counts across all blocks. Duplicate rows are counted separately."""

    def sum_counts(counts: DataFrame, key: str) -> DataFrame:
        return stored(
            counts.filter("count > 0").groupBy(key).agg(F.sum("count").alias("count"))
        )

    return LanguageModel(
        sum_counts(corpus.words, "word"), sum_counts(corpus.grams, "gram"), corpus.depth
    )


def score(corpus: BlockedCorpus, model: LanguageModel) -> DataFrame:
    """Score each document row, including those with null or duplicate ids. A null or empty text has only the end token.

    ``n_tokens`` is the document's token count, ``n_known`` its in-vocabulary token count, and ``train_tokens`` the
    total number of training tokens. ``base_score`` and ``score`` are the log10 probabilities of the full text under the
    baseline and the byte model. ``bits_per_byte`` is the byte model's code length, which is 8 for an untrained model.
    """
    if corpus.depth != model.depth:
        raise ValueError(
            f"The model reads {model.depth} bytes of context, the corpus holds {corpus.depth}"
        )
    train_tokens, vocab_size = model.words.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    query_ngrams = corpus.grams.selectExpr("gram", "0L AS count")
    ngram_counts = stored(
        model.grams.union(query_ngrams)
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    probabilities = compute_ngram_probabilities(ngram_counts, model.depth)
    release(ngram_counts)
    ngram_lookup = corpus.grams.drop("count").join(probabilities.hint("merge"), "gram")
    word_lookup = corpus.words.drop("count").join(
        model.words.hint("merge"), "word", "left"
    )
    lookup = stored(
        word_lookup.unionByName(
            ngram_lookup, allowMissingColumns=True
        ).withColumnRenamed("block", "asking_block")
    )
    release(probabilities)
    depth = model.depth

    def score_block(documents: pa.Table, block_lookup: pa.Table) -> pa.Table:
        return _score_block(documents, block_lookup, depth)

    blocks = corpus.documents.groupBy("block").cogroup(lookup.groupBy("asking_block"))
    return blocks.applyInArrow(score_block, _SCORE_SCHEMA).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _dictionary_encode_tokens(texts: pa.ChunkedArray) -> CodedTexts:
    """Tokenize and dictionary-encode texts. A trailing space is appended so that splitting emits the empty end token."""
    padded = (
        pc.binary_join_element_wise(chunk.cast(pa.binary()), b"", b" ")
        for chunk in texts.chunks
    )
    normalised = (
        pc.ascii_ltrim_whitespace(pc.ascii_lower(chunk.view(pa.string())))
        for chunk in padded
    )
    tokenized = [pc.ascii_split_whitespace(chunk) for chunk in normalised]
    token_counts = [token_lists.value_lengths().to_numpy() for token_lists in tokenized]
    return CodedTexts.of(
        [token_lists.values.view(pa.binary()) for token_lists in tokenized],
        token_counts,
    )


def _iter_ngram_batches(
    tokens: CodedTexts, depth: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, the n-gram ending at each byte and the document byte offsets for each batch of documents."""
    padded_words = pc.binary_join_element_wise(tokens.distinct, b"", b" ")
    for start, end in iter_chunk_ranges(tokens.offsets, _TOKEN_BATCH_SIZE):
        token_offsets = tokens.offsets[start : end + 1]
        data, byte_offsets = binary_to_buffers(
            padded_words.take(tokens.places[token_offsets[0] : token_offsets[-1]])
        )
        byte_offsets = byte_offsets[token_offsets - token_offsets[0]]
        byte_windows = np.ndarray(
            len(data), ">i8", bytes(7) + data.tobytes(), strides=(1,)
        )
        ngrams = byte_windows & (1 << 8 * (depth + 1)) - 1
        for context_len in range(depth):
            ngrams[
                byte_offsets[:-1][np.diff(byte_offsets) > context_len] + context_len
            ] &= (1 << 8 * (context_len + 1)) - 1
        yield slice(start, end), ngrams, byte_offsets


def _compress_indices(indices: np.ndarray) -> bytes:
    """Compress dictionary indices, byte-shuffling them first because their high bytes are mostly zero."""
    return zstandard.compress(indices.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_indices(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view(np.int32)
    )


def _count_blocks(batches: Batches, depth: int, block_bytes: int) -> Iterator[Columns]:
    for block_index, block in enumerate(iter_text_blocks(batches, block_bytes)):
        tokens, is_training = (
            _dictionary_encode_tokens(block["text"]),
            ~block["held_out"].to_numpy(),
        )
        vocab_size = len(tokens.distinct)
        word_counts = np.bincount(
            tokens.places[np.repeat(is_training, np.diff(tokens.offsets))],
            minlength=vocab_size,
        )
        batch_counts = [
            np.unique(
                ngrams << 1 | np.repeat(is_training[row_slice], np.diff(byte_offsets)),
                return_counts=True,
            )
            for row_slice, ngrams, byte_offsets in _iter_ngram_batches(tokens, depth)
        ]
        flagged_ngrams, counts = (
            np.concatenate(column) for column in zip(*batch_counts)
        )
        ngrams, ngram_indices = np.unique(flagged_ngrams >> 1, return_inverse=True)
        compressed_indices = [
            _compress_indices(indices)
            for indices in np.split(tokens.places, tokens.offsets[1:-1])
        ]
        for columns in (
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "places": compressed_indices,
            },
            {
                "place": np.arange(vocab_size),
                "word": tokens.distinct,
                "count": word_counts,
            },
            {
                "gram": ngrams,
                "count": np.bincount(
                    ngram_indices, counts * (flagged_ngrams & 1)
                ).astype(np.int64),
            },
        ):
            num_rows = len(next(iter(columns.values())))
            yield {
                "block": np.full(
                    num_rows, TaskContext.get().partitionId() << 32 | block_index
                ),
                **columns,
            }


def _score_block(documents: pa.Table, block_lookup: pa.Table, depth: int) -> pa.Table:
    word_lookup = (
        block_lookup.select(["place", "word", "count"])
        .filter(block_lookup["place"].is_valid())
        .sort_by("place")
    )
    ngram_lookup = (
        block_lookup.select(["gram", "log10_probability"]).drop_null().combine_chunks()
    )
    indices_per_doc = [
        _decompress_indices(compressed.as_py()) for compressed in documents["places"]
    ]
    vocab = word_lookup["word"].combine_chunks().cast(pa.binary())
    tokens = CodedTexts(
        vocab,
        np.concatenate(indices_per_doc),
        lengths_to_offsets(np.array([len(indices) for indices in indices_per_doc])),
    )
    log_counts = np.log10(word_lookup["count"].fill_null(0).to_numpy() + 1.0)
    log_probs = ngram_lookup["log10_probability"].to_numpy()
    scored_batches = []
    for row_slice, ngrams, byte_offsets in _iter_ngram_batches(tokens, depth):
        token_offsets = tokens.offsets[row_slice.start : row_slice.stop + 1]
        token_log_counts = log_counts[
            tokens.places[token_offsets[0] : token_offsets[-1]]
        ]
        doc_starts = token_offsets[:-1] - token_offsets[0]
        byte_log_probs = log_probs[pc.index_in(ngrams, ngram_lookup["gram"]).to_numpy()]
        metrics = {
            "n_tokens": np.diff(token_offsets),
            "n_known": np.add.reduceat(
                token_log_counts > 0, doc_starts, dtype=np.int64
            ),
            "log_counts": np.add.reduceat(token_log_counts, doc_starts),
            "n_bytes": np.diff(byte_offsets),
            "score": np.add.reduceat(byte_log_probs, byte_offsets[:-1]),
        }
        scored_batches.append(
            pa.table(
                {
                    "doc_id": documents["doc_id"][row_slice],
                    "held_out": documents["held_out"][row_slice],
                    **metrics,
                }
            )
        )
    return pa.concat_tables(scored_batches)
