"""Encode documents as blocks of term ids, so phrase counting can make several passes without tokenizing again."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.llm.batches import (
    Batches,
    Columns,
    buffers_to_binary,
    binary_to_buffers,
    map_batches,
    lengths_to_offsets,
    iter_text_blocks,
)
from hostweave.llm.documents import text_bytes
from hostweave.llm.fragments import CodedTexts
from hostweave.llm.hashing import splitmix64
from hostweave.llm.shuffling import get_shuffle_partitions
from hostweave.scratch import reliable_checkpoint
from hostweave.session import iterative_session, bind_to_session

UNDETERMINED_LANGUAGE = "und"

# Blanks delimit words. Breaks also delimit segments, and a phrase cannot cross a segment boundary.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"

_BLANK, _BREAK, _LETTER = range(3)
_BYTE_CLASS_TABLE = bytes(
    _BLANK if byte in BLANKS else _BREAK if byte in BREAKS else _LETTER
    for byte in range(256)
)
_SCHEMA = "terms binary, lengths binary, hashes binary, text binary, langs array<string>, lang_words array<bigint>"


def build_word_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one checkpointed row per ``block``, readable as a ``Block``, with its ``langs`` and their ``lang_words``.

    The result is partitioned by block, so a cogroup only shuffles the other side.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE)).alias(
        "lang"
    )
    blocks = map_batches(
        documents.select(lang, text_bytes()),
        partial(_encode_word_blocks, block_bytes=block_bytes),
        _SCHEMA,
    )
    blocks_with_ids = blocks.withColumn("block", F.monotonically_increasing_id())
    partitioned = bind_to_session(
        iterative_session(documents.sparkSession, get_shuffle_partitions(documents)),
        blocks_with_ids,
    ).repartition("block")
    return bind_to_session(
        documents.sparkSession,
        reliable_checkpoint(partitioned.sortWithinPartitions("block")),
    )


@dataclass(frozen=True)
class Block:
    """A ``text`` encoded as indices into the block's *terms*, with -1 after each segment, and the terms' ``hashes``.

    A term is a word and its language joined by a space, so each language is automatically counted separately.
    """

    text: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Block":
        return cls(
            _decompress_ints(rows["text"][row_index]),
            np.frombuffer(rows["hashes"][row_index].as_buffer(), np.uint64),
        )

    def cells(self, terms: pa.Array) -> Columns:
        """Serialize the block as a row. Terms are packed into one binary value, which Spark passes on unparsed."""
        term_bytes, offsets = binary_to_buffers(terms)
        compressed = {
            "terms": [zstandard.compress(term_bytes.tobytes(), 1)],
            "lengths": [_compress_ints(np.diff(offsets))],
        }
        return {
            **compressed,
            "text": [_compress_ints(self.text)],
            "hashes": [self.hashes.tobytes()],
        }

    def phrase_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every phrase of ``length`` words."""
        is_word = np.append(self.text >= 0, np.zeros(length, bool))
        starts = np.flatnonzero(
            np.logical_and.reduce(
                [is_word[i : i + len(self.text)] for i in range(length)]
            )
        )
        hashes = self.hashes[self.text[starts]]
        for i in range(1, length):
            hashes = splitmix64(hashes) + self.hashes[self.text[starts + i]]
        return starts, hashes

    def phrases(self, starts: np.ndarray, length: int) -> np.ndarray:
        return self.text[starts[:, None] + np.arange(length)]


def read_block_terms(rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> pa.Array:
    """Return the terms of a serialized block, ordered by term id."""
    term_bytes = np.frombuffer(
        zstandard.decompress(rows["terms"][row_index].as_buffer()), np.uint8
    )
    return buffers_to_binary(
        term_bytes, lengths_to_offsets(_decompress_ints(rows["lengths"][row_index]))
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Most are small, so grouping bytes by significance compresses well."""
    return zstandard.compress(
        values.astype(np.int32, copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: pa.BinaryScalar) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed.as_buffer()), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view(np.int32)
    )


def _encode_word_blocks(batches: Batches, block_bytes: int) -> Iterator[Columns]:
    for documents in iter_text_blocks(batches, block_bytes):
        word_chunks, word_counts, is_segment_end = zip(
            *map(_split_words, documents["text"].chunks)
        )
        words = CodedTexts.of(word_chunks, word_counts)
        langs = documents["lang"].combine_chunks().dictionary_encode()
        word_lang_ids = langs.indices.to_numpy().repeat(np.diff(words.offsets))
        pairs = pa.array(
            word_lang_ids.astype(np.int64) << 32 | words.places
        ).dictionary_encode()
        lang_ids, word_ids = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        lang_names = langs.dictionary.cast(pa.binary())
        terms = pc.binary_join_element_wise(
            words.distinct.take(word_ids), lang_names.take(lang_ids), b" "
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, terms.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        text = np.insert(
            pairs.indices.to_numpy(),
            np.flatnonzero(np.concatenate(is_segment_end)) + 1,
            -1,
        )
        yield {
            **Block(text, hashes).cells(terms),
            "langs": pa.ListArray.from_arrays([0, len(lang_names)], langs.dictionary),
            "lang_words": [np.bincount(word_lang_ids, minlength=len(lang_names))],
        }
        pa.default_memory_pool().release_unused()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the ASCII-lowercased words, the word count per text and an end-of-segment mask."""
    data, offsets = binary_to_buffers(texts)
    lowercased = data.tobytes().lower()
    byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASS_TABLE), np.uint8)
    is_letter = byte_classes == _LETTER
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_letter[:-1] & is_letter[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_letter & ~continues_word[:-1])
    last_positions = np.flatnonzero(is_letter & ~continues_word[1:])
    word_offsets = np.searchsorted(starts, offsets)
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[word_offsets] = is_segment_start[
        np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))
    ] = True
    words = buffers_to_binary(
        np.frombuffer(lowercased, np.uint8)[is_letter],
        lengths_to_offsets(last_positions + 1 - starts),
    )
    return words, np.diff(word_offsets), is_segment_start[1:]
