"""Tokenize text using a ``tokenizers`` JSON file and pack the token ids as little-endian unsigned integers."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostweave.llm.batches import (
    Batches,
    Columns,
    buffers_to_binary,
    binary_to_buffers,
    map_batches,
    lengths_to_offsets,
    iter_chunk_ranges,
    iter_text_blocks,
)
from hostweave.llm.documents import doc_id, row_hash, text_bytes
from hostweave.llm.fragments import BLOCK_BYTES, CodedTexts, split_into_fragments

# The concatenated token ids of several texts, and the token count of each text.
_Encoded = tuple[np.ndarray, np.ndarray]

_CHUNK_BYTES = 1 << 11
_WORD_SEPARATOR = " ~ "


@dataclass(frozen=True)
class PackedTokens:
    """``rows`` has ``doc_id``, ``row_hash`` and a binary ``payload`` with ``id_bytes`` bytes per token."""

    rows: DataFrame
    id_bytes: int


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    by_words: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> PackedTokens:
    """Encode each row's full text without adding special tokens, then append ``eos_id``.

    A null or empty text produces only ``eos_id``. With ``by_words``, each distinct word in a block of texts is encoded
    once, which is several times faster. This mode requires a tokenizer that discards whitespace and splits letters from
    punctuation, in which case the token ids are identical.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(definition)
    if by_words and not np.array_equal(
        *(
            _encode_individually(tokenizer, [probe])[0]
            for probe in ("a b,", " a\n b , ")
        )
    ):
        raise ValueError("This tokenizer does not encode words on their own")
    id_bytes = 2 if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    encode = partial(
        _encode_batches,
        definition=definition,
        width=id_bytes,
        by_words=by_words,
        block_bytes=block_bytes,
    )
    texts = documents.select(doc_id(), row_hash(documents), text_bytes())
    rows = map_batches(texts, encode, "doc_id bigint, row_hash bigint, payload binary")
    payload_with_eos = F.concat("payload", F.lit(eos_id.to_bytes(id_bytes, "little")))
    return PackedTokens(rows.withColumn("payload", payload_with_eos), id_bytes)


def _encode_batches(
    batches: Batches, definition: str, width: int, by_words: bool, block_bytes: int
) -> Iterator[Columns]:
    # Spark allocates one core per task, so the tokenizers library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, dtype = None, np.dtype(f"<u{width}")
    for block in iter_text_blocks(batches, block_bytes):
        tokenizer = tokenizer or _load_tokenizer(definition)
        texts = block["text"]
        if by_words:
            coded_texts = split_into_fragments(texts)
            words = (
                pc.ascii_trim(coded_texts.distinct.view(pa.string()), " \n")
                .view(pa.binary())
                .dictionary_encode()
            )
            ids = _encode_to_id_lists(
                words.dictionary, partial(_encode_concatenated, tokenizer), dtype
            ).take(words.indices)
        else:
            coded_texts = CodedTexts.of(texts.chunks, [np.ones(len(texts), int)])
            ids = _encode_to_id_lists(
                coded_texts.distinct, partial(_encode_individually, tokenizer), dtype
            )
        row_offset = 0
        for id_lists in coded_texts.expanded(ids).chunks:
            rows = block.slice(row_offset, len(id_lists))
            payload = buffers_to_binary(
                id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
            )
            yield {
                "doc_id": rows["doc_id"],
                "row_hash": rows["row_hash"],
                "payload": payload,
            }
            row_offset += len(id_lists)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_to_id_lists(
    texts: pa.Array, encode: Callable[[list[str]], _Encoded], dtype: np.dtype
) -> pa.ListArray:
    encoded_chunks = [(np.empty(0, dtype), np.empty(0, np.int64))]
    for start, end in iter_chunk_ranges(binary_to_buffers(texts)[1], _CHUNK_BYTES):
        chunk = texts[start:end].to_numpy(zero_copy_only=False)
        encoded_chunks.append(encode([text.decode(errors="replace") for text in chunk]))
    ids, counts = map(np.concatenate, zip(*encoded_chunks))
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids.astype(dtype))


def _encode_individually(tokenizer: Tokenizer, texts: list[str]) -> _Encoded:
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
        map(len, encoded), np.int64
    )


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> _Encoded:
    """Encode words as one separator-delimited string for speed, or individually if a word contains the separator."""
    ids, (separator_length, _) = _encode_individually(
        tokenizer, [_WORD_SEPARATOR, _WORD_SEPARATOR.join([*words, ""])]
    )
    separator_positions = np.flatnonzero(ids == ids[0]) if separator_length == 1 else []
    if len(separator_positions) != len(words) + 1:
        return _encode_individually(tokenizer, words)
    return np.delete(ids, separator_positions), np.diff(separator_positions) - 1
