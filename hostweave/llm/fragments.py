"""Dictionary-encode a block of texts so that each distinct fragment is tokenized only once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hostweave.llm.batches import (
    buffers_to_binary,
    binary_to_buffers,
    lengths_to_offsets,
    iter_chunk_ranges,
)

BLOCK_BYTES = 32 << 20

_POSITION_BATCH_SIZE = 1 << 17


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode())).astype(np.uint8)


# Split between two bytes when the first byte's end flags share a bit with the second byte's start flags.
_FRAGMENT_END_FLAGS = bytes(
    _build_byte_mask(string.ascii_letters + string.digits + string.punctuation)
    | _build_byte_mask(string.ascii_letters) << 1
)
_FRAGMENT_START_FLAGS = bytes(
    _build_byte_mask(" \n") | _build_byte_mask(".,;:!?#$%&*()") << 1
)


@dataclass(frozen=True)
class CodedTexts:
    """Dictionary-encoded texts: ``places`` holds indices into ``distinct``, and ``offsets`` marks text boundaries."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, item_chunks: list[pa.Array], item_counts: list[np.ndarray]
    ) -> "CodedTexts":
        """Dictionary-encode chunks of items, given the number of items per text in each chunk."""
        encoded_chunks = pa.chunked_array(item_chunks).dictionary_encode().chunks
        indices = np.concatenate(
            [
                np.empty(0, np.int32),
                *(chunk.indices.to_numpy() for chunk in encoded_chunks),
            ]
        )
        return cls(
            encoded_chunks[-1].dictionary if encoded_chunks else item_chunks[0],
            indices,
            lengths_to_offsets(np.concatenate(item_counts)),
        )

    def expanded(self, replacements: pa.ListArray) -> pa.ChunkedArray:
        """Replace each item with its list in ``replacements`` and return one flattened list per text."""
        chunks = []
        for start, end in iter_chunk_ranges(self.offsets, _POSITION_BATCH_SIZE):
            offsets = self.offsets[start : end + 1]
            replaced = replacements.take(self.places[offsets[0] : offsets[-1]])
            chunks.append(
                pa.ListArray.from_arrays(
                    replaced.offsets.take(offsets - offsets[0]), replaced.values
                )
            )
        return pa.chunked_array(chunks)


def split_into_fragments(texts: pa.ChunkedArray) -> CodedTexts:
    """Split UTF-8 texts into fragments that word-splitting tokenizers encode independently of their neighbours.

    Splits occur between a visible ASCII character and a space or line feed, and between an ASCII letter and common
    punctuation. A fragment may still contain several words. Concatenating a text's fragments reproduces it exactly.
    """
    fragments, fragment_counts = [], []
    for chunk in texts.chunks:
        data, offsets = binary_to_buffers(chunk)
        end_flags, start_flags = (
            np.frombuffer(data.tobytes().translate(table), np.uint8)
            for table in (_FRAGMENT_END_FLAGS, _FRAGMENT_START_FLAGS)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = end_flags[:-1] & start_flags[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments.append(buffers_to_binary(data, boundaries))
        fragment_counts.append(np.diff(np.searchsorted(boundaries, offsets)))
    return CodedTexts.of(fragments, fragment_counts)
