import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from hostweave.llm import queries, substring_dedup
from hostweave.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import collect_by_doc_id, frame, random_text


def reference_substring_dedup(texts, length):
    """Return each text's removed spans and kept bytes, using a set of all previously seen substrings."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results[doc_id] = spans, bytes(
            value for value, is_removed in zip(data, removed_mask) if not is_removed
        )
    return results


def test_sort_suffixes_recovers_from_hash_collision():
    suffixes = np.random.default_rng(0).integers(1, 3, (300, 9), np.uint16)
    group_offsets = np.array([0, 1, 3, 70, 300])
    # Base 1 forces collisions because the hash is just the sum of the symbols.
    with pytest.raises(ValueError):
        sort_suffixes(suffixes, group_offsets, bases=[1])
    order, lcp_lengths = sort_suffixes(suffixes, group_offsets, bases=[1, 1_000_003])
    for start, end in pairwise(group_offsets):
        expected = sorted(suffixes[start:end].tolist())
        assert suffixes[order[start:end]].tolist() == expected
        assert lcp_lengths[start:end].tolist() == [
            -1,
            *(len(commonprefix(pair)) for pair in pairwise(expected)),
        ]


def test_repeated_substrings_query_matches_reference(spark, corpus, texts):
    expected = {}
    for doc_id, (spans, kept_bytes) in reference_substring_dedup(texts, 100).items():
        n_bytes = len(texts[doc_id].encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    actual = queries.repeated_substrings(spark, corpus)
    assert (
        collect_by_doc_id(actual, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize("length", [9, 100])
def test_removes_all_repeats_with_skewed_anchors(spark, length):
    rng = random.Random(length)
    passage = random_text(1, 40)

    def make_noise():
        return "".join(rng.choices("abé", k=rng.randrange(length + 9)))

    texts = {
        7 * n % 300: make_noise()
        + passage[rng.randrange(30) :][: length + n % 9 - 4]
        + make_noise()
        for n in range(300)
    }
    actual = substring_dedup.remove_repeated_substrings(
        frame(spark, list(texts.items())), length, group_pieces=16
    )
    assert collect_by_doc_id(actual, "spans", "kept") == reference_substring_dedup(
        texts, length
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = random_text(1, 40)
    other_text = random_text(2, 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, None),
        (7, other_text + "!"),
        (7, other_text + "?"),
    ]
    actual = substring_dedup.remove_repeated_substrings(frame(spark, rows)).collect()
    expected = [
        (0, 0),
        (5, len(text)),
        (5, len(text)),
        (6, 0),
        (7, 1),
        (7, len(other_text) + 1),
    ]
    assert sorted((row.doc_id or 0, len(row.kept)) for row in actual) == expected


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.repeated_substrings(spark, empty_corpus).collect() == []
