from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostweave.llm import syncmers
from hostweave.llm.hashing import GOLDEN_GAMMA
from tests.llm.corpora import collect_by_doc_id, frame, random_text


def anchors(text, *sizes):
    return np.frombuffer(syncmers.closed_syncmers(text, *sizes), syncmers.ANCHOR_DTYPE)


def reference_syncmer_starts(text, k, s):
    smers = (int.from_bytes(text[i : i + s], "little") for i in range(len(text)))
    hashes = [(smer << 64 - 8 * s) * int(GOLDEN_GAMMA) % 2**64 for smer in smers]
    windows = [hashes[i : i + k - s + 1] for i in range(len(text) - k + 1)]
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


@settings(database=None, deadline=None)
@given(st.binary(max_size=120), st.sampled_from([(32, 8), (11, 3), (5, 4)]))
def test_anchors_start_or_end_with_minimum_smer(text, sizes):
    assert anchors(text, *sizes)["start"].tolist() == (
        reference_syncmer_starts(text, *sizes) or [0]
    )


def test_anchors_cover_long_text_and_hashes_depend_only_on_content():
    text = (random_text(1, 15_000) * 2).encode()
    actual = anchors(text)
    assert actual["start"].tolist() == reference_syncmer_starts(text, 32, 8)
    assert np.diff([-1, *actual["start"].tolist(), len(text) - 31]).max() <= 24
    kmer_hashes = {
        (text[start : start + 32], hash_value) for start, hash_value in actual.tolist()
    }
    assert (
        len(kmer_hashes)
        == len(dict(kmer_hashes))
        == len(set(actual["hash"].tolist()))
        < len(actual)
    )


def test_moved_passage_is_located_in_both_texts(spark):
    passage = random_text(1, 200)
    prefix = random_text(2, 200)
    rows = [
        (1, prefix + passage, passage + random_text(3, 200)),
        (2, "ab " * 900, "ab " * 900),
        (3, passage, prefix),
    ]
    rows += [(4, None, ""), (5, "short", "other"), (6, "a" * 331, "a" * 131)]
    comparison = syncmers.compare_fingerprints(
        syncmers.fingerprint("text"), syncmers.fingerprint("source")
    )
    actual = collect_by_doc_id(
        frame(spark, rows).withColumn("match", comparison),
        "match.likeness",
        "match.passages",
    )
    assert [actual[doc_id][0] for doc_id in range(1, 7)] == [
        pytest.approx(0.5, abs=0.06),
        1,
        0,
        1,
        0,
        0.5,
    ]
    ((text_start, source_start, _),) = actual[1][1]
    assert text_start - source_start == len(prefix) and source_start < 24
    assert (
        spark.range(1)
        .select(syncmers.compare_fingerprints(F.lit(None).cast("binary"), F.lit(b"")))
        .first()[0]
        is None
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "x" * 40), (1, None), (1, ""), (2, "twice"), (2, "twice")]]
)
def test_every_row_gets_a_fingerprint(spark, rows):
    actual = Counter(
        map(tuple, syncmers.fingerprint_documents(frame(spark, rows)).collect())
    )
    assert actual == Counter(
        (doc_id, syncmers.closed_syncmers((text or "").encode()))
        for doc_id, text in rows
    )


def test_similarity_equals_dice_coefficient_of_reference_anchors(spark):
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    pairs = [
        (text_a, text_b),
        (text_a, text_a[:600] + text_b[:600]),
        (text_a * 3, text_a),
        ("ab" * 90, "ab" * 40),
        ("x", "x"),
        ("", ""),
    ]

    def count_reference_anchors(text: bytes) -> Counter:
        return Counter(
            [
                text[start : start + 32]
                for start in reference_syncmer_starts(text, 32, 8)
            ]
            or [text]
        )

    similarity = syncmers.compare_fingerprints(
        syncmers.fingerprint("text"), syncmers.fingerprint("source")
    )["likeness"]
    actual = collect_by_doc_id(
        frame(spark, [(n, *pair) for n, pair in enumerate(pairs)]).withColumn(
            "near", similarity
        ),
        "near",
    )
    for doc_id, pair in enumerate(pairs):
        left, right = (count_reference_anchors(text.encode()) for text in pair)
        assert actual[doc_id] == (2 * (left & right).total() / (left + right).total(),)
