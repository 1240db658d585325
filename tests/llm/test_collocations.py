import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostweave.llm import collocations, phrase_counts, queries, queries_sql
from hostweave.llm.double_array import DoubleArray
from hostweave.llm.phrase_counts import CountSettings
from tests.building import frame as table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import frame, run_sql_on_documents


def reference_collocations(
    rows: list[tuple], top_k: int, settings: CountSettings
) -> list[tuple]:
    result, texts_by_lang = [], defaultdict(list)
    for _, text, lang in rows:
        texts_by_lang["und" if lang is None else lang].append(
            (text or "").encode().lower().decode()
        )
    for lang, texts in texts_by_lang.items():
        segments = [
            re.findall("[^ \t]+", segment)
            for text in texts
            for segment in re.split("[.,;:!?\n-\r]", text)
        ]
        sizes = range(1, settings.max_words + 1)
        ngram_counts = Counter(
            tuple(words[i : i + n])
            for words in segments
            for n in sizes
            for i in range(len(words) - n + 1)
        )
        candidates = {
            " ".join(words): count
            for words, count in ngram_counts.items()
            if len(words) > 1 and count >= settings.min_count
        }
        scored = []
        for phrase, count in candidates.items():
            longer_counts = [
                freq
                for other, freq in candidates.items()
                if f" {phrase} " in f" {other} " and other != phrase
            ]
            if 100 * max(longer_counts, default=0) < 50 * count:
                words = tuple(phrase.split(" "))
                split_counts = [
                    (ngram_counts[words[:k]], ngram_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                left, right = min(
                    split_counts,
                    key=lambda pair: 10**6 * count * count // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        count,
                        left,
                        right,
                        sum(map(len, segments)),
                        10**6 * count * count // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(result)


def make_rows() -> list[tuple]:
    """Generate synthetic ``(doc_id, text, lang)`` rows."""
    rng = random.Random(0)
    words = ["a", "B", "b", "é", "É", "c d", "x" * 3000, "你", "e", "f", "g'"]
    separators = [" "] * 12 + ["\t ", ", ", ".", "\n", "\v", "?! "]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(size))
        for size in range(15, 75)
    ]
    texts += [
        None,
        "",
        " . ",
        "la " * 20_000,
        "New York City! " * 7 + "new york",
        "one",
        "two",
        "one",
        "two",
    ]
    rows = [
        (n % 50 or None, text, ["en", None, "und", "en us", ""][n % 5])
        for n, text in enumerate(texts)
    ]
    return rows + rows[:9]


@pytest.mark.parametrize(
    "settings, is_broadcast",
    [
        (CountSettings(max_words=4, min_count=3, block_bytes=90_000), True),
        (CountSettings(min_count=3, block_bytes=90_000, broadcast_bytes=0), False),
        (CountSettings(min_count=3, bucket_bits=7), False),
    ],
    ids=["broadcast tries", "too large to broadcast", "colliding buckets"],
)
def test_collocations_match_reference(spark, monkeypatch, settings, is_broadcast):
    monkeypatch.setattr(phrase_counts, "_BYTES_PER_TRIE", 100_000)
    if is_broadcast:
        monkeypatch.delattr(phrase_counts, "_count_own_candidates")
    rows = make_rows()
    actual_df = collocations.top_collocations(
        frame(spark, rows).withColumn("lang", F.col("source")), 40, settings=settings
    )
    assert collect_sorted_rows(actual_df) == reference_collocations(rows, 40, settings)


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql_on_documents(corpus, queries_sql.PHRASE_COLLOCATIONS)
    assert len(expected) > 100
    assert_same_rows(queries.phrase_collocations(spark, corpus), expected)


def test_empty_table_returns_no_collocations(spark, empty_corpus):
    assert queries.phrase_collocations(spark, empty_corpus).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**14 - 1
    left = 10**14 - 1
    right = 10**14
    counts = [("en", "p q", phrase_count), ("en", "p", left), ("en", "q", right)]
    (row,) = collocations.score_phrases(
        table(spark, counts, "lang string, phrase string, count bigint")
    ).collect()
    assert (row.score, row.l, row.r) == (999_999, left, right)


def test_double_array_trie_counts_sequences_and_is_compact():
    tokens = (
        np.minimum(np.random.default_rng(0).zipf(1.2, 60_000), 9000).astype(np.int32)
        - 2
    )
    windows = np.lib.stride_tricks.sliding_window_view(tokens[:20_000], 3)
    sequences = np.where(np.minimum.accumulate(windows, axis=1) < 0, -1, windows)[
        windows[:, 0] >= 0
    ]
    trie, states = DoubleArray.of(sequences)
    counts = Counter(
        tuple(tokens[i : i + n]) for n in (1, 2, 3) for i in range(len(tokens) - n + 1)
    )
    assert trie.visits(tokens)[states].tolist() == [
        counts[tuple(row[row >= 0])] for row in sequences
    ]
    assert (trie.check > 0).mean() > 0.5
