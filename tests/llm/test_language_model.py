import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from hostweave.llm import language_model, queries, shuffling
from hostweave.scratch import staged
from tests.llm.corpora import collect_by_doc_id, frame, random_text


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding ``depth`` bytes in reverse order, bit) for each bit of the text."""
    padded = bytes(depth) + b"".join(token + b" " for token in tokenize(text))
    for i in range(depth, len(padded)):
        bits = f"{padded[i]:08b}"
        yield from (
            (bits[:bit_index], padded[i - depth : i][::-1], int(bits[bit_index]))
            for bit_index in range(8)
        )


class ReferenceContextTree:
    """Reference context tree weighting (CTW) model.

    A bit's probability is the ratio of the weighted probabilities of the training data with and without that bit.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for prefix, context, bit in (
            observation for text in texts for observation in bit_contexts(text, depth)
        ):
            for level in range(depth + 1):
                self.counts[prefix, context[:level]][bit] += 1
                self.children[prefix, context[:level]].add(context[: level + 1])
        self.log_weighted = cache(self.log_weighted)

    def log_weighted(self, prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value)
            for value, count in enumerate(self.counts[prefix, node])
        )
        log_estimate = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5)
        log_estimate -= math.lgamma(zeros + ones + 1) + math.log(math.pi)
        if len(node) == self.depth:
            return log_estimate
        next_node = None if context is None else context[: len(node) + 1]
        log_children = sum(
            self.log_weighted(prefix, child)
            for child in self.children[prefix, node] - {next_node}
        )
        log_children += (
            0 if context is None else self.log_weighted(prefix, next_node, context, bit)
        )
        return (
            max(log_estimate, log_children)
            + math.log1p(math.exp(-abs(log_estimate - log_children)))
            - math.log(2)
        )

    def score(self, text):
        contexts = bit_contexts(text, self.depth)
        return sum(
            self.log_weighted(p, b"", c, bit) - self.log_weighted(p, b"")
            for p, c, bit in contexts
        ) / math.log(10)


def test_baseline_matches_reference_and_model_compresses_held_out_text(
    spark, corpus, texts
):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    total = counts.total()
    columns = (
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "bits_per_byte",
    )
    actual = collect_by_doc_id(queries.language_model_scores(spark, corpus), *columns)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        assert actual[doc_id][:5] == (
            held_out[doc_id],
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
            pytest.approx(base_score),
        )
    bits_per_byte = sorted(actual[doc_id][5] for doc_id in texts if held_out[doc_id])
    assert 1 < bits_per_byte[len(bits_per_byte) // 2] < 3


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_on_new_corpus_match_reference(spark, depth):
    train_texts = [
        random_text(1, 40),
        "the cat the hat " * 9,
        "the cat the hat " * 9,
        "Éa",
        None,
    ]
    model = language_model.fit(
        language_model.build_blocked_corpus(
            frame(spark, [(1, text) for text in train_texts]), depth=depth
        )
    )
    rows = [
        (1, "The  hat"),
        (1, "The  hat"),
        (None, random_text(2, 6)),
        (2, None),
        (3, "中 zq"),
        (4, train_texts[0]),
    ]
    corpus = language_model.build_blocked_corpus(
        frame(spark, rows), depth=depth, block_bytes=10
    )
    scored_rows = language_model.score(corpus, model).collect()
    tree = ReferenceContextTree(train_texts, depth)
    expected = sorted((tree.score(text), doc_id) for doc_id, text in rows)
    assert sorted((row.score, row.doc_id) for row in scored_rows) == [
        (pytest.approx(score), doc_id) for score, doc_id in expected
    ]


def test_empty_table_returns_no_scores_and_fits_uniform_model(spark):
    empty_corpus = language_model.build_blocked_corpus(frame(spark, []), depth=0)
    model = language_model.fit(empty_corpus)
    assert language_model.score(empty_corpus, model).collect() == []
    (row,) = language_model.score(
        language_model.build_blocked_corpus(frame(spark, [(1, "a b")]), depth=0), model
    ).collect()
    assert (row.n_known, row.base_score, row.bits_per_byte) == (0, 0, pytest.approx(8))


def test_tables_that_scale_with_corpus_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(shuffling, "staged", lambda df: df.explain() or staged(df))
    corpus = language_model.build_blocked_corpus(
        frame(spark, [(1, random_text(1, 40))]), depth=1
    )
    assert language_model.score(corpus, language_model.fit(corpus)).count() == 1
    plans = capsys.readouterr().out
    assert plans.count("Join") == 4 and "Broadcast" not in plans
