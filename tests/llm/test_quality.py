import math
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from hostweave.llm import quality, queries
from tests.llm.corpora import collect_by_doc_id, frame, random_text, write_tables

FAST_TRAINING_SETTINGS = quality.TrainingSettings(
    hash_bits=12, shards=2, epochs=2, max_examples=60
)


def reference_features(text: str | None, hash_bits: int) -> dict[int, float]:
    def classify_byte(byte: int) -> int:
        char_classes = [
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            ".,;:",
            "!?",
        ]
        return (
            1
            if byte > 127
            else next(
                (i + 1 for i, chars in enumerate(char_classes) if chr(byte) in chars), 7
            )
        )

    words = (text or "").encode().split()
    hash_multiplier = 0x9E3779B97F4A7C15
    buckets = Counter()
    word_shapes = [
        (3 << 32)
        + 512 * (word == prev_word)
        + 64 * min(len(word) // 4, 5)
        + 8 * classify_byte(word[0])
        + classify_byte(word[-1])
        for prev_word, word in zip([None, *words], words)
    ]
    for tokens in (
        [1 << 32, *map(zlib.crc32, words), 1 << 32],
        [2 << 32, *word_shapes, 2 << 32],
    ):
        unigrams = [token * hash_multiplier % 2**64 for token in tokens]
        bigrams = [
            (unigram >> 7 ^ token) * hash_multiplier % 2**64
            for unigram, token in zip(unigrams, tokens[1:])
        ]
        buckets.update(ngram >> 64 - hash_bits for ngram in unigrams + bigrams)
    return {
        bucket: math.sqrt(count / (len(words) + 2)) for bucket, count in buckets.items()
    } | {2**hash_bits: 1.0}


class ReferenceFtrlLearner:
    """Reference FTRL-Proximal implementation that updates one coordinate at a time."""

    def __init__(self, settings: quality.TrainingSettings):
        self.settings = settings
        self.z = Counter()
        self.n = Counter()

    def weight(self, feature: int) -> float:
        z, settings = self.z[feature], self.settings
        denominator = (
            settings.beta + math.sqrt(self.n[feature])
        ) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z) <= settings.l1
            else (math.copysign(settings.l1, z) - z) / denominator
        )

    def score(self, text: str | None) -> float:
        features = reference_features(text, self.settings.hash_bits)
        return 1 / (
            1
            + math.exp(
                -sum(
                    self.weight(feature) * value for feature, value in features.items()
                )
            )
        )

    def learn(self, text: str | None, label: int) -> None:
        error = self.score(text) - label
        for feature, value in reference_features(text, self.settings.hash_bits).items():
            gradient, n = error * value, self.n[feature]
            sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / self.settings.alpha
            self.z[feature] += gradient - sigma * self.weight(feature)
            self.n[feature] += gradient**2


def test_scores_and_filtering_match_reference_learner(spark):
    # Simulate low-quality documents by repeating one uppercase word.
    texts = [
        (
            f"{random_text(n, 25)} Été, 42."
            if n % 2
            else f"{random_text(n, 1).upper()}!! #" * 9
        )
        for n in range(30)
    ] + [None]
    docs_df = frame(spark, list(enumerate(texts)))
    settings = quality.TrainingSettings(10, shards=1, epochs=2)
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "id % 2 AS label", "xxhash64(42, id) AS lot"
    )
    model = quality.train(docs_df, labels_df, settings)
    reference = ReferenceFtrlLearner(settings)
    hash_ordered_ids = [row.doc_id for row in labels_df.orderBy("lot").collect()]
    for epoch in range(settings.epochs):
        for doc_id in np.random.default_rng([42, epoch]).permutation(hash_ordered_ids):
            reference.learn(texts[doc_id], doc_id % 2)
    actual = collect_by_doc_id(
        docs_df.select("doc_id", model.score().alias("score")), "score"
    )
    assert actual == {
        doc_id: (pytest.approx(reference.score(text), rel=1e-9),)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(quality.filter_by_quality(docs_df, model)).keys() == set(
        range(1, 30, 2)
    )
    assert 30 in collect_by_doc_id(
        quality.filter_by_quality(docs_df, model, threshold=actual[30][0])
    )


def test_held_out_recall_and_specificity_meet_thresholds(spark, tables):
    actual = collect_by_doc_id(
        queries.quality_scores(spark, tables), "held_out", "score", "predicted"
    )
    assert (
        len(actual)
        == pq.read_table(f"{tables}/documents.parquet", columns=["doc_id"]).num_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in actual.values()
    )
    labels = [
        row
        for row in pq.read_table(f"{tables}/labels.parquet").to_pylist()
        if actual[row["doc_id"]][0]
    ]
    confusion_matrix = Counter(
        (row["quality"], actual[row["doc_id"]][2]) for row in labels
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.7 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    documents = [
        {"doc_id": doc_id, "text": random_text(doc_id, 9) if doc_id else None}
        for doc_id in range(40)
    ]
    tables_dir = write_tables(
        tmp_path,
        documents,
        [{"doc_id": doc_id, "quality": 1} for doc_id in held_out_ids],
    )
    actual = collect_by_doc_id(
        queries.quality_scores(spark, tables_dir), "held_out", "score"
    )
    assert actual == {doc_id: (doc_id in held_out_ids, 0.5) for doc_id in range(40)}


def test_training_handles_edge_cases_and_is_independent_of_partitioning(spark):
    # Simulate low-quality documents by repeating one word.
    rows = [
        (
            doc_id,
            (
                random_text(doc_id, 40)
                if doc_id % 2
                else f"{random_text(doc_id, 1)} " * 40
            ),
        )
        for doc_id in range(100)
    ]
    rows += [(None, random_text(200, 30_000)), rows[1], (200, None)]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(100)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (200, 0),
        (999, 1),
    ]
    docs_df = frame(spark, rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, label int")
    model = quality.train(docs_df, labels_df, FAST_TRAINING_SETTINGS)
    assert np.allclose(
        model.weights,
        quality.train(docs_df.coalesce(1), labels_df, FAST_TRAINING_SETTINGS).weights,
    )
    filtered_df = quality.filter_by_quality(docs_df.filter("text IS NOT NULL"), model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [None, 1, *range(1, 100, 2)]
    )


def test_empty_table_returns_no_scores(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).collect() == []
