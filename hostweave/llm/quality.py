"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al. 2013).

Each word yields two tokens, the word itself and its shape: the character classes of its first and last byte, its
bucketed length, and whether it repeats the previous word. Shape features let the model detect junk made of unseen words.

Each epoch trains on all shards in parallel from the same optimiser state, then averages the resulting states. Only
this fixed-size state is collected and broadcast.
"""

import math
import string
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostweave.llm.batches import apply_row_udf
from hostweave.llm.documents import WHITE_SPACE, doc_id, text_bytes
from hostweave.llm.hashing import GOLDEN_GAMMA
from hostweave.llm.shuffling import stored
from hostweave.scratch import ship_package

THRESHOLD = 0.7

_BYTE_CLASSES = (
    WHITE_SPACE.decode(),
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
)
_BYTE_CLASS_TABLE = bytes(
    (
        1
        if byte > 127
        else next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            7,
        )
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Labelled rows are downsampled to at most ``max_examples`` using a seeded hash."""

    hash_bits: int = 18
    longest_gram: int = 2
    max_examples: int = 20_000
    shards: int = 8
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model. ``weights`` holds one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: TrainingSettings

    def score(self, text: str = "text") -> Column:
        """Return the probability of label 1 for the full text in column ``text``. Nulls are scored as empty text."""
        weights = SparkSession.active().sparkContext.broadcast(self.weights)
        return apply_row_udf(
            partial(_quality_score, weights=weights, settings=self.settings),
            "double",
            text_bytes(text),
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Null ids and other labels are skipped. Duplicate ids resolve to the minimum label and the maximum text. With no
    training examples, every text scores 0.5. The model does not depend on input partitioning.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.min("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(documents.select(doc_id()).distinct(), "doc_id")
    sample_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    sample = stored(
        matched_labels.withColumn("lot", sample_hash)
        .orderBy("lot")
        .limit(settings.max_examples)
    )
    texts = documents.select(doc_id(), text_bytes()).join(F.broadcast(sample), "doc_id")
    examples = stored(texts.groupBy("lot", "label").agg(F.max("text").alias("text")))
    shards = examples.withColumn(
        "shard", F.pmod("lot", F.lit(settings.shards)).cast("int")
    )
    shards = shards.repartitionById(settings.shards, "shard").groupBy("shard")

    ship_package(documents.sparkSession)
    state = np.zeros((2, 2**settings.hash_bits + 1))
    for epoch in range(settings.epochs):
        broadcast_state = documents.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            return _train_epoch(shard, broadcast_state.value, epoch, settings)

        deltas = shards.applyInArrow(
            train_shard, "feature bigint, pull double, squares double"
        )
        totals = (
            deltas.groupBy("feature")
            .agg(*(F.sum(name).alias(name) for name in ("pull", "squares")))
            .toArrow()
        )
        state[:, totals["feature"].to_numpy()] += (
            np.array([totals["pull"], totals["squares"]]) / settings.shards
        )
        broadcast_state.destroy()
    return QualityModel(_compute_ftrl_weights(*state, settings), settings)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns. An untrained model keeps every row."""
    return (
        documents.filter(model.score() >= threshold)
        if model.weights.any()
        else documents
    )


def hash_ngram_features(
    text: bytes, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices (n-gram hash buckets) and values (square-root frequencies), plus the intercept."""
    word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.int64)
    byte_classes = np.frombuffer(
        b" ".join([b"", text, b""]).translate(_BYTE_CLASS_TABLE), np.uint8
    )
    starts, ends = np.flatnonzero(np.diff(byte_classes > 0)).reshape(-1, 2).T
    shapes = (
        np.minimum((ends - starts) // 4, 5) * 64
        + byte_classes[starts + 1] * 8
        + byte_classes[ends]
    )
    shapes[1:] += 512 * (word_hashes[1:] == word_hashes[:-1])
    # Pad both sequences with boundary tokens, whose relative frequency encodes the text length.
    tokens = np.full((2, len(word_hashes) + 2), [[1 << 32], [2 << 32]], np.uint64)
    tokens[:, 1:-1] = word_hashes, shapes + (3 << 32)
    ngram_hashes = [tokens * GOLDEN_GAMMA]
    for offset in range(1, settings.longest_gram):
        ngram_hashes.append(
            (ngram_hashes[-1][:, :-1] >> 7 ^ tokens[:, offset:]) * GOLDEN_GAMMA
        )
    buckets = (
        np.concatenate(ngram_hashes, axis=None) >> 64 - settings.hash_bits
    ).astype(np.int32)
    features, counts = np.unique(buckets, return_counts=True)
    return np.append(features, 2**settings.hash_bits), np.append(
        np.sqrt(counts / tokens.shape[1]), 1.0
    )


def _sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(min(-margin, 700)))


def _quality_score(
    text: bytes, weights: Broadcast, settings: TrainingSettings
) -> float:
    features, values = hash_ngram_features(text, settings)
    return _sigmoid((weights.value[features] * values).sum())


def _compute_ftrl_weights(
    linear: np.ndarray, grad_sq_sum: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Compute the FTRL weights, which minimise the cumulative linearised loss plus the regularisation terms."""
    soft_thresholded = np.sign(linear) * np.maximum(np.abs(linear) - settings.l1, 0)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(grad_sq_sum)) / settings.alpha + settings.l2
    )


def _train_epoch(
    examples: pa.Table, state: np.ndarray, epoch: int, settings: TrainingSettings
) -> pa.Table:
    """Train for one epoch and return per-feature deltas of the linear (z) and squared-gradient (n) accumulators."""
    linear, grad_sq_sum = state.copy()
    order = np.random.default_rng([settings.seed, epoch]).permutation(
        np.argsort(examples["lot"].to_numpy())
    )
    texts = examples["text"]
    labels = examples["label"].to_numpy()
    for row in order:
        features, values = hash_ngram_features(texts[row].as_py(), settings)
        old_sq_sum = grad_sq_sum[features]
        weights = _compute_ftrl_weights(linear[features], old_sq_sum, settings)
        gradient = (_sigmoid((weights * values).sum()) - labels[row]) * values
        grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
        linear[features] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / settings.alpha * weights
        )
    updated = np.flatnonzero(linear != state[0])
    return pa.table(
        {
            "feature": updated,
            "pull": (linear - state[0])[updated],
            "squares": (grad_sq_sum - state[1])[updated],
        }
    )
