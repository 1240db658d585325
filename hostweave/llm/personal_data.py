"""Detect personal data (PII) using weak supervision, without labelled examples (Ratner et al. 2016).

Patterns generate candidate spans, and pattern, gazetteer and context labelers vote on them. Expectation-maximisation
estimates each labeler's accuracy for each kind from their agreement over the whole corpus (Dawid and Skene 1979), which
turns the votes into probabilistic labels. These train a logistic regression that also uses a span's shape and the
words in and around it, so it generalises to spans on which all labelers abstain.

Only the vote pattern counts (a few thousand rows at most) and the weights are collected to the driver.
"""

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hostweave import files
from hostweave.llm.batches import lengths_to_offsets, apply_row_udf
from hostweave.llm.documents import doc_id, text_bytes
from hostweave.llm.shuffling import stored
from hostweave.llm.span_labelers import (
    KINDS,
    LABELERS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    extract_words,
)
from hostweave.scratch import ship_package

# Prior labeler accuracy, and the strength of the prior as a pseudo-count of spans.
PRIOR_ACCURACY, PRIOR_SPANS = 0.85, 10

# Clip estimates so that no labeler is treated as perfect or worse than chance, and no class balance is extreme.
ACCURACY_RANGE = (0.55, 0.98)
BALANCE_RANGE = (0.2, 0.8)

# The training target for a span on which all labelers abstain.
NO_VOTE_PROBABILITY = 0.1

_BUCKETS_PER_KIND = 1 << 15
_SAMPLING_BUCKETS = 1 << 40
_SPAN_FIELDS = "kind: string, start: int, end: int, is_base: boolean"
_CANDIDATES_SCHEMA = (
    f"array<struct<{_SPAN_FIELDS}, votes: array<int>, features: array<int>>>"
)

# A span's leading features are its votes plus its first and last words, which the gazetteers look up.
_NUM_LABELING_FEATURES = len(LABELERS) + 2


@dataclass(frozen=True)
class TrainingSettings:
    """Each kind's classifier is trained on at most ``max_examples`` distinct spans, sampled by hash.

    Features that occur in fewer than ``min_support`` examples are ignored. Reliabilities are estimated from all spans.
    """

    max_examples: int = 20_000
    min_support: int = 3
    steps: int = 150
    l2: float = 0.3


@dataclass(frozen=True)
class Reliabilities:
    """The label model for one kind: the fraction of voted spans that are personal data, and each labeler's accuracy."""

    balance: float
    accuracies: np.ndarray

    @classmethod
    def estimated(cls, votes: np.ndarray, counts: np.ndarray) -> "Reliabilities":
        """Estimate reliabilities by expectation-maximisation from distinct vote patterns and their span counts."""
        counts = counts * votes.any(axis=1)
        estimate = cls(0.5, np.full(votes.shape[1], PRIOR_ACCURACY))
        for _ in range(1000):
            positive_counts = counts * estimate.probabilities(votes)
            correct_counts = positive_counts @ (votes > 0) + (
                counts - positive_counts
            ) @ (votes < 0)
            accuracies = (correct_counts + PRIOR_SPANS * PRIOR_ACCURACY) / (
                counts @ (votes != 0) + PRIOR_SPANS
            )
            balance = (positive_counts.sum() + PRIOR_SPANS / 2) / (
                counts.sum() + PRIOR_SPANS
            )
            previous = estimate
            estimate = cls(
                np.clip(balance, *BALANCE_RANGE), np.clip(accuracies, *ACCURACY_RANGE)
            )
            if np.allclose(
                [previous.balance, *previous.accuracies],
                [estimate.balance, *estimate.accuracies],
                0,
                1e-9,
            ):
                break
        return estimate

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a span is personal data for each row of votes."""
        odds = (
            self.balance
            / (1 - self.balance)
            * np.prod((self.accuracies / (1 - self.accuracies)) ** votes, axis=1)
        )
        return np.where(votes.any(axis=1), odds / (1 + odds), NO_VOTE_PROBABILITY)


@dataclass(frozen=True)
class SpanModel:
    """The labeler ``reliabilities`` for each kind seen in training, and the classifier's ``weights``."""

    reliabilities: Mapping[str, Reliabilities]
    weights: np.ndarray

    def accepted(self, candidates: Column, threshold: float = 0.5) -> Column:
        """Keep base spans and those above ``threshold``, with ``kind``, ``start``, ``end``, ``is_base``, ``score``."""
        weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def filter_spans(span_lists):
            spans = span_lists.flatten()
            field_names = ["kind", "start", "end", "is_base"]
            features = pc.list_flatten(spans.field("features"))
            span_indices = pc.list_parent_indices(spans.field("features"))
            scores = _sigmoid(
                np.bincount(span_indices, weights.value[features], len(spans))
            )
            is_accepted = spans.field("is_base").to_numpy(zero_copy_only=False) | (
                scores > threshold
            )
            scored = pa.StructArray.from_arrays(
                [*map(spans.field, field_names), pa.array(scores)],
                [*field_names, "score"],
            )
            lengths = np.bincount(
                pc.list_parent_indices(span_lists).filter(is_accepted),
                minlength=len(span_lists),
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), scored.filter(is_accepted)
            )

        return F.arrow_udf(
            filter_spans, f"array<struct<{_SPAN_FIELDS}, score: double>>"
        )(candidates)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON for use on new documents. The file contains feature hashes but no document text."""
        features = np.flatnonzero(self.weights)
        reliabilities = {
            kind: {
                "balance": float(estimate.balance),
                "accuracies": dict(zip(LABELERS, estimate.accuracies.tolist())),
            }
            for kind, estimate in self.reliabilities.items()
        }
        sparse_weights = {
            "features": features.tolist(),
            "weights": self.weights[features].tolist(),
        }
        files.write_json(
            spark,
            path,
            {
                "layout": _feature_layout(),
                "reliabilities": reliabilities,
                **sparse_weights,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanModel":
        """Load a saved model. Reject one fitted with different kinds or labelers, as its features would not match."""
        saved = files.read_json(spark, path)
        if saved["layout"] != _feature_layout():
            raise ValueError(
                f"The model at {path} was fitted with other kinds or labelers: {saved['layout']}"
            )
        reliabilities = {
            kind: Reliabilities(
                estimate["balance"],
                np.array([estimate["accuracies"][name] for name in LABELERS]),
            )
            for kind, estimate in saved["reliabilities"].items()
        }
        return cls(
            reliabilities, _to_dense_weights(saved["features"], saved["weights"])
        )


def find_spans(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Fit a model to the documents and return each row's ``doc_id`` and ``spans``, ordered by kind and start.

    Each text is read once, in full. Offsets are zero-based code point positions, ends are exclusive, and only base
    spans of different kinds can overlap. Null or empty texts have no spans, rows with null or duplicate ids are
    processed normally, other columns are ignored, and empty input gives an empty result.
    """
    candidates = stored(
        documents.select(doc_id(), extract_span_candidates().alias("spans"))
    )
    return candidates.withColumn(
        "spans", fit(candidates, settings).accepted(F.col("spans"))
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace detected spans with placeholders such as ``[EMAIL]``. Null texts and other columns are unchanged."""
    masked = apply_row_udf(
        _mask_spans, "string", text_bytes(), model.accepted(extract_span_candidates())
    )
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def extract_span_candidates(text: str = "text") -> Column:
    """Extract candidate spans from the named column, each with its ``votes`` and hashed ``features``."""
    ship_package(SparkSession.active())
    result_type = to_arrow_type(DataType.fromDDL(_CANDIDATES_SCHEMA))

    def extract_spans(texts):
        candidates = [()] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
            candidates[row] = list(
                map(
                    _featurize_span,
                    find_candidate_spans(texts[row].as_py().decode(errors="replace")),
                )
            )
        return pa.array(candidates, result_type)

    return F.arrow_udf(extract_spans, _CANDIDATES_SCHEMA)(text_bytes(text))


def fit(
    candidates: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> SpanModel:
    """Fit a model to a ``spans`` column from ``extract_span_candidates``. The model adds no spans of unseen kinds."""
    spans = candidates.selectExpr("inline(spans)")
    reliabilities = {}
    sample_thresholds = []
    vote_patterns = sorted(spans.groupBy("kind", "votes").count().collect())
    for kind in KINDS:
        kind_patterns = [row for row in vote_patterns if row.kind == kind]
        counts = np.array([row["count"] for row in kind_patterns])
        sample_thresholds.append(
            _SAMPLING_BUCKETS * settings.max_examples / max(float(counts.sum()), 1)
        )
        if kind_patterns:
            reliabilities[kind] = Reliabilities.estimated(
                np.array([row.votes for row in kind_patterns]), counts
            )

    hashed_spans = spans.select(
        "kind",
        "votes",
        "features",
        F.pmod(F.xxhash64("features"), F.lit(_SAMPLING_BUCKETS)).alias("lot"),
    )
    sample = hashed_spans.where(
        F.col("lot")
        < F.map_from_arrays(F.lit(list(KINDS)), F.lit(sample_thresholds))[F.col("kind")]
    )

    def train_classifier(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("lot")[: settings.max_examples]
        votes, features = (
            np.stack(examples[name].to_numpy()) for name in ("votes", "features")
        )
        targets = reliabilities[examples["kind"][0].as_py()].probabilities(votes)
        return pa.table(
            _train_classifier(features, targets, votes.any(axis=1), settings),
            ["feature", "weight"],
        )

    sparse_weights = (
        sample.distinct()
        .groupBy("kind")
        .applyInArrow(train_classifier, "feature int, weight double")
        .toArrow()
    )
    return SpanModel(
        reliabilities,
        _to_dense_weights(
            sparse_weights["feature"].to_numpy(), sparse_weights["weight"].to_numpy()
        ),
    )


def _to_dense_weights(features: Sequence[int], values: Sequence[float]) -> np.ndarray:
    weights = np.zeros(len(KINDS) * _BUCKETS_PER_KIND + 1)
    weights[features] = values
    return weights


def _feature_layout() -> dict:
    return {
        "kinds": list(KINDS),
        "labelers": list(LABELERS),
        "buckets": _BUCKETS_PER_KIND,
    }


def _featurize_span(span: Span) -> tuple:
    """Build a candidate record with votes and hashed features. Feature 0 marks an abstention and has zero weight."""
    votes = [int(labeler(span)) for labeler in LABELERS.values()]
    shape = re.sub(
        r"[^\W\dA-Z]+",
        "a",
        re.sub("[A-Z]+", "A", re.sub("[0-9]", "9", span.value[:40])),
    )
    words = extract_words(span.value) or [""]
    before = ["", "", "", *span.before]
    after = [*span.after, ""]
    raw_features = [
        *votes,
        words[0],
        words[-1],
        "always",
        shape,
        *before[-3:],
        after[0],
    ]
    offset = 1 + KINDS.index(span.kind) * _BUCKETS_PER_KIND
    features = [
        offset + zlib.crc32(f"{i} {value}".encode()) % _BUCKETS_PER_KIND
        for i, value in enumerate(raw_features)
    ]
    return (
        *span[:4],
        votes,
        [feature * bool(vote) for feature, vote in zip(features, votes)]
        + features[len(votes) :],
    )


def _train_classifier(
    features: np.ndarray,
    targets: np.ndarray,
    has_votes: np.ndarray,
    settings: TrainingSettings,
) -> list:
    """Train a logistic regression with full-batch AdaGrad and return the selected features and their weights.

    The labeling features alone would explain the targets, so every span with votes is added again with them masked.
    """
    feature_ids, indices, support = np.unique(
        np.append(0, features), return_inverse=True, return_counts=True
    )
    indices = indices[1:].reshape(features.shape)
    is_used = support >= settings.min_support
    is_used[indices[:, : len(LABELERS)]], is_used[0] = True, False
    masked_indices = indices[has_votes] * (
        np.arange(indices.shape[1]) >= _NUM_LABELING_FEATURES
    )
    indices = np.vstack([indices, masked_indices])
    targets = np.append(targets, targets[has_votes])
    weights = np.zeros(len(feature_ids))
    squared_grad_sum = np.full(len(feature_ids), 1e-9)
    for _ in range(settings.steps):
        errors = _sigmoid(weights[indices].sum(axis=1)) - targets
        loss_gradient = np.bincount(
            indices.ravel(), errors.repeat(indices.shape[1]), len(weights)
        )
        gradient = (loss_gradient + settings.l2 * weights) * is_used
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return [feature_ids[is_used].astype(np.int32), weights[is_used]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _mask_spans(text: bytes, spans: list[dict]) -> str:
    decoded = text.decode(errors="replace")
    parts = []
    cursor = 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [decoded[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, decoded[cursor:]])
