"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostweave.llm import personal_data, queries, span_labelers
from hostweave.llm.personal_data import Reliabilities, SpanModel
from tests.llm.corpora import collect_by_doc_id, frame, random_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_sum(digits: str) -> int:
    return sum(map(int, digits[::-2])) + sum(
        int("0246813579"[int(digit)]) for digit in digits[-2::-2]
    )


def reference_base_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        is_card = 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        return {"email": True, "card": is_card, "phone": 8 <= len(digits) <= 15}[kind]

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def random_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Return a random (preceding context, value, PII type) tuple. The type is None for non-PII values."""

    def random_digits(count: int) -> str:
        return "".join(rng.choices("123456789", k=count))

    def random_name() -> str:
        return random_text(rng.random(), 1).title()

    amex = f"37{random_digits(12)}"
    key = "".join(rng.choices("0123456789abcdef", k=40))
    full_name = f"{rng.choice(['Maria', 'John', 'Pierre', 'Sabine', random_name()])} {random_name()}"
    return rng.choice(
        [
            (
                rng.choice(["my card is", "paid with"]),
                amex + str(-luhn_sum(amex + "0") % 10),
                "card",
            ),
            (
                rng.choice(["order", "tracking code"]),
                f"9{random_digits(15)}"[:14],
                None,
            ),
            (
                rng.choice(["call", "ring us on"]),
                f"({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
                "phone",
            ),
            ("part", f"{random_digits(5)}-{random_digits(4)}-{random_digits(4)}", None),
            ("token =", key, "secret"),
            (rng.choice(["commit", "see"]), key, None),
            ("write to", f"{random_name().lower()} [at] example [dot] org", "email"),
            (
                "ssn",
                f"1{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
                "ssn",
            ),
            ("to", "DE89 3704 0044 0532 0130 00", "iban"),
            ("from", f"2001:db8::{random_digits(4)}", "ip"),
            ("found at", f"{random_digits(3)} {random_name()} Street", "address"),
            *[(rng.choice(["signed by", "says Dr."]), full_name, "name")] * 2,
            (
                "visit",
                f"{random_name()} {rng.choice(['Museum', 'Park', random_name()])}",
                None,
            ),
        ]
    )


def make_documents(seed: int, count: int) -> tuple[list[tuple], set[tuple]]:
    rng = random.Random(seed)
    rows = []
    true_spans = set()
    for doc_id in range(count):
        context, value, kind = random_mention(rng)
        prefix = f"😀 {random_text(rng.random(), 6)} {context} "
        rows.append((doc_id, f"{prefix}{value} {random_text(rng.random(), 6)}"))
        true_spans |= (
            {(doc_id, kind, len(prefix), len(prefix + value))} if kind else set()
        )
    return rows, true_spans


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.-+_ (é9",
                "a",
                "b.c",
                "25",
                "256.",
                "1.2.",
                "007",
                "4111 1111 1111 1111",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert list(span_labelers.find_base_spans(text)) == reference_base_spans(text)
    for span in span_labelers.find_candidate_spans(text):
        assert {labeler(span) for labeler in span_labelers.LABELERS.values()} <= {
            -1,
            0,
            1,
        }


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "7 ", "@a", "Ab ", "a:", "a-", "0"):
        span_labelers.find_candidate_spans(fragment * 200_000 + ".1.1.1")
    assert time.process_time() - start_time < 20


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.6, 0.8, 0.7, 0.9])
    labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = (
        labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.6)
    )
    estimate = Reliabilities.estimated(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [estimate.balance, *estimate.accuracies], [0.3, *accuracies], atol=0.015
    )
    model_preds = estimate.probabilities(votes) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (model_preds == (labels[:, 0] > 0)).mean() > (
        majority_preds == (labels[:, 0] > 0)
    ).mean() + 0.02


def test_classifier_detects_held_out_spans_even_without_votes_and_redacts_pii(spark):
    def extract_candidates(rows):
        return frame(spark, rows).select(
            "doc_id", personal_data.extract_span_candidates().alias("spans")
        )

    training_settings = personal_data.TrainingSettings(max_examples=300)
    model = personal_data.fit(
        extract_candidates(make_documents(1, 2000)[0]), training_settings
    )
    rows, true_spans = make_documents(2, 1000)
    predictions = (
        (held_out_df := extract_candidates(rows))
        .withColumn("accepted", model.accepted(held_out_df.spans))
        .collect()
    )
    predicted_spans = {
        (row.doc_id, *span[:3]) for row in predictions for span in row.accepted
    }
    assert len(predicted_spans & true_spans) >= 0.97 * max(
        len(predicted_spans), len(true_spans)
    )
    abstained_spans = {
        (row.doc_id, *span[:3])
        for row in predictions
        for span in row.spans
        if not any(span.votes)
    }
    assert (
        len(abstained_spans & true_spans & predicted_spans)
        >= 0.8 * len(abstained_spans & true_spans)
        > 5
    )

    docs_df = frame(
        spark,
        [
            (1, "says Dr. Maria Quux, é a@b.example +1 10.20.30.40."),
            (2, None),
            (3, "Nothing."),
        ],
    )
    redacted_df = personal_data.redact(docs_df, model)
    assert collect_by_doc_id(redacted_df, "text") == {
        1: ("says Dr. [NAME], é [EMAIL] [PHONE].",),
        2: (None,),
        3: ("Nothing.",),
    }
    assert redacted_df.columns == docs_df.columns


def test_query_keeps_all_base_spans_and_ignores_plain_prose(spark, corpus, texts):
    spans_df = queries.personal_data_spans(spark, corpus)
    actual = collect_by_doc_id(
        spans_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    assert actual.keys() == texts.keys() and any(row[0] for row in actual.values())
    for doc_id, text in texts.items():
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_base_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in PATTERNS
        ]
        assert actual[doc_id][:5] == (
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        )
        assert [
            span for span in actual[doc_id][5].split(",") if span in base_spans
        ] == base_spans
        assert re.search("[0-9]", text) or not actual[doc_id][5]


def test_handles_nulls_duplicates_and_empty_table(spark, empty_corpus):
    rows = [
        (None, "x@y.example"),
        (1, "x@y.example"),
        (1, "x@y.example"),
        (2, None),
        (3, ""),
    ]
    actual = personal_data.find_spans(frame(spark, rows)).collect()
    assert sorted((row.doc_id or 0, len(row.spans)) for row in actual) == [
        (0, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert queries.personal_data_spans(spark, empty_corpus).isEmpty()


def test_saved_model_round_trips_and_redacts_new_documents(
    spark, tmp_path, monkeypatch
):
    train_df = frame(spark, make_documents(1, 400)[0])
    model = personal_data.fit(
        train_df.select(personal_data.extract_span_candidates().alias("spans"))
    )
    model.save(spark, f"{tmp_path}/model.json")
    loaded = SpanModel.load(spark, f"{tmp_path}/model.json")
    assert (
        np.array_equal(loaded.weights, model.weights)
        and loaded.reliabilities.keys() == model.reliabilities.keys()
    )
    assert np.array_equal(
        loaded.reliabilities["name"].accuracies, model.reliabilities["name"].accuracies
    )
    redacted_df = personal_data.redact(
        frame(spark, [(1, "call (212) 555-0142 now")]), loaded
    )
    assert collect_by_doc_id(redacted_df, "text") == {1: ("call [PHONE] now",)}
    monkeypatch.delitem(span_labelers.LABELERS, "company")
    with pytest.raises(ValueError):
        SpanModel.load(spark, f"{tmp_path}/model.json")
