"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

A licence is usually a small part of a document, so each template is compared with every sliding window of the same word
count, or with the whole text if that is shorter. Two sets can only reach a coefficient of t if each is at least
t / (2 - t) times the size of the other. Applying this bound to the bigrams that a text shares with a template prunes
nearly all templates before any window is scored.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.llm.batches import apply_row_udf
from hostweave.llm.documents import doc_id, text_bytes
from hostweave.llm.license_templates import load_standard_templates

MIN_DICE = 0.8

_BYTE_NORMALISATION_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else 32 for value in range(256)
).lower()
# No-break space, the copyright sign and general punctuation such as curly quotes and dashes, in UTF-8.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\xa0\xa9]|\xe2\x80[\x80-\xbf]")
_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = "array<struct<license: string, dice: double, shared_bigrams: int>>"


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, all licence ``matches``, and the ``license`` and ``dice`` of the best match.

    ``templates`` holds ``(license_id, text)`` pairs and defaults to the standard templates. Matches are ranked by the
    number of shared minus unshared bigrams between window and template, with ties broken by licence id. A match that
    overlaps a better one is dropped, so a full licence text suppresses similar licences and the notices it quotes.
    Texts with no match, including null or empty ones, get a null licence. Rows with null or duplicate ids are scanned
    as usual.
    """
    index = _TemplateIndex(
        load_standard_templates() if templates is None else templates, min_dice
    )
    scanned = documents.select(
        doc_id(),
        apply_row_udf(index.matches, _MATCHES_SCHEMA, text_bytes()).alias("matches"),
    )
    best_match = F.get("matches", 0)
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def extract_normalised_words(text: bytes) -> list[bytes]:
    """Split into words, lowercasing ASCII, removing punctuation and comment markers, and mapping "licence" to "license"."""
    return (
        _MULTIBYTE_PUNCTUATION.sub(b" ", text)
        .translate(_BYTE_NORMALISATION_TABLE)
        .replace(b"licenc", b"licens")
        .split()
    )


class _Template(NamedTuple):
    """A template's distinct ``bigrams`` and its ``length`` in bigrams, including duplicates."""

    licence: str
    length: int
    bigrams: frozenset


class _Window(NamedTuple):
    """A window that matches a template. Fields are ordered so that the best match sorts first."""

    shortfall: int
    licence: str
    start: int
    end: int
    dice: float
    shared: int


class _TemplateIndex:
    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError(
                "The least Dice coefficient must lie above 0 and not above 1"
            )
        self.min_dice = min_dice
        self.min_ratio = min_dice / (2 - min_dice) * (1 - _ROUNDING_TOLERANCE)
        template_bigrams = (
            (license_id, list(pairwise(extract_normalised_words(text.encode()))))
            for license_id, text in templates
        )
        self.templates = [
            _Template(license_id, len(bigrams), frozenset(bigrams))
            for license_id, bigrams in template_bigrams
        ]
        self.holders = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            for bigram in template.bigrams:
                self.holders[bigram].append(template_id)
        self.known = frozenset(self.holders)

    def matches(self, text: bytes) -> list[tuple[str, float, int]]:
        words = extract_normalised_words(text)
        shared_counts = Counter(
            chain.from_iterable(
                map(self.holders.get, self.known.intersection(pairwise(words)))
            )
        )
        template_overlaps = (
            (self.templates[template_id], count)
            for template_id, count in shared_counts.items()
        )
        candidates = [
            template
            for template, count in template_overlaps
            if count >= self.min_ratio * len(template.bigrams)
        ]
        if not candidates:
            return []
        best_by_license = {}
        is_covered = bytearray(len(words))
        for window in sorted(self._close_windows(words, candidates)):
            if is_covered.find(1, window.start, window.end) < 0:
                is_covered[window.start : window.end] = b"\1" * (
                    window.end - window.start
                )
                best_by_license.setdefault(
                    window.licence, (window.licence, window.dice, window.shared)
                )
        return list(best_by_license.values())

    def _close_windows(
        self, words: list[bytes], candidates: list[_Template]
    ) -> Iterable[_Window]:
        bigram_to_id = {}
        bigram_ids = np.array(
            [
                bigram_to_id.setdefault(bigram, len(bigram_to_id))
                for bigram in pairwise(words)
            ]
        )
        order = np.argsort(bigram_ids, kind="stable")
        prev_occurrence = np.full(len(bigram_ids), -1)
        prev_occurrence[order[1:]] = np.where(
            np.diff(bigram_ids[order]) == 0, order[:-1], -1
        )
        for license_id, length, template_bigrams in candidates:
            width = min(length, len(bigram_ids))
            match_positions = np.flatnonzero(
                np.isin(
                    bigram_ids,
                    [
                        bigram_to_id[bigram]
                        for bigram in template_bigrams
                        if bigram in bigram_to_id
                    ],
                )
            )
            shared_counts = _count_distinct_per_window(
                match_positions, prev_occurrence, width
            )
            total_sizes = _count_distinct_per_window(
                np.arange(len(bigram_ids)), prev_occurrence, width
            ) + len(template_bigrams)
            for start in np.flatnonzero(
                2 * shared_counts / total_sizes >= self.min_dice
            ).tolist():
                shared_count = int(shared_counts[start])
                total_size = int(total_sizes[start])
                yield _Window(
                    total_size - 3 * shared_count,
                    license_id,
                    start,
                    start + width,
                    2 * shared_count / total_size,
                    shared_count,
                )


def _count_distinct_per_window(
    positions: np.ndarray, prev_occurrence: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct bigrams at ``positions`` in each sliding window.

    A bigram is counted only when its previous occurrence falls outside the window.
    """
    size = len(prev_occurrence) + 1
    first_window = np.maximum(prev_occurrence[positions], positions - width) + 1
    deltas = np.bincount(first_window, minlength=size) - np.bincount(
        positions + 1, minlength=size
    )
    return np.cumsum(deltas)[: size - width]
