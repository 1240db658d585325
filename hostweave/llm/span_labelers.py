"""Candidate span detection and labeling functions for personal data (PII).

*Base* spans match fixed patterns and pass validation; they count as PII regardless of votes. Looser patterns find more
candidates in the remaining text. Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Offsets are in code points,
and every search is linear in the text length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

from hostweave.llm import span_words as known

BASE_KINDS = ("email", "ip", "card", "phone")

# Applied to UTF-8 bytes. Every candidate contains a match, so texts without one need not be decoded.
PREFILTER_PATTERN = (
    r"[0-9@]|:[a-fA-F]|[\[(]at[\])]| dot |[A-Z\xc3][a-z\x80-\xc3]+ [A-Z\xc3]"
)

_CONTEXT_CHARACTERS = 60
_CONTEXT_WORDS = 3
_NEARBY_CHARACTERS = 120
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-Þ][a-zß-ÿ]{1,24}"
_WORD_PATTERN = re.compile(r"[^\W_]+")


class Span(NamedTuple):
    """A candidate PII span with its ``value`` and context words. ``has_company`` is true if a base span is nearby."""

    kind: str
    start: int
    end: int
    is_base: bool
    value: str
    before: list[str]
    after: list[str]
    has_company: bool

    def follows(self, words: frozenset[str]) -> bool:
        return not words.isdisjoint(self.before)


def extract_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(_extract_digits(value)))
        )
        % 10
        == 0
    )


def _has_valid_octets(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


# The (pattern, validator) pair for each base kind. Email addresses are handled separately.
_BASE_PATTERNS = {
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


class _KindRules(NamedTuple):
    """A PII kind's candidate pattern (``loose``), typical format (``usual``), validator (``check``) and gazetteer."""

    loose: str
    usual: str = "(?!)"
    check: Callable[[str], bool | None] = lambda value: None
    gazetteer: Callable[[str], int] = lambda value: 0


# In priority order: when candidates overlap, the kind listed first takes precedence.
_KIND_RULES = {
    "email": _KindRules(
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?(?:[\w-]{1,63}+(?:\.| ?[\[(]dot[\])] ?)){1,4}"
        r"| at (?:[\w-]{1,63}+ dot ){1,4})[A-Za-z]{2,12}\b",
        r".+(?:@|[\[(]at[\])]).+[A-Za-z]{2}",
        gazetteer=lambda value: known.MAIL_DOMAINS.issuperset(
            extract_words(value)[-1:]
        ),
    ),
    "ip": _KindRules(
        r"(?i)(?<![\w:])(?:(?:[0-9a-f]{1,4}:){7}|(?:[0-9a-f]{1,4}:){1,6}:(?:[0-9a-f]{1,4}:){0,5})[0-9a-f]{1,4}\b",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[23][0-9a-fA-F]{3}:.+",
        gazetteer=lambda value: -value.startswith(known.LOCAL_IP_PREFIXES),
    ),
    "iban": _KindRules(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{1,4})+",
        _passes_mod_97,
        lambda value: known.IBAN_LENGTHS.get(value[:2]) == len(value.replace(" ", "")),
    ),
    "card": _KindRules(
        r"(?<![\w.+-])(?<![0-9] )[0-9](?:[ -]?[0-9]){12,18}+(?![ .-]?[0-9]|\w)",
        r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        _passes_luhn,
        lambda value: value.startswith(known.CARD_PREFIXES),
    ),
    "ssn": _KindRules(
        r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        r"[0-9-]+",
        lambda value: (
            None
            if re.fullmatch(r"(?!000|666|9)....(?!00)...(?!0000)....", value)
            else False
        ),
    ),
    "phone": _KindRules(
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![.-]?\w)",
        r"\(.+|0.+|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}",
        gazetteer=lambda value: value.startswith(known.CALLING_CODES),
    ),
    "secret": _KindRules(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,200}+(?![\w-])",
        check=lambda value: (
            None if len(set(value)) >= 10 and value.count("-") < 4 else False
        ),
        gazetteer=lambda value: value.startswith(known.API_KEY_PREFIXES),
    ),
    "address": _KindRules(
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} (?i:{'|'.join(sorted(known.STREET_TYPES))})\b",
        r".+ [A-Z][a-z]+",
    ),
    "name": _KindRules(
        rf"\b{_CAPITALISED_WORD_PATTERN}(?: [A-Z]\.)? {_CAPITALISED_WORD_PATTERN}(?:-{_CAPITALISED_WORD_PATTERN})?\b(?! {_CAPITALISED_WORD_PATTERN})",
        check=lambda value: None if len(set(value.split())) > 1 else False,
        gazetteer=lambda value: (
            value.split()[0] in known.GIVEN_NAMES
            if known.NON_PERSON_WORDS.isdisjoint(value.split())
            else -1
        ),
    ),
}

KINDS = (*BASE_KINDS, *(kind for kind in _KIND_RULES if kind not in BASE_KINDS))

# Two labelers are pattern-based, one uses gazetteers and two use the surrounding context.
LABELERS: dict[str, Callable[[Span], int]] = {
    "usual form": lambda span: len(span.value) <= 320
    and bool(re.fullmatch(_KIND_RULES[span.kind].usual, span.value)),
    "check": lambda span: {True: 1, None: 0, False: -1}[
        _KIND_RULES[span.kind].check(span.value)
    ],
    "gazetteer": lambda span: _KIND_RULES[span.kind].gazetteer(span.value.lower()),
    "cue words": lambda span: span.follows(known.CONTEXT_WORDS[span.kind])
    - span.follows(known.NEGATIVE_CONTEXT_WORDS),
    "company": lambda span: span.has_company,
}


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each base kind, skipping those that fail validation."""
    min_start = 0
    for domain in _MAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
    for kind, (pattern, is_valid) in _BASE_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )


def find_candidate_spans(text: str) -> list[Span]:
    """Return base spans plus loose matches that overlap no other selected span, sorted by kind and start offset."""
    candidates = [(*span, True) for span in find_base_spans(text)]
    base_mask = bytearray(len(text))
    for _, start, end, _ in candidates:
        base_mask[start:end] = b"\1" * (end - start)
    covered_mask = base_mask.copy()
    for kind, rules in _KIND_RULES.items():
        for start, end in (match.span() for match in re.finditer(rules.loose, text)):
            if 1 not in covered_mask[start:end]:
                covered_mask[start:end] = b"\1" * (end - start)
                candidates.append((kind, start, end, False))
    spans = []
    for kind, start, end, is_base in sorted(
        candidates, key=lambda span: (KINDS.index(span[0]), span[1])
    ):
        before = extract_words(text[max(start - _CONTEXT_CHARACTERS, 0) : start])[
            -_CONTEXT_WORDS:
        ]
        after = extract_words(text[end : end + _CONTEXT_CHARACTERS])[:_CONTEXT_WORDS]
        nearby_mask = (
            base_mask[max(start - _NEARBY_CHARACTERS, 0) : start]
            + base_mask[end : end + _NEARBY_CHARACTERS]
        )
        spans.append(
            Span(
                kind,
                start,
                end,
                is_base,
                text[start:end],
                before,
                after,
                1 in nearby_mask,
            )
        )
    return spans
