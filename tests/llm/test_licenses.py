import random
import re
import textwrap
from collections import Counter
from importlib import resources
from itertools import pairwise

from hostweave.llm import licenses, queries
from hostweave.llm.license_templates import NOTICES, read_templates
from tests.llm.corpora import collect_by_doc_id, frame, random_text


def reference_matches(text: str, templates) -> list[tuple]:
    """Find license matches by comparing every window with every template, without pruning."""

    def extract_bigrams(content: str) -> list[tuple]:
        return list(
            pairwise(
                re.findall(
                    "[a-z0-9\x80-\U0010ffff]+",
                    content.lower().replace("licenc", "licens"),
                )
            )
        )

    doc_bigrams = extract_bigrams(text)
    candidates = []
    covered = set()
    matches = {}
    for license_id, template in templates:
        template_bigrams = set(extract_bigrams(template))
        width = min(len(extract_bigrams(template)), len(doc_bigrams))
        for start in range(len(doc_bigrams) - width + 1):
            window = set(doc_bigrams[start : start + width])
            if (
                dice := 2
                * len(window & template_bigrams)
                / (len(window) + len(template_bigrams))
            ) >= 0.8:
                overlap = len(window & template_bigrams)
                candidates.append(
                    (
                        len(window ^ template_bigrams) - overlap,
                        license_id,
                        start,
                        start + width,
                        dice,
                        overlap,
                    )
                )
    for _, license_id, start, end, dice, overlap in sorted(candidates):
        if covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            matches.setdefault(license_id, (license_id, dice, overlap))
    return list(matches.values())


def scan_texts(spark, texts: list[str], templates=None) -> list[list[tuple]]:
    matches_by_id = collect_by_doc_id(
        licenses.scan_licenses(frame(spark, list(enumerate(texts))), templates),
        "matches",
    )
    return [list(map(tuple, matches_by_id[doc_id][0])) for doc_id in range(len(texts))]


def test_pruned_sliding_window_scan_matches_brute_force(spark):
    # Use a five-word vocabulary to produce many near matches, repeats and ties.
    rng = random.Random(0)
    templates = [
        (f"L{n % 20}", " ".join(rng.choices("abcde", k=rng.randint(4, 30))))
        for n in range(30)
    ]
    texts = [
        rng.choice([" ", ",\n"]).join(rng.choices("abCde", k=rng.randrange(70)))
        for _ in range(150)
    ]
    expected = [reference_matches(text, templates) for text in texts]
    assert (
        scan_texts(spark, texts, templates) == expected
        and 30 < sum(map(bool, expected)) < 150
    )


def test_query_detects_notices_without_false_positives(spark, corpus, texts):
    actual = collect_by_doc_id(queries.license_scan(spark, corpus), "matches")
    for doc_id, text in texts.items():
        notice_text = "\n".join(
            line
            for line in text.splitlines()
            if re.search("(?i)licen[cs]e|rights", line)
        )
        assert list(map(tuple, actual[doc_id][0])) == (
            reference_matches(notice_text, NOTICES) if notice_text else []
        )
    assert any(matches for (matches,) in actual.values())


def test_distinguishes_full_license_texts_even_when_edited_and_embedded(spark):
    names, texts = [], []
    for name, text in read_templates(
        resources.files("hostweave.llm") / "license_texts"
    ):
        edited = " ".join(
            "Example" if i % 60 == 30 else word for i, word in enumerate(text.split())
        )
        commented = textwrap.indent(
            textwrap.fill(edited, 50, break_long_words=False), "// "
        )
        names, texts = [*names, name, name], [
            *texts,
            text,
            f"{random_text(1, 4000)} {commented} {random_text(2, 4000)}",
        ]
    assert len(names) == 28
    assert [
        [match[0] for match in matches] for matches in scan_texts(spark, texts)
    ] == [[name] for name in names]


def test_identifies_notices_and_reworded_licenses(spark):
    # Synthetic documents containing real license text.
    mit_text = max(
        (template for license_id, template in NOTICES if license_id == "MIT"), key=len
    )
    commented = textwrap.indent(
        textwrap.fill(mit_text.replace("the authors", "Example Ltd"), 70), " * "
    )
    cases = [
        (
            1,
            f"/* Copyright © Example Ltd\n{commented}\n */\n\n{random_text(1, 900)}",
            "MIT",
        ),
        (
            2,
            f"{random_text(2, 50_000)}. RELEASED under the “MIT” licence! {random_text(3, 9)}",
            "MIT",
        ),
        (3, f"{random_text(4, 40)}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            4,
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        (
            5,
            "All rights reserved.\nLicensed under the Apache License, Version 2.0.",
            "Apache-2.0",
        ),
        (None, "All rights reserved", "All-Rights-Reserved"),
        (None, "All rights reserved", "All-Rights-Reserved"),
        (6, "They studied at MIT and kept a license under the seat.", None),
        (7, None, None),
        (7, "", None),
        (
            8,
            "This project is licensed under the MIT License - see the LICENSE file for details",
            "MIT",
        ),
        (9, "Copyright 2020 Example Inc, all rights reserved", "All-Rights-Reserved"),
        (10, "# SPDX-License-Identifier: MIT\nimport os", "MIT"),
        (11, "/* SPDX-License-Identifier: LGPL-2.1-or-later */", "LGPL-2.1"),
        (12, "SPDX-License-Identifier: Unheard-Of", None),
    ]
    actual = licenses.scan_licenses(
        frame(spark, [case[:2] for case in cases])
    ).collect()
    assert Counter((row.doc_id, row.license) for row in actual) == Counter(
        (case[0], case[2]) for case in cases
    )
    assert 0.9 < next(row.dice for row in actual if row.doc_id == 1) < 1


def test_size_bound_is_inclusive_and_ties_break_alphabetically(spark):
    templates = [("second", "a b c d"), ("first", "a b c e")]
    actual = collect_by_doc_id(
        licenses.scan_licenses(frame(spark, [(1, "a b c"), (2, "a b")]), templates),
        "license",
        "dice",
    )
    assert actual == {1: ("first", 0.8), 2: (None, None)}


def test_empty_table_returns_no_licenses(spark, empty_corpus):
    assert queries.license_scan(spark, empty_corpus).collect() == []
