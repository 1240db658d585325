import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostweave.llm import shuffling, spelling
from tests.building import frame as table
from tests.comparing import collect_sorted_rows, list_scratch_files
from tests.llm.corpora import frame


def extract_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variants(
    words: list[str], min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= min_count and len(word) >= min_length
    }
    by_length = defaultdict(list)
    neighbors = {}
    forms = {}
    rows = []
    for word in counts:
        by_length[len(word)].append(word)
    for word, n in counts.items():
        neighbors[word] = [
            other
            for delta in (-1, 0, 1)
            for other in by_length[len(word) + delta]
            if is_one_edit_apart(word, other)
        ]
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = best if best and counts[best] >= ratio * n else None
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append(
            (word, forms[word], root, n, len(neighbors[word]), counts.get(forms[word]))
        )
    return sorted(rows)


def test_group_variants_handles_dense_vocabulary_with_ties_chains_and_long_words(spark):
    # The words are synthetic: a three-letter alphabet gives nearly every word many neighbors.
    rng, long_word = random.Random(0), "ab" * 1500
    dense_words = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(900)]
    chain = [word for i in range(6) for word in ["z" * i + "q" * (5 - i)] * 2**i]
    edge_cases = [
        long_word,
        long_word,
        long_word[:-1],
        long_word[:700] + "X" + long_word[701:],
        long_word[:2200] + long_word[2201:],
        "ÉTÉ",
        "été",
        "ÉtÉ",
    ]
    texts = [
        " ".join(dense_words),
        "-".join(dense_words[:200]),
        "1".join(chain),
        "\n".join(edge_cases),
        None,
        "",
        "你好 ×÷",
    ]
    rows = [*enumerate(texts), (None, "aab Aab"), (None, "aab Aab")]
    files_before = list_scratch_files(spark)
    actual = spelling.group_variants(
        spelling.extract_document_words(frame(spark, rows), 1),
        min_length=1,
        min_count=1,
        ratio=2,
    )
    expected = reference_variants(
        [word for _, text in rows for word in extract_words(text)], 1, 1, 2
    )
    assert (
        collect_sorted_rows(actual) == expected
        and ("qqqqq", "zqqqq", "zzzzz", 1, 1, 2) in expected
    )
    assert len({path.parent for path in list_scratch_files(spark) - files_before}) == 1


def test_trie_edges_are_path_compressed_below_word_midpoint(spark):
    words = ["carpet", "carpel", "carton", "cartel", "market"]
    entries = table(
        spark, [(6, word, 9) for word in words], "trie int, word string, n bigint"
    )
    assert collect_sorted_rows(
        spelling.build_trie_edges(entries).select("node", "child", "other_n")
    ) == [
        ("car", "carpe", None),
        ("car", "cart", None),
        ("carpe", "carpel", 9),
        ("carpe", "carpet", 9),
        ("cart", "cartel", 9),
        ("cart", "carton", 9),
        ("mar", "market", 9),
    ]


def test_skew_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    states = session.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS node")
    joined = shuffling.skew_join(
        states, session.range(60_000).toDF("node"), ["node"], "id"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 10_000


def test_group_variants_handles_empty_input_and_rejects_ratio_allowing_cycles(spark):
    words = spelling.extract_document_words(frame(spark, []))
    actual = spelling.group_variants(words)
    assert (
        actual.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and actual.isEmpty()
    )
    with pytest.raises(ValueError):
        spelling.group_variants(words, ratio=1)
