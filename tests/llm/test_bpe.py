import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from hostweave.llm import bpe, queries
from tests.llm.corpora import collect_by_doc_id, frame


def library_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.tokenizer_path(queries.RANKS_FILE))


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, texts, ranks):
    encode, expected = library_encoder(ranks), {}
    for doc_id, text in texts.items():
        ids = np.array(encode(text), "<u4")
        expected[doc_id] = (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
    assert (
        collect_by_doc_id(
            queries.bpe_round_trip(spark, corpus),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_encodes_random_text_and_edge_cases_in_small_blocks(spark, ranks):
    rng = random.Random(0)
    encode = library_encoder(ranks)
    alphabet = [*"  \n\t\r'stdlAé.,!(1²中😀 \u0085\x1f́", "'ll", " the"]
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(40))))
        for doc_id in range(400)
    ]
    rows += [
        (None, "no id"),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (3, " " * 700 + "=" * 900),
    ]
    encoded_rows = bpe.encode(
        frame(spark, rows), ranks, block_bytes=2000, lexicon_bytes=30
    ).collect()
    expected = Counter((doc_id, tuple(encode(text or ""))) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_rows) == expected
    )


def test_ties_merge_leftmost_and_merges_can_enable_lower_ranked_pairs(spark):
    tokens = [bytes([value]) for value in range(256)] + [
        b"aba",
        b"aa",
        b"ab",
        b"ba",
        b"aab",
        b"bbb",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    rng = random.Random(1)
    words = [
        "bbb",
        *(
            "".join(rng.choices("ab", k=size))
            for size in [*range(1, 40), 256, 257, 900, 5000]
        ),
    ]
    words += ["a" * bpe.MAX_SQL_MERGE_BYTES, "a" * (bpe.MAX_SQL_MERGE_BYTES + 1)]
    encoded_df = bpe.encode(frame(spark, list(enumerate(words))), ranks)
    actual = collect_by_doc_id(
        encoded_df.withColumn("decoded", bpe.decode(F.col("token_ids"), ranks)),
        "token_ids",
        "decoded",
    )
    assert actual == {
        doc_id: (library_encoder(ranks)(word), word.encode())
        for doc_id, word in enumerate(words)
    }
    assert (
        spark.range(1).select(bpe.decode(F.lit([97, 999, -1, 0xC3]), ranks)).first()[0]
        == "a��".encode() + b"\xc3"
    )


def test_long_words_are_split_and_merged_in_spark_unless_unsplittable(spark, ranks):
    # Synthetic long strings with no whitespace.
    chinese = "".join(
        random.Random(2).choices("的一是不了人我在有他这中大来上国个到说们", k=3000)
    )
    words = [chinese, "😀" * 400, "ab" * 600, "a" * 5000]
    parts, merged_ids, part_counts = bpe._prepare_merge_parts(
        pa.array(words, pa.binary()), ranks
    )
    assert part_counts[0] > 1000 and [
        len(part) for part, ids in zip(parts.to_pylist(), merged_ids) if ids
    ] == [5000]
    actual = collect_by_doc_id(
        bpe.encode(frame(spark, list(enumerate(words))), ranks), "token_ids"
    )
    assert actual == {
        doc_id: (library_encoder(ranks)(word),) for doc_id, word in enumerate(words)
    }


def test_query_plan_does_not_inline_merge_table(spark, ranks, capsys):
    bpe.encode(frame(spark, [(1, "a few words")]), ranks).explain("extended")
    assert len(capsys.readouterr().out) < len(ranks)


def test_vocabulary_without_merges_encodes_raw_bytes(spark):
    encoded_df = bpe.encode(
        frame(spark, [(1, "né né")]), {bytes([value]): value for value in range(256)}
    )
    assert bytes(encoded_df.first().token_ids) == "né né".encode()


def test_empty_table_returns_no_token_ids(spark, empty_corpus):
    assert queries.bpe_round_trip(spark, empty_corpus).collect() == []
