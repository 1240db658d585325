import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from hostweave.llm import perfect_hash, queries
from hostweave.llm.token_store import TokenStore, write_token_store
from hostweave.llm.tokenizing import tokenize
from tests.llm.corpora import collect_by_doc_id, frame, random_text


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size) * 7 - 9
    displacements = perfect_hash.find_displacements(keys)
    slots = perfect_hash.compute_slots(
        keys, displacements[perfect_hash.compute_buckets(keys, size)], size
    )
    assert sorted(slots.tolist()) == list(range(size))


def test_round_trip_matches_tokenizer_output(spark, corpus, texts, encode):
    expected, start = {}, 0
    for doc_id, text in texts.items():
        token_ids = np.array([*encode(text), queries.END_ID], "<u4")
        expected[doc_id] = (start, len(token_ids), zlib.crc32(token_ids))
        start += len(token_ids)
    assert (
        collect_by_doc_id(
            queries.token_store_round_trip(spark, corpus),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_lookup_with_32_bit_token_ids_and_edge_case_keys(
    spark, tmp_path, tokenizer_file, encode
):
    keyed_rows = (
        [(i * 2**55 - 3, random_text(i, 5)) for i in range(-20, 20)]
        + [(1, None)]
        + [(2, "again")] * 30
    )
    rows = keyed_rows + [(None, "no id")]
    store_dir = tmp_path / "my store"
    end_id = 70_000
    documents = frame(spark, rows)
    tokens = tokenize(documents, tokenizer_file, end_id, block_bytes=300)
    write_token_store(tokens, documents, str(store_dir))
    store = TokenStore.open(spark, str(store_dir))

    expected_tokens = [
        token
        for _, text in [*sorted(keyed_rows), rows[-1]]
        for token in [*encode(text), end_id]
    ]
    shard_bytes = b"".join(
        shard.read_bytes() for shard in sorted((store_dir / "shards").iterdir())
    )
    assert np.frombuffer(shard_bytes, "<u4").tolist() == expected_tokens
    assert all(
        store.get(doc_id).tolist() == [*encode(text), end_id]
        for doc_id, text in keyed_rows
    )
    assert all(store.get(missing_id) is None for missing_id in range(3, 200))
    assert collect_by_doc_id(
        store.locate(frame(spark, [(1,), (1,), (3,), (None,)])), "n_tokens"
    ) == {1: (1,)}
    actual = Counter(
        (row.doc_id, row.payload) for row in store.read_all(spark).collect()
    )
    assert actual == Counter(
        (doc_id, np.array([*encode(text), end_id], "<u4").tobytes())
        for doc_id, text in rows
    )
    with pytest.raises(FileExistsError):
        write_token_store(tokens, documents, str(store_dir))


def test_empty_corpus_produces_empty_store(spark, empty_corpus):
    assert queries.token_store_round_trip(spark, empty_corpus).collect() == []
