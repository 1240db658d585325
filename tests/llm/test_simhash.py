from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hostweave.llm import queries, simhash
from tests.llm.corpora import collect_by_doc_id, frame, random_text


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def test_components_match_all_pairs_reference(spark, corpus, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    }
    assert (
        collect_by_doc_id(
            queries.simhash_components(spark, corpus), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("distance, shard_rows", [(3, 128), (5, 4096)])
def test_skewed_shards_preserve_connected_components(spark, distance, shard_rows):
    rng = np.random.default_rng(distance)

    def flip_random_bits(value, bits, count):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(bits, count, replace=False)
        )

    centers = [int(value) for value in rng.integers(0, 2**64, 200, np.uint64)]
    neighbors = [
        flip_random_bits(center, 64, distance + i % 2)
        for i, center in enumerate(centers)
    ]
    dense_cluster = [
        flip_random_bits(centers[0], np.arange(20, 64), 5) for _ in range(1500)
    ]
    fingerprints = np.unique(np.array(centers + neighbors + dense_cluster, np.uint64))
    signed = fingerprints.view(np.int64)
    expected = reference_connected_components(
        signed,
        signed[
            np.argwhere(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
            )
        ],
    )
    edges_df = simhash.find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), distance, shard_rows
    )
    assert reference_connected_components(signed, edges_df.collect()) == expected
    assert 200 < len(set(expected.values())) < len(fingerprints) - 200


def test_drops_near_duplicates_with_null_and_repeated_ids(spark):
    long_text = random_text(1, 3000)
    other_text = random_text(2, 50)
    null_id_text = random_text(3, 50)
    rows = [
        (4, long_text),
        (4, long_text),
        (None, long_text),
        (9, long_text + " more"),
        (4, other_text),
        (None, null_id_text),
        (7, None),
        (8, " "),
    ]
    docs_df = frame(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(4, long_text), (4, other_text), (None, null_id_text), (7, None)]
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )


def test_empty_table_returns_no_components(spark, empty_corpus):
    assert queries.simhash_components(spark, empty_corpus).collect() == []
