import heapq
from collections import Counter

import pytest

from hostweave.llm import mixing, queries
from hostweave.llm.mixing import MixSettings
from tests.llm.corpora import collect_by_doc_id, frame, random_text


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_mix_meets_source_targets_and_is_deterministic(spark, corpus, odd_documents):
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in odd_documents
    }
    sizes, sampled_sizes = Counter(), Counter()
    actual = collect_by_doc_id(
        queries.source_mix(spark, corpus), "size", "source_size", "target", "taken"
    )
    for row in odd_documents:
        sizes[row["source"]] += word_counts[row["doc_id"]]
        sampled_sizes[row["source"]] += actual[row["doc_id"]][3]
    targets = reference_targets(sizes)
    assert any(targets[source] == 3 * sizes[source] for source in sizes)
    for row in odd_documents:
        size, source_size, target, sampled_words = actual[row["doc_id"]]
        assert (size, source_size) == (word_counts[row["doc_id"]], sizes[row["source"]])
        assert (
            target == pytest.approx(targets[row["source"]])
            and 0 <= sampled_words <= 3 * size
        )
    assert all(abs(sampled_sizes[source] - targets[source]) < 1 for source in sizes)

    docs_df = queries.read_documents(spark, corpus).repartition(5)
    rerun_df = mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, queries.WEIGHT_CYCLE)
    ).documents
    assert collect_by_doc_id(rerun_df, "taken") == {
        doc_id: values[3:] for doc_id, values in actual.items()
    }


def test_shard_quotas_follow_sainte_lague_apportionment(spark):
    weights = {"a": 53, "b": 24, "c": 23, "tied": 23, "unwanted": 0}
    rows = [
        (doc_id, random_text(doc_id, 10), source)
        for doc_id, source in enumerate([*weights] * 20)
    ]
    mix = mixing.plan_mix(
        frame(spark, rows),
        make_weights_df(spark, weights),
        MixSettings(block_words=20, shard_blocks=7),
    )
    quotients = (
        (-weight / (2 * i + 1), source)
        for source, weight in weights.items()
        for i in range(30)
    )
    expected = Counter(
        (block_index // 7, source)
        for block_index, (_, source) in enumerate(heapq.nsmallest(52, quotients))
    )
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == expected
    remainders = {
        row.source: row.words for row in mix.blocks.filter("words != 20").collect()
    }
    assert remainders == {"a": 11, "b": 15, "c": 7, "tied": 7}


def test_sources_smaller_than_a_block_reach_their_targets(spark):
    docs_df = frame(
        spark,
        [
            (doc_id, random_text(doc_id, 20), f"source {doc_id:03d}")
            for doc_id in range(100)
        ],
    )
    weights_df = mixing.assign_cyclic_weights(docs_df, queries.WEIGHT_CYCLE)
    planned_rows = mixing.plan_mix(docs_df, weights_df).documents.collect()
    assert sum(row.taken for row in planned_rows) == 2000 and all(
        abs(row.taken - row.target) < 1 for row in planned_rows
    )
    assert 90 <= mixing.mix_documents(docs_df, weights_df).count() <= 110


def test_resamples_whole_rows_with_null_and_repeated_ids(spark):
    rare_rows = [(None, "a b", None), (1, "c d", None), (1, "c d", None)]
    common_rows = [(doc_id, "e f", "common") for doc_id in range(2, 29)]
    docs_df = frame(
        spark, [*rare_rows, *common_rows, (40, None, None), (41, "", "silent")]
    )
    weights_df = make_weights_df(spark, {None: 9, "common": 1, "silent": 1})
    mixed_df = mixing.mix_documents(docs_df, weights_df, MixSettings(block_words=2))
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.text for row in mixed_df.collect()) == {
        "a b": 3,
        "c d": 6,
        "e f": 21,
    }


def test_empty_table_returns_empty_mix(spark, empty_corpus):
    assert queries.source_mix(spark, empty_corpus).collect() == []
