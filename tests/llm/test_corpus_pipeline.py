import hashlib
from collections import Counter
from itertools import combinations

import corpus_pipeline
from hostweave.llm.shuffling import stored
from tests.comparing import list_scratch_files
from tests.llm.corpora import frame
from tests.llm.test_simhash import reference_simhash


def test_each_stage_processes_previous_stage_output(spark, corpus, odd_documents):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in odd_documents]
    base_row = max(
        (row for row in rows if 0 <= row[0] < 10_000),
        key=lambda row: len(set(row[1].split())),
    )
    rows += [base_row, (None, *base_row[1:]), (20_000, base_row[1] + " and", None)]
    docs_df, outputs = frame(spark, rows), []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, corpus))
        outputs.append(docs_df.collect())
    filtered, exact_deduped, near_deduped, mixed = (
        Counter((row.doc_id, row.text) for row in output) for output in outputs[:4]
    )

    assert (
        0.7 * len(rows) < filtered.total() < 0.95 * len(rows)
        and filtered[base_row[:2]] == 2
    )
    before, after = (
        [b"".join((text or "").encode().split()) for _, text in counts]
        for counts in (filtered, exact_deduped)
    )
    assert (
        exact_deduped < filtered
        and exact_deduped.total() == len(after)
        and sorted(after) == sorted(set(before))
    )
    fingerprints = [
        reference_simhash(text or "") for _, text in near_deduped.elements()
    ]
    assert near_deduped < exact_deduped and all(
        (a ^ b).bit_count() > 3 for a, b in combinations(fingerprints, 2)
    )
    assert mixed.keys() < near_deduped.keys() and 1 < max(mixed.values()) <= 3
    expected_hashes = Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in mixed.elements()
    )
    assert (
        Counter((row.doc_id, row.decoded_sha256) for row in outputs[4])
        == expected_hashes
    )


def test_quality_filter_keeps_all_documents_when_labels_are_empty(spark, empty_corpus):
    docs_df = frame(spark, [(1, "some words"), (2, None), (None, "")])
    assert corpus_pipeline.filter_quality(spark, docs_df, empty_corpus).count() == 3


def test_pipeline_handles_empty_table_and_removes_intermediate_files(
    spark, empty_corpus
):
    files_before = list_scratch_files(spark)
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
    assert len({path.parent for path in list_scratch_files(spark) - files_before}) == 1
