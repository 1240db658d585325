from collections import Counter

import duckdb

from hostweave.llm import exact_dedup, queries, queries_sql
from tests.llm.corpora import collect_by_doc_id, frame


def test_query_matches_reference_sql(spark, corpus):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus}/documents.parquet/*.parquet").create_view("documents")
    expected = conn.sql(queries_sql.EXACT_DUPLICATES)
    actual_df = queries.exact_duplicates(spark, corpus)
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_duplicate_groups_handle_hash_collisions_and_skew(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 50}")
        for doc_id in range(600)
    ] + [(700, "h o t")]
    docs_df = frame(spark, rows).repartition(12)
    groups_df = exact_dedup.find_duplicate_groups(
        docs_df, salts=3, digest=lambda content: b"same"
    )
    expected = {}
    for doc_id, text in rows:
        duplicates = [
            (-len(other), other_id)
            for other_id, other in rows
            if other.replace(" ", "") == text.replace(" ", "")
        ]
        expected[doc_id] = (
            min(duplicates)[1],
            len(duplicates),
            min(duplicates)[1] == doc_id,
        )
    assert collect_by_doc_id(groups_df, "keep_id", "group_size", "kept") == expected


def test_drops_exact_duplicates_with_null_and_repeated_ids(spark):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (2, "a b"),
        (None, "ab "),
        (2, "c"),
        (None, "d"),
        (None, "d"),
        (5, None),
        (6, ""),
    ]
    docs_df = frame(spark, rows)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = Counter((row.doc_id, row.text, row["a.b"]) for row in deduped_df.collect())
    assert actual == Counter(
        (*row, "a.b") for row in [(2, "a b"), (2, "c"), (None, "d"), (5, None)]
    )


def test_empty_table_returns_no_groups(spark, empty_corpus):
    assert queries.exact_duplicates(spark, empty_corpus).collect() == []
