"""Exact deduplication, aggregated in three stages so that no single task processes every copy of a text.

Each task first merges duplicates within a batch. The batch representatives are then grouped by digest and salt, and the
resulting representatives, at most one per salt, are grouped by digest. Every stage compares the full content, so a hash
collision cannot merge different texts. Once a row is marked as a duplicate, later stages omit its content.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostweave.llm.batches import Batches, Columns, map_batches, iter_text_blocks
from hostweave.llm.documents import (
    WHITE_SPACE,
    doc_id,
    row_hash,
    text_bytes,
    apply_copy_counts,
)
from hostweave.llm.shuffling import NUM_SALTS, stored

_BATCH_BYTES = 16 << 20
_BATCH_GROUP_SCHEMA = (
    "digest binary, content binary, best struct<shortness: int, unnamed: boolean, doc_id: bigint, row_hash: bigint>, "
    "members array<struct<doc_id: bigint, row_hash: bigint>>"
)


def _sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def find_duplicate_groups(
    documents: DataFrame,
    salts: int = NUM_SALTS,
    digest: Callable[[bytes], bytes] = _sha256,
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for each row.

    Content is the full text with ASCII whitespace removed; null is treated as empty. Exactly one row is kept per group,
    even among identical rows: the one with the most code points, then the smallest id, with null ids last.
    """
    length = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).alias(
        "length"
    )
    rows = documents.select(doc_id(), row_hash(documents), length, text_bytes())
    # The salt is independent of batch boundaries, so a retried task sends each row to the same shuffle partition.
    batch_groups = map_batches(
        rows, partial(_merge_within_batches, digest=digest), _BATCH_GROUP_SCHEMA
    ).withColumns(
        {"salt": F.spark_partition_id() % salts, "group_size": F.size("members")}
    )
    salted_groups = _merge_duplicate_groups(batch_groups, "salt").withColumns(
        {
            "salt_best": F.col("best"),
            "leads_salt": F.col("wins"),
            "lost_in": F.when(~F.col("wins"), F.col("salt")),
        }
    )
    merged_groups = stored(
        _merge_duplicate_groups(salted_groups, "lost_in").drop("content", "lost_in")
    )
    join_keys = ["digest", "salt", "salt_best"]
    representatives = merged_groups.filter("leads_salt")
    duplicates = merged_groups.filter("NOT leads_salt").select(
        *join_keys, "members", F.lit(False).alias("wins")
    )
    duplicates = duplicates.join(
        representatives.select(*join_keys, "best", "group_size"), join_keys
    )
    members = (
        representatives.drop("leads_salt")
        .unionByName(duplicates)
        .select("*", F.posexplode("members"))
    )
    return members.selectExpr(
        "col.*",
        "best.doc_id AS keep_id",
        "group_size",
        "wins AND pos = 0 AS kept",
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, preserving all columns."""
    groups = find_duplicate_groups(documents, salts)
    return apply_copy_counts(
        documents,
        groups.selectExpr("doc_id", "row_hash", "1 AS found", "int(kept) AS copies"),
    )


def _merge_duplicate_groups(groups: DataFrame, partition_col: str) -> DataFrame:
    """Aggregate ``best`` and ``group_size`` over rows with the same content and ``partition_col``.

    The top-ranked row is flagged with ``wins``; the content of the other rows is set to null.
    """
    rank_window = Window.partitionBy("digest", partition_col, "content").orderBy("best")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = groups.withColumns(
        {
            "wins": F.row_number().over(rank_window) == 1,
            "best": F.first("best").over(group_window),
            "group_size": F.sum("group_size").over(group_window),
        }
    )
    return merged.withColumn("content", F.when(F.col("wins"), F.col("content")))


def _merge_within_batches(
    batches: Batches, digest: Callable[[bytes], bytes]
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches, _BATCH_BYTES):
        groups = defaultdict(list)
        row_metadata = zip(
            *(block[name].to_pylist() for name in ("length", "doc_id", "row_hash"))
        )
        for text, (length, document_id, hash_value) in zip(block["text"], row_metadata):
            groups[text.as_py().translate(None, WHITE_SPACE)].append(
                (-length, document_id is None, document_id, hash_value)
            )
        ranked_groups = [sorted(members) for members in groups.values()]
        yield {
            "digest": [digest(content) for content in groups],
            "content": list(groups),
            "best": [members[0] for members in ranked_groups],
            "members": [
                [member[2:] for member in members] for members in ranked_groups
            ],
        }
