"""Helpers for identifying document rows and applying per-row copy counts to a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from hostweave.functions.sql import quoted
from hostweave.llm.shuffling import explode_by_count, stored
from hostweave.scratch import broadcast_if_small

WHITE_SPACE = b" \t\n\v\f\r"
LAST_ID = 2**63 - 1


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def order_id() -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("order_id")


def text_bytes(column_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col(column_name).cast("string"), F.lit(""))
        .cast("binary")
        .alias(column_name)
    )


def row_hash(documents: DataFrame) -> Column:
    """Hash all columns of a row. Used with the id to distinguish rows whose ids are null or duplicated."""
    hash_inputs = []
    for field in documents.schema:
        column = F.col(quoted(field.name))
        is_primitive = isinstance(field.dataType, (NumericType, StringType, BinaryType))
        hash_inputs += [
            column.isNull(),
            column if is_primitive else column.cast("string"),
        ]
    return F.xxhash64(*hash_inputs).alias("row_hash")


def apply_copy_counts(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Drop or replicate documents according to ``copy_counts``, preserving all columns.

    ``copy_counts`` identifies rows by ``doc_id`` and ``row_hash``, and gives the number of input rows ``found`` and the
    number of ``copies`` to output. Only changed keys are joined, which avoids shuffling text when there are few.
    """
    join_key = F.struct("doc_id", "row_hash").alias("key")
    totals = copy_counts.groupBy(join_key).agg(
        F.sum("found").alias("found"), F.sum("copies").alias("copies")
    )
    changes = stored(totals.filter("found > 1 OR copies != 1"))
    keyed_rows = documents.select(
        F.struct(doc_id(), row_hash(documents)).alias("key"), F.struct("*").alias("row")
    )
    unique_rows = keyed_rows.join(broadcast_if_small(changes), "key", "left").filter(
        "found IS NULL OR found = 1"
    )
    result = unique_rows.select(
        "row", F.expr("explode(array_repeat(0, int(coalesce(copies, 1))))")
    ).select("row")
    duplicate_keys = changes.filter("found > 1 AND copies > 0")
    if not duplicate_keys.isEmpty():
        deduplicated = keyed_rows.join(
            broadcast_if_small(duplicate_keys), "key"
        ).dropDuplicates(["key"])
        result = result.union(
            explode_by_count(deduplicated, "copies", "copy").select("row")
        )
    return result.select("row.*")
