"""Helpers for building and querying synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row_hash key row copies found salt fingerprint size score label start content ranks order_id a.b".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate space-separated random words from the given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdl", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def write_tables(folder: Path, documents: list[dict], labels: list[dict]) -> str:
    (folder / "documents.parquet").mkdir()
    for part in range(3):
        table = pa.Table.from_pylist(documents[part::3], DOCUMENT_SCHEMA)
        pq.write_table(table, folder / f"documents.parquet/{part}.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), folder / "labels.parquet"
    )
    return str(folder)


def run_sql_on_documents(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        return conn.sql(query).to_arrow_table()


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, adding columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "count": F.create_map(F.lit("k"), F.lit(1))
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
