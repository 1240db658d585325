"""Pipeline from raw documents to token ids: quality filter, exact and near deduplication, source mixing, BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. Every stage but the last preserves the schema of ``docs``. Null text is treated as empty, rows with
null or duplicate ids get no special handling, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostweave.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from hostweave.llm.shuffling import stored
from hostweave.scratch import only_result_kept, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. If there are no labels, keep all documents."""
    return quality.filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x) to match source weights that cycle through 1, 2, 3.

    The document that crosses a source's quota is kept or dropped by a seeded random draw, even if the quota is smaller
    than one document.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, queries.WEIGHT_CYCLE)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add the token count and the SHA-256 of the decoded bytes."""
    ranks = bpe.read_ranks(queries.tokenizer_path(queries.RANKS_FILE))
    token_ids = F.col("token_ids")
    return bpe.encode(docs, ranks).withColumns(
        {
            "n_tokens": F.size(token_ids).cast("bigint"),
            "decoded_sha256": F.sha2(bpe.decode(token_ids, ranks), 256),
        }
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage.

    A stage's intermediate tables are released when it finishes, and its output when the next stage finishes.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = _run_and_materialize_stage(stage, spark, docs, sf_dir)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


@only_result_kept
def _run_and_materialize_stage(
    stage: Callable[..., DataFrame], spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return stored(stage(spark, docs, sf_dir))
