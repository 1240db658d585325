"""Queries that run each text operator on a directory's full ``documents`` table, reporting large outputs as digests.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostweave.llm import (
    bpe,
    collocations,
    exact_dedup,
    language_model,
    licenses,
    mixing,
    personal_data,
    quality,
    simhash,
    substring_dedup,
)
from hostweave.llm.batches import apply_row_udf
from hostweave.llm.span_labelers import BASE_KINDS
from hostweave.llm.token_store import write_token_store
from hostweave.llm.tokenizing import tokenize
from hostweave.scratch import scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
WEIGHT_CYCLE = (1, 2, 3)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_documents(spark, tables_dir).select("doc_id", "text")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the holdout fold (index 2), assigned by CRC-32 of its id. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def train_quality_model(documents: DataFrame, tables_dir: str) -> quality.QualityModel:
    """Train a classifier on the ``quality`` column of the ``labels`` table, holding out a quarter of the ids."""
    labels = documents.sparkSession.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.train(
        documents,
        labels.filter(~is_held_out(4)).selectExpr("doc_id", "quality AS label"),
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(read_texts(spark, tables_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and SHA-256 digests of the ids and decoded bytes."""
    ranks = bpe.read_ranks(tokenizer_path(RANKS_FILE, tokenizer_dir))
    token_ids = F.col("token_ids")
    packed_id_ranks = {rank.to_bytes(4, "little"): rank for rank in ranks.values()}
    return bpe.encode(read_texts(spark, tables_dir), ranks).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(bpe.decode(token_ids, packed_id_ranks), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(token_ids, ranks), 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return licenses.scan_licenses(read_texts(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    groups = exact_dedup.find_duplicate_groups(read_texts(spark, tables_dir))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_store_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and CRC-32 of its ids as uint32."""
    texts = read_texts(spark, tables_dir)
    tokens = tokenize(
        texts, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID, by_words=True
    )
    store = write_token_store(tokens, texts, scratch_path(spark, "token-store"))
    id_dtype = f"<u{store.id_bytes}"

    def ids_crc32(payload: bytes) -> int:
        return zlib.crc32(np.frombuffer(payload, id_dtype).astype("<u4"))

    checksum = apply_row_udf(ids_crc32, "bigint", F.col("payload"))
    return store.read_all(spark).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the word count taken from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text", "source")
    mix = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, WEIGHT_CYCLE)
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a byte-level model and a unigram baseline, both trained on six of seven folds."""
    corpus = language_model.build_blocked_corpus(
        read_texts(spark, tables_dir), is_held_out(7)
    )
    return language_model.score(corpus, language_model.fit(corpus))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning per-document removal counts and the SHA-256 of the remaining text."""
    return substring_dedup.remove_repeated_substrings(
        read_texts(spark, tables_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    texts = read_texts(spark, tables_dir)
    score = train_quality_model(texts, tables_dir).score()
    scored = texts.select(
        "doc_id", is_held_out(4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by association score."""
    return collocations.top_collocations(read_documents(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, the SHA-256 of its base spans, and all detected PII spans."""
    all_spans = F.col("spans")
    base_spans = F.expr("filter(spans, span -> span.is_base)")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        (F.size(base_spans) - F.size(F.array_remove(base_spans.kind, kind))).cast(
            "bigint"
        )
        for kind in BASE_KINDS
    ]
    return personal_data.find_spans(read_texts(spark, tables_dir)).select(
        "doc_id",
        *(count.alias(f"n_{kind}") for kind, count in zip(BASE_KINDS, counts)),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        F.size(all_spans).cast("bigint").alias("n_spans"),
    )
