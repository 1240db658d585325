"""Mix sources to target weights using Sainte-Laguë apportionment, with DataFrame functions only.

The mix consists of blocks with a fixed word count. A source's first, second and third blocks get the quotients
``target / 1``, ``target / 3``, ``target / 5``, and so on. Blocks are sorted by descending quotient and split into
shards, so every shard has a whole number of blocks from each source and every prefix of the mix is proportional. The
remainder of each target after its full blocks is apportioned in words by the same rule and forms one partial block.

Each source's documents are then concatenated in a seeded random order, wrapping around when exhausted, and its blocks
are sliced from that stream. All sorts and prefix sums are range-partitioned, so a large source spans many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.llm.documents import doc_id, row_hash, apply_copy_counts
from hostweave.llm.shuffling import explode_by_count, stored
from hostweave.operators.ranking import with_row_index, with_exclusive_prefix_sum
from hostweave.scratch import prepare_lookup_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """``share`` is the size of the mix relative to the corpus; no word is sampled more than ``max_repeats`` times."""

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    - ``blocks``: ``shard``, ``slot``, ``source``, ``start`` offset in the source's stream, and length in ``words``.
    - ``quotas``: the number of ``blocks`` and ``words`` per ``shard`` and ``source``.
    - ``documents``: ``doc_id``, ``row_hash``, ``source``, ``size`` in words, ``start`` offset in the stream, the
      source's ``source_size`` and ``target``, and the number of words ``taken``, including repeats.
    """

    blocks: DataFrame
    quotas: DataFrame
    documents: DataFrame


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = stored(documents.select(_source_column()).distinct()).withColumn(
        "unnamed", F.col("source").isNull()
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") % len(cycle)).cast("int")
    ]
    return with_row_index(sources, "place", ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Compute how many words to sample from each row.

    ``weights`` has a ``weight`` per ``source``; sources without a positive weight contribute nothing. Null is treated
    as a regular source. Each target is capped at ``max_repeats`` times the source's size, and the excess is
    redistributed to the other sources by weight. Null and empty texts have size 0, duplicate rows and rows without an
    id are counted individually, and ties go to the source that sorts first. Every source ends up within one word of
    its target, even if it is smaller than a block. The result does not depend on partitioning.
    """
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    doc_sizes = stored(
        documents.select(
            doc_id(), row_hash(documents), _source_column(), word_count.alias("size")
        )
    )
    sources = _with_targets(doc_sizes, weights, settings)
    blocks = _allocate_blocks(sources, settings)
    quotas = blocks.groupBy("shard", "source").agg(
        F.count("*").alias("blocks"), F.sum("words").alias("words")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("source_size", "target", "words")]
    source_totals = (
        sources.unionByName(quotas, allowMissingColumns=True)
        .groupBy(_source_join_key())
        .agg(*sum_exprs)
        .fillna(0, ["words"])
    )

    hashed_docs = doc_sizes.withColumn(
        "lot", F.xxhash64(F.lit(settings.seed), "doc_id", "size")
    )
    doc_offsets = with_exclusive_prefix_sum(
        hashed_docs, "start", "size", ["lot", "row_hash"], by=["source"]
    )
    taken_expr = "if(size = 0, 0, words div source_size * size + least(greatest(words % source_size - start, 0), size))"
    doc_plan = doc_offsets.select("*", _source_join_key()).join(
        prepare_lookup_table(source_totals), "key"
    )
    columns = [
        "doc_id",
        "row_hash",
        "source",
        "size",
        "start",
        "source_size",
        "target",
        f"{taken_expr} AS taken",
    ]
    return MixPlan(blocks, quotas, doc_plan.selectExpr(*columns))


def mix_documents(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the rows of the mix with all their columns, each repeated as often as it is sampled.

    Texts are never truncated. The document in which a source's last block ends is kept, by a seeded draw, with
    probability equal to its sampled fraction, which preserves the expected total across many small sources. Documents
    without words are dropped.
    """
    copies_expr = f"if(size = 0, 0, (taken + pmod(xxhash64({settings.seed}, source), size)) div size) AS copies"
    doc_plan = plan_mix(documents, weights, settings).documents
    return apply_copy_counts(
        documents, doc_plan.selectExpr("doc_id", "row_hash", "1 AS found", copies_expr)
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct("source").alias("key")


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``source_size``, word cap (``most``) and ``target``."""
    source_weights = weights.select(_source_column(), F.col("weight").cast("double"))
    combined = doc_sizes.select("source", "size").unionByName(
        source_weights, allowMissingColumns=True
    )
    agg_exprs = F.expr("coalesce(sum(size), 0) AS source_size"), F.expr(
        "greatest(max(weight), 0D) AS weight"
    )
    sources = stored(combined.groupBy("source").agg(*agg_exprs)).withColumn(
        "most", F.col("source_size") * settings.max_repeats
    )
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("most") < F.col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, "most")
            )
        words_per_weight = (
            total_words * settings.share - capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped


def _with_word_quotas(sources: DataFrame) -> DataFrame:
    """Round targets to integer ``words``, preserving the total. The sources with the highest quotients round up."""
    floored = sources.filter("target > 0").selectExpr(
        "*", "least(floor(target + 1e-6), most) AS words"
    )
    remainder = floored.selectExpr(
        "coalesce(bigint(round(sum(target - words))), 0)"
    ).first()[0]
    quotient_expr = "if(target > words, -target / (2 * words + 1), 0) AS bid"
    quotients = floored.selectExpr("*", "source IS NULL AS unnamed", quotient_expr)
    ranked = with_row_index(quotients, "place", ["bid", "unnamed", "source"])
    return ranked.selectExpr(
        "source", "unnamed", "target", f"words + int(place < {remainder}) AS words"
    )


def _allocate_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each block to a shard and slot. Only the last block of a source can be partial."""
    block_words = settings.block_words
    block_counts = _with_word_quotas(sources).selectExpr(
        "*", f"ceil(words / {block_words}) AS bids"
    )
    blocks = explode_by_count(block_counts, "bids", "turn").selectExpr(
        "source",
        "unnamed",
        "-target / (2 * turn + 1) AS falling_quotient",
        f"turn * {block_words} AS start",
        f"least({block_words}, words - turn * {block_words}) AS words",
    )
    position_exprs = (
        f"seat div {settings.shard_blocks} AS shard",
        f"seat % {settings.shard_blocks} AS slot",
    )
    ranked = with_row_index(blocks, "seat", ["falling_quotient", "unnamed", "source"])
    return ranked.selectExpr(*position_exprs, "source", "start", "words")
