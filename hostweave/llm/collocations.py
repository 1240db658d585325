"""Collocations: the phrases whose parts occur together far more often than apart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.llm.phrase_blocks import build_word_blocks
from hostweave.llm.phrase_counts import CountSettings, count_frequent_phrases
from hostweave.llm.shuffling import skew_join, top_n_per_group, stored
from hostweave.scratch import only_result_kept

MAX_SCORE = 1_000_000


@only_result_kept
def top_collocations(
    documents: DataFrame,
    top: int = 2000,
    absorbing_percent: int = 50,
    settings: CountSettings = CountSettings(),
) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by ``score``, with their ``rank`` and the language's number of words ``n``.

    Texts are read whole, with A-Z lowered. Words end at blanks, no phrase crosses a line end or one of ``.,;:!?``, and
    overlapping occurrences all count. Ties go to the commoner phrase, then to the first in byte order.

    A null text counts as empty and a null language as ``und``. Repeated rows count each, ids and other columns play no
    part, and a language without a frequent phrase, like an empty table, gives no rows.
    """
    blocks = build_word_blocks(documents, settings.block_bytes)
    phrases = count_frequent_phrases(blocks, settings)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_n_per_group(
        score_phrases(phrases, absorbing_percent), "lang", order, top, phrases.count()
    )
    sizes = blocks.selectExpr("inline(arrays_zip(langs, lang_words)) AS (lang, words)")
    totals = sizes.groupBy("lang").agg(F.sum("words").alias("n"))
    return stored(
        ranked.join(totals, "lang").select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )
    )


def score_phrases(counts: DataFrame, absorbing_percent: int = 50) -> DataFrame:
    """Score each ``phrase`` of several words in a table that has the ``count`` of it and its parts per ``lang``.

    A phrase with the count ``a``, cut into two parts with the counts ``l`` and ``r``, scores a million times
    ``a * a / (l * r)``, rounded down exactly. Its weakest cut counts, and of equal ones the first. A phrase is left out
    if a longer one that contains it has at least ``absorbing_percent`` of its occurrences.
    """
    words = counts.selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS words"
    ).filter("words > 1")
    halves = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words))"
    parts = words.selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
    parts = parts.selectExpr(
        "lang", "phrase", "a", "cut", f"posexplode({halves}) AS (side, part)"
    )
    parts = stored(
        skew_join(
            parts,
            counts.withColumnRenamed("phrase", "part"),
            ["lang", "part"],
            "phrase",
        )
    )
    cuts = parts.groupBy("lang", "phrase", "a", "cut").agg(
        F.min_by("count", "side").alias("l"), F.max_by("count", "side").alias("r")
    )
    # Fifteen digits hold any count, and leave room for the products in the widest decimal.
    a, l, r = (f"CAST({name} AS DECIMAL(15, 0))" for name in "alr")
    weakest = F.expr(
        f"min(struct(({a} * {a} * {MAX_SCORE}) div ({l} * {r}) AS score, cut, l, r)) AS weakest"
    )
    scored = (
        cuts.groupBy("lang", "phrase", "a")
        .agg(weakest)
        .select("lang", "phrase", "a", "weakest.*")
        .drop("cut")
    )
    absorbed = parts.filter(f"100 * a >= {absorbing_percent} * count").selectExpr(
        "lang", "part AS phrase"
    )
    return scored.join(absorbed, ["lang", "phrase"], "left_anti")
