"""Group spelling variants with more frequent words at edit distance 1, using a join-based trie traversal.

The trie is stored as an edge table and the search as a table of *states*. A state holds a word, the position consumed
so far, the current trie node and the number of edits used. Each iteration joins all states to the outgoing edges of
their nodes. A state that reaches the end of a word with exactly one edit has found a neighbour.

Three optimizations keep the frontier small. There is one trie per word length, so a search knows whether its edit is a
substitution or a deletion; an insertion is found as a deletion from the other word. A single edit leaves half of a word
intact, so words are indexed both forward and reversed and a search starts halfway down, skipping the high fan-out near
the root (Mihov and Schulz 2004). Finally, the trie is path-compressed, so long words need no extra iterations.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.llm.documents import doc_id
from hostweave.llm.shuffling import skew_join, stored
from hostweave.operators.ranking import with_row_index
from hostweave.operators.reshaping import union_by_name
from hostweave.scratch import only_result_kept

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6


def extract_document_words(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters, lowercasing A-Z.

    Null and empty texts produce no rows. Rows with null or duplicate ids are included, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"),
        F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"),
        0,
    )
    ascii_lowercased = F.translate(
        "word", string.ascii_uppercase, string.ascii_lowercase
    )
    # Most words are pure ASCII, where lower() gives the same result and is much faster.
    word = F.when(
        F.octet_length("word") == F.length("word"), F.lower("word")
    ).otherwise(ascii_lowercased)
    return documents.select(doc_id(), F.explode(matches).alias("word")).withColumn(
        "word", word
    )


@only_result_kept
def group_variants(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 5, ratio: float = 5
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count and ``n_near`` its number of neighbours among those words. ``form`` is the most frequent
    neighbour, with ties broken by code point order, provided its count ``form_n`` is at least ``ratio * n``; otherwise
    both are null. ``root`` is the last word in the chain of forms, or the word itself if it has no form.

    Null and empty words are skipped, other columns are ignored, and empty input gives an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, so the ratio must exceed 1"
        )
    word_counts = (
        words.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = stored(word_counts.filter(F.col("n") >= min_count))
    symmetric_pairs_sql = (
        "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
    )
    neighbour_stats = (
        union_by_name(
            [
                vocabulary,
                find_single_edit_pairs(vocabulary).selectExpr(symmetric_pairs_sql),
            ]
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.count("form").alias("n_near"),
            F.expr(
                "min(if(form IS NULL, NULL, struct(-form_n, form, form_n))) AS best"
            ),
        )
    )
    thresholded = neighbour_stats.withColumn(
        "best", F.when(F.col("best.form_n") >= ratio * F.col("n"), F.col("best"))
    )
    with_forms = stored(
        thresholded.select("word", "best.form", "n", "n_near", "best.form_n")
    )
    with_roots = with_forms.join(
        _resolve_roots(with_forms.filter("form IS NOT NULL").select("word", "form")),
        "word",
        "left",
    )
    return stored(
        with_roots.selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
    )


def find_single_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return the distinct word pairs that differ by one inserted, deleted or substituted code point, with their counts.

    ``vocabulary`` must contain distinct, non-empty ``word`` values and their counts ``n``.
    """
    directed_words = vocabulary.selectExpr(
        "stack(2, 1, word, -1, reverse(word)) AS (direction, word)", "n"
    )
    edges = build_trie_edges(
        directed_words.selectExpr("direction * length(word) AS trie", "word", "n")
    )
    matches = []
    searches = directed_words.selectExpr(
        "explode(array(length(word), length(word) - 1)) AS length", "*"
    )
    frontier = searches.selectExpr(
        "direction * length AS trie",
        "word",
        "n",
        "int(length div 2) AS position",
        "left(word, position) AS node",
    ).withColumn("edits", F.lit(0))
    while not (matches and frontier.isEmpty()):
        states = stored(_advanced(skew_join(frontier, edges, ["trie", "node"], "word")))
        frontier = states.filter("other_n IS NULL").drop("other_n")
        # An unconsumed trailing character counts as the deletion.
        matches.append(
            states.filter("other_n IS NOT NULL AND edits + length(word) - position = 1")
        )
    forward_exprs = (
        "if(trie > 0, word, reverse(word)) AS word",
        "if(trie > 0, node, reverse(node)) AS other",
    )
    return union_by_name(matches).selectExpr(*forward_exprs, "n", "other_n").distinct()


def build_trie_edges(entries: DataFrame) -> DataFrame:
    """Build and materialize the ``node`` to ``child`` edges in the lower half of each ``trie``.

    Nodes are identified by their prefix. A trie's id is the length of its words, negated if they are reversed. An edge
    that ends a word carries that word's count as ``other_n``. In sorted order, the branch nodes are the longest common
    prefixes of adjacent words, and each node's parent is its longest common prefix with the preceding node.
    """
    leaves = entries.selectExpr("trie", "word AS child", "n AS other_n")
    branch_nodes = (
        _with_branch_node(leaves)
        .filter("length(node) > abs(trie) div 2")
        .selectExpr("trie", "node AS child")
    )
    return stored(
        _with_branch_node(union_by_name([leaves, stored(branch_nodes.distinct())]))
    )


def _with_branch_node(nodes: DataFrame) -> DataFrame:
    """Add ``node``: the prefix ``child`` shares with its predecessor in the trie, extended to at least half a word."""
    indexed = with_row_index(nodes, "place", ["trie", "child"])
    with_previous = indexed.join(
        indexed.selectExpr("trie", "place + 1 AS place", "child AS before"),
        ["trie", "place"],
        "left",
    )
    depth_sql = f"greatest({_common_prefix_length_sql('child', 'before')}, int(abs(trie) div 2))"
    return with_previous.selectExpr(
        "trie", f"left(child, {depth_sql}) AS node", "child", "other_n"
    )


def _advanced(transitions: DataFrame) -> DataFrame:
    """Advance each search state along its joined edge, applying the edit at the first mismatched character.

    For a substitution, only the lexicographically smaller word of the pair finds the other.
    """
    labelled = transitions.selectExpr(
        "*",
        "substr(child, length(node) + 1) AS label",
        "substr(word, position + 1, length(label)) AS expected",
        "length(word) - abs(trie) AS deleted",
    )
    suffix_matches_sql = "substr(label, same + 2 - deleted) = substr(word, position + same + 2, length(label) - same - 1 + deleted)"
    matches_after_edit_sql = f"exists(array({_common_prefix_length_sql('label', 'expected')}), same -> {suffix_matches_sql})"
    valid_transitions = labelled.filter(
        f"label = expected OR edits = 0 AND (deleted = 1 OR label > expected) AND {matches_after_edit_sql}"
    )
    return valid_transitions.selectExpr(
        "trie",
        "word",
        "n",
        "position + length(label) + if(label = expected, 0, deleted) AS position",
        "child AS node",
        "edits + int(label != expected) AS edits",
        "other_n",
    )


def _common_prefix_length_sql(left_col: str, right_col: str) -> str:
    """Return SQL that finds the common prefix length of two different strings by binary search, or 0 if one is null."""
    candidate_length_sql = "shared + shiftleft(1, bit)"
    step_sql = f"if(left({left_col}, {candidate_length_sql}) = left({right_col}, {candidate_length_sql}), {candidate_length_sql}, shared)"
    search_sql = f"aggregate(sequence(int(log2(length({left_col}) + 0.5)), 0, -1), 0, (shared, bit) -> {step_sql})"
    return f"if(left({left_col}, 1) = left({right_col}, 1), {search_sql}, 0)"


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping. Chains are short because counts grow geometrically along them."""
    roots = forms.selectExpr("word", "form AS root", "true AS has_moved")
    while not roots.filter("has_moved").isEmpty():
        with_next_root = skew_join(
            roots,
            roots.selectExpr("word AS root", "root AS beyond"),
            ["root"],
            "word",
            "left",
        )
        roots = stored(
            with_next_root.selectExpr(
                "word",
                "coalesce(beyond, root) AS root",
                "beyond IS NOT NULL AS has_moved",
            )
        )
    return roots.drop("has_moved")
