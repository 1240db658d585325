"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens 1995), implemented with aggregations and joins.

Each byte is decomposed into eight binary decisions. A decision is identified by the preceding bits of its byte and has
its own context tree: the empty context, the previous byte, the previous two bytes, and so on. A node's weighted
probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities, which gives a mixture over all prunings of the tree.

A *gram* is a byte n-gram packed into an integer, with the current byte in the lowest eight bits and progressively older
context bytes above it. A *node* uses the same encoding, with the decision in place of the current byte. Each node has
at most 256 children, so there are no hot keys.

All joins are forced to shuffle. Spark estimates a table's size from its compressed files, before each gram is exploded
into eight decisions, and would otherwise broadcast tables that need many times that much driver memory.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.llm.shuffling import stored
from hostweave.scratch import release

MAX_DEPTH = 6

_GAMMA_SHIFT = 6


def compute_ngram_probabilities(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute the ``log10_probability`` of the last byte of each ``gram``, conditioned on the preceding bytes.

    ``ngram_counts`` has one row per gram with its training ``count``, which is 0 for unseen grams that need scoring.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between 0 and {MAX_DEPTH} bytes")
    decisions = ngram_counts.selectExpr(
        "gram", "count", "explode(sequence(0, 7)) AS bits_after"
    ).selectExpr(
        "gram",
        "count",
        "(gram & -256) | shiftright(256 | (gram & 255), bits_after + 1) AS node",
        "getbit(gram, bits_after) = 1 AS is_one",
    )
    bit_count_aggs = F.expr("sum(if(is_one, 0, count)) AS zeros"), F.expr(
        "sum(if(is_one, count, 0)) AS ones"
    )
    leaves = stored(decisions.groupBy("node").agg(*bit_count_aggs))
    # Treat each leaf as its own child so that its weighted probability equals its KT estimate.
    levels = [leaves.withColumn("log_children", _log_kt_estimate())]
    for level in reversed(range(depth)):
        child_aggs = (
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("log_weighted").alias("log_children"),
        )
        children = _with_weighted_log_probability(levels[0]).withColumn(
            "node", _ancestor(level)
        )
        levels.insert(0, stored(children.groupBy("node").agg(*child_aggs)))

    mixture = None
    for level, nodes in enumerate(levels):
        if mixture is None:
            nodes = nodes.withColumns(
                {"zero": F.lit(0.0), "one": F.lit(0.0), "rest": F.lit(1.0)}
            )
        else:
            nodes = nodes.withColumn("parent", _ancestor(level - 1))
            nodes = nodes.join(
                mixture.withColumnRenamed("node", "parent").hint("merge"), "parent"
            )
        mixture = _mix_node_predictions(
            _with_weighted_log_probability(nodes), is_leaf=level == depth
        )
    bit_probabilities = decisions.drop("count").join(mixture.hint("merge"), "node")
    ngram_probabilities = stored(
        bit_probabilities.groupBy("gram").agg(
            F.expr("sum(log10(if(is_one, one, zero))) AS log10_probability")
        )
    )
    release(leaves, *levels[:-1])
    return ngram_probabilities


def _ancestor(level: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (level + 1)) - 1)


def _with_weighted_log_probability(nodes: DataFrame) -> DataFrame:
    max_expr = "greatest(log_estimate, log_children)"
    abs_diff_expr = "abs(log_estimate - log_children)"
    estimated = nodes.withColumn("log_estimate", _log_kt_estimate())
    return estimated.withColumn(
        "log_weighted", F.expr(f"{max_expr} + log1p(exp(-{abs_diff_expr})) - ln(2)")
    )


def _mix_node_predictions(nodes: DataFrame, is_leaf: bool) -> DataFrame:
    """Add each node's prediction to its ancestors', weighted by the posterior probability that the tree stops there."""
    stop_probability = "1D" if is_leaf else "1 / (1 + exp(log_children - log_estimate))"
    return nodes.selectExpr(
        "node",
        f"zero + rest * {stop_probability} * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
        f"one + rest * {stop_probability} * (ones + 0.5D) / (zeros + ones + 1) AS one",
        "rest / (1 + exp(log_estimate - log_children)) AS rest",
    )


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov probability for a node's zero and one counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    return F.when(zeros + ones == 0, 0.0).otherwise(estimate)


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument up to reach ten-digit accuracy."""
    shifted = value + _GAMMA_SHIFT
    square = shifted * shifted
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square
    ) / shifted
    rising_factorial = math.prod(
        (value + step for step in range(1, _GAMMA_SHIFT)), start=value
    )
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
