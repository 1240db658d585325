"""Host classification metrics computed from logits.

Functions take rows with ``y``, ``logit_0`` and ``logit_1`` and aggregate by ``keys``, or globally if there are
none. Rows with a class other than 0 or 1, or with non-finite logits, are excluded. Ratios with a zero denominator
are 0. The two category functions instead take multiclass predictions over any number of named classes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.functions import logits
from hostweave.operators.ranking import with_exclusive_prefix_sum
from hostweave.operators.reshaping import merge_summaries

# Maps each confusion matrix cell to its (true class, predicted class).
_OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
_TOTAL_COUNT_SQL = "tn + fp + fn + tp"


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add the malicious class ``probability`` and the ``prediction``. Both are null unless the logits are finite."""
    return scores.withColumns(
        {"probability": logits.probability(), "prediction": logits.prediction()}
    )


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("y").isin(0, 1) & logits.logit_margin().isNotNull())


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def _class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _safe_divide_sql(tp, f"{tp} + {fp}"),
        "recall": _safe_divide_sql(tp, f"{tp} + {fn}"),
        "f1": _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def _accuracy() -> Column:
    return F.expr(_safe_divide_sql("tn + tp", _TOTAL_COUNT_SQL)).alias("accuracy")


def _aggregate_outcomes(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    predictions = with_predictions(_filter_valid_scores(scores)).withColumn(
        "loss", logits.log_loss()
    )
    return predictions.groupBy(*keys).agg(
        *(
            F.expr(f"count_if(y = {y} AND prediction = {y_pred}) AS {name}")
            for name, (y, y_pred) in _OUTCOMES.items()
        ),
        *(F.expr(f"sum(if(y = {y}, loss, 0)) AS loss_{y}") for y in (0, 1)),
    )


def _binary_metrics() -> list[Column]:
    metrics = [
        F.expr(expr).alias(name)
        for name, expr in _class_metrics_sql("tp", "fp", "fn").items()
    ]
    return [
        F.expr(f"try_divide(loss_0 + loss_1, {_TOTAL_COUNT_SQL}) AS loss"),
        _accuracy(),
        *metrics,
    ]


def split_metrics(
    scores: DataFrame, run_col: str = "run_name", split_col: str = "split_name"
) -> DataFrame:
    """Compute loss, accuracy, precision, recall and F1 per run and split.

    ``weighted_loss`` weights each class by its inverse frequency across the whole run.
    """
    outcomes = _aggregate_outcomes(scores, [run_col, split_col])
    class_weights = outcomes.groupBy(run_col).agg(
        F.expr(_safe_divide_sql("1", "sum(tn + fp)")).alias("weight_0"),
        F.expr(_safe_divide_sql("1", "sum(fn + tp)")).alias("weight_1"),
    )
    weighted_loss = "(weight_0 * loss_0 + weight_1 * loss_1) / (weight_0 * (tn + fp) + weight_1 * (fn + tp))"
    loss, *metrics = _binary_metrics()
    return outcomes.join(class_weights, run_col).select(
        run_col,
        split_col,
        F.expr(_TOTAL_COUNT_SQL).alias("nodes"),
        loss,
        F.expr(weighted_loss).alias("weighted_loss"),
        *metrics,
    )


def roc_auc(
    scores: DataFrame, keys: Sequence[str] = (), decimals: int | None = None
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of (malicious, benign) pairs that the logit margin ranks correctly.

    Ties count as half. Pairs are counted with a cumulative sum over distinct margins and never materialized.
    ``decimals`` rounds the margins first, so identical hosts tie regardless of floating-point summation order.
    """
    margin = (
        logits.logit_margin()
        if decimals is None
        else F.round(logits.logit_margin(), decimals)
    )
    margin_counts = (
        _filter_valid_scores(scores)
        .groupBy(*keys, margin.alias("margin"))
        .agg(
            F.expr("count_if(y = 1) AS malicious"), F.expr("count_if(y = 0) AS benign")
        )
    )
    cumulative_counts = with_exclusive_prefix_sum(
        margin_counts, "benign_below", "benign", ["margin"], keys
    )
    auc_sql = _safe_divide_sql(
        "sum(malicious * (benign_below + benign / 2))",
        "double(sum(malicious)) * sum(benign)",
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("malicious").alias("positives"),
        F.sum("benign").alias("negatives"),
        F.expr(auc_sql).alias("roc_auc"),
    )


def evaluation_summary(scores: DataFrame) -> DataFrame:
    """Return one row with confusion matrix counts, unweighted loss, accuracy, precision, recall, F1 and ROC AUC."""
    summary = _aggregate_outcomes(scores, ()).select(
        F.expr(_TOTAL_COUNT_SQL).alias("nodes"), *_OUTCOMES, *_binary_metrics()
    )
    return merge_summaries(summary, roc_auc(scores, decimals=9).select("roc_auc"))


def confusion_matrix(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``nodes`` for all four combinations of ``y`` and ``prediction``, including zero counts."""
    stack_args = ", ".join(
        f"{y}, {y_pred}, {name}" for name, (y, y_pred) in _OUTCOMES.items()
    )
    return _aggregate_outcomes(scores, keys).select(
        *keys, F.expr(f"stack(4, {stack_args}) AS (y, prediction, nodes)")
    )


def classification_report(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each observed class, plus macro and weighted averages."""
    benign = _class_metrics_sql("tn", "fn", "fp")
    malicious = _class_metrics_sql("tp", "fp", "fn")
    num_classes = "int(tn + fp + fn > 0) + int(tp + fp + fn > 0)"
    macro_avg = {
        name: _safe_divide_sql(f"{benign[name]} + {malicious[name]}", num_classes)
        for name in benign
    }
    weighted_avg = {
        name: _safe_divide_sql(
            f"{benign[name]} * (tn + fp) + {malicious[name]} * (fn + tp)",
            _TOTAL_COUNT_SQL,
        )
        for name in benign
    }
    rows = [
        ["'0'", *benign.values(), "tn + fp", "tn + fp + fn"],
        ["'1'", *malicious.values(), "fn + tp", "tp + fp + fn"],
        ["'macro avg'", *macro_avg.values(), _TOTAL_COUNT_SQL, _TOTAL_COUNT_SQL],
        ["'weighted avg'", *weighted_avg.values(), _TOTAL_COUNT_SQL, _TOTAL_COUNT_SQL],
    ]
    stack_args = ", ".join(expr for row in rows for expr in row)
    report = F.expr(
        f"stack(4, {stack_args}) AS (report_row, precision, recall, f1, support, mentions)"
    )
    return (
        _aggregate_outcomes(scores, keys)
        .select(*keys, report, _accuracy())
        .filter("mentions > 0")
        .drop("mentions")
    )


def category_confusion(predictions: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Count ``nodes`` for every (``true_category``, ``predicted_category``) pair, including zero counts."""
    keys = ("true_category", "predicted_category")
    names = F.lit(list(categories))
    num_classes = len(categories)
    cells = predictions.sparkSession.range(num_classes * num_classes, numPartitions=1)
    zero_counts = cells.select(
        names[F.expr(f"id div {num_classes}")],
        names[F.col("id") % num_classes],
        F.lit(0),
    )
    counts = predictions.select(*keys, F.lit(1).alias("nodes")).union(zero_counts)
    return counts.groupBy(*keys).agg(F.sum("nodes").alias("nodes"))


def category_report(scores: DataFrame) -> DataFrame:
    """Compute precision, recall, F1, support and one-vs-rest ROC AUC for each ``category``.

    ``scores`` has one row per node and category, with its ``probability`` and the node's true and predicted category.
    """
    flagged = scores.selectExpr(
        "*",
        "category = true_category AS is_true",
        "category = predicted_category AS is_said",
    )
    outcomes = (
        "count_if(is_true AND is_said)",
        "count_if(is_said AND !is_true)",
        "count_if(is_true AND !is_said)",
    )
    metrics = [
        F.expr(expr).alias(name) for name, expr in _class_metrics_sql(*outcomes).items()
    ]
    report = flagged.groupBy("category").agg(
        *metrics, F.count_if("is_true").alias("support")
    )
    one_vs_rest = flagged.selectExpr(
        "category", "int(is_true) AS y", "0D AS logit_0", "probability AS logit_1"
    )
    return report.join(
        roc_auc(one_vs_rest, ["category"]).select("category", "roc_auc"), "category"
    )
