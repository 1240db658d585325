"""Queries that evaluate previous model runs from their logged logits."""

from pyspark.sql import DataFrame, SparkSession

from hostweave.operators import metrics
from hostweave.sources.tables import read_table


def predict_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predicted class and malicious-class probability for each logged node."""
    predictions = metrics.with_predictions(read_table(spark, tables, "run_logits"))
    return predictions.select(
        "run_name", "node_id", "split_name", "y", "probability", "prediction"
    )


def split_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute loss, accuracy, precision, recall and F1 per run and split."""
    return metrics.split_metrics(read_table(spark, tables, "run_logits"))


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC per run and split."""
    return metrics.roc_auc(
        read_table(spark, tables, "run_logits"), ["run_name", "split_name"]
    )


def _read_test_logits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "run_logits").filter("split_name = 'test'")


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count each run's test nodes by true and predicted class."""
    return metrics.confusion_matrix(_read_test_logits(spark, tables), ["run_name"])


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, on each run's test split."""
    return metrics.classification_report(_read_test_logits(spark, tables), ["run_name"])
