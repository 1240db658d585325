"""Queries that profile the flow table's data quality and its label and measure distributions."""

from pyspark.sql import DataFrame, SparkSession

from hostweave.operators import histograms, labels, profiling
from hostweave.operators.statistics import (
    CLEANING_LEVELS,
    approximate_quantiles,
    exact_quantiles,
    fill_missing_measures,
)
from hostweave.schema import MEASURES
from hostweave.scratch import scratch_path, repartition_if_small
from hostweave.sources.reports import read_quality_report, write_quality_report
from hostweave.sources.tables import read_table


def flow_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the JSON quality report and read back its attack ratio and row, null, duplicate and IP counts."""
    report_path = scratch_path(spark, "quality-report")
    write_quality_report(read_table(spark, tables, "flows"), report_path)
    summary, _ = read_quality_report(spark, report_path)
    return summary.select(*profiling.QUALITY_METRICS)


def missing_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values per column and report how per-label imputation would fill them."""
    return profiling.missing_value_profile(read_table(spark, tables, "flows"))


def duplicate_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of duplicate flow records."""
    return profiling.find_duplicate_groups(read_table(spark, tables, "flows"))


def _label_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return labels.label_dictionary(
        read_table(spark, tables, "flows"), read_table(spark, tables, "attack_taxonomy")
    )


def label_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return flow counts per label and the class balance between benign and attack traffic."""
    return labels.label_distribution(_label_dictionary(spark, tables))


def top_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent labels, including benign."""
    return labels.top_labels(_label_dictionary(spark, tables))


def class_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 50-bin histograms of duration, packet counts and byte rate per class (benign or attack)."""
    return histograms.class_histograms(read_table(spark, tables, "flows"))


def measure_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of each measure."""
    quantiles = exact_quantiles(
        repartition_if_small(read_table(spark, tables, "flows")),
        MEASURES,
        CLEANING_LEVELS,
    )
    return fill_missing_measures(quantiles, MEASURES).fillna(0, ["present"])


def approx_measure_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the approximate quartiles and 99th percentile of each measure in a single scan."""
    quantiles = approximate_quantiles(
        repartition_if_small(read_table(spark, tables, "flows")),
        MEASURES,
        CLEANING_LEVELS,
    )
    return fill_missing_measures(quantiles, MEASURES).fillna(0, ["present"])
