"""Queries for label encoding, sampling, imputation, outlier handling and scaling of flows.

The operators return wide format (one column per measure); these queries unpivot to one row per flow and measure.
"""

from pyspark.sql import DataFrame, SparkSession

from hostweave.functions.labels import clean_label
from hostweave.operators import labels, sampling
from hostweave.operators.features import (
    indicator_tables,
    unpivot_indicators,
    with_flow_features,
)
from hostweave.operators.imputation import impute_by_column, impute_by_label
from hostweave.operators.outliers import count_outliers, replace_outliers
from hostweave.operators.reshaping import unpivot_measures
from hostweave.operators.scaling import fit_scaler
from hostweave.schema import ENDPOINT_TYPES, FLOW_TYPES, MEASURES
from hostweave.scratch import scratch_path, repartition_if_small
from hostweave.sources.tables import read_table

MAX_SAMPLE_SIZE = 50_000


def encode_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each flow's label ID, attack category, severity and attack flag, and write unlisted labels to a report."""
    flows = read_table(spark, tables, "flows").select("row_id", "label")
    label_lookup = labels.label_dictionary(
        flows, read_table(spark, tables, "attack_taxonomy")
    )
    labels.unlisted_labels(label_lookup).write.json(
        scratch_path(spark, "unlisted-labels")
    )
    return labels.encode_labels(flows, label_lookup)


def unlisted_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the labels missing from the taxonomy, with their assigned IDs and first occurrences."""
    flows, taxonomy = (
        read_table(spark, tables, name) for name in ("flows", "attack_taxonomy")
    )
    return labels.unlisted_labels(labels.label_dictionary(flows, taxonomy))


def engineer_flow_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute forward/backward ratios, packet length variation, flag counts and log duration for each flow."""
    return with_flow_features(read_table(spark, tables, "flows")).drop(*FLOW_TYPES)


def protocol_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode each flow's protocol, with one 0/1 indicator per distinct protocol in the table."""
    return unpivot_indicators(*indicator_tables(read_table(spark, tables, "flows")))


def _sampling_frame(spark: SparkSession, tables: str) -> tuple[DataFrame, int]:
    flows = read_table(spark, tables, "flows").select(
        "row_id", *ENDPOINT_TYPES, "time_text", "label"
    )
    return flows, min(MAX_SAMPLE_SIZE, flows.count() // 10)


def sample_per_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return a stratified sample of up to 10% of the flows, capped at 50,000 rows, with an equal quota per label."""
    return sampling.sample_per_label(*_sampling_frame(spark, tables))


def sample_uniform(spark: SparkSession, tables: str) -> DataFrame:
    """Return a uniform sample of 10% of the flows, capped at 50,000 rows."""
    return sampling.sample_uniform(*_sampling_frame(spark, tables))


def _read_flows(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_small(read_table(spark, tables, "flows"))


def impute_median_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing measures with the column median and missing strings with the column mode."""
    imputed = impute_by_column(_read_flows(spark, tables)).flows
    return unpivot_measures(
        imputed, MEASURES, ["row_id", "src_ip", "dst_ip", "time_text", "label"]
    )


def impute_label_median(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing measures with the per-label median, falling back to the column median."""
    imputed = impute_by_label(
        _read_flows(spark, tables).withColumn("label", clean_label())
    ).flows
    return unpivot_measures(imputed, MEASURES, ["row_id", "label"])


def outlier_counts_iqr(spark: SparkSession, tables: str) -> DataFrame:
    """Count the values below Q1 - 3 * IQR or above Q3 + 3 * IQR for each measure."""
    counts = count_outliers(_read_flows(spark, tables), MEASURES, "iqr")
    return counts.select(
        "measure", "present", "q1", "q3", "low_outliers", "high_outliers"
    )


def outlier_counts_zscore(spark: SparkSession, tables: str) -> DataFrame:
    """Count the values more than three standard deviations from the mean for each measure."""
    return count_outliers(_read_flows(spark, tables), MEASURES, "zscore").selectExpr(
        "measure",
        "present",
        "mean",
        "sample_deviation AS std_dev",
        "low_outliers + high_outliers AS outliers",
    )


def _replace_and_unpivot_outliers(
    spark: SparkSession, tables: str, method: str
) -> DataFrame:
    cleaned = replace_outliers(_read_flows(spark, tables), MEASURES, method).flows
    return unpivot_measures(cleaned, MEASURES, ["row_id"])


def replace_outliers_iqr(spark: SparkSession, tables: str) -> DataFrame:
    """Replace each measure's IQR outliers with its 99th percentile."""
    return _replace_and_unpivot_outliers(spark, tables, "iqr")


def replace_outliers_zscore(spark: SparkSession, tables: str) -> DataFrame:
    """Replace each measure's z-score outliers with its 99th percentile."""
    return _replace_and_unpivot_outliers(spark, tables, "zscore")


def _scaled(spark: SparkSession, tables: str, method: str) -> DataFrame:
    flows = _read_flows(spark, tables)
    scaler = fit_scaler(flows, MEASURES, method)
    scaler.save(spark, scratch_path(spark, f"{method}-scaler") + ".json")
    return unpivot_measures(scaler.apply(flows), MEASURES, ["row_id"])


def scale_robust(spark: SparkSession, tables: str) -> DataFrame:
    """Scale each measure by subtracting its median and dividing by its interquartile range."""
    return _scaled(spark, tables, "robust")


def scale_standard(spark: SparkSession, tables: str) -> DataFrame:
    """Standardize each measure to mean 0 and standard deviation 1."""
    return _scaled(spark, tables, "standard")


def scale_minmax(spark: SparkSession, tables: str) -> DataFrame:
    """Scale each measure to the range [0, 1]."""
    return _scaled(spark, tables, "minmax")
