"""Moments and quantiles for multiple measures at once. All statistics ignore missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hostweave.operators.range_counts import MAX_SORTABLE_VALUES, RangeCounts
from hostweave.operators.reshaping import name_at, unpivot_present_values

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, **MEDIAN, "q3": 0.75}
CLEANING_LEVELS = {**QUARTILES, "p99": 0.99}


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, min, max, mean, and sample and population standard deviations of each non-empty measure."""
    summary_df = (
        unpivot_present_values(df, columns)
        .groupBy("slot")
        .agg(
            F.count("*").alias("present"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            # Floating-point error can put the mean of a constant column off by an ulp, which would look like a deviation.
            F.expr("if(min(value) = max(value), min(value), avg(value))").alias("mean"),
            F.stddev_samp("value").alias("sample_deviation"),
            F.stddev_pop("value").alias("population_deviation"),
        )
    )
    return summary_df.withColumn("measure", name_at(columns)).drop("slot")


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    sortable_values: int = MAX_SORTABLE_VALUES,
) -> DataFrame:
    """Return linearly interpolated quantiles per group and measure, with one column per entry of ``levels``.

    Avoids collecting a group's values in one task; see ``range_counts``. Rows with a null in ``by`` are excluded.
    """
    return RangeCounts.of(df, columns, by, sortable_values).quantiles(levels)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate quantiles in one scan with mergeable KLL sketches. Rank error is under 0.04% at the default size."""
    sketches_df = (
        unpivot_present_values(df, columns)
        .groupBy("slot")
        .agg(
            F.count("*").alias("present"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(level)).alias(name)
        for name, level in levels.items()
    ]
    return sketches_df.select(name_at(columns).alias("measure"), "present", *estimates)


def fill_missing_measures(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each measure missing from a per-measure summary."""
    measures_df = summary_df.sparkSession.range(len(columns), numPartitions=1).select(
        name_at(columns, "id").alias("measure")
    )
    return measures_df.join(summary_df, "measure", "left")


def collect_by_measure(summary_df: DataFrame) -> dict[str, Row]:
    """Collect a summary with one row per measure into a dict keyed by measure."""
    return {row.measure: row for row in summary_df.collect()}
