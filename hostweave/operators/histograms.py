"""Histogram data for distribution charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.functions.labels import is_attack
from hostweave.operators.reshaping import name_at, unpivot_present_values
from hostweave.scratch import prepare_lookup_table

CHARTED_MEASURES = (
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "flow_bytes_s",
)


def histograms(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Compute equal-width histograms over each measure's range within each group, including empty bins.

    The last bin includes its upper bound. If all values are equal, the range is widened by 0.5 on each side.
    """
    keys = [*group_by, "slot"]
    values = unpivot_present_values(df, columns, group_by)
    ranges = prepare_lookup_table(
        values.groupBy(*keys).agg(
            F.expr("min(value) - if(min(value) = max(value), 0.5D, 0) AS range_low"),
            F.expr("max(value) + if(min(value) = max(value), 0.5D, 0) AS range_high"),
            F.count("*").alias("present"),
        )
    )
    bin_index_sql = f"int(least({bins - 1}, floor(try_divide({bins} * (value - range_low), range_high - range_low))))"
    bin_counts = (
        values.join(ranges, keys)
        .groupBy(*keys, F.expr(bin_index_sql).alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn("bin", F.expr(f"explode(sequence(0, {bins - 1}))"))
    return (
        all_bins.join(bin_counts, [*keys, "bin"], "left")
        .fillna(0, ["count"])
        .select(
            name_at(columns).alias("measure"),
            *group_by,
            "bin",
            "range_low",
            "range_high",
            "count",
            F.expr(
                f"try_divide(count, present * ((range_high - range_low) / {bins})) AS density"
            ),
        )
    )


def class_histograms(
    flows: DataFrame, columns: Sequence[str] = CHARTED_MEASURES, bins: int = 50
) -> DataFrame:
    """Compute histograms of flow measures separately for benign and attack flows."""
    binned = histograms(
        flows.withColumn("is_attack", is_attack()), columns, ["is_attack"], bins
    )
    return binned.withColumnRenamed("count", "num_flows")


def host_histograms(hosts: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of the ``degree`` and ``attack_ratio`` columns of a host table."""
    binned = histograms(hosts, ["degree", "attack_ratio"], bins=bins)
    return binned.selectExpr(
        "measure AS metric", "bin", "range_low", "range_high", "count AS hosts"
    )
