"""JSON reports. Fixed-size reports are single documents; reports that grow with the data are JSON Lines folders."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hostweave import files
from hostweave.operators.profiling import (
    flows_per_label,
    quality_summary,
    record_digest,
)

_QUALITY_SCHEMA = (
    "total_records bigint, missing_cells bigint, duplicate_records bigint, attack_ratio double, "
    "unique_src_ips bigint, unique_dst_ips bigint, quality_score double, total_columns int"
)


def figures(summary: DataFrame) -> dict[str, Any]:
    """Collect a single-row summary as a dictionary."""
    (row,) = summary.collect()
    return row.asDict()


def write_quality_report(
    flows: DataFrame, folder: str, digest: DataFrame | None = None, **notes: Any
) -> None:
    """Write flow counts per label and ``summary.json``, which includes any ``notes`` on how the table was built."""
    digest = record_digest(flows) if digest is None else digest
    files.write_json(
        flows.sparkSession,
        f"{folder}/summary.json",
        {**figures(quality_summary(flows, digest)), **notes},
    )
    flows_per_label(digest, "copies").write.json(
        f"{folder}/labels", ignoreNullFields=False
    )


def read_quality_report(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read a quality report's single-row summary and flow counts per label."""
    summary = spark.read.schema(_QUALITY_SCHEMA).json(
        f"{folder}/summary.json", multiLine=True
    )
    return summary, spark.read.schema("label string, num_flows bigint").json(
        f"{folder}/labels"
    )
