"""Queries that ingest sensor files and pass flows between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from hostweave.functions.labels import clean_label, is_attack
from hostweave.operators.features import GRAPH_COLUMNS, select_graph_columns
from hostweave.operators.imputation import nullify_empty_text
from hostweave.operators.reshaping import unpivot_measures
from hostweave.plans.exploration import explore
from hostweave.plans.ingestion import ingest, write_manifest
from hostweave.plans.preprocessing import preprocess
from hostweave.schema import ENDPOINT_TYPES, MEASURES
from hostweave.scratch import scratch_path
from hostweave.sources.flow_files import FlowFiles, open_drop_folder
from hostweave.sources.flow_tables import read_flows, write_flows
from hostweave.sources.tables import read_table


def drop_folder(spark: SparkSession, tables: str) -> FlowFiles:
    """Open the sensor files archived under ``tables``, the default input when ``exports`` is not provided."""
    return open_drop_folder(spark, f"{tables}/flow_files.parquet")


def ingest_flow_files(
    spark: SparkSession, tables: str, exports: FlowFiles | None = None
) -> DataFrame:
    """Ingest sensor files into the combined flow table and unpivot it to one row per record and measure."""
    flows = ingest(
        exports or drop_folder(spark, tables), scratch_path(spark, "ingested")
    )
    return unpivot_measures(
        flows, MEASURES, ["row_id", "file_name", *ENDPOINT_TYPES, "time_text", "label"]
    )


def ingest_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sensor file's ingestion status (loaded, empty, failed or excluded), encoding and counts."""
    return write_manifest(
        drop_folder(spark, tables), scratch_path(spark, "ingested")
    ).drop("reason")


def flow_file_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the merged schema of the sensor files, with the number of files containing each column."""
    return drop_folder(spark, tables).merged_columns()


def preprocess_flows(
    spark: SparkSession, tables: str, exports: FlowFiles | None = None
) -> DataFrame:
    """Clean, label and scale the flows in the sensor files, then read them back from the published CSV."""
    exports = exports or drop_folder(spark, tables)
    taxonomy = read_table(spark, tables, "attack_taxonomy")
    return preprocess(exports, taxonomy, scratch_path(spark, "processed")).select(
        *GRAPH_COLUMNS
    )


def processed_flows_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the flow columns used for graph building to CSV and read them back."""
    labelled = read_table(spark, tables, "flows").withColumns(
        {"label": clean_label(), "is_attack": is_attack()}
    )
    output_path = scratch_path(spark, "handover")
    write_flows(nullify_empty_text(select_graph_columns(labelled)), output_path, "csv")
    return read_flows(spark, output_path)


def exploration_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report traffic, graph size and class imbalance for the sensor files, and publish the chart tables."""
    taxonomy = read_table(spark, tables, "attack_taxonomy")
    return explore(
        drop_folder(spark, tables), taxonomy, scratch_path(spark, "exploration")
    )
