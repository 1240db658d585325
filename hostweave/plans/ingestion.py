"""Ingest a batch of sensor files into a single flow table."""

from pyspark.sql import DataFrame, SparkSession

from hostweave.sources.flow_files import FlowFiles
from hostweave.sources.flow_tables import read_flows, write_flows
from hostweave.sources.versions import current_version, new_version


def write_manifest(exports: FlowFiles, folder: str) -> DataFrame:
    """Write a ``manifest`` table listing every input file to ``folder``, then read it back."""
    manifest = exports.manifest()
    path = f"{folder}/manifest"
    manifest.write.parquet(path)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(path)


def ingest(exports: FlowFiles, output: str) -> DataFrame:
    """Publish the manifest and the typed records from all loaded files, preserving extra columns."""
    spark = exports.files.sparkSession
    with new_version(spark, output) as version_dir:
        write_manifest(exports, version_dir)
        write_flows(exports.flows(), f"{version_dir}/flows", "parquet")
    return read_published_flows(spark, output)


def read_published_flows(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest flow table published under ``output`` by ingestion, preprocessing or exploration."""
    return read_flows(spark, f"{current_version(spark, output)}/flows")
