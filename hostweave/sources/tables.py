"""Schemas and readers for the standard input tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from hostweave.schema import FEED_TYPES, FLOW_TYPES, to_ddl

# Approximate micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 << 30

TABLE_SCHEMAS = {
    "flows": f"row_id bigint, {to_ddl(FLOW_TYPES)}",
    "flow_feed": to_ddl(FEED_TYPES),
    "flow_files": "file_name string, file_bytes binary",
    "attack_taxonomy": "label string, label_id bigint, attack_category string, attack_severity int",
    "run_logits": "node_id bigint, run_name string, split_name string, y int, logit_0 double, logit_1 double",
    "saved_models": (
        "model_name string, model_type string, hidden_dim int, num_layers int, num_heads int, "
        "aggregator string, input_features array<string>"
    ),
    "model_tensors": "model_name string, tensor_name string, shape array<int>, weights array<double>",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a standard table from ``tables_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a standard table as a stream."""
    # Using a glob pattern lets the path match either a single file or a folder.
    return stream_parquet(
        spark, f"{tables_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
    )
