"""Read and write the flow tables passed between pipeline phases, as CSV or Parquet with a stored schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hostweave import files
from hostweave.operators.imputation import nullify_non_finite

# Standard CSV: quotes are escaped by doubling, whitespace is preserved and quoted fields may span lines.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so cap the number of records per file.
_WRITE_OPTIONS = {"csv": {**_CSV_DIALECT, "maxRecordsPerFile": "500000"}, "parquet": {}}

# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them if nullValue
# is non-empty, so use a Unicode noncharacter as a sentinel.
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "nullValue": "\uffff"}, "parquet": {}}


def write_flows(flows: DataFrame, folder: str, file_format: str = "csv") -> None:
    """Write a flow table to a new folder. Non-finite values become null; all other values are preserved exactly."""
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of {tuple(_WRITE_OPTIONS)}"
        )
    flows = nullify_non_finite(flows)
    flows.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(folder)
    metadata = {"format": file_format, "schema": flows.schema.jsonValue()}
    files.write_json(flows.sparkSession, f"{folder}/_layout.json", metadata)


def read_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table written by ``write_flows`` using its stored schema."""
    metadata = files.read_json(spark, f"{folder}/_layout.json")
    reader = spark.read.format(metadata["format"]).options(
        **_READ_OPTIONS[metadata["format"]]
    )
    return reader.schema(StructType.fromJson(metadata["schema"])).load(folder)
