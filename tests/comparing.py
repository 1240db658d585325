"""Helpers for reading results and comparing tables regardless of row order."""

import json
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hostweave.scratch import get_checkpoint_dir
from hostweave.sources.tables import TABLE_SCHEMAS
from hostweave.sources.versions import current_version


def read_published_json(spark, root, name):
    return json.loads(Path(current_version(spark, str(root)), name).read_text())


def list_scratch_files(spark) -> set[Path]:
    """List the data files of all intermediate results in the checkpoint directory."""
    return set(Path(get_checkpoint_dir(spark)).rglob("part-*"))


def run_sql(tables_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = f"{tables_dir}/{name}.parquet"
            if os.path.exists(path):
                conn.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or Arrow tables match in any row order. ``expected`` may also be a list of dicts."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    if isinstance(expected, list):
        assert all(row.keys() >= set(schema.names) for row in expected)
        expected = pa.Table.from_pylist(expected, schema)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert actual_type == expected_type or (
            pa.types.is_timestamp(actual_type) and pa.types.is_timestamp(expected_type)
        )
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(schema.names, key=float_columns.__contains__)
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in schema.names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance / 1000, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name
