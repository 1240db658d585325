"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.functions.sql import FLOATING_TYPES, finite_or_null_sql, quoted


def name_at(names: Sequence[str], index_col: str = "slot") -> Column:
    """Return a column that maps the index in ``index_col`` to its entry in ``names``."""
    return F.split(F.lit("\n".join(names)), "\n")[F.col(index_col)]


def unpivot_present_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite, non-null value: the ``keep`` columns, the column index ``slot``, and ``value``."""
    explode_sql = f"posexplode(cast(array({', '.join(map(quoted, columns))}) AS array<double>)) AS (slot, value)"
    return df.selectExpr(*map(quoted, keep), explode_sql).filter(
        "abs(value) < double('inf')"
    )


def unpivot_missing_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per missing value, like ``unpivot_present_values``. The columns may have any type."""
    float_cols = {name for name, dtype in df.dtypes if dtype in FLOATING_TYPES}
    value_exprs = (
        quoted(name) if name in float_cols else f"if({quoted(name)} IS NULL, NULL, 0D)"
        for name in columns
    )
    exploded_df = df.selectExpr(
        *map(quoted, keep),
        f"posexplode(array({', '.join(value_exprs)})) AS (slot, value)",
    )
    return exploded_df.filter(f"{finite_or_null_sql('value')} IS NULL")


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot a flow table to long format: the ``keep`` columns, ``measure`` and ``value``, including nulls."""
    if not columns:
        return df.limit(0).selectExpr(
            *keep, "string(NULL) AS measure", "double(NULL) AS value"
        )
    return df.unpivot(list(keep), list(columns), "measure", "value")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have different columns and either a single row or one row per value of ``keys``."""
    combined_df = union_by_name(summaries)
    agg_exprs = [
        F.expr(f"max({quoted(name)}) AS {quoted(name)}")
        for name in combined_df.columns
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*agg_exprs)
