"""SQL string builders for expressions that are applied to dozens of columns.

Every ``Column`` method is a call into the JVM, so wide projections are much faster to build from SQL strings.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLOATING_TYPES = ("double", "float")

_WIDE_PROJECTION_THRESHOLD = 32


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_or_null_sql(expression: str) -> str:
    """Return SQL that replaces NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({expression}) < double('inf'), {expression}, NULL)"


def present(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces non-finite values with null."""
    return finite_or_null_sql(f"double({quoted(name)})")


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or add columns in one projection.

    Whole-stage code generation turns a wide projection into a single method too large for the JIT compiler, which
    runs three to four times slower. Adding an identity lambda makes Spark compile it separately, in small methods.
    """
    sql_by_column = dict(expressions)
    if len(sql_by_column) > _WIDE_PROJECTION_THRESHOLD:
        name = next(iter(sql_by_column))
        sql_by_column[name] = (
            f"transform(array({sql_by_column[name]}), same -> same)[0]"
        )
    return (
        df.withColumns({name: F.expr(sql) for name, sql in sql_by_column.items()})
        if sql_by_column
        else df
    )
