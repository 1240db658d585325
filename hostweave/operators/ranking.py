"""Row numbers and running totals that scale to tables and groups of any size.

A window function would sort each group in a single task. Here rows are range-partitioned, so a skewed group spans many
tasks, and each partition is offset by the total of the preceding ones. Only one number per partition is collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostweave.scratch import reliable_checkpoint, prepare_lookup_table

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_row_index(
    df: DataFrame, output_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index, ordered by ``order_by`` within each ``by`` group."""
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned_df = reliable_checkpoint(
        sorted_df.withColumns({"_part": F.spark_partition_id(), output_col: row_offset})
    )
    indexed_df = partitioned_df.withColumn(
        output_col, F.col(output_col) + _partition_offset(partitioned_df, F.count("*"))
    )
    return _reset_per_group(indexed_df.drop("_part"), output_col, by)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight_col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of the count column ``weight_col`` over all preceding rows in the same group."""
    partitioned_df = reliable_checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*by, *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.sum(weight_col).over(window)
        - F.col(weight_col)
        + _partition_offset(partitioned_df, F.sum(weight_col))
    )
    return _reset_per_group(
        partitioned_df.withColumn(output_col, prefix_sum).drop("_part"), output_col, by
    )


def _partition_offset(partitioned_df: DataFrame, agg_expr: Column) -> Column:
    totals = dict(partitioned_df.groupBy("_part").agg(agg_expr).collect())
    offsets = [0]
    for partition_id in range(max(totals, default=0)):
        offsets.append(offsets[-1] + totals.get(partition_id, 0))
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]")


def _reset_per_group(df: DataFrame, output_col: str, by: Sequence[str]) -> DataFrame:
    if not by:
        return df
    keyed_df = df.withColumn("_group", F.struct(*by))
    offsets_df = prepare_lookup_table(
        keyed_df.groupBy("_group").agg(F.min(output_col).alias("_start"))
    )
    reset_df = keyed_df.join(offsets_df, "_group").withColumn(
        output_col, F.col(output_col) - F.col("_start")
    )
    return reset_df.drop("_group", "_start")
