"""Train/validation/test splits and class weights for hosts."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.operators.ranking import with_row_index
from hostweave.scratch import reliable_checkpoint, prepare_lookup_table


@dataclass(frozen=True)
class SplitSettings:
    """The split ratios applied to each class, and the seed used to assign hosts to splits."""

    train: float = 0.6
    val: float = 0.2
    test: float = 0.2
    seed: int = 42

    def __post_init__(self):
        ratios = (self.train, self.val, self.test)
        if min(ratios) < 0 or not math.isclose(sum(ratios), 1):
            raise ValueError(
                f"Split ratios must be at least 0 and add up to 1, not {ratios}"
            )

    def split_name(self, rank_sql: str, count_sql: str) -> Column:
        """Return the split for a zero-based rank among ``count_sql`` rows. Sizes are floored in exact arithmetic."""
        train, val = (
            Fraction(ratio).limit_denominator(10_000)
            for ratio in (self.train, self.val)
        )
        holdout_val_ratio = val / (1 - train) if train < 1 else Fraction(0)
        train_size = f"({count_sql} * {train.numerator} div {train.denominator})"
        val_size = f"(({count_sql} - {train_size}) * {holdout_val_ratio.numerator} div {holdout_val_ratio.denominator})"
        return F.expr(
            f"CASE WHEN {rank_sql} < {train_size} THEN 'train' "
            f"WHEN {rank_sql} < {train_size} + {val_size} THEN 'val' ELSE 'test' END"
        )


def stratified_split(
    hosts: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``split_name``, stratifying by class ``y`` and ordering hosts by a hash of the seed and IP address.

    The same hosts, classes and seed always give the same split, so it can be recomputed instead of stored.
    """
    hashed_df = hosts.withColumn(
        "_lottery", F.md5(F.concat(F.lit(f"{settings.seed}:"), "ip"))
    )
    ranked_df = with_row_index(hashed_df, "_place", ["y", "_lottery", "ip"])
    class_stats_df = prepare_lookup_table(
        ranked_df.groupBy("y").agg(
            F.min("_place").alias("_first"), F.count("*").alias("_hosts")
        )
    )
    split_name = settings.split_name("_place - _first", "_hosts")
    return ranked_df.join(class_stats_df, "y").select(
        *hosts.columns, split_name.alias("split_name")
    )


def class_weights(hosts: DataFrame) -> DataFrame:
    """Return the ``hosts`` count per class ``y``, and a loss ``weight`` that gives all classes equal total weight."""
    class_counts_df = reliable_checkpoint(
        hosts.groupBy("y").agg(F.count("*").alias("hosts"))
    )
    return class_counts_df.withColumn(
        "weight", class_counts_df.selectExpr("avg(hosts)").scalar() / F.col("hosts")
    )
