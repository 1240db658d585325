"""Deterministic sampling with an exact sample size.

Each flow gets a pseudorandom key hashed from the seed and its ``row_id``, and the lowest keys are selected. Only
candidates with a key below a threshold are ranked, so nearly all the work is a scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostweave.operators.ranking import with_row_index
from hostweave.scratch import broadcast_if_small, reliable_checkpoint


def sample_uniform(flows: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Sample exactly ``size`` flows uniformly, or return all flows if there are fewer."""
    num_flows = flows.count()
    return _sample_by_quota(
        flows.withColumn("_members", F.lit(num_flows)),
        (),
        size,
        min(size, num_flows),
        seed,
    )


def sample_per_label(flows: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Take a stratified sample, dividing ``size`` equally among the stored labels so rare attacks are represented.

    A label below its quota contributes all its flows, so the total may fall short. Unlabelled flows are excluded.
    """
    label_counts_df = reliable_checkpoint(
        flows.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.count("*").alias("_members"))
    )
    quota = size // max(label_counts_df.count(), 1)
    expected_count = label_counts_df.selectExpr(
        f"coalesce(sum(least(_members, {quota})), 0)"
    ).collect()[0][0]
    labelled_df = flows.join(broadcast_if_small(label_counts_df), "label")
    return _sample_by_quota(labelled_df, ["label"], quota, expected_count, seed).select(
        *flows.columns
    )


def _sample_by_quota(
    flows: DataFrame, by: Sequence[str], quota: int, expected_count: int, seed: int
) -> DataFrame:
    """Sample up to ``quota`` flows per group of size ``_members``, doubling the threshold until enough qualify."""
    keyed_df = flows.withColumn(
        "_lottery",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_id"), 11) / 2.0**53,
    )
    threshold = quota + 6 * math.sqrt(quota) + 20
    while True:
        candidates_df = keyed_df.filter(
            F.col("_lottery") * F.col("_members") < threshold
        )
        sampled_df = with_row_index(
            candidates_df, "_place", ["_lottery", "row_id"], by
        ).filter(F.col("_place") < quota)
        if sampled_df.count() >= expected_count:
            return sampled_df.drop("_members", "_lottery", "_place")
        threshold *= 2
