"""Vector sums and moments for groups of any size. Each task partially aggregates its rows before the shuffle."""

from functools import cache

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.models.dense import Moments


def vector_sum() -> Column:
    """Return an aggregate expression that sums the ``vector`` column in double precision."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.expr("vector"))))


def mean_pool(vectors: DataFrame, key: str) -> DataFrame:
    """Return the number of ``hosts`` and their mean ``vector`` for each value of ``key``."""
    sums = vectors.groupBy(key).agg(
        F.count("*").alias("hosts"), vector_sum().alias("total")
    )
    return sums.selectExpr(
        key, "hosts", "transform(total, value -> value / hosts) AS vector"
    )


def batch_moments(vectors: DataFrame) -> Moments:
    """Compute the moments of the ``vector`` column over all rows. An empty table's moments are a no-op when merged."""
    group_key, summary = _moments_aggregate()
    for _, (count, mean, variance) in vectors.groupBy(group_key).agg(summary).collect():
        return Moments(count, mean.toArray(), variance.toArray() * (count - 1) / count)
    return Moments(0, 0.0, 1.0)


@cache
def _moments_aggregate() -> tuple[Column, Column]:
    """Return a constant grouping key and the summary aggregate.

    Unlike a global aggregation, grouping by a constant returns no rows for an empty table.
    """
    return F.expr("true"), Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(F.expr("vector"))
    )
