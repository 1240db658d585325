"""Outlier detection and replacement for measure columns, without dropping rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hostweave.functions.sql import number, present, quoted, with_expressions
from hostweave.operators.range_counts import (
    MAX_SORTABLE_VALUES,
    RangeCounts,
    quantile_range_predicate,
    count_values_sql,
)
from hostweave.operators.reshaping import name_at, unpivot_present_values
from hostweave.operators.statistics import (
    CLEANING_LEVELS,
    QUARTILES,
    collect_by_measure,
    exact_quantiles,
    fill_missing_measures,
    moments,
)
from hostweave.scratch import reliable_checkpoint, short_lived

log = logging.getLogger(__name__)

OUTLIER_METHODS = ("iqr", "zscore")
_REPLACEMENT_LEVEL = {"p99": 0.99}


@dataclass(frozen=True)
class OutlierRule:
    """The lower bound, upper bound and outlier replacement value for each measure. Bounds are inclusive."""

    limits: dict[str, Sequence[float | None]]

    def apply(self, flows: DataFrame) -> DataFrame:
        """Replace outliers and convert missing values to null."""
        replacement_exprs = {
            name: f"CASE WHEN {present(name)} IS NULL THEN NULL "
            f"WHEN {quoted(name)} < {number(lower)} OR {quoted(name)} > {number(upper)} THEN {number(replacement)} "
            f"ELSE double({quoted(name)}) END"
            for name, (lower, upper, replacement) in self.limits.items()
        }
        return with_expressions(flows, replacement_exprs)

    def outliers_in_row(self) -> Column:
        """Return a column counting the values that ``apply`` replaces in each row."""
        flags = (
            f"({present(name)} < {number(lower)} OR {present(name)} > {number(upper)}) <=> true"
            for name, (lower, upper, _) in self.limits.items()
        )
        return F.expr(
            f"size(filter(array({', '.join(['false', *flags])}), is_outlier -> is_outlier))"
        )

    def count(self, flows: DataFrame) -> DataFrame:
        """Count ``low_outliers`` and ``high_outliers`` per measure, omitting measures with no outliers."""
        columns = list(self.limits)
        lower, upper = (
            f"array({', '.join(number(limit[index]) for limit in self.limits.values())})[slot]"
            for index in (0, 1)
        )
        outliers = unpivot_present_values(flows, columns).filter(
            f"value < {lower} OR value > {upper}"
        )
        counts = outliers.groupBy("slot").agg(
            F.expr(f"count_if(value < {lower}) AS low_outliers"),
            F.expr(f"count_if(value > {upper}) AS high_outliers"),
        )
        return counts.withColumn("measure", name_at(columns)).drop("slot")


@dataclass(frozen=True)
class OutlierReplacement:
    """Flows with outliers replaced, the fitted rule and the number of replaced values."""

    flows: DataFrame
    rule: OutlierRule
    replaced: int


def outlier_bounds(
    flows: DataFrame, columns: Sequence[str], method: str, threshold: float
) -> DataFrame:
    """Compute each measure's ``lower`` and ``upper`` bounds, along with the statistics they are derived from.

    ``iqr`` allows ``threshold`` interquartile ranges beyond the quartiles. ``zscore`` allows ``threshold`` sample
    standard deviations from the mean.
    """
    if method == "iqr":
        summary = exact_quantiles(
            flows, columns, {"q1": 0.25, "q3": 0.75, **_REPLACEMENT_LEVEL}
        )
        low = F.col("q1")
        high = F.col("q3")
        margin = threshold * (F.col("q3") - F.col("q1"))
    elif method == "zscore":
        summary = moments(flows, columns)
        low = F.col("mean")
        high = F.col("mean")
        margin = threshold * F.col("sample_deviation")
    else:
        raise ValueError(
            f"Unknown outlier method {method!r}; choose one of {OUTLIER_METHODS}"
        )
    return summary.withColumns({"lower": low - margin, "upper": high + margin})


def count_outliers(
    flows: DataFrame,
    columns: Sequence[str],
    method: str = "iqr",
    threshold: float = 3.0,
) -> DataFrame:
    """Return one row per measure with its statistics, bounds, ``low_outliers`` and ``high_outliers``."""
    bounds = reliable_checkpoint(outlier_bounds(flows, columns, method, threshold))
    limits = {
        name: (row.lower, row.upper, None)
        for name, row in collect_by_measure(bounds).items()
    }
    summary = bounds.join(
        _build_outlier_rule(columns, limits).count(flows), "measure", "left"
    )
    return fill_missing_measures(summary, columns).fillna(
        0, ["present", "low_outliers", "high_outliers"]
    )


def fit_outlier_rule(
    flows: DataFrame,
    columns: Sequence[str],
    method: str = "iqr",
    threshold: float = 3.0,
) -> OutlierRule:
    """Fit a rule that replaces each outlier with its measure's 99th percentile.

    Low outliers get the same high value, so all extreme flows deviate in the same direction. If the interquartile
    range is zero, every value except the dominant one is an outlier, which can erase a rarely set flag.
    """
    bounds = collect_by_measure(outlier_bounds(flows, columns, method, threshold))
    quantiles = (
        bounds
        if method == "iqr"
        else collect_by_measure(exact_quantiles(flows, columns, _REPLACEMENT_LEVEL))
    )
    return _build_outlier_rule(
        columns,
        {
            name: (row.lower, row.upper, quantiles[name].p99)
            for name, row in bounds.items()
        },
    )


@short_lived()
def fit_rule_and_quartiles(
    flows: DataFrame,
    columns: Sequence[str],
    threshold: float = 3.0,
    sortable_values: int = MAX_SORTABLE_VALUES,
) -> tuple[OutlierRule, dict[str, tuple[float, float, float]]]:
    """Fit the ``iqr`` rule and compute each measure's post-replacement quartiles from the same range counts.

    Low outliers are replaced with a high value, so each quartile's rank among the non-missing values shifts up by
    the number of low outliers. The scan that fits the rule also covers the ranges that may contain those ranks.
    Measures with fewer than five values get no quartiles, as p99 can fall below a quartile's interpolation neighbour.
    """

    def iqr_fence(quartile: float, opposite_quartile: float) -> float:
        return quartile + threshold * (quartile - opposite_quartile)

    counts = RangeCounts.of(flows, columns, sortable_values=sortable_values)
    coarse_brackets = collect_by_measure(counts.brackets(QUARTILES)).items()
    min_lower = counts.per_measure(
        {name: iqr_fence(row.q1.low, row.q3.high) for name, row in coarse_brackets}
    )
    max_lower = counts.per_measure(
        {name: iqr_fence(row.q1.high, row.q3.low) for name, row in coarse_brackets}
    )
    counts = counts.settled(
        quantile_range_predicate(CLEANING_LEVELS),
        useful=_quartile_range_predicate(min_lower, max_lower),
    ).stored()

    quantiles = collect_by_measure(counts.quantiles(CLEANING_LEVELS))
    limits = {
        name: (iqr_fence(row.q1, row.q3), iqr_fence(row.q3, row.q1), row.p99)
        for name, row in quantiles.items()
    }
    lower = counts.per_measure({name: limit[0] for name, limit in limits.items()})
    shifted_brackets = counts.settled(_quartile_range_predicate(lower, lower)).brackets(
        QUARTILES, count_values_sql(f"high < {lower}")
    )
    quartiles = {
        name: tuple(
            _quantile_after_replacement(row[level], *limits[name][1:])
            for level in QUARTILES
        )
        for name, row in collect_by_measure(
            shifted_brackets.filter("present >= 5")
        ).items()
    }
    return _build_outlier_rule(columns, limits), quartiles


def _quartile_range_predicate(min_lower: str, max_lower: str) -> str:
    """Build a SQL predicate for the ranges needed by post-replacement quartiles, given the lower bound's interval."""
    shifted_predicate = quantile_range_predicate(
        QUARTILES,
        count_values_sql(f"high < {min_lower}"),
        count_values_sql(f"low < {max_lower}"),
    )
    return f"(low < {max_lower} AND high >= {min_lower} OR {shifted_predicate})"


def _quantile_after_replacement(
    bracket: Row, upper: float, replacement: float
) -> float:
    low, high = (
        replacement if value is None or value > upper else min(value, replacement)
        for value in bracket[:2]
    )
    return low + (high - low) * bracket.share


def _build_outlier_rule(
    columns: Sequence[str], limits: dict[str, tuple]
) -> OutlierRule:
    return OutlierRule({name: limits.get(name, (None, None, None)) for name in columns})


def replace_outliers(
    flows: DataFrame,
    columns: Sequence[str],
    method: str = "iqr",
    threshold: float = 3.0,
) -> OutlierReplacement:
    """Fit an outlier rule on the flows, apply it and count the replaced values."""
    rule = fit_outlier_rule(flows, columns, method, threshold)
    counts = collect_by_measure(rule.count(flows))
    num_replaced = sum(row.low_outliers + row.high_outliers for row in counts.values())
    log.info("Replaced %d outliers in %d measures", num_replaced, len(counts))
    return OutlierReplacement(rule.apply(flows), rule, num_replaced)
