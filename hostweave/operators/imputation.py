"""Missing value imputation. Null, NaN and infinite values count as missing; other values are never changed."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostweave.functions.sql import (
    FLOATING_TYPES,
    number,
    present,
    quoted,
    with_expressions,
)
from hostweave.operators.range_counts import RangeCounts
from hostweave.operators.reshaping import unpivot_missing_values
from hostweave.operators.statistics import MEDIAN, collect_by_measure, exact_quantiles
from hostweave.schema import measure_columns
from hostweave.scratch import reliable_checkpoint, prepare_lookup_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Imputer:
    """Fitted fill values per column. A median is None if the measure had no values to fit on."""

    medians: dict[str, float | None]
    modes: dict[str, str] = field(default_factory=dict)

    def apply(self, flows: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({present(name)}, {number(median)})"
            for name, median in self.medians.items()
        }
        flows = with_expressions(flows, fill_exprs)
        return flows.fillna(self.modes) if self.modes else flows

    def fills(self, column: str) -> bool:
        return column in self.modes or self.medians.get(column) is not None


@dataclass(frozen=True)
class Imputation:
    """Imputed flows, the fallback values used, and the missing cell counts before and after imputation."""

    flows: DataFrame
    imputer: Imputer
    missing_before: int
    missing_after: int


def nullify_non_finite(flows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in flows.dtypes if dtype in FLOATING_TYPES]
    return with_expressions(flows, {name: present(name) for name in float_cols})


def nullify_empty_text(flows: DataFrame) -> DataFrame:
    """Replace empty strings with null, for CSV readers that cannot distinguish the two."""
    string_cols = [name for name, dtype in flows.dtypes if dtype == "string"]
    return with_expressions(
        flows, {name: f"nullif({quoted(name)}, '')" for name in string_cols}
    )


def count_missing_cells(flows: DataFrame) -> dict[str, int]:
    """Count the missing cells in each column."""
    counts = dict(
        unpivot_missing_values(flows, flows.columns).groupBy("slot").count().collect()
    )
    return {name: counts.get(index, 0) for index, name in enumerate(flows.columns)}


def missing_count_aggs(flows: DataFrame) -> list[Column]:
    """Return aggregates equivalent to ``count_missing_cells`` that can be computed during another scan."""
    value_exprs = {
        name: present(name) if dtype in FLOATING_TYPES else quoted(name)
        for name, dtype in flows.dtypes
    }
    return [
        F.expr(f"count_if({expr} IS NULL) AS {quoted(name)}")
        for name, expr in value_exprs.items()
    ]


def fit_imputer(
    flows: DataFrame, measures: Sequence[str], string_cols: Sequence[str] = ()
) -> Imputer:
    """Fit an imputer with the exact median of each measure and the mode of each string column."""
    stats = (
        collect_by_measure(exact_quantiles(flows, measures, MEDIAN)) if measures else {}
    )
    medians = {name: stats[name].median if name in stats else None for name in measures}
    return Imputer(medians, _modes(flows, string_cols) if string_cols else {})


def _modes(flows: DataFrame, string_cols: Sequence[str]) -> dict[str, str]:
    unpivoted = flows.select(
        F.posexplode(F.array(*map(quoted, string_cols))).alias("slot", "text")
    ).dropna()
    counts = unpivoted.groupBy("slot", "text").count()
    smallest_mode = F.min(F.struct(-F.col("count"), "text"))["text"]
    modes = counts.groupBy("slot").agg(smallest_mode)
    return {string_cols[index]: mode for index, mode in modes.collect()}


def impute_by_column(
    flows: DataFrame, missing: Mapping[str, int] | None = None
) -> Imputation:
    """Impute measures with their median and string columns with their mode."""
    missing = missing or count_missing_cells(flows)
    measures = [name for name in measure_columns(flows) if missing[name]]
    string_cols = [
        name for name, dtype in flows.dtypes if dtype == "string" and missing[name]
    ]
    return _fill(flows, fit_imputer(flows, measures, string_cols), missing)


def impute_by_label(
    flows: DataFrame, missing: Mapping[str, int] | None = None, label: str = "label"
) -> Imputation:
    """Impute measures with per-label medians, since distributions vary widely between attack types.

    If the label is null or has no values for a measure, fall back to the column median computed after the
    per-label fill. Labels are compared as is, so clean them first.
    """
    missing = missing or count_missing_cells(flows)
    measures = [name for name in measure_columns(flows) if missing[name]]
    if not measures or label not in flows.columns:
        return _fill(flows, fit_imputer(flows, measures), missing)
    # A non-null dummy measure gives the row count per label, and hence the number of values each median fills.
    dummy_col = {"_complete": F.lit(0.0)}
    counts = RangeCounts.of(
        flows.withColumns(dummy_col), [*measures, *dummy_col], [label]
    )
    medians = reliable_checkpoint(counts.quantiles(MEDIAN))
    missing_count = F.max("present").over(Window.partitionBy(label)) - F.col("present")
    fill_values = medians.select(
        "measure", F.col("median").alias("value"), missing_count.alias("copies")
    )
    flows = _fill_within_labels(flows, medians, measures, label)
    stats = collect_by_measure(
        counts.after_adding(fill_values, flows.withColumns(dummy_col)).quantiles(MEDIAN)
    )
    return _fill(
        flows,
        Imputer(
            {name: stats[name].median if name in stats else None for name in measures}
        ),
        missing,
    )


def _fill_within_labels(
    flows: DataFrame, medians: DataFrame, measures: list[str], label: str
) -> DataFrame:
    median_maps = medians.groupBy(label).agg(
        F.expr("map_from_entries(collect_list((measure, median))) AS named")
    )
    median_array = F.transform(
        F.lit(measures), lambda name: F.try_element_at("named", name)
    )
    joined = flows.join(
        prepare_lookup_table(median_maps.select(label, median_array.alias("_medians"))),
        label,
        "left",
    )
    fill_exprs = {
        name: f"coalesce({present(name)}, get(_medians, {index}))"
        for index, name in enumerate(measures)
    }
    return with_expressions(joined, fill_exprs).selectExpr(*map(quoted, flows.columns))


def _fill(flows: DataFrame, imputer: Imputer, missing: Mapping[str, int]) -> Imputation:
    missing_before = sum(missing.values())
    missing_after = sum(
        count for name, count in missing.items() if not imputer.fills(name)
    )
    log.info(
        "Missing cells: %d before imputation, %d after", missing_before, missing_after
    )
    return Imputation(imputer.apply(flows), imputer, missing_before, missing_after)
