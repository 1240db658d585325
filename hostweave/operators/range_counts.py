"""Exact order statistics for multiple measures at once, computed from value counts per range.

Spark's exact ``percentile`` collects all values of a group in one task. This module uses histogram-based selection
instead: one scan counts values per range, and the next subdivides the ranges that contain a target rank. A range is
*settled* when it contains a single distinct value, and a measure with no ranges left to settle is not scanned again.
Only counts are shuffled, and each additional scan handles 4,096 times more rows.

Imputation and outlier replacement change a distribution in known ways, so counts can be reused from fit to fit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostweave.functions.sql import number, quoted
from hostweave.operators.reshaping import name_at, unpivot_present_values, union_by_name
from hostweave.scratch import broadcast_if_small, reliable_checkpoint

QuantileLevels = Mapping[str, float]

MAX_SORTABLE_VALUES = 200_000
_SUBDIVISIONS = 4096

# Eight ranges per factor of e on either side of zero: a few hundred in practice, under 24,000 for any doubles.
_LOG_RANGE = "coalesce(bigint(signum(low)) * (floor(8 * ln(abs(low))) + 6000), 0)"


@dataclass(frozen=True)
class RangeCounts:
    """A histogram of the non-missing values in ``columns`` of ``frame``, as disjoint ranges per ``by`` group.

    ``rows`` has one row per range, with the measure's column index (``slot``) and non-missing count (``present``), the
    range's value count (``size``) and bounds (``low``, ``high``), and the number of values ``below`` it. Rows with a
    null grouping key are counted, but have no quantiles.
    """

    frame: DataFrame
    columns: Sequence[str]
    by: Sequence[str]
    rows: DataFrame
    sortable_values: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        sortable_values: int = MAX_SORTABLE_VALUES,
    ) -> Self:
        """Build the counts in one scan. Any range of up to ``sortable_values`` values can be settled in one more."""
        return cls(
            df,
            columns,
            by,
            _build_coarse_ranges(_singleton_ranges(df, columns, by), [*by, "slot"]),
            sortable_values,
        )

    def after_adding(self, added_df: DataFrame, df: DataFrame) -> Self:
        """Return ungrouped counts for ``df``, which holds the current values plus ``added_df``, without scanning it.

        Each row of ``added_df`` has a ``measure``, a ``value`` and its number of ``copies``.
        """
        slot = (
            F.array_position(F.lit(list(self.columns)), F.col("measure")).cast("int")
            - 1
        )
        new_df = added_df.filter("copies > 0").withColumn("slot", slot)
        combined_df = union_by_name(
            [
                self.rows,
                new_df.selectExpr(
                    "slot", "copies AS size", "value AS low", "value AS high"
                ),
            ]
        )
        return replace(
            self, frame=df, by=(), rows=_build_coarse_ranges(combined_df, ["slot"])
        )

    def quantiles(self, levels: QuantileLevels) -> DataFrame:
        """Return linearly interpolated quantiles per group and measure, with one column per entry of ``levels``."""
        quantile_exprs = [
            f"{name}.low + ({name}.high - {name}.low) * {name}.share AS {name}"
            for name in map(quoted, levels)
        ]
        bounds_df = self.settled(quantile_range_predicate(levels)).brackets(levels)
        return bounds_df.selectExpr(
            *map(quoted, self.by), "measure", "present", *quantile_exprs
        )

    def brackets(self, levels: QuantileLevels, rank_offset: str = "0") -> DataFrame:
        """Return ``low`` and ``high`` bounds on each quantile, per group and measure, without a scan.

        If their ranges are settled, the bounds are the values adjacent to the quantile and ``share`` is the
        interpolation fraction. The SQL expression ``rank_offset`` is added to all ranks; a rank past the end gives null.
        """

        def bounds_sql(level: float) -> str:
            position = _quantile_position_sql(level)
            low, high = (
                f"max(if(skipped + {round_fn}{position} BETWEEN below AND below + size - 1, {bound}, NULL)) AS {bound}"
                for round_fn, bound in (("floor", "low"), ("ceil", "high"))
            )
            return f"struct({low}, {high}, {position} - floor{position} AS share)"

        grouped = (
            self._grouped_rows()
            .withColumn("skipped", F.expr(rank_offset))
            .groupBy(*self.by, "slot", "present")
        )
        summary_df = grouped.agg(
            *(F.expr(bounds_sql(level)).alias(name) for name, level in levels.items())
        )
        return summary_df.select(
            *self.by, name_at(self.columns).alias("measure"), "present", *levels
        )

    def settled(self, required: str, useful: str = "false") -> Self:
        """Refine the counts with zero or more scans, until all ranges matching ``required`` are settled.

        The first scan also subdivides ranges matching ``useful``. Both are SQL predicates that may match a subrange
        only if they match its parent range. The final scan is lazy and runs when the rows are read.
        """
        ranges_df = self._grouped_rows()
        while True:
            flagged_df = ranges_df.selectExpr(
                "*",
                f"{required} AS is_wanted",
                f"low < high AND ({required} OR {useful}) AS is_open",
            )
            open_df = flagged_df.filter("is_open")
            closed_df = flagged_df.filter("NOT is_open").select(ranges_df.columns)
            max_size_by_slot = dict(
                open_df.groupBy("slot")
                .agg(F.expr("max(if(is_wanted, size, 0))"))
                .collect()
            )
            if not any(max_size_by_slot.values()):
                return replace(self, rows=ranges_df)
            ranges_df = closed_df.unionByName(
                self._subdivided(open_df, sorted(max_size_by_slot))
            )
            if max(max_size_by_slot.values()) <= self.sortable_values:
                return replace(self, rows=ranges_df)
            ranges_df = reliable_checkpoint(ranges_df)
            useful = "false"

    def stored(self) -> Self:
        """Checkpoint the counts so they can be reused without recomputation."""
        return replace(self, rows=reliable_checkpoint(self.rows))

    def per_measure(self, values: Mapping[str, float]) -> str:
        """Return SQL that looks up a range's measure in ``values``, giving null if it is absent."""
        return f"array({', '.join(number(values.get(name)) for name in self.columns)})[slot]"

    def _grouped_rows(self) -> DataFrame:
        return self.rows.dropna(subset=list(self.by)) if self.by else self.rows

    def _subdivided(self, ranges_df: DataFrame, slots: list[int]) -> DataFrame:
        keys = [*self.by, "slot", "range"]
        parents_df = ranges_df.selectExpr(
            *map(quoted, keys),
            "present",
            "below AS base",
            "size AS total",
            "low AS start",
            "high - low AS width",
        )
        # Safe to broadcast when ungrouped: open ranges are a subset of the initial ones, or lie around a target rank.
        lookup_df = (
            broadcast_if_small(parents_df) if self.by else F.broadcast(parents_df)
        )
        values_df = _singleton_ranges(
            self.frame, [self.columns[slot] for slot in slots], self.by
        ).withColumns(
            {
                "slot": F.expr(f"array({', '.join(map(str, slots))})[slot]"),
                "range": F.expr(_LOG_RANGE),
            }
        )
        in_range_df = values_df.join(lookup_df, keys).filter(
            "low - start BETWEEN 0 AND width"
        )
        bucket_sql = f"if(total <= {self.sortable_values}, low, floor((low - start) / width * {_SUBDIVISIONS}))"
        subranges_df = _merge_ranges(
            in_range_df.withColumn("part", F.expr(bucket_sql)),
            [*keys, "present", "base"],
            "part",
        )
        return subranges_df.withColumn("below", F.expr("base + below")).drop(
            "base", "part"
        )


def quantile_range_predicate(
    levels: QuantileLevels, min_offset: str = "0", max_offset: str = "0"
) -> str:
    """Return a SQL predicate for ranges that may hold a value adjacent to a quantile, given the rank offset bounds."""
    conditions = (
        f"below + size > {min_offset} + floor{position} AND below <= {max_offset} + ceil{position}"
        for position in map(_quantile_position_sql, levels.values())
    )
    return f"({' OR '.join(conditions)})"


def count_values_sql(condition: str) -> str:
    """Return SQL that counts a measure's values in the ranges matching ``condition``. For ungrouped counts only."""
    return f"sum(if({condition}, size, 0)) OVER (PARTITION BY slot)"


def _quantile_position_sql(level: float) -> str:
    return f"({number(level)} * (present - 1))"


def _singleton_ranges(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    values_df = unpivot_present_values(df, columns, by)
    return values_df.selectExpr(
        *map(quoted, by), "slot", "1L AS size", "value AS low", "value AS high"
    )


def _build_coarse_ranges(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged_df = _merge_ranges(
        ranges_df.withColumn("range", F.expr(_LOG_RANGE)), keys, "range"
    )
    return reliable_checkpoint(
        merged_df.withColumn("present", F.sum("size").over(Window.partitionBy(*keys)))
    )


def _merge_ranges(
    ranges_df: DataFrame, keys: Sequence[str], bucket_col: str
) -> DataFrame:
    merged_df = ranges_df.groupBy(*keys, bucket_col).agg(
        F.sum("size").alias("size"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return merged_df.withColumn(
        "below",
        F.sum("size").over(Window.partitionBy(*keys).orderBy("low")) - F.col("size"),
    )
