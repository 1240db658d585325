"""Split a capture into tumbling time windows for building graph snapshots."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostweave.functions.times import parse_flow_time
from hostweave.operators.edges import prepare_graph_flows
from hostweave.operators.ranking import with_row_index
from hostweave.scratch import reliable_checkpoint, prepare_lookup_table


@dataclass(frozen=True)
class WindowSettings:
    """Window duration, minimum flows per snapshot, and maximum number of windows to sample."""

    seconds: int = 300
    min_flows: int = 10
    max_snapshots: int | None = None
    time_column: str = "time_text"

    def __post_init__(self):
        if self.seconds < 1 or (
            self.max_snapshots is not None and self.max_snapshots < 1
        ):
            raise ValueError(
                "The window width and the number of snapshots must be positive"
            )


def assign_windows(
    flows: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Add ``event_time`` and ``time_window``, keeping only flows with both IP addresses and a valid timestamp.

    Windows are aligned to the earliest valid flow rather than to clock boundaries. The time column can be a string
    or a timestamp.
    """
    timestamped = _with_event_time(flows, settings)
    return timestamped.withColumn("time_window", _window_index(timestamped, settings))


def _with_event_time(flows: DataFrame, settings: WindowSettings) -> DataFrame:
    column = settings.time_column
    time = (
        parse_flow_time(column)
        if dict(flows.dtypes)[column] == "string"
        else F.col(column).cast("timestamp")
    )
    # The explode blocks predicate pushdown, so each string is parsed once instead of once per reference.
    return (
        prepare_graph_flows(flows)
        .withColumn("event_time", F.explode(F.array(time)))
        .filter("event_time IS NOT NULL")
    )


def _window_index(df: DataFrame, settings: WindowSettings) -> Column:
    start_micros = df.selectExpr("coalesce(unix_micros(min(event_time)), 0)").collect()[
        0
    ][0]
    return F.expr(
        f"(unix_micros(event_time) - {start_micros}L) div {settings.seconds * 1_000_000}L"
    )


def choose_windows(
    windowed: DataFrame,
    settings: WindowSettings = WindowSettings(),
    flow_count_expr: str = "1",
) -> DataFrame:
    """Return one row per non-empty window with ``num_flows`` and the ``sampled`` and ``is_snapshot`` flags.

    If there are more than ``max_snapshots`` windows, they are sampled at a fixed stride. Sampling happens before the
    ``min_flows`` check, so a sampled window with too few flows is not replaced.
    """
    windows = windowed.groupBy("time_window").agg(
        F.expr(f"sum({flow_count_expr}) AS num_flows")
    )
    sampled = F.lit(True)
    if settings.max_snapshots is not None:
        windows = with_row_index(windows, "place", ["time_window"])
        stride = max(windows.count() // settings.max_snapshots, 1)
        sampled = (F.col("place") % stride == 0) & (
            F.col("place") < stride * settings.max_snapshots
        )
    is_snapshot = sampled & (F.col("num_flows") >= settings.min_flows)
    return windows.select(
        "time_window",
        "num_flows",
        sampled.alias("sampled"),
        is_snapshot.alias("is_snapshot"),
    )


def snapshot_flows(
    flows: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return the flows in snapshot windows, with ``time_window`` and a ``flow_order`` sort key (time, ``row_id``).

    A table without the time column is treated as a single snapshot.
    """
    if settings.time_column not in flows.columns:
        return prepare_graph_flows(flows).withColumns(
            {"time_window": F.expr("0L"), "flow_order": F.col("row_id")}
        )
    timestamped = _with_event_time(flows, settings)
    # Pre-aggregate by timestamp to get the earliest time and the per-window counts from a single scan.
    counts_by_time = reliable_checkpoint(timestamped.groupBy("event_time").count())
    window = _window_index(counts_by_time, settings)
    windows = choose_windows(
        counts_by_time.withColumn("time_window", window), settings, "count"
    )
    windowed = timestamped.withColumn("time_window", window)
    snapshots = prepare_lookup_table(windows.filter("is_snapshot"))
    # Pack both fields into one decimal, because min() over a struct would force a sort-based aggregation.
    sort_key = F.expr(
        "cast(unix_micros(event_time) AS decimal(18)) * 20000000000000000000BD + row_id"
    )
    return windowed.join(snapshots, "time_window", "left_semi").withColumn(
        "flow_order", sort_key
    )
