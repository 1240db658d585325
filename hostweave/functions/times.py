"""Column expressions for flow timestamps. All timestamps are UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DAY_FIRST_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d(:\d\d)?\z"


def parse_flow_time(text_col: str = "time_text") -> Column:
    """Parse ``2024-03-05 09:07:30``, ``05/03/2024 09:07:30`` or ``5/3/2024 9:07``; other formats return null."""
    utc_text = F.concat(text_col, F.lit("Z"))
    year_first = utc_text.try_cast("timestamp")
    day_first = F.try_to_timestamp(utc_text, F.lit("d/M/yyyy H:mm[:ss]X"))
    return F.when(F.col(text_col).rlike(_YEAR_FIRST_PATTERN), year_first).when(
        F.col(text_col).rlike(_DAY_FIRST_PATTERN), day_first
    )


def floor_to_window(time_col: str, window_seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``window_seconds`` since the Unix epoch."""
    micros = F.unix_micros(time_col)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(window_seconds * 1_000_000))
    )
