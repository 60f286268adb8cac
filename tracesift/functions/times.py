"""Epoch-aligned windows and UTC timestamps, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp format: yyyy-MM-dd HH:mm:ss.SSS.
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def _round_down(value: Column, step: int) -> Column:
    return value - pmod(value, lit(step))


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned window containing `timestamp`. The window end is exclusive."""
    return timestamp_micros(_round_down(unix_micros(timestamp), to_micros(duration)))


def window_end_millis(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the end of the epoch-aligned window containing `timestamp`, in epoch milliseconds."""
    return _round_down(unix_millis(timestamp), to_millis(duration)) + to_millis(
        duration
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` in UTC as yyyy-MM-dd HH:mm:ss.SSS.

    `date_format` would convert through the session time zone and shift times that fall in a daylight-saving gap.
    """
    utc_second = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + expr(
        "INTERVAL '1' SECOND"
    ) * unix_seconds(timestamp)
    millis = pmod(unix_millis(timestamp), lit(1000))
    return concat(
        utc_second.cast("string"), lit("."), lpad(millis.cast("string"), 3, "0")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp string. Return null unless it has the exact format and is a valid date and time."""
    return when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def extract_date_hour(date_time: Column | str = "date_time") -> Column:
    """Extract the yyyy-MM-dd HH prefix of a timestamp string."""
    return substring(date_time, 1, 13)
