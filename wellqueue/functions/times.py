"""Date and time arithmetic on UTC ``TIMESTAMP_NTZ`` values.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and
shift values that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    make_dt_interval,
    substring,
    trim,
    try_to_date,
    unix_date,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp_lit(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def interval_lit(duration: timedelta) -> Column:
    """Build an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to fractional seconds since the Unix epoch."""
    return seconds_between(timestamp_lit(EPOCH), col(timestamp_col))


def epoch_hour(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole hours since the Unix epoch, so consecutive hours differ by 1."""
    return unix_date(day_of(timestamp_col)) * 24 + F.hour(timestamp_col)


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_lit(EPOCH) + make_dt_interval(hours=hour)


def production_date(value: Column, date_format: str | None = None) -> Column:
    """Convert a date, timestamp or string (ISO or the Spark pattern ``date_format``) to a date; null if invalid."""
    return (
        value.try_cast("date")
        if date_format is None
        else try_to_date(trim(value), date_format)
    )


def format_run_time(run_time: Column) -> Column:
    """Format a run time as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(run_time.cast("string"), 1, 19)
