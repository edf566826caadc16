"""Date and time helpers. Timestamps are naive UTC and independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Plain `lit` would shift it by the local time zone."""
    return F.lit(to_naive_utc(timestamp).isoformat(sep=" ")).cast("timestamp_ntz")


def day_literal(day: date) -> Column:
    """Create a date literal. Plain `lit` fails on the very early years feeds use for "unknown"."""
    return F.lit(day.isoformat()).cast("date")


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. `date_trunc` would convert through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def week_start(day: Column) -> Column:
    """Truncate to Monday, so that a week spanning a year boundary is not split."""
    return F.trunc(day, "week")


def last_final_bar_date(timestamp: Column) -> Column:
    """Return the latest date whose bar is final as of `timestamp`."""
    return F.date_sub(timestamp.cast("date"), 1)
