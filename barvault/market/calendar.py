"""Trading calendar utilities.

The calendar has one row per day regardless of how large the other tables grow, so it is safe to
number its rows in a single task and broadcast it.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.functions.times import week_start


def closed_days(calendar: DataFrame) -> DataFrame:
    """Return dates marked closed. Dates missing from the calendar are neither open nor closed."""
    return calendar.filter(~F.col("is_trading_day")).select("event_date")


def number_trading_days(calendar: DataFrame) -> DataFrame:
    """Return trading days with a 1-based `day_no` and the previous trading day as `prev_day`."""
    date_window = Window.partitionBy("is_trading_day").orderBy("event_date")
    return calendar.filter("is_trading_day").select(
        "event_date",
        F.row_number().over(date_window).alias("day_no"),
        F.lag("event_date").over(date_window).alias("prev_day"),
    )


def with_day_no(
    df: DataFrame, trading_days: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `day_no` by joining to the output of `number_trading_days` on `event_date`."""
    return df.join(F.broadcast(trading_days.drop("prev_day")), "event_date", how)


def with_next_day_no(
    df: DataFrame, trading_days: DataFrame, on: str, into: str
) -> DataFrame:
    """Add column `into` with the `day_no` of the first trading day on or after the date in `on`.

    `trading_days` is the output of `number_trading_days`. Rows with a null date, or a date after
    the last trading day, are dropped.
    """
    covered_dates = F.sequence(
        F.coalesce(F.date_add("prev_day", 1), "event_date"), "event_date"
    )
    date_lookup = trading_days.select(
        F.explode(covered_dates).alias("_date"), F.col("day_no").alias(into)
    )
    first_trading_day = trading_days.agg(F.min("event_date")).scalar()
    keyed = df.dropna(subset=on).withColumn(
        "_date", F.greatest(F.col(on), first_trading_day)
    )
    return keyed.join(F.broadcast(date_lookup), "_date").drop("_date")


def weekly_sample_dates(calendar: DataFrame, start: date, end: date) -> DataFrame:
    """Return each week's last trading day within `[start, end]`, keyed by the week's Monday."""
    days = _trading_days_by_week(calendar).filter(
        F.col("event_date").between(start, end)
    )
    return days.groupBy("week_start").agg(F.max("event_date").alias("sample_date"))


def explode_weekly_samples(ranges: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each date range into one row for each of its `weekly_sample_dates`."""
    week_starts = F.sequence(
        week_start(F.col("start_date")), "end_date", F.expr("INTERVAL 7 DAYS")
    )
    weeks = ranges.withColumn("week_start", F.explode(week_starts))
    days = weeks.join(F.broadcast(_trading_days_by_week(calendar)), "week_start")
    days_in_range = days.filter(
        F.col("event_date").between(F.col("start_date"), F.col("end_date"))
    )
    return days_in_range.groupBy(*weeks.columns).agg(
        F.max("event_date").alias("sample_date")
    )


def _trading_days_by_week(calendar: DataFrame) -> DataFrame:
    week = week_start(F.col("event_date")).alias("week_start")
    return calendar.filter("is_trading_day").select("event_date", week)
