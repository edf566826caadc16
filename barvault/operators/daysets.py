"""Sets of days encoded as one bitmask per month, where bit 1 is the first day of the month.

Masks are pre-aggregated with `bit_or` before a shuffle, which collapses versions and duplicates at
no extra cost. They also turn a date-range join into an equi-join on the month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_presence_masks(
    df: DataFrame, key: Sequence[str], day: str, into: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key and `month`, with a bitmask of the days present and `extra_aggs`."""
    month = F.trunc(day, "month").alias("month")
    return df.groupBy(*key, month).agg(
        F.bit_or(_bit_mask(F.dayofmonth(day))).alias(into), *extra_aggs
    )


def build_range_masks(ranges: DataFrame, start: str, end: str, into: str) -> DataFrame:
    """Explode each range into one row per `month`, with a bitmask of the days it covers.

    An empty or unbounded range yields a single row with a null month and mask.
    """
    months = F.sequence(
        F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")
    )
    exploded = ranges.withColumn(
        "month", F.explode_outer(F.when(F.col(start) <= F.col(end), months))
    )
    first_day = F.dayofmonth(F.greatest(start, "month"))
    last_day = F.dayofmonth(F.least(F.col(end), F.last_day("month")))
    return exploded.withColumn(
        into,
        F.when(
            F.col("month").isNotNull(), _bit_mask(last_day + 1) - _bit_mask(first_day)
        ),
    )


def explode_days(
    masks: DataFrame, key: Sequence[str], mask: Column, into: str
) -> DataFrame:
    """Return one row per key and day set in `mask`. The input must have a `month` column."""
    day_numbers = F.explode(F.sequence(F.lit(1), F.lit(31))).alias("_day")
    exploded = masks.filter(mask != 0).select(
        *key, "month", mask.alias("_mask"), day_numbers
    )
    days = exploded.filter(F.bit_get("_mask", "_day") == 1)
    return days.select(*key, F.date_add("month", F.col("_day") - 1).alias(into))


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
