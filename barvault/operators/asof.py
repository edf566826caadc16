"""Backward as-of joins, implemented as a union and forward fill to avoid join fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.operators.timeline import with_previous


def asof_day(
    left: DataFrame, right: DataFrame, key: Sequence[str], day: str, into: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key, dated on or before it.

    The match is added as the struct `into`, which is null if there is none. Nulls within the
    matched row are not filled from older rows. Each side must have at most one row per key and day.
    """
    window = (
        Window.partitionBy(*key)
        .orderBy(day, "_is_left")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = _interleave(left, right, key, day, into).withColumn(
        into, F.last(into, ignorenulls=True).over(window)
    )
    return filled.filter("_is_left").drop("_is_left")


def asof_time(
    left: DataFrame, right: DataFrame, key: Sequence[str], time_col: str, into: str
) -> DataFrame:
    """Join like `asof_day`, but on timestamps, with any number of rows per key on either side."""
    combined = _interleave(left, right, key, time_col, into)
    filled = with_previous(combined, key, time_col, into, ties=["_is_left"])
    return filled.filter("_is_left").select(
        *left.columns, F.col("previous").alias(into)
    )


def _interleave(
    left: DataFrame, right: DataFrame, key: Sequence[str], on: str, into: str
) -> DataFrame:
    payload = F.struct(*[name for name in right.columns if name not in key])
    tagged_right = right.select(
        *key, on, payload.alias(into), F.lit(False).alias("_is_left")
    )
    return left.withColumn("_is_left", F.lit(True)).unionByName(
        tagged_right, allowMissingColumns=True
    )
