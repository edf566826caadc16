"""Ordered scans over keys with an unbounded number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barvault.functions.times import hour_start


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `previous` and `position` to each row, ordered by `time_col` and then `ties` per key.

    `previous` is the last non-null `value_col` before the row, and `position` is the 1-based row
    number. `time_col` must not be null, and the input should be deduplicated first.

    A plain window would sort all of a key's rows in one task, and a frequently polled stock can
    have an unbounded number of versions. The number of ingestion runs per hour is bounded, though,
    so each key is bucketed by hour and each bucket is scanned independently. One seed row per
    bucket, computed from hourly aggregates, carries over the last value and the row count of the
    earlier hours.
    """
    order_by = [time_col, *ties]
    bucketed = df.withColumns(
        {"_hour": hour_start(F.col(time_col)), "_rows": F.lit(1).cast("bigint")}
    )
    last_value = F.last(value_col, ignorenulls=True)

    hourly_summary = bucketed.groupBy(*key, "_hour").agg(
        F.max_by(
            value_col, F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
        ).alias(value_col),
        F.count("*").alias("_rows"),
    )
    preceding_hours = _preceding_window(key, ["_hour"])
    seed_rows = hourly_summary.select(
        *key,
        "_hour",
        last_value.over(preceding_hours).alias(value_col),
        F.sum("_rows").over(preceding_hours).alias("_rows"),
    ).filter(F.col("_rows") > 0)

    # Seed rows have a null timestamp, so they sort first within their hour.
    preceding_rows = _preceding_window([*key, "_hour"], order_by)
    scanned = bucketed.unionByName(seed_rows, allowMissingColumns=True).select(
        *df.columns,
        last_value.over(preceding_rows).alias("previous"),
        (F.coalesce(F.sum("_rows").over(preceding_rows), F.lit(0)) + 1).alias(
            "position"
        ),
    )
    return scanned.filter(F.col(time_col).isNotNull())


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)
