"""Runs of consecutive rows in daily series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def group_consecutive(
    df: DataFrame, key: Sequence[str], sequence_col: str
) -> GroupedData:
    """Group each key's rows into maximal runs in which `sequence_col` increments by one."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(sequence_col))
    return df.withColumn("_run", F.col(sequence_col) - rank).groupBy(*key, "_run")


def runs_by_number(
    df: DataFrame, key: Sequence[str], sequence_col: str, day: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each `sequence_col` run to `start_date`, `end_date`, `n_days` and `extra_aggs`."""
    summary = group_consecutive(df, key, sequence_col).agg(
        F.min(day).alias("start_date"),
        F.max(day).alias("end_date"),
        F.count("*").alias("n_days"),
        *extra_aggs,
    )
    return summary.drop("_run")


def runs_by_label(
    df: DataFrame, key: Sequence[str], label: Column, day: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per run of consecutive rows with the same non-null `label`.

    Only a row with a different or null label ends a run; missing days do not.
    """
    position = F.row_number().over(Window.partitionBy(*key).orderBy(day))
    labelled = df.withColumns({"label": label, "_position": position}).dropna(
        subset="label"
    )
    return runs_by_number(labelled, [*key, "label"], "_position", day, *extra_aggs)
