"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `df.withColumns(columns)`, evaluating each expression once per row.

    Spark inlines a regular column's expression into every filter and join condition that uses it.
    It cannot inline the output of a generator, even one that always yields a single row.
    """
    fields = [expression.alias(name) for name, expression in columns.items()]
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(F.struct(*fields))))
