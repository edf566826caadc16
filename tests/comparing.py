"""Helpers for comparing a Spark result with a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in the directory."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else str(path)
        conn.read_parquet(files, hive_partitioning=False).create_view(path.stem)
    return conn


def assert_matches_sql(result: DataFrame, query: str, data_dir) -> None:
    """Assert equal column names, types and rows. Row order and rounding error are ignored."""
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections hold the same tuples, ignoring order and rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
