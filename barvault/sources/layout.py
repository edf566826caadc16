"""Validate that every input Parquet file contains all the columns of its table.

When reading with a declared schema, Spark silently fills a file's missing columns with nulls,
which would then be stored as revisions. The schema built here defaults missing columns to sentinel
values that never occur in real data, so the affected files can be detected on the executors.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barvault.tables import MissingColumns, Table

# Sentinels by column type, each greater than any real value. Booleans have no unused value, so
# null serves as their sentinel; boolean columns in stored tables are never null.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffffabsent'",
    "bigint": "9223372036854775807L",
    "double": "1.7976931348623157E308D",
    "date": "DATE'+99999-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ'+99999-01-01 00:00:00'",
}


def build_sentinel_schema(table: Table) -> StructType:
    """Build the table's schema with sentinel defaults for columns that are missing from a file."""

    def add_sentinel_default(field: StructField) -> StructField:
        sentinel = _MISSING_COLUMN_SENTINELS.get(table.columns[field.name])
        return StructField(
            field.name, field.dataType, True, sentinel and {"EXISTS_DEFAULT": sentinel}
        )

    return StructType(
        [add_sentinel_default(field) for field in StructType.fromDDL(table.schema)]
    )


def scan_with_sentinels(spark: SparkSession, table: Table, *folders: str) -> DataFrame:
    """Recursively read all files under `folders` with the sentinel schema."""
    return spark.read.schema(build_sentinel_schema(table)).parquet(
        *folders, recursiveFileLookup=True
    )


def find_files_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return the `file_path` of each row whose file is missing a column.

    `df` must be read with the sentinel schema. A valid file's footer statistics rule out the
    sentinels, so its rows are skipped. Timestamps are the exception: Spark does not push down
    filters that reference a `timestamp_ntz` column, so those columns get a separate, narrow scan.
    """
    conditions = _missing_column_conditions(table)
    timestamp_conditions = [
        conditions.pop(name)
        for name, dtype in table.columns.items()
        if dtype == "timestamp_ntz"
    ]
    scans = [
        df.filter(reduce(or_, group))
        for group in (conditions.values(), timestamp_conditions)
        if group
    ]
    return reduce(
        DataFrame.union, [scan_df.select("_metadata.file_path") for scan_df in scans]
    )


def require_columns_in_every_file(df: DataFrame, table: Table) -> None:
    """Raise `MissingColumns` for the first invalid file, if any, listing all its missing columns."""
    for (path,) in find_files_missing_columns(df, table).orderBy("file_path").take(1):
        file_path_col = F.col("_metadata.file_path")
        invalid_df = df.filter(file_path_col == path).filter(
            reduce(or_, _missing_column_conditions(table).values())
        )
        raise MissingColumns(
            invalid_df.select(
                _format_missing_columns_error(table, file_path_col)
            ).first()[0]
        )


def fail_on_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add a lazy check that fails the query as soon as it reads a file with a missing column.

    `df` must be read with the sentinel schema.
    """
    has_missing_column = reduce(or_, _missing_column_conditions(table).values())
    # Spark treats `input_file_name` as non-deterministic, so it neither pushes other filters below
    # this one nor infers constraints from it, whose number would double with every column.
    error_expr = F.raise_error(
        _format_missing_columns_error(table, F.input_file_name())
    )
    return strip_sentinel_metadata(
        df.filter(F.when(has_missing_column, error_expr).otherwise(True))
    )


def strip_sentinel_metadata(df: DataFrame) -> DataFrame:
    """Clear column metadata, because sentinel defaults must not be persisted with any output."""
    return df.select(*[F.col(name).alias(name, metadata={}) for name in df.columns])


def _missing_column_conditions(table: Table) -> dict[str, Column]:
    return {
        name: F.expr(
            f"{name} = {_MISSING_COLUMN_SENTINELS[dtype]}"
            if dtype in _MISSING_COLUMN_SENTINELS
            else f"{name} IS NULL"
        )
        for name, dtype in table.columns.items()
    }


def _format_missing_columns_error(table: Table, file_path_col: Column) -> Column:
    missing_names = F.concat_ws(
        ", ",
        *[
            F.when(is_missing, name)
            for name, is_missing in _missing_column_conditions(table).items()
        ],
    )
    template = f"{table.name} requires the columns: %s (absent from %s)"
    return F.format_string(template, missing_names, file_path_col)
