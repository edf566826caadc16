"""Test data builders. Rows are dicts, and dates and timestamps may be given as ISO strings."""

import itertools
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barvault.tables import Table

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}

day = date.fromisoformat
at = datetime.fromisoformat

DEFAULT_INGESTED_AT = "2024-12-01 00:00"
DEFAULT_FETCHED_AT = "2025-01-01 00:00"

_FILE_COUNTER = itertools.count()


def to_arrow(columns: Mapping[str, str], rows: Iterable[Mapping | tuple]) -> pa.Table:
    parsers = {"date": day, "timestamp_ntz": at}
    rows = [
        r if isinstance(r, Mapping) else dict(zip(columns, r, strict=True))
        for r in rows
    ]

    def parse_value(value, dtype: str):
        return (
            parsers[dtype](value)
            if dtype in parsers and isinstance(value, str)
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [parse_value(row.get(name), dtype) for row in rows], ARROW_TYPES[dtype]
            )
            for name, dtype in columns.items()
        }
    )


def make_df(
    spark: SparkSession, table_spec: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame for a table or flat DDL like `a int, b date`. Missing fields are null."""
    if isinstance(table_spec, str):
        table_spec = Table("", dict(field.split() for field in table_spec.split(",")))
    return spark.createDataFrame(to_arrow(table_spec.columns, rows), table_spec.schema)


def write(
    root: Path | str, table: Table, rows: Iterable[Mapping], *lacking: str
) -> Path:
    """Append a file of rows to `<root>/<table name>.parquet`, omitting the `lacking` columns."""
    return write_file(Path(root) / f"{table.name}.parquet", table, rows, *lacking)


def write_file(
    output_dir: Path | str, table: Table, rows: Iterable[Mapping], *lacking: str
) -> Path:
    """Write a Parquet file with a sequential name, so files sort in creation order."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    path = Path(output_dir) / f"{next(_FILE_COUNTER):06d}.parquet"
    pq.write_table(to_arrow(table.columns, rows).drop_columns(list(lacking)), path)
    return path


def listed(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if a single column is requested.

    Dates and timestamps are returned as ISO strings.
    """

    def format_value(value):
        if isinstance(value, datetime):
            return value.isoformat(
                " ", "auto" if value.second or value.microsecond else "minutes"
            )
        return value.isoformat() if isinstance(value, date) else value

    selected_df = df.select(*columns) if columns else df
    rows = [tuple(map(format_value, row)) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_date_range(start_date: str, num_days: int) -> list[str]:
    return [(day(start_date) + timedelta(days=n)).isoformat() for n in range(num_days)]


def calendar(
    start_date: str, num_days: int, holidays: Iterable[str] = ()
) -> list[dict]:
    """Build calendar rows in which weekdays other than `holidays` are trading days."""
    return [
        {
            "event_date": iso_date,
            "is_trading_day": day(iso_date).weekday() < 5 and iso_date not in holidays,
            "ingested_at": DEFAULT_INGESTED_AT,
        }
        for iso_date in make_date_range(start_date, num_days)
    ]


def bar(
    event_date: str, close: float | None = 10.0, symbol: str = "600001.SH", **cells
) -> dict:
    prices = dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price"], close
    )
    return {
        "symbol": symbol,
        "event_date": event_date,
        **prices,
        "preclose": 10.0,
        "volume": 100,
        "is_trading": True,
        "is_st": False,
        "publish_date": event_date,
        "ingested_at": DEFAULT_INGESTED_AT,
    } | cells


def make_factor(
    event_date: str, factor: float | None, symbol: str = "600001.SH", **cells
) -> dict:
    row = {"symbol": symbol, "event_date": event_date, "back_adj_factor": factor}
    return row | {"ingested_at": DEFAULT_INGESTED_AT} | cells


def security(symbol: str = "600001.SH", **cells) -> dict:
    return {
        "symbol": symbol,
        "exchange_code": symbol[-2:],
        "board": "main",
        "list_date": "2010-01-04",
        "is_listed": True,
        "ingested_at": DEFAULT_INGESTED_AT,
    } | cells


def members(index_code: str, event_date: str, symbols: Iterable[str]) -> list[dict]:
    snapshot = {
        "index_code": index_code,
        "event_date": event_date,
        "ingested_at": DEFAULT_INGESTED_AT,
    }
    return [snapshot | {"symbol": symbol} for symbol in symbols]


def attempt(
    start: str | None, end: str | None, log_key: str = "600001.SH", **cells
) -> dict:
    return {
        "run_id": "run",
        "dataset": "daily_bars",
        "log_key": log_key,
        "start_date": start,
        "end_date": end,
        "rows_fetched": 0,
        "status": "ok",
        "ingested_at": DEFAULT_INGESTED_AT,
    } | cells


def make_pull(
    rows: Iterable[Mapping], fetched_at: str = DEFAULT_FETCHED_AT, first_row_id: int = 1
) -> list[dict]:
    """Add a shared fetch timestamp and run ID, plus sequential row IDs, to vendor rows."""
    metadata = {"fetched_at": fetched_at, "run_id": f"pull {fetched_at}"}
    return [
        {**row, **metadata, "row_id": row_id}
        for row_id, row in enumerate(rows, first_row_id)
    ]


def raw_bar(
    trade_date: str, close: str = "10.00", code: str = "sh.600001", **cells
) -> dict:
    return {
        "trade_date": trade_date,
        "code": code,
        "close_price": close,
        "preclose": "10.00",
        "volume": "100",
        "tradestatus": "1",
        "is_st": "0",
    } | cells


def make_raw_listing(code: str = "sh.600001", name: str = "First", **cells) -> dict:
    row = {"code": code, "code_name": name, "ipo_date": "2010-01-04", "out_date": ""}
    return row | {"sec_type": "1", "status": "1"} | cells


def make_raw_calendar(start_date: str, num_days: int) -> list[dict]:
    return [
        {
            "calendar_date": row["event_date"],
            "is_trading_day": str(int(row["is_trading_day"])),
        }
        for row in calendar(start_date, num_days)
    ]
