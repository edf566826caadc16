"""Names, schemas and keys of the tables in a store."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumns(ValueError):
    """Raised when a batch or file is missing required columns."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: a name and a mapping of column names to Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def require_columns(self, df: DataFrame) -> None:
        """Raise `MissingColumns` listing any of this table's columns that `df` lacks."""
        actual_cols = set(df.columns)
        missing_cols = [name for name in self.columns if name not in actual_cols]
        if missing_cols:
            raise MissingColumns(
                f"{self.name} requires the columns: {', '.join(missing_cols)}"
            )

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast this table's columns in schema order, followed by `extra_cols`."""
        self.require_columns(df)
        return df.select(
            *[F.col(name).cast(dtype) for name, dtype in self.columns.items()],
            *extra_cols,
        )


@dataclass(frozen=True, eq=False)
class VersionedTable(Table):
    """An append-only history table. Each change adds a version timestamped by `ingested_at`.

    `event_date` is the date a row describes and `publish_date` is the date it became public.
    A `yearly` table is partitioned by the year of `event_date`.
    """

    key: tuple[str, ...]
    yearly: bool = False

    @property
    def content(self) -> list[str]:
        """All columns except the version timestamp."""
        return [name for name in self.columns if name != "ingested_at"]

    @property
    def values(self) -> list[str]:
        """The non-key content columns, which can change between versions."""
        return [name for name in self.content if name not in self.key]


CALENDAR = VersionedTable(
    name="trading_calendar",
    columns={
        "event_date": "date",
        "is_trading_day": "boolean",
        "publish_date": "date",
        "ingested_at": "timestamp_ntz",
    },
    key=("event_date",),
)

SECURITIES = VersionedTable(
    name="securities",
    columns={
        "symbol": "string",
        "sec_name": "string",
        "exchange_code": "string",
        "board": "string",
        "list_date": "date",
        "delist_date": "date",
        "is_listed": "boolean",
        "event_date": "date",
        "publish_date": "date",
        "ingested_at": "timestamp_ntz",
    },
    key=("symbol",),
)

BARS = VersionedTable(
    name="daily_bars",
    columns={
        "symbol": "string",
        "event_date": "date",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "preclose": "double",
        "volume": "bigint",
        "amount": "double",
        "turnover_pct": "double",
        "is_trading": "boolean",
        "pct_chg": "double",
        "is_st": "boolean",
        "publish_date": "date",
        "ingested_at": "timestamp_ntz",
    },
    key=("symbol", "event_date"),
    yearly=True,
)

FACTORS = VersionedTable(
    name="adjust_factors",
    columns={
        "symbol": "string",
        "event_date": "date",
        "back_adj_factor": "double",
        "publish_date": "date",
        "ingested_at": "timestamp_ntz",
    },
    key=("symbol", "event_date"),
)

CONSTITUENTS = VersionedTable(
    name="index_constituents",
    columns={
        "index_code": "string",
        "event_date": "date",
        "symbol": "string",
        "sec_name": "string",
        "publish_date": "date",
        "ingested_at": "timestamp_ntz",
    },
    key=("index_code", "event_date", "symbol"),
)

VERSIONED_TABLES = (CALENDAR, SECURITIES, BARS, FACTORS, CONSTITUENTS)

# One row for each date range that a run tried to load.
LEDGER = Table(
    name="ingest_log",
    columns={
        "run_id": "string",
        "dataset": "string",
        "log_key": "string",
        "start_date": "date",
        "end_date": "date",
        "rows_fetched": "bigint",
        "rows_inserted": "bigint",
        "status": "string",
        "error_text": "string",
        "ingested_at": "timestamp_ntz",
    },
)

# Raw user requests, stored as entered.
REQUESTS = Table(
    name="symbol_requests",
    columns={
        "request_id": "bigint",
        "symbol_text": "string",
        "start_date": "date",
        "end_date": "date",
        "refetch": "boolean",
        "requested_at": "timestamp_ntz",
    },
)
