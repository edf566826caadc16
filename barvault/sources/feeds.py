"""The five vendor feeds: their landing schemas and how each is parsed into its target table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault import tables
from barvault.functions import symbols
from barvault.functions.bars import PRICE_COLUMNS
from barvault.functions.text import to_date, to_flag, to_number, to_whole_number
from barvault.operators.columns import with_columns_once
from barvault.session import built_once

# Among a feed's rows with the same key, the one that sorts highest by these columns arrived last.
ARRIVAL_ORDER = ("fetched_at", "row_id")

# These columns identify a landed row.
ROW_IDENTITY = ("row_id", "fetched_at", "run_id")

# The reject reason for a null in each key column, in order of precedence.
REJECT_REASONS = {
    "symbol": "bad_symbol",
    "event_date": "bad_date",
    "index_code": "bad_index",
}


@dataclass(frozen=True, eq=False)
class Feed(tables.Table):
    """A raw vendor feed and the target table it is loaded into.

    `parse_key` and `parse_values` map target columns to expressions over the feed's columns.
    Value expressions may reference the parsed key. Unmapped value columns are null.
    """

    target: tables.VersionedTable
    parse_key: Callable[[], dict[str, Column]]
    parse_values: Callable[[], dict[str, Column]]

    def require_layout(self, raw_df: DataFrame) -> None:
        """Raise on missing columns or type mismatches, which would break declared-schema reads."""
        self.require_columns(raw_df)
        actual_types = dict(raw_df.dtypes)
        mismatches = [
            f"{name} {dtype}"
            for name, dtype in self.columns.items()
            if actual_types[name] != dtype
        ]
        if mismatches:
            raise TypeError(f"{self.name} requires the types: {', '.join(mismatches)}")

    def keyed(self, raw_df: DataFrame) -> DataFrame:
        """Add the target's key columns and a `reject_reason`, which is null if the key is valid."""
        self.require_columns(raw_df)
        keyed_df = with_columns_once(raw_df, self._key())
        return keyed_df.withColumn("reject_reason", self._reject_reason())

    def typed(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Parse rows into the target's columns, plus row identity, `extra_cols` and `reject_reason`."""
        return self.keyed(raw_df).select(
            *ROW_IDENTITY, *self._content(), *extra_cols, "reject_reason"
        )

    def accepted(self, raw_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the parsed rows that have a valid key."""
        return (
            self.typed(raw_df, *extra_cols)
            .filter("reject_reason IS NULL")
            .drop("reject_reason")
        )

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that have an invalid key, with their `reject_reason`."""
        return (
            self.keyed(raw_df)
            .dropna(subset="reject_reason")
            .select(*self.columns, "reject_reason")
        )

    @built_once
    def _key(self) -> dict[str, Column]:
        return self.parse_key()

    @built_once
    def _reject_reason(self) -> Column:
        key_cols = [name for name in REJECT_REASONS if name in self.target.key]
        return F.coalesce(
            *[F.when(F.col(name).isNull(), REJECT_REASONS[name]) for name in key_cols]
        )

    @built_once
    def _content(self) -> list[Column]:
        parsed_values = self.parse_values()
        value_cols = {
            name: parsed_values.get(name, F.lit(None))
            .cast(self.target.columns[name])
            .alias(name)
            for name in self.target.values
        }
        return [value_cols.get(name, F.col(name)) for name in self.target.content]


def _landed(*vendor_fields: str, **request_fields: str) -> dict[str, str]:
    return {
        "row_id": "bigint",
        **request_fields,
        **dict.fromkeys(vendor_fields, "string"),
        "fetched_at": "timestamp_ntz",
        "run_id": "string",
    }


def _parse_symbol() -> dict[str, Column]:
    return {"symbol": symbols.normalize_symbol(F.col("code"))}


def _parse_event_date(field: str) -> dict[str, Column]:
    return {"event_date": to_date(F.col(field))}


def _parse_listing_values() -> dict[str, Column]:
    return {
        "sec_name": F.col("code_name"),
        "exchange_code": symbols.exchange_code(F.col("symbol")),
        "board": symbols.board(F.col("symbol")),
        "list_date": to_date(F.col("ipo_date")),
        "delist_date": to_date(F.col("out_date")),
        "is_listed": to_flag(F.col("status")),
        **_parse_event_date("ipo_date"),
    }


def _parse_bar_values() -> dict[str, Column]:
    return {
        **{
            name: to_number(F.col(name))
            for name in (*PRICE_COLUMNS, "preclose", "amount", "pct_chg")
        },
        "volume": to_whole_number(F.col("volume")),
        "turnover_pct": to_number(F.col("turn")),
        "is_trading": to_flag(F.col("tradestatus")),
        "is_st": to_flag(F.col("is_st")),
        "publish_date": F.col("event_date"),
    }


RAW_CALENDAR = Feed(
    name="raw_calendar",
    columns=_landed("calendar_date", "is_trading_day"),
    target=tables.CALENDAR,
    parse_key=lambda: _parse_event_date("calendar_date"),
    parse_values=lambda: {"is_trading_day": to_flag(F.col("is_trading_day"))},
)

RAW_LISTINGS = Feed(
    name="raw_listings",
    columns=_landed("code", "code_name", "ipo_date", "out_date", "sec_type", "status"),
    target=tables.SECURITIES,
    parse_key=_parse_symbol,
    parse_values=_parse_listing_values,
)

RAW_BARS = Feed(
    name="raw_bars",
    columns=_landed(
        "trade_date",
        "code",
        *PRICE_COLUMNS,
        "preclose",
        "volume",
        "amount",
        "adjustflag",
        "turn",
        "tradestatus",
        "pct_chg",
        "is_st",
    ),
    target=tables.BARS,
    parse_key=lambda: _parse_symbol() | _parse_event_date("trade_date"),
    parse_values=_parse_bar_values,
)

RAW_FACTORS = Feed(
    name="raw_factors",
    columns=_landed("code", "divid_operate_date", "back_adjust_factor"),
    target=tables.FACTORS,
    parse_key=lambda: _parse_symbol() | _parse_event_date("divid_operate_date"),
    parse_values=lambda: {"back_adj_factor": to_number(F.col("back_adjust_factor"))},
)

RAW_INDEX_MEMBERS = Feed(
    name="raw_index_members",
    columns=_landed(
        "update_date", "code", "code_name", index_code="string", query_date="date"
    ),
    target=tables.CONSTITUENTS,
    parse_key=lambda: _parse_symbol() | _parse_event_date("update_date"),
    parse_values=lambda: {"sec_name": F.col("code_name")},
)

FEEDS = (RAW_CALENDAR, RAW_LISTINGS, RAW_BARS, RAW_FACTORS, RAW_INDEX_MEMBERS)


def is_stock() -> Column:
    """Check whether a listing row is a stock; the feed also includes indexes, bonds and funds."""
    return F.col("sec_type") == "1"
