"""Data quality checks for securities, the calendar, index snapshots and adjustment factors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.sources.feeds import RAW_LISTINGS, is_stock

# Expected constituent count for each fixed-size index.
INDEX_SIZES = {"000300.SH": 300, "000905.SH": 500}


def count_securities_by_board(securities: DataFrame) -> DataFrame:
    """Count total and delisted securities per board."""
    return securities.groupBy("board").agg(
        F.count("*").alias("n_securities"),
        F.count_if(~F.col("is_listed")).alias("delisted"),
    )


def find_dropped_listings(securities: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Return securities missing from the latest vendor snapshot, with their last pull time.

    The store never deletes rows, so these securities would otherwise appear up to date.
    """
    valid_listings = RAW_LISTINGS.accepted(raw_listings.filter(is_stock()))
    last_seen = valid_listings.groupBy("symbol").agg(
        F.max("fetched_at").alias("last_pulled_at")
    )
    latest_fetched_at = raw_listings.agg(F.max("fetched_at")).scalar()
    security_details = securities.select(
        "symbol", "sec_name", "is_listed", "delist_date"
    )
    is_dropped = F.coalesce(F.col("last_pulled_at") < latest_fetched_at, F.lit(True))
    return security_details.join(last_seen, "symbol", "left").filter(is_dropped)


def trading_days_by_year(calendar: DataFrame) -> DataFrame:
    """Count stored calendar days and trading days per year."""
    return calendar.groupBy(F.year("event_date").alias("event_year")).agg(
        F.count("*").alias("calendar_days"),
        F.count_if("is_trading_day").alias("trading_days"),
    )


def index_snapshots(constituents: DataFrame) -> DataFrame:
    """Count constituents per snapshot and flag size mismatches for fixed-size indexes."""
    index = F.col("index_code")
    expected = F.coalesce(
        *[F.when(index == code, size) for code, size in INDEX_SIZES.items()]
    )
    snapshots = constituents.groupBy("index_code", "event_date")
    return snapshots.agg(F.count_distinct("symbol").alias("n_members")).withColumns(
        {
            "expected_members": expected.cast("bigint"),
            "wrong_size": F.coalesce(F.col("n_members") != expected, F.lit(False)),
            "index_snapshots": F.count("*").over(Window.partitionBy("index_code")),
        }
    )


def count_factors(factors: DataFrame) -> DataFrame:
    """Count total, non-positive and null adjustment factors per stock, with the ex-date range."""
    factor = F.col("back_adj_factor")
    return factors.groupBy("symbol").agg(
        F.count("*").alias("n_factors"),
        F.count_if(factor <= 0).alias("non_positive_factors"),
        F.count_if(factor.isNull()).alias("null_factors"),
        F.min("event_date").alias("first_ex_date"),
        F.max("event_date").alias("last_ex_date"),
    )
