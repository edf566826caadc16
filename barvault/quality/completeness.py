"""Completeness checks that reconcile stored bars with the loads recorded in the ledger.

Only the presence of a bar matters here, so these checks read the history without deduplicating it
and reduce it to one bit per day before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.ingest.ledger import DAILY_BARS, get_dataset_coverage, succeeded
from barvault.market.calendar import number_trading_days, with_day_no
from barvault.operators.daysets import (
    build_range_masks,
    build_presence_masks,
    explode_days,
)
from barvault.operators.joins import splittable_join
from barvault.operators.ranking import top_ranked
from barvault.operators.runs import runs_by_number
from barvault.sources.store import Store
from barvault.tables import BARS, CALENDAR, LEDGER, SECURITIES


def missing_days(
    history: DataFrame, ledger: DataFrame, securities: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the trading days within each security's coverage that have no bar.

    No bar is expected on the delist date, which is sometimes the day after the last trade.
    """
    listings = securities.select("symbol", "delist_date")
    coverage = (
        get_dataset_coverage(ledger, DAILY_BARS, "symbol")
        .dropna()
        .join(listings, "symbol")
    )
    coverage = coverage.withColumn(
        "last_day", F.least("covered_end", F.date_sub("delist_date", 1))
    )
    # Small enough to broadcast: one row per calendar month.
    trading_masks = build_presence_masks(
        calendar.filter("is_trading_day"), [], "event_date", into="trading"
    )
    stored_masks = build_presence_masks(
        history, ["symbol"], "event_date", into="stored"
    )
    monthly_masks = (
        build_range_masks(coverage, "covered_start", "last_day", into="covered")
        .join(F.broadcast(trading_masks), "month")
        .join(stored_masks, ["symbol", "month"], "left")
    )
    not_stored_mask = F.bitwise_not(F.coalesce("stored", F.lit(0)))
    missing_mask = (
        F.col("covered").bitwiseAND(F.col("trading")).bitwiseAND(not_stored_mask)
    )
    return explode_days(monthly_masks, ["symbol"], missing_mask, into="event_date")


def find_missing_days_in_store(store: Store) -> DataFrame:
    """Run `missing_days` on the current state of the store."""
    return missing_days(
        store.read(BARS),
        store.read(LEDGER),
        store.latest(SECURITIES),
        store.latest(CALENDAR),
    )


def gaps(missing: DataFrame) -> DataFrame:
    """Aggregate `missing_days` into a count and the first and last missing date per stock."""
    return missing.groupBy("symbol").agg(
        F.count("*").alias("missing"),
        F.min("event_date").alias("first_missing"),
        F.max("event_date").alias("last_missing"),
    )


def summarize_gaps(symbol_gaps: DataFrame) -> DataFrame:
    """Return one row with the number of stocks that have `gaps` and their total missing days."""
    return symbol_gaps.agg(
        F.count("*").alias("symbols_with_missing_days"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_days_total"),
    )


def rank_largest_gaps(symbol_gaps: DataFrame, top_n: int = 15) -> DataFrame:
    """Rank the `top_n` stocks with the most missing days, adding overall totals to each row."""
    totals = summarize_gaps(symbol_gaps).select(F.struct("*")).scalar()
    ranked = top_ranked(
        symbol_gaps, [-F.col("missing"), F.col("symbol")], top_n, "gap_rank"
    )
    return ranked.withColumn("totals", totals).select(*ranked.columns, "totals.*")


def build_refetch_ranges(missing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Merge `missing_days` into the fewest date ranges, split only by trading days with a bar."""
    numbered = with_day_no(missing, number_trading_days(calendar))
    ranges = runs_by_number(numbered, ["symbol"], "day_no", "event_date")
    return ranges.withColumnRenamed("n_days", "missing_days")


def find_row_count_mismatches(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return loads whose `rows_fetched` differs from the range's stored bar count at load time."""
    loads = (
        ledger.filter((F.col("dataset") == DAILY_BARS) & succeeded())
        .withColumnRenamed("log_key", "symbol")
        .select(
            "run_id", "symbol", "start_date", "end_date", "rows_fetched", "ingested_at"
        )
        .dropna(subset=["start_date", "end_date"])
        .distinct()
    )
    first_ingested = history.groupBy("symbol", "event_date").agg(
        F.min("ingested_at").alias("stored_at")
    )
    # A month's days are first ingested in at most 31 runs, which bounds the join fan-out per load.
    stored_masks = build_presence_masks(
        first_ingested, ["symbol", "stored_at"], "event_date", into="stored"
    )
    monthly_masks = splittable_join(
        build_range_masks(loads, "start_date", "end_date", into="asked"),
        stored_masks,
        ["symbol", "month"],
        "left",
        where=F.col("stored_at") <= F.col("ingested_at"),
    )
    stored_day_count = F.bit_count(F.col("asked").bitwiseAND(F.col("stored")))
    load_counts = monthly_masks.groupBy(*loads.columns).agg(
        F.coalesce(F.sum(stored_day_count), F.lit(0)).alias("bars_stored")
    )
    return load_counts.filter(F.col("bars_stored") != F.col("rows_fetched"))
