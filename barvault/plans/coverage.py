"""Plans for ingestion coverage, failures and backfill worklists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.ingest import ledger, worklist
from barvault.ingest.run import DEFAULT_START, MARKET_OPEN_DATE
from barvault.market import calendar
from barvault.plans.defaults import REQUEST_END, SAMPLES_END
from barvault.sources.store import Store
from barvault.tables import CALENDAR, LEDGER, REQUESTS, SECURITIES


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully loaded date range for each dataset and key."""
    return ledger.coverage(Store(spark, data_dir).read(LEDGER))


def coverage_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps within each key's covered date range that were never loaded."""
    return ledger.find_coverage_gaps(Store(spark, data_dir).read(LEDGER))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows fetched, rows inserted, failures and status per run and job."""
    return ledger.summarize_runs(Store(spark, data_dir).read(LEDGER))


def run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's failed keys with their error, consecutive failure count and recovery time."""
    return ledger.run_failures(Store(spark, data_dir).read(LEDGER))


def unresolved_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with failed fetches that no later run has resolved."""
    return ledger.find_unresolved_failures(Store(spark, data_dir).read(LEDGER))


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested symbols, flagging whether each exists in the securities table."""
    store = Store(spark, data_dir)
    return worklist.select_universe(store.read(REQUESTS), store.latest(SECURITIES))


def clip_to_listing(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = REQUEST_END,
) -> DataFrame:
    """Clip the requested date range to each security's listing period, dropping empty ranges."""
    securities = Store(spark, data_dir).latest(SECURITIES)
    clipped = worklist.clip_to_listing(securities, F.lit(start), F.lit(end))
    valid_ranges = clipped.filter(F.col("clipped_start") <= F.col("clipped_end"))
    return valid_ranges.select("symbol", "clipped_start", "clipped_end")


def backfill_worklist(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = REQUEST_END,
) -> DataFrame:
    """Return each security's missing ranges of bars (from `start`) and factors (from listing)."""
    store = Store(spark, data_dir)
    securities = store.latest(SECURITIES)
    ledger_df = store.read(LEDGER, missing_ok=True)

    def find_missing_ranges(dataset: str, start_date: date) -> DataFrame:
        coverage_df = ledger.get_dataset_coverage(ledger_df, dataset, "symbol")
        ranges = worklist.plan_symbol_ranges(securities, coverage_df, start_date, end)
        return ranges.select(F.lit(dataset).alias("dataset"), "*")

    return find_missing_ranges(ledger.DAILY_BARS, start).union(
        find_missing_ranges(ledger.ADJUST_FACTORS, MARKET_OPEN_DATE)
    )


def missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar date ranges to fetch for each user request, evaluated independently."""
    store = Store(spark, data_dir)
    coverage_df = ledger.get_dataset_coverage(
        store.read(LEDGER, missing_ok=True), ledger.DAILY_BARS, "symbol"
    )
    return worklist.plan_request_ranges(
        store.read(REQUESTS), store.latest(SECURITIES), coverage_df
    )


def weekly_sample_dates(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = SAMPLES_END,
) -> DataFrame:
    """Return the last trading day of each week, when index constituents are sampled."""
    return calendar.weekly_sample_dates(
        Store(spark, data_dir).latest(CALENDAR), start, end
    )
