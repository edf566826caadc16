"""Individual data quality checks and the combined quality report."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.ingest.run import Run
from barvault.quality import bars, completeness, defects, master_data, profile
from barvault.quality.report import TABLE_MISSING, save_report
from barvault.sources.store import Store
from barvault.tables import (
    BARS,
    CALENDAR,
    CONSTITUENTS,
    FACTORS,
    LEDGER,
    SECURITIES,
    VERSIONED_TABLES,
    VersionedTable,
)

log = logging.getLogger(__name__)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Audit the store, save the report to `reports_dir` or scratch space and return its metrics."""
    return save_report(
        Store(spark, data_dir).branch(), run or Run(), reports_dir
    ).metrics()


def defect_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gaps and invalid bars that each run introduced, resolved and left open."""
    histories = map(Store(spark, data_dir).read, (BARS, LEDGER, SECURITIES, CALENDAR))
    return defects.defect_history(*histories)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's date range and its row, version and duplicate key counts."""
    stats = _check_all_tables(spark, data_dir, profile.statistics)
    return stats.select(
        "table_name",
        "n_rows",
        "versions",
        "min_event_date",
        "max_event_date",
        "duplicate_keys",
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each column that contains nulls."""
    stats = _check_all_tables(spark, data_dir, profile.statistics)
    return stats.select(
        "table_name", F.explode("nulls").alias("column_name", "n_nulls")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with duplicate content per table and symbol."""
    return _check_all_tables(spark, data_dir, profile.exact_duplicates)


def securities_by_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count securities and delistings per board."""
    return master_data.count_securities_by_board(
        Store(spark, data_dir).latest(SECURITIES)
    )


def trading_days_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trading days per year in the stored calendar."""
    return master_data.trading_days_by_year(Store(spark, data_dir).latest(CALENDAR))


def index_snapshot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each index snapshot has the expected number of constituents."""
    return master_data.index_snapshots(Store(spark, data_dir).read(CONSTITUENTS))


def factor_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, non-positive and null adjustment factors per symbol."""
    return master_data.count_factors(Store(spark, data_dir).latest(FACTORS))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols that are missing bars for trading days within their loaded date range."""
    return completeness.gaps(
        completeness.find_missing_days_in_store(Store(spark, data_dir))
    )


def gap_summary(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the top `count` symbols by missing trading days, with store-wide totals."""
    return completeness.rank_largest_gaps(calendar_gaps(spark, data_dir), count)


def gap_refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of date ranges to refetch to fill all gaps."""
    store = Store(spark, data_dir)
    return completeness.build_refetch_ranges(
        completeness.find_missing_days_in_store(store), store.latest(CALENDAR)
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads whose ledger row count differs from the stored bar count at load completion."""
    store = Store(spark, data_dir)
    return completeness.find_row_count_mismatches(store.read(BARS), store.read(LEDGER))


def non_trading_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars dated on days when the exchange was closed."""
    store = Store(spark, data_dir)
    closed_day_bars = bars.find_bars_on_closed_days(
        store.latest(BARS), store.latest(CALENDAR)
    )
    return closed_day_bars.select(*BARS.key, "is_trading", "close_price", "volume")


def bar_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspended days, risk-warning (ST) days and traded days without volume per symbol."""
    return bars.count_bars_by_status(Store(spark, data_dir).latest(BARS))


def ohlc_inconsistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded bars with inconsistent open, high, low and close prices."""
    return bars.ohlc_inconsistent(Store(spark, data_dir).latest(BARS))


def pct_chg_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded bars whose vendor-reported percentage change does not match their prices."""
    return bars.pct_chg_mismatch(Store(spark, data_dir).latest(BARS))


def factor_preclose_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose `preclose` indicates a missing or incorrect corporate action."""
    store = Store(spark, data_dir)
    return bars.find_preclose_mismatches(
        store.latest(BARS), store.latest(FACTORS, missing_ok=True)
    )


def bars_outside_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bars with no matching security or listing period in the securities table."""
    store = Store(spark, data_dir)
    bar_keys = store.read(BARS).select(*BARS.key).distinct()
    return bars.summarize_listing_problems(bar_keys, store.latest(SECURITIES))


def _check_all_tables(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, VersionedTable], DataFrame],
) -> DataFrame:
    """Union `check(history, table)` over all tables. Log missing tables and treat them as empty."""
    store = Store(spark, data_dir)
    results = []
    for table in VERSIONED_TABLES:
        if not store.has(table):
            log.warning("%s: %s", table.name, TABLE_MISSING)
        results.append(check(store.read(table, missing_ok=True), table))
    return reduce(DataFrame.union, results)
