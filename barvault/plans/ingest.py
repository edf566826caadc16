"""Dry-run ingestion jobs. Each loads the data directory's extracts into a branch of its store."""

from collections.abc import Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault import scratch
from barvault.ingest import changes, ledger, maintenance
from barvault.ingest.commands import run_ingest
from barvault.ingest.delivery import Extracts
from barvault.ingest.loader import LoadResult, Loader, Symbols
from barvault.ingest.run import DEFAULT_START, MARKET_OPEN_DATE, Run
from barvault.plans.defaults import RESTART_TIME, RUN_TIME, SCHEDULED_TIMES
from barvault.sources.feeds import ARRIVAL_ORDER, RAW_BARS, RAW_FACTORS
from barvault.sources.store import Store
from barvault.tables import BARS, FACTORS, LEDGER, REQUESTS

_RANGE_COUNTS = ("start_date", "end_date", "rows_fetched", "rows_inserted")


def ingest_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date = MARKET_OPEN_DATE,
    end: date | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Incrementally load the trading calendar and return the appended versions."""
    return (
        _create_loader(spark, data_dir, run)
        .calendar(start, end)
        .appended.drop("change_kind")
    )


def ingest_securities(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Incrementally load listing snapshots and return the appended versions."""
    return (
        _create_loader(spark, data_dir, run).securities().appended.drop("change_kind")
    )


def ingest_daily_bars(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Incrementally load daily bars for all securities and return the appended versions."""
    return (
        _create_loader(spark, data_dir, run)
        .daily_bars(start, end)
        .appended.drop("change_kind")
    )


def refetch_daily_bars(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Reload already covered dates to pick up revisions. Return the 'new' and 'revised' rows."""
    return (
        _create_loader(spark, data_dir, run)
        .daily_bars(start, end, refetch=True)
        .appended
    )


def repair_gaps(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Backfill only the missing trading days and return row counts per symbol and date range."""
    entries = _create_loader(spark, data_dir, run).repair_gaps().entries
    return entries.select(F.col("log_key").alias("symbol"), *_RANGE_COUNTS)


def ingest_adjust_factors(
    spark: SparkSession, data_dir: str, end: date | None = None, run: Run | None = None
) -> DataFrame:
    """Incrementally load adjustment factors for all securities and return the appended versions."""
    return (
        _create_loader(spark, data_dir, run)
        .adjust_factors(end)
        .appended.drop("change_kind")
    )


def ingest_index_constituents(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Incrementally load weekly index constituent snapshots and return the appended versions."""
    return (
        _create_loader(spark, data_dir, run)
        .index_constituents(start, end)
        .appended.drop("change_kind")
    )


def ingest_requested_prices(
    spark: SparkSession,
    data_dir: str,
    symbols: Symbols = None,
    start: date = DEFAULT_START,
    end: date | None = None,
    refetch: bool = False,
    run: Run | None = None,
) -> DataFrame:
    """Load bars, then adjustment factors, for `symbols` (default: the stored user requests).

    Return range and row counts per dataset and symbol.
    """
    loader = _create_loader(spark, data_dir, run)
    requested_symbols = loader.store.read(REQUESTS) if symbols is None else symbols
    bars_result = loader.daily_bars(start, end, requested_symbols, refetch)
    factors_result = loader.adjust_factors(end, requested_symbols, refetch)
    return _summarize_by_symbol(bars_result).union(_summarize_by_symbol(factors_result))


def ingest_all(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date | None = None,
    symbols: Symbols = None,
    refetch: bool = False,
    run: Run | None = None,
    branch_dir: str | None = None,
) -> DataFrame:
    """Run all five loads, refresh the views and save the quality report. Return one row per job.

    Pass `branch_dir` to persist the run's output after the session ends.
    """
    result = run_ingest(
        Store(spark, data_dir).branch(branch_dir),
        Extracts(spark, data_dir),
        start=start,
        end=end,
        symbols=symbols,
        refetch=refetch,
        run=run or Run(RUN_TIME),
    )
    output_columns = ("job", "status", "rows_fetched", "rows_inserted")
    jobs = pa.table(
        {name: [getattr(job, name) for job in result.jobs] for name in output_columns}
    )
    return spark.createDataFrame(jobs)


def append_factor_changes(
    spark: SparkSession, data_dir: str, ingested_at: datetime = RUN_TIME
) -> DataFrame:
    """Append new or changed rows from the full factor feed, bypassing the worklist and ledger."""
    batch = RAW_FACTORS.typed(Extracts(spark, data_dir).read(RAW_FACTORS))
    store = Store(spark, data_dir).branch()
    return changes.append_changes(store, FACTORS, batch, ingested_at, ARRIVAL_ORDER)


def resume_interrupted_ingest(
    spark: SparkSession,
    data_dir: str,
    first_run_time: datetime = RUN_TIME,
    restart_time: datetime = RESTART_TIME,
) -> DataFrame:
    """Simulate a bar load failing between the data write and the ledger update, then restart it.

    Return each symbol's final bar count, number of rows added and covered date range.
    """
    first_loader = _create_loader(spark, data_dir, Run(first_run_time))
    end = first_loader.run.last_final_day
    first_loader.store_ranges(
        ledger.DAILY_BARS, first_loader.plan(ledger.DAILY_BARS, DEFAULT_START, end)
    )

    base_store = Store(spark, data_dir)
    reopened_store = base_store.branch(first_loader.store.root)
    Loader(reopened_store, run=Run(restart_time)).daily_bars(DEFAULT_START, end)

    counts_before = (
        base_store.read(BARS, missing_ok=True)
        .groupBy("symbol")
        .agg(F.count("*").alias("rows_before"))
    )
    bars_by_symbol = reopened_store.read(BARS, missing_ok=True).groupBy("symbol")
    counts_after = bars_by_symbol.agg(
        F.count_distinct("event_date").alias("n_bars"), F.count("*").alias("rows_now")
    )
    coverage = ledger.get_dataset_coverage(
        reopened_store.read(LEDGER), ledger.DAILY_BARS, "symbol"
    )
    summary = (
        counts_after.join(counts_before, "symbol", "left")
        .join(coverage, "symbol", "full")
        .fillna(0)
    )
    rows_added = (F.col("rows_now") - F.col("rows_before")).alias("rows_added")
    return summary.select(
        "symbol", "n_bars", rows_added, "covered_start", "covered_end"
    )


def scheduled_catch_up(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = SCHEDULED_TIMES
) -> DataFrame:
    """Backfill missed bar loads sequentially, each reading only data landed by its run time.

    Return the date ranges that the runs recorded in the ledger.
    """
    store = Store(spark, data_dir).branch()
    Extracts(spark, data_dir).land(RAW_BARS, store.landing)
    runs = [Run(run_time) for run_time in times]
    for run in runs:
        Loader(store, run=run, landed_by=run.time).daily_bars()
    entries = store.read(LEDGER).filter(
        F.col("run_id").isin([run.run_id for run in runs])
    )
    run_at = F.col("ingested_at").alias("run_at")
    symbol = F.col("log_key").alias("symbol")
    return entries.select(run_at, symbol, *_RANGE_COUNTS)


def rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bar history in a new store using only landing zone data, and return it."""
    rebuilt_store = Store(spark, scratch.create_scratch_folder(spark, "rebuilt"))
    Extracts(spark, data_dir).land(RAW_BARS, rebuilt_store.landing)
    maintenance.rebuild(rebuilt_store.landing, RAW_BARS, rebuilt_store)
    return rebuilt_store.read(BARS)


def _create_loader(spark: SparkSession, data_dir: str, run: Run | None) -> Loader:
    return Loader(
        Store(spark, data_dir).branch(), Extracts(spark, data_dir), run or Run(RUN_TIME)
    )


def _summarize_by_symbol(result: LoadResult) -> DataFrame:
    range_counts = result.work.groupBy("log_key").agg(F.count("*").alias("n_ranges"))
    row_counts = result.counts.groupBy("log_key").agg(*ledger.count_totals())
    totals = (
        range_counts.join(row_counts, "log_key", "left")
        .fillna(0)
        .withColumnRenamed("log_key", "symbol")
    )
    return totals.select(F.lit(result.dataset).alias("dataset"), "*")
