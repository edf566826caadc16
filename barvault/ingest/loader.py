"""Incremental loads for each dataset.

Each load plans the missing ranges, requests them from its source, indexes new landing zone files,
reads the files and stored years that overlap those ranges, appends the changes, and writes the
ledger last. If nothing is missing, neither the source nor the landing zone is accessed. Loads are
idempotent and can be rerun after an interruption at any point: unlogged ranges are planned again,
and rows that were already stored compare as unchanged.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions.times import day_literal, timestamp_ntz_literal
from barvault.ingest import changes, ledger, worklist
from barvault.ingest.delivery import FAILURES_SCHEMA, AlreadyLanded, Source
from barvault.ingest.run import DEFAULT_START, MARKET_OPEN_DATE, Run
from barvault.market.calendar import explode_weekly_samples
from barvault.operators import versions
from barvault.operators.joins import splittable_join
from barvault.quality import completeness
from barvault.scratch import ScratchTables
from barvault.sources import feeds, files
from barvault.sources.feeds import Feed
from barvault.sources.pull_index import PullLookupResult, PullIndex
from barvault.sources.store import MissingTable, Store
from barvault.tables import CALENDAR, CONSTITUENTS, LEDGER, SECURITIES, VersionedTable

log = logging.getLogger(__name__)

# Symbols in any format, as a list or a DataFrame with `symbol_text`. None or empty selects all.
Symbols = DataFrame | Sequence[str] | None

# Feed for each dataset that is fetched by symbol and date range.
SYMBOL_FEEDS = {
    ledger.DAILY_BARS: feeds.RAW_BARS,
    ledger.ADJUST_FACTORS: feeds.RAW_FACTORS,
}


@dataclass(frozen=True)
class LoadResult:
    """The result of one load. Its DataFrames are unaffected by later changes to the store.

    `work` holds the attempted ranges, `appended` the stored versions and `entries` the ledger rows.
    `counts` holds `rows_fetched` and `rows_inserted` by `log_key`, counting each feed row once.
    """

    dataset: str
    work: DataFrame
    failures: DataFrame
    appended: DataFrame
    counts: DataFrame
    entries: DataFrame


class Loader:
    """Runs loads against one store as part of a single `Run`.

    Loads read matching rows from any pull, regardless of age. When backfilling a run, set
    `landed_by` to exclude later pulls. A key that cannot be fetched, or that has a version at or
    after the run time, is logged as an error without blocking the other keys.

    When used as a context manager, the loader releases the scratch tables backing its `LoadResult`
    objects on exit.
    """

    def __init__(
        self,
        store: Store,
        source: Source | None = None,
        run: Run | None = None,
        landed_by: datetime | None = None,
    ):
        self.store = store
        self.spark = store.spark
        self.source = source or AlreadyLanded()
        self.run = run or Run()
        self.landed_by = landed_by
        self._scratch = ScratchTables()

    def __enter__(self) -> "Loader":
        return self

    def __exit__(self, *exc_info) -> None:
        self._scratch.close()

    def calendar(
        self,
        start: date = MARKET_OPEN_DATE,
        end: date | None = None,
        refetch: bool = False,
    ) -> LoadResult:
        """Load the calendar days that the ledger does not cover."""
        feed = feeds.RAW_CALENDAR
        plan = self._key_ranges(
            ledger.CALENDAR, self._whole_dataset(), start, end, refetch
        )
        work = self._scratch.table(plan)
        landed, failures = self._fetch(feed, work)
        ranges = work.join(failures, "log_key", "anti")
        days = ranges.select(
            F.explode(F.sequence("start_date", "end_date")).alias("event_date")
        )
        accepted = feed.accepted(landed.rows)
        # Safe to broadcast: at most two rows per requested day.
        incoming = accepted.join(F.broadcast(days), "event_date", "semi")
        history = self.store.read(CALENDAR, missing_ok=True)
        staged, failures = self._stage(
            feed, incoming, history, F.lit(ledger.ALL), failures
        )
        counts = _daily_counts(staged)
        return self.log(
            self._store(ledger.CALENDAR, CALENDAR, work, failures, staged, counts)
        )

    def securities(self) -> LoadResult:
        """Load all listing snapshots newer than the last one loaded, each with its own timestamp.

        Versions are only appended after a symbol's latest version. If an older snapshot conflicts
        with the stored history, the symbol is logged as an error. Snapshots without Beijing stocks
        trigger a warning.
        """
        feed = feeds.RAW_LISTINGS
        null_dates = dict.fromkeys(["start_date", "end_date"], F.lit(None).cast("date"))
        work = self._whole_dataset().withColumns(null_dates)
        index, failures = self._receive(feed, work)

        snapshots = self._unloaded_snapshots(index)
        history = self.store.read(SECURITIES, missing_ok=True)
        current = versions.latest(history, SECURITIES.key)
        observed = changes.get_observed_versions(
            feed, snapshots.filter(feeds.is_stock())
        )
        observed = versions.classify_changes(
            observed, current, SECURITIES.key, SECURITIES.values
        )
        observed = self._scratch.table(observed)
        staged = self._scratch.table(
            changes.get_new_versions(SECURITIES, observed, current)
        )
        conflicts = changes.find_version_conflicts(
            SECURITIES, observed, history
        ).select("symbol")
        failures = failures.union(
            _build_rejections(conflicts, SECURITIES, "the snapshot")
        )
        appended = changes.append_staged(self.store, SECURITIES, staged)

        counts = self._scratch.table(_snapshot_counts(snapshots, appended))
        if n_without_beijing := counts.filter(~F.col("has_beijing")).count():
            log.warning(
                "%d listing snapshots have no Beijing stocks", n_without_beijing
            )
        failed = failures.withColumn(
            "ingested_at", timestamp_ntz_literal(self.run.time)
        )
        attempts = counts.unionByName(failed, allowMissingColumns=True).fillna(0)
        entries = ledger.entries(
            self.run, ledger.UNIVERSE, attempts.withColumns(null_dates)
        )
        return self.log(
            LoadResult(ledger.UNIVERSE, work, failures, appended, counts, entries)
        )

    def daily_bars(
        self,
        start: date = DEFAULT_START,
        end: date | None = None,
        symbols: Symbols = None,
        refetch: bool = False,
    ) -> LoadResult:
        """Load the missing bars for each security, or all requested bars if `refetch` is set."""
        plan = self.plan(ledger.DAILY_BARS, start, end, symbols, refetch)
        return self.log(self.store_ranges(ledger.DAILY_BARS, plan))

    def repair_gaps(self) -> LoadResult:
        """Reload only the trading days that are covered by the ledger but have no bar."""
        missing = completeness.find_missing_days_in_store(self.store)
        plan = completeness.build_refetch_ranges(missing, self.store.latest(CALENDAR))
        return self.log(self.store_ranges(ledger.DAILY_BARS, plan))

    def adjust_factors(
        self, end: date | None = None, symbols: Symbols = None, refetch: bool = False
    ) -> LoadResult:
        """Load factors from each listing date, since a corporate action affects all later prices."""
        plan = self.plan(ledger.ADJUST_FACTORS, MARKET_OPEN_DATE, end, symbols, refetch)
        return self.log(self.store_ranges(ledger.ADJUST_FACTORS, plan))

    def index_constituents(
        self,
        start: date = DEFAULT_START,
        end: date | None = None,
        refetch: bool = False,
    ) -> LoadResult:
        """Load each index's constituents as of the last trading day of every uncovered week.

        Rows use the vendor's snapshot date, so weeks that return the same snapshot are
        deduplicated.
        """
        feed = feeds.RAW_INDEX_MEMBERS
        dataset = ledger.INDEX_CONSTITUENTS
        calendar = self._required(CALENDAR, dataset)
        available = self.source.index_codes(self.store.landing).dropna(
            subset="index_code"
        )
        indexes = available.select(F.col("index_code").alias("log_key")).distinct()
        work = self._scratch.table(
            self._key_ranges(dataset, indexes, start, end, refetch)
        )
        days = self._scratch.table(_weekly_sample_ranges(work, calendar))
        landed, failures = self._fetch(feed, days)

        days = days.join(failures, "log_key", "anti")
        samples = days.selectExpr("log_key AS index_code", "end_date AS query_date")
        accepted = feed.accepted(landed.rows, "query_date")
        incoming = splittable_join(
            accepted, samples, ["index_code", "query_date"], "semi"
        )
        incoming = self._scratch.table(incoming)
        join_keys = ["index_code", "event_date"]
        (years,) = incoming.agg(F.collect_set(F.year("event_date"))).first()
        stored = self.store.read(CONSTITUENTS, missing_ok=True, years=years)
        history = splittable_join(
            stored, incoming.select(*join_keys).distinct(), join_keys, "semi"
        )
        staged, failures = self._stage(
            feed, incoming, history, F.col("index_code"), failures
        )

        # One snapshot can match samples in two ranges, so count fetched rows by sample date.
        sample_keys = [
            F.col("index_code").alias("log_key"),
            F.col("query_date").alias("day"),
        ]
        fetched = incoming.groupBy(*sample_keys).agg(F.count("*").alias("rows_fetched"))
        fetched = fetched.join(failures, "log_key", "anti")
        inserted = staged.groupBy(*sample_keys).agg(
            F.count("change_kind").alias("rows_inserted")
        )
        counts = fetched.unionByName(inserted, allowMissingColumns=True)
        return self.log(
            self._store(dataset, CONSTITUENTS, work, failures, staged, counts)
        )

    def plan(
        self,
        dataset: str,
        start: date,
        end: date | None = None,
        symbols: Symbols = None,
        refetch: bool = False,
    ) -> DataFrame:
        """Return the `(symbol, start_date, end_date)` ranges a bar or factor load would fetch."""
        coverage = ledger.get_dataset_coverage(self._ledger(), dataset, "symbol")
        universe = self._universe(symbols, dataset)
        end = end or self.run.last_final_day
        return worklist.plan_symbol_ranges(universe, coverage, start, end, refetch)

    def store_ranges(self, dataset: str, plan: DataFrame) -> LoadResult:
        """Fetch and store the given bar or factor ranges. Call `log` to mark them as loaded."""
        feed = SYMBOL_FEEDS[dataset]
        plan = plan.select(F.col("symbol").alias("log_key"), "start_date", "end_date")
        work = self._scratch.table(plan)
        landed, failures = self._fetch(feed, work)

        fetched_ranges = work.join(failures, "log_key", "anti")
        stored = self.store.read(feed.target, missing_ok=True, years=landed.years)
        ranges = fetched_ranges.withColumnRenamed("log_key", "symbol")
        in_range = F.col("event_date").between(F.col("start_date"), F.col("end_date"))
        incoming = splittable_join(
            feed.accepted(landed.rows), ranges, ["symbol"], "semi", in_range
        )
        history = splittable_join(stored, ranges, ["symbol"], "semi", in_range)
        staged, failures = self._stage(
            feed, incoming, history, F.col("symbol"), failures
        )
        return self._store(
            dataset, feed.target, work, failures, staged, _daily_counts(staged)
        )

    def log(self, result: LoadResult) -> LoadResult:
        """Write the ledger rows for a stored load, removing its ranges from future work lists."""
        if not result.work.isEmpty():
            self.store.append(LEDGER, result.entries)
        return result

    def _ledger(self) -> DataFrame:
        return self.store.read(LEDGER, missing_ok=True)

    def _whole_dataset(self) -> DataFrame:
        return files.create_string_df(self.spark, "log_key", [ledger.ALL])

    def _required(self, table: VersionedTable, dataset: str) -> DataFrame:
        history = self.store.read(table, missing_ok=True)
        if history.isEmpty():
            raise MissingTable(
                f"cannot load {dataset}: load {table.name} first, none is stored"
            )
        return versions.latest(history, table.key)

    def _universe(self, symbols: Symbols, dataset: str) -> DataFrame:
        if symbols is None and self.store.has(SECURITIES):
            return self.store.latest(SECURITIES)
        securities = self._required(SECURITIES, dataset)
        if not isinstance(symbols, DataFrame):
            symbol_texts = [symbols] if isinstance(symbols, str) else symbols
            symbols = files.create_string_df(self.spark, "symbol_text", symbol_texts)
        return worklist.select_universe(symbols, securities).filter("is_known")

    def _key_ranges(
        self,
        dataset: str,
        keys: DataFrame,
        start: date,
        end: date | None,
        refetch: bool,
    ) -> DataFrame:
        coverage = ledger.get_dataset_coverage(self._ledger(), dataset)
        return worklist.plan_key_ranges(
            keys, coverage, start, end or self.run.last_final_day, refetch
        )

    def _receive(self, feed: Feed, requested: DataFrame) -> tuple[PullIndex, DataFrame]:
        """Request data from the source and return the updated pull index and the failed keys."""
        failures = self.source.deliver(feed, requested, self.store.landing, self.run)
        index = PullIndex(self.store.landing, feed)
        index.catch_up()
        return index, failures

    def _fetch(
        self, feed: Feed, requested: DataFrame
    ) -> tuple[PullLookupResult, DataFrame]:
        """Return the landed data and the failed keys for the materialized `requested` ranges."""
        if requested.isEmpty():
            empty_df = files.create_empty_df(self.spark, feed.schema)
            return PullLookupResult(empty_df, []), files.create_empty_df(
                self.spark, FAILURES_SCHEMA
            )
        index, failures = self._receive(feed, requested)
        return (
            self._landed(index, requested.join(failures, "log_key", "anti")),
            failures,
        )

    def _landed(self, index: PullIndex, requested: DataFrame) -> PullLookupResult:
        result = index.answer(requested, self._scratch.table)
        if self.landed_by is None:
            return result
        return PullLookupResult(
            result.rows.filter(
                F.col("fetched_at") <= timestamp_ntz_literal(self.landed_by)
            ),
            result.years,
        )

    def _unloaded_snapshots(self, index: PullIndex) -> DataFrame:
        loaded = self._ledger().filter(
            (F.col("dataset") == ledger.UNIVERSE) & ledger.succeeded()
        )
        watermark = loaded.agg(F.max("ingested_at")).first()[0] or datetime.min
        bounds = {
            "start_date": day_literal(watermark.date()),
            "end_date": day_literal(date.max),
        }
        landed = self._landed(index, self._whole_dataset().withColumns(bounds))
        return landed.rows.filter(
            F.col("fetched_at") > timestamp_ntz_literal(watermark)
        )

    def _stage(
        self,
        feed: Feed,
        incoming: DataFrame,
        history: DataFrame,
        log_key: Column,
        failures: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the staged rows and failures, moving keys with backdated changes to `failures`."""
        rows = incoming.drop("run_id")
        staged = changes.stage_changes(
            feed.target, rows, history, self.run.time, feeds.ARRIVAL_ORDER
        )
        staged = self._scratch.table(staged).withColumn("log_key", log_key)
        conflicts = staged.filter("is_backdated").select("log_key")
        if conflicts.isEmpty():
            return staged, failures
        rejected = _build_rejections(conflicts, feed.target, self.run.time)
        return splittable_join(staged, rejected, ["log_key"], "anti"), failures.union(
            rejected
        )

    def _store(
        self,
        dataset: str,
        table: VersionedTable,
        work: DataFrame,
        failures: DataFrame,
        staged: DataFrame,
        counts: DataFrame,
    ) -> LoadResult:
        appended = changes.append_staged(self.store, table, staged)
        attempts = ledger.counts_by_range(work, counts).join(
            failures, "log_key", "left"
        )
        timestamped = attempts.withColumn(
            "ingested_at", timestamp_ntz_literal(self.run.time)
        )
        entries = ledger.entries(self.run, dataset, timestamped)
        return LoadResult(dataset, work, failures, appended, counts, entries)


def _weekly_sample_ranges(work: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand a work list into single-day ranges, one per weekly sample date."""
    day = F.col("sample_date")
    samples = explode_weekly_samples(work, calendar)
    return samples.select("log_key", day.alias("start_date"), day.alias("end_date"))


def _build_rejections(
    keys: DataFrame, table: VersionedTable, time: datetime | str
) -> DataFrame:
    error_text = F.lit(changes.format_backdating_error(table, time))
    return keys.toDF("log_key").distinct().withColumn("error_text", error_text)


def _daily_counts(staged: DataFrame) -> DataFrame:
    return staged.select(
        "log_key",
        F.col("event_date").alias("day"),
        F.col("n_rows").alias("rows_fetched"),
        F.col("change_kind").isNotNull().cast("int").alias("rows_inserted"),
    )


def _snapshot_counts(snapshots: DataFrame, appended: DataFrame) -> DataFrame:
    is_valid_stock = feeds.is_stock() & F.col("reject_reason").isNull()
    fetched = (
        feeds.RAW_LISTINGS.keyed(snapshots)
        .groupBy(F.col("fetched_at").alias("ingested_at"))
        .agg(
            F.count_if(is_valid_stock).alias("rows_fetched"),
            (F.count_if(is_valid_stock & F.col("symbol").endswith(".BJ")) > 0).alias(
                "has_beijing"
            ),
        )
    )
    inserted = appended.groupBy("ingested_at").agg(F.count("*").alias("rows_inserted"))
    counts = fetched.join(inserted, "ingested_at", "left").fillna(0)
    return counts.withColumn("log_key", F.lit(ledger.ALL))
