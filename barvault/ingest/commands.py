"""Orchestration of end-to-end ingest runs started by a scheduler or the CLI."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from barvault.ingest import ledger
from barvault.ingest.delivery import Source
from barvault.ingest.loader import LoadResult, Loader, Symbols
from barvault.ingest.run import DEFAULT_START, MARKET_OPEN_DATE, Run
from barvault.market.views import register_views
from barvault.quality.report import SavedReport, save_report
from barvault.session import run_concurrently
from barvault.sources.store import Store

log = logging.getLogger(__name__)

# Job stages in dependency order. Bars and factors are planned from the securities, and index
# constituents from the calendar. Jobs within a stage are independent of each other.
STAGES = (
    (ledger.CALENDAR, ledger.UNIVERSE),
    (ledger.DAILY_BARS, ledger.ADJUST_FACTORS, ledger.INDEX_CONSTITUENTS),
)
ALL_JOBS = tuple(job for stage in STAGES for job in stage)
PRICE_JOBS = (ledger.DAILY_BARS, ledger.ADJUST_FACTORS)

# Maximum number of failed keys listed in a job result. The ledger records all of them.
MAX_REPORTED_FAILURES = 20


@dataclass(frozen=True)
class JobResult:
    """The status and metrics of one ingest job.

    `status` is 'ok', 'partial' if some keys were not loaded, or 'failed' with an `error`.
    `key_errors` maps the first `MAX_REPORTED_FAILURES` failed keys to their error messages.
    """

    job: str
    status: str
    rows_fetched: int = 0
    rows_inserted: int = 0
    failed_keys: int = 0
    error: str | None = None
    key_errors: dict[str, str] = field(default_factory=dict, compare=False)
    seconds: float = field(default=0.0, compare=False)


@dataclass(frozen=True)
class RunResult:
    """A run's job results, in stage order, and its data quality report."""

    run: Run
    jobs: list[JobResult]
    report: SavedReport | None

    @property
    def failed(self) -> bool:
        """Whether any job failed. Per-key failures do not count and are retried on the next run."""
        return any(job.status == "failed" for job in self.jobs)


def run_ingest(
    store: Store,
    source: Source | None = None,
    *,
    jobs: Collection[str] = ALL_JOBS,
    start: date = DEFAULT_START,
    end: date | None = None,
    symbols: Symbols = None,
    refetch: bool = False,
    calendar_start: date = MARKET_OPEN_DATE,
    run: Run | None = None,
    report: bool = True,
) -> RunResult:
    """Load data through `end` (default: yesterday), then refresh the store's views and audit it.

    `start` applies to bars and index constituents; `symbols` and `refetch` to bars and factors. The
    calendar has its own start date, since listing days are counted from the oldest listing. A
    failed job does not stop the others, but it marks the result as `failed`.
    """
    if unknown_jobs := set(jobs) - set(ALL_JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown_jobs)}; choose from {ALL_JOBS}")
    loader = Loader(store, source, run)
    load_fns = {
        ledger.CALENDAR: partial(loader.calendar, calendar_start, end),
        ledger.UNIVERSE: loader.securities,
        ledger.DAILY_BARS: partial(loader.daily_bars, start, end, symbols, refetch),
        ledger.ADJUST_FACTORS: partial(loader.adjust_factors, end, symbols, refetch),
        ledger.INDEX_CONSTITUENTS: partial(loader.index_constituents, start, end),
    }
    results = []
    with loader:
        for stage in STAGES:
            tasks = [
                partial(_try_run_job, job, load_fns[job])
                for job in stage
                if job in jobs
            ]
            results += run_concurrently(store.spark, *tasks)
    register_views(store)
    return RunResult(
        loader.run, results, save_report(store, loader.run) if report else None
    )


def _try_run_job(job: str, load: Callable[[], LoadResult]) -> JobResult:
    start_time = time.monotonic()
    try:
        result = _build_job_result(load())
    except Exception as error:
        log.exception("job %s failed", job)
        result = JobResult(job, "failed", error=str(error)[: ledger.MAX_ERROR_LENGTH])
    result = replace(result, seconds=time.monotonic() - start_time)
    log.info("%s", result)
    return result


def _build_job_result(load: LoadResult) -> JobResult:
    rows_fetched, rows_inserted = load.counts.agg(*ledger.count_totals()).first()
    if errors := dict(load.failures.orderBy("log_key").take(MAX_REPORTED_FAILURES)):
        failed_count = load.failures.count()
        return JobResult(
            load.dataset,
            "partial",
            rows_fetched,
            rows_inserted,
            failed_count,
            key_errors=errors,
        )
    return JobResult(load.dataset, "ok", rows_fetched, rows_inserted)
