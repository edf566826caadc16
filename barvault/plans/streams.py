"""Run each streaming job by replaying full tables as incoming files, with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from barvault.ingest.delivery import Extracts
from barvault.scratch import create_scratch_folder
from barvault.sources.feeds import RAW_BARS
from barvault.sources.store import Store
from barvault.streaming.bars import BarIngest
from barvault.streaming.monitors import CoverageMonitor, FeedHealthMonitor, LimitAlerts
from barvault.streaming.replay import replay
from barvault.streaming.series import AdjustedCloses, StPeriods
from barvault.tables import BARS, CALENDAR, FACTORS, LEDGER, SECURITIES


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bar feed into a branch of the store, and return its current bars."""
    job = BarIngest(
        Store(spark, data_dir).branch(), create_scratch_folder(spark, "bar-ingest")
    )
    return replay(job, {RAW_BARS: Extracts(spark, data_dir).read(RAW_BARS)})


def stream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ledger key's loaded date range and failure state as ledger rows arrive."""
    job = CoverageMonitor(spark, create_scratch_folder(spark, "coverage"))
    return replay(job, {LEDGER: Store(spark, data_dir).read(LEDGER)})


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly row counts, reject counts and staleness for the bar feed."""
    job = FeedHealthMonitor(spark, create_scratch_folder(spark, "feed-health"))
    return replay(job, {RAW_BARS: Extracts(spark, data_dir).read(RAW_BARS)})


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming bar that closes outside its price limits."""
    store = Store(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "limit-alerts")
    job = LimitAlerts(
        spark, scratch_dir, store.latest(SECURITIES), store.latest(CALENDAR)
    )
    return replay(job, {RAW_BARS: Extracts(spark, data_dir).read(RAW_BARS)})


def stream_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain back-adjusted closes, restating them when a factor arrives late or is revised."""
    store = Store(spark, data_dir)
    job = AdjustedCloses(spark, create_scratch_folder(spark, "adjusted-closes"))
    return replay(
        job, {BARS: store.read(BARS), FACTORS: store.read(FACTORS, missing_ok=True)}
    )


def stream_st_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update risk-warning periods as bars and their corrections arrive."""
    job = StPeriods(spark, create_scratch_folder(spark, "st-periods"))
    return replay(job, {BARS: Store(spark, data_dir).read(BARS)})
