"""Point-in-time queries on the store, plus upsert and compaction jobs over its history."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault import scratch
from barvault.functions.times import timestamp_ntz_literal
from barvault.ingest import maintenance
from barvault.market import history
from barvault.operators.daysets import build_presence_masks
from barvault.plans.defaults import (
    KNOWN_AT,
    KNOWN_LATER,
    PANEL_FIRST_MONTH,
    PANEL_LAST_MONTH,
)
from barvault.sources.current import CurrentBars
from barvault.sources.store import Store
from barvault.tables import BARS, REQUESTS, SECURITIES


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar."""
    return Store(spark, data_dir).latest(BARS)


def bars_as_known_at(
    spark: SparkSession, data_dir: str, known_at: datetime = KNOWN_AT
) -> DataFrame:
    """Return the latest version of each bar as of `known_at`."""
    return Store(spark, data_dir).latest(BARS, known_at)


def latest_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name, board and listing dates of all stocks, including delisted ones."""
    return Store(spark, data_dir).latest(SECURITIES)


def securities_as_known_at(
    spark: SparkSession, data_dir: str, known_at: datetime = KNOWN_AT
) -> DataFrame:
    """Return the securities universe as of `known_at`, ignoring later listings and delistings."""
    return Store(spark, data_dir).latest(SECURITIES, known_at)


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the bar for each user request's end date, as of the time of the request."""
    store = Store(spark, data_dir)
    return history.look_up_point_in_time(store.read(REQUESTS), store.read(BARS))


def bars_changed_between(
    spark: SparkSession,
    data_dir: str,
    old_known_at: datetime = KNOWN_AT,
    new_known_at: datetime = KNOWN_LATER,
) -> DataFrame:
    """Find bars that changed between two as-of timestamps, to explain irreproducible results."""
    return history.changed_between(
        Store(spark, data_dir).read(BARS), old_known_at, new_known_at
    )


def bar_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vendor revision of each bar."""
    return history.revision_log(Store(spark, data_dir).read(BARS))


def security_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each stock's names, based on ingestion time."""
    return history.name_periods(Store(spark, data_dir).read(SECURITIES))


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash for every version of each security."""
    return history.fingerprints(Store(spark, data_dir).read(SECURITIES), SECURITIES)


def bar_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion lag and the number of revised bars by event month."""
    return history.arrival_lag(Store(spark, data_dir).read(BARS))


def monthly_known_panel(
    spark: SparkSession,
    data_dir: str,
    first_month: date = PANEL_FIRST_MONTH,
    last_month: date = PANEL_LAST_MONTH,
) -> DataFrame:
    """Build a point-in-time summary of each stock's bars as of the start of each month."""
    return history.monthly_known_panel(
        Store(spark, data_dir).read(BARS), first_month, last_month
    )


def upsert_current_bars(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (KNOWN_AT, KNOWN_LATER),
) -> DataFrame:
    """Load the bars as of the first cutoff, then upsert later versions in batches.

    Returns the final table. `merge_action` shows whether each key was inserted, updated or kept.
    """
    versions = Store(spark, data_dir).read(BARS)
    current = CurrentBars(spark, scratch.create_scratch_folder(spark, "current"))
    ingested_at = F.col("ingested_at")
    for start, end in pairwise([datetime.min, *cutoffs, datetime.max]):
        current.merge(
            versions.filter(
                (ingested_at > timestamp_ntz_literal(start))
                & (ingested_at <= timestamp_ntz_literal(end))
            )
        )
    merge_action = (
        F.when(
            F.col("first_ingested_at") > timestamp_ntz_literal(cutoffs[0]), "inserted"
        )
        .when(ingested_at > timestamp_ntz_literal(cutoffs[0]), "updated")
        .otherwise("kept")
    )
    return current.read().select(*BARS.columns, merge_action.alias("merge_action"))


def compact_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bar history into yearly partitions and return their before/after row counts."""
    store = Store(spark, data_dir)
    compacted_store = Store(spark, scratch.create_scratch_folder(spark, "compacted"))
    maintenance.compact(store, BARS, compacted_store)

    year = F.year("event_date").alias("event_year")
    stats_before = store.read(BARS).groupBy(year).agg(F.count("*").alias("rows_before"))
    agg_exprs = [
        F.count("*").alias("n_rows"),
        F.max("ingested_at").alias("ingested_at"),
    ]
    monthly_masks = build_presence_masks(
        compacted_store.read(BARS), ["symbol"], "event_date", "days", *agg_exprs
    )
    n_keys = F.when(F.col("symbol").isNotNull(), F.bit_count("days")).otherwise(0)
    stats_after = monthly_masks.groupBy(F.year("month").alias("event_year")).agg(
        F.sum("n_rows").alias("rows_after"),
        F.sum(n_keys).alias("n_keys"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return stats_before.join(stats_after, "event_year", "left")
