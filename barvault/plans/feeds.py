"""Plans for landing, parsing and profiling vendor feeds before they are loaded."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barvault import scratch
from barvault.functions import symbols
from barvault.ingest import changes, ledger, worklist
from barvault.ingest.delivery import Extracts
from barvault.ingest.loader import SYMBOL_FEEDS
from barvault.operators.versions import keep_last
from barvault.plans.coverage import backfill_worklist
from barvault.plans.defaults import REQUEST_END
from barvault.quality import master_data, profile, pulls
from barvault.session import run_concurrently
from barvault.sources.feeds import ARRIVAL_ORDER, FEEDS, RAW_BARS, RAW_LISTINGS, Feed
from barvault.sources.landing import LandingZone
from barvault.sources.store import Store
from barvault.tables import BARS, REQUESTS, SECURITIES

log = logging.getLogger(__name__)

# The vendor column reported as `value_text` for each dataset.
_HEADLINE_FIELDS = {
    ledger.DAILY_BARS: "close_price",
    ledger.ADJUST_FACTORS: "back_adjust_factor",
}


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five feeds unmodified to the landing zone and return its inventory of pulls."""
    extracts = Extracts(spark, data_dir)
    landing = LandingZone(spark, scratch.create_scratch_folder(spark, "landing"))

    def land_feed(feed: Feed) -> DataFrame:
        extracts.land(feed, landing)
        return landing.inventory(feed)

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(land_feed, feed) for feed in FEEDS]),
    )


def scan_raw(spark: SparkSession, data_dir: str, end: date = REQUEST_END) -> DataFrame:
    """Return the raw bar and factor rows that fall within the backfill worklist's ranges."""
    worklist_df = backfill_worklist(spark, data_dir, end=end)

    def scan_dataset(dataset: str) -> DataFrame:
        feed = SYMBOL_FEEDS[dataset]
        keyed = feed.keyed(Extracts(spark, data_dir).read(feed))
        return worklist.join_to_ranges(
            keyed, worklist_df.filter(F.col("dataset") == dataset)
        ).select(
            "dataset",
            "row_id",
            "symbol",
            "event_date",
            "start_date",
            "end_date",
            "code",
            F.col(_HEADLINE_FIELDS[dataset]).alias("value_text"),
        )

    return reduce(DataFrame.union, map(scan_dataset, SYMBOL_FEEDS))


def conform_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bar feed to the store schema. Flag rows with invalid keys and warn with a count."""
    typed = RAW_BARS.typed(Extracts(spark, data_dir).read(RAW_BARS))
    observation = Observation()
    observed = typed.observe(observation, F.count("reject_reason").alias("rejected"))
    batch = scratch.materialize(
        observed.select("row_id", *BARS.content, "reject_reason")
    )
    if rejected_count := observation.get["rejected"]:
        log.warning("%d rows of %s have no valid key", rejected_count, RAW_BARS.name)
    return batch


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with invalid keys by feed, pull and reject reason."""
    extracts = Extracts(spark, data_dir)
    counts = [profile.count_rejects(extracts.read(feed), feed) for feed in FEEDS]
    return reduce(DataFrame.union, counts)


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pull's rows by load outcome in a dry run, and warn about skipped rows."""
    extracts = Extracts(spark, data_dir)
    store = Store(spark, data_dir)

    def audit_feed(feed: Feed) -> DataFrame:
        current = store.latest(feed.target, missing_ok=True)
        counts = scratch.materialize(
            pulls.audit_pulls(extracts.read(feed), feed, current)
        )
        skipped_counts = counts.agg(F.sum("null_keys"), F.sum("repeats")).first()
        changes.warn_skipped_rows(feed.name, *skipped_counts)
        return counts

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(audit_feed, feed) for feed in FEEDS]),
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars by key within each pull, keeping the row that arrived last."""
    accepted = RAW_BARS.accepted(Extracts(spark, data_dir).read(RAW_BARS))
    deduplicated = keep_last(accepted, ["run_id", *BARS.key], ARRIVAL_ORDER)
    rows_dropped = (F.col("n_rows") - 1).alias("rows_dropped")
    return deduplicated.select("run_id", "row_id", *BARS.content, rows_dropped)


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical symbol or the reject reason for each user request."""
    normalized = worklist.normalize_requests(Store(spark, data_dir).read(REQUESTS))
    return normalized.select("request_id", "symbol", "reject_reason")


def enrich_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the symbol, bare code, exchange, board and vendor code for each bar feed row."""
    symbol = F.col("symbol")
    raw = Extracts(spark, data_dir).read(RAW_BARS)
    return raw.withColumn("symbol", symbols.normalize_symbol(F.col("code"))).select(
        "row_id",
        symbol,
        symbols.bare_code(symbol).alias("bare_code"),
        symbols.exchange_code(symbol).alias("exchange_code"),
        symbols.board(symbol).alias("board"),
        symbols.vendor_code(symbol).alias("vendor_code"),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bar and factor keys that are duplicated within a single pull."""
    extracts = Extracts(spark, data_dir)
    duplicates = [
        profile.duplicate_keys(extracts.read(feed), feed)
        for feed in SYMBOL_FEEDS.values()
    ]
    return reduce(DataFrame.union, duplicates)


def dropped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored securities that are missing from the vendor's latest snapshot."""
    securities = Store(spark, data_dir).latest(SECURITIES)
    return master_data.find_dropped_listings(
        securities, Extracts(spark, data_dir).read(RAW_LISTINGS)
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stocks and bars in the feed, per fetch date and overall."""
    return profile.estimate_feed_cardinality(
        Extracts(spark, data_dir).read(RAW_BARS), RAW_BARS
    )
