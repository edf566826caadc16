"""Streaming monitors for the ingestion ledger and the bar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barvault.functions.price_limits import is_breach
from barvault.functions.times import hour_start
from barvault.ingest import ledger
from barvault.market import limits
from barvault.market.calendar import number_trading_days
from barvault.scratch import materialize
from barvault.sources import files
from barvault.sources.feeds import RAW_BARS
from barvault.streaming.base import KeyedTable, StreamJob
from barvault.tables import LEDGER

# A bar that is fetched more than this many days after its trade date is a backfill.
BACKFILL_DAYS = 7

# Every micro-batch commits every state partition, and the partition count is fixed on first start.
# Stateful jobs therefore set it to suit their state size rather than the session's shuffles.
_STATE_PARTITIONS = "spark.sql.shuffle.partitions"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CoverageMonitor(StreamJob):
    """Tracks each key's loaded date range and failure status from a stream of ledger rows.

    Duplicates are dropped however late they arrive, so the state store retains every distinct row.
    State is kept off-heap in RocksDB, with one partition per core by default.
    """

    inputs = (LEDGER,)

    def __init__(
        self, spark: SparkSession, job_dir: str, state_partitions: int | None = None
    ):
        num_partitions = state_partitions or spark.sparkContext.defaultParallelism
        super().__init__(
            spark,
            job_dir,
            {_STATE_PARTITIONS: num_partitions, **_ROCKSDB_STATE_SETTINGS},
        )
        schema = (
            "dataset string, log_key string, covered_start date, covered_end date, "
            "ok_ranges bigint, failed_ranges bigint, last_run_at timestamp_ntz, is_failing boolean"
        )
        self.keys = KeyedTable(self, "coverage", schema, ledger.KEY_COLUMNS)

    def writer(self, ledger_df: DataFrame) -> DataStreamWriter:
        succeeded = ledger.succeeded()
        failed = ledger.failed()
        last_failed_at = F.max(F.when(failed, F.col("ingested_at")))
        grouped = ledger_df.dropDuplicates().groupBy(*ledger.KEY_COLUMNS)
        coverage_df = grouped.agg(
            F.min(F.when(succeeded, F.col("start_date"))).alias("covered_start"),
            F.max(F.when(succeeded, F.col("end_date"))).alias("covered_end"),
            F.count_if(succeeded).alias("ok_ranges"),
            F.count_if(failed).alias("failed_ranges"),
            F.max("ingested_at").alias("last_run_at"),
            last_failed_at.eqNullSafe(F.max("ingested_at")).alias("is_failing"),
        )
        return coverage_df.writeStream.outputMode("update").foreachBatch(
            self.keys.update
        )

    def result(self) -> DataFrame:
        return self.keys.current()


class FeedHealthMonitor(StreamJob):
    """Aggregates row counts, rejects and staleness by fetch hour from a stream of raw bars."""

    inputs = (RAW_BARS,)

    def __init__(self, spark: SparkSession, job_dir: str):
        # A few partitions suffice: rows are partially aggregated before the shuffle, and the
        # state holds one row per hour.
        super().__init__(spark, job_dir, {_STATE_PARTITIONS: 4})
        schema = (
            "hour_start timestamp_ntz, n_rows bigint, bad_symbols bigint, bad_dates bigint, "
            "null_closes bigint, backfilled_rows bigint, newest_event_date date"
        )
        self.hours = KeyedTable(self, "hours", schema, ["hour_start"])

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        reject_reason = F.col("reject_reason")
        is_accepted = reject_reason.isNull()
        lag_days = F.datediff(F.col("fetched_at").cast("date"), "event_date")
        fetch_hour = hour_start(F.col("fetched_at")).alias("hour_start")
        typed_df = RAW_BARS.typed(raw_df)
        hourly_df = typed_df.groupBy(fetch_hour).agg(
            F.count("*").alias("n_rows"),
            F.count_if(reject_reason == "bad_symbol").alias("bad_symbols"),
            F.count_if(reject_reason == "bad_date").alias("bad_dates"),
            F.count_if(is_accepted & F.col("close_price").isNull()).alias(
                "null_closes"
            ),
            F.count_if(is_accepted & (lag_days > BACKFILL_DAYS)).alias(
                "backfilled_rows"
            ),
            F.max(F.when(is_accepted, F.col("event_date"))).alias("newest_event_date"),
        )
        return hourly_df.writeStream.outputMode("update").foreachBatch(
            self.hours.update
        )

    def result(self) -> DataFrame:
        return self.hours.current()


class LimitAlerts(StreamJob):
    """Emits an alert for each streamed raw bar that closes outside its price limits.

    Each row is checked independently against the securities and calendar passed at construction.
    The job is stateless, and Spark's file sink appends each alert exactly once.
    """

    inputs = (RAW_BARS,)

    SCHEMA = (
        "row_id bigint, symbol string, event_date date, fetched_at timestamp_ntz, "
        "close_price double, limit_up double, limit_down double, direction string"
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        securities: DataFrame,
        calendar: DataFrame,
    ):
        super().__init__(spark, job_dir)
        self.path = f"{self.folder}/alerts"
        self.days = materialize(number_trading_days(calendar))
        self.listings = materialize(limits.listings(securities, self.days))

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        bars_df = limits.with_listing_day(
            RAW_BARS.accepted(raw_df), self.listings, self.days
        )
        direction = F.when(F.col("close_price") > F.col("limit_up"), "up").otherwise(
            "down"
        )
        breaches_df = limits.with_limits(bars_df).filter(is_breach())
        alerts_df = breaches_df.select(
            "row_id",
            "symbol",
            "event_date",
            "fetched_at",
            "close_price",
            "limit_up",
            "limit_down",
            direction.alias("direction"),
        )
        return alerts_df.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return files.read_or_empty(self.spark, self.path, self.SCHEMA)
