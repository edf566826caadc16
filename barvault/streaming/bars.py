"""Streaming ingestion of raw bar files into the store."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barvault.functions.times import timestamp_ntz_literal, utc_now
from barvault.operators import versions
from barvault.operators.sieve import BroadcastBloomFilter
from barvault.scratch import materialized
from barvault.session import run_concurrently
from barvault.sources.feeds import ARRIVAL_ORDER, RAW_BARS
from barvault.sources.store import Store
from barvault.streaming.base import KeyedTable, StreamJob
from barvault.tables import BARS


class BarIngest(StreamJob):
    """Appends new and changed bars from a stream of raw bars to a store.

    An out-of-order row must not replace one that was fetched later. The store alone cannot detect
    this, because a fetch with no changes writes no version, so the job tracks each key's latest
    arrival in a separate table.
    """

    inputs = (RAW_BARS,)

    def __init__(
        self, store: Store, job_dir: str, clock: Callable[[], datetime] = utc_now
    ):
        super().__init__(store.spark, job_dir)
        self.store = store
        self.clock = clock
        schema = (
            "symbol string, event_date date, fetched_at timestamp_ntz, row_id bigint"
        )
        year = F.year("event_date")
        self.arrivals = KeyedTable(
            self, "arrivals", schema, BARS.key, ARRIVAL_ORDER, year
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.load)

    def result(self) -> DataFrame:
        return self.store.latest(BARS, missing_ok=True).drop("ingested_at")

    def load(self, raw_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch. Its three writes are idempotent and can run in any order."""
        latest_df = versions.latest(RAW_BARS.accepted(raw_df), BARS.key, ARRIVAL_ORDER)
        with materialized(latest_df) as batch_df:
            stats_df = batch_df.agg(
                F.collect_set(F.year("event_date")), F.min("fetched_at")
            )
            years, min_fetched_at = stats_df.first()
            writes = [lambda: self.store.landing.set_aside(RAW_BARS, raw_df)]
            if years:
                arrivals_df = batch_df.select(*BARS.key, *ARRIVAL_ORDER)
                fresh_df = self._not_overtaken(batch_df, years, min_fetched_at)
                changed_df = self._changed(fresh_df, arrivals_df, years)
                writes.append(lambda: self.store.append(BARS, changed_df))
                writes.append(lambda: self.arrivals.update(arrivals_df, batch_id))
            run_concurrently(self.spark, *writes)

    def _not_overtaken(
        self, batch_df: DataFrame, years: list[int], min_fetched_at: datetime
    ) -> DataFrame:
        # When files arrive in order, predicate pushdown skips reading all earlier arrivals.
        is_recent = F.col("fetched_at") >= timestamp_ntz_literal(min_fetched_at)
        recent_df = self.arrivals.updates(years.__contains__).filter(is_recent)
        latest_df = recent_df.groupBy(*BARS.key).agg(
            F.max(F.struct(*ARRIVAL_ORDER)).alias("rival")
        )
        is_latest = F.col("rival").isNull() | (
            F.struct(*ARRIVAL_ORDER) >= F.col("rival")
        )
        # Use a sort-merge join: arrivals are unbounded, and change detection reuses this shuffle.
        return batch_df.join(latest_df.hint("merge"), list(BARS.key), "left").filter(
            is_latest
        )

    def _changed(
        self, batch_df: DataFrame, keys_df: DataFrame, years: list[int]
    ) -> DataFrame:
        stored_df = self.store.read(BARS, missing_ok=True, years=years)
        # Use a Bloom filter, since joining a large batch would shuffle the whole store. The few
        # false positives have no match in the comparison below.
        current_df = versions.latest(
            BroadcastBloomFilter(keys_df, BARS.key).passed(stored_df), BARS.key
        )
        classified_df = versions.classify_changes(
            batch_df, current_df, BARS.key, BARS.values
        )
        # Version timestamps must strictly increase per key, even if the clock has not advanced.
        min_ingested_at = F.col("stored_at") + F.expr("INTERVAL 1 MICROSECOND")
        changed_df = classified_df.dropna(subset="change_kind")
        return changed_df.withColumn(
            "ingested_at",
            F.greatest(timestamp_ntz_literal(self.clock()), min_ingested_at),
        )
