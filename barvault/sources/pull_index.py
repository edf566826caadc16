"""A data-skipping index of landed files, so that a load opens only the relevant ones."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.operators.joins import splittable_join
from barvault.scratch import ScratchTables, materialize
from barvault.session import run_concurrently
from barvault.sources import feeds, files, layout
from barvault.sources.feeds import Feed
from barvault.sources.file_sets import FileSet, list_files
from barvault.sources.landing import LandingZone

DAYS_AT_ONCE = 128

_SPAN = "struct<log_key string, first_day date, last_day date>"
_SCHEMA = f"file string, last_day date, spans array<{_SPAN}>"

# The key and date expressions used to look up each feed's rows. Keys match those in the ledger.
_ASKED_BY = {
    feeds.RAW_CALENDAR: ("'ALL'", "event_date"),
    feeds.RAW_LISTINGS: ("'ALL'", "cast(fetched_at AS date)"),
    feeds.RAW_BARS: ("symbol", "event_date"),
    feeds.RAW_FACTORS: ("symbol", "event_date"),
    feeds.RAW_INDEX_MEMBERS: ("index_code", "query_date"),
}


@dataclass(frozen=True)
class PullLookupResult:
    """The `rows` of the candidate files for a lookup, and the `years` of the matching date ranges."""

    rows: DataFrame
    years: list[int]


class PullIndex:
    """An index with one row per landed file of a feed, holding min and max dates per key and year.

    Each file is indexed once, on discovery, regardless of its writer or fetch date. Files are
    discovered and selected with joins, so their names are never collected to the driver. Discovery
    lists all folders in batches, while reads list only the relevant folders.
    """

    def __init__(self, landing: LandingZone, feed: Feed):
        self.spark = landing.spark
        self.landing = landing
        self.feed = feed
        self.path = landing.side_path("index", feed)
        # Use relative paths so that the index stays valid when the store is moved.
        self._name = F.substring_index("_metadata.file_path", f"/feed={feed.name}/", -1)

    def catch_up(self) -> None:
        """Index new files after validating their columns and quarantining their rejected rows.

        Fetch dates are processed in batches of `DAYS_AT_ONCE`, oldest first, so Spark never holds
        the file listing of an entire feed and an interrupted run resumes where it stopped.
        """
        root = self.landing.path(self.feed)
        indexed_df = self._entries()
        for batch_glob in files.build_batched_globs(
            self.spark, root, "fetch_date=", DAYS_AT_ONCE
        ):
            listing_df = list_files(self.spark, batch_glob).select(
                self._name.alias("file")
            )
            with ScratchTables() as scratch:
                if new_files := FileSet(
                    scratch.table(listing_df.join(indexed_df, "file", "anti")),
                    self._name,
                ):
                    self._index(new_files, scratch)

    def keys(self) -> DataFrame:
        """Return every indexed `log_key`, including duplicates."""
        return self._entries().select(F.explode("spans.log_key").alias("log_key"))

    def answer(
        self,
        ranges_df: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> PullLookupResult:
        """Look up the indexed files that overlap the ranges `(log_key, start_date, end_date)`.

        Files match regardless of when they landed. The result is readable only while the table of
        files written by `materialize_fn` exists.
        """
        min_start_date = ranges_df.agg(F.min("start_date")).scalar()
        candidates_df = self._entries().filter(F.col("last_day") >= min_start_date)
        spans_df = candidates_df.select("file", F.inline("spans"))
        overlaps = F.expr("first_day <= end_date AND last_day >= start_date")
        matched_df = splittable_join(spans_df, ranges_df, ["log_key"], "semi", overlaps)
        matched_df = materialize_fn(
            matched_df.select("file", F.year("first_day").alias("year")).distinct()
        )
        matched_files, (years,) = run_concurrently(
            self.spark,
            lambda: FileSet(matched_df, self._name),
            matched_df.agg(F.collect_set("year")).first,
        )
        if not matched_files:
            return PullLookupResult(
                files.create_empty_df(self.spark, self.feed.schema), []
            )
        return PullLookupResult(
            layout.strip_sentinel_metadata(
                matched_files.read(self._landed(matched_files))
            ),
            years,
        )

    def _index(self, new_files: FileSet, scratch: ScratchTables) -> None:
        landed_df = self._landed(new_files).withColumn("file", self._name)
        _, summary_df = run_concurrently(
            self.spark,
            lambda: layout.require_columns_in_every_file(
                new_files.narrow(landed_df), self.feed
            ),
            lambda: scratch.table(
                self._examine(layout.strip_sentinel_metadata(new_files.read(landed_df)))
            ),
        )
        rejected_df = summary_df.dropna(subset="rejected").select("rejected.*")
        self.landing.file_rejects(self.feed, rejected_df)
        span = F.expr("if(log_key IS NULL, NULL, struct(log_key, first_day, last_day))")
        # Index empty files too, or they would be rediscovered as new on every run.
        by_file = summary_df.unionByName(
            new_files.names, allowMissingColumns=True
        ).groupBy("file")
        entries_df = by_file.agg(
            F.max("last_day").alias("last_day"), F.collect_set(span).alias("spans")
        )
        files.append(entries_df.write, self.path)

    def _examine(self, df: DataFrame) -> DataFrame:
        """Parse keys once, aggregating valid rows into date ranges and keeping rejected rows intact."""
        key_col, date_col = map(F.expr, _ASKED_BY[self.feed])
        rejected_row = F.when(
            self._is_reject(), F.struct(*self.feed.columns, "reject_reason")
        )
        grouped = self.feed.keyed(df).groupBy(
            "file",
            key_col.alias("log_key"),
            F.year(date_col).alias("year"),
            rejected_row.alias("rejected"),
        )
        return grouped.agg(
            F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
        )

    def _is_reject(self) -> Column:
        has_invalid_key = F.col("reject_reason").isNotNull()
        return (
            has_invalid_key & feeds.is_stock()
            if self.feed is feeds.RAW_LISTINGS
            else has_invalid_key
        )

    def _entries(self) -> DataFrame:
        return files.read_or_empty(self.spark, self.path, _SCHEMA)

    def _landed(self, file_set: FileSet) -> DataFrame:
        folders = file_set.folders_in(self.landing.path(self.feed))
        return layout.scan_with_sentinels(self.spark, self.feed, *folders)
