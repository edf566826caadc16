"""The landing zone, which stores every vendor pull exactly as received."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.functions.times import timestamp_ntz_literal
from barvault.sources import files, layout
from barvault.sources.feeds import ROW_IDENTITY, Feed
from barvault.sources.file_sets import MAX_FOLDERS


def read_feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read feed files with the declared schema. Raise `MissingColumns` if any file lacks a column."""
    df = spark.read.schema(layout.build_sentinel_schema(feed)).parquet(path)
    layout.require_columns_in_every_file(df, feed)
    # Also validate the inferred schema, which covers column types and empty batches.
    feed.require_layout(spark.read.parquet(path))
    return layout.strip_sentinel_metadata(df)


class LandingZone:
    """Pulls under `<root>/source=…/feed=…/fetch_date=…`, and their rejects under `rejected`.

    Nothing here is ever replaced, so the store can always be rebuilt from it.
    """

    def __init__(self, spark: SparkSession, root: str, source: str = "vendor"):
        self.spark = spark
        self.root = root
        self.source = source

    def path(self, feed: Feed) -> str:
        return f"{self.root}/source={self.source}/feed={feed.name}"

    def side_path(self, name: str, feed: Feed) -> str:
        """Return the path of an auxiliary dataset for a feed, such as its rejected rows."""
        return f"{self.root}/{name}/source={self.source}/feed={feed.name}"

    def land(self, feed: Feed, pull_df: DataFrame) -> None:
        """Append the rows of `pull_df` that have not landed yet. An empty pull writes nothing.

        Rows are rebalanced by fetch date, which also splits large partitions. Otherwise each task
        would write a small file to every date partition, and all later loads would list them.
        """
        feed.require_layout(pull_df)
        incoming_df = pull_df.withColumn("fetch_date", F.col("fetched_at").cast("date"))
        if files.exists(self.spark, self.path(feed)):
            (days,) = incoming_df.agg(F.collect_set("fetch_date")).first()
            existing_df = self._landed_on(feed, days)
            incoming_df = incoming_df.join(
                existing_df, list(ROW_IDENTITY), "anti"
            ).select(*incoming_df.columns)
        elif pull_df.isEmpty():
            return
        rebalanced_df = incoming_df.hint("rebalance", "fetch_date")
        files.append(rebalanced_df.write.partitionBy("fetch_date"), self.path(feed))

    def read(
        self, feed: Feed, since: date | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read a feed's rows and `fetch_date` from `since` to `until`, pruning other partitions."""
        has_pulls = files.any_match(self.spark, f"{self.path(feed)}/fetch_date=*")
        df = (
            read_feed(self.spark, feed, self.path(feed))
            if has_pulls
            else self._scan(feed)
        )
        if since is not None:
            df = df.filter(F.col("fetch_date") >= since)
        if until is not None:
            df = df.filter(
                F.col("fetch_date") <= timestamp_ntz_literal(until).cast("date")
            )
            df = df.filter(F.col("fetched_at") <= timestamp_ntz_literal(until))
        return df

    def set_aside(self, feed: Feed, raw_df: DataFrame) -> None:
        """Idempotently quarantine the rows that have an invalid key, with their reject reason."""
        self.file_rejects(feed, feed.rejected(raw_df))

    def file_rejects(self, feed: Feed, rejected_df: DataFrame) -> None:
        """Quarantine rows by `reject_reason`, skipping any written by an earlier attempt."""
        min_fetched_at = rejected_df.agg(F.min("fetched_at")).scalar()
        existing_df = self.rejects(feed).filter(F.col("fetched_at") >= min_fetched_at)
        new_rejects_df = rejected_df.join(existing_df, list(ROW_IDENTITY), "anti")
        writer = new_rejects_df.hint("rebalance").write.partitionBy("reject_reason")
        files.append(writer, self.side_path("rejected", feed))

    def rejects(self, feed: Feed) -> DataFrame:
        """Read a feed's quarantined rows."""
        schema = f"{feed.schema}, reject_reason string"
        return files.read_or_empty(self.spark, self.side_path("rejected", feed), schema)

    def inventory(self, feed: Feed) -> DataFrame:
        """Summarize each pull by fetch date: row count, row ID range, and blank and null counts."""
        string_cols = [
            F.col(name) for name, dtype in feed.columns.items() if dtype == "string"
        ]
        blank_count = sum(column.eqNullSafe("").cast("int") for column in string_cols)
        null_count = sum(column.isNull().cast("int") for column in string_cols)
        by_pull = self.read(feed).groupBy(
            F.lit(feed.name).alias("feed"), "fetch_date", "run_id"
        )
        return by_pull.agg(
            F.count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.sum(blank_count).alias("blank_values"),
            F.sum(null_count).alias("null_values"),
        )

    def _landed_on(self, feed: Feed, days: list[date]) -> DataFrame:
        """Read only the given fetch dates, so a late-arriving pull does not scan newer partitions."""
        if len(days) > MAX_FOLDERS:
            return self._scan(feed).filter(F.col("fetch_date").isin(days))
        folders = files.build_child_globs(
            self.spark, self.path(feed), [f"fetch_date={day}" for day in days]
        )
        return files.read_all(self.spark, folders, feed.schema)

    def _scan(self, feed: Feed) -> DataFrame:
        return files.read_or_empty(
            self.spark, self.path(feed), f"{feed.schema}, fetch_date date"
        )
