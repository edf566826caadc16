"""Sources that deliver vendor data to the landing zone on request, for the loader to read."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barvault.functions.times import timestamp_ntz_literal, utc_now
from barvault.ingest.run import Run
from barvault.scratch import materialize, materialized
from barvault.session import run_concurrently
from barvault.sources import files, layout
from barvault.sources.feeds import RAW_INDEX_MEMBERS, Feed
from barvault.sources.file_sets import FileSet, list_files, iter_path_batches
from barvault.sources.landing import LandingZone, read_feed
from barvault.sources.pull_index import PullIndex

FAILURES_SCHEMA = "log_key string, error_text string"
FOOTERS_AT_ONCE = 10_000
_RECEIPT_SCHEMA = "path string, length bigint, modificationTime timestamp"

# Takes a feed name, key and date range; returns vendor rows as strings keyed by raw column name.
Fetch = Callable[
    [str, str, date | None, date | None], Iterable[Mapping[str, str | None]]
]


class Source(ABC):
    """Base class for vendor data sources."""

    @abstractmethod
    def deliver(
        self, feed: Feed, ranges_df: DataFrame, landing: LandingZone, run: Run
    ) -> DataFrame:
        """Land at least the requested `(log_key, start_date, end_date)` ranges of a feed.

        Returns one row per key that could not be fetched, with its `error_text`.
        """

    @abstractmethod
    def index_codes(self, landing: LandingZone) -> DataFrame:
        """Return the `index_code` of each index available from this source."""


class AlreadyLanded(Source):
    """A source whose data is written to the landing zone by an external process."""

    def deliver(
        self, feed: Feed, ranges_df: DataFrame, landing: LandingZone, run: Run
    ) -> DataFrame:
        # Fail fast, or every range would be permanently logged as loaded with no rows.
        if not files.exists(landing.spark, landing.path(feed)):
            raise FileNotFoundError(f"nothing has landed in {landing.path(feed)}")
        return files.create_empty_df(landing.spark, FAILURES_SCHEMA)

    def index_codes(self, landing: LandingZone) -> DataFrame:
        index = PullIndex(landing, RAW_INDEX_MEMBERS)
        index.catch_up()
        return index.keys().toDF("index_code")


class Extracts(Source):
    """A source of bulk extracts at `<folder>/<feed name>.parquet`, which are landed in full."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.name}.parquet"

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's extract in place, to inspect it without ingesting it."""
        return read_feed(self.spark, feed, self.path(feed))

    def land(self, feed: Feed, landing: LandingZone) -> None:
        """Copy a feed's new extract files to the landing zone, preserving extra columns.

        Each processed file is recorded in `receipts` and not read again unless it changes. If any
        new file is missing a required column, no files are landed.
        """
        receipts_path = landing.side_path("receipts", feed)
        extract_path = self.path(feed)
        processed_df = files.read_or_empty(self.spark, receipts_path, _RECEIPT_SCHEMA)
        file_path = F.col("_metadata.file_path")
        files_df = list_files(self.spark, extract_path).select(
            *processed_df.columns, file_path.alias("file")
        )
        with materialized(
            files_df.join(processed_df, processed_df.columns, "anti")
        ) as unprocessed_df:
            if new_files := FileSet(unprocessed_df, file_path):
                sentinel_df = layout.scan_with_sentinels(self.spark, feed, extract_path)
                _, schema = run_concurrently(
                    self.spark,
                    lambda: layout.require_columns_in_every_file(
                        new_files.narrow(sentinel_df), feed
                    ),
                    lambda: self._merged_schema(unprocessed_df),
                )
                extract_df = self.spark.read.schema(schema).parquet(
                    extract_path, recursiveFileLookup=True
                )
                landing.land(feed, new_files.read(extract_df))
                files.append(unprocessed_df.drop("file").write, receipts_path)

    def deliver(
        self, feed: Feed, ranges_df: DataFrame, landing: LandingZone, run: Run
    ) -> DataFrame:
        self.land(feed, landing)
        return files.create_empty_df(self.spark, FAILURES_SCHEMA)

    def index_codes(self, landing: LandingZone) -> DataFrame:
        self.land(RAW_INDEX_MEMBERS, landing)
        return AlreadyLanded().index_codes(landing)

    def _merged_schema(self, files_df: DataFrame) -> StructType:
        """Merge the schemas of the given files, read from their Parquet footers."""
        fields = {}
        for paths in iter_path_batches(files_df, FOOTERS_AT_ONCE):
            batch_df = self.spark.read.parquet(
                *map(files.literally, paths), mergeSchema=True
            )
            for field in batch_df.schema:
                fields.setdefault(field.name.lower(), field)
        return StructType(list(fields.values()))


class VendorApi(Source):
    """A source that calls a vendor API from the executors, one key and date range per request.

    `connect` opens a session and yields its `Fetch` function; it handles authentication, rate
    limiting and retries. At most `sessions` are open concurrently per feed. A key is a canonical
    symbol, an index code or 'ALL'. An exception or a missing response field fails only that key.
    """

    def __init__(
        self,
        connect: Callable[[], AbstractContextManager[Fetch]],
        indexes: Sequence[str] = ("000300.SH", "000905.SH"),
        sessions: int = 4,
    ):
        self.connect = connect
        self.indexes = list(indexes)
        self.sessions = sessions

    def deliver(
        self, feed: Feed, ranges_df: DataFrame, landing: LandingZone, run: Run
    ) -> DataFrame:
        metadata_columns = {
            "row_id": F.monotonically_increasing_id(),
            "index_code": F.col("log_key"),
            "query_date": F.col("end_date"),
            # Use the current time, not the run's, to distinguish a retry from rows already landed.
            "fetched_at": timestamp_ntz_literal(utc_now()),
            "run_id": F.lit(run.run_id),
        }
        fields = [name for name in feed.columns if name not in metadata_columns]
        fields_ddl = ", ".join(f"{name} string" for name in fields)
        schema = f"{FAILURES_SCHEMA}, end_date date, {fields_ddl}"
        requests_df = ranges_df.withColumn("feed", F.lit(feed.name)).repartition(
            self.sessions
        )
        responses_df = requests_df.mapInArrow(
            _make_fetch_task(self.connect, fields), schema
        )
        # Materialize the responses so that later actions do not repeat the API calls.
        with materialized(responses_df.withColumns(metadata_columns)) as responses_df:
            landing.land(
                feed,
                responses_df.filter(F.col("error_text").isNull()).select(*feed.columns),
            )
            errors_by_key = responses_df.dropna(subset="error_text").groupBy("log_key")
            return materialize(
                errors_by_key.agg(F.max("error_text").alias("error_text"))
            )

    def index_codes(self, landing: LandingZone) -> DataFrame:
        return files.create_string_df(landing.spark, "index_code", self.indexes)


def _make_fetch_task(
    connect: Callable[[], AbstractContextManager[Fetch]], fields: Sequence[str]
):
    """Build a `mapInArrow` function that sends a partition's requests over one vendor session."""

    def validate_row(row: Mapping[str, str | None]) -> Mapping[str, str | None]:
        if missing := [name for name in fields if name not in row]:
            raise ValueError(f"the reply lacks the columns: {', '.join(missing)}")
        return row

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_fields = [
            ("log_key", pa.string()),
            ("error_text", pa.string()),
            ("end_date", pa.date32()),
        ]
        schema = pa.schema(
            [*metadata_fields, *[(name, pa.string()) for name in fields]]
        )
        with connect() as fetch:
            for request in (row for batch in batches for row in batch.to_pylist()):
                key, end = request["log_key"], request["end_date"]
                try:
                    rows = fetch(request["feed"], key, request["start_date"], end)
                    records = [
                        {**validate_row(row), "log_key": key, "end_date": end}
                        for row in rows
                    ]
                    response = pa.RecordBatch.from_pylist(records, schema)
                except Exception as error:
                    failure = {
                        "log_key": key,
                        "error_text": str(error) or type(error).__name__,
                    }
                    response = pa.RecordBatch.from_pylist([failure], schema)
                yield response

    return fetch_partition
