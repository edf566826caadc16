"""Shared streaming components: file sources, checkpoints and keyed output tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barvault.operators.versions import latest
from barvault.session import create_isolated_session
from barvault.sources import layout
from barvault.sources.deltas import DeltaFolder
from barvault.tables import Table

# By default, Spark silently skips files over a week older than the newest it has seen.
_ANY_AGE = "3650000d"


def read_file_stream(
    spark: SparkSession, table: Table, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir` in bounded micro-batches.

    Files are read regardless of age. A file with a missing column fails its batch before any of
    that batch is written, with an error naming the file and the column.
    """
    reader = spark.readStream.schema(layout.build_sentinel_schema(table)).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_ANY_AGE,
        recursiveFileLookup=True,
    )
    return layout.fail_on_missing_columns(reader.parquet(str(input_dir)), table)


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and data under `job_dir`, on shared storage.

    It runs in an isolated session, so its `settings` do not affect the caller's queries.
    """

    inputs: tuple[Table, ...]

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        settings: Mapping[str, str | int] | None = None,
    ):
        self.spark = create_isolated_session(spark, settings or {})
        self.folder = str(job_dir).rstrip("/")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink, given one stream per table in `inputs`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the latest micro-batch."""

    def start(
        self, *input_dirs: str, every: str | None = None, files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Start or resume the query, reading one directory per table in `inputs`.

        `every` is a trigger interval such as '1 minute'. If it is omitted, the query processes
        all available data and stops.
        """
        streams = [
            read_file_stream(self.spark, table, input_dir, files_per_batch)
            for table, input_dir in zip(self.inputs, input_dirs, strict=True)
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()


class KeyedTable:
    """A merge-on-read table: upserts are appended, and reads take the latest row per key.

    A micro-batch writes only the rows it changes and can read only the partitions it needs.
    Retries are idempotent: a retried batch appends the same rows, which are deduplicated on read.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        part: Column | int = 0,
    ):
        self.key = list(key)
        self.order = [*order_by, "batch_id"]
        path = f"{job.folder}/{name}"
        schema = f"{schema}, batch_id bigint"
        self.deltas = DeltaFolder(job.spark, path, schema, F.lit(part), self._newest)

    def update(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key, superseding stored rows unless they rank higher by `order`."""
        self.deltas.append(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def updates(
        self, partition_filter: Callable[[int], bool] = lambda part: True
    ) -> DataFrame:
        """Read the partitions matching `partition_filter`, including superseded rows."""
        return self.deltas.read(partition_filter)

    def current(self, updates_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key from `updates_df`, or from all updates by default."""
        return self._newest(self.updates() if updates_df is None else updates_df).drop(
            "batch_id"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest(df, self.key, self.order)
