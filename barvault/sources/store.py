"""The store: a directory of append-only Parquet tables."""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Collection
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from barvault import scratch
from barvault.functions.times import day_literal
from barvault.operators import versions
from barvault.sources import files
from barvault.sources.landing import LandingZone
from barvault.tables import Table, VersionedTable

# Target number of rows per range partition (one sort task) when rewriting a full history.
ROWS_PER_RANGE = 1_000_000


class MissingTable(LookupError):
    """Raised when a table does not exist in the store."""


class Store:
    """Tables stored at `<root>/<name>.parquet`, alongside the landing zone and reports.

    Tables are append-only, and only one application may write to a store at a time. A DataFrame
    is a snapshot of the files present when it was created and does not see later appends.
    """

    def __init__(self, spark: SparkSession, root: str, base: Store | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base
        self.landing = LandingZone(spark, f"{self.root}/landing")
        self.reports_folder = f"{self.root}/reports"
        self._append_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    def branch(self, root: str | None = None) -> Store:
        """Create a zero-copy branch of this store for dry runs and drills.

        The branch reads this store's tables together with its own, and writes only under `root`.
        If `root` is omitted, it uses scratch space that lasts until the session ends.
        """
        return Store(
            self.spark,
            root or scratch.create_scratch_folder(self.spark, "branch"),
            base=self,
        )

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return bool(self._existing_paths(table))

    def read(
        self,
        table: Table,
        *,
        missing_ok: bool = False,
        since: date | None = None,
        until: date | None = None,
        years: Collection[int] | None = None,
    ) -> DataFrame:
        """Read all stored rows, including superseded versions.

        `since`, `until` and `years` filter on event date; other year partitions are pruned before
        file listing. A missing table raises `MissingTable`, or reads as empty if `missing_ok`.
        """
        partition_years = (
            _get_partition_years(since, until, years)
            if _is_partitioned_by_year(table)
            else None
        )
        scans = [
            self._scan(table, path, partition_years)
            for path in self._existing_paths(table)
        ]
        filtered_dfs = [_filter_by_date(df, since, until, years) for df in scans]
        if filtered_dfs:
            return reduce(DataFrame.union, filtered_dfs)
        if missing_ok:
            return files.create_empty_df(self.spark, table.schema)
        raise MissingTable(
            f"the store at {self.root} has no {table.name}; load it first"
        )

    def latest(
        self,
        table: VersionedTable,
        known_at: datetime | None = None,
        *,
        missing_ok: bool = False,
        since: date | None = None,
        until: date | None = None,
    ) -> DataFrame:
        """Return the latest version of each key, as of `known_at` if given.

        `since` and `until` filter on event date and require `event_date` in the table's key.
        """
        if (since or until) and "event_date" not in table.key:
            raise ValueError(f"{table.name} is not keyed by date")
        history_df = self.read(table, missing_ok=missing_ok, since=since, until=until)
        if known_at is None:
            return versions.latest(history_df, table.key)
        return versions.as_known_at(history_df, table.key, known_at)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` without deduplication, creating the table if it does not exist."""
        # Concurrent commits to one directory would share, and delete, its temporary files.
        with self._append_locks[table.name]:
            files.append(self._writer(table, table.conform(df)), self.path(table))

    def append_without_copies(
        self, table: VersionedTable, history_df: DataFrame
    ) -> None:
        """Deduplicate and append the versions in a stored history of any size.

        Duplicates are adjacent in the output sort order, so one sort serves both deduplication
        and the write. The number of range partitions grows with the input to bound their size.
        """
        num_partitions = math.ceil(history_df.count() / ROWS_PER_RANGE)
        with self._append_locks[table.name]:
            partition_cols = (
                {"event_year": F.year("event_date")}
                if self._has_year_folders(table)
                else {}
            )
            sort_cols = [*partition_cols, *table.key, "ingested_at"]
            df = table.conform(history_df).withColumns(partition_cols)
            if num_partitions > int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            ):
                partitioned_df = df.repartitionByRange(num_partitions, *sort_cols)
            else:
                # Without an explicit partition count, Spark coalesces small partitions.
                partitioned_df = df.repartitionByRange(*sort_cols)
            deduplicated_df = versions.latest(
                partitioned_df, sort_cols
            ).sortWithinPartitions(*sort_cols)
            files.append(
                deduplicated_df.write.partitionBy(*partition_cols), self.path(table)
            )

    def _scan(
        self, table: Table, path: str, years: Collection[int] | None
    ) -> DataFrame:
        """Read the files at `path`, pruned to `years` if the data is partitioned by year."""
        reader = self.spark.read.schema(table.schema)
        year_dirs = (
            []
            if years is None
            else files.matching(self.spark, f"{path}/event_year=[0-9]*")
        )
        if not year_dirs:
            return reader.parquet(path)
        selected_dirs = [
            year_dir
            for year_dir in year_dirs
            if int(year_dir.rpartition("=")[2]) in years
        ]
        if not selected_dirs:
            return files.create_empty_df(self.spark, table.schema)
        return reader.option("basePath", path).parquet(
            *map(files.literally, selected_dirs)
        )

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        """Build a writer for evenly sized files, clustering each year by key for data skipping."""
        if not self._has_year_folders(table):
            return df.hint("rebalance").write
        sort_cols = ["event_year", *table.key, "ingested_at"]
        partitioned_df = df.withColumn(
            "event_year", F.year("event_date")
        ).repartitionByRange(*sort_cols)
        return partitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            "event_year"
        )

    def _has_year_folders(self, table: Table) -> bool:
        # Spark cannot read a mix of partition directories and root-level files, so an
        # unpartitioned table stays unpartitioned.
        root_files_glob = f"{self.path(table)}/*.parquet"
        return _is_partitioned_by_year(table) and not files.any_match(
            self.spark, root_files_glob
        )

    def _existing_paths(self, table: Table) -> list[str]:
        base_paths = self.base._existing_paths(table) if self.base else []
        table_path = self.path(table)
        return (
            [*base_paths, table_path]
            if files.exists(self.spark, table_path)
            else base_paths
        )


def _is_partitioned_by_year(table: Table) -> bool:
    return isinstance(table, VersionedTable) and table.yearly


def _get_partition_years(
    since: date | None, until: date | None, years: Collection[int] | None
) -> Collection[int] | None:
    """Return the years that can match all the date filters, or None if no filter is set."""
    if since is None and until is None:
        return years
    year_range = range((since or date.min).year, (until or date.max).year + 1)
    return (
        year_range if years is None else [year for year in years if year in year_range]
    )


def _filter_by_date(
    df: DataFrame, since: date | None, until: date | None, years: Collection[int] | None
) -> DataFrame:
    """Filter on `event_date`, and on `event_year` if present to enable partition pruning."""
    date_col = F.col("event_date")
    year_col = F.col("event_year") if "event_year" in df.columns else F.year(date_col)
    if since is not None:
        df = df.filter((date_col >= day_literal(since)) & (year_col >= since.year))
    if until is not None:
        df = df.filter((date_col <= day_literal(until)) & (year_col <= until.year))
    if years is not None:
        starts = [date(year, 1, 1) for year in sorted(years) if year - 1 not in years]
        ends = [date(year, 12, 31) for year in sorted(years) if year + 1 not in years]
        range_filters = [
            date_col.between(*map(day_literal, bounds))
            for bounds in zip(starts, ends, strict=True)
        ]
        df = df.filter(year_col.isin(*years) & reduce(or_, range_filters, F.lit(False)))
    return df.drop("event_year")
