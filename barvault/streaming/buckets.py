"""Hash bucketing of a job's tables by symbol, so a micro-batch reads only relevant partitions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.sources import files
from barvault.streaming.base import StreamJob

DEFAULT_BUCKETS = 4


class SymbolBuckets:
    """Hash buckets for a job's tables. Choose `count` for a few gigabytes per bucket per year.

    The count is part of the storage layout, so it is recorded in a marker file on first use and
    read back when the job resumes. Passing a different count raises `ValueError`.
    """

    def __init__(self, job: StreamJob, count: int | None = None):
        if count is not None and count < 1:
            raise ValueError("there must be at least one bucket")
        markers = files.matching(job.spark, f"{files.literally(job.folder)}/buckets=*")
        self.count = (
            int(markers[0].rpartition("=")[2]) if markers else count or DEFAULT_BUCKETS
        )
        if count not in (None, self.count):
            raise ValueError(
                f"{job.folder} was written with {self.count} buckets, not {count}"
            )
        if not markers:
            files.touch(job.spark, f"{job.folder}/buckets={self.count}")

    def of_symbol(self) -> Column:
        """Return the partition expression for tables with few rows per stock: the bucket ID."""
        return F.pmod(F.hash("symbol"), F.lit(self.count))

    def of_day(self) -> Column:
        """Return the partition expression for daily tables: one ID per year and bucket."""
        return F.year("event_date") * self.count + self.of_symbol()

    def first_years(self, stocks_df: DataFrame) -> dict[int, int | None]:
        """Map each bucket in `stocks_df` to the year of its earliest `since` date."""
        return dict(
            stocks_df.groupBy(self.of_symbol()).agg(F.year(F.min("since"))).collect()
        )

    def reached(self, first_years: Mapping[int, int | None]) -> Callable[[int], bool]:
        """Build a filter for daily table partitions in or after their bucket's first year."""

        def is_affected(partition_id: int) -> bool:
            year, bucket = divmod(partition_id, self.count)
            return first_years.get(bucket) is not None and year >= first_years[bucket]

        return is_affected
