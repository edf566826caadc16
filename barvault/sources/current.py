"""A current-state bars table with one row per key, for readers that need no version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.sources.deltas import DeltaFolder
from barvault.tables import BARS

_SCHEMA = f"{BARS.schema}, first_ingested_at timestamp_ntz"


class CurrentBars:
    """The latest version of each bar. `first_ingested_at` records when its key was first stored.

    Each merge is atomic and writes only the keys in its batch, partitioned by year. The resulting
    deltas are merged on read, and a year that accumulates many of them is compacted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.deltas = DeltaFolder(spark, root, _SCHEMA, F.year("event_date"), _newest)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return _newest(self.deltas.read())

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert `batch_df`, keeping the latest version of each key.

        A batch may contain duplicate keys. Merges are idempotent and order-independent.
        """
        versions_df = BARS.conform(batch_df).withColumn(
            "first_ingested_at", F.col("ingested_at")
        )
        self.deltas.append(_newest(versions_df))


def _newest(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy(*BARS.key).agg(
        *[F.max_by(name, "ingested_at").alias(name) for name in BARS.values],
        F.max("ingested_at").alias("ingested_at"),
        F.min("first_ingested_at").alias("first_ingested_at"),
    )
    return latest_df.select(*BARS.columns, "first_ingested_at")
