"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from barvault.session import bind_to_session
from barvault.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder in the shared checkpoint directory, to be deleted when Spark exits."""
    return _create_temporary_folder(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics for planning later joins.
    """
    return ScratchTables().result(rows)


class ScratchTables(ExitStack):
    """Intermediate tables that are deleted at the end of a `with` block, or when Spark exits.

    If `session` is given, DataFrames are computed with its configuration and read back in their
    original session.
    """

    def __init__(self, session: SparkSession | None = None):
        super().__init__()
        self._session = session

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to a table that is deleted when the `with` block exits."""
        folder = _create_temporary_folder(rows.sparkSession, "table")
        self.callback(folder.remove)
        return self._written(rows, folder.path)

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to a table that outlives the `with` block."""
        return self._written(rows, create_scratch_folder(rows.sparkSession, "table"))

    def _written(self, rows: DataFrame, path: str) -> DataFrame:
        bound_df = bind_to_session(rows, self._session) if self._session else rows
        bound_df.write.mode("append").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a single DataFrame for the duration of a `with` block."""
    with ScratchTables() as scratch:
        yield scratch.table(rows)


def _create_temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_checkpoint_folder(spark), f"barvault-{purpose}")


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barvault-"))
    return sc.getCheckpointDir()
