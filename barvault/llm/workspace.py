"""Scratch storage for operators that make multiple passes over a corpus."""

from pyspark.sql import SparkSession

from barvault.scratch import ScratchTables
from barvault.session import create_isolated_session

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def workspace(spark: SparkSession) -> ScratchTables:
    """Return a context manager for scratch tables in the shared checkpoint directory.

    Once a step is checkpointed, its shuffle files are no longer needed, even after executor loss.
    Steps therefore run in an isolated session that cleans them up immediately, so peak disk usage
    is that of the largest step rather than the sum of all steps. The config of `spark` is unchanged.
    """
    return ScratchTables(create_isolated_session(spark, _SHUFFLE_CLEANUP_CONF))
