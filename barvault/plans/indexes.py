"""Index membership, and research panels built on point-in-time constituents."""

from pyspark.sql import DataFrame, SparkSession

from barvault.market import indexes
from barvault.plans.series import daily_bars_adj
from barvault.sources.store import Store
from barvault.tables import BARS, CONSTITUENTS


def index_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership intervals of each stock in each index."""
    return indexes.membership(Store(spark, data_dir).read(CONSTITUENTS))


def index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions and removals between consecutive snapshots of each index."""
    return indexes.changes(Store(spark, data_dir).read(CONSTITUENTS))


def tradable_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel of index constituents that traded without an ST risk warning."""
    constituents = Store(spark, data_dir).read(CONSTITUENTS)
    return indexes.tradable_universe(daily_bars_adj(spark, data_dir), constituents)


def index_member_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weight daily return and level of each index."""
    store = Store(spark, data_dir)
    return indexes.equal_weight_returns(store.latest(BARS), store.read(CONSTITUENTS))
