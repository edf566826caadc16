"""Generic profiling checks for versioned tables and feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.operators.versions import latest
from barvault.sources.feeds import Feed
from barvault.tables import VersionedTable


def statistics(history: DataFrame, table: VersionedTable) -> DataFrame:
    """Profile a table in a single pass over its latest view.

    Returns one row with `n_rows`, the event date range, `duplicate_keys` (which must be 0), a
    `nulls` map of null counts by column, and the number of stored `versions`.
    """
    # Matches the latest view's sort order, so detecting duplicate keys needs no extra sort.
    window = Window.partitionBy(*table.key).orderBy(F.desc("ingested_at"))
    latest_df = latest(history, table.key).withColumn(
        "_repeats", F.row_number().over(window) == 2
    )
    null_counts = F.array(*[F.count_if(F.isnull(name)) for name in table.content])
    stats = latest_df.agg(
        F.count("*").alias("n_rows"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
        F.count_if("_repeats").alias("duplicate_keys"),
        F.map_from_arrays(F.lit(table.content), null_counts).alias("nulls"),
    )
    return stats.withColumns(
        {
            "table_name": F.lit(table.name),
            "nulls": F.map_filter("nulls", lambda _, count: count > 0),
            "versions": history.agg(F.count("*")).scalar(),
        }
    )


def exact_duplicates(history: DataFrame, table: VersionedTable) -> DataFrame:
    """Count history rows with duplicate content per symbol, excluding the first occurrence.

    This includes both duplicate writes and values that were revised and later reverted.
    """
    symbol = F.col("symbol") if "symbol" in table.columns else F.lit("ALL")
    duplicates = history.groupBy(*table.content).count().filter(F.col("count") > 1)
    by_symbol = duplicates.groupBy(
        F.lit(table.name).alias("table_name"), symbol.alias("symbol")
    )
    return by_symbol.agg(F.sum(F.col("count") - 1).alias("surplus_rows"))


def duplicate_keys(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return keys duplicated within a pull, with their row and distinct content counts."""
    table = feed.target
    content_counts = feed.accepted(raw_df).groupBy("run_id", *table.content).count()
    by_key = content_counts.groupBy(
        F.lit(feed.name).alias("feed"), "run_id", *table.key
    )
    key_counts = by_key.agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_contents")
    )
    return key_counts.filter(F.col("n_rows") > 1)


def count_rejects(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count rows with invalid keys by pull and reason, with the first row ID for debugging."""
    feed_name = F.lit(feed.name).alias("feed")
    grouped = feed.rejected(raw_df).groupBy(feed_name, "run_id", "reject_reason")
    return grouped.agg(
        F.count("*").alias("n_rows"), F.min("row_id").alias("first_row_id")
    )


def estimate_feed_cardinality(
    raw_df: DataFrame, feed: Feed, precision: int = 15
) -> DataFrame:
    """Estimate a feed's distinct symbol and key counts per fetch day and overall ('ALL').

    The HyperLogLog sketches have `2 ** precision` registers, for a standard error of 0.6% by
    default. Daily sketches are merged for the overall estimate, so the feed is scanned once.
    """
    fetch_day = F.col("fetched_at").cast("date").cast("string").alias("fetch_day")
    accepted = feed.accepted(raw_df)
    daily_sketches = accepted.groupBy(fetch_day).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("symbol", precision).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64(*feed.target.key), precision).alias("keys"),
    )
    merged_sketches = daily_sketches.agg(
        F.lit("ALL").alias("fetch_day"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("symbols").alias("symbols"),
        F.hll_union_agg("keys").alias("keys"),
    )
    return daily_sketches.union(merged_sketches).select(
        "fetch_day",
        "n_rows",
        F.hll_sketch_estimate("symbols").alias("approx_symbols"),
        F.hll_sketch_estimate("keys").alias("approx_keys"),
    )
