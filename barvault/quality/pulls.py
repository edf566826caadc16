"""Pre-load row count reconciliation for feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.operators.joins import splittable_join
from barvault.operators.timeline import with_previous
from barvault.operators.versions import keep_last
from barvault.sources.feeds import ARRIVAL_ORDER, RAW_LISTINGS, Feed, is_stock


def audit_pulls(raw_df: DataFrame, feed: Feed, current_df: DataFrame) -> DataFrame:
    """Count the rows per pull that a load would drop, deduplicate, add, revise or leave unchanged.

    Each pull's last row per key is compared with that of the previous pull, falling back to the
    key's version in `current_df`. `no_beijing` flags listing snapshots with no Beijing stocks.
    """
    is_listing = F.lit(feed is RAW_LISTINGS)
    is_in_scope = is_stock().eqNullSafe(True) if feed is RAW_LISTINGS else F.lit(True)
    row_counts = raw_df.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), F.count_if(~is_in_scope).alias("not_stocks")
    )
    outcomes = (
        _with_previous_content(raw_df.filter(is_in_scope), feed, current_df)
        .groupBy("run_id")
        .agg(
            F.sum("n_rows").alias("n_keyed"),
            F.sum(F.col("n_rows") - 1).alias("repeats"),
            F.count_if(F.col("before").isNull()).alias("new_rows"),
            F.count_if(F.col("before") != F.col("content")).alias("revised_rows"),
            F.count_if(F.col("before") == F.col("content")).alias("unchanged_rows"),
            F.count_if(_is_beijing_listing(feed)).alias("in_beijing"),
        )
    )
    return (
        row_counts.join(outcomes, "run_id", "left")
        .fillna(0)
        .select(
            F.lit(feed.name).alias("feed"),
            *row_counts.columns,
            (F.col("n_rows") - F.col("not_stocks") - F.col("n_keyed")).alias(
                "null_keys"
            ),
            *("repeats", "new_rows", "revised_rows", "unchanged_rows"),
            F.when(is_listing, F.col("in_beijing") == 0).alias("no_beijing"),
        )
    )


def _with_previous_content(
    raw_df: DataFrame, feed: Feed, current_df: DataFrame
) -> DataFrame:
    """Return the last row per pull and key, with its `content` and previous content (`before`)."""
    key = feed.target.key
    content = F.struct(*feed.target.values)
    deduped = keep_last(feed.accepted(raw_df), ["run_id", *key], ARRIVAL_ORDER)
    incoming = deduped.select(
        "run_id", *key, *ARRIVAL_ORDER, "n_rows", content.alias("content")
    )
    lagged = with_previous(incoming, key, "fetched_at", "content", ties=["row_id"])
    stored = current_df.select(*key, content.alias("stored"))
    joined = splittable_join(lagged, stored, key, "left")
    return joined.withColumn("before", F.coalesce("previous", "stored"))


def _is_beijing_listing(feed: Feed) -> Column:
    return (
        F.col("content.exchange_code") == "BJ" if feed is RAW_LISTINGS else F.lit(False)
    )
