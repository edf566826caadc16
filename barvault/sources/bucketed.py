"""Bucketed table copies for research workloads that derive many series from the same rows."""

from pyspark.sql import DataFrame


def save_bucketed_by_symbol(
    df: DataFrame, table_name: str, num_buckets: int, path: str
) -> DataFrame:
    """Save a latest view as a new catalog table at `path`, bucketed by symbol, and return it.

    Each stock's rows are co-located in one sorted file, so per-stock windows and aggregations need
    no shuffle, nor does an as-of join with a table that has the same number of buckets. Buckets
    are not skewed, because a latest view has one row per stock and day. Aim for a few hundred
    megabytes per bucket.
    """
    writer = df.repartition(num_buckets, "symbol").write.bucketBy(num_buckets, "symbol")
    writer.sortBy("symbol", "event_date").saveAsTable(
        table_name, format="parquet", path=str(path)
    )
    # Spark preserves bucketing through a union only for columns not qualified by a table name.
    return df.sparkSession.table(table_name).toDF(*df.columns)
