"""Top-N selection and global ranking."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def first_per_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first row per key. Spark applies the limit both before and after the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_ranked(
    df: DataFrame, order_by: Sequence[Column], count: int, into: str
) -> DataFrame:
    """Return the first `count` rows by ascending `order_by`, with a leading 1-based rank column.

    Each partition contributes only its own top `count` rows, which avoids a global sort.
    """
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_rows = df.orderBy(*order_by).limit(count)
    sorted_entries = top_rows.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    numbered = sorted_entries.select(F.posexplode("entries").alias("position", "entry"))
    return numbered.select((F.col("position") + 1).alias(into), "entry.row.*")


def with_rank(df: DataFrame, order_by: Sequence[Column], into: str) -> DataFrame:
    """Add a global 1-based row number by `order_by`, without moving all rows to one partition.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        partitioned.withColumn(into, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(into, _ROW_BITS).cast("int")
    row_index = F.col(into) % (1 << _ROW_BITS)
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    return numbered.withColumn(into, F.lit(list(offsets))[partition_id] + row_index)
