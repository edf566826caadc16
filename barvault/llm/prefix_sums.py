"""Compute global running totals without moving the table into a single partition."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barvault.llm.batches import offsets
from barvault.scratch import materialize

_ADDED_COLUMNS = ["part", "rows_before", "size_before"]


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add `rows_before` and `size_before`: the count and total `size` of all preceding rows.

    Rows are range-partitioned on `order_by` and summed within each partition. Each partition is
    then offset by the totals of the preceding ones. Only these totals, one row per partition, are
    collected to the driver. Ties in `order_by` are ordered arbitrarily.

    Range boundaries are sampled, so `materialize_fn` fixes the partitions before they are used.
    """
    # The input partition id breaks ties and, unlike a random salt, is stable across retries.
    partitioned = df.withColumn("part", F.spark_partition_id()).repartitionByRange(
        *order_by, "part"
    )
    schema = StructType(
        [*df.schema, *(StructField(name, LongType()) for name in _ADDED_COLUMNS)]
    )
    local_sums = materialize_fn(
        partitioned.sortWithinPartitions(*order_by)
        .drop("part")
        .mapInArrow(_partition_prefix_sums, schema.toNullable())
    )
    totals = sorted(
        local_sums.groupBy("part").agg(F.count("*"), F.sum("size")).collect()
    )
    partition_offsets = zip(
        [partition_id for partition_id, _, _ in totals],
        accumulate((count for _, count, _ in totals), initial=0),
        accumulate((size for _, _, size in totals), initial=0),
        strict=False,
    )
    columns = np.array(list(partition_offsets), dtype=np.int64).reshape(-1, 3).T
    partition_offsets = df.sparkSession.createDataFrame(
        pa.table(list(columns), names=["part", "row_shift", "size_shift"])
    )
    return local_sums.join(F.broadcast(partition_offsets), "part").select(
        *df.columns,
        (F.col("rows_before") + F.col("row_shift")).alias("rows_before"),
        (F.col("size_before") + F.col("size_shift")).alias("size_before"),
    )


def _partition_prefix_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    n_rows = 0
    total = 0
    for batch in batches:
        sums = total + offsets(batch["size"].to_numpy())
        new_columns = [
            np.full(len(batch), partition_id),
            n_rows + np.arange(len(batch)),
            sums[:-1],
        ]
        yield pa.record_batch(
            [*batch.columns, *new_columns], names=[*batch.schema.names, *_ADDED_COLUMNS]
        )
        n_rows, total = n_rows + len(batch), sums[-1]
