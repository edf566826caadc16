"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.scratch import materialize

# `broadcast_if_small` broadcasts DataFrames with up to this many rows.
MAX_BROADCAST_ROWS = 400_000


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join like `left.join(right, key, how)`, without a hot key in `left` overloading one task.

    Spark broadcasts `right` if it is small, and otherwise splits skewed partitions at runtime.
    However, it skips that optimization when the join shares its shuffle with an adjacent operator,
    such as an aggregation on the same key. Also joining on a hash of the key gives the join its
    own shuffles without changing the result. `where` is an additional join condition.
    """
    key_aliases = {name: f"_right_{name}" for name in key}
    # Equal values only produce the same hash if they have the same type.
    right_keys = [
        F.col(key_aliases[name]).try_cast(left.schema[name].dataType) for name in key
    ]
    conditions = [F.xxhash64(*key) == F.xxhash64(*right_keys)]
    conditions += [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast or sort-merge join based on row count.

    Spark cannot reliably estimate the output size of an aggregation or a join. By the time it
    finds the output is small, it has already shuffled the large table on the other side.
    """
    materialized = materialize(df)
    return materialized.hint(
        "broadcast" if materialized.count() <= MAX_BROADCAST_ROWS else "merge"
    )
