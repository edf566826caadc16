"""Exact detection of strongly correlated daily series within a group."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.operators.joins import splittable_join
from barvault.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Results within this relative tolerance are recomputed, as rounding error could change the outcome.
_NUMERICAL_TOLERANCE = 1e-7


def correlation_links(
    members: DataFrame,
    series: DataFrame,
    min_days: int,
    min_correlation: float,
    block_size: int,
) -> DataFrame:
    """Return edges `(group, node, other)` with the same connectivity as all correlated pairs.

    `members` has `(group, node)`, and `series` has one `value` per `(node, day)`. Two members of a
    group are correlated if their Pearson correlation over at least `min_days` common days is at
    least `min_correlation`.

    Every pair must be compared, but pairs are never materialized as rows. Each group is split into
    blocks of about `block_size` series, and each task multiplies two blocks as matrices. A task
    returns only a spanning forest of its correlated pairs, with at most one edge per series.
    """
    member_series = series.join(members.select("node").distinct(), "node", "semi")
    points = F.collect_list(F.struct(F.unix_date("day").alias("day"), "value")).alias(
        "points"
    )
    is_eligible = (
        (F.count("*") >= min_days) & (F.min("value") < F.max("value"))
    ).alias("can_link")
    vectors = (
        member_series.groupBy("node")
        .agg(points, is_eligible)
        .filter("can_link")
        .drop("can_link")
    )
    vectors = materialize(vectors)

    candidates = splittable_join(members, vectors, ["node"])
    block_counts = candidates.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    blocked = splittable_join(candidates, block_counts, ["group"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    tiled = blocked.withColumn("partner", other_block).select(
        "group",
        "node",
        "points",
        "block",
        F.least("block", "partner").alias("row_block"),
        F.greatest("block", "partner").alias("column_block"),
    )
    return tiled.groupBy("group", "row_block", "column_block").applyInArrow(
        lambda tile: _build_spanning_forest(tile, min_days, min_correlation),
        members.select(
            "group", "node", F.col("node").alias("other")
        ).schema.toNullable(),
    )


def _build_spanning_forest(
    tile: pa.Table, min_days: int, min_correlation: float
) -> pa.Table:
    """Link each series in a tile to the representative of its connected component."""
    values = _as_matrix(tile["points"].combine_chunks())
    block_ids = tile["block"].to_numpy()
    row_idx = np.flatnonzero(block_ids == tile["row_block"][0].as_py())
    col_idx = np.flatnonzero(block_ids == tile["column_block"][0].as_py())
    is_correlated = _correlation_mask(
        values[row_idx], values[col_idx], min_days, min_correlation
    )
    adjacency = np.zeros((len(block_ids), len(block_ids)), dtype=bool)
    adjacency[np.ix_(row_idx, col_idx)] = is_correlated
    representative = tile["node"].take(_label_components(adjacency | adjacency.T))
    return pa.table(
        {"group": tile["group"], "node": tile["node"], "other": representative}
    )


def _as_matrix(series: pa.ListArray) -> np.ndarray:
    """Build a matrix with one row per series, one column per day and NaN for missing values."""
    points = series.flatten()
    days, col_idx = np.unique(points.field("day").to_numpy(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[row_idx, col_idx] = points.field("value").to_numpy()
    return matrix


def _correlation_mask(
    left: np.ndarray, right: np.ndarray, min_days: int, threshold: float
) -> np.ndarray:
    """Return a mask of the `left` and `right` row pairs correlated over their common days."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    n_days = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    n_sum_xx = n_days * ((x * x) @ has_y.T)
    n_sum_yy = n_days * (has_x @ (y * y).T)
    scaled_var_x = n_sum_xx - sum_x**2
    scaled_var_y = n_sum_yy - sum_y**2
    with np.errstate(invalid="ignore", divide="ignore"):
        correlation = (n_days * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )

    nearly_constant = (scaled_var_x <= _NUMERICAL_TOLERANCE * n_sum_xx) | (
        scaled_var_y <= _NUMERICAL_TOLERANCE * n_sum_yy
    )
    needs_recompute = nearly_constant | (
        np.abs(correlation - threshold) <= _NUMERICAL_TOLERANCE
    )
    for i, j in np.argwhere(needs_recompute & (n_days >= min_days)):
        correlation[i, j] = _stable_correlation(left[i], right[j])
    return (n_days >= min_days) & (correlation >= threshold)


def _stable_correlation(x: np.ndarray, y: np.ndarray) -> float:
    common = ~(np.isnan(x) | np.isnan(y))
    x, y = x[common], y[common]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start] if labels[start] < 0 else [], dtype=int)
        while frontier.size:
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
