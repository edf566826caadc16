"""Exact, deterministic k-means clustering of embeddings.

Lloyd's algorithm runs in integer arithmetic, so results do not depend on partitioning or summation
order. The vectors are written once, with their `va_file` approximations, and are never shuffled.
Each iteration is one scan that returns only a sum per centroid and dimension.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.batches import flat, run_starts
from barvault.llm.va_file import (
    CentroidSearch,
    Grid,
    component_limit,
    fit_grid,
    find_nearest_centroids,
)
from barvault.scratch import ScratchTables
from barvault.sources import files

# Every task holds all centroids, plus as many of their lookup tables as fit.
MAX_CENTROID_BYTES = 64 << 20
MAX_TABLE_BYTES = 128 << 20
_BOUNDS_AT_ONCE = 1 << 16
# Small centroid blocks allow longer slices, which amortize the cost of rebuilding lookup tables.
_REBUILT_CENTROIDS = 16
_MEMBER_SCHEMA = "vec_id long, cluster int, distance long, n_contenders int"


@dataclass(frozen=True)
class Clustering:
    """A clustering result: the integer `centroids`, one per row, and a DataFrame of `members`.

    A member has `vec_id`, `cluster`, its squared `distance` from that centroid, and `n_contenders`,
    the number of candidate centroids that could not be pruned using its approximation alone.
    """

    centroids: np.ndarray
    members: DataFrame

    def inertias(self) -> list[int]:
        """Return the sum of squared distances for each cluster, or 0 for an empty cluster."""
        exact_sum = F.sum(F.col("distance").cast("decimal(38, 0)"))
        sums = dict(self.members.groupBy("cluster").agg(exact_sum).collect())
        return [int(sums.get(cluster, 0)) for cluster in range(len(self.centroids))]


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int,
    n_clusters: int,
    rounds: int,
    seed: int = 0,
    scale: float = 256,
    bits: int = 6,
) -> Clustering:
    """Cluster the rows of `embeddings` (`vec_id`, `embedding`) by squared Euclidean distance.

    Each component x is quantized to floor(`scale` * x). The initial centroids are the vectors with
    the smallest SHA-256 of `<seed>:<vec_id>`, in that order. Each round assigns every vector to its
    nearest centroid (the first on ties) and updates each non-empty cluster's centroid to the floor
    of its mean. A final assignment follows the last round. `bits` is the size of a component's
    approximation, and only affects how many full vectors a search needs.

    A vector is dropped if it is null, does not match `dimensions`, or has a null or non-finite
    component. Components are clamped to `component_limit` so that distances fit in a long.
    Duplicate rows and ids count separately; during initialization, null ids sort last and equal
    ids are ordered by vector. Too few vectors result in fewer centroids, and empty input results
    in none. Other columns are ignored.
    """
    _check_sizes(n_clusters, dimensions, bits)
    points = _quantize_embeddings(embeddings, dimensions, scale)
    return _refine_centroids(
        points, _init_centroids(points, n_clusters, dimensions, seed), rounds, bits
    )


def assign_embeddings(
    embeddings: DataFrame,
    centroids: np.ndarray,
    rounds: int = 0,
    scale: float = 256,
    bits: int = 6,
) -> Clustering:
    """Assign `embeddings` to the nearest of the `centroids` from an earlier `Clustering`.

    Use this to label a new crawl with the previous crawl's clusters. With `rounds`, the centroids
    are first refined further, as if the earlier run had continued. `scale` must match that run.
    Edge cases are handled as in `cluster_embeddings`. Without vectors, the centroids are unchanged.
    """
    centroids = np.asarray(centroids, dtype=np.int64)
    n_clusters, dimensions = centroids.shape
    _check_sizes(n_clusters, dimensions, bits)
    if np.abs(centroids).max() > component_limit(dimensions):
        raise ValueError("a centroid has a component beyond component_limit")
    points = _quantize_embeddings(embeddings, dimensions, scale)
    if points.isEmpty():
        return Clustering(
            centroids, files.create_empty_df(points.sparkSession, _MEMBER_SCHEMA)
        )
    return _refine_centroids(points, centroids, rounds, bits)


def _check_sizes(n_clusters: int, dimensions: int, bits: int) -> None:
    if n_clusters < 1 or dimensions < 1 or not 1 <= bits <= 8:
        raise ValueError(
            "n_clusters and dimensions must be positive, and bits from 1 to 8"
        )
    if 8 * n_clusters * dimensions > MAX_CENTROID_BYTES:
        raise ValueError(
            "so many centroids would not fit a task beside their lookup tables"
        )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, rounds: int, bits: int
) -> Clustering:
    """Run up to `rounds` iterations, stopping early on convergence, then assign the points."""
    if not len(centroids):
        return Clustering(
            centroids, files.create_empty_df(points.sparkSession, _MEMBER_SCHEMA)
        )
    grid = fit_grid(
        points, centroids.shape[1], bits, np.median(centroids, axis=0).astype(np.int64)
    )
    with ScratchTables() as scratch:
        encode = partial(_with_cells, grid=grid)
        encoded = points.mapInArrow(
            encode, "vec_id long, vector array<int>, cells binary, norm long"
        )
        encoded = scratch.table(encoded)
        for _ in range(rounds):
            previous, centroids = centroids, _update_centroids(encoded, grid, centroids)
            if np.array_equal(previous, centroids):
                break
        assign = partial(_build_member_batches, grid=grid, centroids=centroids)
        return Clustering(
            centroids, scratch.result(encoded.mapInArrow(assign, _MEMBER_SCHEMA))
        )


def _quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    limit = float(component_limit(dimensions))

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    def quantize(value: Column) -> Column:
        return F.floor(
            F.least(F.greatest(scale * value, F.lit(-limit)), F.lit(limit))
        ).cast("int")

    valid = embeddings.filter(
        (F.size(values) == dimensions) & F.forall(values, is_finite)
    )
    vector = F.transform(values, quantize).alias("vector")
    return valid.select(F.col("vec_id").cast("long"), vector)


def _init_centroids(
    points: DataFrame, n_clusters: int, dimensions: int, seed: int
) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sampled = (
        points.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(n_clusters)
        .toArrow()
    )
    return flat(sampled["vector"]).reshape(-1, dimensions).astype(np.int64)


def _update_centroids(
    encoded: DataFrame, grid: Grid, centroids: np.ndarray
) -> np.ndarray:
    """Run one iteration. Map-side aggregation keeps large clusters from skewing the shuffle."""
    sum_partition = partial(_compute_cluster_sums, grid=grid, centroids=centroids)
    partial_sums = encoded.drop("vec_id").mapInArrow(
        sum_partition, "slot long, total long"
    )
    sums = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    totals.flat[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def _extract_vectors(
    rows: pa.RecordBatch, grid: Grid, indices: np.ndarray | None = None
) -> np.ndarray:
    vectors = rows["vector"] if indices is None else rows["vector"].take(indices)
    return flat(vectors).reshape(-1, len(grid.edges)).astype(np.int64)


def _with_cells(
    batches: Iterable[pa.RecordBatch], grid: Grid
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _extract_vectors(batch, grid)
        with_cells = batch.append_column("cells", grid.encode(vectors))
        yield with_cells.append_column("norm", pa.array(grid.norms(vectors)))


def _assign_clusters(
    batches: Iterable[pa.RecordBatch], grid: Grid, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of a partition with each vector's cluster and number of candidate centroids.

    If the lookup tables do not all fit in a task, they are rebuilt for each slice, block by block.
    """
    if len(centroids) * grid.table_bytes <= MAX_TABLE_BYTES:
        block_size = len(centroids)
    else:
        block_size = max(
            min(MAX_TABLE_BYTES // grid.table_bytes, _REBUILT_CENTROIDS), 1
        )
    slice_size = max(_BOUNDS_AT_ONCE // block_size, 256)
    get_block = lru_cache(1)(
        lambda offset: CentroidSearch(grid, centroids[offset : offset + block_size])
    )
    for batch in batches:
        for start in range(0, len(batch), slice_size):
            rows = batch.slice(start, slice_size)
            cells = grid.decode(rows["cells"])
            norms = rows["norm"].to_numpy()
            blocks = map(get_block, range(0, len(centroids), block_size))
            yield rows, *find_nearest_centroids(
                blocks, cells, norms, partial(_extract_vectors, rows, grid)
            )


def _compute_cluster_sums(
    batches: Iterable[pa.RecordBatch], grid: Grid, centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero entries of a matrix whose rows hold each cluster's vector sum and count."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for rows, clusters, _ in _assign_clusters(batches, grid, centroids):
        order = np.argsort(clusters)
        starts = run_starts(clusters[order])
        totals[clusters[order[starts]], :-1] += np.add.reduceat(
            _extract_vectors(rows, grid, order), starts
        )
        totals[:, -1] += np.bincount(clusters, minlength=len(totals))
    nonzero_slots = np.flatnonzero(totals)
    yield pa.record_batch(
        {"slot": nonzero_slots, "total": totals.ravel()[nonzero_slots]}
    )


def _build_member_batches(
    batches: Iterable[pa.RecordBatch], grid: Grid, centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for rows, clusters, n_candidates in _assign_clusters(batches, grid, centroids):
        yield pa.record_batch(
            {
                "vec_id": rows["vec_id"],
                "cluster": clusters.astype(np.int32),
                "distance": np.square(
                    _extract_vectors(rows, grid) - centroids[clusters]
                ).sum(axis=1),
                "n_contenders": n_candidates.astype(np.int32),
            }
        )
