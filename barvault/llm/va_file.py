"""Nearest-centroid search using a vector-approximation file (VA-file).

The method is from Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998). Each dimension is quantized into a few
cells, and a vector is approximated by its cell indices. This gives lower and upper bounds on its
distance to any centroid, so the full vector is needed only when the nearest intervals overlap.

In high dimensions, most of an interval's width comes from uncertainty in the vector's magnitude,
which is the same for all centroids. Each approximation therefore also stores the vector's exact
*norm*, its squared distance from the grid center, and a second pair of tables bounds each
centroid's residual (squared distance minus norm). The residual bounds are tight for centroids near
the center, and the standard bounds for centroids near the vector.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.llm.batches import flat

# Histogram bins have unit width up to this magnitude, then grow geometrically.
_UNIT_BIN_LIMIT = 256
_BINS_PER_DOUBLING = 32
_MAX_DISTANCE = np.iinfo(np.int64).max

# Returns the full vectors for the given row indices.
VectorFetcher = Callable[[np.ndarray], np.ndarray]


def component_limit(dimensions: int) -> int:
    """Return the largest component magnitude for which all squared distances fit in 63 bits."""
    return math.isqrt(((1 << 63) - 1) // dimensions) // 2


@dataclass(frozen=True)
class Grid:
    """Integer quantization grid. Cell c of dimension d covers `[edges[d, c], edges[d, c + 1])`."""

    edges: np.ndarray
    bits: int

    @property
    def middle(self) -> np.ndarray:
        """The reference point for norms: the lower edge of each dimension's middle cell."""
        return self.edges[:, 1 << self.bits - 1]

    @property
    def table_bytes(self) -> int:
        """The size of one centroid's lookup tables: four 8-byte bounds per dimension and cell."""
        return 32 * len(self.edges) << self.bits

    def norms(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance from `middle`."""
        return np.square(vectors - self.middle).sum(axis=1)

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Quantize each vector to cell indices, packed into `bits` bits per dimension."""
        cells = np.empty(vectors.shape, dtype=np.uint8)
        for axis, edges in enumerate(self.edges):
            cells[:, axis] = np.searchsorted(
                edges[1:-1], vectors[:, axis], side="right"
            )
        cell_bits = np.unpackbits(
            cells[:, :, None], axis=2, count=self.bits, bitorder="little"
        )
        packed = np.packbits(
            cell_bits.reshape(len(vectors), len(self.edges) * self.bits), axis=1
        )
        return pa.array(map(bytes, packed), pa.binary())

    def decode(self, packed: pa.Array) -> np.ndarray:
        """Unpack the output of `encode` into cell indices, one row per vector."""
        data = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.uint8).reshape(
            len(packed), -1
        )
        cell_bits = np.unpackbits(data, axis=1, count=len(self.edges) * self.bits)
        by_axis = cell_bits.reshape(len(packed), len(self.edges), self.bits)
        return np.packbits(by_axis, axis=2, bitorder="little")[:, :, 0]


def fit_grid(
    points: DataFrame, dimensions: int, bits: int, origin: np.ndarray | int = 0
) -> Grid:
    """Fit a grid to per-dimension histograms of the integer `vector` column of non-empty `points`.

    Cells get equal shares of the square root of the density. Equal-frequency binning would make the
    outer cells, which contribute most to a squared distance, far too wide. Histogram resolution is
    highest around `origin`, which should lie within the data.
    """
    limit = component_limit(dimensions)
    bins = _bin_edges(2 * limit)

    def build_histogram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(dimensions * len(bins), dtype=np.int64)
        for batch in batches:
            offsets = (
                flat(batch["vector"]).reshape(-1, dimensions).astype(np.int64) - origin
            )
            bin_indices = np.searchsorted(bins, offsets, side="right") - 1
            slots = bin_indices + np.arange(dimensions) * len(bins)
            counts += np.bincount(slots.ravel(), minlength=len(counts))
        used_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": used_slots, "n": counts[used_slots]})

    partial_counts = points.select("vector").mapInArrow(
        build_histogram, "slot long, n long"
    )
    histogram = (
        partial_counts.groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("slot")
    )
    axes, used_bins = np.divmod(histogram["slot"].to_numpy(), len(bins))
    weights = np.sqrt(
        histogram["n"].to_numpy() * np.diff(bins)[used_bins].astype(float)
    )
    edges = np.empty((dimensions, (1 << bits) + 1), dtype=np.int64)
    for axis in range(dimensions):
        axis_bins = used_bins[axes == axis]
        cum_weights = np.cumsum(weights[axes == axis])
        thresholds = np.linspace(0, cum_weights[-1], 1 << bits, endpoint=False)
        edges[axis] = bins[
            np.append(
                axis_bins[np.searchsorted(cum_weights, thresholds, "right")],
                axis_bins[-1] + 1,
            )
        ]
    return Grid(np.clip(edges.T + origin, -limit, limit + 1).T, bits)


class CentroidSearch:
    """Lookup tables of lower and upper distance bounds between grid cells and centroids."""

    def __init__(self, grid: Grid, centroids: np.ndarray):
        self.centroids = centroids
        cell_min = grid.edges[:, :-1]
        cell_max = np.maximum(grid.edges[:, 1:] - 1, cell_min)
        min_offset, max_offset = (
            ends[:, :, None] - centroids.T[:, None, :] for ends in (cell_min, cell_max)
        )
        min_dist = np.maximum(np.maximum(min_offset, -max_offset), 0)
        max_dist = np.maximum(np.abs(min_offset), np.abs(max_offset))
        # Squared distance minus norm is linear in each component, so its extrema are at cell edges.
        residuals = [
            offsets**2 - np.square(ends - grid.middle[:, None])[:, :, None]
            for offsets, ends in ((min_offset, cell_min), (max_offset, cell_max))
        ]
        tables = np.dstack(
            [min_dist**2, max_dist**2, np.minimum(*residuals), np.maximum(*residuals)]
        )
        sums_fit_int32 = np.abs(tables).max(axis=(1, 2)).sum() <= np.iinfo(np.int32).max
        self._tables = tables.astype(np.int32) if sums_fit_int32 else tables

    def intervals(
        self, cells: np.ndarray, norms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the squared distance for each vector and centroid."""
        sums = np.zeros((len(cells), self._tables.shape[2]), dtype=self._tables.dtype)
        for table, cell in zip(self._tables, cells.T, strict=True):
            sums += table[cell]
        (min_dist, max_dist, min_residual, max_residual), norms = (
            np.hsplit(sums, 4),
            norms[:, None],
        )
        # Compare without the norm, since adding it to a loose bound could overflow.
        lower = norms + np.maximum(min_dist - norms, min_residual)
        return lower, norms + np.minimum(max_dist - norms, max_residual)

    def nearest(
        self, cells: np.ndarray, norms: np.ndarray, fetch: VectorFetcher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `find_nearest_centroids` on this block of centroids only."""
        return find_nearest_centroids([self], cells, norms, fetch)


def find_nearest_centroids(
    blocks: Iterable[CentroidSearch],
    cells: np.ndarray,
    norms: np.ndarray,
    fetch: VectorFetcher,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index (lowest on ties) and its candidate count.

    Centroids are indexed consecutively across `blocks`, which are processed one at a time: each
    vector's best match so far is carried into the next block as an extra interval. `fetch` is only
    asked for vectors with more than one candidate.
    """
    best_indices = np.zeros(len(cells), int)
    n_candidates = np.ones(len(cells), int)
    n_seen = 0
    best_centroids = np.zeros(cells.shape, dtype=np.int64)
    best_lower = best_upper = np.full(len(cells), _MAX_DISTANCE)
    for block in blocks:
        lower, upper = block.intervals(cells, norms)
        lower = np.column_stack([best_lower, lower])
        upper = np.column_stack([best_upper, upper])
        is_candidate = lower <= upper.min(axis=1, keepdims=True)
        n_extra_candidates = is_candidate.sum(axis=1) - 1
        ambiguous = np.flatnonzero(n_extra_candidates)
        vectors = fetch(ambiguous)
        is_candidate = is_candidate[ambiguous]
        distances = np.full(is_candidate.shape, _MAX_DISTANCE)
        for candidate in np.flatnonzero(is_candidate.any(axis=0)):
            rows = np.flatnonzero(is_candidate[:, candidate])
            centroid = (
                block.centroids[candidate - 1]
                if candidate
                else best_centroids[ambiguous[rows]]
            )
            distances[rows, candidate] = np.square(vectors[rows] - centroid).sum(axis=1)
        lower[ambiguous] = upper[ambiguous] = distances
        best = upper.argmin(axis=1)
        best_lower = lower.min(axis=1)
        best_upper = upper.min(axis=1)
        improved = np.flatnonzero(best)
        best_indices[improved], best_centroids[improved] = (
            n_seen + best[improved] - 1,
            block.centroids[best[improved] - 1],
        )
        n_candidates += n_extra_candidates
        n_seen += len(block.centroids)
    return best_indices, n_candidates


def _bin_edges(limit: int) -> np.ndarray:
    n_log_bins = math.ceil(_BINS_PER_DOUBLING * math.log2(limit / _UNIT_BIN_LIMIT))
    log_edges = np.geomspace(_UNIT_BIN_LIMIT, limit, n_log_bins, endpoint=False).astype(
        np.int64
    )
    magnitudes = np.concatenate([np.arange(_UNIT_BIN_LIMIT), log_edges])
    return np.unique(np.concatenate([[-limit], -magnitudes, magnitudes, [limit + 1]]))
