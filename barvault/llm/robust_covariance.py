"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

Implements the concentration step of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999), with robust initialization and ridge regularization, as in
Boudt et al., "The Minimum Regularized Covariance Determinant Estimator" (2020).

Input rows have a `group` column and a `point` array. Each estimate has `group`, `n_points`,
`centre` and `precision` (the inverse scatter matrix in row-major order). Estimates are never
collected to the driver.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.operators.joins import splittable_join
from barvault.scratch import ScratchTables

_NORMAL_INTERQUARTILE_RANGE = 1.349
_BINS_PER_UNIT = 8
_SHELLS_PER_DOUBLING = 8
_LOG_DETERMINANT_TOLERANCE = 0.003


def fit_mcd(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Fit an MCD estimate for each group on the most concentrated `support` fraction of its points.

    A ridge of one is added to every variance, so scale each coordinate such that a difference of
    one is insignificant. Constant coordinates and single-point groups need no special handling.

    Concentration steps repeat for each group until its determinant stops decreasing. Convergence
    is guaranteed because the ridge bounds the determinant below by one.
    """
    with ScratchTables() as scratch:
        active, converged = scratch.table(_init_estimates(points, dimensions)), []
        while not (converged and active.isEmpty()):
            estimates = scratch.table(
                _run_concentration_step(points, active, dimensions, support)
            )
            converged.append(estimates.filter("is_settled"))
            active = estimates.filter("NOT is_settled")
        estimates = reduce(DataFrame.union, converged)
        return scratch.result(
            estimates.select("group", "n_points", "centre", "precision")
        )


def shrink_estimates(
    hierarchies: DataFrame, estimates: DataFrame, half_weight_points: float
) -> DataFrame:
    """Return the leaf's shrunk `centre` and `precision` for each root-to-leaf `groups` array.

    Each estimate is shrunk towards its parent's shrunk estimate. Its own weight is
    n^2 / (n^2 + `half_weight_points`^2), so tiny groups, which may contain only outliers, get
    almost no weight, while large groups barely change. Shrinkage uses precision rather than scatter
    matrices: the ridge bounds them, so a noisy small group cannot inflate the resulting covariance.
    """

    def shrink_to_parent(parent: Column, child: Column) -> Column:
        weight = 1 / (1 + (half_weight_points / child["n_points"]) ** 2)
        for field in ("centre", "precision"):
            shrunk = F.zip_with(
                parent[field], child[field], lambda a, b: a + weight * (b - a)
            )
            child = child.withField(field, shrunk)
        return child

    levels = hierarchies.select(
        "groups", F.posexplode("groups").alias("depth", "group")
    )
    path = F.sort_array(
        F.collect_list(F.struct("depth", "n_points", "centre", "precision"))
    )
    level_estimates = splittable_join(levels, estimates, ["group"])
    paths = level_estimates.groupBy("groups").agg(path.alias("all"))
    shrunk = paths.select(
        "groups", F.aggregate("all", F.col("all")[0], shrink_to_parent).alias("last")
    )
    return shrunk.select("groups", "last.centre", "last.precision")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance between `point` and `centre`."""
    terms = [
        f"{1 + (i != j)} * precision[{i * dimensions + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def chi_square_quantile(share: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance covering `share` of a Gaussian."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF from the series for the lower incomplete gamma function."""
    half = value / 2
    shapes = (dof / 2 + k for k in range(1000))
    return sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes)


def _init_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialize estimates with medians and IQR-based variances from per-coordinate histograms."""
    midpoint = (
        (F.floor(_BINS_PER_UNIT * F.col("value")) + 0.5) / _BINS_PER_UNIT
    ).alias("middle")
    values = points.select("group", F.posexplode("point").alias("axis", "value"))
    axis_window = Window.partitionBy("group", "axis")
    cdf = F.sum("count").over(axis_window.orderBy("middle")) / F.sum("count").over(
        axis_window
    )
    q1, median, q3 = (
        F.expr(f"min(if(share >= {q}d, middle, NULL))") for q in (0.25, 0.5, 0.75)
    )
    inverse_variance = 1 / (1 + ((q3 - q1) / _NORMAL_INTERQUARTILE_RANGE) ** 2)
    group_stats = (
        values.groupBy("group", "axis", midpoint)
        .count()
        .withColumn("share", cdf)
        .groupBy("group", "axis")
        .agg(median.alias("median"), inverse_variance.alias("weight"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "median", "weight"))).alias(
                "axes"
            )
        )
    )
    indices = product(range(dimensions), repeat=2)
    return group_stats.select(
        "group",
        F.col("axes.median").alias("centre"),
        _array_expr(f"axes[{i}].weight" if i == j else "0d" for i, j in indices).alias(
            "precision"
        ),
        F.lit(math.inf).alias("log_determinant"),
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit each group on the `support` fraction of points closest to its current estimate.

    A single pass aggregates moments into narrow distance bins. The closest bins are included in
    full and the boundary bin in part, so even a huge group has only a few hundred rows to sort.
    """
    axes = range(dimensions)
    moments = {f"m{i}": f"point[{i}]" for i in axes} | {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    distance_bin = F.floor(
        _SHELLS_PER_DOUBLING * F.log2(1 + squared_distance(dimensions))
    )
    binned_moments = (
        splittable_join(points, estimates, ["group"])
        .groupBy(
            "group",
            F.col("log_determinant").alias("before"),
            distance_bin.alias("shell"),
        )
        .agg(
            F.count("*").alias("n"),
            *[F.expr(f"sum({x}) AS {m}") for m, x in moments.items()],
        )
    )
    window = Window.partitionBy("group")
    n_remaining = (
        support * F.sum("n").over(window)
        - F.sum("n").over(window.orderBy("shell"))
        + F.col("n")
    )
    bin_weight = F.least(n_remaining / F.col("n"), F.lit(1.0))
    means = (
        binned_moments.withColumns(
            {"part": bin_weight, "n_points": F.sum("n").over(window)}
        )
        .filter("part > 0")
        .groupBy("group", "before", "n_points")
        .agg(*[F.expr(f"sum(part * {m}) / sum(part * n) AS {m}") for m in moments])
    )
    # Consistency correction: using only the closest points underestimates a Gaussian's covariance.
    correction = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    scatter = _array_expr(
        f"{correction}d * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {int(i == j)}"
        for i, j in product(axes, axes)
    )
    inverted = means.withColumn("inverse", _invert_matrix(scatter, dimensions))
    improvement = F.col("before") - F.col("inverse.log_determinant")
    return inverted.select(
        "group",
        "n_points",
        _array_expr(f"m{i}" for i in axes).alias("centre"),
        F.col("inverse.cells").alias("precision"),
        "inverse.log_determinant",
        (improvement < _LOG_DETERMINANT_TOLERANCE).alias("is_settled"),
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return a positive definite matrix's inverse (`cells`) and `log_determinant` as a struct."""

    def make_state(cells: Column, log_determinant: Column) -> Column:
        return F.struct(cells.alias("cells"), log_determinant.alias("log_determinant"))

    def eliminate(acc: Column, k: Column) -> Column:
        cells = acc["cells"]
        pivot = cells[k * size + k]

        def update_cell(cell: Column, index: Column) -> Column:
            row = F.floor(index / size).cast("int")
            column = index % size
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, cell / pivot)
                .when(column == k, -cell / pivot)
                .otherwise(
                    cell - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        return make_state(
            F.transform(cells, update_cell), acc["log_determinant"] + F.log(pivot)
        )

    return F.aggregate(
        F.lit(list(range(size))), make_state(matrix, F.lit(0.0)), eliminate
    )


def _array_expr(elements) -> Column:
    return F.expr(f"array({', '.join(elements)})")
