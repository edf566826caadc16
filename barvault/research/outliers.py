"""Outlier detection on daily returns using iterative sigma clipping per stock."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from barvault.market.prices import returns

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prevents floating-point error from producing outliers in a constant series.
_TOLERANCE = 1e-12


def find_sigma_clipped_outliers(bars: DataFrame, n_sigma: float = 4.0) -> DataFrame:
    """Find returns removed by iterative sigma clipping, with the pass number in `round_no`.

    Each pass drops returns more than `n_sigma` standard deviations from the mean of the remaining
    returns. A stock has at most one return per day, so all its passes run in one task and the
    table is shuffled once, regardless of the number of passes.
    """

    def find_outliers(group: pa.Table) -> pa.Table:
        pass_numbers = _compute_clipping_passes(group["ret"].to_numpy(), n_sigma)
        return group.append_column("round_no", pa.array(pass_numbers)).filter(
            pass_numbers > 0
        )

    by_symbol = returns(bars).select("symbol", "event_date", "ret").groupBy("symbol")
    return by_symbol.applyInArrow(
        find_outliers, "symbol string, event_date date, ret double, round_no int"
    )


def _compute_clipping_passes(values: np.ndarray, n_sigma: float) -> np.ndarray:
    """Return the 1-based pass in which each value is removed, or 0 for inliers."""
    pass_numbers = np.zeros(len(values), dtype=np.int32)
    inlier_indices = np.arange(len(values))
    while len(inlier_indices) >= 2:
        sample = values[inlier_indices]
        is_outlier = (
            np.abs(sample - sample.mean()) > n_sigma * sample.std(ddof=1) + _TOLERANCE
        )
        if not is_outlier.any():
            break
        pass_numbers[inlier_indices[is_outlier]] = pass_numbers.max() + 1
        inlier_indices = inlier_indices[~is_outlier]
    return pass_numbers
