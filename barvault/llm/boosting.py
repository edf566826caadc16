"""Gradient-boosted trees that are fitted on a small sample and applied as a Spark expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from barvault.llm.calibration import sigmoid

_LEARNING_RATE = 0.4
_LEAF_PENALTY = 1.0
# Minimum split gain, measured as twice the log-likelihood improvement. Rarely reached by chance.
_MIN_GAIN = 6.0


@dataclass(frozen=True)
class Split:
    """A tree node that branches to `low` if the feature is at most `limit`. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int = 24, depth: int = 4
) -> list[Split | float]:
    """Fit trees by Newton boosting on logistic loss. Features are small non-negative integers."""
    rows, counts = np.unique(
        np.column_stack([labels, features]), axis=0, return_counts=True
    )
    labels, features = rows[:, 0], rows[:, 1:]
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        tree, updates = _grow_tree(
            features, counts * residuals, counts * hessians, depth
        )
        margins += updates
        trees.append(tree)
    return trees


def predict_margin(trees: list[Split | float], features: Column) -> Column:
    """Return the ensemble's predicted log-odds for a feature array column."""

    def to_sql(tree: Split | float) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}d"
        condition = f"measured[{tree.feature}] <= {tree.limit}"
        return f"if({condition}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    # Build a SQL string so that hundreds of nodes are sent to the JVM in a single call.
    margin_fn = F.expr(f"measured -> {' + '.join(['0d', *map(to_sql, trees)])}")
    return F.call_function("transform", F.array(features), margin_fn)[0]


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[Split | float, np.ndarray]:
    """Grow a tree recursively and return it with its prediction for each example."""
    split = (
        _find_best_split(features, residuals, hessians)
        if depth and len(residuals)
        else None
    )
    if split is None:
        leaf = float(
            _LEARNING_RATE * residuals.sum() / (hessians.sum() + _LEAF_PENALTY)
        )
        return leaf, np.full(len(residuals), leaf)
    feature, threshold = split
    is_low = features[:, feature] <= threshold
    updates, children = np.empty(len(residuals)), []
    for mask in (is_low, ~is_low):
        child, updates[mask] = _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1
        )
        children.append(child)
    return Split(feature, threshold, *children), updates


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    def score(residual, hessian):
        return residual**2 / (hessian + _LEAF_PENALTY)

    best_split, best_gain = None, _MIN_GAIN
    for feature, values in enumerate(features.T):
        cum_residual = np.cumsum(np.bincount(values, weights=residuals))
        cum_hessian = np.cumsum(np.bincount(values, weights=hessians))
        high_scores = score(
            cum_residual[-1] - cum_residual, cum_hessian[-1] - cum_hessian
        )
        gains = (
            score(cum_residual, cum_hessian)
            + high_scores
            - score(cum_residual[-1], cum_hessian[-1])
        )
        if gains.max() > best_gain:
            best_split = (feature, int(gains.argmax()))
            best_gain = gains.max()
    return best_split
