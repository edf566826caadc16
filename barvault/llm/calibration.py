"""Calibrate classifier margins into probabilities using held-out labels."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))


def fit_temperature(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float:
    """Return the temperature (margin divisor) that maximizes the likelihood of the label counts.

    Returns 1 if either class has no examples. Labels are smoothed following Platt (1999) to avoid
    overconfidence on small, perfectly separable samples.
    """
    n_positive = positives.sum()
    n_negative = negatives.sum()
    if not n_positive or not n_negative:
        return 1.0
    smoothed_pos = positives * (n_positive + 1) / (n_positive + 2) + negatives / (
        n_negative + 2
    )
    smoothed_neg = positives + negatives - smoothed_pos

    def loss(temperature: float) -> float:
        scaled = margins / temperature
        return smoothed_pos @ np.logaddexp(0, -scaled) + smoothed_neg @ np.logaddexp(
            0, scaled
        )

    return float(min(np.geomspace(0.1, 10, 201), key=loss))
