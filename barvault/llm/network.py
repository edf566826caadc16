"""A two-layer binary classifier, small enough to train on a sample in a single process."""

from dataclasses import dataclass

import numpy as np

from barvault.llm.calibration import sigmoid

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.004
_WEIGHT_DECAY = 0.001


@dataclass(frozen=True)
class Network:
    """A feedforward network with standardized inputs, one ReLU hidden layer and one output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row of features."""
        return self._layers(features)[-1]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean log loss with weight decay, in trainable field order."""
        inputs, hidden, margins = self._layers(features)
        error = (sigmoid(margins) - labels) / len(labels)
        hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_error + _WEIGHT_DECAY * self.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * self.output_weights,
            error.sum(keepdims=True),
        ]

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = (features - self.mean) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train with Adam on random mini-batches. With no training examples, every margin is 0."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    params = [
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), *params)
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, *params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = network.gradients(features[batch], labels[batch])
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(params, gradients, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return network
