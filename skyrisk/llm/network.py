"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 64
TRAINING_STEPS = 2000
BATCH_SIZE = 128
LEARNING_RATE = 3e-3
WEIGHT_DECAY = 1e-3
# Every Nth example of each class is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 5

_TEMPERATURES = np.geomspace(0.1, 20, 200)
# Clip inputs at this many standard deviations so that no single feature dominates a prediction.
_INPUT_LIMIT = 6


@dataclass(frozen=True)
class NeuralNetwork:
    """A network with standardised inputs, a ReLU layer, and one logit divided by `temperature`."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def standardise(self, features: np.ndarray) -> np.ndarray:
        """Standardise and clip the features for the first layer."""
        return np.clip(
            (features - self.centre) / self.spread, -_INPUT_LIMIT, _INPUT_LIMIT
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.weights, self.standardise(features))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> NeuralNetwork:
    """Fit a network to 0/1 labels. If either class is missing, it predicts the smoothed prior."""
    n_features = features.shape[1]
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        prior = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        weights = (np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), prior)
        return NeuralNetwork(np.zeros(n_features), np.ones(n_features), weights)

    features = features.astype(np.float64)
    held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        held_out[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    network = NeuralNetwork(features.mean(axis=0), features.std(axis=0) + 1e-3, ())
    weights = _optimize_with_adam(
        network.standardise(features[~held_out]), labels[~held_out], seed
    )
    network = replace(network, weights=weights)
    temperature = calibrate_temperature(
        network.logits(features[held_out]), labels[held_out]
    )
    return replace(network, temperature=temperature)


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no labels.

    Uses Platt's label smoothing, as perfectly separated logits would otherwise drive it toward 0.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the gradients of the mean cross-entropy loss with weight decay."""
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    error = (sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_error + WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + WEIGHT_DECAY * output_weights,
        error.sum(keepdims=True),
    )


def _optimize_with_adam(
    inputs: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, ...]:
    """Train the weights with Adam on random mini-batches, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    )
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        lr = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(weights, inputs[batch], labels[batch])
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
