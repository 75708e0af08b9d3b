"""A two-layer MLP for binary classification, with probabilities calibrated by temperature scaling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from auditloom.llm.calibration import fit_temperature, sigmoid

_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-3

# Every Nth row is held out of training and used to fit the temperature.
_CALIBRATION_STRIDE = 5


class MLPClassifier(NamedTuple):
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logit output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 3000,
    seed: int = 0,
) -> MLPClassifier:
    """Train with Adam and calibrate on a holdout set. With no rows, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    params = [
        rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        *map(np.zeros, (hidden_units, hidden_units, 1)),
    ]
    if not len(labels):
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), *params)

    is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    mean = features[~is_holdout].mean(axis=0)
    std = features[~is_holdout].std(axis=0) + 1e-3
    inputs = (features[~is_holdout] - mean) / std
    targets = labels[~is_holdout]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(targets), size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _compute_gradients(
            params, inputs[batch_indices], targets[batch_indices]
        )
        for param, first_moment, second_moment, gradient in zip(
            params, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    model = MLPClassifier(mean, std, *params)
    temperature = fit_temperature(
        model.logits(features[is_holdout]), labels[is_holdout]
    )
    return model._replace(temperature=temperature)


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray
) -> list:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    logit_grads = (sigmoid(hidden @ output_weights + output_bias) - targets) / len(
        targets
    )
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grads + _WEIGHT_DECAY * hidden_weights,
        hidden_grads.sum(axis=0),
        hidden.T @ logit_grads + _WEIGHT_DECAY * output_weights,
        logit_grads.sum(keepdims=True),
    ]
