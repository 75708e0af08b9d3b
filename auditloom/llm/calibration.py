"""Calibrate a classifier's raw logits so that its probabilities match observed frequencies."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 50
_L2_PENALTY = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_platt(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to `logits` and binary `labels`, and return the slope and intercept."""
    slope, intercept = _fit_logistic_regression(
        np.column_stack([logits, np.ones(len(logits))]), labels
    )
    return float(slope), float(intercept)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the positive temperature to divide `logits` by. Return 1 if there are no labels."""
    return (
        1 / max(float(_fit_logistic_regression(logits[:, None], labels)[0]), 0.01)
        if len(labels)
        else 1.0
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    # Platt's smoothed targets keep the weights finite when the classes are perfectly separable.
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - targets) + _L2_PENALTY * weights
        )
    return weights
