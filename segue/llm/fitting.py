"""Numerical utilities for fitting small linear models on a bounded sample."""

from collections.abc import Callable

import numpy as np

_MIN_STD = 0.02


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_standardizer(features: np.ndarray) -> np.ndarray:
    """Return a matrix that standardizes :func:`with_bias` rows and maps fitted weights back to the original scale."""
    std = np.maximum(features.std(axis=0), _MIN_STD)
    matrix = np.diag(np.append(1 / std, 1))
    matrix[-1, :-1] = -features.mean(axis=0) / std
    return matrix


def with_bias(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    lr: float,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, n_steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights -= lr * (1 - step / n_steps) * direction
    return weights
