"""Logistic regression with sparse, non-negative weights, for a sample of bounded size.

MLlib cannot combine bound constraints with an L1 penalty. It also sums gradients in task completion
order, which is non-deterministic, so two runs would keep different documents.
"""

from collections import deque
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 150
HISTORY_SIZE = 10
TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A sparse matrix in COO format: the row, column and value of each non-zero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike BLAS, the summation order is independent of thread count."""
    return float((left * right).sum())


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS estimate of the inverse Hessian to the negative gradient."""
    if not history:
        return -gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)
        )
    return direction


def fit_non_negative(
    features: SparseRows, targets: np.ndarray, penalty: float, bias: float = 0.0
) -> tuple[np.ndarray, float]:
    """Minimise the summed log loss plus ``penalty * sum(w + w * w / 2)`` by projected L-BFGS.

    Starts from zero weights and the given bias, and returns the fitted weights and bias.
    """

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margin = features.times(weights) + params[-1]
        loss = (np.logaddexp(0, margin) - targets * margin).sum()
        errors = sigmoid(margin) - targets
        weight_grad = features.transposed().times(errors) + penalty * (1 + weights)
        return loss + penalty * _dot(weights, 1 + weights / 2), np.append(
            weight_grad, errors.sum()
        )

    lower_bounds = np.append(np.zeros(features.shape[1]), -np.inf)
    params = np.append(np.zeros(features.shape[1]), bias)
    loss, gradient = compute_loss_and_gradient(params)
    history = deque(maxlen=HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        free_mask = (params > lower_bounds) | (gradient < 0)
        direction = _newton_direction(gradient * free_mask, history) * free_mask
        for step_size in 0.5 ** np.arange(20):
            new_params = np.maximum(params + step_size * direction, lower_bounds)
            new_loss, new_gradient = compute_loss_and_gradient(new_params)
            if new_loss < loss:
                break
        if loss - new_loss <= TOLERANCE * loss:
            if not history:
                break
            history.clear()
            continue
        step = new_params - params
        grad_diff = (new_gradient - gradient) * free_mask
        if _dot(step, grad_diff) > 0:
            history.append((step, grad_diff))
        params, loss, gradient = new_params, new_loss, new_gradient
    return params[:-1], float(params[-1])
