"""Logistic regression on a sparse matrix that fits in memory."""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry, plus the shape."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(
            self.columns, self.rows, self.values, self.width, self.height
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    matrix: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit with L-BFGS until the loss converges and return ``(weights, intercept)``. Only weights are L2-regularized."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = matrix.times(params[:-1]) + params[-1]
        residuals = logistic(logits) - labels
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + penalty / 2 * (
            weights @ weights
        )
        return loss, np.append(
            matrix.transposed().times(residuals) + penalty * weights, residuals.sum()
        )

    params, history = np.zeros(matrix.width + 1), deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    while True:
        step = _lbfgs_direction(gradient, history)
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        params += step
        if loss - trial[0] <= _TOLERANCE * max(loss, 1):
            return params[:-1], float(params[-1])
        history.append((step, trial[1] - gradient))
        loss, gradient = trial


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the two-loop recursion over recent steps and their gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
