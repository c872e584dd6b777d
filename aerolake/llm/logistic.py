"""Logistic regression on bounded samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    x: np.ndarray, y: np.ndarray, n: np.ndarray | float = 1.0, penalty: float = 0.3, usual: np.ndarray | float = 0.0, steps: int = 20
) -> np.ndarray:
    """Weights, the intercept last, by Newton steps.

    Rows count ``n`` times.  Each step solves a system as large as the rows or the columns, whichever are fewer.  The L2 penalty draws the weights towards ``usual``, which is the
    result if there are no rows.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    usual, ridge = np.zeros(x.shape[1]) + usual, np.full(x.shape[1], penalty)
    ridge[-1] = min(penalty, 1e-3)
    w = usual.copy()
    for _ in range(steps):
        p = _sigmoid(x @ w)
        slope, scaled = x.T @ (n * (y - p)) - ridge * (w - usual), x * np.sqrt(n * p * (1 - p))[:, None]
        if len(x) < len(w):
            over = scaled / ridge
            step = slope / ridge - over.T @ np.linalg.solve(np.eye(len(x)) + over @ scaled.T, over @ slope)
        else:
            step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), slope)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ w[:-1] + w[-1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
