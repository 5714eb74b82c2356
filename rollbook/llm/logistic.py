"""Logistic regression with non-negative weights, for a bounded sample of sparse rows."""

from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
    iterations: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept. Features must be non-negative and labels must include both 0 and 1.

    Class weights are balanced. The L2-regularized loss is minimized by accelerated projected gradient
    descent with backtracking line search, preconditioned by a diagonal bound on the curvature.
    """
    sample_weights = (len(labels) / 2 / np.bincount(labels))[labels]
    row_curvature = (
        sample_weights * (features.times(np.ones(features.shape[1])) + 1) / 4
    )
    curvature = (
        np.append(features.transposed_times(row_curvature), row_curvature.sum())
        + l2_penalty
    )
    lower_bounds = np.append(np.zeros(features.shape[1]), -np.inf)

    def loss(coef: np.ndarray, margins: np.ndarray) -> float:
        return (
            sample_weights @ (np.logaddexp(0, margins) - labels * margins)
            + l2_penalty / 2 * coef[:-1] @ coef[:-1]
        )

    coef = lookahead = np.zeros(len(lower_bounds))
    margins = lookahead_margins = np.zeros(len(labels))
    step = 1.0
    for iteration in range(iterations):
        residuals = sample_weights * (sigmoid(lookahead_margins) - labels)
        gradient = np.append(
            features.transposed_times(residuals) + l2_penalty * lookahead[:-1],
            residuals.sum(),
        )
        base_loss = loss(lookahead, lookahead_margins)
        step = step * 1.2
        while True:
            trial = np.maximum(lookahead - step * gradient / curvature, lower_bounds)
            trial_margins = features.times(trial[:-1]) + trial[-1]
            delta = trial - lookahead
            if (
                loss(trial, trial_margins)
                <= base_loss
                + gradient @ delta
                + curvature @ delta**2 / (2 * step)
                + 1e-9
            ):
                break
            step /= 2
        momentum = iteration / (iteration + 3)
        lookahead = trial + momentum * (trial - coef)
        lookahead_margins = trial_margins + momentum * (trial_margins - margins)
        coef, margins = trial, trial_margins
    return coef[:-1], float(coef[-1])
