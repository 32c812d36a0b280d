"""Logistic regression on sparse rows, with Platt calibration on cross-validated margins."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from bracketloom.llm.ragged import lengths_to_offsets, segment_sums

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is stored in ``columns`` and ``values`` at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(
            weights[self.columns] * self.values, self.offsets, np.float64
        )

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            n_features,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _log_loss(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, margins) - targets * margins


def minimize(
    objective: Objective, params: np.ndarray, max_iter: int = 60, history_size: int = 6
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex ``objective`` that returns (value, gradient)."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=history_size)
    value, gradient = objective(params)
    scale = 1 / max(1.0, float(np.linalg.norm(gradient)))
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * gradient_delta
        direction *= scale
        for step, gradient_delta, curvature in history:
            direction += (alphas.pop() - gradient_delta @ direction / curvature) * step
        if -(gradient @ direction) <= 1e-5 * value:
            break
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        gradient_delta = trial[1] - gradient
        params, (value, gradient) = params + direction, trial
        if (curvature := direction @ gradient_delta) > 0:
            history.append((direction, gradient_delta, curvature))
            scale = curvature / (gradient_delta @ gradient_delta)
    return params


def _compute_margins(batches: Sequence[SparseRows], weights: np.ndarray) -> np.ndarray:
    return np.concatenate([batch.dot(weights) for batch in batches]) + weights[-1]


def _fit_logistic_regression(
    batches: Sequence[SparseRows],
    labels: np.ndarray,
    n_features: int,
    l2_penalty: float,
) -> np.ndarray:
    """Fit an L2-regularized model and return its weights, with the intercept as the last element."""
    split_indices = lengths_to_offsets([len(batch.offsets) - 1 for batch in batches])[
        1:-1
    ]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _compute_margins(batches, weights)
        errors = sigmoid(margins) - labels
        gradient = l2_penalty * weights
        for batch, batch_errors in zip(batches, np.split(errors, split_indices)):
            gradient[:-1] += batch.weighted_sum(batch_errors, n_features)
        gradient[-1] += errors.sum()
        return (
            _log_loss(margins, labels).sum() + l2_penalty / 2 * (weights @ weights),
            gradient,
        )

    return minimize(objective, np.zeros(n_features + 1))


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds.

    Targets are smoothed away from 0 and 1 to avoid overconfidence on perfectly separable data.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = params[0] * margins + params[1]
        errors = sigmoid(log_odds) - targets
        return _log_loss(log_odds, targets).sum(), np.array(
            [errors @ margins, errors.sum()]
        )

    slope, intercept = minimize(objective, np.array([1.0, 0.0]))
    return float(slope), float(intercept)


def fit_calibrated(
    folds: Sequence[tuple[Sequence[SparseRows], np.ndarray]],
    n_features: int,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept that produce calibrated log-odds, given folds of rows and their 0/1 labels.

    One model is trained per held-out fold. The models are averaged and Platt-scaled using the out-of-fold
    margins. Falls back to the smoothed base rate if either class has fewer examples than there are folds,
    or if the calibration slope is not positive.
    """
    labels = np.concatenate([fold_labels for _, fold_labels in folds])
    base_rate_model = np.zeros(n_features), float(
        np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    if min(labels.sum(), len(labels) - labels.sum()) < len(folds):
        return base_rate_model
    models, margins = [], []
    for holdout_index, (holdout_batches, _) in enumerate(folds):
        train_folds = [fold for i, fold in enumerate(folds) if i != holdout_index]
        train_batches = [
            batch for fold_batches, _ in train_folds for batch in fold_batches
        ]
        models.append(
            _fit_logistic_regression(
                train_batches,
                np.concatenate([fold_labels for _, fold_labels in train_folds]),
                n_features,
                l2_penalty,
            )
        )
        margins.append(_compute_margins(holdout_batches, models[-1]))
    slope, intercept = platt_scaling(np.concatenate(margins), labels)
    scaled_weights = slope * np.mean(models, axis=0)
    return (
        (scaled_weights[:-1], scaled_weights[-1] + intercept)
        if slope > 0
        else base_rate_model
    )
