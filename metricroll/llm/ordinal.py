"""Cumulative-link (proportional odds) regression on sparse features.

All grades share one linear score ``x . weights``: P(grade > k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from metricroll.llm.arrays import sizes_to_offsets

MAX_ITERATIONS = 500
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix where row i holds the next ``sizes[i]`` (at least one) entries of ``columns`` and ``values``."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.add.reduceat(
            weights.take(self.columns) * self.values, sizes_to_offsets(self.sizes)[:-1]
        )

    def scaled(self, scales: np.ndarray) -> SparseRows:
        """Return a copy with each column scaled. Zeros are dropped, except for the last entry of each row."""
        values = self.values * scales[self.columns]
        offsets = sizes_to_offsets(self.sizes)
        mask = values != 0
        mask[offsets[1:] - 1] = True
        return SparseRows(
            np.diff(np.searchsorted(np.flatnonzero(mask), offsets)),
            self.columns[mask],
            values[mask],
        )

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, n_features
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model, with ascending ``grades`` and the ascending ``thresholds`` between them."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        prob_above = _sigmoid(
            features.dot(self.weights)[:, None]
            - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )
        return -np.diff(prob_above, axis=1)


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, n_features: int, penalty: float
) -> OrdinalModel:
    """Fit by maximum likelihood, with an L2 term of ``penalty`` times half the sum of the squared weights."""
    grades, rank = np.unique(ratings, return_inverse=True)
    weights = np.zeros(n_features)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), weights)
    used_cols = np.flatnonzero(np.bincount(features.columns))
    compact = SparseRows(
        features.sizes, np.searchsorted(used_cols, features.columns), features.values
    )
    solution = _minimise_lbfgs(
        lambda params: ordinal_loss(params, compact, rank, len(used_cols), penalty),
        len(used_cols) + len(grades) - 1,
    )
    weights[used_cols] = solution[: len(used_cols)]
    return OrdinalModel(
        grades, _threshold_increments(solution[len(used_cols) :]).cumsum(), weights
    )


def ordinal_loss(
    params: np.ndarray,
    features: SparseRows,
    rank: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log-likelihood and its gradient.

    ``params`` holds the weights, the first threshold, and the log increments between consecutive thresholds. This
    parameterisation keeps the thresholds ordered without a constraint.
    """
    weights = params[:n_features]
    increments = _threshold_increments(params[n_features:])
    bounds = np.concatenate([[-np.inf], increments.cumsum(), [np.inf]])
    score = features.dot(weights)
    lower_margin = score - bounds[rank]
    upper_margin = bounds[rank + 1] - score
    gap = np.diff(bounds)[rank]
    # Write the difference of two sigmoids as a product, which is numerically stable in the tails.
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(-np.expm1(-gap))
    )
    prob_below = _sigmoid(-lower_margin)
    prob_above = _sigmoid(-upper_margin)
    gap_term = np.exp(-gap) / -np.expm1(-gap)
    grad_bounds = np.bincount(rank, prob_below + gap_term, len(bounds))
    grad_bounds -= np.bincount(rank + 1, prob_above + gap_term, len(bounds))
    grad_increments = grad_bounds[1:-1][::-1].cumsum()[::-1] * np.append(
        1, increments[1:]
    )
    grad_weights = (
        features.weighted_sum(prob_above - prob_below, n_features) + penalty * weights
    )
    return loss.sum() + penalty / 2 * weights @ weights, np.concatenate(
        [grad_weights, grad_increments]
    )


def _threshold_increments(raw_params: np.ndarray) -> np.ndarray:
    return np.append(raw_params[0], np.exp(raw_params[1:].clip(-20, 20)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS and a backtracking line search, starting from zero."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= _TOLERANCE * loss:
            return params
    warnings.warn(
        f"ordinal regression had not converged after {MAX_ITERATIONS} steps",
        stacklevel=2,
    )
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result
