"""Cumulative-link regression (McCullagh, "Regression Models for Ordinal Data", 1980) on a bounded sample.

All grades share one weight vector: P(grade > j) = sigmoid(score - threshold[j]). With two grades this is logistic
regression.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from consensa.llm.ragged import SparseRows, offsets_to_row_indices

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_terms: int,
    n_grades: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood weights and ascending thresholds, with an L2 ``penalty`` on the weights.

    ``grades`` are zero-based. Thresholds are parameterised as the first value and the log gaps, so they stay ordered.
    """
    if n_grades < 2:
        return np.zeros(n_terms), np.zeros(0)
    objective = ordinal_loss(features, grades, n_terms, penalty)
    params = _minimise_lbfgs(objective, np.zeros(n_terms + n_grades - 1))
    return params[:n_terms], _decode_thresholds(params[n_terms:])


def ordinal_loss(
    features: SparseRows, grades: np.ndarray, n_terms: int, penalty: float
) -> Callable:
    """Return a function mapping weights and raw thresholds to the penalised negative log-likelihood and its gradient."""
    row_indices = offsets_to_row_indices(features.bounds)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_terms]
        raw_thresholds = params[n_terms:]
        thresholds = np.concatenate(
            [[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]]
        )
        scores = np.bincount(
            row_indices, weights[features.terms] * features.weights, len(grades)
        )
        p_ge = sigmoid(scores - thresholds[grades])
        p_gt = sigmoid(scores - thresholds[grades + 1])
        likelihood = np.maximum(p_ge - p_gt, 1e-100)
        grad_lower = p_ge * (1 - p_ge) / likelihood
        grad_upper = p_gt * (1 - p_gt) / likelihood
        grad_weights = np.bincount(
            features.terms, (p_ge + p_gt - 1)[row_indices] * features.weights, n_terms
        )
        grad_thresholds = np.bincount(
            grades, grad_lower, len(thresholds)
        ) - np.bincount(grades + 1, grad_upper, len(thresholds))
        grad_raw = np.cumsum(grad_thresholds[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.exp(raw_thresholds[1:])]
        )
        loss = penalty * np.square(weights).sum() / 2 - np.log(likelihood).sum()
        return loss, np.concatenate([grad_weights + penalty * weights, grad_raw])

    return objective


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


def _minimise_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise the objective using L-BFGS with a backtracking line search, until the loss converges."""
    loss, gradient = objective(params)
    history: deque = deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        if _dot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike BLAS, the summation order ignores the thread count, so fits are reproducible."""
    return float((left * right).sum())
