"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A shared weight vector computes each row's margin, and ordered thresholds map margins to grades:
P(grade > k) = sigmoid(margin - thresholds[k]).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from foldwise.llm.kernels import sigmoid

_MAX_ITERATIONS = 500
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of this matrix."""
        return SparseRows(self.shape[::-1], self.column, self.row, self.value)


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal regression model with shared weights and ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, features: SparseRows, grades: np.ndarray, l2: float) -> "OrdinalModel":
        """Fit by L2-regularised maximum likelihood. Grades must be contiguous and start at 0."""
        n_weights = features.shape[1]
        grade_counts = np.bincount(grades)
        if len(grade_counts) < 2:
            return cls(np.zeros(n_weights), np.zeros(0))

        # Parameterise the thresholds as the first value followed by log gaps to keep them ordered.
        def build_model(params: np.ndarray) -> OrdinalModel:
            gaps = np.append(params[n_weights], np.exp(params[n_weights + 1 :]))
            return cls(params[:n_weights], gaps.cumsum())

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            loss, weight_grad, threshold_grad = model.loss(features, grades)
            gap_grad = threshold_grad[::-1].cumsum()[::-1] * np.append(
                1, np.diff(model.thresholds)
            )
            penalty = l2 * model.weights @ model.weights / 2
            return loss + penalty, np.append(weight_grad + l2 * model.weights, gap_grad)

        cumulative_counts = grade_counts.cumsum()[:-1]
        cutpoints = np.log(cumulative_counts / (len(grades) - cumulative_counts))
        x0 = np.concatenate(
            [np.zeros(n_weights), cutpoints[:1], np.log(np.diff(cutpoints))]
        )
        sq_norms = np.bincount(features.column, features.value**2, n_weights)
        return build_model(
            _minimise(objective, x0, 1 / np.append(sq_norms + l2, grade_counts[1:]))
        )

    def exceedances(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    def loss(
        self, features: SparseRows, grades: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its weight and threshold gradients."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        margin = features.times(self.weights)
        low = cutpoints[grades]
        high = cutpoints[grades + 1]
        width = -np.expm1(low - high)
        loss = (
            np.logaddexp(0, margin - high)
            + np.logaddexp(0, low - margin)
            - np.log(width)
        )
        p_above = sigmoid(margin - high)
        p_below = sigmoid(low - margin)
        gap_term = 1 / width - 1
        low_grad = np.bincount(grades, p_below + gap_term)
        neg_high_grad = np.bincount(grades, p_above + gap_term)
        return (
            loss.sum(),
            features.transposed().times(p_above - p_below),
            low_grad[1:] - neg_high_grad[:-1],
        )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Run L-BFGS with backtracking. `preconditioner` estimates the inverse Hessian diagonal."""
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * preconditioner
        if history:
            param_delta, grad_delta = history[-1]
            step *= (
                param_delta @ grad_delta / (grad_delta @ (preconditioner * grad_delta))
            )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        with np.errstate(all="ignore"):
            while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= 1e-10 * loss:
            break
    return params
