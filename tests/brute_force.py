"""Unoptimized reference implementations of the models, operating row by row on a dense matrix."""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    n_lower = np.searchsorted(negatives, positives, "left")
    n_lower_or_equal = np.searchsorted(negatives, positives, "right")
    return (n_lower + n_lower_or_equal).sum() / 2 / (len(negatives) * len(positives))


def fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, c: float, class_weight: str
) -> np.ndarray:
    """Return the coefficients followed by the intercept, asserting a near-zero gradient."""
    x = np.c_[x, np.ones(len(x))]
    cost = c * (
        len(y) / (2 * np.bincount(y)[y])
        if class_weight == "balanced"
        else np.ones(len(y))
    )
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ weights)
        gradient = weights + x.T @ (cost * (p - y))
        weights -= np.linalg.solve(
            np.eye(len(weights)) + x.T * (cost * p * (1 - p)) @ x, gradient
        )
    assert abs(gradient).max() < 1e-6
    return weights


def predict_linear_margins(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


@dataclass
class Tree:
    """Decision tree grown recursively on binary features. Callbacks take a node's row indices."""

    x: np.ndarray
    score: Callable[[np.ndarray], float]
    value: Callable[[np.ndarray], float]
    may_split: Callable[[np.ndarray], bool]
    may_be_child: Callable[[np.ndarray], bool]
    min_gain: float
    splits: list[tuple[int, float]] = field(default_factory=list)

    def predict(self, x_test: np.ndarray, depth: float, rows: np.ndarray | None = None):
        rows = np.arange(len(self.x)) if rows is None else rows
        gains = {}
        if depth > 0 and self.may_split(rows):
            for column in range(self.x.shape[1]):
                children = [rows[self.x[rows, column] == branch] for branch in (0, 1)]
                if all(len(child) and self.may_be_child(child) for child in children):
                    gains[column] = sum(map(self.score, children)) - self.score(rows)
        best_gain = max(gains.values(), default=-np.inf)
        if best_gain <= self.min_gain:
            return np.full(len(x_test), self.value(rows))
        column = min(
            c for c, gain in gains.items() if gain >= best_gain - 1e-6 * abs(best_gain)
        )
        self.splits.append((column, gains[column]))
        predictions = np.empty(len(x_test))
        for branch in (0, 1):
            mask = x_test[:, column] == branch
            child_rows = rows[self.x[rows, column] == branch]
            predictions[mask] = self.predict(x_test[mask], depth - 1, child_rows)
        return predictions


def fit_predict_gini_tree(
    x, y, x_test, min_samples_split=2, min_samples_leaf=1, max_depth=np.inf
):
    """Fit one tree on all rows and columns; return probabilities for `x_test` and the splits."""
    tree = Tree(
        x,
        score=lambda rows: -len(rows) * y[rows].mean() * (1 - y[rows].mean()),
        value=lambda rows: y[rows].mean(),
        may_split=lambda rows: len(rows) >= min_samples_split
        and 0 < y[rows].mean() < 1,
        may_be_child=lambda rows: len(rows) >= min_samples_leaf,
        min_gain=-1,
    )
    return tree.predict(x_test, max_depth), tree.splits


def gradient_boosting(x, y, x_test, rounds=100, rate=0.1, depth=3, min_samples_split=2):
    """Return probabilities for `x_test` and all splits as (column, gain) pairs."""

    def build_tree(p: np.ndarray) -> Tree:
        residual, hessian = y - p, p * (1 - p)
        return Tree(
            x,
            score=lambda rows: -len(rows) * residual[rows].var(),
            value=lambda rows: rate * residual[rows].sum() / hessian[rows].sum(),
            may_split=lambda rows: len(rows) >= min_samples_split,
            may_be_child=lambda rows: True,
            min_gain=1e-6,
        )

    return _boost(
        x, x_test, np.log(y.mean() / (1 - y.mean())), build_tree, rounds, depth
    )


def regularized_boosting(
    x,
    y,
    x_test,
    rounds=100,
    rate=0.01,
    depth=3,
    min_child_weight=1,
    gamma=0.0,
    alpha=0.0,
):
    """Return probabilities for `x_test` and all splits as (column, gain) pairs."""

    def build_tree(p: np.ndarray) -> Tree:
        g, h = p - y, p * (1 - p)

        def soft_threshold_gradient(rows: np.ndarray) -> float:
            total = g[rows].sum()
            return np.sign(total) * max(abs(total) - alpha, 0)

        return Tree(
            x,
            score=lambda rows: soft_threshold_gradient(rows) ** 2 / (h[rows].sum() + 1),
            value=lambda rows: -rate
            * soft_threshold_gradient(rows)
            / (h[rows].sum() + 1),
            may_split=lambda rows: True,
            may_be_child=lambda rows: h[rows].sum() >= min_child_weight,
            min_gain=max(gamma, 1e-6),
        )

    return _boost(x, x_test, 0.0, build_tree, rounds, depth)


def importances(
    splits: list[tuple[int, float]], columns: int, aggregate=np.sum
) -> np.ndarray:
    """Return the aggregated split gain for each column, normalized to sum to 1."""
    gains = [
        [gain for feature, gain in splits if feature == column] or [0]
        for column in range(columns)
    ]
    totals = np.array([aggregate(column_gains) for column_gains in gains])
    return totals / totals.sum()


def _boost(x, x_test, start, tree, rounds, depth):
    x_all = np.concatenate([x, x_test])
    margins, splits = np.full(len(x_all), start), []
    for _ in range(rounds):
        estimator = tree(sigmoid(margins[: len(x)]))
        margins += estimator.predict(x_all, depth)
        splits += estimator.splits
    return sigmoid(margins[len(x) :]), splits
