"""Histogram gradient boosting for binary labels, with all trees flattened into four arrays."""

from dataclasses import dataclass

import numpy as np

from foldwise.llm.kernels import sigmoid


@dataclass(frozen=True)
class FlatTrees:
    """Flattened tree ensemble. Rows above a node's threshold go to `left + 1`, others to `left`.

    A leaf is its own left child and has an infinite threshold, so traversal stops there.
    """

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities, traversing all trees for all rows one level at a time."""
        node = np.tile(self.roots, (len(features), 1))
        while True:
            values = np.take_along_axis(features, self.feature[node], axis=1)
            next_node = self.left[node] + (values > self.threshold[node])
            if np.array_equal(next_node, node):
                return sigmoid(self.base + self.value[node].sum(axis=1))
            node = next_node


@dataclass(frozen=True)
class HistogramBoosting:
    """Newton boosting with log loss, choosing splits from histograms over quantile bins."""

    n_trees: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    n_bins: int = 128
    l2: float = 1.0
    min_child_weight: float = 0.5

    def fit(self, features: np.ndarray, labels: np.ndarray) -> FlatTrees:
        """Fit on finite features. Ties pick the first split; a model fit on no rows predicts 0.5."""
        edges = self._edges(features)
        bins = np.array(
            [
                np.searchsorted(col_edges, col)
                for col_edges, col in zip(edges, features.T)
            ]
        )
        base_margin = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        margins = np.full(len(labels), base_margin)
        roots = []
        nodes = []
        for _ in range(self.n_trees):
            probs = sigmoid(margins)
            roots.append(len(nodes))
            margins += self._grow(
                nodes, edges, bins, probs - labels, probs * (1 - probs)
            )
        return FlatTrees(base_margin, np.array(roots), *map(np.array, zip(*nodes)))

    def _edges(self, features: np.ndarray) -> np.ndarray:
        if not len(features):
            return np.zeros((features.shape[1], self.n_bins - 1))
        return np.quantile(features, np.arange(1, self.n_bins) / self.n_bins, axis=0).T

    def _grow(
        self,
        nodes: list,
        edges: np.ndarray,
        bins: np.ndarray,
        grad: np.ndarray,
        hess: np.ndarray,
    ) -> np.ndarray:
        """Grow one tree, append it to `nodes` and return the margin update for each row."""

        def build_histograms(rows: np.ndarray) -> np.ndarray:
            node_bins = bins[:, rows]
            weights = (grad[rows], hess[rows])
            return np.array(
                [[np.bincount(b, w, self.n_bins) for b in node_bins] for w in weights]
            )

        updates, rows = np.zeros(len(grad)), np.arange(len(grad))
        stack = [(len(nodes), 0, rows, build_histograms(rows))]
        nodes.append(None)
        while stack:
            node, depth, rows, hist = stack.pop()
            split = self._best_split(hist) if depth < self.max_depth else None
            if split is None:
                grad_sum, hess_sum = hist[:, 0].sum(axis=1)
                updates[rows] = leaf_value = (
                    -self.learning_rate * grad_sum / (hess_sum + self.l2)
                )
                nodes[node] = (0, np.inf, node, leaf_value)
                continue
            feature, split_bin = split
            nodes[node] = (feature, edges[feature, split_bin], len(nodes), 0.0)
            right_mask = bins[feature, rows] > split_bin
            children = rows[~right_mask], rows[right_mask]
            smaller_child = min(children, key=len)
            smaller_hist = build_histograms(smaller_child)
            for child_rows in children:
                child_hist = (
                    smaller_hist if child_rows is smaller_child else hist - smaller_hist
                )
                stack.append((len(nodes), depth + 1, child_rows, child_hist))
                nodes.append(None)
        return updates

    def _best_split(self, hist: np.ndarray) -> tuple[int, int] | None:
        def score_node(node_sums: np.ndarray) -> np.ndarray:
            return node_sums[0] ** 2 / (node_sums[1] + self.l2)

        cumulative_hist = hist.cumsum(axis=2)
        left = cumulative_hist[:, :, :-1]
        total = cumulative_hist[:, :, -1:]
        is_valid = np.minimum(left[1], total[1] - left[1]) >= self.min_child_weight
        gain = np.where(
            is_valid, score_node(left) + score_node(total - left) - score_node(total), 0
        )
        return (
            np.unravel_index(gain.argmax(), gain.shape) if gain.max() > 1e-9 else None
        )
