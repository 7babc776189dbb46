"""Grow batches of deep classification trees with one aggregation over the pattern table per level.

The aggregation builds a histogram of row counts and positive counts by code and active node. The
two counts are packed into the real and imaginary parts of a complex number, which halves the cost
of summing them.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from foldwise.models.blocks import Block, Blocks
from foldwise.models.trees import (
    TIE_TOLERANCE,
    SplitEvaluator,
    FeatureOrders,
    Nodes,
    SplitConditions,
    hash_keys,
)

# Maximum histogram entries per aggregation. Wider levels are processed in several passes.
HISTOGRAM_ENTRIES = 2**22

# Returns a block's sampled negative and positive counts, each indexed by (pattern, tree).
Sampler = Callable[[Block], np.ndarray]

# Takes a level, its node keys and its child row counts. Returns the level's child values, where a
# non-NaN value stops that child from being split further.
StoppingRule = Callable[[Nodes, np.ndarray, np.ndarray], np.ndarray]


class Limits(NamedTuple):
    """Per-tree growth limits. A node keeps sampling features until one gives a valid split."""

    drawn_features: np.ndarray
    max_depth: np.ndarray
    min_split_rows: np.ndarray
    min_leaf_rows: np.ndarray
    seed: np.ndarray

    def take(self, tree: np.ndarray) -> "Limits":
        """Select the limits for the given tree indices."""
        return Limits(*(limit[tree] for limit in self))


class TreeBatch(NamedTuple):
    """Trees trained together: their numbers within their forests, their limits and a row sampler."""

    numbers: np.ndarray
    limits: Limits
    sampler: Sampler


class GiniGrower:
    """Splits on the largest decrease in Gini impurity. A leaf's value is its positive fraction.

    Feature sampling at a node depends only on the seed, the tree number and the node's path.
    """

    def __init__(self, questions: SplitConditions) -> None:
        self._questions = questions
        self._orders = FeatureOrders(questions)

    def grow(self, blocks: Blocks, tree_batch: TreeBatch, weights: np.ndarray) -> Nodes:
        """Grow the trees to completion and add `weights @ leaf values` to the scores."""
        levels = self.levels(blocks, tree_batch.limits, self.plant(blocks, tree_batch))
        blocks.update(partial(_accumulate_scores, weights))
        return Nodes(*map(np.concatenate, zip(*levels)))

    def plant(self, blocks: Blocks, tree_batch: TreeBatch) -> np.ndarray:
        """Assign every pattern to the root of every tree and return the root keys."""
        blocks.update(partial(_init_roots, self._questions, tree_batch.sampler))
        return hash_keys(
            hash_keys(tree_batch.numbers + 1) + tree_batch.limits.seed.astype(np.uint64)
        )

    def levels(
        self,
        blocks: Blocks,
        limits: Limits,
        keys: np.ndarray,
        stop_fn: StoppingRule | None = None,
    ) -> list[Nodes]:
        """Grow level by level until no active nodes remain.

        Patterns must already be assigned to the roots identified by `keys`.
        """
        tree, levels = np.arange(len(keys)), []
        nodes_per_pass = max(HISTOGRAM_ENTRIES // self._questions.n_codes, 1)
        while len(tree):
            splits, depth = [], len(levels) + 1
            for start in range(0, len(tree), nodes_per_pass):
                stop = min(start + nodes_per_pass, len(tree))
                histogram_fn = partial(_histogram, self._questions.n_codes, start, stop)
                sums = blocks.total(
                    histogram_fn, (self._questions.n_codes + 1, 2 * (stop - start))
                )
                node_limits = limits.take(tree[start:stop])
                splits.append(
                    self._split(
                        sums.view(complex), keys[start:stop], node_limits, depth
                    )
                )
            condition, gain, values, row_counts = map(np.concatenate, zip(*splits))
            levels.append(Nodes(tree, condition, gain, values))
            if stop_fn:
                values = stop_fn(levels[-1], keys, row_counts)
            blocks.update(partial(_route_to_children, condition, values.ravel()))
            parent, side = np.isnan(values).nonzero()
            tree = tree[parent]
            keys = child_keys(keys[parent], side)
        return levels

    def _split(self, sums: np.ndarray, keys: np.ndarray, limits: Limits, depth: int):
        """Return each node's best split condition, gain, child values and child row counts."""
        n_nodes = len(keys)
        totals = sums[-1]
        right_sums = self._questions.yes_sums(sums)
        candidates = np.flatnonzero(
            self._candidates(totals.real, right_sums.real.copy(), keys, limits)
        )
        node = candidates % n_nodes
        right = right_sums.ravel()[candidates]
        gains = _purity(totals[node] - right) + _purity(right) - _purity(totals)[node]
        best_gain = np.full(n_nodes, -1.0)
        np.maximum.at(best_gain, node, gains)
        tied = np.flatnonzero(
            gains >= (best_gain - TIE_TOLERANCE * abs(best_gain))[node]
        )
        best_idx = np.full(n_nodes, len(candidates))
        np.minimum.at(best_idx, node[tied], tied)

        right = np.append(right, 0)[best_idx]
        child_sums = np.array([totals - right, right])
        values = child_sums.imag / np.maximum(child_sums.real, 1)
        can_split = (
            (values > 0) & (values < 1) & (child_sums.real >= limits.min_split_rows)
        )
        values[
            can_split & (best_idx < len(candidates)) & (depth < limits.max_depth)
        ] = np.nan
        condition = np.append(candidates, -1)[best_idx] // n_nodes
        return condition, np.append(gains, 0)[best_idx], values.T, child_sums.real.T

    def _candidates(
        self, n_total: np.ndarray, n_right: np.ndarray, keys: np.ndarray, limits: Limits
    ):
        """Return a (condition, node) mask of sampled splits with enough rows in both children."""
        rank = self._orders.turns(keys)
        n_features = max(self._questions.n_features, 1)
        # Rank features that cannot split the node after all those that can.
        min_rows = limits.min_leaf_rows.astype(n_right.dtype)
        is_invalid = (n_right < min_rows) | (n_right > n_total - min_rows)
        rank += is_invalid * rank.dtype.type(n_features)
        first_valid = rank.min(axis=0, initial=n_features) % n_features
        last_sampled = (
            np.minimum(limits.drawn_features, n_features).astype(rank.dtype) - 1
        )
        return rank <= np.maximum(first_valid, last_sampled)


class _TraversalState(NamedTuple):
    """A block's leaf value for each (pattern, tree) pair, and the pairs still at active nodes."""

    answers: SplitEvaluator
    leaves: np.ndarray
    open_nodes: int
    pair: np.ndarray
    pattern: np.ndarray
    node: np.ndarray
    counts: np.ndarray


def child_keys(keys: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Derive child node keys from the parent keys and each child's side."""
    return hash_keys(keys + side.astype(np.uint64))


def place(
    questions: SplitConditions,
    pattern: np.ndarray,
    root: np.ndarray,
    rows: np.ndarray,
    block: Block,
) -> None:
    """Assign patterns to zero-indexed roots. `rows` holds their negative and positive counts."""
    evaluator = SplitEvaluator(questions, block.codes)
    pair = np.arange(len(pattern))
    leaves = np.empty(len(pair))
    counts = rows[0] + (1 + 1j) * rows[1]
    block.growth = _TraversalState(
        evaluator, leaves, root.max() + 1, pair, pattern, root, counts
    )


def _init_roots(questions: SplitConditions, sampler: Sampler, block: Block) -> None:
    samples = sampler(block)
    pattern, root = np.indices(samples.shape[1:]).reshape(2, -1)
    place(questions, pattern, root, samples.reshape(2, -1), block)


def _histogram(n_codes: int, start: int, stop: int, block: Block) -> np.ndarray:
    """Sum counts by code for the nodes in `[start, stop)`, with node totals in the last row."""
    *_, pattern, node, counts = block.growth
    n_nodes = stop - start
    if n_nodes < block.growth.open_nodes:
        in_range = (node >= start) & (node < stop)
        pattern = pattern[in_range]
        node = node[in_range] - start
        counts = counts[in_range]
    sums = np.zeros((n_codes + 1) * n_nodes, dtype=complex)
    np.add.at(sums[-n_nodes:], node, counts)
    for offsets in block.codes.T.astype(np.int64, order="C") * n_nodes:
        bin_idx = offsets[pattern]
        bin_idx += node
        np.add.at(sums, bin_idx, counts)
    return sums.view(float)


def _route_to_children(condition: np.ndarray, values: np.ndarray, block: Block) -> None:
    evaluator, leaves, _, pair, pattern, node, counts = block.growth
    child = 2 * node + evaluator.at(condition, node, pattern)
    leaves[pair] = child_values = values[child]
    active = np.flatnonzero(np.isnan(child_values))
    node_rank = np.isnan(values).cumsum()
    frontier = (
        pair[active],
        pattern[active],
        (node_rank - 1)[child[active]],
        counts.take(active),
    )
    block.growth = _TraversalState(evaluator, leaves, node_rank[-1], *frontier)


def _accumulate_scores(weights: np.ndarray, block: Block) -> None:
    block.scores += weights @ block.growth.leaves.reshape(len(block), -1).T


def _purity(counts: np.ndarray) -> np.ndarray:
    """Return a proxy score whose gain from a split is proportional to the Gini impurity decrease."""
    return counts.imag**2 / np.maximum(counts.real, 1)
