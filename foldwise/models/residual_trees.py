"""Grow one round of boosted trees for many fits, with one histogram aggregation per level.

Only the "yes" child of each split is aggregated. The "no" child is derived by subtracting it from
the parent, and leaf values come from the last aggregation. A node's score is
`_soft_threshold(residual, l1)^2 / (weight + l2)`. Weighting by row count gives the squared-error
criterion, and weighting by the Hessian gives the second-order boosting gain.

Root and child nodes get sequential ids within a round, and `place` holds each pattern's current
node id in every tree. With a small learning rate, consecutive trees mostly share the same splits.
When each aggregation costs a Spark job, the first one in a round therefore speculatively covers all
nodes of the previous trees, and only the levels below a changed split are aggregated again.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np

from foldwise.functions.batches import run_slices
from foldwise.models.blocks import Block, Blocks, LocalBlocks
from foldwise.models.trees import (
    TIE_TOLERANCE,
    SplitEvaluator,
    FeatureOrders,
    Nodes,
    SplitConditions,
    hash_keys,
)

# Number of rounds of row samples to draw at once, before dividing by the number of buckets.
_SAMPLED_ROUNDS = 128

# Up to this many sums per tree, multiplying by the indicator matrix is faster than summing by code.
_DENSE_SUMS = 400

# Minimum patterns in a single-block table for feature bundling, and maximum combinations per bundle.
_BUNDLED_PATTERNS = 2**12
_BUNDLE_COMBINATIONS = 2**10

_EPSILON = 1e-150


class TreeParams(NamedTuple):
    """Tree hyperparameters. `min_split` and `min_child` are the minimum node and child weights."""

    drawn_features: int
    max_depth: int
    min_split: float
    min_child: float
    min_gain: float
    rate: float
    l1: float = 0.0
    l2: float = 0.0


class Sampling(NamedTuple):
    """Row subsampling for one fit: a seeded fraction (`share`) of the rows not held out."""

    held_out: int
    share: float
    seed: int


class _Level(NamedTuple):
    """One level's aggregated tree and node ids, split conditions and pattern routing function."""

    summed: tuple[np.ndarray, np.ndarray]
    question: np.ndarray
    descend: Callable[[Block], None]


class ResidualGrower:
    """Grows the trees of multiple fits together, one boosting round at a time.

    If `second_order`, rows are weighted by their Hessian and features are sampled once per tree.
    Otherwise rows have equal weight, and each node samples features until one gives a valid split.
    A fit's sampling depends only on its seed, not on the other fits or the table's partitioning.
    """

    def __init__(
        self,
        questions: SplitConditions,
        tree_params: Sequence[TreeParams],
        samplings: Sequence[Sampling],
        second_order: bool,
    ) -> None:
        self._questions = questions
        self._samplings = samplings
        self._second_order = second_order
        self._rules = np.array(tree_params, dtype=float).T.copy()
        self._orders = FeatureOrders(questions)
        self._seeds = hash_keys(np.array([sampling.seed + 1 for sampling in samplings]))
        self._draws_features = any(
            params.drawn_features < questions.n_features for params in tree_params
        )
        self._previous: list[_Level] = []

    def grow(
        self,
        blocks: Blocks,
        number: int,
        margin_rows: np.ndarray,
        tree_weights: np.ndarray,
    ) -> Nodes:
        """Fit a tree per score row in `margin_rows`; add `tree_weights @ leaf values` to all scores."""
        settings = (
            self._questions,
            self._samplings,
            self._second_order,
            blocks.n_buckets,
        )
        blocks.update(partial(_start_round, *settings, margin_rows, number))
        precomputed_sums = self._foresee(blocks)
        tree = place = np.arange(len(margin_rows))
        keys = hash_keys(self._seeds + np.uint64(number))
        nodes_to_sum = (tree, place)
        level_splits = []
        levels = []
        parent_sums = None
        n_nodes = len(place)
        for depth in count(1):
            sums = (
                precomputed_sums.pop(0)
                if precomputed_sums
                else self._sums(blocks, *nodes_to_sum)
            )
            if parent_sums is not None:
                yes_sums = sums
                sums = (parent_sums - sums).repeat(2, axis=2)
                sums[..., 1::2] = yes_sums
            params = TreeParams(*self._rules.take(tree, axis=1))
            condition, gain, child_stats = self._split(sums, keys, params)
            should_expand = (condition >= 0) & (params.max_depth > depth)
            no_child_ids = np.arange(n_nodes, n_nodes + 2 * len(place), 2)
            n_nodes += 2 * len(place)
            level_splits.append((tree, condition, gain, should_expand, child_stats.T))
            levels.append(
                _Level(
                    nodes_to_sum,
                    condition,
                    partial(_route_to_children, place, condition, no_child_ids),
                )
            )
            blocks.update(levels[-1].descend)
            if not len(parents := should_expand.nonzero()[0]):
                break
            if precomputed_sums and not np.array_equal(
                condition, self._previous[depth - 1].question
            ):
                precomputed_sums = []

            parent_sums = sums.take(parents, axis=2)
            parent_by_child = parents.repeat(2)
            tree = tree[parent_by_child]
            place = no_child_ids[parent_by_child]
            keys = keys[parent_by_child]
            place[1::2] += 1
            nodes_to_sum = tree[1::2], place[1::2]
            if self._draws_features and not self._second_order:
                keys[1::2] += 1
                keys = hash_keys(keys)

        tree, condition, gain, should_expand, child_stats = map(
            np.concatenate, zip(*level_splits)
        )
        values = _leaf_values(
            child_stats.T, TreeParams(*self._rules.take(tree, axis=1))
        ).T
        values[should_expand], self._previous = np.nan, levels
        blocks.update(partial(_accumulate_scores, values.ravel(), tree_weights))
        return Nodes(tree, condition, gain, values)

    def _sums(self, blocks: Blocks, tree: np.ndarray, place: np.ndarray) -> np.ndarray:
        return blocks.total(partial(_node_sums, tree, place), self._shape(len(place)))

    def _foresee(self, blocks: Blocks) -> list[np.ndarray]:
        """Precompute each level's histograms, assuming the previous round's splits are repeated."""
        if (
            self._draws_features
            or not self._previous
            or isinstance(blocks, LocalBlocks)
        ):
            return []
        *level_offsets, n_nodes = accumulate(
            len(level.summed[0]) for level in self._previous
        )
        sums = blocks.total(partial(_level_sums, self._previous), self._shape(n_nodes))
        return np.split(sums, level_offsets, axis=2)

    def _shape(self, places: int) -> tuple[int, int, int]:
        """Return the histogram shape: (statistics, codes plus a final total, nodes).

        The statistics are the residual, the Hessian and, for first-order boosting, the row count.
        """
        return 2 if self._second_order else 3, self._questions.n_codes + 1, places

    def _split(self, sums: np.ndarray, keys: np.ndarray, params: TreeParams):
        """Return the best split condition, its gain and the child statistics for a level's nodes."""
        # Axes: statistic, child, condition, node. Condition -1 (no split) is first and the default.
        child_stats = np.zeros((len(sums), 2, len(self._questions) + 1, len(keys)))
        child_stats[:, 1, 1:] = self._questions.yes_sums(sums)
        np.subtract(sums[:, -1:], child_stats[:, 1], out=child_stats[:, 0])
        residual = _soft_threshold(child_stats[0], params.l1)
        weight = child_stats[-1]

        is_valid = np.minimum(weight[0, 1:], weight[1, 1:]) >= params.min_child
        if self._draws_features:
            feature_ranks = self._orders.turns(keys)
            max_rank = params.drawn_features - 1
            if not self._second_order:
                n_features = self._questions.n_features
                max_rank = np.maximum(
                    max_rank, np.where(is_valid, feature_ranks, n_features).min(axis=0)
                )
            is_valid &= feature_ranks <= max_rank.astype(feature_ranks.dtype)

        scores = residual * residual / (weight + (params.l2 + _EPSILON))
        gains = scores[0] + scores[1] - scores[0, 0]
        gains[1:] *= is_valid
        best_gain = gains.max(axis=0)
        should_split = (best_gain > params.min_gain) & (
            weight[0, 0] >= params.min_split
        )
        best_split = (gains >= best_gain * (1 - TIE_TOLERANCE)).argmax(
            axis=0
        ) * should_split
        flat_idx = best_split * len(keys) + np.arange(len(keys))
        return (
            best_split - 1,
            gains.take(flat_idx),
            child_stats.reshape(len(sums), 2, -1).take(flat_idx, axis=2),
        )


def _leaf_values(child_stats: np.ndarray, params: TreeParams) -> np.ndarray:
    residual, hessian = child_stats[:2]
    # Clamp the denominator, since a Hessian derived by subtraction may be pure rounding error.
    min_denominator = 1e-12 * abs(hessian[0] + hessian[1]) + _EPSILON
    return (
        params.rate
        * _soft_threshold(residual, params.l1)
        / np.maximum(hessian + params.l2, min_denominator)
    )


def _soft_threshold(residual: np.ndarray, l1: np.ndarray) -> np.ndarray:
    return residual - residual.clip(-l1, l1) if np.count_nonzero(l1) else residual


class _FeatureBundles:
    """Bundles features so that one histogram over code combinations yields every per-code sum."""

    def __init__(self, codes: np.ndarray, n_sums: int) -> None:
        bundles: list[tuple[list[int], np.ndarray]] = []
        for feature_idx in np.argsort(-np.ptp(codes, axis=0), kind="stable"):
            for feature_indices, combination in bundles:
                merged = np.unique(
                    combination * n_sums + codes[:, feature_idx], return_inverse=True
                )[1]
                if merged.max() < _BUNDLE_COMBINATIONS:
                    feature_indices.append(feature_idx)
                    combination[:] = merged
                    break
            else:
                bundles.append(
                    (
                        [feature_idx],
                        np.unique(codes[:, feature_idx], return_inverse=True)[1],
                    )
                )
        self._n_sums, self._bundles = n_sums, []
        for feature_indices, combination in bundles:
            first_rows = np.unique(combination, return_index=True)[1]
            self._bundles.append((combination, codes[first_rows][:, feature_indices].T))

    def sums(
        self, statistics: np.ndarray, node: np.ndarray | None, n_nodes: int
    ) -> np.ndarray:
        """Return one tree's sums by statistic, code and node, excluding patterns at node `n_nodes`.

        If `node` is None, all patterns are at the root.
        """
        sums = np.zeros((len(statistics), self._n_sums, n_nodes + 1))
        width = n_nodes + 1
        for combination, codes in self._bundles:
            bin_idx = combination * width
            if node is not None:
                bin_idx += node
            target_indices = np.add.outer(codes * width, np.arange(width)).reshape(
                len(codes), -1
            )
            for total, statistic in zip(sums, statistics):
                histogram = np.bincount(bin_idx, statistic, target_indices.shape[1])
                for target_idx in target_indices:
                    np.add.at(total.reshape(-1), target_idx, histogram)
                total[-1] = histogram.reshape(-1, width).sum(axis=0)
        return sums[..., :-1]


class _RoundState:
    """A block's lookup tables, plus this round's statistics and node ids by tree and pattern."""

    def __init__(
        self, block: Block, questions: SplitConditions, n_buckets: int
    ) -> None:
        self.answers = SplitEvaluator(questions, block.codes)
        self.patterns = np.arange(len(block))
        self.n_sums = questions.n_codes + 1
        self.place = None
        self.statistics = None
        self._codes = block.codes
        self._rounds = max(_SAMPLED_ROUNDS // n_buckets, 1)
        self._samples: dict[Sampling, np.ndarray] = {}
        # Blocks holding part of a table are reloaded per aggregation, so bundling would not pay off.
        is_bundled = len(block.buckets) == n_buckets and len(block) >= _BUNDLED_PATTERNS
        self.bundles = _FeatureBundles(block.codes, self.n_sums) if is_bundled else None

    @cached_property
    def has_code(self) -> np.ndarray:
        """Indicator matrix of patterns by codes. The last column is all ones."""
        matrix = np.zeros((len(self._codes), self.n_sums))
        matrix[self.patterns, self._codes.T] = matrix[:, -1] = 1.0
        return matrix

    def sample(self, block: Block, sampling: Sampling, number: int) -> np.ndarray:
        """Return the sampled negative and positive counts for round `number`.

        Bernoulli sampling of rows is equivalent to a binomial draw on the pattern counts.
        """
        counts = block.fitted(sampling.held_out)
        if sampling.share == 1:
            return counts
        batch_idx, offset = divmod(number, self._rounds)
        if sampling not in self._samples or not offset:
            samples = counts.astype(np.int64)[..., None].repeat(self._rounds, axis=2)
            for bucket, rows in block.buckets.items():
                rng = np.random.default_rng([sampling.seed, bucket, batch_idx])
                samples[:, rows] = rng.binomial(samples[:, rows], sampling.share)
            self._samples[sampling] = samples.transpose(2, 0, 1).astype(
                float, order="C"
            )
        return self._samples[sampling][offset]


def _start_round(
    questions: SplitConditions,
    samplings: Sequence[Sampling],
    second_order: bool,
    n_buckets: int,
    margin_rows: np.ndarray,
    number: int,
    block: Block,
) -> None:
    state = block.growth = block.growth or _RoundState(block, questions, n_buckets)
    samples = {
        sampling: state.sample(block, sampling, number) for sampling in set(samplings)
    }
    negatives, positives = np.array(
        [samples[sampling] for sampling in samplings]
    ).swapaxes(0, 1)
    row_counts = negatives + positives
    probability = 1 / (1 + np.exp(-block.scores[margin_rows]))
    expected_positives = row_counts * probability
    statistics = [
        positives - expected_positives,
        expected_positives * (1 - probability),
    ]
    state.statistics = np.array(
        statistics if second_order else [*statistics, row_counts]
    )
    state.place = np.arange(len(row_counts))[:, None].repeat(len(block), axis=1)


def _node_sums(tree: np.ndarray, place: np.ndarray, block: Block) -> np.ndarray:
    state = block.growth
    n_trees = len(block.growth.place)
    if state.bundles:
        sums = []
        for tree_slice in run_slices(tree):
            tree_idx = tree[tree_slice.start]
            n_nodes = tree_slice.stop - tree_slice.start
            node_lookup = np.full(place[-1] + 2, n_nodes)
            node_lookup[place[tree_slice]] = np.arange(n_nodes)
            node = (
                node_lookup.take(state.place[tree_idx], mode="clip")
                if place[0] >= n_trees
                else None
            )
            sums.append(
                state.bundles.sums(state.statistics[:, tree_idx], node, n_nodes)
            )
        return np.concatenate(sums, axis=2)

    if len(place) * state.n_sums <= _DENSE_SUMS * n_trees:
        values = state.statistics
        if place[0] >= n_trees:
            values = values.take(tree, axis=1)
            values *= (state.place.take(tree, axis=0) == place[:, None]).astype(float)
        sums = values.reshape(-1, len(block)) @ state.has_code
        return sums.reshape(len(values), len(place), -1).swapaxes(1, 2)

    node_lookup = np.full(place[-1] + 2, -1)
    node_lookup[place] = np.arange(len(place))
    node = node_lookup.take(state.place.ravel(), mode="clip")
    active_idx = np.flatnonzero(node >= 0)
    node = node[active_idx]
    bin_indices = block.codes.T[:, active_idx % len(block)] * np.int64(len(place))
    bin_indices += node
    sums = np.zeros((len(state.statistics), state.n_sums * len(place)))
    for total, statistic in zip(sums, state.statistics):
        values = statistic.take(active_idx)
        np.add.at(total[-len(place) :], node, values)
        for bin_idx in bin_indices:
            np.add.at(total, bin_idx, values)
    return sums.reshape(len(sums), state.n_sums, -1)


def _level_sums(levels: Sequence[_Level], block: Block) -> np.ndarray:
    roots, sums = block.growth.place, []
    for level in levels:
        sums.append(_node_sums(*level.summed, block))
        level.descend(block)
    block.growth.place = roots
    return np.concatenate(sums, axis=2)


def _route_to_children(
    place: np.ndarray, condition: np.ndarray, no_child_ids: np.ndarray, block: Block
) -> None:
    state = block.growth
    next_node = np.arange(no_child_ids[0])
    condition_by_node = np.full(no_child_ids[0], -1)
    next_node[place], condition_by_node[place] = no_child_ids, condition
    state.place = next_node.take(state.place) + state.answers.at(
        condition_by_node, state.place, state.patterns
    )


def _accumulate_scores(
    values: np.ndarray, tree_weights: np.ndarray, block: Block
) -> None:
    place = block.growth.place
    block.scores += tree_weights @ values.take(place - len(place))
