"""Random forests of Gini trees (Breiman, 2001)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from foldwise.functions.columns import collection_literal
from foldwise.models.base import Fit, require
from foldwise.models.blocks import (
    Block,
    Blocks,
    LocalBlocks,
    PartitionedTable,
    start_scores,
)
from foldwise.models.gini_trees import GiniGrower, Limits, TreeBatch, Sampler
from foldwise.models.subtrees import WIDE_LEVEL, grow_trees
from foldwise.models.training_set import TrainingSet
from foldwise.models.tree_ensemble import FittedTreeBatch, Series, TreeClassifier
from foldwise.models.trees import MAX_PAIRS_PER_BATCH, SplitConditions

# Limit on the trees that share a pass over the patterns. It is exceeded when needed to reach
# `_MIN_PAIRS` (tree, pattern) pairs.
_MAX_TREES_PER_STEP = 128
_MIN_PAIRS = 2**15

# Number of consecutive trees whose bootstrap samples share one random stream.
_TREES_PER_DRAW = 16


@dataclass(frozen=True)
class RandomForest(TreeClassifier):
    """A random forest that predicts the mean positive fraction of the leaves a row reaches.

    Each split considers `max_features` sampled features, by default the square root of the feature
    count. `min_samples_split` and `min_samples_leaf` are row counts. Depth is unlimited unless
    `max_depth` is set.
    """

    n_estimators: int = 100
    max_features: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    bootstrap: bool = True
    max_depth: int | None = None
    seed: int = 42

    scores_are_margins = False
    importance = "tree_share"

    def __post_init__(self) -> None:
        require(self.n_estimators >= 1, "n_estimators must be at least 1")
        require(self.min_samples_leaf >= 1, "min_samples_leaf must be at least 1")

    @classmethod
    def batches(
        cls, training: TrainingSet, series: list[Series]
    ) -> list[Sequence[Series]]:
        """Assign series round-robin by size to balance the number of trees per task.

        On a partitioned table, only series that can share passes are batched together, which limits
        the number of scores each batch stores.
        """
        by_size = sorted(series, key=lambda s: -s.classifier.n_estimators)
        if isinstance(training.table, PartitionedTable):
            return _pack_series(by_size, _trees_per_step(training.table.block_rows))
        n_batches = min(len(series), 4 * training.table.parallel_batches)
        return [by_size[start::n_batches] for start in range(n_batches)]

    @classmethod
    def fit_batches(
        cls, training: TrainingSet, series: list[Series]
    ) -> list[Sequence[Series]]:
        """Create one batch per chunk of trees, so that even a single forest trains in parallel."""
        chunk_size = _trees_per_step(training.table.block_rows)
        chunks = []
        for forest, held_out, sizes, _ in series:
            for start in range(0, forest.n_estimators, chunk_size):
                stop = min(start + chunk_size, forest.n_estimators)
                chunks.append(
                    Series(replace(forest, n_estimators=stop), held_out, sizes, start)
                )
        return _pack_series(chunks, chunk_size)

    @classmethod
    def grow(
        cls, blocks: Blocks, conditions: SplitConditions, batch: Sequence[Series]
    ) -> Iterator[FittedTreeBatch]:
        """Grow trees in chunks, sharing each level's pass across hyperparameters and folds."""
        fit_series_ids, sizes = np.array(
            [
                (idx, size)
                for idx, series in enumerate(batch)
                for size in series.sizes.values()
            ]
        ).T[:, :, None]
        blocks.update(partial(start_scores, np.zeros(len(sizes))))
        grower = GiniGrower(conditions)
        for series_ids, tree_batch in _iter_tree_batches(blocks, conditions, batch):
            weights = (
                (fit_series_ids == series_ids) & (tree_batch.numbers < sizes)
            ).astype(float)
            nodes = grower.grow(blocks, tree_batch, weights)
            blocks.settle()
            yield FittedTreeBatch(series_ids, tree_batch.numbers, nodes)

    @classmethod
    def tree_rows(
        cls, conditions: SplitConditions, blocks: Blocks, batch: Sequence[Series]
    ) -> dict | DataFrame:
        """Return trees as rows. On a partitioned table, tasks grow deep levels and assemble trees."""
        if isinstance(blocks, LocalBlocks):
            return super().tree_rows(conditions, blocks, batch)
        ((series_ids, tree_batch),) = _iter_tree_batches(blocks, conditions, batch)
        fits_by_tree = [
            [
                {"fit_no": fit, "tree_no": n}
                for fit, size in batch[idx].sizes.items()
                if n < size
            ]
            for idx, n in zip(series_ids, tree_batch.numbers.tolist())
        ]
        lookup = collection_literal(
            fits_by_tree, "array<array<struct<fit_no: long, tree_no: long>>>"
        )
        trees_df = grow_trees(blocks, conditions, tree_batch)
        return trees_df.select(inline(lookup[col("tree")]), "*").drop("tree")

    @classmethod
    def held_out_accuracy(cls, training: TrainingSet, fits: Sequence[Fit]) -> DataFrame:
        """Compute each fit's accuracy on its held-out fold.

        Trees that may need task-local subtree training are materialized first and then scored.
        """
        table = training.table
        depth = max(fit.classifier.max_depth or math.inf for fit in fits)
        depth_threshold = 1 + math.log2(WIDE_LEVEL / _trees_per_step(table.block_rows))
        if isinstance(table, PartitionedTable) and depth > depth_threshold:
            return super(TreeClassifier, cls).held_out_accuracy(training, fits)
        return super().held_out_accuracy(training, fits)

    def tree_settings(self) -> "RandomForest":
        """Return normalized per-tree settings. A split always needs enough rows for two leaves."""
        min_split = max(self.min_samples_split, 2 * self.min_samples_leaf)
        return replace(self, n_estimators=1, min_samples_split=min_split)

    def _limits(self, n_features: int) -> tuple:
        """Return the `Limits` field values for one tree."""
        n_sampled = self.max_features or math.isqrt(n_features)
        depth = self.max_depth or math.inf
        return (
            n_sampled,
            depth,
            self.min_samples_split,
            self.min_samples_leaf,
            self.seed,
        )

    def _sample(
        self, held_out: int, offsets: np.ndarray, tree_ids: np.ndarray, block: Block
    ) -> np.ndarray:
        """Return the sampled training row counts, indexed by (class, pattern, tree)."""
        counts = block.fitted(held_out)
        samples = counts[..., None].repeat(len(tree_ids), axis=2)
        streams = range(
            tree_ids[0] // _TREES_PER_DRAW, tree_ids[-1] // _TREES_PER_DRAW + 1
        )
        for bucket, rows in block.buckets.items():
            if self.bootstrap and (freqs := counts[:, rows]).any():
                resample = partial(
                    _bootstrap_bucket, freqs[freqs > 0], offsets, bucket, self.seed
                )
                resampled = np.vstack(list(map(resample, streams)))
                samples[:, rows][freqs > 0] = resampled[
                    tree_ids - streams[0] * _TREES_PER_DRAW
                ].T
        return samples


def _pack_series(series: Sequence[Series], max_trees: int) -> list[Sequence[Series]]:
    """Pack consecutive series into batches of up to `max_trees`. A larger series gets its own."""
    batches, remaining = [], 0
    for s in series:
        n_trees = s.classifier.n_estimators - s.first
        if n_trees > remaining:
            batches.append([])
            remaining = max_trees
        batches[-1].append(s)
        remaining -= n_trees
    return batches


def _iter_tree_batches(
    blocks: Blocks, conditions: SplitConditions, batch: Sequence[Series]
) -> Iterator[tuple[np.ndarray, TreeBatch]]:
    """Yield (series index per tree, `TreeBatch`) for each chunk of trees in the batch."""
    forests, folds, *_ = zip(*batch)
    count_rows = partial(_count_bucket_rows, np.array(folds), blocks.n_buckets)
    bucket_counts = blocks.total(count_rows, (len(batch), blocks.n_buckets + 1))
    offsets = bucket_counts.astype(np.int64).cumsum(axis=1)
    limits = Limits(
        *map(np.array, zip(*(rf._limits(conditions.n_features) for rf in forests)))
    )
    for chunk in _iter_tree_chunks(batch, _trees_per_step(blocks.block_rows)):
        series_ids = np.repeat(
            list(chunk), [len(tree_ids) for tree_ids in chunk.values()]
        )
        samplers = [
            partial(forests[i]._sample, folds[i], offsets[i], chunk[i]) for i in chunk
        ]
        tree_ids, sampler = np.concatenate(list(chunk.values())), partial(
            _concat_samples, samplers
        )
        yield series_ids, TreeBatch(tree_ids, limits.take(series_ids), sampler)


def _iter_tree_chunks(
    batch: Sequence[Series], max_trees: int
) -> Iterator[dict[int, np.ndarray]]:
    """Yield chunks of at most `max_trees` trees, each mapping series index to tree numbers."""
    chunk = {}
    for idx, series in enumerate(batch):
        stop = series.classifier.n_estimators
        for start in range(series.first, stop, max_trees):
            tree_ids = np.arange(start, min(start + max_trees, stop))
            if sum(map(len, chunk.values())) + len(tree_ids) > max_trees:
                yield chunk
                chunk = {}
            chunk[idx] = tree_ids
    yield chunk


def _concat_samples(samplers: Sequence[Sampler], block: Block) -> np.ndarray:
    return np.concatenate([sampler(block) for sampler in samplers], axis=2)


def _count_bucket_rows(
    held_out: np.ndarray, n_buckets: int, block: Block
) -> np.ndarray:
    """Count the block's training rows per bucket for each held-out fold, with a leading zero."""
    totals = np.zeros((len(held_out), n_buckets + 1))
    counts = block.fitted(held_out).sum(axis=0)
    for bucket, patterns in block.buckets.items():
        totals[:, bucket + 1] = counts[:, patterns].sum(axis=1)
    return totals


def _bootstrap_bucket(
    counts: np.ndarray, offsets: np.ndarray, bucket: int, *key: int
) -> np.ndarray:
    """Draw one bucket's portion of several bootstrap samples, each exactly the size of the table.

    `offsets` holds the cumulative row count before each bucket. Draws are allocated by repeatedly
    bisecting the bucket range, using seeded random streams that every task can reproduce. The
    bucket's own draws are then sampled in proportion to `counts`.
    """
    low = 0
    high = len(offsets) - 1
    draws = np.full(_TREES_PER_DRAW, offsets[-1])
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = (offsets[middle] - offsets[low]) / (
            offsets[high] - offsets[low]
        )
        left = np.random.default_rng([*key, low, high]).binomial(draws, left_fraction)
        low, high, draws = (
            (low, middle, left) if bucket < middle else (middle, high, draws - left)
        )
    return np.random.default_rng([*key, low, high]).multinomial(
        draws, counts / counts.sum()
    )


def _trees_per_step(block_rows: int) -> int:
    """Return the number of trees to grow at once."""
    return max(
        min(MAX_PAIRS_PER_BATCH // block_rows, _MAX_TREES_PER_STEP),
        _MIN_PAIRS // block_rows,
        1,
    )
