"""Train deep Gini trees on a partitioned table with task-local subtrees (after Panda et al., 2009).

Only the upper levels are built from full-table aggregations. Once a level is wide enough, each
small node that still needs splitting becomes a subtree root, identified by the `bud` column. Its
sampled patterns are shuffled to a single task, which builds the whole subtree. A node's random
draws are determined by its path, so the trees do not depend on where the subtrees start.

Nodes are emitted in chunks of a single depth, keyed by the path of an upper-level node or subtree
root. Sorting the chunks by depth and path restores each tree's breadth-first order.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten, sort_array, struct

from foldwise.functions.arrays import from_matrix
from foldwise.functions.batches import Batches, run_start_mask, align_batches_by_key
from foldwise.models.blocks import NO_FOLD, Block, DistributedBlocks, LocalBlocks
from foldwise.models.gini_trees import (
    GiniGrower,
    Limits,
    TreeBatch,
    Sampler,
    child_keys,
    place,
)
from foldwise.models.trees import Nodes, SplitConditions
from foldwise.operators.encoding import CODES

# Subtrees start at the first level with more than this many nodes to split, across all trees.
WIDE_LEVEL = 2**13

# Maximum number of sampled rows per subtree, which also bounds its number of patterns.
BUD_ROWS = 2**17

_NODE_ARRAYS = ("questions", "gains", "values")
_MEMBER_SCHEMA = (
    f"bud long, {CODES} array<int>, negatives array<double>, positives array<double>"
)


class _SubtreeRoots(NamedTuple):
    """The tree index, parent depth, branch path from the tree root and key of each subtree root."""

    tree: np.ndarray
    depth: np.ndarray
    path: np.ndarray
    keys: np.ndarray


def grow_trees(
    blocks: DistributedBlocks, questions: SplitConditions, tree_batch: TreeBatch
) -> DataFrame:
    """Train a batch of trees and return one row of node arrays per zero-based `tree` index."""
    grower = GiniGrower(questions)
    recorder = _UpperLevelRecorder(len(tree_batch.numbers))
    grower.levels(
        blocks, tree_batch.limits, grower.plant(blocks, tree_batch), recorder.set_buds
    )
    chunks_df = blocks.spark.createDataFrame(pa.Table.from_batches(recorder.chunks))
    if recorder.n_buds:
        members_df = blocks.map(
            partial(_iter_subtree_members, tree_batch.sampler), _MEMBER_SCHEMA
        )
        grow_subtrees = partial(
            _grow_subtrees, questions, tree_batch.limits, recorder.buds()
        )
        partitioned_df = members_df.repartition("bud").sortWithinPartitions("bud")
        chunks_df = chunks_df.union(
            partitioned_df.mapInArrow(grow_subtrees, chunks_df.schema)
        )
    sorted_chunks = sort_array(collect_list(struct("depth", "path", *_NODE_ARRAYS)))
    node_arrays = [flatten(sorted_chunks[name]).alias(name) for name in _NODE_ARRAYS]
    return chunks_df.groupBy("tree").agg(*node_arrays)


class _UpperLevelRecorder:
    """Records the levels built from full-table aggregations and selects the subtree roots."""

    def __init__(self, n_trees: int) -> None:
        self.chunks, self.n_buds = [], 0
        self._buds, self._paths = [], np.full(n_trees, "")

    def set_buds(self, level: Nodes, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Record a level and select subtree roots among its children.

        Return the level's values with each new root's NaN replaced by `-1 - subtree_id`.
        """
        node_indices = np.arange(len(keys))
        depth = np.full(len(keys), len(self.chunks) + 1)
        self.chunks.append(
            _split_level(level, node_indices, level.tree, depth, self._paths)
        )
        needs_split = np.isnan(level.values)
        paths = np.strings.add(self._paths[:, None], ["0", "1"])
        is_subtree_root = (
            needs_split
            & (rows <= BUD_ROWS)
            & (self.n_buds > 0 or needs_split.sum() > WIDE_LEVEL)
        )

        parent, branch = is_subtree_root.nonzero()
        root_keys = child_keys(keys[parent], branch)
        self._buds.append(
            _SubtreeRoots(
                level.tree[parent], depth[parent], paths[is_subtree_root], root_keys
            )
        )
        values = level.values.copy()
        values[is_subtree_root] = -1 - self.n_buds - np.arange(len(parent))
        self._paths, self.n_buds = paths[
            needs_split & ~is_subtree_root
        ], self.n_buds + len(parent)
        return values

    def buds(self) -> _SubtreeRoots:
        """Return all subtree roots, indexed by subtree ID."""
        return _SubtreeRoots(*map(np.concatenate, zip(*self._buds)))


def _iter_subtree_members(
    sampler: Sampler, blocks: Iterator[tuple[pa.Table, Block]]
) -> Batches:
    for _, block in blocks:
        samples = sampler(block)
        leaf_values = block.growth.leaves.reshape(len(block), -1)
        pattern, tree = np.nonzero((leaf_values < 0) & samples.any(axis=0))
        if len(pattern):
            subtree_ids = (-1 - leaf_values[pattern, tree]).astype(np.int64)
            list_arrays = map(
                from_matrix, (block.codes[pattern], *samples[:, pattern, tree, None])
            )
            yield pa.record_batch(
                [subtree_ids, *list_arrays], ["bud", CODES, "negatives", "positives"]
            )


def _grow_subtrees(
    questions: SplitConditions, limits: Limits, roots: _SubtreeRoots, batches: Batches
) -> Batches:
    grower = GiniGrower(questions)
    for batch in align_batches_by_key(batches, "bud"):
        subtree_ids, root_indices = np.unique(
            batch["bud"].to_numpy(), return_inverse=True
        )
        tree, depth, path, keys = (field[subtree_ids] for field in roots)
        subtree_limits = limits.take(tree)._replace(
            max_depth=limits.max_depth[tree] - depth
        )
        block = Block(batch)
        place(
            questions, np.arange(len(block)), root_indices, block.fitted(NO_FOLD), block
        )
        for relative_depth, level in enumerate(
            grower.levels(LocalBlocks(block, 0), subtree_limits, keys), start=1
        ):
            starts = np.flatnonzero(run_start_mask(level.tree))
            subtree = level.tree[starts]
            yield _split_level(
                level,
                starts,
                tree[subtree],
                depth[subtree] + relative_depth,
                path[subtree],
            )


def _split_level(
    level: Nodes,
    starts: np.ndarray,
    tree: np.ndarray,
    depth: np.ndarray,
    path: np.ndarray,
) -> pa.RecordBatch:
    """Split a level's nodes at the `starts` offsets and return one row per chunk."""
    offsets = np.append(starts, len(level.tree)).astype(np.int32)
    return pa.record_batch(
        {"tree": tree, "depth": depth, "path": path, **level.as_lists(offsets)}
    )
