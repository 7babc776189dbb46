"""Two strategies for distributing iterative training over a Spark cluster.

A learner reads the pattern table as blocks of arrays and only requests sums over all blocks, such
as gradients or split histograms.

* `BroadcastTable` (task-parallel): the aggregated patterns fit in one block, as they do for a few
  categorical features on any number of rows. Spark distributes the *fits* of a search across tasks,
  so a thousand boosting rounds run in a single job.
* `PartitionedTable` (data-parallel): the patterns stay partitioned across the cluster. Each sum is
  a Spark aggregation shared by all fits in a batch, and only the model-sized result is collected.

Patterns are hashed into small *buckets*, which are never split across blocks. Rows are sampled per
bucket, so a seed produces the same model on either table, regardless of partitioning.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.functions.arrays import from_matrix, to_matrix
from foldwise.functions.batches import (
    Batches,
    array_sum,
    run_slices,
    align_batches_by_key,
)
from foldwise.operators.encoding import CODES
from foldwise.operators.metrics import roc_auc_from_counts
from foldwise.session import run_concurrently
from foldwise.sources.folders import materialize

Batch = TypeVar("Batch")

# Maximum entries (patterns x codes) in a broadcast block: 256 MB as a dense matrix of doubles.
BLOCK_ENTRIES = 2**25

# Maximum number of patterns a task processes at once on a partitioned table.
BLOCK_ROWS = 10_000

# Number of pending updates that triggers a checkpoint. Until then, every pass replays them.
_MAX_PENDING = 20

# Number of batches that submit jobs concurrently on a partitioned table.
_CONCURRENT_BATCHES = 8

BUCKET = "bucket"

# Sentinel fold index for a fit with no held-out data.
NO_FOLD = -1


class Block:
    """A chunk of patterns stored as arrays, along with their training state.

    `codes` is indexed by (pattern, position) and `scores` by (fit, pattern). `buckets` maps each
    bucket ID to its slice of patterns.
    """

    def __init__(self, batch: pa.Table) -> None:
        self.codes = to_matrix(batch[CODES])
        has_scores = "scores" in batch.schema.names
        self.scores = to_matrix(batch["scores"]).T.copy() if has_scores else None
        bucket_ids = (
            batch[BUCKET].to_numpy() if BUCKET in batch.schema.names else np.zeros(0)
        )
        self.buckets = {
            int(bucket_ids[rows.start]): rows for rows in run_slices(bucket_ids)
        }
        self.growth = None
        fold_counts = np.stack(
            [to_matrix(batch[name]).T for name in ("negatives", "positives")]
        )
        # Append an empty fold for `NO_FOLD` to index.
        self._held_out = np.pad(fold_counts.astype(float), [(0, 0), (0, 1), (0, 0)])
        self._fitted = self._held_out.sum(axis=1, keepdims=True) - self._held_out

    def __len__(self) -> int:
        return len(self.codes)

    def fitted(self, held_out: int | np.ndarray) -> np.ndarray:
        """Return negative and positive counts per pattern, excluding each given fold."""
        return self._fitted[:, held_out]

    def held_out(self, held_out: int | np.ndarray) -> np.ndarray:
        """Return negative and positive counts per pattern within each given fold."""
        return self._held_out[:, held_out]


def start_scores(values: np.ndarray, block: Block) -> None:
    """Initialize the scores of all patterns in a block to one constant per fit."""
    block.scores = np.repeat(values[:, None], len(block), axis=1)


# Returns a block's scores, negative counts and positive counts, each indexed by (curve, pattern).
Curves = Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


class LocalBlocks:
    """A training run on a table held entirely in one task's memory."""

    def __init__(self, block: Block, n_buckets: int) -> None:
        self._block = block
        self.block_rows = len(block)
        self.n_buckets = n_buckets

    def total(
        self, agg_fn: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum `agg_fn` over all blocks and return an array of the given shape."""
        return agg_fn(self._block).reshape(shape)

    def update(self, update_fn: Callable[[Block], None]) -> None:
        """Apply an in-place state update to every block."""
        update_fn(self._block)

    def settle(self) -> None:
        """Mark a safe point to checkpoint, where `scores` is the only training state."""

    def roc_auc(self, curves_fn: Curves, n_curves: int) -> np.ndarray:
        """Compute the exact ROC AUC of each curve, or NaN if the curve is missing a class."""
        aucs = np.full(n_curves, np.nan)
        cached_scores = None
        for curve_id, (scores, negatives, positives) in enumerate(
            zip(*curves_fn(self._block))
        ):
            if not np.array_equal(scores, cached_scores):
                cached_scores = scores
                ranks = np.unique(scores, return_inverse=True)[1]
            negatives = np.bincount(ranks, negatives)
            positives = np.bincount(ranks, positives)
            if n_pairs := negatives.sum() * positives.sum():
                aucs[curve_id] = (
                    positives @ (negatives.cumsum() - negatives / 2) / n_pairs
                )
        return aucs


class DistributedBlocks:
    """A training run on a partitioned table, implementing the `LocalBlocks` API with Spark jobs.

    Tasks are stateless between jobs. Each replays the pending updates on top of the latest score
    checkpoint, so losing an executor only loses its running tasks.
    """

    block_rows = BLOCK_ROWS

    def __init__(
        self, patterns: DataFrame, n_buckets: int = 0, partitions: float = math.inf
    ) -> None:
        self._patterns = patterns
        self.n_buckets = n_buckets
        self._partitions = partitions
        self._pending: list[Callable[[Block], None]] = []
        self.spark = patterns.sparkSession

    def total(
        self, agg_fn: Callable[[Block], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        iter_blocks = self._replay()

        def iter_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
            return (agg_fn(block) for _, block in iter_blocks(batches))

        return array_sum(self._patterns, iter_partial_sums, shape, self._partitions)

    def update(self, update_fn: Callable[[Block], None]) -> None:
        self._pending.append(update_fn)

    def settle(self) -> None:
        if len(self._pending) < _MAX_PENDING:
            return
        input_schema = self._patterns.drop("scores").schema
        columns = input_schema.names

        def append_scores(blocks):
            for rows, block in blocks:
                scored = rows.select(columns).append_column(
                    "scores", from_matrix(block.scores.T)
                )
                yield from scored.combine_chunks().to_batches()

        scored_df = self.map(
            append_scores, f"{input_schema.toDDL()}, scores array<double>"
        )
        self._patterns = materialize(scored_df)
        self._pending = []

    def roc_auc(self, curves_fn: Curves, n_curves: int) -> np.ndarray:
        def iter_points(blocks):
            for _, block in blocks:
                columns = [
                    np.arange(n_curves).repeat(len(block)),
                    *map(np.ravel, curves_fn(block)),
                ]
                yield pa.record_batch(
                    columns, ["curve", "score", "negatives", "positives"]
                )

        df = self.map(
            iter_points, "curve long, score double, negatives double, positives double"
        )
        aucs = {
            row.curve: row.auc for row in roc_auc_from_counts(df, ["curve"]).collect()
        }
        return np.array([aucs[curve_id] for curve_id in range(n_curves)], dtype=float)

    def map(self, map_fn: Callable[[Iterator], Batches], schema: str) -> DataFrame:
        """Apply `map_fn` to each partition's iterator of (stored rows, updated block) pairs."""
        iter_blocks = self._replay()
        return self._patterns.mapInArrow(
            lambda batches: map_fn(iter_blocks(batches)), schema
        )

    def _replay(self) -> Callable[[Batches], Iterator[tuple[pa.Table, Block]]]:
        updates = tuple(self._pending)
        is_bucketed = self.n_buckets > 0

        def iter_blocks(batches: Batches) -> Iterator[tuple[pa.Table, Block]]:
            chunks = (
                batch.slice(start, BLOCK_ROWS)
                for batch in batches
                for start in range(0, len(batch), BLOCK_ROWS)
            )
            for rows in (
                align_batches_by_key(chunks, BUCKET)
                if is_bucketed
                else map(pa.table, chunks)
            ):
                block = Block(rows)
                for update_fn in updates:
                    update_fn(block)
                yield rows, block

        return iter_blocks


Blocks = LocalBlocks | DistributedBlocks

# Returns a dict of result columns. On `DistributedBlocks`, it may return a DataFrame instead.
BatchTask = Callable[[Blocks, Batch], dict[str, object] | DataFrame]


class BroadcastTable:
    """A pattern table of `size` rows that is known to fit in one block."""

    def __init__(self, patterns: DataFrame, size: int, n_buckets: int) -> None:
        self.block_rows, self._n_buckets = size, n_buckets
        self._spark = patterns.sparkSession
        self.parallel_batches = self._spark.sparkContext.defaultParallelism
        self._batch = self._spark.sparkContext.broadcast(
            _sort_within_buckets(patterns.coalesce(1)).toArrow()
        )

    def run(
        self, task_fn: BatchTask, batches: Sequence[Batch], schema: pa.Schema
    ) -> DataFrame:
        """Return the results of `task_fn` for each batch of fits, using one task per batch."""
        broadcast = self._batch
        n_buckets = self._n_buckets

        def run_partition(id_chunks):
            for chunk in id_chunks:
                for idx in chunk["id"].to_pylist():
                    columns = task_fn(
                        LocalBlocks(Block(broadcast.value), n_buckets), batches[idx]
                    )
                    yield pa.record_batch(columns, schema=schema)

        batch_ids_df = self._spark.range(len(batches), numPartitions=len(batches))
        return batch_ids_df.mapInArrow(run_partition, from_arrow_schema(schema))


class PartitionedTable:
    """A pattern table of any size, partitioned by bucket."""

    parallel_batches = 1
    block_rows = BLOCK_ROWS

    def __init__(self, patterns: DataFrame, partitions: int, n_buckets: int) -> None:
        self.partitions = partitions
        self._n_buckets = n_buckets
        self._patterns = materialize(
            _sort_within_buckets(patterns.repartitionById(partitions, BUCKET))
        )

    def run(
        self, task_fn: BatchTask, batches: Sequence[Batch], schema: pa.Schema
    ) -> DataFrame:
        """Run `task_fn` on the batches of fits concurrently and union the results."""
        spark = self._patterns.sparkSession

        def run_batch(batch: Batch) -> DataFrame:
            result = task_fn(
                DistributedBlocks(self._patterns, self._n_buckets, self.partitions),
                batch,
            )
            if isinstance(result, dict):
                result = spark.createDataFrame(pa.table(result, schema=schema))
            return materialize(result)

        calls = {idx: partial(run_batch, batch) for idx, batch in enumerate(batches)}
        return reduce(
            DataFrame.union,
            run_concurrently(spark, calls, _CONCURRENT_BATCHES).values(),
        )


def split_evenly(
    items: Sequence, target_batches: int, max_batch_size: int
) -> list[Sequence]:
    """Split items into `target_batches` even chunks, or more to stay within `max_batch_size`."""
    n_batches = min(
        len(items), max(target_batches, math.ceil(len(items) / max(max_batch_size, 1)))
    )
    boundaries = [len(items) * idx // n_batches for idx in range(n_batches + 1)]
    return [items[start:stop] for start, stop in zip(boundaries, boundaries[1:])]


def _sort_within_buckets(patterns: DataFrame) -> DataFrame:
    """Sort patterns within each bucket so that row sampling is reproducible."""
    return patterns.sortWithinPartitions(BUCKET, CODES, "negatives", "positives")
