"""Solve for a high-cardinality feature's coefficients locally, in the tasks that hold its rows.

Each row has one category of the feature. Given the remaining *shared* coefficients, a category's
optimal coefficient therefore depends only on its own rows. When those rows are co-located in one
block, a task can solve for it locally, so only the shared coefficients need cross-task aggregation.
"""

import copy
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from foldwise.models.blocks import BLOCK_ROWS, BUCKET, Block, PartitionedTable
from foldwise.models.training_set import COUNTS, PARTITION_PATTERNS, TrainingSet
from foldwise.operators.encoding import CODES
from foldwise.sources.folders import materialize

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Elimination:
    """Identifies which of the `n_codes` coefficients are local: those in `slots` but not `crowded`.

    `crowded` lists the skewed categories, which have too many patterns for one block. Their
    coefficients are shared, and their rows are distributed across buckets.
    """

    n_codes: int
    slots: range
    crowded: np.ndarray

    @classmethod
    def lay_out(cls, training: TrainingSet) -> tuple["Elimination", PartitionedTable]:
        """Build the elimination for the highest-cardinality feature.

        Also returns a table bucketed so that each local category's rows are co-located.
        """
        encoder = training.encoder
        patterns = materialize(training.patterns.select(CODES, *COUNTS))
        slots = max(encoder.slots, key=len)
        n_patterns = patterns.count()
        code = col(CODES)[encoder.slots.index(slots)]
        counts_df = patterns.filter(code < encoder.width).groupBy(code).count()
        skewed = sorted(
            row[0] for row in counts_df.filter(col("count") > BLOCK_ROWS).collect()
        )

        n_buckets = math.ceil(n_patterns / training.bucket_patterns)
        is_distributed = code.isin([*skewed, encoder.width])
        bucket_key = when(is_distributed, xxhash64(CODES)).otherwise(xxhash64(code))
        bucketed_df = patterns.withColumn(
            BUCKET, pmod(bucket_key, lit(n_buckets)).cast("int")
        )
        parallelism = min(training.spark.sparkContext.defaultParallelism, n_buckets)
        partitions = training.partitions or max(
            math.ceil(n_patterns / PARTITION_PATTERNS), parallelism
        )
        table = PartitionedTable(bucketed_df, partitions, n_buckets)
        return cls(encoder.n_codes, slots, np.array(skewed, dtype=int)), table

    def shared_slots(self) -> np.ndarray:
        """Return the shared coefficients' slots in ascending order, ending with the intercept."""
        return np.r_[: self.slots.start, self.crowded, self.slots.stop : self.n_codes]

    def split(self, block: Block) -> tuple[Block, "LocalCategories"]:
        """Return a copy of the block recoded to index `shared_slots`, and its local categories."""
        codes = block.codes
        n_local = len(self.slots) - len(self.crowded)
        rows, cols = ((codes >= self.slots.start) & (codes < self.slots.stop)).nonzero()
        categories = codes[rows, cols]
        is_local = ~np.isin(categories, self.crowded)
        skewed_idx = self.crowded.searchsorted(categories)
        shared = copy.copy(block)
        unset_code = self.n_codes - 1 - n_local
        shared.codes = codes - n_local * (codes >= self.slots.stop)
        shared.codes[rows, cols] = np.where(
            is_local, unset_code, self.slots.start + skewed_idx
        )
        return shared, LocalCategories(rows[is_local], categories[is_local])


class LocalCategories:
    """A block's local categories: their `slots`, their `rows` and each row's `category` index."""

    def __init__(self, rows: np.ndarray, codes: np.ndarray) -> None:
        self.rows = rows
        self.slots, self.category = np.unique(codes, return_inverse=True)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by category, given one value per entry in `rows`."""
        return np.bincount(self.category, values, len(self.slots))

    def solve(self, margins: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Find the coefficients that minimize regularized log loss, given the shared `margins`.

        `sample_weights` holds each pattern's negative and positive weights. Uses Newton's method,
        falling back to bisection when a step exceeds half of the interval bracketing the minimum.
        """
        margins, (negatives, positives) = (
            margins[self.rows],
            sample_weights[:, self.rows],
        )
        low = -2 * self.sums(negatives) - 1
        high = 2 * self.sums(positives) + 1
        coefs = np.zeros(len(self.slots))
        total_weight = negatives + positives
        for _ in range(_MAX_ITERATIONS):
            prob = (1 + np.tanh((margins + coefs[self.category]) / 2)) / 2
            gradient = coefs + self.sums(total_weight * prob - positives)
            step = gradient / (1 + self.sums(total_weight * prob * (1 - prob)))
            if (converged := abs(step) < _TOLERANCE).all():
                return coefs - step
            low = np.where(gradient < 0, coefs, low)
            high = np.where(gradient > 0, coefs, high)
            use_newton = converged | (abs(step) <= (high - low) / 2)
            coefs = np.where(use_newton, coefs - step, (low + high) / 2)
        # After this many iterations, only floating-point error can keep a step above the tolerance.
        return coefs
