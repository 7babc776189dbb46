"""Tree data structures and utilities shared by random forests and gradient boosting."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwise.operators.encoding import Encoder

# Gains within this relative tolerance of the best are tied; the first split condition is chosen.
TIE_TOLERANCE = 1e-6

# Maximum number of (tree, pattern) pairs a task processes at once, to bound memory usage.
MAX_PAIRS_PER_BATCH = 2**20

# Maximum number of entries in a lookup table used only as a performance optimisation.
TABLE_ENTRIES = 2**22

# Number of precomputed random permutations that a node picks from to sample its features.
_NUM_FEATURE_ORDERS = 2**12

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Nodes(NamedTuple):
    """The nodes of multiple trees, in breadth-first order within each tree.

    `question` is the split condition index; condition -1 is always false. `values` holds the score
    contributions of each node's false and true branches. NaN marks a branch with a child node: a
    tree's first NaN points to its second node, the next NaN to its third, and so on.
    """

    tree: np.ndarray
    question: np.ndarray
    gain: np.ndarray
    values: np.ndarray

    def as_lists(self, offsets: np.ndarray) -> dict[str, pa.ListArray]:
        """Return `questions`, `gains` and `values` as Arrow list arrays split at node `offsets`."""
        return {
            "questions": pa.ListArray.from_arrays(
                offsets, self.question.astype(np.int32)
            ),
            "gains": pa.ListArray.from_arrays(offsets, self.gain),
            "values": pa.ListArray.from_arrays(offsets * 2, self.values.ravel()),
        }


class SplitConditions:
    """An encoder's candidate split conditions, stored as arrays."""

    def __init__(self, encoder: Encoder) -> None:
        # The last row is the sentinel condition -1, which has an empty code range.
        table = np.array([*encoder.questions, (0, 0, 0, 0)], dtype=np.int64)
        self.subject, (self.position, self.low, self.high) = (
            table[:-1, 0],
            table.T[1:].copy(),
        )
        self.n_codes = encoder.n_codes
        self.n_features = encoder.width
        self._one_per_code = np.array_equal(
            table[:-1, 2:].T - [[0], [1]], [range(len(self))] * 2
        )

    def __len__(self) -> int:
        return len(self.subject)

    def yes_sums(self, histogram: np.ndarray) -> np.ndarray:
        """Convert sums per (code, node) to true-branch sums per (condition, node)."""
        if self._one_per_code:
            return histogram[..., : len(self), :]
        prefix_sums = histogram.cumsum(axis=-2)
        low = self.low[:-1]
        last = self.high[:-1] - 1
        return (
            prefix_sums[..., last, :]
            - prefix_sums[..., low, :]
            + histogram[..., low, :]
        )


class SplitEvaluator:
    """Evaluates splits on patterns, switching to a lookup table once its cost is amortised."""

    def __init__(self, questions: SplitConditions, codes: np.ndarray) -> None:
        self._questions = questions
        self._codes = codes
        self._table = None
        self._asked = 0

    def at(
        self, condition_ids: np.ndarray, node: np.ndarray, pattern: np.ndarray
    ) -> np.ndarray:
        """Evaluate the split at each pattern's node, given `condition_ids` indexed by node."""
        n_patterns = len(self._codes)
        if self._table is None:
            self._asked += node.size
            if len(self._questions) * n_patterns > min(self._asked, TABLE_ENTRIES):
                return self._compare(condition_ids.take(node), pattern)
            all_pairs = np.arange(len(self._questions) + 1)[:, None], np.arange(
                n_patterns
            )
            self._table = self._compare(*all_pairs).ravel()
        return self._table.take((condition_ids * n_patterns).take(node) + pattern)

    def _compare(self, condition_ids: np.ndarray, pattern: np.ndarray) -> np.ndarray:
        code = self._codes[pattern, self._questions.position[condition_ids]]
        return (code >= self._questions.low[condition_ids]) & (
            code < self._questions.high[condition_ids]
        )


class FeatureOrders:
    """A random feature permutation for each node, determined solely by the node's key."""

    def __init__(self, questions: SplitConditions) -> None:
        self._size = max(questions.n_features, 1)
        n_permutations = min(max(TABLE_ENTRIES // self._size, 1), _NUM_FEATURE_ORDERS)
        # The dtype is wide enough to add the number of features to a rank without overflow.
        ranks = np.arange(
            self._size, dtype=np.int16 if self._size < 2**14 else np.int32
        )
        permutations = np.random.default_rng(0).permuted(
            np.tile(ranks, (n_permutations, 1)), axis=1
        )
        self._turns = permutations[:, questions.subject].copy()

    def turns(self, keys: np.ndarray) -> np.ndarray:
        """Return the split feature's rank in the node's permutation, per (condition, node)."""
        random_bits = (keys >> 32).view(np.int64)
        ranks = self._turns.take(random_bits % len(self._turns), axis=0).T.copy()
        # Fewer permutations are stored for very many features, so also apply a per-node rotation.
        return (
            ranks
            if len(self._turns) == _NUM_FEATURE_ORDERS
            else (ranks + random_bits) % self._size
        )


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers into well-distributed keys, used to identify nodes by their path."""
    keys = keys.view(np.uint64) * _GOLDEN_GAMMA
    return (keys ^ (keys >> 32)) * _GOLDEN_GAMMA
