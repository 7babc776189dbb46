"""NumPy helpers shared by the executor-side code of several operators."""

import numpy as np

from foldwise.functions.batches import run_slices

# SplitMix64 constants (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values. Every input bit affects every output bit."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive items of the given sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size exceeds `limit` by at most one item."""
    return run_slices(sizes_to_offsets(sizes)[:-1] // limit)


class RollingHash:
    """Polynomial hashes of arbitrary array slices, computed from prefix sums. Use the high bits."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values) + 1, _GOLDEN_GAMMA, np.uint64).cumprod()
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._inverse_powers = powers[::-1] * pow(int(powers[-1]), -1, 2**64)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each `[start, end)` range."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def rolling(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of `width` values."""
        return self.between(slice(None, -width), slice(width, None))
