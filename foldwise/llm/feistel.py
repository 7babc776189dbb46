"""A keyed permutation of an integer range of any size, computed independently for each index."""

import numpy as np

from foldwise.llm.kernels import hash64

_NUM_ROUNDS = 6


def permuted(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map each index to its position in the permutation of `range(size)` determined by `key`.

    A Feistel network permutes a domain rounded up to a power of four. Cycle walking re-encrypts
    results until they are below `size`, keeping the mapping bijective (Black and Rogaway, 2002).
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Only numbers below {size} can be permuted")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = 2**half_bits - 1
    round_keys = hash64(
        hash64(np.array([key])) + np.arange(_NUM_ROUNDS, dtype=np.uint64)
    )

    positions = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (hash64(right ^ round_key) & mask)
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= size]
    return positions.view(np.int64)
