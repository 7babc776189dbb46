"""BK-trees over 64-bit values under the Hamming distance (Burkhard and Keller, 1973)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from foldwise.functions.batches import run_start_mask
from foldwise.llm.kernels import concat_ranges

BITS = 64

_PROBE_BATCH_SIZE = 2**11


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class Forest:
    """BK-trees stored as two arrays in level order, where node `t` is the root of tree `t`.

    A child is keyed by its distance to its parent: `edges` holds `65 * parent + distance`, or a
    negative number for a root. It is sorted, so children within a distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, tree_ids: np.ndarray, values: np.ndarray) -> "Forest":
        """Insert each value into its tree, level by level. Tree ids must be consecutive from 0."""
        edge_keys = tree_ids - tree_ids.max() - 1
        levels, edges, n_nodes = [], [], 0
        while len(values):
            order = np.argsort(edge_keys, kind="stable")
            edge_keys = edge_keys[order]
            values = values[order]
            is_new_node = run_start_mask(edge_keys)
            levels.append(values[is_new_node])
            edges.append(edge_keys[is_new_node])
            parent = np.cumsum(is_new_node)[~is_new_node] - 1
            values = values[~is_new_node]
            edge_keys = (n_nodes + parent) * (BITS + 1) + hamming_distance(
                values, levels[-1][parent]
            )
            n_nodes += len(levels[-1])
        return cls(np.concatenate(levels), np.concatenate(edges))

    def matches(
        self, tree_ids: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe, match) arrays for values in each probe's tree within `radius` bits.

        Exact matches are excluded. By the triangle inequality, only edges whose key is within
        `radius` of the probe's distance to the node can lead to a match, so the rest are pruned.
        """
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch_slice = slice(start, start + _PROBE_BATCH_SIZE)
            probe = probes[batch_slice]
            node = tree_ids[batch_slice]
            while len(probe):
                distance = hamming_distance(probe, self.values[node])
                is_match = (distance > 0) & (distance <= radius)
                yield probe[is_match], self.values[node[is_match]]
                base_keys = node * (BITS + 1)
                low = np.searchsorted(
                    self.edges, base_keys + np.maximum(distance - radius, 0)
                )
                high = np.searchsorted(
                    self.edges, base_keys + np.minimum(distance + radius, BITS) + 1
                )
                probe = np.repeat(probe, high - low)
                node = concat_ranges(low, high - low)
