"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

from foldwise.functions.batches import run_start_mask
from foldwise.llm.kernels import slice_by_size, sizes_to_offsets

# Groups are refined about this many suffixes at a time so that each pass fits in the CPU cache.
_SUFFIX_BATCH_SIZE = 2**15


def find_duplicate_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    owners: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Return the starts of suffixes that share a `max_depth`-byte prefix with a lower owner's.

    The input must be in groups of the given `sizes`, with equal suffixes in the same group and
    owners ascending within each. Each pass splits the groups by their next digit and drops
    single-owner groups. The groups that reach `max_depth` are exactly the duplicated windows.
    Passes are stable, so the first suffix of a group has the lowest owner id.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    duplicates = [starts[:0]]
    pending = _split_into_batches(starts, owners, sizes, 0)
    while pending:
        starts, owners, sizes, depth = pending.pop()
        if depth == max_depth:
            duplicates.append(
                starts[owners > np.repeat(owners[sizes_to_offsets(sizes)[:-1]], sizes)]
            )
        else:
            order, group_starts, digit_bytes = _split(
                uint64_view[starts + depth], sizes, max_depth - depth
            )
            order, sizes = find_multi_owner_groups(order, group_starts, owners)
            pending += _split_into_batches(
                starts[order], owners[order], sizes, depth + digit_bytes
            )
    return np.sort(np.concatenate(duplicates))


def find_multi_owner_groups(
    order: np.ndarray, group_starts: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split `order` at `group_starts` and return the members and sizes of multi-owner groups."""
    sizes = np.diff(group_starts, append=len(order))
    is_multi_owner = (
        owners[order[group_starts]] != owners[order[group_starts + sizes - 1]]
    )
    return order[np.repeat(is_multi_owner, sizes)], sizes[is_multi_owner]


def _split_into_batches(
    starts: np.ndarray, owners: np.ndarray, sizes: np.ndarray, depth: int
) -> list[tuple]:
    offsets, batches = sizes_to_offsets(sizes), []
    for group_slice in slice_by_size(sizes, _SUFFIX_BATCH_SIZE):
        suffix_slice = slice(offsets[group_slice.start], offsets[group_slice.stop])
        batches.append(
            (starts[suffix_slice], owners[suffix_slice], sizes[group_slice], depth)
        )
    return batches


def _split(
    next_bytes: np.ndarray, sizes: np.ndarray, max_bytes: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort each group by its next digit; return the order, new group starts and digit byte width.

    Group id, digit and current index are packed into one 64-bit key. The digit uses the bits left
    over by the other two.
    """
    index_bits = (len(next_bytes) - 1).bit_length()
    digit_bytes = min((64 - index_bits - (len(sizes) - 1).bit_length()) // 8, max_bytes)
    keys = np.repeat(np.arange(len(sizes), dtype=np.uint64) << (8 * digit_bytes), sizes)
    keys |= next_bytes >> (64 - 8 * digit_bytes)
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    group_starts = np.flatnonzero(run_start_mask(keys >> index_bits))
    keys &= 2**index_bits - 1
    return keys.view(np.int64), group_starts, digit_bytes
