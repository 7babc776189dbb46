"""Arrow batch helpers for grouping rows by key and summing arrays across partitions."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

# Number of values per chunk when serializing partial sums.
_CHUNK_VALUES = 2**11

# Maximum number of values, across all tasks, to collect without first aggregating in a shuffle.
_COLLECTED_VALUES = 2**22


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def align_batches_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer key so that no key spans multiple output tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        split_idx = (
            int(np.searchsorted(keys, buffer[-1][key][-1].as_py(), "right"))
            if buffer
            else 0
        )
        if buffer and split_idx < len(batch):
            yield pa.Table.from_batches([*buffer, batch[:split_idx]])
            buffer, batch = [], batch[split_idx:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Yield one table per key value. The batches must be sorted by `key`."""
    for table in align_batches_by_key(batches, key):
        yield from (
            table[group_slice] for group_slice in run_slices(table[key].to_numpy())
        )


def array_sum(
    df: DataFrame,
    terms: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    partitions: float = math.inf,
) -> np.ndarray:
    """Apply `terms` to each partition and return the element-wise sum of the resulting arrays.

    Unless `partitions` is known to be small, partial sums are merged in a shuffle so that only one
    array is collected to the driver. All-zero chunks are not transferred.
    """
    size = math.prod(shape)
    schema = "start long, chunk binary"

    def serialize_chunks(total: np.ndarray) -> Batches:
        chunks = {
            start: total[start : start + _CHUNK_VALUES]
            for start in range(0, size, _CHUNK_VALUES)
        }
        if nonzero := {
            start: chunk.tobytes() for start, chunk in chunks.items() if chunk.any()
        }:
            yield pa.record_batch(
                {"start": list(nonzero), "chunk": list(nonzero.values())}
            )

    def sum_chunks(rows: Iterable[tuple[int, bytes]]) -> np.ndarray:
        total = np.zeros(size)
        for start, chunk in rows:
            total[start : start + _CHUNK_VALUES] += np.frombuffer(chunk)
        return total

    def compute_partial_sums(batches: Batches) -> Batches:
        return serialize_chunks(sum(map(np.ravel, terms(batches)), np.zeros(size)))

    def merge_partial_sums(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return serialize_chunks(sum_chunks(rows))

    sums_df = df.mapInArrow(compute_partial_sums, schema)
    if partitions * size > _COLLECTED_VALUES:
        sums_df = sums_df.repartition("start").mapInArrow(merge_partial_sums, schema)
    return sum_chunks(sums_df.collect()).reshape(shape)
