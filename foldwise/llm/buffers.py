"""Helpers for buffering Arrow tables and converting binary columns to and from raw buffers."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from foldwise.llm.kernels import sizes_to_offsets


def buffer_tables(tables: Iterable[pa.Table], target_bytes: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into tables of roughly `target_bytes` each."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary or string column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary column by splitting `values` into consecutive slices of the given sizes."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
