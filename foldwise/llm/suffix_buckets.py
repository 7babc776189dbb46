"""Partition the suffixes of a corpus into bounded buckets so that equal windows share a bucket.

Suffixes are compared only on their first `window` bytes. The partition key is the window's anchor,
or minimizer: the short substring with the lowest hash (Roberts et al., 2004). Adjacent suffixes
usually share an anchor and are shuffled as one segment, which costs about 3.5 bytes per suffix
before compression. Partitioning by prefix would cost a full window per suffix.

Segment tables have the columns `bucket`, `doc_id`, `start`, `size`, `anchor` and `data`.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from foldwise.functions.batches import Batches, run_slices, run_start_mask
from foldwise.llm.buffers import to_binary_column, buffer_tables, flatten_bytes
from foldwise.llm.kernels import RollingHash, concat_ranges, hash64
from foldwise.llm.texts import text_slices

# Sentinel anchor for a known duplicate of an earlier document's segment, shuffled without its data.
DUPLICATE_MARKER = -1

_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("size", "<i4"), ("anchor", "<i4")]
)
_ANCHOR_BITS = 20

# Segments are deduplicated and compressed within buffers of this size.
_BUFFER_BYTES = 2**24
_MIN_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class _PartitionLevel:
    """One level of partitioning. The next level repartitions its skewed (`crowded`) buckets."""

    anchor: int
    buckets: range
    crowded: tuple[int, ...] = ()


def build_packed_buckets(texts: DataFrame, window: int, bucket_size: int) -> DataFrame:
    """Return all windows of the texts as compressed packs of segments, each with its `bucket`.

    A counting pass finds buckets with more than twice `bucket_size` suffixes, a skew caused by very
    frequent anchors. These are repartitioned by longer anchors, and finally by the full window.
    """
    input_df = texts.filter(octet_length("text") >= window).select(
        "doc_id",
        lit(0).cast("long").alias("start"),
        col("text").cast("binary").alias("data"),
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_suffixes = input_df.agg(F.sum(octet_length("data"))).first()[0] or 0
    levels: list[_PartitionLevel] = []
    for anchor_length in (math.ceil(window / 4), math.ceil(window / 2), window):
        first_bucket = levels[-1].buckets.stop if levels else 0
        n_buckets = max(
            math.ceil(n_suffixes / bucket_size), _MIN_BUCKETS_PER_TASK * n_partitions
        )
        level = _PartitionLevel(
            anchor_length, range(first_bucket, first_bucket + n_buckets)
        )
        skewed_buckets = _find_skewed_buckets(
            input_df, [*levels, level], window, 2 * bucket_size
        )
        levels.append(replace(level, crowded=tuple(skewed_buckets)))
        if not (n_suffixes := sum(skewed_buckets.values())):
            break
    schema = "bucket long, places binary, data binary"
    return input_df.mapInArrow(partial(_pack_segments, levels, window), schema)


def unpack_segments(packs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packs into their bytes and a (doc_id, start, size, anchor) record per segment."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(metadata), np.uint8).reshape(
            _SEGMENT_DTYPE.itemsize, -1
        )
        for metadata in packs["places"].to_pylist()
    ]
    data = b"".join(map(decompress, packs["data"].to_pylist()))
    return (
        np.frombuffer(data, np.uint8),
        np.hstack(byte_planes).T.copy().view(_SEGMENT_DTYPE).ravel(),
    )


def _find_skewed_buckets(
    input_df: DataFrame,
    levels: Sequence[_PartitionLevel],
    window: int,
    max_suffixes: int,
) -> dict[int, int]:
    """Return suffix counts for the last level's splittable buckets that exceed `max_suffixes`."""
    if levels[-1].anchor == window:
        return {}

    def count_suffixes(batches: Batches) -> Batches:
        for segments in _partition_segments(map(pa.table, batches), levels, window):
            n_suffixes = np.maximum(
                np.diff(flatten_bytes(segments["data"])[1]) - window + 1, 0
            )
            counts = pa.table({"bucket": segments["bucket"], "n": n_suffixes})
            bucket_counts = counts.group_by("bucket", use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from bucket_counts.to_batches()

    partial_counts_df = input_df.mapInArrow(count_suffixes, "bucket long, n_sum long")
    totals_df = partial_counts_df.groupBy("bucket").agg(
        F.sum("n_sum").alias("suffixes")
    )
    is_skewed = (col("bucket") >= levels[-1].buckets.start) & (
        col("suffixes") > max_suffixes
    )
    return dict(totals_df.filter(is_skewed).collect())


def _pack_segments(
    levels: Sequence[_PartitionLevel], window: int, batches: Batches
) -> Batches:
    compress = zstandard.ZstdCompressor(level=1).compress
    for segments in filter(
        len, _partition_segments(map(pa.table, batches), levels, window)
    ):
        segments = segments.sort_by("bucket")
        data, offsets = flatten_bytes(segments["data"])
        metadata = np.rec.fromarrays(
            [segments[name].to_numpy() for name in _SEGMENT_DTYPE.names], _SEGMENT_DTYPE
        )
        # Transpose into byte planes, which compress far better than consecutive integers.
        byte_planes = (
            np.frombuffer(metadata, np.uint8).reshape(len(metadata), -1).T.copy()
        )
        packs = run_slices(bucket_ids := segments["bucket"].to_numpy())
        yield pa.record_batch(
            {
                "bucket": [bucket_ids[pack.start] for pack in packs],
                "places": [compress(byte_planes[:, pack].tobytes()) for pack in packs],
                "data": [
                    compress(data[offsets[pack.start] : offsets[pack.stop]])
                    for pack in packs
                ],
            }
        )


def _partition_segments(
    tables: Iterable[pa.Table], levels: Sequence[_PartitionLevel], window: int
) -> Iterator[pa.Table]:
    level, *remaining_levels = levels
    chunks = (
        table[row_slice] for table in tables for row_slice in text_slices(table["data"])
    )
    for segments in buffer_tables(
        (_split_by_anchor(chunk, level, window) for chunk in chunks), _BUFFER_BYTES
    ):
        segments = _deduplicate_segments(segments, level)
        needs_repartition = np.isin(segments["bucket"], level.crowded) & np.not_equal(
            segments["anchor"], DUPLICATE_MARKER
        )
        if needs_repartition.any():
            yield segments.filter(~needs_repartition)
            yield from _partition_segments(
                [segments.filter(needs_repartition)], remaining_levels, window
            )
        else:
            yield segments


def _split_by_anchor(spans: pa.Table, level: _PartitionLevel, window: int) -> pa.Table:
    """Split text spans, each at least one window long, wherever the anchor changes."""
    data, offsets = flatten_bytes(spans["data"])
    anchors = RollingHash(data).rolling(level.anchor)
    n_covered = 1
    while step := min(n_covered, window - level.anchor + 1 - n_covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step

    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    span_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window <= offsets[span_idx + 1]
    starts = boundaries[:-1][in_bounds]
    sizes = np.diff(boundaries)[in_bounds] + window - 1
    span_idx = span_idx[in_bounds]
    return pa.table(
        {
            "bucket": _hash_to_bucket(anchors[starts], level),
            "doc_id": spans["doc_id"].to_numpy()[span_idx],
            "start": spans["start"].to_numpy()[span_idx] + starts - offsets[span_idx],
            "size": sizes,
            "anchor": (hash64(anchors[starts]) >> (64 - _ANCHOR_BITS)).astype(np.int32),
            "data": to_binary_column(data[concat_ranges(starts, sizes)], sizes),
        }
    )


def _deduplicate_segments(segments: pa.Table, level: _PartitionLevel) -> pa.Table:
    """Clear the data of segments that also occur under a lower `doc_id`; rebucket them by `doc_id`.

    A passage's bucket then gets one copy per buffer, however many duplicates there are.
    """
    doc_ids = segments["doc_id"].to_numpy()
    data = segments["data"].chunk(0)
    content_ids = data.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(content_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    updated_columns = {
        "bucket": np.where(
            is_duplicate, _hash_to_bucket(doc_ids, level), segments["bucket"]
        ),
        "anchor": np.where(is_duplicate, DUPLICATE_MARKER, segments["anchor"]),
        "data": to_binary_column(
            flatten_bytes(data.filter(~is_duplicate))[0],
            np.where(is_duplicate, 0, segments["size"]),
        ),
    }
    return pa.table(
        dict(zip(segments.column_names, segments.columns)) | updated_columns
    )


def _hash_to_bucket(keys: np.ndarray, level: _PartitionLevel) -> np.ndarray:
    return (hash64(keys) % len(level.buckets)).view(np.int64) + level.buckets.start
