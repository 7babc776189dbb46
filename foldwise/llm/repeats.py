"""Exact substring deduplication across documents using a depth-limited suffix sort.

Corpus suffixes are partitioned into size-bounded buckets in one shuffle, and each bucket is radix
sorted on the first `window` bytes. A window's anchor hash is the leading sort key. It only
separates unequal windows: every match is confirmed by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.batches import (
    Batches,
    iter_groups,
    run_start_mask,
    align_batches_by_key,
)
from foldwise.llm.kernels import sizes_to_offsets, concat_ranges
from foldwise.llm.suffix_buckets import (
    DUPLICATE_MARKER,
    build_packed_buckets,
    unpack_segments,
)
from foldwise.llm.suffix_sort import find_duplicate_suffixes, find_multi_owner_groups
from foldwise.llm.texts import encode_texts, select_ids_and_texts, split_batches
from foldwise.sources.folders import materialize

WINDOW_BYTES = 50

# Target number of suffixes per bucket.
BUCKET_SIZE = 2**21

_SPANS_SCHEMA = "removed array<struct<start: long, end: long>>"


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the maximal duplicate UTF-8 byte spans as `removed` for each `doc_id` that has any.

    A byte is a duplicate if it lies in `window` bytes that also occur in a document with a smaller
    id. Repetition within a document is ignored, and texts shorter than the window never match.
    """
    if window < 1:
        raise ValueError("The window needs at least one byte")
    buckets = build_packed_buckets(select_ids_and_texts(docs), window, bucket_size)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (
        buckets.repartitionById(
            n_partitions, (buckets["bucket"] % n_partitions).cast("int")
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_bucket_duplicates, window),
            "doc_id long, start long, end long",
        )
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(_merge_spans, f"doc_id long, {_SPANS_SCHEMA}")
    )
    return materialize(spans, release_shuffles=True)


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` spans and remaining bytes as `kept`.

    Duplicates are detected in the original input, not in the remaining text. A span boundary can
    split a character, so `kept` is binary. It is empty for null and empty texts. Rows with the same
    id count as one document: they are not deduplicated against each other, and spans found in any
    of them are removed from all of them.
    """
    spans = find_duplicate_spans(docs, window, bucket_size)
    joined = select_ids_and_texts(docs).join(spans, "doc_id", "left")
    return joined.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, {_SPANS_SCHEMA}, kept binary"
    )


def _find_bucket_duplicates(window: int, batches: Batches) -> Batches:
    for bucket in iter_groups(batches, "bucket"):
        data, segments = unpack_segments(bucket)
        doc_id, start, size, anchor = (
            segments[name].astype(int) for name in segments.dtype.names
        )
        is_duplicate = anchor == DUPLICATE_MARKER
        yield _build_span_batch(
            doc_id[is_duplicate], start[is_duplicate], size[is_duplicate]
        )

        order = np.lexsort((doc_id, anchor))[is_duplicate.sum() :]
        order, counts = find_multi_owner_groups(
            order, np.flatnonzero(run_start_mask(anchor[order])), doc_id
        )
        offsets = sizes_to_offsets(size * ~is_duplicate)
        n_suffixes = size[order] - window + 1
        suffixes = concat_ranges(offsets[order], n_suffixes)
        owner_ids = np.repeat(doc_id[order], n_suffixes)
        group_sizes = np.diff(sizes_to_offsets(n_suffixes)[sizes_to_offsets(counts)])
        duplicates = find_duplicate_suffixes(
            data, suffixes, owner_ids, group_sizes, window
        )

        segment_idx = np.searchsorted(offsets, duplicates, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(duplicates - np.arange(len(duplicates)))
            | run_start_mask(segment_idx)
        )
        lengths = np.diff(run_starts, append=len(duplicates)) + window - 1
        segment_idx = segment_idx[run_starts]
        yield _build_span_batch(
            doc_id[segment_idx],
            start[segment_idx] + duplicates[run_starts] - offsets[segment_idx],
            lengths,
        )


def _build_span_batch(
    doc_id: np.ndarray, start: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc_id, "start": start, "end": start + length})


def _merge_spans(batches: Batches) -> Batches:
    for table in align_batches_by_key(batches, "doc_id"):
        doc_id, start, end = (column.to_numpy() for column in table.columns)
        # Offset each document into a disjoint range so a single running maximum covers them all.
        doc_offset = np.cumsum(run_start_mask(doc_id)) << 32
        max_end = np.maximum.accumulate(doc_offset + end)
        group_starts = np.flatnonzero(
            doc_offset + start > np.concatenate([[0], max_end[:-1]])
        )
        spans = pa.StructArray.from_arrays(
            [start[group_starts], np.maximum.reduceat(end, group_starts)],
            ["start", "end"],
        )
        doc_starts = np.flatnonzero(run_start_mask(doc_id[group_starts]))
        removed = pa.ListArray.from_arrays(
            np.append(doc_starts, len(group_starts)), spans
        )
        yield pa.record_batch(
            {"doc_id": doc_id[group_starts][doc_starts], "removed": removed}
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = encode_texts(batch["text"])
        removed = [
            [
                {"start": span["start"], "end": min(span["end"], len(text))}
                for span in spans or []
                if span["start"] < len(text)
            ]
            for text, spans in zip(texts, batch["removed"].to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": list(map(len, texts)),
                "removed": pa.array(removed, batch["removed"].type),
                "kept": list(map(_bytes_outside_spans, texts, removed)),
            }
        )


def _bytes_outside_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
