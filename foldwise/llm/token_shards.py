"""Write a corpus as shards of token ids in training order.

Documents are sorted by a keyed hash and concatenated into one stream, which is split into
sequences. A keyed Feistel permutation assigns each sequence a global slot, which any task can
compute without a sort or a lookup. Slot ranges are then written as fixed-stride files.
"""

import math
import zlib
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, xxhash64

from foldwise.functions.batches import Batches, iter_groups
from foldwise.llm.feistel import permuted
from foldwise.llm.kernels import sizes_to_offsets
from foldwise.llm.texts import decode_texts, select_ids_and_texts, split_batches
from foldwise.llm.token_files import Manifest, publish, shard_name
from foldwise.llm.tokenizer import Tokenizer
from foldwise.sources.folders import materialize, qualify_path, require_absent
from foldwise.sources.tables import create_small_df

INDEX_SCHEMA = (
    "slot long, sequence_no long, file string, byte_offset long, n_tokens long, crc32 long, "
    "doc_ids array<long>"
)

# A run is a span of whole documents in the stream; `offset` is relative to its partition (`part`).
_RUN_SCHEMA = "part long, offset long, n_tokens long, doc_ids array<long>, bounds array<long>, ids binary"
_PIECE_SCHEMA = "shard long, slot long, start long, doc_ids array<long>, ids binary"

# Duplicate rows are aggregated to a count, then exploded again in chunks of this size.
_COPIES_PER_CHUNK = 1024


def write_token_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    waves: int = 3,
) -> DataFrame:
    """Write the shards and manifest to a new folder and return an index with one row per sequence.

    The end token is appended to every text, so a null or empty text yields only that token.
    Duplicate rows are all written, at independent positions. Only the stream's last sequence is
    padded. Shards are written in `waves` passes, so shuffle files hold only one wave's tokens at a
    time. Fewer waves are used if a wave would otherwise leave cores idle.
    """
    spark = docs.sparkSession
    require_absent(spark, folder)
    folder = qualify_path(spark, folder)
    runs_df = materialize(
        _tokenise_to_runs(_sort_by_row_hash(docs, key), tokenizer),
        release_shuffles=True,
    )
    partition_sizes = dict(sorted(runs_df.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    manifest = Manifest(
        n_tokens=sum(partition_sizes.values()),
        sequence_length=sequence_length,
        shard_sequences=shard_sequences,
        key=key,
        vocabulary=tokenizer.name,
        dtype=tokenizer.dtype.str,
        end_id=tokenizer.end_id,
        pad_id=tokenizer.pad_id,
    )

    index_dfs = [create_small_df(spark, [], INDEX_SCHEMA)]
    shards_per_wave = max(
        math.ceil(manifest.n_shards / waves), spark.sparkContext.defaultParallelism
    )
    for first_shard in range(0, manifest.n_shards, shards_per_wave):
        shards = range(
            first_shard, min(first_shard + shards_per_wave, manifest.n_shards)
        )
        n_partitions = min(
            len(shards), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partition_id = ((col("shard") - first_shard) * n_partitions / len(shards)).cast(
            "int"
        )
        wave_index_df = (
            runs_df.mapInArrow(
                partial(_split_token_runs, manifest, partition_offsets, shards),
                _PIECE_SCHEMA,
            )
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("slot", "start")
            .mapInArrow(partial(_write_shards, manifest, folder), INDEX_SCHEMA)
        )
        index_dfs.append(materialize(wave_index_df, release_shuffles=True))
    manifest.write(folder)
    return reduce(DataFrame.union, index_dfs)


def _sort_by_row_hash(docs: DataFrame, key: int) -> DataFrame:
    """Sort by a hash that differs for every row, so that a frequent id cannot skew a partition."""
    texts = select_ids_and_texts(docs)
    max_rows_per_id = (
        texts.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    )
    numbered_df = texts.withColumn("copy_no", lit(1).cast("long"))
    if max_rows_per_id > 1:
        numbered_df = _number_duplicates(
            texts, spread=max_rows_per_id > _COPIES_PER_CHUNK
        )
    sort_key = xxhash64(lit(key), "doc_id", "text", "copy_no")
    return numbered_df.select(sort_key.alias("place"), "doc_id", "text").orderBy(
        "place", "doc_id"
    )


def _number_duplicates(texts: DataFrame, spread: bool) -> DataFrame:
    """Number duplicate rows with a 1-based `copy_no`. If `spread`, distribute them across tasks."""
    count = col("count")
    chunk_start = col("first")
    chunk_starts = explode(F.sequence(lit(1), count, lit(_COPIES_PER_CHUNK)))
    chunks_df = (
        texts.groupBy("doc_id", "text").count().withColumn("first", chunk_starts)
    )
    if spread:
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks_df = chunks_df.repartition(n_partitions, "doc_id", "text", "first")
    chunk_end = least(chunk_start + (_COPIES_PER_CHUNK - 1), count)
    return chunks_df.withColumn("copy_no", explode(F.sequence(chunk_start, chunk_end)))


def _tokenise_to_runs(sorted_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def tokenise_partition(batches: Batches) -> Batches:
        encode = tokenizer.document_encoder()
        run_offset = 0
        for batch in split_batches(batches):
            encoded_docs = list(map(encode, decode_texts(batch["text"])))
            doc_offsets = sizes_to_offsets(list(map(len, encoded_docs)))
            run = {
                "part": TaskContext.get().partitionId(),
                "offset": run_offset,
                "n_tokens": doc_offsets[-1],
                "doc_ids": batch["doc_id"].to_numpy(),
                "bounds": doc_offsets,
                "ids": zstandard.compress(np.concatenate(encoded_docs).tobytes()),
            }
            yield pa.RecordBatch.from_pylist([run])
            run_offset += doc_offsets[-1]

    return sorted_df.mapInArrow(tokenise_partition, _RUN_SCHEMA)


def _split_token_runs(
    manifest: Manifest,
    partition_offsets: dict[int, int],
    shards: range,
    batches: Batches,
) -> Batches:
    """Split runs at sequence boundaries and yield the fragments in `shards` with their slots."""
    sequence_length = manifest.sequence_length
    compress = zstandard.ZstdCompressor().compress
    for batch in split_batches(batches, "ids"):
        fragments = []
        for run in batch.to_pylist():
            token_ids = np.frombuffer(zstandard.decompress(run["ids"]), manifest.dtype)
            run_start = partition_offsets[run["part"]] + run["offset"]
            sequence_ids = np.arange(
                run_start // sequence_length,
                (run_start + len(token_ids) - 1) // sequence_length + 1,
            )
            slots = permuted(sequence_ids, manifest.n_sequences, manifest.key)
            starts = np.maximum(sequence_ids * sequence_length - run_start, 0)
            stops = np.append(starts[1:], len(token_ids))
            first_doc_idx = np.searchsorted(run["bounds"], starts, "right") - 1
            stop_doc_idx = np.searchsorted(run["bounds"], stops)
            fragments += [
                {
                    "shard": shard,
                    "slot": slots[i],
                    "start": run_start + starts[i],
                    "doc_ids": run["doc_ids"][first_doc_idx[i] : stop_doc_idx[i]],
                    "ids": compress(token_ids[starts[i] : stops[i]].tobytes()),
                }
                for i, shard in enumerate((slots // manifest.shard_sequences).tolist())
                if shard in shards
            ]
        if fragments:
            yield pa.RecordBatch.from_pylist(fragments)


def _write_shards(manifest: Manifest, folder: str, batches: Batches) -> Batches:
    padding = np.full(
        manifest.sequence_length, manifest.pad_id, manifest.dtype
    ).tobytes()
    for shard in iter_groups(batches, "shard"):
        file_name = shard_name(shard["shard"][0].as_py())
        content = bytearray()
        index_rows = []
        for sequence in iter_groups(shard.to_batches(), "slot"):
            fragments = sequence.to_pydict()
            token_bytes = b"".join(map(zstandard.decompress, fragments["ids"]))
            record = token_bytes + padding[len(token_bytes) :]
            index_rows.append(
                {
                    "slot": fragments["slot"][0],
                    "sequence_no": fragments["start"][0] // manifest.sequence_length,
                    "file": file_name,
                    "byte_offset": len(content),
                    "n_tokens": len(token_bytes)
                    * manifest.sequence_length
                    // manifest.stride,
                    "crc32": zlib.crc32(record),
                    "doc_ids": [
                        doc_id for doc_ids in fragments["doc_ids"] for doc_id in doc_ids
                    ],
                }
            )
            content += record
        publish(folder, file_name, content)
        yield pa.RecordBatch.from_pylist(index_rows)
