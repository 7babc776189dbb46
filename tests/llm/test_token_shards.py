"""Test that token shards round-trip every text in a resumable, deterministically shuffled order."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from foldwise.llm.feistel import permuted
from foldwise.llm.token_files import Manifest, read_sequences
from foldwise.llm.token_shards import _number_duplicates, write_token_shards
from foldwise.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import spark_settings

ROWS = EDGE_CASE_ROWS + NULL_AND_DUPLICATE_ID_ROWS
SHARD_LAYOUT = {"sequence_length": 97, "shard_sequences": 64}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("token shards") / "corpus")


@pytest.fixture(scope="module")
def index(spark, tokenizer, folder):
    docs_df = create_edge_case_documents_df(spark, ROWS)
    return sorted(
        write_token_shards(docs_df, tokenizer, folder, **SHARD_LAYOUT).collect()
    )


def files(directory) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(directory).iterdir()}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 1000])
def test_permutation_is_bijective(size):
    assert sorted(permuted(np.arange(size), size, key=-7)) == list(range(size))


def test_permutation_is_keyed_and_elementwise():
    indices, size = np.arange(5000), 10**15
    slots = permuted(indices, size, 1)
    assert slots.max() < size and abs(np.corrcoef(indices, slots)[0, 1]) < 0.05
    assert np.array_equal(permuted(indices[::-9], size, 1), slots[::-9])
    assert not np.intersect1d(slots, permuted(indices, size, 2)).size


def test_document_encoder_matches_whole_text_encoding(tokenizer):
    text = generate_text(7, 5000)
    expected = [*tokenizer.encoding().encode_ordinary(text), tokenizer.end_id]
    assert tokenizer.document_encoder()(text).tolist() == expected


def test_shards_round_trip_all_texts(tokenizer, folder, index):
    manifest = Manifest.read(folder)
    sequences_by_slot = np.array(list(read_sequences(folder)))
    slots = permuted(
        np.arange(manifest.n_sequences), manifest.n_sequences, manifest.key
    )
    tokens, padding = np.split(sequences_by_slot[slots].ravel(), [manifest.n_tokens])
    doc_ends = np.flatnonzero(tokens == tokenizer.end_id)
    documents = [
        token_ids[:-1].tolist() for token_ids in np.split(tokens, doc_ends + 1)
    ]
    texts = tokenizer.encoding().decode_batch(documents)
    expected = [(doc_id, text or "") for doc_id, text, *_ in ROWS if doc_id is not None]
    assert sorted(texts[:-1]) == sorted(text for _, text in expected)
    assert set(padding) <= {tokenizer.pad_id}

    for row in index:
        token_offsets = row.sequence_no * manifest.sequence_length + np.arange(
            row.n_tokens
        )
        sequence_texts = [
            texts[i] for i in np.unique(np.searchsorted(doc_ends, token_offsets))
        ]
        assert slots[row.sequence_no] == row.slot
        assert [dict(expected)[doc_id] for doc_id in row.doc_ids] == sequence_texts


def test_index_points_to_fixed_stride_records(folder, index):
    file_contents = files(folder)
    stride = Manifest.read(folder).stride
    assert [row.slot for row in index] == list(range(len(index)))
    assert set(file_contents) == {"manifest.json", *(row.file for row in index)}
    for row in index:
        assert row.byte_offset == row.slot % 64 * stride
        assert (
            zlib.crc32(file_contents[row.file][row.byte_offset :][:stride]) == row.crc32
        )


def test_reading_resumes_at_any_slot(folder, index):
    all_sequences = [sequence.tolist() for sequence in read_sequences(folder)]
    for slot in (1, 64, 100, len(index) - 1, len(index)):
        assert [
            sequence.tolist() for sequence in read_sequences(folder, slot)
        ] == all_sequences[slot:]


def test_hot_key_duplicates_are_numbered_across_partitions(spark, tokenizer, tmp_path):
    docs_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'x' AS text"
    )
    hot_key_df = _number_duplicates(docs_df, spread=True).filter("doc_id = 0")
    copy_numbers, partition_ids = map(
        np.asarray, hot_key_df.select("copy_no", spark_partition_id()).toArrow()
    )
    assert (
        sorted(copy_numbers) == list(range(1, 20_001))
        and np.bincount(partition_ids).max() < 8000
    )

    index = write_token_shards(docs_df, tokenizer, str(tmp_path / "corpus")).collect()
    written_ids = sorted(doc_id for row in index for doc_id in row.doc_ids)
    assert written_ids == sorted(row.doc_id for row in docs_df.collect())


def test_output_is_independent_of_partitioning_and_never_overwritten(
    spark, tokenizer, folder, index
):
    docs_df = create_edge_case_documents_df(spark, ROWS[::-1]).repartition(3)
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rerun_index_df = write_token_shards(
            docs_df, tokenizer, f"{folder}-again", **SHARD_LAYOUT, waves=1
        )
    assert (
        files(f"{folder}-again") == files(folder)
        and sorted(rerun_index_df.collect()) == index
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, tokenizer, folder)
