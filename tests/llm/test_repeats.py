"""Test suffix-sort span deduplication against a brute-force lookup of all byte windows."""

import random
import re

import pytest
from pyspark.sql.functions import expr

from foldwise.llm import queries, queries_sql, suffix_buckets
from foldwise.llm.repeats import remove_duplicate_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_table, run_duckdb_query


def reference_repeat_removal(rows, window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text, *_ in sorted(rows):
        data = (text or "").encode()
        windows, duplicate_offsets = [
            data[i : i + window] for i in range(len(data) - window + 1)
        ], set()
        for i, content in enumerate(windows):
            if content in seen:
                duplicate_offsets.update(range(i, i + window))
        seen.update(windows)
        mask = "".join("x" if i in duplicate_offsets else "." for i in range(len(data)))
        retained_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in duplicate_offsets
        )
        result.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer("x+", mask)],
                retained_bytes,
            )
        )
    return result


def run_repeat_removal(docs, *args) -> list[tuple]:
    rows = sorted(remove_duplicate_spans(docs, *args).collect())
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    ]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, queries_sql.REMOVE_DUPLICATE_SPANS_SQL)
    assert_same_table(queries.removed_repeats(spark, data_dir).toArrow(), expected)


def test_matches_reference_on_edge_case_texts(spark):
    assert run_repeat_removal(
        create_edge_case_documents_df(spark)
    ) == reference_repeat_removal(EDGE_CASE_ROWS, 50)


@pytest.mark.parametrize(("window", "bucket_size"), [(1, 10**6), (9, 10**6), (13, 8)])
def test_matches_reference_on_small_alphabet_across_bucket_sizes(
    spark, window, bucket_size
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("aé\0", [6, 2, 1], k=rng.randrange(120))) for _ in range(90)
    ]
    docs = create_documents_df(spark, texts).repartition(5)
    assert run_repeat_removal(docs, window, bucket_size) == reference_repeat_removal(
        enumerate(texts), window
    )


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = generate_text(5, 30)[:50]
    texts = [
        passage[:25],
        passage[25:],
        f"{passage}|{passage}",
        passage[:49],
        f"<{passage}>",
    ]
    assert [
        spans
        for _, _, spans, _ in run_repeat_removal(create_documents_df(spark, texts))
    ] == [[]] * 4 + [[(1, 51)]]


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    docs = create_documents_df(spark, [generate_text(6, 30)] * 3).withColumn(
        "doc_id", expr("doc_id DIV 2")
    )
    assert [
        len(retained_bytes) > 0 for *_, retained_bytes in run_repeat_removal(docs)
    ] == [True, True, False]


def test_phrase_in_every_document_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(n, 7)} all rights are reserved by us {generate_text(-n, 7)}"
        for n in range(1, 1500)
    ]
    packed_buckets = suffix_buckets.build_packed_buckets(
        create_documents_df(spark, texts), 50, 2000
    ).toArrow()
    for bucket in set(packed_buckets["bucket"].to_pylist()):
        _, segments = suffix_buckets.unpack_segments(
            packed_buckets.filter(packed_buckets["bucket"].to_numpy() == bucket)
        )
        assert (segments["size"] - 49)[
            segments["anchor"] != suffix_buckets.DUPLICATE_MARKER
        ].sum() <= 4000
