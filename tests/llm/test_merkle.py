"""Test Merkle trees against a hashlib reference, and edit detection against line comparisons."""

import hashlib
from itertools import accumulate, zip_longest

import pytest
from pyspark.sql.functions import col

from foldwise.llm.merkle import (
    fingerprint_documents,
    first_edit,
    likeness,
    locate_edits,
)
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import get_physical_plan

LINES = generate_text(8, 480).split("\n")
VERSIONS = [
    "\n".join(lines)
    for lines in (
        LINES,
        [*LINES[:17], "é😀 new", *LINES[17:]],
        [*LINES[:30], LINES[30] + "!", *LINES[31:]],
        LINES[1:],
        LINES[::-1],
        LINES[:9],
        [*LINES, "", "more", "more"],
        [""],
    )
]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_merkle_root(text: str | None) -> str:
    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += (leaf := sha256_hex(f"paragraph:{line}"))
        if not line or leaf[0] in "0123":
            sections.append("")
    return sha256_hex(
        "document:"
        + "".join(sha256_hex(f"section:{section}") for section in sections if section)
    )


def get_line_offsets(text: str) -> list[int]:
    return list(accumulate((len(line) + 1 for line in text.split("\n")), initial=0))


def test_merkle_roots_match_reference_without_python_udfs(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *NULL_AND_DUPLICATE_ID_ROWS,
        (10, generate_text(9, 100_000, line_words=1), None, None),
    ]
    trees = fingerprint_documents(create_edge_case_documents_df(spark, rows))
    assert "Python" not in get_physical_plan(trees)
    actual = trees.select("text", "tree.root").collect()
    assert len(actual) == len(rows) and all(
        root == reference_merkle_root(text) for text, root in actual
    )


def test_insertion_preserves_other_section_hashes(spark):
    trees = sorted(
        fingerprint_documents(create_documents_df(spark, VERSIONS[:2])).collect()
    )
    before, after = ({section.hash for section in row.tree.sections} for row in trees)
    assert len(before) > 5 and len(before - after) <= 1


def test_similarity_and_first_edit_match_line_comparison(spark):
    pairs = create_small_df(
        spark, [(a, b) for a in VERSIONS for b in VERSIONS], "a string, b string"
    )
    trees = fingerprint_documents(
        fingerprint_documents(pairs, "a", "left"), "b", "right"
    )
    metrics = [metric(col("left"), col("right")) for metric in (likeness, first_edit)]
    for a, b, similarity, edit_offset in trees.select("a", "b", *metrics).collect():
        left, right = a.split("\n"), b.split("\n")
        line_sets = set(left) & set(right), set(left), set(right)
        shared_size, *doc_sizes = (
            sum(len(line) + 1 for line in lines) for lines in line_sets
        )
        assert similarity == pytest.approx(
            1 if a == b else 2 * shared_size / (sum(doc_sizes) + 1)
        )
        diff_offsets = (
            offset
            for offset, (x, y) in zip(get_line_offsets(a), zip_longest(left, right))
            if x != y
        )
        assert edit_offset == next(diff_offsets, None)


@pytest.mark.parametrize("mark", [". ", "? ", "。", ".\n"])
def test_similarity_counts_unchanged_sentences_in_edited_paragraph(spark, mark):
    old = LINES[:10]
    new = LINES[:5] + LINES[20:25]
    other = LINES[30:40]
    original, *variants = (
        mark.join([*sentences, ""]).strip()
        for sentences in (old, new, other, old[::-1])
    )
    pairs = create_small_df(
        spark, [(original, text) for text in variants], "a string, b string"
    )
    trees = fingerprint_documents(
        fingerprint_documents(pairs, "a", "left"), "b", "right"
    )
    similarities = dict(
        trees.select("b", likeness(col("left"), col("right"))).collect()
    )
    edited, unrelated, reordered = map(similarities.get, variants)
    shared_size, total_size = (
        sum(len(sentence) + 2 for sentence in sentences)
        for sentences in (old[:5], old + new)
    )
    assert edited == pytest.approx(2 * shared_size / (total_size + 1))
    assert unrelated == 0 and 0.99 < reordered < 1


def test_locate_edits_returns_paragraphs_missing_from_old_version(spark):
    old_docs = create_documents_df(spark, VERSIONS[:1] * len(VERSIONS))
    new_texts = [*VERSIONS, "all\nnew"]
    edits = locate_edits(old_docs, create_documents_df(spark, new_texts)).select(
        "doc_id", "start", "end"
    )
    assert sorted(map(tuple, edits.collect())) == [
        (doc_id, start, start + len(line))
        for doc_id, text in enumerate(new_texts)
        for start, line in zip(get_line_offsets(text), text.split("\n"))
        if line not in LINES
    ]
    assert locate_edits(old_docs, old_docs.limit(0)).isEmpty()
