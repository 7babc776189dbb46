"""Fingerprint documents as Merkle trees of paragraphs and sections, using only Spark built-ins.

Each line is a paragraph. A section ends after an empty paragraph, or after one whose hash is in the
lowest quarter of the hash range. Boundaries are content-defined rather than positional, so an
insertion or deletion changes only the branch that contains it.

A tree is a struct of `root` and `sections`. A section has a `hash` and `paragraphs`, and a
paragraph has a `hash` and `n_chars`. All of these hashes are hex-encoded SHA-256. A paragraph also
stores compact fingerprints of its `sentences`, used to measure how much is unchanged after an edit.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from foldwise.functions.columns import prevent_inlining
from foldwise.llm.texts import select_ids_and_texts

_SECTION_BOUNDARY_THRESHOLD = "4"
_SENTENCE_END = r" (?<=[.!?] )|(?<=[。！？])(?!\z)"

# A sentence fingerprint stores its weight in these bits and a hash in the remaining bits.
_WEIGHT_MASK = 2**24 - 1


def build_merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree, treating null as empty. Roots match if and only if texts do."""

    def build_paragraph(line: Column) -> Column:
        return struct(
            _digest("paragraph", line).alias("hash"),
            length(line).alias("n_chars"),
            _sentence_labels(line).alias("sentences"),
        )

    def build_section(paragraphs: Column) -> Column:
        digest = _digest("section", array_join(paragraphs["hash"], ""))
        return struct(digest.alias("hash"), paragraphs.alias("paragraphs"))

    def build_document(sections: Column) -> Column:
        digest = _digest("document", array_join(sections["hash"], ""))
        return struct(digest.alias("root"), sections.alias("sections"))

    def split_sections(paragraphs: Column) -> Column:
        def get_section_end(paragraph: Column, index: Column) -> Column:
            is_boundary = (paragraph["n_chars"] == 0) | (
                paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD
            )
            return when(is_boundary | (index + 1 == F.size(paragraphs)), index + 1)

        def split_at(ends: Column) -> Column:
            def slice_section(end: Column, index: Column) -> Column:
                start = coalesce(get(ends, index - 1), lit(0))
                return _evaluate_once(
                    F.slice(paragraphs, start + 1, end - start), build_section
                )

            return transform(ends, slice_section)

        return _evaluate_once(
            array_compact(transform(paragraphs, get_section_end)), split_at
        )

    lines = split(coalesce(text, lit("")), "\n")
    return _evaluate_once(
        _evaluate_once(transform(lines, build_paragraph), split_sections),
        build_document,
    )


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", output_col: str = "tree"
) -> DataFrame:
    """Add a Merkle tree column, evaluated once per row regardless of how often it is referenced."""
    return docs.withColumn(
        output_col, prevent_inlining(build_merkle_tree(col(text_col)))
    )


def likeness(tree: Column, other: Column) -> Column:
    """Return the similarity of two trees as the fraction of characters in shared sentences.

    Only equal roots score 1. Sentences are deduplicated and weighted by their length plus one
    separator. A paragraph without sentence-ending punctuation is treated as a single sentence.
    """

    def get_distinct_sentences(doc_tree: Column) -> Column:
        return array_distinct(flatten(_flatten_paragraphs(doc_tree)["sentences"]))

    def sum_weights(fingerprints: Column) -> Column:
        return _array_sum(transform(fingerprints, lambda x: x.bitwiseAND(_WEIGHT_MASK)))

    def compute_overlap(pair: Column) -> Column:
        return (
            2
            * sum_weights(array_intersect(pair[0], pair[1]))
            / (sum_weights(flatten(pair)) + 1)
        )

    overlap = _evaluate_once(
        array(get_distinct_sentences(tree), get_distinct_sentences(other)),
        compute_overlap,
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(overlap)


def first_edit(tree: Column, other: Column) -> Column:
    """Return the code point offset of the first differing paragraph, or null if the roots match.

    Paragraphs are compared only within the first differing section. If one text is a prefix of the
    other, the result is the start of the appended content.
    """

    def get_common_prefix(left: Column, right: Column) -> Column:
        is_match = zip_with(left["hash"], right["hash"], lambda a, b: a.eqNullSafe(b))
        return F.slice(left, 1, array_position(is_match, False) - 1)

    def count_chars(paragraphs: Column) -> Column:
        return coalesce(
            _array_sum(paragraphs["n_chars"]) + array_size(paragraphs), lit(0)
        )

    def compute_offset(prefix: Column) -> Column:
        left, right = (
            get(side["sections"], F.size(prefix))["paragraphs"]
            for side in (tree, other)
        )
        return count_chars(flatten(prefix["paragraphs"])) + count_chars(
            get_common_prefix(left, right)
        )

    offset = _evaluate_once(
        get_common_prefix(tree["sections"], other["sections"]), compute_offset
    )
    return when(tree["root"] != other["root"], offset)


def locate_edits(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Return paragraphs in `new_docs` that are absent from the same `doc_id` in `old_docs`.

    Each row has `doc_id`, `section_no`, `paragraph_no`, and code point offsets `start` and `end`.
    Unchanged documents and sections are never exploded, and no text is shuffled. Swap the inputs to
    find deletions. Duplicate IDs resolve to the row with the lowest root hash.
    """

    def build_trees(docs: DataFrame, output_col: str) -> DataFrame:
        trees_df = fingerprint_documents(select_ids_and_texts(docs))
        return trees_df.groupBy("doc_id").agg(F.min("tree").alias(output_col))

    def sum_preceding(size: Column, *keys: str) -> Column:
        return F.sum(size).over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1])) - size

    def keep_unmatched(nodes: DataFrame, node_col: str) -> DataFrame:
        hash_window = Window.partitionBy("doc_id", f"{node_col}.hash")
        is_unmatched = F.min("is_new").over(hash_window) == F.max("is_new").over(
            hash_window
        )
        return nodes.withColumn("alone", is_unmatched).filter("alone")

    sections_df = (
        build_trees(new_docs, "new")
        .join(build_trees(old_docs, "old"), "doc_id", "left")
        .filter(~col("new.root").eqNullSafe(col("old.root")))
        .select("doc_id", posexplode(array("old", "new")).alias("is_new", "tree"))
        .select(
            "doc_id",
            "is_new",
            posexplode("tree.sections").alias("section_no", "section"),
        )
    )
    keys = ("doc_id", "is_new", "section_no")
    paragraphs = col("section.paragraphs")
    section_start = sum_preceding(
        _array_sum(paragraphs["n_chars"]) + F.size(paragraphs), *keys
    )
    paragraphs_df = keep_unmatched(
        sections_df.withColumn("start", section_start), "section"
    ).select(*keys, "start", posexplode(paragraphs).alias("paragraph_no", "paragraph"))
    start = col("start") + sum_preceding(
        col("paragraph.n_chars") + 1, *keys, "paragraph_no"
    )
    edits = keep_unmatched(
        paragraphs_df.withColumn("start", start), "paragraph"
    ).filter("is_new = 1")
    end = col("start") + col("paragraph.n_chars")
    return edits.select(
        "doc_id", "section_no", "paragraph_no", "start", end.alias("end")
    )


def _digest(level: str, content: Column) -> Column:
    """Hash with a level prefix (domain separation) so text cannot collide with an internal node."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _sentence_labels(line: Column) -> Column:
    def fingerprint_sentence(sentence: Column) -> Column:
        weight = least(length(sentence) + 1, lit(_WEIGHT_MASK))
        return xxhash64(sentence).bitwiseAND(~_WEIGHT_MASK) + weight

    return transform(split(line, _SENTENCE_END), fingerprint_sentence)


def _flatten_paragraphs(tree: Column) -> Column:
    return flatten(tree["sections"]["paragraphs"])


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, preventing Spark from re-evaluating `value` at every reference."""
    return transform(array(value), func)[0]
