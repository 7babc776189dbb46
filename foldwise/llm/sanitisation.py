"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

The protected entities are the identifiers in the corpus. Masking an identifier is not enough if
its context reveals it, such as a name next to an address. The disclosure of entity c by term t is
PMI(c; t) / IC(c), estimated from corpus-wide document frequencies: 0 if the term is independent of
the entity, and 1 if it occurs only in documents containing the entity. A word above the threshold
is generalised to its stem, or redacted if the stem also exceeds the threshold.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, log, try_divide

from foldwise.functions.batches import Batches
from foldwise.llm.buffers import buffer_tables
from foldwise.llm.identifiers import Span, normalise_identifier, find_identifiers
from foldwise.llm.texts import (
    Runs,
    decode_texts,
    select_ids_and_texts,
    split_batches,
    count_items_per_text,
    extract_words,
)
from foldwise.operators.joins import lookup_join, salted_join
from foldwise.sources.folders import materialize

# Span kind for words that reveal an entity.
REVEALING_TERM_KIND = "term"

# Maximum fraction of an entity's information content that a term may reveal.
MAX_DISCLOSURE = 0.9

# Co-occurrence is counted per document. Any rare word can co-occur with an entity once by chance,
# so a pair must appear in MIN_SUPPORT documents unless the term is within CONTEXT_WORDS of the entity.
MIN_SUPPORT = 2
CONTEXT_WORDS = 10

STEM_LENGTH = 3

_COUNT_BUFFER_BYTES = 2**24
_MENTION_SCHEMA = "doc_id long, entity long, term long, is_near boolean"
_RESULT_SCHEMA = (
    "doc_id long, text string, "
    "spans array<struct<kind: string, start: long, end: long, replacement: string>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.string())))
)


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    context_words: int = CONTEXT_WORDS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return each row's `doc_id`, sanitised `text`, and the `spans` replaced in the original.

    Redacts a document's identifiers and every occurrence of any word that reveals one of them.
    Documents without identifiers are unchanged; null text becomes empty. Spans use code point
    offsets and are sorted by start. Every row, including duplicates, counts as one document.
    """
    texts = select_ids_and_texts(docs)
    mentions = _extract_mentions(texts, context_words, min_support)
    risky_pairs = compute_disclosure_scores(texts, mentions, min_support).filter(
        col("disclosure") > max_disclosure
    )
    revealing = (
        lookup_join(mentions, risky_pairs, ["entity", "term"])
        .dropna(subset="disclosure")
        .groupBy("doc_id")
        .agg(collect_set("term").alias("revealing"))
    )
    return lookup_join(texts, revealing, ["doc_id"]).mapInArrow(
        _redact_batches, _RESULT_SCHEMA
    )


def compute_disclosure_scores(
    texts: DataFrame, mentions: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute `disclosure` per co-occurring `entity` and `term`; null if the entity is in every text.

    `mentions` has one row per document, entity and term, plus a null-term row for the entity itself.
    """
    cooccurrences = materialize(
        mentions.groupBy("entity", "term")
        .agg(count("*").alias("n_both"), F.max("is_near").alias("is_near"))
        .filter(col("is_near") | (col("n_both") >= min_support))
        .drop("is_near"),
        release_shuffles=True,
    )
    entity_counts = cooccurrences.filter("term IS NULL").select(
        "entity", col("n_both").alias("n_entity")
    )
    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "term long, n_sum long"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("n_sum").alias("n_term"))
    pairs = materialize(
        salted_join(cooccurrences.dropna(), term_counts, ["term"]),
        release_shuffles=True,
    )

    information = log(texts.count() / col("n_entity"))
    mutual_information = log(col("n_both") / col("n_term")) + information
    return salted_join(pairs, entity_counts, ["entity"]).select(
        "entity",
        "term",
        try_divide(mutual_information, information).alias("disclosure"),
    )


def _hash_terms(words: Runs) -> np.ndarray:
    """Return a two-row array of word hashes and stem hashes."""
    return np.stack([words.hashes(), words.prefix_hashes(STEM_LENGTH)]).view(np.int64)


def _find_non_identifier_words(
    text: str, identifiers: Sequence[Span]
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and term hashes of words that do not overlap an identifier."""
    words = extract_words([text])
    covered = np.zeros(len(text) + 1, bool)
    for span in identifiers:
        covered[span.start + 1 : span.end + 1] = True
    starts = words.offsets
    ends = words.offsets + words.lengths
    covered_cumsum = covered.cumsum()
    no_overlap = covered_cumsum[starts] == covered_cumsum[ends]
    return starts[no_overlap], ends[no_overlap], _hash_terms(words)[:, no_overlap]


def _extract_mentions(
    texts: DataFrame, context_words: int, min_support: int
) -> DataFrame:
    """Extract entity-term pairs per document, skipping far pairs that cannot meet `min_support`."""
    near_mentions = materialize(
        texts.mapInArrow(
            partial(_extract_near_mentions, context_words), _MENTION_SCHEMA
        )
    )
    doc_entities = near_mentions.filter("term IS NULL").select("doc_id", "entity")
    frequent_entities = (
        doc_entities.groupBy("entity").count().filter(col("count") >= min_support)
    )
    frequent_entities_by_doc = (
        lookup_join(doc_entities, frequent_entities, ["entity"])
        .dropna(subset="count")
        .groupBy("doc_id")
        .agg(collect_set("entity").alias("entities"))
    )
    candidate_docs = lookup_join(texts, frequent_entities_by_doc, ["doc_id"]).filter(
        col("entities").isNotNull()
    )
    far_mentions = candidate_docs.mapInArrow(
        partial(_extract_far_mentions, context_words), _MENTION_SCHEMA
    )
    return near_mentions.union(far_mentions)


def _extract_entity_contexts(text: str, context_words: int) -> dict[int, set[int]]:
    """Map each entity in the text to the terms in its context windows."""
    contexts: dict[int, set[int]] = {}
    if identifiers := find_identifiers(text):
        starts, _, terms = _find_non_identifier_words(text, identifiers)
        for span in identifiers:
            entity = (
                xxhash.xxh64_intdigest(normalise_identifier(text, span).encode())
                - 2**63
            )
            next_word_idx = bisect_left(starts, span.start)
            context = terms[
                :, max(next_word_idx - context_words, 0) : next_word_idx + context_words
            ]
            contexts.setdefault(entity, set()).update(context.ravel().tolist())
    return contexts


def _extract_near_mentions(context_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        rows = [
            (doc_id, entity, term)
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), decode_texts(batch["text"])
            )
            for entity, terms in _extract_entity_contexts(text, context_words).items()
            for term in [None, *terms]
        ]
        if rows:
            yield _build_mention_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)], True
            )


def _extract_far_mentions(context_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = decode_texts(batch["text"])
        words = extract_words(texts)
        terms_by_text = np.split(
            _hash_terms(words), words.per_text.cumsum()[:-1], axis=1
        )
        rows = zip(
            batch["doc_id"].to_pylist(),
            batch["entities"].to_pylist(),
            texts,
            terms_by_text,
        )
        for doc_id, entities, text, terms in rows:
            contexts = _extract_entity_contexts(text, context_words)
            doc_terms = set(terms.ravel().tolist())
            for entity in contexts.keys() & entities:
                far_terms = np.fromiter(doc_terms - contexts[entity], np.int64)
                keys = (
                    np.full(len(far_terms), key, np.int64) for key in (doc_id, entity)
                )
                yield _build_mention_batch([*keys, far_terms], False)


def _build_mention_batch(columns: list, is_near: bool) -> pa.RecordBatch:
    flags = np.full(len(columns[0]), is_near)
    return pa.record_batch(
        [*columns, flags], names=["doc_id", "entity", "term", "is_near"]
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = extract_words(decode_texts(batch["text"]))
        terms = pc.dictionary_encode(_hash_terms(words).ravel())
        _, term_ids, _ = count_items_per_text(
            np.tile(words.text_no, 2), terms.indices.to_numpy()
        )
        return pa.table({"term": terms.dictionary, "n": np.bincount(term_ids)})

    for counts in buffer_tables(
        map(count_batch, split_batches(batches)), _COUNT_BUFFER_BYTES
    ):
        yield from counts.group_by("term", use_threads=False).aggregate(
            [("n", "sum")]
        ).to_batches()


def _redact_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = decode_texts(batch["text"])
        spans = list(map(_find_redaction_spans, texts, batch["revealing"].to_pylist()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": list(map(_replace_spans, texts, spans)),
                "spans": pa.array(spans, _SPANS_TYPE),
            }
        )


def _find_redaction_spans(text: str, revealing: list[int] | None) -> list[Span]:
    spans = find_identifiers(text)
    if spans and revealing:
        starts, ends, terms = _find_non_identifier_words(text, spans)
        is_revealing_word, is_revealing_stem = np.isin(terms, revealing)
        for word_idx in np.flatnonzero(is_revealing_word):
            start = int(starts[word_idx])
            end = int(ends[word_idx])
            use_stem = end - start > STEM_LENGTH and not is_revealing_stem[word_idx]
            replacement = (
                text[start : start + STEM_LENGTH] + "*" if use_stem else "[REMOVED]"
            )
            spans.append(Span(REVEALING_TERM_KIND, start, end, replacement))
    return sorted(spans, key=attrgetter("start"))


def _replace_spans(text: str, spans: Sequence[Span]) -> str:
    """Apply span replacements. Overlapping spans are merged and use the first one's replacement."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
