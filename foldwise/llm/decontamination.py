"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Candidates are retrieved by cosine similarity between corpus and benchmark passages in a latent
semantic space, then verified by a word-level longest common subsequence (LCS) over the surrounding
text. The LCS is IDF-weighted, since any two texts share a long subsequence of function words. Exact
matches use an index of benchmark n-grams, so they are found regardless of similarity or position.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, struct, xxhash64

from foldwise.functions.batches import Batches
from foldwise.llm.kernels import (
    RollingHash,
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
)
from foldwise.llm.latent import PADDING, STRIDE, LatentSpace, Passages, Vocabulary
from foldwise.llm.texts import (
    drop_null_ids,
    select_ids_and_texts,
    text_or_empty,
    extract_words,
)
from foldwise.operators.joins import lookup_join
from foldwise.sources.folders import materialize
from foldwise.sources.tables import create_small_df

LEAK_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, answer_overlap double, "
    "excerpt_overlap double"
)

_MAX_CELLS_PER_BATCH = 2**18
_NGRAM_HASH_BITS = 20


@dataclass(frozen=True)
class Decontaminator:
    """Find and remove documents that leak benchmark items.

    A passage is a candidate if its cosine similarity to a benchmark passage reaches `min_cosine`,
    scaled down proportionally if the benchmark passage is shorter. A document leaks an item if it
    contains `copy_overlap` of the item's text, or `paraphrase_overlap` of the text and
    `answer_overlap` of the answer, or `excerpt_overlap` of one full passage. An exact match of
    `quote_words` consecutive words is a leak regardless of similarity. Items with fewer than
    `min_words` words are ignored because their matches are indistinguishable from chance.

    The benchmark is processed in blocks of about `block_chars` characters to limit the data
    collected and broadcast. Each block requires one scan of the corpus.
    """

    rank: int = 192
    min_cosine: float = 0.4
    copy_overlap: float = 0.6
    paraphrase_overlap: float = 0.45
    answer_overlap: float = 0.5
    excerpt_overlap: float = 0.9
    min_words: int = 5
    block_chars: int = 2**18
    quote_words: int = 13

    def find_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and leaked item, with the maximum of each match score.

        `benchmark` has `item_id`, `text` and optionally `answer`. If the answer is missing, the
        last quarter of the text is used instead. Null and empty texts never match, and duplicate
        rows in either table count once.
        """
        texts, leaks = select_ids_and_texts(docs), create_small_df(
            docs.sparkSession, [], LEAK_SCHEMA
        )
        for items in self._blocks(benchmark):
            vocabulary = Vocabulary.of(
                [item.text + " " + item.answer for item in items]
            )
            encoded_df = vocabulary.store(texts)
            queries = _Queries(items, vocabulary)
            space = LatentSpace.fit(encoded_df, vocabulary, queries.passages, self.rank)
            search = partial(self._search, vocabulary, queries, space)
            leaks = leaks.union(materialize(encoded_df.mapInArrow(search, LEAK_SCHEMA)))
        max_scores = [F.max(name).alias(name) for name in leaks.columns[2:]]
        return leaks.groupBy("doc_id", "item_id").agg(*max_scores)

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows whose `doc_id` leaks no benchmark item, preserving all columns."""
        leaks = self.find_leaks(docs, benchmark).groupBy("doc_id").count()
        keyed_df = drop_null_ids(docs).select(
            F.col("doc_id").cast("long"), struct("*").alias("doc")
        )
        return (
            lookup_join(keyed_df, leaks, ["doc_id"])
            .filter(F.col("count").isNull())
            .select("doc.*")
        )

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[Row]]:
        answer = (
            coalesce(F.col("answer"), lit("")) if "answer" in benchmark.columns else ""
        )
        items = benchmark.select(
            "item_id", text_or_empty(), lit(answer).alias("answer")
        ).distinct()
        n_chars = (
            items.agg(F.sum(F.length("text") + F.length("answer"))).first()[0] or 0
        )
        n_blocks = math.ceil(n_chars / self.block_chars)
        for block in range(n_blocks):
            block_df = items.filter(
                pmod(xxhash64(*items.columns), lit(n_blocks)) == block
            )
            rows = sorted(block_df.collect(), key=str)
            lengths = extract_words([row.text for row in rows]).per_text
            if valid_rows := [
                row for row, n in zip(rows, lengths) if n >= max(self.min_words, 1)
            ]:
                yield valid_rows

    def _search(
        self,
        vocabulary: Vocabulary,
        queries: "_Queries",
        space: LatentSpace,
        batches: Batches,
    ) -> Batches:
        embeddings = queries.passages.times(space.term_vectors)
        norms = queries.passages.norms(space.idf)
        # Rescale so that a verbatim copy scores as it would without dimensionality reduction.
        query_vectors = (
            embeddings
            * (norms / np.maximum((embeddings**2).sum(axis=1), 1e-12))[:, None]
        )
        ngram_index = _NgramIndex(queries.passages, self.quote_words)
        for doc_ids, passages in vocabulary.passages(batches):
            exact_pairs = ngram_index.pairs(passages)
            candidates = self._candidates(
                passages, space, query_vectors, norms, exact_pairs
            )
            for passage_idx, query_idx, cosine, is_exact in candidates:
                overlap, answer, excerpt = queries.overlaps(
                    query_idx, passages, passage_idx, space.idf
                )
                is_copy = (overlap >= self.copy_overlap) | (
                    excerpt >= self.excerpt_overlap
                )
                is_paraphrase = (overlap >= self.paraphrase_overlap) & (
                    answer >= self.answer_overlap
                )
                matches = {
                    "doc_id": doc_ids[passages.text_no[passage_idx]],
                    "item_id": queries.item_ids.take(
                        queries.passages.text_no[query_idx]
                    ),
                    "cosine": np.minimum(cosine, 1).astype(float),
                    "overlap": overlap,
                    "answer_overlap": answer,
                    "excerpt_overlap": excerpt,
                }
                yield pa.record_batch(matches).filter(
                    is_exact | is_copy | is_paraphrase
                )

    def _candidates(
        self,
        passages: Passages,
        space: LatentSpace,
        query_vectors: np.ndarray,
        query_norms: np.ndarray,
        exact_pairs: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of corpus and benchmark passage indices, cosines and exact-match flags."""
        embeddings = passages.times(space.term_vectors)
        passage_norms = passages.norms(space.idf)
        buffer, n_buffered = [], 0
        for chunk in slice_by_size(
            np.full(len(embeddings), len(query_norms)), _MAX_CELLS_PER_BATCH
        ):
            scores = embeddings[chunk] @ query_vectors.T
            threshold = self.min_cosine * np.minimum(
                passage_norms[chunk, None], query_norms
            )
            offset = chunk.start * len(query_norms)
            is_exact = np.zeros(scores.shape, bool)
            start, stop = exact_pairs.searchsorted([offset, offset + scores.size])
            is_exact.put(exact_pairs[start:stop] - offset, True)
            row, col = np.divmod(
                np.flatnonzero(is_exact | (scores > threshold)), len(query_norms)
            )
            cosine = scores[row, col] / passage_norms[chunk][row]
            buffer.append((row + chunk.start, col, cosine, is_exact[row, col]))
            n_buffered += len(row)
            if n_buffered > _MAX_CELLS_PER_BATCH or (
                n_buffered and chunk.stop == len(embeddings)
            ):
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0


class _NgramIndex:
    """Hash index of each benchmark item's distinct n-grams of `width` words."""

    def __init__(self, items: Passages, width: int) -> None:
        self._items, self._width = items, width
        n_ngrams = np.maximum(np.diff(items.bounds) - width + 1, 0)
        starts = concat_ranges(items.bounds[:-1], n_ngrams)
        words = items.terms[starts[:, None] + np.arange(width)]
        item_ngrams = np.c_[np.arange(len(n_ngrams)).repeat(n_ngrams), words]
        starts = starts[np.unique(item_ngrams, return_index=True, axis=0)[1]]
        buckets = self._buckets(items)[starts]
        self._starts = starts[buckets.argsort()]
        self._sizes = np.bincount(buckets, minlength=2**_NGRAM_HASH_BITS)
        self._bounds, self._filled = sizes_to_offsets(self._sizes), self._sizes > 0

    def pairs(self, corpus: Passages) -> np.ndarray:
        """Return sorted flat indices of the (corpus, benchmark) passage pairs sharing an n-gram."""
        buckets = self._buckets(corpus)
        matches = [np.zeros(0, np.int64)]
        hits = np.flatnonzero(self._filled.take(buckets))
        hits = hits[
            hits + self._width
            <= corpus.bounds[corpus.bounds.searchsorted(hits, "right")]
        ]
        bucket_starts = self._bounds[buckets[hits]]
        sizes = self._sizes[buckets[hits]]
        for chunk in slice_by_size(sizes, _MAX_CELLS_PER_BATCH):
            corpus_pos = hits[chunk].repeat(sizes[chunk])
            item_pos = self._starts[concat_ranges(bucket_starts[chunk], sizes[chunk])]
            for offset in range(self._width):
                is_match = (
                    corpus.terms[corpus_pos + offset]
                    == self._items.terms[item_pos + offset]
                )
                corpus_pos = corpus_pos[is_match]
                item_pos = item_pos[is_match]
            pair_idx = corpus.holding(corpus_pos) * len(
                self._items.text_no
            ) + self._items.holding(item_pos)
            matches.append(np.unique(pair_idx))
        return np.unique(np.concatenate(matches))

    def _buckets(self, passages: Passages) -> np.ndarray:
        return (
            RollingHash(passages.terms).rolling(self._width) >> (64 - _NGRAM_HASH_BITS)
        ).view(np.int64)


@dataclass(frozen=True)
class _Stretches:
    """Spans over a shared array of term IDs."""

    terms: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "_Stretches":
        return _Stretches(self.terms, self.starts[rows], self.stops[rows])

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each span."""
        return self.stops - self.starts

    def padded(self) -> np.ndarray:
        """Return a right-padded matrix with one span per row."""
        indices = self.starts[:, None] + np.arange(self.lengths.max())
        return np.where(
            indices < self.stops[:, None],
            self.terms.take(indices, mode="clip"),
            PADDING,
        )


class _Queries:
    """A block of benchmark items encoded as term IDs."""

    def __init__(self, items: list[Row], vocabulary: Vocabulary) -> None:
        parts = [part for row in items for part in (row.text, row.answer)]
        terms, lengths = vocabulary.encode(parts)
        n_text, n_answer = lengths[::2], lengths[1::2]
        offsets = sizes_to_offsets(n_text + n_answer)
        self.item_ids = pa.array([row.item_id for row in items], pa.int64())
        self.passages = Passages(terms, n_text + n_answer)
        self._texts = _Stretches(terms, offsets[:-1], offsets[:-1] + n_text)
        answer_lengths = np.where(n_answer > 0, n_answer, -(-n_text // 4))
        self._answers = _Stretches(terms, offsets[1:] - answer_lengths, offsets[1:])

    def overlaps(
        self,
        query_idx: np.ndarray,
        corpus: Passages,
        passage_idx: np.ndarray,
        idf: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return overlap ratios for the item text, answer and matched passage of each candidate."""
        item_idx, doc_idx = (
            self.passages.text_no[query_idx],
            corpus.text_no[passage_idx],
        )
        doc_start = corpus.bounds[doc_idx]
        doc_stop = corpus.bounds[doc_idx + 1]
        length = np.diff(self.passages.bounds)[item_idx]
        offset = self.passages.first_word[query_idx]

        def get_context(start: np.ndarray, n_words: np.ndarray) -> _Stretches:
            margin = 2 * STRIDE + n_words // 4
            bounds = np.maximum(start - margin, doc_start), np.minimum(
                start + n_words + margin, doc_stop
            )
            return _Stretches(corpus.terms, *bounds)

        match_pos = doc_start + corpus.first_word[passage_idx]
        start = self.passages.bounds[item_idx] + offset
        n_words = np.minimum(length - offset, 2 * STRIDE)
        matched = _Stretches(self.passages.terms, start, start + n_words)
        excerpt = _overlap_ratio(matched, get_context(match_pos, n_words), idf) * (
            n_words == 2 * STRIDE
        )

        # All passages of a long item align to the same position, so deduplicate before scoring.
        alignments = np.array([item_idx, doc_idx, match_pos - offset])
        _, unique_idx, inverse_idx = np.unique(
            alignments, return_index=True, return_inverse=True, axis=1
        )
        item_idx, context = (
            item_idx[unique_idx],
            get_context(match_pos - offset, length)[unique_idx],
        )
        text, answer = (
            _overlap_ratio(spans[item_idx], context, idf)
            for spans in (self._texts, self._answers)
        )
        return text[inverse_idx], answer[inverse_idx], excerpt


def _overlap_ratio(
    reference: _Stretches, candidate: _Stretches, weights: np.ndarray
) -> np.ndarray:
    """Return each pair's weighted LCS score as a fraction of the reference span's total weight."""
    ratios = np.zeros(len(reference.starts))
    by_length = np.argsort(reference.lengths)
    for chunk in slice_by_size(
        (reference.lengths + candidate.lengths)[by_length], _MAX_CELLS_PER_BATCH // 16
    ):
        pair_idx = by_length[chunk]
        left = reference[pair_idx].padded()
        lcs_weights = weighted_lcs(
            left, candidate[pair_idx].padded(), weights.astype(float)
        )
        ratios[pair_idx] = lcs_weights / weights[left].sum(axis=1, dtype=float)
    return ratios


def weighted_lcs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence for each pair of rows of term IDs."""
    dp = np.zeros((len(right), right.shape[1] + 1))
    for term in left.T[:, :, None]:
        extended = np.where(right == term, dp[:, :-1] + weights[term], dp[:, 1:])
        np.maximum.accumulate(extended, axis=1, out=dp[:, 1:])
    return dp[:, -1]
