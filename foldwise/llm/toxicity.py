"""Grade toxicity by ordinal regression on sparse word and stem counts.

There is no built-in word list. Spark counts the terms in the labelled documents and keeps all that
are associated with higher grades, however many or rare. The regression then learns their weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, when

from foldwise.functions.batches import Batches
from foldwise.llm.kernels import sizes_to_offsets
from foldwise.llm.labelled import sample_labelled_texts
from foldwise.llm.ordinal import OrdinalModel, SparseRows
from foldwise.llm.texts import (
    Runs,
    decode_texts,
    map_text,
    split_batches,
    count_items_per_text,
    extract_words,
)
from foldwise.sources.folders import materialize

# Maximum number of labelled documents used to fit a model.
MAX_TRAINING_ROWS = 100_000

# A document is rejected if the probability of any grade above the lowest exceeds this.
TOXICITY_THRESHOLD = 0.5

# Prefixes of these lengths are counted in addition to the full word, to handle inflection.
_STEM_LENGTHS = range(3, 8)
_TERM_BITS = 22

# A term is kept if it is at least this many times as frequent in toxic documents as in the others.
_MIN_LIFT = 3.0

# Below this G statistic, a term's counts are scaled down proportionally, so its weight is
# regularised more strongly. Otherwise the model would overfit incidental words in toxic documents.
_EVIDENCE_CAP = 20.0


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes and each term's evidence as a fraction of `_EVIDENCE_CAP`, at most 1."""

    terms: np.ndarray
    trust: np.ndarray

    @cached_property
    def places(self) -> np.ndarray:
        """A lookup table from hash bucket to its index in `terms`, or -1 if absent."""
        term_indices = np.full(2**_TERM_BITS, -1, np.int32)
        term_indices[self.terms] = np.arange(len(self.terms))
        return term_indices


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the grades in ascending order, and an ordinal regression from terms to grades."""

    lexicon: Lexicon
    grades: np.ndarray
    regression: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        split_top_grade: bool = False,
        l2: float = 0.002,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "ToxicityModel":
        """Fit on at most `max_rows` documents labelled with integer grades, where 0 is harmless.

        Binary labels carry no severity information. With `split_top_grade`, top-grade documents
        with above-median marker term density are moved to a new, higher grade. If there are no
        labels, every text is predicted harmless.
        """
        labelled_df = sample_labelled_texts(docs, labels, label_col, max_rows)
        sample_df = materialize(labelled_df, release_shuffles=True)
        lexicon = _build_lexicon(sample_df)
        features, targets = _collect_features(sample_df, lexicon)
        if split_top_grade and targets.any():
            density = features.times(lexicon.trust == 1)
            is_top_grade = targets == targets.max()
            targets = targets + (
                is_top_grade & (density > np.median(density[is_top_grade]))
            )
        grades, grade_indices = np.unique(targets, return_inverse=True)
        regression = OrdinalModel.fit(features, grade_indices, l2)
        return cls(
            lexicon, grades if len(grades) else np.zeros(1, np.int64), regression
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add the expected grade as `severity` and the median grade as `grade`.

        `score` is the probability of a grade above 0, and `toxic` flags scores above the threshold.
        Null and empty texts are scored like any other text with no lexicon terms.
        """
        prediction = self._rating()
        columns = {name: prediction[name] for name in ("severity", "score", "grade")}
        return docs.withColumns(
            {**columns, "toxic": prediction["score"] > TOXICITY_THRESHOLD}
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Drop toxic rows. All other rows, including duplicates, are returned unchanged."""
        return docs.filter(self._rating()["score"] <= TOXICITY_THRESHOLD)

    def _rating(self) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            exceedances = self.regression.exceedances(
                _extract_features(decode_texts(texts), self.lexicon)
            )
            probabilities = -np.diff(exceedances, prepend=1, append=0)
            return pa.StructArray.from_arrays(
                [
                    probabilities @ self.grades,
                    np.minimum(probabilities @ (self.grades > 0), 1),
                    self.grades[(exceedances > 0.5).sum(axis=1)],
                ],
                ["severity", "score", "grade"],
            )

        return map_text(score_texts, "severity double, score double, grade long")


def _hash_terms(words: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Return the text number and hash bucket of every word and stem."""
    text_no = [words.text_no]
    hashes = [words.hashes()]
    for length in _STEM_LENGTHS:
        is_long_enough = words.lengths >= length
        text_no.append(words.text_no[is_long_enough])
        hashes.append(words.prefix_hashes(length)[is_long_enough])
    return np.concatenate(text_no), (np.concatenate(hashes) >> (64 - _TERM_BITS)).view(
        np.int64
    )


def _extract_features(texts: Sequence[str], lexicon: Lexicon) -> SparseRows:
    """Return weighted term counts divided by sqrt(word count) to dampen incidental matches."""
    words = extract_words(texts)
    text_no, buckets = _hash_terms(words)
    term_indices = lexicon.places.take(buckets)
    row, column, counts = count_items_per_text(
        text_no[term_indices >= 0], term_indices[term_indices >= 0]
    )
    values = lexicon.trust[column] * counts / np.sqrt(words.per_text[row])
    return SparseRows((len(texts), len(lexicon.terms)), row, column, values)


def _count_document_frequencies(batches: Batches) -> Batches:
    counts = np.zeros((2, 2**_TERM_BITS), np.int32)
    for batch in split_batches(batches):
        text_no, term, _ = count_items_per_text(
            *_hash_terms(extract_words(decode_texts(batch["text"])))
        )
        is_toxic = (batch["label"].to_numpy() > 0)[text_no]
        np.add.at(counts.ravel(), is_toxic * 2**_TERM_BITS + term, np.int32(1))
    seen_terms = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "term": seen_terms,
            "harmless": counts[0, seen_terms],
            "toxic": counts[1, seen_terms],
        }
    )


def _build_lexicon(sample_df: DataFrame) -> Lexicon:
    """Select terms associated with grades above 0 (Dunning, 1993), at most one per hash bucket."""
    n_toxic, n_harmless = sample_df.agg(
        count_if(col("label") > 0), count_if(col("label") <= 0)
    ).first()
    if not n_toxic or not n_harmless:
        return Lexicon(np.zeros(0, np.int64), np.zeros(0))

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            n * log(greatest(n, lit(1)) / n_docs) for n in (doc_freq, n_docs - doc_freq)
        )

    toxic_freq = F.sum("toxic")
    harmless_freq = F.sum("harmless")
    alt_log_likelihood = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
        harmless_freq, n_harmless
    )
    g_statistic = 2 * (
        alt_log_likelihood
        - log_likelihood(toxic_freq + harmless_freq, n_toxic + n_harmless)
    )
    is_marker = toxic_freq / n_toxic >= _MIN_LIFT * harmless_freq / n_harmless
    markers_df = (
        sample_df.mapInArrow(
            _count_document_frequencies, "term long, harmless int, toxic int"
        )
        .groupBy("term")
        .agg(when(is_marker, g_statistic).alias("evidence"))
        .dropna()
    )
    terms, g_values = map(np.asarray, markers_df.toArrow().sort_by("term").columns)
    return Lexicon(terms, np.minimum(g_values / _EVIDENCE_CAP, 1))


def _collect_features(
    sample_df: DataFrame, lexicon: Lexicon
) -> tuple[SparseRows, np.ndarray]:
    def extract_sparse_entries(texts: pa.Array) -> pa.Array:
        features = _extract_features(decode_texts(texts), lexicon)
        entries = pa.StructArray.from_arrays(
            [features.column, features.value], ["column", "value"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(features.row, None, len(texts))), entries
        )

    sparse_entries = map_text(
        extract_sparse_entries, "array<struct<column: long, value: double>>"
    )
    table = (
        sample_df.select("rank", "label", sparse_entries.alias("entries"))
        .toArrow()
        .sort_by("rank")
    )
    row_entries = table["entries"].combine_chunks()
    coo_arrays = (row_entries.value_parent_indices(), *row_entries.flatten().flatten())
    shape = len(table), len(lexicon.terms)
    return SparseRows(shape, *map(np.asarray, coo_arrays)), np.asarray(table["label"])
