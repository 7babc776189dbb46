"""Latent semantic analysis of text passages using TF-IDF and a distributed randomised SVD.

Texts are materialized once as arrays of term IDs. A passage is two consecutive blocks of `STRIDE`
words, so passages overlap by half and every short phrase fits within one. The passage-term matrix
is never built: each task multiplies its rows by a thin matrix, and Spark sums the partial results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from foldwise.functions.batches import Batches, array_sum
from foldwise.llm.buffers import to_binary_column, flatten_bytes
from foldwise.llm.kernels import sizes_to_offsets, concat_ranges
from foldwise.llm.texts import decode_texts, map_text, split_batches, extract_words
from foldwise.sources.folders import materialize

STRIDE = 16

# Reserved term IDs for block padding and out-of-vocabulary words.
PADDING, UNKNOWN = 0, 1

_OVERSAMPLING = 16
_BLOCKS_PER_BATCH = 2**8
_BATCH_BYTES = 2**20

# Each task returns a full matrix, so give it at least this many bytes of term IDs.
_BYTES_PER_TASK = 2**24


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from words to term IDs, stored as a sorted array of word hashes."""

    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from all words in the texts."""
        return cls(np.unique(extract_words(texts).hashes()))

    @property
    def size(self) -> int:
        """The number of terms, including the two reserved IDs."""
        return len(self.hashes) + 2

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of term IDs and the word count of each text."""
        words = extract_words(texts)
        indices = (
            pc.index_in(words.hashes(), pa.array(self.hashes)).fill_null(-1).to_numpy()
        )
        return (indices + 2).astype(np.min_scalar_type(self.size)), words.per_text

    def store(self, texts: DataFrame) -> DataFrame:
        """Materialize `doc_id` and encoded `terms` so that later passes avoid rereading the text."""
        terms = map_text(
            lambda column: to_binary_column(*self.encode(decode_texts(column))),
            "binary",
        )
        return materialize(texts.select("doc_id", terms.alias("terms")))

    def passages(self, batches: Batches) -> Iterator[tuple[np.ndarray, "Passages"]]:
        """Yield document IDs and passages from encoded rows, in batches of bounded size."""
        dtype = np.min_scalar_type(self.size)
        for batch in split_batches(batches, "terms", _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["terms"])
            lengths = np.diff(offsets) // dtype.itemsize
            yield batch["doc_id"].to_numpy(), Passages(data.view(dtype), lengths)


class Passages:
    """Sparse passage-term count matrix for a batch of texts. Each text has at least one passage.

    Terms are deduplicated per block; otherwise a heavily repeated word would match everything.
    """

    def __init__(self, terms: np.ndarray, lengths: np.ndarray) -> None:
        self.terms = terms
        self.bounds = sizes_to_offsets(lengths)
        n_passages = np.maximum((lengths - 1) // STRIDE, 1)
        self._blocks = np.sort(
            _pad_to_blocks(terms, lengths, n_passages + 1, PADDING), axis=1
        )
        next_terms = self._blocks[:, 1:]
        next_terms[(next_terms == self._blocks[:, :-1]) & (next_terms != UNKNOWN)] = (
            PADDING
        )
        self._blocks.sort(axis=1)
        self.text_no = np.repeat(np.arange(len(lengths)), n_passages)
        self.first_word = concat_ranges(np.zeros_like(n_passages), n_passages) * STRIDE
        self._first_block = np.arange(len(self.text_no)) + self.text_no

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each given position in `terms`."""
        return (self.bounds[self.text_no] + self.first_word).searchsorted(
            positions, "right"
        ) - 1

    def frequencies(self, n_terms: int) -> np.ndarray:
        """Count the passages containing each term. Index `PADDING` holds the total passage count."""
        rows = np.hstack(
            [self._blocks[self._first_block], self._blocks[self._first_block + 1]]
        )
        rows = np.sort(rows.astype(np.int32), axis=1)
        counts = np.bincount(
            rows[np.diff(rows, prepend=PADDING) != 0], minlength=n_terms
        )
        counts[PADDING] = len(rows)
        return counts

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a matrix with one row per term, ignoring reserved terms."""
        sums = _block_sums(
            matrix, self._blocks[:, ::-1], (self._blocks > UNKNOWN).sum(axis=1)
        )
        return self._by_passage(sums)

    def transposed_times(self, matrix: np.ndarray, n_terms: int) -> np.ndarray:
        """Multiply the transpose by a matrix with one row per passage."""
        padded = np.zeros((len(self._blocks) + 1, matrix.shape[1]), matrix.dtype)
        padded[self._first_block + 1] = matrix
        by_block = padded[:-1] + padded[1:]
        terms = self._blocks.ravel()
        counts = np.bincount(terms, minlength=n_terms)
        block_idx = np.argsort(terms, kind="stable")[counts[:2].sum() :] // STRIDE
        term_ids = np.flatnonzero(counts[2:]) + 2
        n_chunks = -(-counts[term_ids] // STRIDE)
        chunks = _pad_to_blocks(block_idx, counts[term_ids], n_chunks, -1)
        chunk_offsets = sizes_to_offsets(n_chunks)
        sums = _block_sums(by_block, chunks, (chunks >= 0).sum(axis=1))
        product = np.zeros((n_terms, matrix.shape[1]), matrix.dtype)
        for term, (start, stop) in zip(term_ids, pairwise(chunk_offsets)):
            sums[start:stop].sum(axis=0, out=product[term])
        return product

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, treating its words as distinct."""
        return np.sqrt(self._by_passage((idf**2).take(self._blocks).sum(axis=1)))

    def _by_passage(self, by_block: np.ndarray) -> np.ndarray:
        return (by_block[:-1] + by_block[1:]).take(self._first_block, axis=0)


@dataclass(frozen=True)
class LatentSpace:
    """Each term's passage-level IDF and its per-occurrence contribution to a latent vector."""

    idf: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        encoded_df: DataFrame,
        vocabulary: Vocabulary,
        queries: Passages,
        rank: int,
        seed: int = 0,
    ) -> "LatentSpace":
        """Fit the top right singular vectors of all passages (Halko, Martinsson and Tropp, 2011).

        Query passages are included in the matrix with the same total weight as the corpus.
        Otherwise the space would only capture frequent words, which do not distinguish queries.
        """
        n_terms = vocabulary.size
        sc = encoded_df.sparkSession.sparkContext
        n_bytes = encoded_df.agg(F.sum(octet_length("terms"))).first()[0] or 0
        encoded_df = encoded_df.coalesce(
            max(n_bytes // _BYTES_PER_TASK, sc.defaultParallelism)
        )

        def compute_frequencies(batches: Batches) -> Iterator[np.ndarray]:
            return (
                passages.frequencies(n_terms)
                for _, passages in vocabulary.passages(batches)
            )

        counts = array_sum(
            encoded_df, compute_frequencies, (n_terms,)
        ) + queries.frequencies(n_terms)
        idf = np.log1p(counts[PADDING] / np.maximum(counts, 1)).astype(np.float32)
        idf[PADDING], idf[UNKNOWN] = 0, idf[2:].mean()
        vocab_idf = np.where(np.arange(n_terms) > UNKNOWN, idf, 0)[:, None]

        corpus_energy = counts @ vocab_idf[:, 0] ** 2
        text_energy = np.bincount(queries.text_no, queries.norms(idf) ** 2)
        query_weights = 1 / (len(text_energy) * text_energy[queries.text_no, None])

        projection = np.random.default_rng(seed).normal(
            size=(n_terms, min(rank + _OVERSAMPLING, n_terms))
        )
        broadcast_matrix = sc.broadcast((vocab_idf * projection).astype(np.float32))

        def compute_sketches(batches: Batches) -> Iterator[np.ndarray]:
            for _, passages in vocabulary.passages(batches):
                yield passages.transposed_times(
                    passages.times(broadcast_matrix.value), n_terms
                )

        corpus_sketch = (
            array_sum(encoded_df, compute_sketches, projection.shape) / corpus_energy
        )
        query_sketch = queries.transposed_times(
            query_weights * queries.times(vocab_idf * projection), n_terms
        )
        components = _nystrom_eigenvectors(
            projection, vocab_idf * (corpus_sketch + query_sketch)
        )
        return cls(idf, (vocab_idf * components[:, :rank]).astype(np.float32))


def _nystrom_eigenvectors(projection: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Approximate a Gram matrix's top eigenvectors from its random `sketch` (Nystrom method)."""
    eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ sketch)
    keep_mask = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = sketch @ (eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask]))
    return np.linalg.svd(factor, full_matrices=False).U


def _pad_to_blocks(
    values: np.ndarray, sizes: np.ndarray, n_blocks: np.ndarray, fill_value: int
) -> np.ndarray:
    """Pad each consecutive group of values to `n_blocks` rows of width `STRIDE`."""
    starts = sizes_to_offsets(n_blocks) * STRIDE
    padded = np.full(starts[-1], fill_value, values.dtype)
    padded[concat_ranges(starts[:-1], sizes)] = values
    return padded.reshape(-1, STRIDE)


def _block_sums(
    matrix: np.ndarray, blocks: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each block, sum the matrix rows indexed by its first `lengths` entries."""
    sums = np.empty((len(blocks), matrix.shape[1]), matrix.dtype)
    order = np.argsort(lengths)
    for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        block_idx = order[start : start + _BLOCKS_PER_BATCH]
        total = np.zeros((len(block_idx), matrix.shape[1]), matrix.dtype)
        n_exhausted = np.searchsorted(
            lengths[block_idx], np.arange(lengths[block_idx[-1]]), "right"
        )
        for first_active, rows in zip(n_exhausted, blocks[block_idx].T):
            total[first_active:] += matrix.take(rows[first_active:], axis=0)
        sums[block_idx] = total
    return sums
