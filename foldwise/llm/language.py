"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldwise.functions.batches import Batches
from foldwise.llm.kernels import RollingHash, sizes_to_offsets
from foldwise.llm.texts import Characters, decode_texts, folded, map_text, split_batches
from foldwise.sources.tables import collect_bounded

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

# Size limit for the language-by-bucket matrix, which is collected and broadcast.
MAX_MATRIX_ENTRIES = 2**25
_MIN_HASH_BITS = 8


@dataclass(frozen=True)
class CharNgramHasher:
    """Hash n-grams of lowercased letters and word separators into `2 ** bits` buckets."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    bits: int = 17

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return the text offsets and, for each n-gram order, the bucket at every position.

        All characters between two words collapse into one separator. N-grams that would cross a
        text boundary are assigned the sentinel bucket `2 ** bits`.
        """
        characters = Characters([" " + text for text in texts])
        letters = characters.translated(_normalise_character)
        keep_mask = letters != 0
        keep_mask[1:] |= letters[:-1] != 0
        keep_mask[characters.bounds[:-1]] = True
        offsets = sizes_to_offsets(
            np.add.reduceat(keep_mask, characters.bounds[:-1], dtype=np.int64)
        )
        hashes = RollingHash(np.pad(letters[keep_mask], (0, max(self.orders))) + 1)

        def hash_ngrams(order: int) -> np.ndarray:
            buckets = (hashes.rolling(order)[: offsets[-1]] >> (64 - self.bits)).view(
                np.int64
            )
            for from_end in range(1, order):
                buckets[np.maximum(offsets[1:] - from_end, offsets[:-1])] = 2**self.bits
            return buckets

        return offsets, map(hash_ngrams, self.orders)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes model holding sorted languages, log priors and per-bucket log probabilities."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        hasher: CharNgramHasher = CharNgramHasher(),
        smoothing: float = 0.1,
    ) -> "LanguageIdentifier":
        """Fit on all rows with a non-null `lang` and at least one letter, including duplicates.

        With hundreds of languages, the bucket count is reduced to stay within `MAX_MATRIX_ENTRIES`.
        """
        train_df = (
            docs.filter(col("text").rlike(r"\p{L}")).select("lang", "text").dropna()
        )
        max_languages = MAX_MATRIX_ENTRIES >> _MIN_HASH_BITS
        doc_counts = dict(
            collect_bounded(
                train_df.groupBy("lang").count(), max_languages, "languages"
            )
        )
        languages = tuple(sorted(doc_counts))
        max_buckets = MAX_MATRIX_ENTRIES // max(len(doc_counts), 1)
        hasher = replace(hasher, bits=min(hasher.bits, max_buckets.bit_length() - 1))
        schema = "lang long, bucket long, n long"
        counts_df = train_df.mapInArrow(
            partial(_count_ngrams, hasher, languages), schema
        )
        lang, bucket, n = map(
            np.asarray, counts_df.groupBy("lang", "bucket").sum("n").toArrow()
        )
        counts = np.full((len(languages), 2**hasher.bits), float(smoothing))
        counts[lang, bucket] += n
        log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        priors = [
            doc_counts[language] / sum(doc_counts.values()) for language in languages
        ]
        return cls(hasher, languages, np.log(priors), log_probabilities)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as `lang_pred` and its posterior probability as `score`.

        Ties resolve to the first language in sorted order. Texts that are null or contain no
        letters get 'und' and a score of 0, as do all texts if the model has no languages.
        """
        broadcast_matrix = docs.sparkSession.sparkContext.broadcast(
            np.pad(self.log_probabilities, ((0, 0), (0, 1)))
        )
        hasher = self.grams
        log_priors = self.log_priors
        labels = [*self.languages, UNDETERMINED]

        def identify(column: pa.Array) -> pa.Array:
            texts = decode_texts(column)
            label_idx = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            valid_idx = [
                i for i, text in enumerate(texts) if any(map(str.isalpha, text))
            ]
            if valid_idx and len(log_priors):
                valid_texts = [texts[i] for i in valid_idx]
                log_joint = log_priors + _log_likelihoods(
                    hasher, broadcast_matrix.value, valid_texts
                )
                label_idx[valid_idx] = log_joint.argmax(axis=1)
                score[valid_idx] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            languages = pa.array(labels).take(label_idx)
            return pa.StructArray.from_arrays([languages, score], ["lang", "score"])

        prediction = map_text(identify, "lang string, score double")
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )


def _normalise_character(character: str) -> int:
    return 0 if unicodedata.category(character)[0] == "N" else folded(character)


def _count_ngrams(
    hasher: CharNgramHasher, languages: tuple[str, ...], batches: Batches
) -> Batches:
    counts = defaultdict(lambda: np.zeros(2**hasher.bits + 1, np.int64))
    for batch in split_batches(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(
            batch["lang"].to_pylist(), decode_texts(batch["text"])
        ):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for buckets in hasher.of(texts)[1]:
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        bucket_idx = np.flatnonzero(bucket_counts[:-1])
        lang_idx = np.full(len(bucket_idx), languages.index(language))
        yield pa.record_batch(
            {"lang": lang_idx, "bucket": bucket_idx, "n": bucket_counts[bucket_idx]}
        )


def _log_likelihoods(
    hasher: CharNgramHasher, matrix: np.ndarray, texts: list[str]
) -> np.ndarray:
    """Multiply sparse n-gram counts by the log probabilities, giving a text-by-language matrix."""
    offsets, buckets_by_order = hasher.of(texts)
    sums = np.zeros((len(matrix), len(texts)))
    for buckets in buckets_by_order:
        for total, log_probabilities in zip(sums, matrix):
            total += np.add.reduceat(log_probabilities.take(buckets), offsets[:-1])
    return sums.T
