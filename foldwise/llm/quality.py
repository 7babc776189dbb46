"""Classify document quality with boosted trees over language-agnostic, full-text statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldwise.functions.arrays import from_matrix
from foldwise.llm.boosted_trees import FlatTrees, HistogramBoosting
from foldwise.llm.kernels import RollingHash
from foldwise.llm.labelled import sample_labelled_texts
from foldwise.llm.texts import (
    Characters,
    Runs,
    decode_texts,
    map_text,
    count_items_per_text,
)

# Maximum number of labelled documents used for training.
MAX_TRAINING_ROWS = 100_000

_CHARACTER_CLASSES = (
    "space",
    "lower_case",
    "upper_case",
    "digit",
    "full_stop",
    "punctuation",
    "symbol",
)


@dataclass(frozen=True)
class QualityClassifier:
    """A boosted-tree classifier trained on the features from `compute_text_statistics`."""

    trees: FlatTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        boosting: HistogramBoosting = HistogramBoosting(),
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityClassifier":
        """Train on the 0/1 labels of up to `max_rows` documents from `sample_labelled_texts`."""
        features_col = map_text(
            lambda texts: from_matrix(_extract_features(texts)), "array<double>"
        )
        sample = sample_labelled_texts(docs, labels, label_col, max_rows)
        table = (
            sample.select("rank", "label", features_col.alias("x"))
            .toArrow()
            .sort_by("rank")
        )
        features = np.asarray(pc.list_flatten(table["x"])).reshape(
            -1, len(compute_text_statistics([""]))
        )
        return cls(boosting.fit(features, np.asarray(table["label"]) > 0))

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1. Null and empty texts are also scored."""
        trees = self.trees
        score = map_text(
            lambda texts: pa.array(trees.probabilities(_extract_features(texts))),
            "double",
        )
        return docs.withColumn("score", score)


def compute_text_statistics(texts: Sequence[str]) -> dict[str, np.ndarray]:
    """Return length, composition and repetition features per text, keyed by name. 0/0 gives 0."""
    characters = Characters(texts)
    n_texts = len(texts)
    class_ids = characters.translated(_classify_character)
    n_chars = np.diff(characters.bounds) - 1
    words = Runs(
        characters,
        np.where(
            class_ids == _CHARACTER_CLASSES.index("space"), 0, characters.codes + 1
        ),
    )
    lines = Runs(
        characters, np.where(characters.codes == ord("\n"), 0, characters.codes + 1)
    )

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def mean_per_text(runs: Runs, values: np.ndarray) -> np.ndarray:
        return safe_divide(np.bincount(runs.text_no, values, n_texts), runs.per_text)

    def compute_repetition_ratios(
        name: str, runs: Runs, ngram_size: int
    ) -> dict[str, np.ndarray]:
        ngrams = RollingHash(runs.hashes()).rolling(ngram_size)
        start_text_no = runs.text_no[: len(ngrams)]
        end_text_no = runs.text_no[ngram_size - 1 :]
        text_no, _, counts = count_items_per_text(
            start_text_no[start_text_no == end_text_no],
            ngrams[start_text_no == end_text_no] >> 24,
        )
        max_counts = np.zeros(n_texts, np.int64)
        np.maximum.at(max_counts, text_no, counts)
        return {
            f"repeated_{name}s": safe_divide(
                np.bincount(text_no, counts - 1, n_texts), runs.per_text
            ),
            f"commonest_{name}": safe_divide(max_counts, runs.per_text),
        }

    bin_ids = (
        np.repeat(np.arange(n_texts) * len(_CHARACTER_CLASSES), n_chars + 1) + class_ids
    )
    class_counts = (
        np.bincount(bin_ids, minlength=n_texts * len(_CHARACTER_CLASSES))
        .reshape(n_texts, -1)
        .T
    )
    class_counts[_CHARACTER_CLASSES.index("space")] -= 1
    line_end_classes = class_ids[
        characters.bounds[lines.text_no] + lines.offsets + lines.lengths - 1
    ]
    return {
        "characters": n_chars,
        "words": words.per_text,
        "lines": lines.per_text,
        **{
            name: safe_divide(count, n_chars)
            for name, count in zip(_CHARACTER_CLASSES, class_counts)
        },
        "word_length": mean_per_text(words, words.lengths),
        "short_words": mean_per_text(words, words.lengths <= 3),
        "long_words": mean_per_text(words, words.lengths > 15),
        "line_length": mean_per_text(lines, lines.lengths),
        "finished_lines": mean_per_text(
            lines, line_end_classes == _CHARACTER_CLASSES.index("full_stop")
        ),
        **compute_repetition_ratios("word", words, 1),
        **compute_repetition_ratios("phrase", words, 3),
        **compute_repetition_ratios("line", lines, 1),
    }


def _classify_character(character: str) -> int:
    class_matches = (
        character.isspace(),
        character.isalpha() and not character.isupper(),
        character.isupper(),
        character.isdigit(),
        character in ".。",
        character in ",;:?'\"()-",
        True,
    )
    return class_matches.index(True)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(decode_texts(texts)).values()))
