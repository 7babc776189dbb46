"""The common interface for all classifiers.

A classifier is an immutable set of hyperparameters. Many (hyperparameters, held-out fold) pairs are
fitted at once, so all fits in a search or stacking ensemble share each pass over the data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, try_divide, when

from foldwise.functions.columns import collection_literal
from foldwise.models.blocks import NO_FOLD, Block, Blocks
from foldwise.models.training_set import TrainingSet
from foldwise.operators.encoding import CODES, Encoder
from foldwise.operators.joins import lookup_join

ACCURACY_SCHEMA = pa.schema({"fit_no": pa.int64(), "score": pa.float64()})


class Fit(NamedTuple):
    """A classifier to be fitted on all folds except `held_out`."""

    classifier: "Classifier"
    held_out: int = NO_FOLD


class Model(ABC):
    """One or more fits of the same classifier type."""

    encoder: Encoder

    @abstractmethod
    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the array columns `probabilities` and `classes`, with one element per fit."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the first fit's `probability` and `predicted` class to unencoded feature rows."""
        return self.score_rows(self.encoder.encode(df)).drop(CODES)

    def score_rows(self, encoded_df: DataFrame) -> DataFrame:
        """Like `transform`, but for encoded rows. Each distinct pattern is predicted only once."""
        patterns_df = encoded_df.select(CODES).distinct()
        return lookup_join(
            encoded_df, select_first_fit(self.predict(patterns_df)), [CODES]
        )


class Classifier(ABC):
    """The hyperparameters of one type of binary classifier."""

    def fit(self, training_set: TrainingSet, held_out: int = NO_FOLD) -> Model:
        """Fit on all rows, excluding the `held_out` fold if one is given."""
        return self.fit_many(training_set, [Fit(self, held_out)])

    @classmethod
    @abstractmethod
    def fit_many(cls, training_set: TrainingSet, fits: Sequence[Fit]) -> Model:
        """Fit several classifiers of this type together."""

    @classmethod
    def held_out_accuracy(
        cls, training_set: TrainingSet, fits: Sequence[Fit]
    ) -> DataFrame:
        """Return the held-out accuracy of each `fit_no` as `score`, or null for an empty fold."""
        predictions_df = cls.fit_many(training_set, fits).predict(training_set.patterns)
        fold = collection_literal([fit.held_out for fit in fits], "array<int>")[
            col("fit_no")
        ]
        negatives = col("negatives")[fold]
        positives = col("positives")[fold]
        n_correct = when(col("predicted") == 1, positives).otherwise(negatives)
        exploded_classes = posexplode("classes").alias("fit_no", "predicted")
        return (
            predictions_df.select("negatives", "positives", exploded_classes)
            .groupBy("fit_no")
            .agg(
                try_divide(F.sum(n_correct), F.sum(negatives + positives)).alias(
                    "score"
                )
            )
        )


def select_first_fit(predictions_df: DataFrame) -> DataFrame:
    """Replace the arrays of `Model.predict` with the first fit's `probability` and `predicted`."""
    scalar_columns = {
        "probability": col("probabilities")[0],
        "predicted": col("classes")[0],
    }
    return predictions_df.withColumns(scalar_columns).drop("probabilities", "classes")


def accuracy_columns(
    blocks: Blocks,
    held_out: Mapping[int, int],
    predict_classes: Callable[[Block], np.ndarray],
) -> dict:
    """Compute the `ACCURACY_SCHEMA` columns from each fit's fold and per-pattern predictions."""
    folds = np.array(list(held_out.values()))

    def count_correct_and_total(block: Block) -> np.ndarray:
        negatives, positives = block.held_out(folds)
        n_correct = np.where(predict_classes(block), positives, negatives)
        return np.array([n_correct, negatives + positives]).sum(axis=2)

    n_correct, n_rows = blocks.total(count_correct_and_total, (2, len(folds)))
    scores = pa.array(n_correct / np.maximum(n_rows, 1), mask=n_rows == 0)
    return {"fit_no": list(held_out), "score": scores}


def require(condition: bool, message: str) -> None:
    """Raise `ValueError` with `message` if `condition` is false."""
    if not condition:
        raise ValueError(message)
