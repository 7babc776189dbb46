"""Out-of-fold predictions and second-level training sets for stacking (Wolpert, 1992).

A prediction depends only on a row's pattern and fold, so predictions are computed per pattern and
joined back to the rows with a single lookup join at the end.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, array, col, when

from foldwise.functions.scores import row_mean
from foldwise.models.base import Classifier, Fit, Model
from foldwise.models.blocks import NO_FOLD
from foldwise.models.training_set import COUNTS, FOLD, TrainingSet
from foldwise.operators.encoding import CODES, ThresholdEncoder
from foldwise.operators.joins import lookup_join
from foldwise.operators.projection import union_tagged
from foldwise.session import run_concurrently
from foldwise.sources.folders import materialize


def distinct_patterns(*encoded_dfs: DataFrame) -> DataFrame:
    """Return the distinct `codes` across the encoded DataFrames."""
    return materialize(
        reduce(DataFrame.union, (df.select(CODES) for df in encoded_dfs)).distinct()
    )


def fit_folds(
    training: TrainingSet, classifier: Classifier, refit: bool = False
) -> Model:
    """Fit once per held-out fold, in fold order. If `refit`, add a final fit on all rows."""
    held_out_folds = (
        [*range(training.n_folds), NO_FOLD] if refit else range(training.n_folds)
    )
    return classifier.fit_many(
        training, [Fit(classifier, fold) for fold in held_out_folds]
    )


def pattern_classes(model: Model, patterns: DataFrame) -> DataFrame:
    """Return the `classes` predicted by a model's fits for the output of `distinct_patterns`."""
    return materialize(model.predict(patterns).select(CODES, "classes"))


@dataclass(frozen=True)
class FoldClasses:
    """Predictions from `fit_folds`, keyed by `codes`, with one array of classes per model."""

    n_folds: int
    names: Sequence[str]
    classes: DataFrame

    @classmethod
    def of_classifiers(
        cls,
        training: TrainingSet,
        classifiers: Mapping[str, Classifier],
        patterns: DataFrame,
    ) -> "FoldClasses":
        """Fit each classifier once per held-out fold and apply it to `distinct_patterns`."""

        def fit_predict(classifier: Classifier) -> DataFrame:
            return pattern_classes(fit_folds(training, classifier), patterns)

        tasks = {
            name: partial(fit_predict, classifier)
            for name, classifier in classifiers.items()
        }
        return cls.side_by_side(
            training.n_folds, run_concurrently(training.spark, tasks)
        )

    @classmethod
    def side_by_side(
        cls, n_folds: int, predictions_by_model: Mapping[str, DataFrame]
    ) -> "FoldClasses":
        """Pivot the `pattern_classes` of several models into one column per model."""
        columns = [
            any_value(when(col("model") == name, col("classes")), True).alias(name)
            for name in predictions_by_model
        ]
        pivoted_df = (
            union_tagged(predictions_by_model, "model").groupBy(CODES).agg(*columns)
        )
        return cls(n_folds, list(predictions_by_model), materialize(pivoted_df))

    def training_rows(self, training: TrainingSet) -> DataFrame:
        """Return each training row's id, label and fold with each model's out-of-fold class."""
        joined_df = lookup_join(training.rows, self.classes, [CODES])
        return joined_df.withColumns(self._out_of_fold()).drop(CODES)

    def fold_means(self) -> DataFrame:
        """Average each model's predicted class across its fold fits, per `codes`.

        These means are the second-level features for new rows.
        """
        folds = range(self.n_folds)
        means = {
            name: row_mean([col(name)[fold] for fold in folds]) for name in self.names
        }
        return self.classes.withColumns(means)

    def refitted(self) -> DataFrame:
        """Return the class predicted by each model's refit on all rows, per `codes`."""
        refit_idx = self.n_folds
        return self.classes.withColumns(
            {name: col(name)[refit_idx] for name in self.names}
        )

    def second_level(self, training: TrainingSet) -> TrainingSet:
        """Build a training set with the out-of-fold classes as features and the same folds.

        Counts are derived from the first-level counts, avoiding another pass over the rows. Trees
        split halfway between the classes, so they treat a mean prediction above 0.5 as class 1.
        """
        encoder = ThresholdEncoder({name: [0.5] for name in self.names})
        counts_df = training.patterns_by_fold().join(self.classes, CODES)

        def sum_by_fold(name: str) -> Column:
            row_count = col("rows")[name]
            folds = range(self.n_folds)
            sums = (
                F.sum(when(col(FOLD) == fold, row_count).otherwise(0)) for fold in folds
            )
            return array(*sums).alias(name)

        grouped = encoder.encode(counts_df.withColumns(self._out_of_fold())).groupBy(
            CODES
        )
        patterns = materialize(grouped.agg(*map(sum_by_fold, COUNTS)))
        return replace(
            training, encoder=encoder, rows=None, patterns=patterns, other_patterns=None
        )

    def stacked(self, model: Model, output_col: str) -> DataFrame:
        """Return `fold_means` with the second-level model's predicted class in `output_col`."""
        features_df = self.fold_means().withColumnRenamed(CODES, "first_level")
        predictions_df = model.predict(model.encoder.encode(features_df))
        first_level_codes = col("first_level").alias(CODES)
        return predictions_df.select(
            first_level_codes, *self.names, col("classes")[0].alias(output_col)
        )

    def _out_of_fold(self) -> dict[str, Column]:
        return {name: col(name)[col(FOLD)] for name in self.names}
