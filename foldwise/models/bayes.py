"""Multinomial naive Bayes with additive smoothing. Unlike in MLlib, the prior is not smoothed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    call_function,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    ln,
    posexplode,
    size,
    struct,
    when,
)

from foldwise.models.base import Classifier, Fit, require
from foldwise.models.linear import LinearModel
from foldwise.models.training_set import COUNTS, TrainingSet
from foldwise.operators.encoding import CODES, OneHotEncoder, unpivot_features
from foldwise.sources.folders import materialize

# Class scores within this margin are treated as a tie and resolve to class 0.
TIE_MARGIN = 1e-9


@dataclass(frozen=True)
class NaiveBayes(Classifier):
    """Naive Bayes classifier that smooths each per-class indicator count by adding `alpha`."""

    alpha: float = 1.0

    def __post_init__(self) -> None:
        require(self.alpha > 0, "alpha must be positive")

    @classmethod
    def fit_many(cls, training_set: TrainingSet, fits: Sequence[Fit]) -> LinearModel:
        """Fit every `alpha` and held-out fold from a single aggregation by indicator and fold."""
        require(
            isinstance(training_set.encoder, OneHotEncoder),
            "Naive Bayes needs one-hot codes",
        )
        width = training_set.encoder.width
        # Count every pattern once more in an extra trailing slot to get the class sizes.
        slots = array_append(array_remove(CODES, width), width)
        counts_df = (
            training_set.patterns_by_fold()
            .select("fold", "rows", explode(slots).alias("slot"))
            .groupBy("fold", "slot")
            .agg(F.sum("rows.negatives"), F.sum("rows.positives"))
        )
        fold_counts = np.zeros((training_set.n_folds + 1, width + 1, 2))
        for fold, slot, *class_counts in counts_df.collect():
            fold_counts[fold, slot] = class_counts
        total_counts = fold_counts.sum(axis=0)
        weights = [
            fit.classifier._log_odds(total_counts - fold_counts[fit.held_out])
            for fit in fits
        ]
        return LinearModel(training_set.encoder, weights, TIE_MARGIN)

    def model_table(self, counts_df: DataFrame, label_col: str) -> DataFrame:
        """Compute counts and log-probabilities by class and indicator from `count_categories`.

        Runs entirely in Spark, so it scales to any vocabulary size.
        """
        counts_df = materialize(counts_df)
        has_category = col("category").isNotNull()
        # Every row has exactly one value, possibly null, for each feature.
        n_features = size(collect_set("feature"))
        class_row_counts = [
            call_function("div", F.sum(name), n_features) for name in COUNTS
        ]
        class_indicator_counts = [
            F.sum(when(has_category, col(name))) for name in COUNTS
        ]
        totals = struct(
            array(*class_row_counts).alias("rows"),
            array(*class_indicator_counts).alias("ones"),
            count_if(has_category).alias("indicators"),
        )
        class_counts_df = counts_df.filter(has_category).select(
            counts_df.agg(totals).scalar().alias("total"),
            concat_ws("_", "feature", "category").alias("indicator"),
            posexplode(array(*COUNTS)).alias(label_col, "ones"),
        )
        label = col(label_col)
        row_counts = col("total.rows")
        smoothed_total = col("total.ones")[label] + self.alpha * col("total.indicators")
        return class_counts_df.filter(row_counts[label] > 0).select(
            label.cast("long"),
            "indicator",
            row_counts[label].alias("class_rows"),
            "ones",
            ln(row_counts[label] / (row_counts[0] + row_counts[1])).alias("log_prior"),
            ln((col("ones") + self.alpha) / smoothed_total).alias("log_likelihood"),
        )

    def _log_odds(self, counts: np.ndarray) -> list[float]:
        """Return the equivalent linear model's weights. A class with no rows is never predicted."""
        smoothed_counts, (negatives, positives) = counts[:-1] + self.alpha, counts[-1]
        log_likelihoods = np.log(smoothed_counts / smoothed_counts.sum(axis=0))
        if negatives and positives:
            prior_log_odds = np.log(positives / negatives)
        else:
            prior_log_odds = np.inf if positives else -np.inf
        return np.append(
            log_likelihoods[:, 1] - log_likelihoods[:, 0], prior_log_odds
        ).tolist()


def count_categories(
    df: DataFrame, features: Mapping[str, str], label_col: str
) -> DataFrame:
    """Count `negatives` and `positives` by `feature` and `category`, including null categories.

    These are the sufficient statistics for naive Bayes. This is a single aggregation, so it also
    works on streaming DataFrames.
    """
    label = col(label_col)
    return (
        unpivot_features(df, features, keep=[label_col])
        .groupBy("feature", "category")
        .agg(
            count_if(label == 0).alias("negatives"),
            count_if(label == 1).alias("positives"),
        )
    )
