"""Predictions, model inspection and evaluation for the six untuned classifiers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from foldwise.functions.scores import row_sum
from foldwise.models.base import Classifier, Fit
from foldwise.models.bayes import NaiveBayes, count_categories
from foldwise.models.boosting import GradientBoosting, RegularizedBoosting
from foldwise.models.forest import RandomForest
from foldwise.models.knn import NearestNeighbours
from foldwise.models.logistic import LogisticRegression
from foldwise.models.store import load_model, save_model
from foldwise.models.training_set import COUNTS
from foldwise.models.tuning import cross_validate
from foldwise.operators.encoding import CODES
from foldwise.operators.folds import N_FOLDS
from foldwise.operators.joins import lookup_join
from foldwise.plans.passengers import (
    FEATURES,
    ID,
    LABEL,
    drop_first_training_set,
    full_training_set,
    load_test_rows,
    load_training_set,
    mean_features,
    mean_imputed_fare_bin,
    read_passenger_table,
    sentinel_features,
)
from foldwise.session import run_concurrently
from foldwise.sources.folders import fresh_folder
from foldwise.sources.tables import create_small_df

UNTUNED_CLASSIFIERS: dict[str, Classifier] = {
    "logistic": LogisticRegression(),
    "forest": RandomForest(),
    "gradient": GradientBoosting(),
    "regularized": RegularizedBoosting(),
    "bayes": NaiveBayes(),
    "knn": NearestNeighbours(),
}


def random_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set survival probabilities and classes with a 100-tree random forest."""
    return _classify(spark, data_dir, UNTUNED_CLASSIFIERS["forest"])


def gradient_boosting_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set survival probabilities and classes with 100 gradient-boosted trees."""
    return _classify(spark, data_dir, UNTUNED_CLASSIFIERS["gradient"])


def regularized_boosting_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set survival probabilities and classes with 100 regularised boosting rounds."""
    return _classify(spark, data_dir, UNTUNED_CLASSIFIERS["regularized"])


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set classes with k-NN (k=9), using both uniform and distance weighting."""
    training_set = load_training_set(spark, data_dir, folds=False)
    fits = [
        Fit(NearestNeighbours(weights=weights)) for weights in ("uniform", "distance")
    ]
    test_df = load_test_rows(spark, data_dir, training_set.encoder)
    votes_df = NearestNeighbours.fit_many(training_set, fits).votes(test_df)
    return lookup_join(test_df, votes_df, [CODES]).select(
        ID,
        col("classes")[0].alias("uniform_class"),
        col("classes")[1].alias("distance_class"),
        col("last_distances")[0].alias("last_distance"),
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients, with and without balanced class weights."""
    weightings = ("none", "balanced")
    fits = [Fit(LogisticRegression(class_weight=weighting)) for weighting in weightings]
    model = LogisticRegression.fit_many(
        load_training_set(spark, data_dir, folds=False), fits
    )
    rows = [
        (weighting, *coefficient)
        for fit_index, weighting in enumerate(weightings)
        for coefficient in model.coefficients(fit_index).items()
    ]
    return create_small_df(
        spark, rows, "class_weight string, indicator string, coefficient double"
    )


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes counts and log-probabilities by label and indicator."""
    features_df = sentinel_features(read_passenger_table(spark, data_dir, "train"))
    return NaiveBayes().model_table(
        count_categories(features_df, FEATURES, LABEL), LABEL
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's importance, as a fraction of total gain, for each tree model."""
    training_set = load_training_set(spark, data_dir, folds=False)

    def compute_importances(name: str) -> dict[str, float]:
        return UNTUNED_CLASSIFIERS[name].fit(training_set).importances()

    names = ("forest", "gradient", "regularized")
    importances = run_concurrently(
        spark, {name: partial(compute_importances, name) for name in names}
    )
    rows = [
        (indicator, *(importances[name][indicator] for name in names))
        for indicator in training_set.encoder.names
    ]
    return create_small_df(
        spark, rows, "indicator string, " + ", ".join(f"{n} double" for n in names)
    )


def cross_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of all six untuned classifiers on each held-out fold."""
    training_set = load_training_set(spark, data_dir)
    tasks = {
        name: partial(cross_validate, training_set, [clf])
        for name, clf in UNTUNED_CLASSIFIERS.items()
    }
    scores = [search.best.scores for search in run_concurrently(spark, tasks).values()]
    rows = zip(range(N_FOLDS), map(sum, training_set.class_sizes()), *scores)
    scores_ddl = ", ".join(f"{name} double" for name in UNTUNED_CLASSIFIERS)
    return create_small_df(spark, rows, f"fold long, passengers long, {scores_ddl}")


def accuracy_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two baseline accuracies and an upper bound per fold for the six features.

    The baselines predict the majority class of the other folds, overall and per feature
    combination. The upper bound uses each combination's majority class in the held-out fold itself,
    which no classifier can outperform.
    """
    training_set = load_training_set(spark, data_dir)
    negatives = col("rows.negatives")
    positives = col("rows.positives")

    def count_correct(positive_margin: Column) -> Column:
        return when(positive_margin > 0, positives).otherwise(negatives)

    def compute_accuracy(correct_count: Column) -> Column:
        return F.sum(correct_count) / F.sum(negatives + positives)

    def sum_other_folds(count_col: str) -> Column:
        return (
            row_sum(col(count_col)[fold] for fold in range(N_FOLDS))
            - col("rows")[count_col]
        )

    fold_margins = [n_pos - n_neg for n_neg, n_pos in training_set.class_sizes()]
    overall_margin = lit([sum(fold_margins) - margin for margin in fold_margins])[
        col("fold")
    ]
    train_neg, train_pos = map(sum_other_folds, COUNTS)
    lookup_margin = when(train_neg + train_pos > 0, train_pos - train_neg).otherwise(
        overall_margin
    )
    fold_patterns_df = training_set.patterns_by_fold()
    return fold_patterns_df.groupBy(col("fold").cast("long").alias("fold")).agg(
        F.sum(negatives + positives).alias("passengers"),
        compute_accuracy(count_correct(overall_margin)).alias("majority_accuracy"),
        compute_accuracy(count_correct(lookup_margin)).alias("lookup_accuracy"),
        compute_accuracy(greatest(negatives, positives)).alias("ceiling_accuracy"),
    )


def score_with_saved_model(passengers_df: DataFrame, model_dir: str) -> DataFrame:
    """Score passengers with a saved model fitted on sentinel features. Needs no training data."""
    model = load_model(passengers_df.sparkSession, model_dir)
    return _select_predictions(model.transform(sentinel_features(passengers_df)))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression model, then reload it to score the test set."""
    model_dir = fresh_folder(spark, "logistic-model")
    model = UNTUNED_CLASSIFIERS["logistic"].fit(
        load_training_set(spark, data_dir, folds=False)
    )
    save_model(spark, model, model_dir)
    return score_with_saved_model(
        read_passenger_table(spark, data_dir, "test"), model_dir
    )


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test passenger's logistic regression probability under both feature recipes.

    Both recipes are row-wise transformations, so applying them in sequence to the same DataFrame
    avoids a join.
    """
    train_df, test_df = (
        read_passenger_table(spark, data_dir, name) for name in ("train", "test")
    )
    full_model = UNTUNED_CLASSIFIERS["logistic"].fit(
        full_training_set(train_df, folds=False)
    )
    drop_first_model = UNTUNED_CLASSIFIERS["logistic"].fit(
        drop_first_training_set(mean_features(train_df), folds=False)
    )

    # The recipes differ only in the fare feature.
    features_df = sentinel_features(
        test_df.withColumn("mean_fare", mean_imputed_fare_bin(test_df)), ["mean_fare"]
    )
    full_scored_df = full_model.transform(features_df).withColumnRenamed(
        "probability", "probability_full"
    )
    encoded_df = drop_first_model.encoder.encode_strict(
        full_scored_df.withColumn("fare", col("mean_fare"))
    )
    scored_df = drop_first_model.score_rows(
        encoded_df.select(ID, "probability_full", CODES)
    )
    renamed_df = scored_df.withColumnRenamed("probability", "probability_drop_first")
    probabilities_df = renamed_df.select(
        ID, "probability_full", "probability_drop_first"
    )
    predictions_differ = (col("probability_full") > 0.5) != (
        col("probability_drop_first") > 0.5
    )
    return probabilities_df.withColumn("differs", predictions_differ)


def _classify(spark: SparkSession, data_dir: str, classifier: Classifier) -> DataFrame:
    model = classifier.fit(load_training_set(spark, data_dir, folds=False))
    return _select_predictions(
        model.score_rows(load_test_rows(spark, data_dir, model.encoder))
    )


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(ID, "probability", col("predicted").alias(LABEL))
