"""Stacking ensemble of six base classifiers with a random forest meta-model."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.models.stacking import (
    FoldClasses,
    distinct_patterns,
    fit_folds,
    pattern_classes,
)
from foldwise.models.training_set import FOLD, TrainingSet
from foldwise.operators.encoding import CODES
from foldwise.operators.joins import lookup_join
from foldwise.operators.projection import union_tagged
from foldwise.plans.classification import UNTUNED_CLASSIFIERS
from foldwise.plans.passengers import ID, LABEL, load_test_rows, load_training_set
from foldwise.plans.reports import Tuned, rank_tuned_models
from foldwise.plans.tuning import (
    FOREST_RESULTS_SCHEMA,
    TUNERS,
    tune_and_store,
    tune_forest,
)
from foldwise.session import run_concurrently
from foldwise.sources.folders import fresh_folder
from foldwise.sources.tables import create_df_from_records, create_small_df

# The two classifiers whose predictions involve no random sampling and no iterative solver.
_COUNT_BASED_MODELS = {name: UNTUNED_CLASSIFIERS[name] for name in ("bayes", "knn")}


@dataclass(frozen=True)
class TunedStack:
    """The six tuned base classifiers and the tuned random forest meta-model (key 'stack')."""

    tuned: dict[str, Tuned]
    first_level: FoldClasses

    @classmethod
    def fit(cls, training: TrainingSet, *encoded_dfs: DataFrame) -> "TunedStack":
        """Tune all models and predict the feature patterns in `training` and `encoded_dfs`."""
        patterns = distinct_patterns(training.patterns, *encoded_dfs)

        def tune_and_predict(name: str) -> tuple[Tuned, DataFrame]:
            tuning = TUNERS[name](training)
            model = fit_folds(training, tuning.best.classifier, refit=True)
            return Tuned(tuning, model, fit_no=training.n_folds), pattern_classes(
                model, patterns
            )

        tasks = {name: partial(tune_and_predict, name) for name in TUNERS}
        results = run_concurrently(training.spark, tasks)
        tuned_models = {name: model for name, (model, _) in results.items()}
        predictions_by_model = {name: df for name, (_, df) in results.items()}
        base_predictions = FoldClasses.side_by_side(
            training.n_folds, predictions_by_model
        )
        meta_training = base_predictions.second_level(training)
        tuning = tune_forest(meta_training)
        meta_model = Tuned(tuning, tuning.best.classifier.fit(meta_training))
        return cls({**tuned_models, "stack": meta_model}, base_predictions)

    def predictions(self) -> DataFrame:
        """Return the six meta-features and the 'stack' prediction for each feature pattern."""
        return self.first_level.stacked(self.tuned["stack"].model, "stack")


def oof_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold naive Bayes and k-NN predictions for each training passenger."""
    training = load_training_set(spark, data_dir)
    base_predictions = FoldClasses.of_classifiers(
        training, _COUNT_BASED_MODELS, training.patterns
    )
    wide_df = base_predictions.training_rows(training)
    long_df = wide_df.unpivot(
        [ID, FOLD, LABEL], list(_COUNT_BASED_MODELS), "model", "predicted"
    )
    return long_df.select(ID, "model", FOLD, LABEL, "predicted")


def oof_test_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes and k-NN test predictions, each averaged over its five fold models."""
    training = load_training_set(spark, data_dir)
    test_df = load_test_rows(spark, data_dir, training.encoder)
    base_predictions = FoldClasses.of_classifiers(
        training, _COUNT_BASED_MODELS, distinct_patterns(test_df)
    )
    wide_df = lookup_join(test_df, base_predictions.fold_means(), [CODES])
    return wide_df.unpivot(ID, list(_COUNT_BASED_MODELS), "model", "mean_prediction")


def stack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test meta-features, with one column per untuned classifier."""
    training = load_training_set(spark, data_dir)
    test_df = load_test_rows(spark, data_dir, training.encoder)
    patterns = distinct_patterns(training.patterns, test_df)
    base_predictions = FoldClasses.of_classifiers(
        training, UNTUNED_CLASSIFIERS, patterns
    )
    feature_cols = [col(name).cast("double") for name in UNTUNED_CLASSIFIERS]
    datasets = {
        "train": base_predictions.training_rows(training).select(
            ID, LABEL, *feature_cols
        ),
        "test": lookup_join(test_df, base_predictions.fold_means(), [CODES]).select(
            ID, *feature_cols
        ),
    }
    return union_tagged(datasets, "dataset")


def stack_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 100 random forests on the untuned classifiers' predictions and save the best model."""
    model_dir = fresh_folder(spark, "stack-model")
    tuning = tune_and_store(
        _untuned_meta_training_set(spark, data_dir), "forest", model_dir
    )
    return create_df_from_records(spark, tuning.records(), FOREST_RESULTS_SCHEMA)


def stack_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base model's normalised Gini importance in the best `stack_search` model."""
    meta_training = _untuned_meta_training_set(spark, data_dir)
    forest = tune_forest(meta_training).best.classifier.fit(meta_training)
    return create_small_df(
        spark, forest.importances().items(), "model string, importance double"
    )


def tuned_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six tuned classifiers and their stacking ensemble by cross-validation score."""
    stack = TunedStack.fit(load_training_set(spark, data_dir))
    tunings = {name: model.tuning for name, model in stack.tuned.items()}
    return rank_tuned_models(spark, tunings).drop("params")


def _untuned_meta_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    training = load_training_set(spark, data_dir)
    return FoldClasses.of_classifiers(
        training, UNTUNED_CLASSIFIERS, training.patterns
    ).second_level(training)
