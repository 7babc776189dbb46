"""Hyperparameter tuning for the passenger classifiers, and queries that return search results."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.models.bayes import NaiveBayes
from foldwise.models.boosting import (
    GradientBoosting,
    RegularizedBoosting,
    early_stopping,
)
from foldwise.models.forest import RandomForest
from foldwise.models.knn import NearestNeighbours
from foldwise.models.logistic import LogisticRegression
from foldwise.models.store import resume_search, save_model, load_scores
from foldwise.models.training_set import TrainingSet
from foldwise.models.tuning import (
    CandidateResult,
    Search,
    grid_candidates,
    grid_search,
    log_uniform,
    uniform_choice,
    random_search,
    staged_search,
    clipped_int_normal,
)
from foldwise.operators.folds import N_FOLDS
from foldwise.plans.passengers import SEED, load_drop_first_set, load_training_set
from foldwise.session import run_concurrently
from foldwise.sources.folders import fresh_folder
from foldwise.sources.tables import create_df_from_records

# Search spaces. `c` is sorted in ascending order so that ties go to the most regularised model.
LOGISTIC_GRID = {
    "c": sorted(log_uniform(0.01, 1, 100, SEED)),
    "class_weight": ["balanced", "none"],
}
BAYES_GRID = {"alpha": [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]}
KNN_GRID = {
    "metric": ["minkowski", "manhattan"],
    "n_neighbors": [9, 11, 13, 15, 17],
    "weights": ["uniform", "distance"],
}
FOREST_DRAWS = 100
GRADIENT_STAGES = [
    {
        "learning_rate": [0.001, 0.0015, 0.002, 0.0025],
        "n_estimators": [1000, 1500, 2000, 2500],
    },
    {"max_depth": [1, 2, 3, 4], "min_samples_split": [2, 3, 4, 5]},
    {"max_features": [2, 3, 4, 5], "subsample": [0.4, 0.5, 0.6, 0.7]},
]
REGULARIZED_START = RegularizedBoosting(
    learning_rate=0.01,
    n_estimators=1000,
    max_depth=5,
    colsample_bytree=0.8,
    subsample=0.8,
    seed=SEED,
)
EARLY_STOPPING_ROUNDS = 50
REGULARIZED_STAGES = [
    {"max_depth": [2, 3], "min_child_weight": [1, 2, 3]},
    {"gamma": log_uniform(0.001, 1, 10, SEED)},
    {"colsample_bytree": [0.6, 0.7, 0.8, 0.9], "subsample": [0.6, 0.7, 0.8, 0.9]},
    {"reg_alpha": [0.0, 0.001, 0.002, 0.003, 0.004]},
]

FOLD_SCORES_DDL = ", ".join(f"score_{fold} double" for fold in range(N_FOLDS))
RANKED_SCORES_DDL = (
    f"{FOLD_SCORES_DDL}, mean_score double, sd_score double, score_rank long"
)
FOREST_PARAMS_DDL = (
    "n_estimators long, max_features long, min_samples_split long, min_samples_leaf long, "
    "bootstrap boolean"
)
FOREST_RESULTS_SCHEMA = f"candidate_no long, {FOREST_PARAMS_DDL}, mean_score double, sd_score double, is_best boolean"


@dataclass(frozen=True)
class Tuning:
    """One classifier's search results by stage, with an optional early-stopping `history`."""

    stages: Mapping[int, Search]
    history: DataFrame | None = None

    @property
    def best(self) -> CandidateResult:
        """The best candidate from the final stage."""
        return self.stages[max(self.stages)].best

    def records(self) -> list[dict]:
        """Return the `Search.records` of all stages, each tagged with its `stage`."""
        return [
            {"stage": stage, **record}
            for stage, search in self.stages.items()
            for record in search.records()
        ]


def tune_logistic(training: TrainingSet) -> Tuning:
    """Grid search the regularisation strength, with and without balanced class weights."""
    return Tuning({1: grid_search(training, LogisticRegression(), LOGISTIC_GRID)})


def tune_forest(training: TrainingSet) -> Tuning:
    """Run a random search, since a full grid over five parameters would be far too large."""
    n_features = training.encoder.width
    search_space = {
        "n_estimators": uniform_choice(range(50, 800, 5)),
        "max_features": clipped_int_normal(
            math.sqrt(n_features), 2, low=1, high=n_features
        ),
        "min_samples_split": clipped_int_normal(4, 2, low=2),
        "min_samples_leaf": uniform_choice([1, 2, 3, 4]),
        "bootstrap": uniform_choice([True, False]),
    }
    return Tuning(
        {
            1: random_search(
                training, RandomForest(seed=SEED), search_space, FOREST_DRAWS, SEED
            )
        }
    )


def tune_gradient(training: TrainingSet) -> Tuning:
    """Grid search in three stages: learning rate and tree count, tree size, then subsampling."""
    max_features = math.isqrt(training.encoder.width)
    initial_classifier = GradientBoosting(
        max_features=max_features, subsample=0.8, seed=SEED
    )
    return Tuning(
        dict(
            enumerate(
                staged_search(training, initial_classifier, GRADIENT_STAGES), start=1
            )
        )
    )


def tune_regularized(training: TrainingSet) -> Tuning:
    """Choose the number of trees by early stopping (stage 1), then run four small grid searches."""
    history = _early_stopping_history(training)
    initial_classifier = replace(REGULARIZED_START, n_estimators=history.count())
    stages = staged_search(training, initial_classifier, REGULARIZED_STAGES)
    return Tuning(dict(enumerate(stages, start=2)), history)


def tune_bayes(training: TrainingSet) -> Tuning:
    """Grid search the smoothing parameter `alpha`."""
    return Tuning({1: grid_search(training, NaiveBayes(), BAYES_GRID)})


def tune_knn(training: TrainingSet) -> Tuning:
    """Grid search the distance metric, number of neighbours and vote weights."""
    return Tuning({1: grid_search(training, NearestNeighbours(), KNN_GRID)})


TUNERS: dict[str, Callable[[TrainingSet], Tuning]] = {
    "logistic": tune_logistic,
    "forest": tune_forest,
    "gradient": tune_gradient,
    "regularized": tune_regularized,
    "bayes": tune_bayes,
    "knn": tune_knn,
}


def tune_and_store(training: TrainingSet, model_name: str, model_dir: str) -> Tuning:
    """Tune the named classifier, refit the best model on all rows and save it to `model_dir`."""
    tuning = TUNERS[model_name](training)
    save_model(training.spark, tuning.best.classifier.fit(training), model_dir)
    return tuning


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and rank 200 logistic regressions, then refit and save the best model."""
    schema = f"candidate_no long, c double, class_weight string, {RANKED_SCORES_DDL}"
    return _search(spark, data_dir, "logistic", schema)


def naive_bayes_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and rank nine smoothing values, then refit and save the best model."""
    return _search(
        spark,
        data_dir,
        "bayes",
        f"candidate_no long, alpha double, {RANKED_SCORES_DDL}",
    )


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and rank 20 k-NN parameter combinations."""
    schema = f"candidate_no long, metric string, n_neighbors long, weights string, {RANKED_SCORES_DDL}"
    return create_df_from_records(
        spark, tune_knn(load_training_set(spark, data_dir)).records(), schema
    )


def forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 100 randomly sampled forest candidates, then refit and save the best model."""
    return _search(spark, data_dir, "forest", FOREST_RESULTS_SCHEMA)


def gradient_boosting_staged_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three gradient boosting grids, then refit and save the best model."""
    schema = (
        "stage long, candidate_no long, learning_rate double, n_estimators long, max_depth long, "
        "min_samples_split long, max_features long, subsample double, mean_score double, "
        "is_best boolean"
    )
    return _search(spark, data_dir, "gradient", schema)


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC AUC of regularised boosting per round, up to the best round."""
    return _early_stopping_history(load_training_set(spark, data_dir, folds=False))


def regularized_boosting_staged_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the four grids that follow early stopping, then refit and save the best model."""
    schema = (
        "stage long, candidate_no long, n_estimators long, max_depth long, min_child_weight long, "
        "gamma double, colsample_bytree double, subsample double, reg_alpha double, "
        "mean_score double, is_best boolean"
    )
    return _search(spark, data_dir, "regularized", schema)


def drop_first_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate and rank every logistic and forest candidate in the drop-first study."""
    training = load_drop_first_set(spark, data_dir)
    tasks = {name: partial(TUNERS[name], training) for name in ("logistic", "forest")}
    tunings = run_concurrently(spark, tasks)
    records = [
        {"model": name, **record}
        for name in tunings
        for record in tunings[name].records()
    ]
    schema = (
        f"model string, candidate_no long, c double, class_weight string, {FOREST_PARAMS_DDL}, "
        f"{RANKED_SCORES_DDL}, is_best boolean"
    )
    return create_df_from_records(spark, records, schema)


def resumable_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the k-NN search in batches of ten candidates, each resuming from the saved scores."""
    training = load_training_set(spark, data_dir)
    scores_dir = fresh_folder(spark, "search-scores")
    candidates = grid_candidates(NearestNeighbours(), KNN_GRID)
    while resume_search(training, candidates, scores_dir, budget=10):
        pass
    return load_scores(spark, scores_dir).drop("settings")


def _early_stopping_history(training: TrainingSet) -> DataFrame:
    return early_stopping(training.refolded(), REGULARIZED_START, EARLY_STOPPING_ROUNDS)


def _search(
    spark: SparkSession, data_dir: str, model_name: str, schema: str
) -> DataFrame:
    training = load_training_set(spark, data_dir)
    model_dir = fresh_folder(spark, f"{model_name}-model")
    return create_df_from_records(
        spark, tune_and_store(training, model_name, model_dir).records(), schema
    )
