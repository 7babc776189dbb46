"""Coefficients and feature importances of the tuned models, and accuracy by feature subset."""

from dataclasses import asdict, replace
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from foldwise.models.linear import INTERCEPT
from foldwise.models.training_set import FOLD, TrainingSet
from foldwise.models.tuning import cross_validate
from foldwise.operators.encoding import CODES
from foldwise.operators.ordered import top_n_per_key
from foldwise.operators.projection import union_tagged
from foldwise.plans.classification import UNTUNED_CLASSIFIERS
from foldwise.plans.passengers import load_drop_first_set, load_training_set
from foldwise.plans.reports import Tuned, rank_tuned_models
from foldwise.session import run_concurrently
from foldwise.sources.folders import fresh_folder, materialize
from foldwise.sources.tables import (
    create_df_from_records,
    create_small_df,
    write_tables,
)

_TREE_MODELS = {
    "eight_model": ["forest", "gradient", "regularized"],
    "drop_first": ["forest"],
}
_FEATURE_WEIGHTS_SCHEMA = (
    "study string, indicator string, c double, class_weight string, coefficient double, "
    "forest double, gradient double, regularized double"
)


def tuned_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's coefficient and importances from the tuned models of both studies.

    Also writes the best hyperparameters as a report.
    """
    training_sets = {
        "eight_model": load_training_set(spark, data_dir),
        "drop_first": load_drop_first_set(spark, data_dir),
    }
    tasks = {
        (study, name): partial(Tuned.fit, training_sets[study], name)
        for study, tree_models in _TREE_MODELS.items()
        for name in ["logistic", *tree_models]
    }
    tuned_models = run_concurrently(spark, tasks)
    records = []
    rankings = {}
    for study, tree_models in _TREE_MODELS.items():
        logistic = tuned_models[study, "logistic"]
        weights = {
            name: tuned_models[study, name].model.importances() for name in tree_models
        }
        weights["coefficient"] = logistic.model.coefficients()
        records += [
            {
                "study": study,
                "indicator": indicator,
                **asdict(logistic.tuning.best.classifier),
            }
            | {
                column: model_weights.get(indicator)
                for column, model_weights in weights.items()
            }
            for indicator in [*training_sets[study].encoder.names, INTERCEPT]
        ]
        tuning_results = {
            name: tuned_models[study, name].tuning
            for name in ["logistic", *tree_models]
        }
        rankings[study] = rank_tuned_models(spark, tuning_results)
    write_tables(
        spark,
        fresh_folder(spark, "weights"),
        {"winners": union_tagged(rankings, "study")},
    )
    return create_df_from_records(spark, records, _FEATURE_WEIGHTS_SCHEMA)


def score_feature_subsets(training_set: TrainingSet) -> DataFrame:
    """Compute each untuned classifier's mean cross-validation accuracy on every feature subset.

    Needs just one additional scan of the rows: within each pattern and fold, only the rows with the
    lowest ids can be nearest neighbours for any subset.
    """
    feature_names = {
        feature.column: feature.name for feature in training_set.encoder.features
    }
    candidates_df = top_n_per_key(
        training_set.rows,
        [CODES, FOLD],
        [training_set.id_col],
        UNTUNED_CLASSIFIERS["knn"].n_neighbors,
    )
    training_set = replace(
        training_set,
        rows=materialize(candidates_df),
        patterns=materialize(training_set.patterns),
    )

    def score_subset(columns: tuple[str, ...]) -> tuple:
        restricted_set = training_set.restricted(columns)
        mean_scores = (
            cross_validate(restricted_set, [clf]).best.mean
            for clf in UNTUNED_CLASSIFIERS.values()
        )
        return "+".join(map(feature_names.get, columns)), len(columns), *mean_scores

    subsets = (
        subset
        for size in range(len(feature_names))
        for subset in combinations(feature_names, size + 1)
    )
    rows = run_concurrently(
        training_set.spark,
        {columns: partial(score_subset, columns) for columns in subsets},
    )
    schema_fields = [
        "features string",
        "feature_count long",
        *(f"{name} double" for name in UNTUNED_CLASSIFIERS),
    ]
    return create_small_df(training_set.spark, rows.values(), ", ".join(schema_fields))


def feature_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of all six classifiers on the 63 non-empty subsets of the six features."""
    return score_feature_subsets(load_training_set(spark, data_dir))
