"""Report tables that describe the models produced by a tuning job."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldwise.models.base import Model
from foldwise.models.linear import LinearModel, WideLinearModel
from foldwise.models.training_set import TrainingSet
from foldwise.models.tree_ensemble import TreeModel
from foldwise.models.tuning import Search
from foldwise.plans.tuning import RANKED_SCORES_DDL, TUNERS, Tuning
from foldwise.session import run_concurrently
from foldwise.sources.tables import create_df_from_records, create_small_df

_SCORED_PARAMS_DDL = f"params map<string, string>, {RANKED_SCORES_DDL}"
_CANDIDATES_SCHEMA = f"model string, stage long, candidate_no long, {_SCORED_PARAMS_DDL}, is_best boolean"
_FEATURE_WEIGHTS_SCHEMA = "model string, kind string, feature string, value double"


class Tuned(NamedTuple):
    """Tuning results and a model, where `fit_no` indexes the best candidate refitted on all rows."""

    tuning: Tuning
    model: Model
    fit_no: int = 0

    @classmethod
    def fit(cls, training: TrainingSet, name: str) -> "Tuned":
        """Tune the named classifier and refit the best candidate."""
        tuning = TUNERS[name](training)
        return cls(tuning, tuning.best.classifier.fit(training))


def rank_tuned_models(spark: SparkSession, tunings: Mapping[str, Tuning]) -> DataFrame:
    """Return each model's best `params` and fold scores, ranked against the other models."""
    best_records = Search([tuning.best for tuning in tunings.values()]).records()
    records = [{**record, "model": name} for name, record in zip(tunings, best_records)]
    return create_df_from_records(spark, records, f"model string, {_SCORED_PARAMS_DDL}")


def tuning_reports(
    spark: SparkSession, tuned: Mapping[str, Tuned]
) -> dict[str, DataFrame]:
    """Return the search, comparison, feature weight and any early stopping tables, keyed by name."""
    tunings = {name: result.tuning for name, result in tuned.items()}
    candidates = [
        {**record, "model": name}
        for name, tuning in tunings.items()
        for record in tuning.records()
    ]
    tasks = {name: partial(_feature_weights, result) for name, result in tuned.items()}
    weights = [
        (name, *row)
        for name, rows in run_concurrently(spark, tasks).items()
        for row in rows
    ]
    histories = {
        name: t.history for name, t in tunings.items() if t.history is not None
    }
    return {
        "search_results": create_df_from_records(spark, candidates, _CANDIDATES_SCHEMA),
        "model_comparison": rank_tuned_models(spark, tunings),
        "feature_weights": create_small_df(spark, weights, _FEATURE_WEIGHTS_SCHEMA),
        **{f"{name}_early_stopping": history for name, history in histories.items()},
    }


def _feature_weights(tuned: Tuned) -> list[tuple[str, str, float]]:
    if isinstance(tuned.model, LinearModel | WideLinearModel):
        return [
            ("coefficient", *item)
            for item in tuned.model.coefficients(tuned.fit_no).items()
        ]
    if isinstance(tuned.model, TreeModel):
        return [
            ("importance", *item)
            for item in tuned.model.importances(tuned.fit_no).items()
        ]
    return []
