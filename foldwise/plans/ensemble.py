"""Fit, save, load and apply the main study's models as a single ensemble."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwise.models.base import Model
from foldwise.models.stacking import FoldClasses, distinct_patterns, pattern_classes
from foldwise.models.store import load_model, save_model
from foldwise.operators.encoding import CODES
from foldwise.operators.folds import N_FOLDS
from foldwise.operators.joins import lookup_join
from foldwise.operators.predictions import vote_columns
from foldwise.plans.passengers import ID, Recipe, full_training_set
from foldwise.plans.saved_predictions import VOTING_MODELS
from foldwise.plans.stacking import TunedStack
from foldwise.plans.tuning import TUNERS
from foldwise.session import run_concurrently
from foldwise.sources.folders import join_path, require_absent
from foldwise.sources.tables import read_table, create_small_df, write_tables


@dataclass(frozen=True)
class Ensemble:
    """A feature recipe, six base models (five fold fits and a refit each) and the 'stack' meta-model."""

    recipe: Recipe
    models: Mapping[str, Model]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Ensemble":
        """Tune and fit all models using the same procedure as the main study."""
        tuned_models = TunedStack.fit(full_training_set(train_df)).tuned
        return cls(
            Recipe(), {name: tuned.model for name, tuned in tuned_models.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        """Load an ensemble written by `save`."""
        recipe = Recipe.from_json(read_table(spark, path, "recipe").first().recipe)
        tasks = {
            name: partial(load_model, spark, join_path(path, name))
            for name in VOTING_MODELS
        }
        return cls(recipe, run_concurrently(spark, tasks))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ensemble to a new directory, writing the recipe last as a completion marker."""
        require_absent(spark, path)
        tasks = {
            n: partial(save_model, spark, self.models[n], join_path(path, n))
            for n in VOTING_MODELS
        }
        run_concurrently(spark, tasks)
        recipe_df = create_small_df(spark, [[self.recipe.to_json()]], "recipe string")
        write_tables(spark, path, {"recipe": recipe_df})

    def classify(self, passengers_df: DataFrame) -> DataFrame:
        """Predict each passenger's class with all seven models and add their majority `vote`."""
        encoder = self.models["logistic"].encoder
        encoded_df = encoder.encode(self.recipe.features(passengers_df)).select(
            ID, CODES
        )
        patterns_df = distinct_patterns(encoded_df)
        tasks = {
            name: partial(pattern_classes, self.models[name], patterns_df)
            for name in TUNERS
        }
        first_level = FoldClasses.side_by_side(
            N_FOLDS, run_concurrently(encoded_df.sparkSession, tasks)
        )
        return eight_classes(encoded_df, first_level, self.models["stack"])


def eight_classes(rows: DataFrame, first_level: FoldClasses, stack: Model) -> DataFrame:
    """Join encoded rows to predictions from the six refitted models, the stack and their vote."""
    stacked_df = first_level.stacked(stack, "stack").select(CODES, "stack")
    predictions_df = first_level.refitted().join(stacked_df, CODES)
    with_vote_df = predictions_df.select(
        CODES, *VOTING_MODELS, vote_columns(VOTING_MODELS, "vote")[-1]
    )
    return lookup_join(rows, with_vote_df, [CODES]).drop(CODES)
