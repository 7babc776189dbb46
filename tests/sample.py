"""DuckDB reference results on the sample tables, used to validate the model queries."""

from functools import cached_property

import numpy as np
import pandas as pd

from foldwise.plans import classification_sql, exploration_sql, preparation_sql
from foldwise.plans.passengers import FEATURES, ID
from tests.support import run_duckdb_query


def matrix(df: pd.DataFrame) -> np.ndarray:
    return np.stack(df.features)


class Sample:
    """Runs queries on sample data. Passenger tables are indexed and sorted by ID."""

    def __init__(self, spark, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._results = {}

    def run(self, query) -> pd.DataFrame:
        """Run a Spark query and cache its result across tests."""
        if query not in self._results:
            self._results[query] = _index_by_id(
                query(self.spark, self.data_dir).toArrow().to_pandas()
            )
        return self._results[query]

    def sql(self, query: str) -> pd.DataFrame:
        return _index_by_id(run_duckdb_query(self.data_dir, query).to_pandas())

    @cached_property
    def train(self) -> pd.DataFrame:
        folds = self.sql(preparation_sql.STRATIFIED_FOLDS).fold
        return self.sql(preparation_sql.ONEHOT_FULL).assign(fold=folds)

    @cached_property
    def x(self) -> np.ndarray:
        return matrix(self.train)

    @cached_property
    def y(self) -> np.ndarray:
        return self.train.survived.to_numpy()

    @cached_property
    def x_test(self) -> np.ndarray:
        return matrix(self.sql(preparation_sql.ONEHOT_APPLY))

    @cached_property
    def held_out(self) -> list[np.ndarray]:
        """Boolean masks of the held-out training rows, one per fold."""
        return [self.train.fold.to_numpy() == fold for fold in range(5)]

    @cached_property
    def indicators(self) -> list[str]:
        return list(
            self.sql(preparation_sql.ONEHOT_VOCABULARY).sort_values("slot").indicator
        )

    @cached_property
    def bounds(self) -> pd.DataFrame:
        return self.sql(classification_sql.ACCURACY_BOUNDS).sort_values("fold")

    def combinations(self, dataset: str) -> pd.DataFrame:
        """Left-join a dataset's passengers to the training outcomes on their six features."""
        passengers = self.sql(preparation_sql.FEATURES_SENTINEL).reset_index()
        passengers = passengers[passengers.dataset == dataset].fillna(
            {name: "out_of_range" for name in FEATURES}
        )
        outcomes = self.sql(exploration_sql.FEATURE_COMBINATIONS)
        return _index_by_id(passengers.merge(outcomes, "left", list(FEATURES)))

    def share_of_clear_outcomes(self, predictions: pd.Series) -> float:
        """Return how often test predictions match their features' clear majority outcome, where one exists."""
        clear_outcomes = (
            self.combinations("test").clear_outcome.reindex(predictions.index).dropna()
        )
        return (predictions[clear_outcomes.index] == clear_outcomes).mean()

    def assert_near_the_best_possible(self, accuracy: float, slack: float) -> None:
        assert self.bounds.lookup_accuracy.mean() - slack <= accuracy
        assert accuracy <= self.bounds.ceiling_accuracy.mean() + 1e-12


def _index_by_id(df: pd.DataFrame) -> pd.DataFrame:
    return df.set_index(ID).sort_index() if ID in df else df
