"""K-nearest neighbours (KNN) classification."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    expr,
    inline,
    sort_array,
)

from foldwise.functions.columns import collection_literal
from foldwise.models.base import Classifier, Fit, Model, select_first_fit, require
from foldwise.models.training_set import FOLD, TrainingSet
from foldwise.operators.encoding import CODES, OneHotEncoder
from foldwise.operators.joins import lookup_join
from foldwise.operators.neighbours import PatternIndex

# Vote totals within this tolerance are treated as a tie and resolved to class 0.
TIE_MARGIN = 1e-9

_FITS_BY_FOLD_TYPE = """array<struct<
    held_out: int,
    fits: array<struct<fit_no: int, metric: string, n_neighbors: int, weights: string>>>>"""

_DISTANCE_SQL = "if(metric = 'manhattan', voter.distance, sqrt(voter.distance))"

_WEIGHT_SQL = f"""CASE WHEN weights = 'uniform' OR voter.distance = 0 THEN 1D
                   WHEN least_distance = 0 THEN 0D ELSE 1 / {_DISTANCE_SQL} END"""


@dataclass(frozen=True)
class NearestNeighbours(Classifier):
    """Classify by a vote of the `n_neighbors` nearest rows, breaking distance ties by lowest id.

    The 'manhattan' distance is the number of differing indicators, and 'minkowski' its square root.
    With `weights='distance'`, votes are weighted by inverse distance, and if any neighbours are at
    distance 0, only those vote. With `weights='uniform'`, all votes have equal weight.
    """

    metric: str = "minkowski"
    n_neighbors: int = 9
    weights: str = "uniform"

    def __post_init__(self) -> None:
        require(
            self.metric in ("minkowski", "manhattan"),
            "metric is 'minkowski' or 'manhattan'",
        )
        require(self.n_neighbors >= 1, "n_neighbors must be at least 1")
        require(
            self.weights in ("uniform", "distance"),
            "weights is 'uniform' or 'distance'",
        )

    @classmethod
    def fit_many(cls, training: TrainingSet, fits: Sequence[Fit]) -> "NeighbourModel":
        require(
            isinstance(training.encoder, OneHotEncoder),
            "The search needs one-hot codes",
        )
        train_df = training.rows.select(
            training.id_col, training.label_col, FOLD, CODES
        )
        train_df = train_df.toDF("id", "label", "fold", CODES)
        # An index also supports smaller k, so the best model can reuse the one built during tuning.
        k = max(fit.classifier.n_neighbors for fit in fits)
        indexes = training.shared(cls, list)
        if not any(index.k >= k for index in indexes):
            indexes.append(
                PatternIndex.build(train_df, training.encoder, training.n_folds, k)
            )
        index = next(index for index in indexes if index.k >= k)
        return NeighbourModel(training.encoder, index, fits)


@dataclass(frozen=True)
class NeighbourModel(Model):
    """KNN model over an index of the training rows. All fits share one search at the largest k."""

    encoder: OneHotEncoder
    index: PatternIndex
    fits: Sequence[Fit]

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        return lookup_join(
            encoded_df, self.votes(encoded_df).drop("last_distances"), [CODES]
        )

    def score_rows(self, encoded_df: DataFrame) -> DataFrame:
        return select_first_fit(self.predict(encoded_df))

    def votes(self, encoded_df: DataFrame) -> DataFrame:
        """Return the `predict` arrays and farthest-neighbour distances per distinct `codes`."""
        fits_by_fold = defaultdict(list)
        for fit_no, (classifier, held_out) in enumerate(self.fits):
            fits_by_fold[held_out].append({"fit_no": fit_no, **asdict(classifier)})
        fold_configs = [
            {"held_out": held_out, "fits": fits}
            for held_out, fits in fits_by_fold.items()
        ]
        neighbours_df = (
            self.index.nearest(encoded_df, list(fits_by_fold))
            .select("*", inline(collection_literal(fold_configs, _FITS_BY_FOLD_TYPE)))
            .withColumn(
                "allowed", expr("filter(neighbours, each -> each.fold <> held_out)")
            )
            .withColumn("least_distance", expr("get(allowed, 0).distance"))
            .select("*", inline("fits"))
            .withColumn(
                "voter", explode_outer(F.slice("allowed", 1, col("n_neighbors")))
            )
        )
        vote_agg_sql = f"""struct(
            fit_no,
            try_divide(sum({_WEIGHT_SQL} * voter.label), sum({_WEIGHT_SQL})) AS probability,
            if(sum({_WEIGHT_SQL} * (2 * voter.label - 1)) > {TIE_MARGIN}, 1L, 0L) AS class,
            max({_DISTANCE_SQL}) AS farthest) AS tally"""
        return (
            neighbours_df.groupBy("query", CODES, "fit_no")
            .agg(expr(vote_agg_sql))
            .groupBy("query", CODES)
            .agg(sort_array(collect_list("tally")).alias("tallies"))
            .selectExpr(
                CODES,
                "tallies.probability AS probabilities",
                "tallies.class AS classes",
                "tallies.farthest AS last_distances",
            )
        )
