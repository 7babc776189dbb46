"""Train tree ensembles as Spark jobs and predict with the fitted trees, stored as a DataFrame."""

import math
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    greatest,
    inline,
    lit,
    pmod,
    transform,
    when,
    zip_with,
)

from foldwise.functions.arrays import from_matrix, to_matrix
from foldwise.functions.columns import collection_literal
from foldwise.functions.scores import sigmoid
from foldwise.models.base import (
    ACCURACY_SCHEMA,
    Classifier,
    Fit,
    Model,
    accuracy_columns,
)
from foldwise.models.blocks import Blocks
from foldwise.models.training_set import TrainingSet
from foldwise.models.trees import (
    MAX_PAIRS_PER_BATCH,
    SplitEvaluator,
    Nodes,
    SplitConditions,
)
from foldwise.operators.encoding import CODES, Encoder
from foldwise.sources.folders import materialize

# Maximum number of tree nodes per broadcast when scoring (about 60 MB). Larger ensembles are
# scored in batches.
BROADCAST_NODES = 3_000_000

# Scores this close to the decision threshold are treated as ties, so floating-point summation
# order cannot change the predicted class.
_TIE_TOLERANCE = 1e-12

# One row per tree, containing its `Nodes` arrays.
TREE_SCHEMA = pa.schema(
    {
        "fit_no": pa.int64(),
        "tree_no": pa.int64(),
        "questions": pa.list_(pa.int32()),
        "gains": pa.list_(pa.float64()),
        "values": pa.list_(pa.float64()),
    }
)


class Series(NamedTuple):
    """The sequence of trees for one hyperparameter configuration and held-out fold.

    Fits that differ only in `n_estimators` share trees, which are trained once. `sizes` maps each
    fit's index to the number of trees it uses. Independent trees can be trained in several chunks,
    each starting at tree index `first`.
    """

    classifier: "TreeClassifier"
    held_out: int
    sizes: dict[int, int]
    first: int = 0


class FittedTreeBatch(NamedTuple):
    """Trees trained together, with each tree's series index and position within that series."""

    series: np.ndarray
    numbers: np.ndarray
    nodes: Nodes


@dataclass(frozen=True)
class TreeModel(Model):
    """Fitted ensembles. A fit's score is its sum of leaf values divided by its `divisors` entry."""

    encoder: Encoder
    trees: DataFrame
    divisors: Sequence[float]
    scores_are_margins: bool
    importance: str

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        n_nodes = self.trees.agg(F.sum(F.size("questions"))).first()[0]
        n_batches = math.ceil(n_nodes / BROADCAST_NODES)
        scored_df = encoded_df.withColumn("_sums", self._leaf_sums(0, n_batches))
        for batch_no in range(1, n_batches):
            batch_df = materialize(scored_df).withColumn(
                "_more", self._leaf_sums(batch_no, n_batches)
            )
            sums = zip_with("_sums", "_more", lambda left, right: left + right)
            scored_df = batch_df.withColumn("_sums", sums).drop("_more")

        def to_probability(total: Column, divisor: Column) -> Column:
            if self.scores_are_margins:
                return sigmoid(total)
            mean = total / divisor
            return when(F.abs(mean - 0.5) <= _TIE_TOLERANCE, 0.5).otherwise(mean)

        divisors = collection_literal(list(self.divisors), "array<double>")
        return (
            scored_df.withColumn(
                "probabilities", zip_with("_sums", divisors, to_probability)
            )
            .withColumn(
                "classes", transform("probabilities", lambda p: (p > 0.5).cast("long"))
            )
            .drop("_sums")
        )

    def importances(self, fit_no: int = 0) -> dict[str, float]:
        """Return one fit's feature importances, keyed by encoded name and normalised to sum to 1.

        Random forests average each tree's normalised Gini decrease, gradient boosting sums the
        gains of a feature's splits, and regularised boosting averages those gains.
        """
        feature_indices = collection_literal(
            [q.subject for q in self.encoder.questions], "array<int>"
        )
        tree_gain = aggregate("gains", lit(0.0), lambda acc, gain: acc + gain)
        gain = greatest("gains", lit(0.0))
        gain_fraction = when(col("tree_gain") > 0, gain / col("tree_gain")).otherwise(0)
        importance_agg = {
            "tree_share": F.sum(gain_fraction),
            "total_gain": F.sum(gain),
            "mean_gain": avg(gain),
        }[self.importance]
        splits_df = (
            self.trees.filter(col("fit_no") == fit_no)
            .withColumn("tree_gain", tree_gain)
            .select("tree_gain", inline(arrays_zip("questions", "gains")))
            .filter(col("questions") >= 0)
        )
        raw_importances = dict(
            splits_df.groupBy(feature_indices[col("questions")])
            .agg(importance_agg)
            .collect()
        )
        total = math.fsum(raw_importances.values()) or 1.0
        return {
            name: raw_importances.get(i, 0.0) / total
            for i, name in enumerate(self.encoder.names)
        }

    def _leaf_sums(self, batch_no: int, n_batches: int) -> Column:
        """Return a column of each encoded row's leaf value sums per fit, for one batch of trees."""
        trees_df = self.trees.filter(pmod("tree_no", lit(n_batches)) == batch_no).drop(
            "gains"
        )
        table = trees_df.toArrow().sort_by(
            [("fit_no", "ascending"), ("tree_no", "ascending")]
        )
        broadcast_trees = trees_df.sparkSession.sparkContext.broadcast(table)
        conditions = SplitConditions(self.encoder)
        n_fits = len(self.divisors)

        @arrow_udf("array<double>")
        def leaf_sums(codes: pa.Array) -> pa.Array:
            evaluator = SplitEvaluator(conditions, to_matrix(codes))
            return from_matrix(
                _sum_leaf_values(broadcast_trees.value, evaluator, n_fits, len(codes)).T
            )

        return leaf_sums(CODES)


class TreeClassifier(Classifier):
    """Base class for classifiers that fit an ensemble of `n_estimators` trees."""

    n_estimators: int

    # True if leaf values sum to log-odds, False if they average to a probability.
    scores_are_margins = True
    importance = "total_gain"

    def tree_settings(self) -> "TreeClassifier":
        """Return a grouping key shared by all classifiers that would train the same trees."""
        return replace(self, n_estimators=1)

    @classmethod
    @abstractmethod
    def batches(
        cls, training_set: TrainingSet, series: list[Series]
    ) -> list[Sequence[Series]]:
        """Group the series into batches that can be trained together efficiently."""

    @classmethod
    def fit_batches(
        cls, training_set: TrainingSet, series: list[Series]
    ) -> list[Sequence[Series]]:
        """Like `batches`, but used when the fitted trees are needed rather than their scores."""
        return cls.batches(training_set, series)

    @classmethod
    @abstractmethod
    def grow(
        cls, blocks: Blocks, questions: SplitConditions, batch: Sequence[Series]
    ) -> Iterator[FittedTreeBatch]:
        """Train all trees in a batch, storing one row of scores per fit in the blocks."""

    @classmethod
    def tree_rows(
        cls, questions: SplitConditions, blocks: Blocks, batch: Sequence[Series]
    ) -> dict | DataFrame:
        """Train one batch from `fit_batches` and return its trees in `TREE_SCHEMA` format."""
        return _tree_columns(batch, cls.grow(blocks, questions, batch))

    @classmethod
    def fit_many(cls, training_set: TrainingSet, fits: Sequence[Fit]) -> TreeModel:
        encoder = training_set.encoder
        train_batch = partial(cls.tree_rows, SplitConditions(training_set.encoder))
        trees_df = training_set.table.run(
            train_batch,
            cls.fit_batches(training_set, _group_into_series(fits)),
            TREE_SCHEMA,
        )
        divisors = [
            1 if cls.scores_are_margins else fit.classifier.n_estimators for fit in fits
        ]
        return TreeModel(
            encoder,
            materialize(trees_df),
            divisors,
            cls.scores_are_margins,
            cls.importance,
        )

    @classmethod
    def held_out_accuracy(
        cls, training_set: TrainingSet, fits: Sequence[Fit]
    ) -> DataFrame:
        """Compute held-out accuracy during training, so the trees do not need to be stored."""
        conditions = SplitConditions(training_set.encoder)
        base_threshold = 0.0 if cls.scores_are_margins else 0.5

        def evaluate_batch(blocks: Blocks, batch: Sequence[Series]) -> dict:
            for _ in cls.grow(blocks, conditions, batch):
                pass
            folds = {
                fit_no: series.held_out for series in batch for fit_no in series.sizes
            }
            sizes = np.array(
                [[size] for series in batch for size in series.sizes.values()]
            )
            thresholds = sizes * (base_threshold + _TIE_TOLERANCE)
            return accuracy_columns(
                blocks, folds, lambda block: block.scores > thresholds
            )

        return training_set.table.run(
            evaluate_batch,
            cls.batches(training_set, _group_into_series(fits)),
            ACCURACY_SCHEMA,
        )


def _group_into_series(fits: Sequence[Fit]) -> list[Series]:
    sizes_by_series = defaultdict(dict)
    for fit_no, (classifier, held_out) in enumerate(fits):
        sizes_by_series[classifier.tree_settings(), held_out][
            fit_no
        ] = classifier.n_estimators
    return [
        Series(replace(classifier, n_estimators=max(sizes.values())), held_out, sizes)
        for (classifier, held_out), sizes in sizes_by_series.items()
    ]


def _tree_columns(batch: Sequence[Series], steps: Iterable[FittedTreeBatch]) -> dict:
    """Convert fitted nodes to a dict of columns matching `TREE_SCHEMA`."""
    series_indices, tree_numbers, nodes = zip(*steps)
    tree_offsets = np.cumsum([0, *map(len, series_indices)])
    tree_indices = np.concatenate(
        [step.tree + offset for step, offset in zip(nodes, tree_offsets)]
    )
    order = np.argsort(tree_indices, kind="stable")
    sorted_nodes = Nodes(*(np.concatenate(field)[order] for field in zip(*nodes)))
    node_offsets = np.append(0, np.bincount(tree_indices).cumsum()).astype(np.int32)
    series_indices, tree_numbers = np.concatenate(series_indices), np.concatenate(
        tree_numbers
    )
    trees_by_fit = {
        fit_no: np.flatnonzero((series_indices == index) & (tree_numbers < size))
        for index, series in enumerate(batch)
        for fit_no, size in series.sizes.items()
    }
    selected_trees = np.concatenate(list(trees_by_fit.values()))
    return {
        "fit_no": np.repeat(
            list(trees_by_fit), [len(trees) for trees in trees_by_fit.values()]
        ),
        "tree_no": tree_numbers[selected_trees],
        **{
            name: column.take(selected_trees)
            for name, column in sorted_nodes.as_lists(node_offsets).items()
        },
    }


def _sum_leaf_values(
    trees: pa.Table, evaluator: SplitEvaluator, fits: int, patterns: int
) -> np.ndarray:
    """Traverse the trees and return the summed leaf values, with shape `(fits, patterns)`."""
    condition_lists = trees["questions"].combine_chunks()
    condition_ids = condition_lists.flatten().to_numpy()
    sizes = condition_lists.value_lengths().to_numpy()
    values = trees["values"].combine_chunks().flatten().to_numpy()
    roots = sizes.cumsum() - sizes
    fit_no = trees["fit_no"].to_numpy()
    children = np.full(len(values), -1)
    children[np.isnan(values)] = np.delete(np.arange(len(condition_ids)), roots)

    sums = np.zeros(fits * patterns)
    batch_size = max(MAX_PAIRS_PER_BATCH // patterns, 1)
    for start in range(0, len(roots), batch_size):
        node = roots[start : start + batch_size].repeat(patterns)
        output_index = np.add.outer(
            fit_no[start : start + batch_size] * patterns, np.arange(patterns)
        ).ravel()
        while len(node):
            branch = 2 * node + evaluator.at(
                condition_ids, node, output_index % patterns
            )
            is_leaf = children[branch] < 0
            np.add.at(sums, output_index[is_leaf], values[branch[is_leaf]])
            node = children[branch[~is_leaf]]
            output_index = output_index[~is_leaf]
    return sums.reshape(fits, patterns)
