"""Gradient-boosted trees with logistic loss, and early stopping to select the number of trees."""

import math
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.scores import SCORE_DECIMALS
from foldwise.models.base import require
from foldwise.models.blocks import (
    Block,
    Blocks,
    BroadcastTable,
    split_evenly,
    start_scores,
)
from foldwise.models.residual_trees import ResidualGrower, TreeParams, Sampling
from foldwise.models.training_set import TrainingSet
from foldwise.models.tree_ensemble import FittedTreeBatch, Series, TreeClassifier
from foldwise.models.trees import MAX_PAIRS_PER_BATCH, Nodes, SplitConditions
from foldwise.sources.folders import materialize

# Gains below this threshold are floating-point noise.
MIN_GAIN = 1e-6

# Below this many (series, pattern) pairs, overhead dominates the cost of a round.
_PAIRS_WORTH_A_TASK = 1800

_ROUND_CHUNK_SCHEMA = pa.schema(
    {"fold": pa.int64(), "areas": pa.binary(), "margins": pa.binary()}
)

HISTORY_SCHEMA = pa.schema(
    {
        "round_no": pa.int64(),
        "train_auc_mean": pa.float64(),
        "train_auc_sd": pa.float64(),
        "valid_auc_mean": pa.float64(),
        "valid_auc_sd": pa.float64(),
    }
)


class Boosting(TreeClassifier):
    """Base class for ensembles that fit each tree to the residuals of the previous trees.

    All series in a batch train in lockstep and share each pass over the patterns.
    """

    learning_rate: float
    max_depth: int
    subsample: float
    seed: int

    # If True, splits weight rows by Hessian, margins start at 0 and features are sampled per tree.
    # If False, rows have equal weight, margins start at the prior and features are sampled per node.
    second_order = False

    def __post_init__(self) -> None:
        require(self.n_estimators >= 1, "n_estimators must be at least 1")
        require(self.max_depth >= 1, "max_depth must be at least 1")
        require(0 < self.subsample <= 1, "subsample must be above 0 and at most 1")

    @abstractmethod
    def rule(self, features: int) -> TreeParams:
        """Return the tree parameters for the given number of features."""

    @classmethod
    def batches(
        cls, training: TrainingSet, series: list[Series]
    ) -> list[Sequence[Series]]:
        """Batch series by depth and row sampling settings to maximize shared computation."""
        table = training.table
        ordered = sorted(
            series, key=lambda s: (s.classifier.max_depth, _build_sampling(s))
        )
        max_useful_tasks = math.ceil(
            len(series) * table.block_rows / _PAIRS_WORTH_A_TASK
        )
        n_tasks = min(table.parallel_batches, max_useful_tasks)
        histogram_size = training.encoder.n_codes * 2 ** (
            ordered[-1].classifier.max_depth - 1
        )
        return split_evenly(
            ordered,
            n_tasks,
            MAX_PAIRS_PER_BATCH // max(table.block_rows, histogram_size),
        )

    @classmethod
    def grow(
        cls, blocks: Blocks, questions: SplitConditions, batch: Sequence[Series]
    ) -> Iterator[FittedTreeBatch]:
        """Yield the initial margins as single-leaf trees numbered -1, then each round's trees."""
        series_ids = np.arange(len(batch))
        fit_series_ids = series_ids.repeat([len(series.sizes) for series in batch])
        sizes = np.array([size for series in batch for size in series.sizes.values()])
        membership = (fit_series_ids[:, None] == series_ids).astype(float)
        longest_fit = (membership * sizes[:, None]).argmax(axis=0)

        margins = np.zeros(len(batch)) if cls.second_order else _log_odds(blocks, batch)
        blocks.update(partial(start_scores, margins[fit_series_ids]))
        sentinels = np.full(len(batch), -1)
        base_nodes = Nodes(
            series_ids, sentinels, np.zeros(len(batch)), np.c_[margins, margins]
        )
        yield FittedTreeBatch(series_ids, sentinels, base_nodes)

        tree_params = [series.classifier.rule(questions.n_features) for series in batch]
        sampling_configs = list(map(_build_sampling, batch))
        grower = ResidualGrower(
            questions, tree_params, sampling_configs, cls.second_order
        )
        for tree_no in range(batch[0].first, sizes.max()):
            nodes = grower.grow(
                blocks, tree_no, longest_fit, membership * (tree_no < sizes[:, None])
            )
            blocks.settle()
            yield FittedTreeBatch(series_ids, np.full(len(batch), tree_no), nodes)


@dataclass(frozen=True)
class GradientBoosting(Boosting):
    """Stochastic gradient boosting (Friedman, 2001).

    Margins start at the log-odds of the training rows. Splits minimize the squared error of the
    residuals, and leaf values come from one Newton step. Each tree samples a `subsample` fraction
    of the rows, and each split considers `max_features` features (all by default).
    """

    learning_rate: float = 0.1
    n_estimators: int = 100
    max_depth: int = 3
    min_samples_split: int = 2
    max_features: int | None = None
    subsample: float = 1.0
    seed: int = 42

    def rule(self, features: int) -> TreeParams:
        return TreeParams(
            drawn_features=self.max_features or features,
            max_depth=self.max_depth,
            min_split=self.min_samples_split,
            min_child=1,
            min_gain=MIN_GAIN,
            rate=self.learning_rate,
        )


@dataclass(frozen=True)
class RegularizedBoosting(Boosting):
    """Second-order boosting with split and leaf penalties (Chen and Guestrin, 2016).

    A split requires a gain above `gamma` and a Hessian sum of at least `min_child_weight` in each
    child. `reg_alpha` and `reg_lambda` are the L1 and L2 penalties on leaf values. Each tree
    samples a `subsample` fraction of the rows and a `colsample_bytree` fraction of the features.
    """

    learning_rate: float = 0.01
    n_estimators: int = 100
    max_depth: int = 3
    min_child_weight: float = 1
    gamma: float = 0.0
    colsample_bytree: float = 1.0
    subsample: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    seed: int = 42

    second_order = True
    importance = "mean_gain"

    def __post_init__(self) -> None:
        super().__post_init__()
        require(
            self.min_child_weight + self.reg_lambda > 0,
            "Leaves need a weight or a penalty",
        )

    def rule(self, features: int) -> TreeParams:
        return TreeParams(
            drawn_features=max(
                math.floor(round(self.colsample_bytree * features, 9)), 1
            ),
            max_depth=self.max_depth,
            min_split=2 * self.min_child_weight,
            min_child=self.min_child_weight,
            min_gain=max(self.gamma, MIN_GAIN),
            rate=self.learning_rate,
            l1=self.reg_alpha,
            l2=self.reg_lambda,
        )


def early_stopping(
    training: TrainingSet, booster: Boosting, patience: int
) -> DataFrame:
    """Train all folds in lockstep until mean validation AUC has not improved for `patience` rounds.

    Returns the AUC history up to the best round, whose `round_no` is the number of trees to use.
    Runs at most `booster.n_estimators` rounds.
    """
    table = training.table
    conditions = SplitConditions(training.encoder)
    if isinstance(table, BroadcastTable) and table.block_rows > _PAIRS_WORTH_A_TASK:
        history = _history_to_best_round(
            _iter_aucs_from_fold_tasks(training, booster, 2 * patience), patience
        )
        return training.spark.createDataFrame(pa.table(history, schema=HISTORY_SCHEMA))

    def train_folds(blocks: Blocks, batch: Sequence[Series]) -> dict:
        rounds = booster.grow(blocks, conditions, batch)
        next(rounds)
        return _history_to_best_round(
            (_compute_aucs(blocks, batch) for _ in rounds), patience
        )

    folds = range(training.n_folds)
    batch = [Series(booster, fold, {fold: booster.n_estimators}) for fold in folds]
    return materialize(table.run(train_folds, [batch], HISTORY_SCHEMA))


def _compute_aucs(blocks: Blocks, batch: Sequence[Series]) -> np.ndarray:
    """Compute training and validation ROC AUC for each series from the current margins."""
    folds = np.array([series.held_out for series in batch])

    def get_roc_inputs(block: Block):
        counts = np.concatenate([block.fitted(folds), block.held_out(folds)], axis=1)
        return np.concatenate([block.scores] * 2), *counts

    return blocks.roc_auc(get_roc_inputs, 2 * len(folds)).reshape(2, -1)


def _iter_aucs_from_fold_tasks(
    training: TrainingSet, booster: Boosting, rounds_per_job: int
) -> Iterator[np.ndarray]:
    """Yield each round's AUCs, running one task per fold and `rounds_per_job` rounds at a time."""
    conditions, margins = SplitConditions(training.encoder), dict.fromkeys(
        range(training.n_folds)
    )

    def train_fold(blocks: Blocks, task: tuple[Series, bytes | None]) -> dict:
        series, checkpoint = task
        rounds = booster.grow(blocks, conditions, [series])
        next(rounds)
        if checkpoint is not None:
            blocks.update(
                lambda block: np.copyto(block.scores, np.frombuffer(checkpoint))
            )
        aucs = np.array([_compute_aucs(blocks, [series]) for _ in rounds]).tobytes()
        checkpoint = blocks.total(
            lambda block: block.scores, (blocks.block_rows,)
        ).tobytes()
        return {"fold": [series.held_out], "areas": [aucs], "margins": [checkpoint]}

    boundaries = [
        *range(0, booster.n_estimators, max(rounds_per_job, 1)),
        booster.n_estimators,
    ]
    for start, stop in pairwise(boundaries):
        tasks = [
            (Series(booster, fold, {fold: stop}, start), margins[fold])
            for fold in margins
        ]
        rows = sorted(
            training.table.run(train_fold, tasks, _ROUND_CHUNK_SCHEMA).collect()
        )
        margins = {row.fold: row.margins for row in rows}
        yield from np.stack(
            [np.frombuffer(row.areas).reshape(-1, 2) for row in rows], axis=2
        )


def _history_to_best_round(areas: Iterable[np.ndarray], patience: int) -> dict:
    """Return the `HISTORY_SCHEMA` columns up to the best round.

    Consumes the per-round AUCs in `areas` only until early stopping triggers.
    """
    history, best_round, best_auc = [], 0, -math.inf
    for round_no, (train, valid) in enumerate(areas, start=1):
        history.append((round_no, *_mean_and_stddev(train), *_mean_and_stddev(valid)))
        if (auc := round(history[-1][3], SCORE_DECIMALS)) > best_auc:
            best_round, best_auc = round_no, auc
        elif round_no - best_round >= patience:
            break
    return dict(zip(HISTORY_SCHEMA.names, zip(*history[:best_round])))


def _build_sampling(series: Series) -> Sampling:
    return Sampling(
        series.held_out, series.classifier.subsample, series.classifier.seed
    )


def _log_odds(blocks: Blocks, batch: Sequence[Series]) -> np.ndarray:
    folds = np.array([series.held_out for series in batch])
    class_counts = blocks.total(
        lambda block: block.fitted(folds).sum(axis=2), (2, len(batch))
    )
    log_negatives, log_positives = np.log(np.maximum(class_counts, 1e-12))
    return log_positives - log_negatives


def _mean_and_stddev(areas: np.ndarray) -> tuple[float, float]:
    """Summarize AUC over folds that contain both classes, defaulting to 0.5 if none do."""
    aucs = [auc for auc in areas.tolist() if not math.isnan(auc)] or [0.5]
    mean = sum(aucs) / len(aucs)
    return mean, math.sqrt(sum((auc - mean) ** 2 for auc in aucs) / len(aucs))
