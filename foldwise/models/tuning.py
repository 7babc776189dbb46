"""Cross-validated hyperparameter search.

A search evaluates a list of classifiers of the same type. The fits for all candidates and folds are
submitted to Spark together, and only the scores (one per candidate and fold) are collected.
"""

import itertools
import statistics
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np

from foldwise.functions.scores import SCORE_DECIMALS
from foldwise.models.base import Classifier, Fit, require
from foldwise.models.training_set import TrainingSet

# The values to try for each parameter.
Grid = Mapping[str, Sequence]

# A function that samples one parameter value.
Distribution = Callable[[np.random.Generator], object]


class CandidateResult(NamedTuple):
    """A candidate and its accuracy on each held-out fold."""

    classifier: Classifier
    scores: tuple[float, ...]

    @property
    def mean(self) -> float:
        return statistics.fmean(self.scores)

    @property
    def deviation(self) -> float:
        return statistics.pstdev(self.scores)


@dataclass(frozen=True)
class Search:
    """Cross-validation results for each candidate, in input order."""

    results: Sequence[CandidateResult]

    @property
    def ranks(self) -> list[int]:
        """Each candidate's rank: 1 plus the number of candidates with a higher mean score."""
        means = np.array(
            [round(result.mean, SCORE_DECIMALS) for result in self.results]
        )
        return (1 + np.searchsorted(np.sort(-means), -means)).tolist()

    @property
    def best_no(self) -> int:
        """The index of the best candidate, with ties broken by input order."""
        return self.ranks.index(1)

    @property
    def best(self) -> CandidateResult:
        return self.results[self.best_no]

    def records(self) -> list[dict]:
        """Return a record per candidate: index, parameters (as fields and strings) and scores."""
        best_no = self.best_no
        return [
            {
                "candidate_no": candidate_no,
                **asdict(result.classifier),
                "params": [
                    (name, str(value))
                    for name, value in asdict(result.classifier).items()
                ],
                **{f"score_{fold}": score for fold, score in enumerate(result.scores)},
                "mean_score": result.mean,
                "sd_score": result.deviation,
                "score_rank": rank,
                "is_best": candidate_no == best_no,
            }
            for candidate_no, (result, rank) in enumerate(zip(self.results, self.ranks))
        ]


def cross_validate(training: TrainingSet, candidates: Sequence[Classifier]) -> Search:
    """Evaluate classifiers of the same type on every fold of the training set."""
    classifier_types = {type(candidate) for candidate in candidates}
    require(len(classifier_types) == 1, "A search needs candidates of exactly one kind")
    unique_candidates = dict.fromkeys(candidates)
    fits = [
        Fit(candidate, fold)
        for candidate in unique_candidates
        for fold in range(training.n_folds)
    ]
    rows = classifier_types.pop().held_out_accuracy(training, fits).collect()
    scores = {fits[row.fit_no]: row.score for row in rows if row.score is not None}
    require(len(scores) == len(fits), "Every fold needs at least one row")
    return Search(
        [
            CandidateResult(
                candidate,
                tuple(scores[candidate, fold] for fold in range(training.n_folds)),
            )
            for candidate in candidates
        ]
    )


def grid_candidates(base_classifier: Classifier, grid: Grid) -> list[Classifier]:
    """Copy `base_classifier` for each grid combination, with the last parameter varying fastest."""
    combinations = itertools.product(*grid.values())
    return [
        replace(base_classifier, **dict(zip(grid, values))) for values in combinations
    ]


def grid_search(
    training: TrainingSet, base_classifier: Classifier, grid: Grid
) -> Search:
    """Cross-validate every parameter combination in the grid."""
    return cross_validate(training, grid_candidates(base_classifier, grid))


def random_search(
    training: TrainingSet,
    base_classifier: Classifier,
    search_space: Mapping[str, Distribution],
    n_iter: int,
    seed: int,
) -> Search:
    """Cross-validate `n_iter` parameter combinations sampled from `search_space` using `seed`."""
    rng = np.random.default_rng(seed)
    param_sets = (
        {name: sample(rng) for name, sample in search_space.items()}
        for _ in range(n_iter)
    )
    return cross_validate(
        training, [replace(base_classifier, **params) for params in param_sets]
    )


def staged_search(
    training: TrainingSet, base_classifier: Classifier, grids: Iterable[Grid]
) -> list[Search]:
    """Run grid searches in sequence, each starting from the previous stage's best classifier."""
    stages = []
    for grid in grids:
        stages.append(grid_search(training, base_classifier, grid))
        base_classifier = stages[-1].best.classifier
    return stages


def log_uniform(low: float, high: float, n_samples: int, seed: int) -> list[float]:
    """Sample grid values from a log-uniform distribution using `seed`."""
    return np.exp(
        np.random.default_rng(seed).uniform(np.log(low), np.log(high), n_samples)
    ).tolist()


def uniform_choice(values: Sequence) -> Distribution:
    """Return a uniform distribution over `values`."""
    return lambda rng: values[rng.integers(len(values))]


def clipped_int_normal(
    mean: float, std: float, low: int, high: float = np.inf
) -> Distribution:
    """Return a normal distribution with samples cast to int and clipped to `[low, high]`."""
    return lambda rng: int(min(max(int(rng.normal(mean, std)), low), high))
