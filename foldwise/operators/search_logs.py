"""Evaluating the logs of many parameter searches and boosting runs at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from foldwise.functions.columns import nan_to_null
from foldwise.functions.scores import round_score, row_stddev, row_mean
from foldwise.operators.folds import N_FOLDS
from foldwise.operators.ordered import Groups


def candidate_scores(fold_scores: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Per `candidate_id`: the score of each fold, with their `mean_score` and `sd_score`.

    A fold's latest entry counts even if that fit failed; of two at once, the higher score. The mean
    and deviation are null unless every fold has a score.
    """
    fold = col("fold")
    names = [f"score_{number}" for number in range(n_folds)]
    entry = struct("logged_at", nan_to_null(col("score")).alias("score"))
    latest = [
        F.max(when(fold == at, entry)).score.alias(name)
        for at, name in enumerate(names)
    ]
    scores = (
        fold_scores.filter(fold.between(0, n_folds - 1))
        .groupBy("candidate_id")
        .agg(*latest)
    )
    return _with_mean_and_stddev(
        scores, list(map(col, names)), "mean_score", "sd_score"
    )


def select_best_candidates(
    results: DataFrame, search: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Per search: the earliest candidate with the best mean, and the `carry` columns of its row.

    `candidates` counts all of the search's candidates and `tied` those with the best mean. Two
    aggregations do this, so a search of any size is reduced on the map side.
    """
    row = struct("candidate_id", "mean_score", *carry)
    by_mean = results.groupBy(
        *search, round_score(col("mean_score")).alias("level")
    ).agg(min_by(row, "candidate_id").alias("earliest"), count("*").alias("tied"))
    best = by_mean.groupBy(*search).agg(
        max_by(struct("earliest", "tied"), "level").alias("best"),
        F.sum("tied").alias("candidates"),
    )
    decided = best.filter(col("best").isNotNull())
    return decided.select(*search, "best.earliest.*", "candidates", "best.tied")


def final_params(stage_winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and `param`: the `setting` by the last stage whose winner's `params` list it."""
    entries = stage_winners.select(*keys, "stage", "candidate_id", posexplode("params"))
    last = F.max(struct("stage", "pos", "col.setting", "candidate_id")).alias("last")
    return (
        entries.filter(col("col.param").isNotNull())
        .groupBy(*keys, "col.param")
        .agg(last)
        .select(*keys, "param", "last.setting", "last.stage", "last.candidate_id")
    )


def aggregate_complete_rounds(
    rounds: DataFrame, run: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """The mean and deviation of both ROC areas, for each round that has them for every fold."""
    areas = ("train_auc", "valid_auc")

    def by_fold(area: str) -> Column:
        value = nan_to_null(col(area))
        values = (when(col("fold") == fold, value) for fold in range(n_folds))
        return array(*map(F.max, values)).alias(area)

    summary = rounds.groupBy(*run, "round_no").agg(*map(by_fold, areas))
    for area in areas:
        values = [col(area)[fold] for fold in range(n_folds)]
        summary = _with_mean_and_stddev(summary, values, f"{area}_mean", f"{area}_sd")
    return summary.dropna(subset=[f"{area}_mean" for area in areas]).drop(*areas)


def truncate_at_best_round(
    history: DataFrame, runs: Groups, patience: int
) -> DataFrame:
    """Replay early stopping on `complete_rounds`: keep each run up to its last new best round.

    A run stops after `patience` rounds in a row without a higher `valid_auc_mean`, and whatever
    follows is ignored. `stopped_early` says whether that happened before the log ended.
    """
    order = col("round_no")
    area = col("area")
    place = col("place")
    placed = runs.preceding(
        history.withColumn("area", round_score(col("valid_auc_mean"))),
        order,
        sums={"place": lit(1)},
        maxima={"record": area},
    )
    is_best = col("record").isNull() | (area > col("record"))
    waiting = runs.preceding(placed, order, maxima={"last_best": when(is_best, place)})
    gives_up = ~is_best & (place - col("last_best") == patience)
    judged = runs.overall(
        waiting,
        {
            "best_at_stop": F.min(when(gives_up, col("last_best"))),
            "best_at_end": F.max(when(is_best, place)),
        },
    )
    kept = judged.filter(place <= coalesce("best_at_stop", "best_at_end"))
    return kept.select(
        *history.columns, col("best_at_stop").isNotNull().alias("stopped_early")
    )


def _with_mean_and_stddev(
    df: DataFrame, values: list[Column], mean: str, deviation: str
) -> DataFrame:
    with_mean = df.withColumn(mean, row_mean(values))
    return with_mean.withColumn(deviation, row_stddev(values, col(mean)))
