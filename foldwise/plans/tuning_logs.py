"""Jobs that analyse logs from previous hyperparameter searches and boosting runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions.scores import round_score
from foldwise.operators.ordered import Groups, last_row_per_key
from foldwise.operators.search_logs import (
    candidate_scores,
    aggregate_complete_rounds,
    truncate_at_best_round,
    final_params,
    select_best_candidates,
)
from foldwise.plans.tuning import EARLY_STOPPING_ROUNDS
from foldwise.sources.tables import read_table

SEARCH_KEYS = ["run_id", "model", "stage"]
TUNED_MODEL_KEYS = ["run_id", "model"]


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged candidate with its fold scores and its rank within its search."""
    search_groups = Groups.sized_by(
        read_table(spark, data_dir, "search_candidates"), SEARCH_KEYS
    )
    results_df = _scored_candidates(spark, data_dir).drop("params")
    return search_groups.ranked(
        results_df, round_score(col("mean_score")), "score_rank"
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate of each logged search, with candidate and tie counts."""
    return select_best_candidates(_scored_candidates(spark, data_dir), SEARCH_KEYS)


def staged_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final parameters for each run and model after all tuning stages."""
    best_df = select_best_candidates(
        _scored_candidates(spark, data_dir), SEARCH_KEYS, ["params"]
    )
    return final_params(best_df, TUNED_MODEL_KEYS)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by the best mean fold score in their final tuning stage."""
    best_df = select_best_candidates(
        _scored_candidates(spark, data_dir), SEARCH_KEYS, ["sd_score"]
    )
    final_df = last_row_per_key(
        best_df.select(*SEARCH_KEYS, "mean_score", "sd_score"),
        TUNED_MODEL_KEYS,
        ["stage"],
    )
    return Groups(["run_id"]).ranked(
        final_df, round_score(col("mean_score")), "score_rank"
    )


def boosting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged boosting run, truncated at the round early stopping would have chosen."""
    rounds_df = read_table(spark, data_dir, "boosting_rounds")
    run_groups = Groups.sized_by(rounds_df, ["run_id"])
    return truncate_at_best_round(
        aggregate_complete_rounds(rounds_df, run_groups.keys),
        run_groups,
        EARLY_STOPPING_ROUNDS,
    )


def _scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates_df = read_table(spark, data_dir, "search_candidates")
    scores_df = candidate_scores(read_table(spark, data_dir, "fold_scores"))
    return candidates_df.select("candidate_id", *SEARCH_KEYS, "params").join(
        scores_df, "candidate_id", "left"
    )
