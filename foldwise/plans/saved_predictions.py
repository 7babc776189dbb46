"""Jobs that export, ensemble, compare and evaluate the predictions saved by earlier runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, when

from foldwise.operators import metrics
from foldwise.operators.joins import lookup_join
from foldwise.operators.predictions import (
    compute_pairwise_agreement,
    pivot_latest_classes,
    align_prediction_tables,
    audit_predictions,
    collect_model_votes,
    explode_with_majority_vote,
    find_mismatches,
    get_latest_classes,
    get_latest_scores,
    vote_columns,
)
from foldwise.plans.passengers import ID, LABEL, SUBMISSION_FORMAT, read_passenger_table
from foldwise.sources.folders import fresh_folder
from foldwise.sources.tables import is_csv_location, read_table

LOG_SCHEMA = (
    "run_id long, model string, passenger_id long, predicted long, score double, "
    "saved_at timestamp_ntz"
)

# Key columns that identify a prediction for a given model.
PREDICTION_KEYS = ["run_id", ID]

# The models that take part in the majority vote. An odd number, so a full vote cannot tie.
VOTING_MODELS = [
    "logistic",
    "forest",
    "gradient",
    "regularized",
    "bayes",
    "knn",
    "stack",
]


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved predictions table from `data_dir`."""
    return read_table(spark, data_dir, "saved_predictions")


def get_current_submissions(log_df: DataFrame) -> DataFrame:
    """Return the latest predicted class per model and passenger across all runs, ready for export."""
    return get_latest_classes(log_df, [ID]).withColumnRenamed("predicted", LABEL)


def votes(log_df: DataFrame) -> DataFrame:
    """Compute the majority vote per run and passenger. Supports batch and streaming DataFrames."""
    return pivot_latest_classes(log_df, PREDICTION_KEYS, VOTING_MODELS).select(
        *PREDICTION_KEYS, *vote_columns(VOTING_MODELS, LABEL)
    )


def resume_submission_export(log_df: DataFrame, folder: str) -> DataFrame:
    """Resume an interrupted export of `get_current_submissions`, skipping completed submissions.

    Returns each model's action ('kept' or 'written') and its exported passenger and survivor counts.
    """
    skipped_models = SUBMISSION_FORMAT.resume_export(
        get_current_submissions(log_df), folder
    )
    action = (
        when(col("model").isin(skipped_models), "kept")
        .otherwise("written")
        .alias("action")
    )
    return (
        SUBMISSION_FORMAT.read_export(log_df.sparkSession, folder)
        .groupBy("model")
        .agg(action, count("*").alias("passengers"), F.sum(LABEL).alias("survivors"))
    )


def compare_submissions(
    spark: SparkSession, submissions: Mapping[str, DataFrame | str]
) -> DataFrame:
    """Return passengers whose predictions differ between two submissions or are missing from one.

    Each named submission is a DataFrame, or the path to a CSV submission or a Parquet table.
    """

    def load_submission(source: DataFrame | str) -> DataFrame:
        if isinstance(source, DataFrame):
            return source
        if is_csv_location(spark, source):
            return SUBMISSION_FORMAT.read(spark, source)
        return spark.read.parquet(source)

    tables = {name: load_submission(source) for name, source in submissions.items()}
    return find_mismatches(align_prediction_tables(tables, [ID], LABEL), *submissions)


def submission_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's latest predictions as a submission and return the exported rows."""
    folder = fresh_folder(spark, "export")
    SUBMISSION_FORMAT.export(
        get_current_submissions(read_prediction_log(spark, data_dir)), folder
    )
    return SUBMISSION_FORMAT.read_export(spark, folder)


def compare_submission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prediction mismatches between the two feature pipelines' forests, in runs with both."""
    log_df = read_prediction_log(spark, data_dir)
    models = ["forest", "forest_b"]
    runs_df = (
        pivot_latest_classes(log_df, ["run_id"], models)
        .dropna()
        .selectExpr("run_id", "true AS has_both")
    )
    mismatches_df = find_mismatches(
        pivot_latest_classes(log_df, PREDICTION_KEYS, models), *models
    )
    return (
        lookup_join(mismatches_df, runs_df, ["run_id"])
        .filter("has_both")
        .drop("has_both")
    )


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved submission has one valid class for every passenger in its run."""
    return audit_predictions(
        read_prediction_log(spark, data_dir), *PREDICTION_KEYS
    ).withColumnsRenamed(
        {
            "ids": "passengers",
            "conflicting_ids": "conflicting_passengers",
            "missing_ids": "missing_passengers",
        }
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest predictions per run and passenger into one column per voting model."""
    return pivot_latest_classes(
        read_prediction_log(spark, data_dir), PREDICTION_KEYS, VOTING_MODELS
    )


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voting models' majority class per run and passenger."""
    return votes(read_prediction_log(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise model agreement. Models that always agree are redundant in a vote."""
    return compute_pairwise_agreement(
        read_prediction_log(spark, data_dir), PREDICTION_KEYS
    )


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models and their majority vote by accuracy on the available labels."""
    labelled_df = _join_labels(
        spark,
        data_dir,
        collect_model_votes(read_prediction_log(spark, data_dir), PREDICTION_KEYS),
    )
    predictions_df = explode_with_majority_vote(labelled_df, VOTING_MODELS, "vote")
    accuracy_df = metrics.accuracy(
        predictions_df, ["run_id", "model"], "predicted", LABEL
    )
    rank_window = Window.partitionBy("run_id").orderBy(desc("accuracy"))
    return accuracy_df.withColumn("score_rank", rank().over(rank_window).cast("long"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and model."""
    scores_df = _load_labelled_scores(spark, data_dir)
    log_df = read_prediction_log(spark, data_dir)
    return metrics.roc_auc(scores_df, ["run_id", "model"], "score", LABEL, like=log_df)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC across all runs, to within 0.001."""
    return metrics.approx_roc_auc(
        _load_labelled_scores(spark, data_dir), ["model"], "score", LABEL
    )


def survival_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed survival rate with the mean score in ten bins to assess calibration."""
    calibration_df = metrics.calibration(
        _load_labelled_scores(spark, data_dir), ["model"], "score", LABEL
    )
    return calibration_df.withColumnsRenamed(
        {"rows": "predictions", "positives": "survivors", "rate": "survival_rate"}
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _join_labels(
        spark,
        data_dir,
        get_latest_scores(read_prediction_log(spark, data_dir), PREDICTION_KEYS),
    )


def _join_labels(
    spark: SparkSession, data_dir: str, predictions_df: DataFrame
) -> DataFrame:
    """Add the labels. Both sides are shuffled only for this join, so AQE can handle skewed ids."""
    return predictions_df.join(
        read_passenger_table(spark, data_dir, "train").select(ID, LABEL), ID
    )
