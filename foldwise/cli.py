"""The command line: one subcommand per job, each taking its input and output locations."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise.models.store import load_model
from foldwise.plans import (
    classification,
    exploration,
    preparation,
    raw_columns,
    raw_files,
    saved_predictions,
)
from foldwise.plans.ensemble import Ensemble
from foldwise.plans.passengers import (
    SUBMISSION_FORMAT,
    full_training_set,
    read_passengers,
)
from foldwise.plans.reports import rank_tuned_models
from foldwise.plans.studies import Study
from foldwise.plans.tuning import TUNERS, tune_and_store
from foldwise.session import build_session
from foldwise.sources.csv_lines import read_inferred
from foldwise.sources.folders import join_path, require_absent
from foldwise.sources.tables import read_table
from foldwise.streaming import jobs
from foldwise.streaming.runs import run_available_now

Arguments = argparse.Namespace

# A command does its job and may return a small table to show.
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_LOCATION_HELP = {
    "train": "the training passengers: a Parquet table or CSV files",
    "test": "the passengers to predict: a Parquet table or CSV files",
    "log": "a Parquet table of saved predictions",
    "files": "CSV files, or a Parquet table of their numbered lines",
    "model-dir": "a folder that `tune`, `store-ensemble` or `store-neighbours` stored a model in",
    "first": "a submission: CSV or a Parquet table",
    "second": "the submission to compare it with",
    "inbox": "the folder in which Parquet files arrive",
    "out": "where to write; nothing there is ever overwritten",
}


def explore(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Profile the training list and count survival along its columns."""
    exploration.write_exploration_report(
        _passengers(spark, arguments, "train"), arguments.out
    )
    return read_table(spark, arguments.out, "profile")


def matrices(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Store both lists with one column per indicator."""
    train, test = (
        _passengers(spark, arguments, dataset) for dataset in ("train", "test")
    )
    return preparation.write_feature_matrices(train, test, arguments.out)


def study(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Tune six classifiers, stack them, vote, and write eight submissions."""
    _open_study(spark, arguments).eight_models()
    return _rank_models(spark, arguments)


def drop_first_study(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write two submissions from mean-filled fares and the drop-first encoding."""
    _open_study(spark, arguments).drop_first(arguments.earlier_forest)
    return _rank_models(spark, arguments)


def submit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Tune one model and write its submission."""
    job = _open_study(spark, arguments)
    if arguments.model == "stack":
        job.stack()
    else:
        job.single_model(arguments.model)
    return _rank_models(spark, arguments)


def from_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Write a naive Bayes submission with a row for every good line of raw CSV files."""
    raw_files.files_to_submission(spark, arguments.train, arguments.test, arguments.out)


def load_csv(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Store both lists from CSV files by header, and quarantine bad and superseded lines."""
    lines = raw_files.load_files(spark, arguments.train, arguments.test, arguments.out)
    return lines.groupBy("dataset", "status").count().orderBy("dataset", "status")


def read_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Write every field of CSV files of unknown layout, named and typed, as a Parquet table."""
    read_inferred(raw_files.load_raw_lines(spark, arguments.files)).write.parquet(
        arguments.out
    )


def raw_column_study(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Tune boosted trees on the raw numbers and write their submission."""
    raw_columns.tune_on_numeric_features(_open_study(spark, arguments))
    return _rank_models(spark, arguments)


def wide_category_study(spark: SparkSession, arguments: Arguments) -> None:
    """Write a logistic submission with an indicator for every ticket, cabin and port."""
    raw_columns.fit_on_categorical_features(_open_study(spark, arguments))


def store_ensemble(spark: SparkSession, arguments: Arguments) -> None:
    """Tune and stack all six classifiers and store them in `model` under the output folder."""
    folder = join_path(arguments.out, "model")
    require_absent(spark, folder)
    Ensemble.fit(_passengers(spark, arguments, "train")).save(spark, folder)


def store_neighbours(spark: SparkSession, arguments: Arguments) -> None:
    """Store an index of the training passengers' raw numbers in `model` under the output folder."""
    train = _passengers(spark, arguments, "train")
    raw_columns.write_neighbour_index(train, join_path(arguments.out, "model"))


def score_by_neighbours(spark: SparkSession, arguments: Arguments) -> None:
    """Write a submission by the nearest passengers in a stored index."""
    passengers = _passengers(spark, arguments, "test")
    scored = raw_columns.classify_by_neighbours(passengers, arguments.model_dir)
    SUBMISSION_FORMAT.write(scored, join_path(arguments.out, "submission"))


def tune(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Tune one classifier and store the refitted winner in `model` under the output folder."""
    folder = join_path(arguments.out, "model")
    require_absent(spark, folder)
    training = full_training_set(_passengers(spark, arguments, "train"))
    return rank_tuned_models(
        spark, {arguments.model: tune_and_store(training, arguments.model, folder)}
    )


def score(spark: SparkSession, arguments: Arguments) -> None:
    """Write a submission by a stored model."""
    passengers = _passengers(spark, arguments, "test")
    scored = classification.score_with_saved_model(passengers, arguments.model_dir)
    SUBMISSION_FORMAT.write(scored, join_path(arguments.out, "submission"))


def compare(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the passengers on whom two submissions differ as a Parquet table."""
    pair = {"first": arguments.first, "second": arguments.second}
    saved_predictions.compare_submissions(spark, pair).write.parquet(arguments.out)
    return spark.read.parquet(arguments.out).groupBy("difference").count()


def export(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write each model's latest saved predictions as a submission."""
    if not arguments.resume:
        require_absent(spark, arguments.out)
    return saved_predictions.resume_submission_export(
        spark.read.parquet(arguments.log), arguments.out
    )


def stream_ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert newly arrived CSV lines into a passenger table."""
    run_available_now(spark, jobs.CsvIngestion(arguments.out), arguments.inbox)


def stream_bayes(spark: SparkSession, arguments: Arguments) -> None:
    """Update naive Bayes with newly arrived labelled passengers."""
    run_available_now(spark, jobs.BayesUpdating(arguments.out), arguments.inbox)


def stream_score(spark: SparkSession, arguments: Arguments) -> None:
    """Classify newly arrived passengers by a stored model."""
    job = jobs.PassengerScoring(arguments.out, load_model(spark, arguments.model_dir))
    run_available_now(spark, job, arguments.inbox)


def stream_ensemble(spark: SparkSession, arguments: Arguments) -> None:
    """Classify newly arrived passengers by all models of a stored ensemble."""
    job = jobs.EnsembleScoring(arguments.out, Ensemble.load(spark, arguments.model_dir))
    run_available_now(spark, job, arguments.inbox)


def stream_votes(spark: SparkSession, arguments: Arguments) -> None:
    """Update the majority votes with newly arrived predictions."""
    run_available_now(spark, jobs.VoteTracking(arguments.out), arguments.inbox)


def stream_accuracy(spark: SparkSession, arguments: Arguments) -> None:
    """Update the daily accuracies with newly arrived predictions."""
    job = jobs.AccuracyTracking(arguments.out, spark.read.parquet(arguments.outcomes))
    run_available_now(spark, job, arguments.inbox)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        "foldwise", description="Passenger survival jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *inputs: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for location in (*inputs, "out"):
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    add(explore, "train")
    add(matrices, "train", "test")
    add(study, "train", "test")
    add(drop_first_study, "train", "test").add_argument(
        "--earlier-forest", help="a submission to compare the new forest's with"
    )
    add(submit, "train", "test").add_argument(
        "--model", required=True, choices=[*TUNERS, "stack"]
    )
    add(from_csv, "train", "test")
    add(load_csv, "train", "test")
    add(read_csv, "files")
    add(raw_column_study, "train", "test")
    add(wide_category_study, "train", "test")
    add(store_ensemble, "train")
    add(store_neighbours, "train")
    add(score_by_neighbours, "model-dir", "test")
    add(tune, "train").add_argument("--model", required=True, choices=list(TUNERS))
    add(score, "model-dir", "test")
    add(compare, "first", "second")
    add(export, "log").add_argument(
        "--resume", action="store_true", help="finish a stopped export"
    )
    add(stream_ingest, "inbox")
    add(stream_bayes, "inbox")
    add(stream_score, "inbox", "model-dir")
    add(stream_ensemble, "inbox", "model-dir")
    add(stream_votes, "inbox")
    add(stream_accuracy, "inbox").add_argument(
        "--outcomes",
        required=True,
        help="a Parquet table of passengers with known outcomes",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that the arguments name."""
    arguments = build_parser().parse_args(argv)
    summary = arguments.command(build_session(arguments.master), arguments)
    if summary is not None:
        summary.show(100, truncate=False)


def _passengers(spark: SparkSession, arguments: Arguments, dataset: str) -> DataFrame:
    quarantine = join_path(arguments.out, "quarantine")
    return read_passengers(spark, getattr(arguments, dataset), dataset, quarantine)


def _open_study(spark: SparkSession, arguments: Arguments) -> Study:
    return Study.open(spark, arguments.train, arguments.test, arguments.out)


def _rank_models(spark: SparkSession, arguments: Arguments) -> DataFrame:
    models = read_table(spark, join_path(arguments.out, "reports"), "model_comparison")
    return models.orderBy("score_rank").select(
        "model", "mean_score", "sd_score", "params"
    )
