"""Streaming jobs and the queries that backfill them from stored tables.

Each job defines an input `schema`, a `writer` for the input stream and a `result` method that reads
the output under its `folder`. Jobs reuse the logic of the batch operators. None uses a watermark,
since late rows must always be counted, so the RocksDB state store is recommended.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import DataStreamWriter

from foldwise.models.base import Model
from foldwise.models.bayes import NaiveBayes, count_categories
from foldwise.operators.predictions import filter_valid_predictions
from foldwise.plans.ensemble import Ensemble
from foldwise.plans.passengers import (
    FEATURES,
    ID,
    LABEL,
    SCHEMAS,
    encode_passengers,
    load_training_set,
    parse_passenger_lines,
    read_passenger_table,
    sentinel_features,
)
from foldwise.plans.saved_predictions import (
    PREDICTION_KEYS,
    LOG_SCHEMA,
    VOTING_MODELS,
    read_prediction_log,
    votes,
)
from foldwise.sources.csv_lines import (
    LINE_SCHEMA,
    LINE_KEYS,
    REJECT_SCHEMA,
    accepted_rows,
    rejected_lines,
)
from foldwise.sources.folders import join_path, fresh_folder, materialize
from foldwise.sources.tables import get_or_create_bucketed_table, read_table
from foldwise.streaming.repeats import deduplicate_stream
from foldwise.streaming.runs import backfill
from foldwise.streaming.sinks import BatchTable, UpsertTable


@dataclass(frozen=True)
class PassengerScoring:
    """Scores incoming passengers with a pretrained model and appends the predictions."""

    folder: str
    model: Model

    schema = SCHEMAS["test"]

    @property
    def predictions(self) -> BatchTable:
        output_schema = f"{ID} long, {LABEL} long, unseen_features long"
        return BatchTable(join_path(self.folder, "predictions"), output_schema)

    def writer(self, passengers: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            encoder = self.model.encoder
            scored_df = self.model.score_rows(encode_passengers(batch_df, encoder))
            predictions = scored_df.select(ID, "predicted", encoder.unset_features())
            self.predictions.append(
                predictions.toDF(ID, LABEL, "unseen_features"), batch_id
            )

        return passengers.writeStream.foreachBatch(write_batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.predictions.read(spark)


@dataclass(frozen=True)
class EnsembleScoring:
    """Appends the predictions of all seven ensemble models and their vote for each passenger."""

    folder: str
    ensemble: Ensemble

    schema = SCHEMAS["test"]

    @property
    def predictions(self) -> BatchTable:
        output_schema = ", ".join(
            f"{name} long" for name in (ID, *VOTING_MODELS, "vote")
        )
        return BatchTable(join_path(self.folder, "predictions"), output_schema)

    def writer(self, passengers: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.predictions.append(self.ensemble.classify(batch_df), batch_id)

        return passengers.writeStream.foreachBatch(write_batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.predictions.read(spark)


@dataclass(frozen=True)
class CsvIngestion:
    """Upserts one row per passenger from incoming training CSV lines and quarantines invalid lines.

    Deduplication keeps the last line by file name and line number, regardless of arrival order.
    """

    folder: str

    schema = LINE_SCHEMA

    @property
    def passengers(self) -> UpsertTable:
        output_schema = f"{SCHEMAS['train']}, file_name string, line_no long"
        return UpsertTable(
            join_path(self.folder, "passengers"),
            output_schema,
            keys=[ID],
            order=LINE_KEYS,
        )

    @property
    def quarantine(self) -> BatchTable:
        return BatchTable(join_path(self.folder, "quarantine"), REJECT_SCHEMA)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed_df = materialize(batch_df)
            self.quarantine.append(rejected_lines(parsed_df), batch_id)
            self.passengers.upsert(accepted_rows(parsed_df), batch_id)

        return parse_passenger_lines(lines, "train").writeStream.foreachBatch(
            write_batch
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.passengers.read(spark)


@dataclass(frozen=True)
class BayesUpdating:
    """Writes a new naive Bayes model version after each micro-batch of labelled passengers.

    The state holds one row of counts per category, regardless of the number of passengers.
    """

    folder: str
    classifier: NaiveBayes = NaiveBayes()

    schema = SCHEMAS["train"]

    @property
    def versions(self) -> BatchTable:
        output_schema = (
            f"{LABEL} long, indicator string, class_rows long, ones long, log_prior double, "
            "log_likelihood double"
        )
        return BatchTable(join_path(self.folder, "model"), output_schema)

    def writer(self, passengers: DataFrame) -> DataStreamWriter:
        def write_batch(counts: DataFrame, batch_id: int) -> None:
            self.versions.append(self.classifier.model_table(counts, LABEL), batch_id)

        counts = count_categories(sentinel_features(passengers), FEATURES, LABEL)
        return counts.writeStream.outputMode("complete").foreachBatch(write_batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.versions.read_latest(spark)


@dataclass(frozen=True)
class VoteTracking:
    """Upserts the majority vote for each run and passenger with predictions in a micro-batch."""

    folder: str

    schema = LOG_SCHEMA

    @property
    def table(self) -> UpsertTable:
        output_schema = (
            f"run_id long, {ID} long, votes long, yes_votes long, {LABEL} long"
        )
        return UpsertTable(
            join_path(self.folder, "votes"), output_schema, keys=PREDICTION_KEYS
        )

    def writer(self, prediction_log: DataFrame) -> DataStreamWriter:
        return (
            votes(prediction_log)
            .writeStream.outputMode("update")
            .foreachBatch(self.table.upsert)
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


@dataclass(frozen=True)
class AccuracyTracking:
    """Tracks accuracy per model and `saved_at` date against the ground truth in `outcomes`.

    Duplicate predictions count once; a correction counts as a separate prediction. The outcomes are
    written once, bucketed by ID, so each micro-batch shuffles only its own rows.
    """

    folder: str
    outcomes: DataFrame

    schema = LOG_SCHEMA

    @property
    def versions(self) -> BatchTable:
        output_schema = (
            "model string, saved_day date, scored long, correct long, accuracy double"
        )
        return BatchTable(join_path(self.folder, "accuracy"), output_schema)

    def writer(self, prediction_log: DataFrame) -> DataStreamWriter:
        predictions = deduplicate_stream(
            filter_valid_predictions(prediction_log).drop("score")
        )
        write_batch = partial(self._add, self._stored_outcomes)
        return predictions.writeStream.outputMode("update").foreachBatch(write_batch)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.versions.read_latest(spark)

    @cached_property
    def _stored_outcomes(self) -> DataFrame:
        return get_or_create_bucketed_table(
            self.outcomes.select(ID, LABEL), ID, join_path(self.folder, "outcomes")
        )

    def _add(self, outcomes: DataFrame, predictions: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to a few rows per passenger and day to avoid skew on the join key.
        saved_day = col("saved_at").cast("date").alias("saved_day")
        group_keys = [ID, "model", saved_day, "predicted"]
        counts = predictions.groupBy(*group_keys).agg(count("*").alias("scored"))
        correct_count = when(col("predicted") == col(LABEL), col("scored")).otherwise(0)
        batch_counts = counts.join(outcomes, ID).withColumn("correct", correct_count)
        previous_totals = self.result(predictions.sparkSession).drop("accuracy")
        totals = (
            previous_totals.union(batch_counts.select(*previous_totals.columns))
            .groupBy("model", "saved_day")
            .agg(F.sum("scored").alias("scored"), F.sum("correct").alias("correct"))
            .withColumn("accuracy", col("correct") / col("scored"))
        )
        self.versions.append(totals, batch_id)


def stream_score_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the test passengers through a naive Bayes model and return the predictions."""
    model = NaiveBayes().fit(load_training_set(spark, data_dir, folds=False))
    job = PassengerScoring(fresh_folder(spark, "scoring"), model)
    return backfill(job, read_passenger_table(spark, data_dir, "test"))


def stream_stored_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the main study's ensemble, then score the streamed test passengers."""
    ensemble_dir = fresh_folder(spark, "ensemble")
    Ensemble.fit(read_passenger_table(spark, data_dir, "train")).save(
        spark, ensemble_dir
    )
    job = EnsembleScoring(
        fresh_folder(spark, "ensemble-scoring"), Ensemble.load(spark, ensemble_dir)
    )
    return backfill(job, read_passenger_table(spark, data_dir, "test"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw training CSV lines and return the resulting passenger table."""
    job = CsvIngestion(fresh_folder(spark, "ingestion"))
    return backfill(job, read_table(spark, data_dir, "train_csv_lines"))


def stream_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all training passengers and return the final naive Bayes model."""
    job = BayesUpdating(fresh_folder(spark, "bayes-updating"))
    return backfill(job, read_passenger_table(spark, data_dir, "train"))


def stream_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all saved predictions and return the majority votes."""
    return backfill(
        VoteTracking(fresh_folder(spark, "votes")), read_prediction_log(spark, data_dir)
    )


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all saved predictions and return each model's daily accuracy."""
    outcomes = read_passenger_table(spark, data_dir, "train")
    job = AccuracyTracking(fresh_folder(spark, "accuracy"), outcomes)
    return backfill(job, read_prediction_log(spark, data_dir))
