"""Ingestion jobs for raw passenger CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from foldwise.models.bayes import NaiveBayes
from foldwise.operators.projection import union_tagged
from foldwise.plans.passengers import (
    ID,
    LABEL,
    SCHEMAS,
    SUBMISSION_FORMAT,
    full_training_set,
    parse_passenger_lines,
    sentinel_features,
    parse_and_mark_duplicates,
)
from foldwise.sources.csv_lines import (
    LINE_KEYS,
    SUPERSEDED,
    accepted_rows,
    infer_types,
    read_inferred,
    read_lines,
    rejected_lines,
)
from foldwise.sources.folders import (
    join_path,
    fresh_folder,
    materialize,
    require_absent,
)
from foldwise.sources.tables import (
    is_csv_location,
    read_table,
    table_path,
    write_tables,
)


def load_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from CSV files or from a Parquet table of such lines."""
    if is_csv_location(spark, path):
        return read_lines(spark, path)
    return spark.read.parquet(path)


def load_files(spark: SparkSession, train: str, test: str, out: str) -> DataFrame:
    """Load and deduplicate passengers from CSV files or line tables, mapping columns by header.

    Writes both datasets and a `quarantine` of rejected and superseded lines to `out`. Returns each
    line's file name, line number and `status`, with parsed values for loaded and superseded lines.
    """
    table_names = {dataset: f"{dataset}_passengers" for dataset in SCHEMAS}
    require_absent(
        spark,
        *(table_path(out, name) for name in [*table_names.values(), "quarantine"]),
    )
    parsed = {
        dataset: parse_and_mark_duplicates(load_raw_lines(spark, path), dataset)
        for dataset, path in zip(SCHEMAS, (train, test))
    }
    tables = {
        table_names[dataset]: accepted_rows(lines).drop(*LINE_KEYS)
        for dataset, lines in parsed.items()
    }
    write_tables(
        spark, out, {**tables, "quarantine": _union_datasets(parsed, rejected_lines)}
    )

    status = coalesce("reason", lit("loaded"))
    value_cols = [
        when(status.isin("loaded", SUPERSEDED), col(name)).alias(name)
        for name in tables[table_names["train"]].columns
    ]
    lines = union_tagged(parsed, "dataset")
    return lines.select("dataset", *LINE_KEYS, status.alias("status"), *value_cols)


def files_to_submission(
    spark: SparkSession, train: str, test: str, out: str
) -> DataFrame:
    """Train naive Bayes on the valid training lines and predict a class for each valid test line.

    `train` and `test` are CSV files, mapped by header, or Parquet tables of numbered lines in the
    default column order. Writes the `submission` and the `rejected_lines` table to `out`. Returns
    each prediction with its source file name and line number.
    """
    submission_path = join_path(out, "submission")
    require_absent(spark, submission_path, table_path(out, "rejected_lines"))
    parsed = {}
    for dataset, path in (("train", train), ("test", test)):
        by_header = is_csv_location(spark, path)
        lines = parse_passenger_lines(load_raw_lines(spark, path), dataset, by_header)
        rejected_text = when(col("reason").isNotNull(), col("line_text"))
        parsed[dataset] = materialize(lines.withColumn("line_text", rejected_text))
    write_tables(
        spark, out, {"rejected_lines": _union_datasets(parsed, rejected_lines)}
    )

    model = NaiveBayes().fit(
        full_training_set(accepted_rows(parsed["train"]), folds=False)
    )
    scored_df = model.transform(
        sentinel_features(accepted_rows(parsed["test"]), keep=LINE_KEYS)
    )
    predictions_df = scored_df.select(*LINE_KEYS, ID, col("predicted").alias(LABEL))
    SUBMISSION_FORMAT.write(predictions_df, submission_path)
    return predictions_df


def csv_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw CSV lines to a written submission."""
    out = fresh_folder(spark, "csv-submission")
    return files_to_submission(spark, *_line_table_paths(data_dir), out)


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train and test files by header and return each line's load status."""
    return load_files(
        spark, *_line_table_paths(data_dir), fresh_folder(spark, "loaded-lists")
    )


def csv_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every train and test field with its header name and inferred column type."""
    lines = {
        name: load_raw_lines(spark, path)
        for name, path in zip(SCHEMAS, _line_table_paths(data_dir))
    }
    return _union_datasets(lines, read_inferred)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed passenger row for each valid line in the train and test files."""
    return _union_datasets(_parse_line_tables(spark, data_dir), accepted_rows)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid train and test lines to a quarantine table and return its contents."""
    quarantine_dir = fresh_folder(spark, "quarantine")
    rejected_df = _union_datasets(_parse_line_tables(spark, data_dir), rejected_lines)
    write_tables(spark, quarantine_dir, {"rejected_lines": rejected_df})
    return read_table(spark, quarantine_dir, "rejected_lines")


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for each training file, to identify files with dirty data."""
    n_fields = len(StructType.fromDDL(SCHEMAS["train"]))
    return infer_types(read_table(spark, data_dir, "train_csv_lines"), n_fields)


def _line_table_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, f"{dataset}_csv_lines") for dataset in SCHEMAS]


def _parse_line_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset: parse_passenger_lines(
            read_table(spark, data_dir, f"{dataset}_csv_lines"), dataset
        )
        for dataset in SCHEMAS
    }


def _union_datasets(
    datasets: dict[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_tagged(
        {dataset: transform(lines) for dataset, lines in datasets.items()}, "dataset"
    )
