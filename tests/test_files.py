"""Tests for raw CSV ingestion, submission exports and the CLI."""

import csv
import io
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from foldwise.cli import main
from foldwise.models.bayes import NaiveBayes
from foldwise.models.forest import RandomForest
from foldwise.models.store import save_model
from foldwise.operators.projection import MissingColumnsError
from foldwise.plans import (
    classification_sql,
    raw_files_sql,
    saved_predictions_sql,
    studies_sql,
)
from foldwise.plans.classification import score_with_saved_model
from foldwise.plans.passengers import (
    SUBMISSION_FORMAT,
    load_training_set,
    read_passengers,
)
from foldwise.plans.saved_predictions import compare_submissions
from foldwise.sources.csv_lines import (
    LINE_SCHEMA,
    accepted_rows,
    parse_lines,
    read_inferred,
    read_lines,
)
from foldwise.sources.submissions import exported_models
from foldwise.sources.tables import read_table, create_small_df, table_path
from foldwise.streaming import jobs, jobs_sql
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    rows_of,
    spark_settings,
    read_submission,
)


@pytest.fixture(scope="module")
def raw_files(sample, tmp_path_factory) -> dict[str, str]:
    """Write the sample's CSV lines to files and return the folder of each dataset."""
    folders = {}
    for dataset in ("train", "test"):
        folder = tmp_path_factory.mktemp(dataset)
        lines = sample.sql(f"SELECT * FROM {dataset}_csv_lines ORDER BY line_no")
        for name, group in lines.groupby("file_name"):
            (folder / name).write_bytes(
                "".join(f"{line}\n" for line in group.line_text).encode()
            )
        folders[dataset] = str(folder)
    return folders


@pytest.fixture(scope="module")
def classes(spark):
    rows = [
        (model, n, (n + len(model)) % 2)
        for model in ("a", "bb", "c/é")
        for n in range(6)
    ]
    return create_small_df(
        spark, rows, "model string, passenger_id long, survived long"
    )


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def run(command: str, **options) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_lines_are_numbered_across_file_splits(spark, data_dir, raw_files):
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines = read_lines(spark, raw_files["train"])
        actual = rows_of(
            lines.withColumn("file_name", substring_index("file_name", "/", -1))
        )
    assert actual == rows_of(read_table(spark, data_dir, "train_csv_lines"))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[st.text('",a\\ é\r')] * 3), min_size=40, max_size=80))
def test_quoted_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = [
        ("f", n, line) for n, line in enumerate(buffer.getvalue().split("\n"), start=2)
    ]
    schema = StructType.fromDDL("a string, b string, c string")
    rows = rows_of(
        accepted_rows(
            parse_lines(create_small_df(spark, lines, LINE_SCHEMA), schema, {})
        )
    )
    assert [tuple(field or "" for field in row[2:]) for row in rows] == records


def test_csv_deduplication_keeps_last_line_per_passenger(
    spark, data_dir, raw_files, tmp_path
):
    passengers = read_passengers(spark, raw_files["train"], "train", str(tmp_path))
    expected = run_duckdb_query(data_dir, jobs_sql.INGESTED_PASSENGERS)
    assert_same_table(
        passengers.toArrow(), expected.drop_columns(["file_name", "line_no"])
    )
    quarantine_sql = (
        f"SELECT line_no, status AS reason FROM ({raw_files_sql.LINE_STATUSES})"
    )
    quarantine_sql += " WHERE dataset = 'train' AND status <> 'loaded'"
    expected_quarantined = run_duckdb_query(data_dir, quarantine_sql)
    assert "superseded" in expected_quarantined["reason"].to_pylist()
    quarantined = read_table(spark, tmp_path, "train").select("line_no", "reason")
    assert_same_table(quarantined.toArrow(), expected_quarantined)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    # Synthetic passengers. The last line is intentionally truncated.
    standard_header = (
        "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    )
    (tmp_path / "a.csv").write_text(
        f"{standard_header}\n1,3,Roe,male,4,0,0,T,80.5,,S\n"
    )
    swapped_header = (
        'Note,"PassengerId",Pclass,Name,Sex,Fare,SibSp,Parch,Ticket,Age,Cabin,Embarked'
    )
    lines = [swapped_header, '"a, b",2,3,Roe,male,80.5,0,0,T,4,,S', "x,3,3", ""]
    (tmp_path / "b.csv").write_text("\r\n".join(lines))
    passengers = read_passengers(
        spark, str(tmp_path / "*.csv"), "test", str(tmp_path / "aside")
    )
    values = (3, "Roe", "male", 4.0, 0, 0, "T", 80.5, None, "S")
    assert rows_of(passengers) == [(1, *values), (2, *values)]
    quarantined = read_table(spark, tmp_path / "aside", "test")
    assert rows_of(quarantined.select("line_no", "reason")) == [(3, "malformed")]

    for header, column in (
        (standard_header.replace("Fare", "fare"), "Fare"),
        (f"{standard_header},Sex", "Sex"),
    ):
        (tmp_path / "c.csv").write_text(f"{header}\n")
        with pytest.raises(MissingColumnsError, match=rf"c\.csv.*\['{column}'\]"):
            read_passengers(
                spark, str(tmp_path / "*.csv"), "test", str(tmp_path / "unused")
            )


def test_schema_is_inferred_per_file(spark):
    files = {
        "a": ['n,"x ""y"""', "007,007", "NA,z", "1"],
        "b": ["n", "007", "1.5"],
        "c": ['"n', "1"],
    }
    lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, start=1)
    ]
    assert rows_of(
        read_inferred(create_small_df(spark, [*lines, ("d", 2, "1")], LINE_SCHEMA))
    ) == [
        ("a", 2, 1, "n", "bigint", 7, None, None),
        ("a", 2, 2, 'x "y"', "string", None, None, "007"),
        ("a", 3, 1, "n", "bigint", None, None, None),
        ("a", 3, 2, 'x "y"', "string", None, None, "z"),
        ("b", 2, 1, "n", "double", None, 7.0, None),
        ("b", 3, 1, "n", "double", None, 1.5, None),
    ]


def test_cli_loads_and_reads_raw_files(spark, sample, raw_files, tmp_path):
    run("load-csv", **raw_files, out=tmp_path)
    is_loaded = sample.sql(raw_files_sql.LINE_STATUSES).status == "loaded"
    tables = ("train_passengers", "test_passengers", "quarantine")
    n_train, n_test, n_quarantined = (
        read_table(spark, tmp_path, name).count() for name in tables
    )
    assert (n_train + n_test, n_quarantined) == (is_loaded.sum(), (~is_loaded).sum())
    run("read-csv", files=raw_files["test"], out=tmp_path / "fields")
    expected = sample.sql(raw_files_sql.INFERRED_VALUES).query("dataset == 'test'")
    assert len(pd.read_parquet(tmp_path / "fields")) == len(expected)


@pytest.mark.parametrize(
    ("command", "options", "rows", "models"),
    [
        ("submit", {"model": "bayes"}, 0, ["bayes"]),
        ("drop-first-study", {}, 9, ["forest", "logistic"]),
    ],
    ids=["no passengers", "all refused"],
)
def test_empty_submission_has_header(
    spark, data_dir, tmp_path, command, options, rows, models
):
    unseen_df = read_table(spark, data_dir, "test_passengers").withColumn(
        "sex", lit("unseen")
    )
    unseen_df.limit(rows).write.parquet(str(tmp_path / "test"))
    input_paths = {
        "train": table_path(data_dir, "train_passengers"),
        "test": tmp_path / "test",
    }
    run(command, **options, **input_paths, out=tmp_path)
    folders = exported_models(spark, str(tmp_path / "submissions"))
    assert list(folders) == models
    assert [read_submission(Path(path)) for path in folders.values()] == [[]] * len(
        models
    )
    with pytest.raises(FileExistsError):
        run(command, **options, **input_paths, out=tmp_path)


def test_saved_forest_stream_scoring_matches_batch(spark, data_dir, tmp_path):
    model = RandomForest(5).fit(load_training_set(spark, data_dir))
    model_dir = str(tmp_path / "model")
    save_model(spark, model, model_dir)
    passengers = read_table(spark, data_dir, "test_passengers")
    passengers.write.parquet(str(tmp_path / "inbox"))
    run(
        "stream-score",
        inbox=tmp_path / "inbox",
        model_dir=model_dir,
        out=tmp_path / "out",
    )
    actual = jobs.PassengerScoring(str(tmp_path / "out"), model).result(spark)
    expected = score_with_saved_model(passengers, model_dir).drop("probability")
    assert rows_of(actual.drop("unseen_features")) == rows_of(expected)


def test_export_does_not_overwrite_existing_output(spark, classes, tmp_path):
    folder = tmp_path / "export"
    SUBMISSION_FORMAT.export(classes, str(folder))
    original_files = read_folder_contents(folder)
    with pytest.raises(FileExistsError):
        SUBMISSION_FORMAT.export(classes.limit(1), str(folder))
    assert read_folder_contents(folder) == original_files
    assert rows_of(SUBMISSION_FORMAT.read_export(spark, str(folder))) == rows_of(
        classes
    )


def test_resume_export_rewrites_only_incomplete_partitions(spark, classes, tmp_path):
    folder = str(tmp_path / "export")
    SUBMISSION_FORMAT.export(classes.where("model = 'c/é'"), folder)
    committed_files = read_folder_contents(Path(exported_models(spark, folder)["c/é"]))
    SUBMISSION_FORMAT.by_model(classes.where("model = 'a'").limit(2)).csv(
        folder, mode="append"
    )
    assert list(exported_models(spark, folder)) == ["c/é"]

    assert SUBMISSION_FORMAT.resume_export(classes, folder) == ["c/é"]
    assert rows_of(SUBMISSION_FORMAT.read_export(spark, folder)) == rows_of(classes)
    files_after_resume = read_folder_contents(tmp_path)
    assert committed_files.items() <= files_after_resume.items()
    assert SUBMISSION_FORMAT.resume_export(classes, folder) == ["a", "bb", "c/é"]
    assert read_folder_contents(tmp_path) == files_after_resume


def test_compare_submissions_joins_csv_and_dataframe_by_id(spark, tmp_path):
    (tmp_path / "old.csv").write_text("PassengerId,Survived\n2,1\n1,0\n4,1\n")
    df = create_small_df(
        spark, [(1, 0), (2, 0), (3, 1)], "passenger_id long, survived long"
    )
    assert rows_of(
        compare_submissions(spark, {"old": str(tmp_path / "old.csv"), "new": df})
    ) == [
        (2, 1, 0, "class"),
        (3, None, 1, "only_new"),
        (4, 1, None, "only_old"),
    ]


def test_cli_builds_submission_from_raw_files(spark, sample, raw_files, tmp_path):
    run("from-csv", **raw_files, out=tmp_path)
    expected = sample.sql(raw_files_sql.LINE_PREDICTIONS).survived.reset_index()
    assert read_submission(tmp_path / "submission") == sorted(expected.values.tolist())
    rejected = sample.sql(raw_files_sql.REJECTED_LINES)
    assert read_table(spark, tmp_path, "rejected_lines").count() == len(rejected)
    with pytest.raises(FileExistsError):
        run("from-csv", **raw_files, out=tmp_path)


def test_cli_submit_matches_tune_then_score(spark, sample, data_dir, tmp_path):
    train, test = (
        table_path(data_dir, f"{name}_passengers") for name in ("train", "test")
    )
    run("submit", model="bayes", train=train, test=test, out=tmp_path / "direct")
    run("tune", model="bayes", train=train, out=tmp_path / "tuned")
    run("score", model_dir=tmp_path / "tuned/model", test=test, out=tmp_path / "later")

    expected = sample.sql(studies_sql.BAYES_SUBMISSION)
    expected_rows = expected.survived.reset_index().values.tolist()
    assert (
        read_submission(tmp_path / "direct/submissions/model=bayes.csv")
        == expected_rows
    )
    assert read_submission(tmp_path / "later/submission") == expected_rows
    best_result = read_table(
        spark, tmp_path / "direct/reports", "model_comparison"
    ).first()
    assert best_result.params == {"alpha": str(expected.alpha.iloc[0])}
    with pytest.raises(FileExistsError):
        run("submit", model="bayes", train=train, test=test, out=tmp_path / "direct")


def test_cli_exports_and_compares_submissions(spark, sample, data_dir, tmp_path):
    log_path = table_path(data_dir, "saved_predictions")
    folder = tmp_path / "export"
    run("export", log=log_path, out=folder)
    with pytest.raises(FileExistsError):
        run("export", log=log_path, out=folder)
    paths = exported_models(spark, str(folder))
    run(
        "compare",
        first=paths["knn"],
        second=paths["bayes"],
        out=tmp_path / "differences",
    )

    submissions = sample.sql(saved_predictions_sql.CURRENT_SUBMISSIONS)
    predictions = submissions.pivot(columns="model", values="survived").fillna(-1)
    actual_ids = pd.read_parquet(tmp_path / "differences").passenger_id
    assert sorted(actual_ids) == list(
        predictions.index[predictions.knn != predictions.bayes]
    )


def test_cli_writes_feature_matrices(spark, sample, data_dir, tmp_path):
    train, test = (
        table_path(data_dir, f"{name}_passengers") for name in ("train", "test")
    )
    run("matrices", train=train, test=test, out=tmp_path)
    actual = rows_of(read_table(spark, tmp_path, "test"))
    assert [list(row[1:]) for row in actual] == sample.x_test.tolist()


def test_cli_streaming_jobs_match_reference_sql(spark, data_dir, tmp_path):
    def stream(command: str, table: str, **options) -> str:
        input_dir = str(tmp_path / f"{command}-inbox")
        read_table(spark, data_dir, table).write.parquet(input_dir)
        run(f"stream-{command}", inbox=input_dir, out=tmp_path / command, **options)
        return str(tmp_path / command)

    model_dir = str(tmp_path / "model")
    outcomes = table_path(data_dir, "train_passengers")
    model = NaiveBayes().fit(load_training_set(spark, data_dir, folds=False))
    save_model(spark, model, model_dir)
    score_dir = stream("score", "test_passengers", model_dir=model_dir)
    accuracy_dir = stream("accuracy", "saved_predictions", outcomes=outcomes)
    ingest_dir = stream("ingest", "train_csv_lines")
    votes_dir = stream("votes", "saved_predictions")
    bayes_dir = stream("bayes", "train_passengers")
    for job, sql in [
        (jobs.PassengerScoring(score_dir, model), jobs_sql.SCORED_PASSENGERS),
        (
            jobs.AccuracyTracking(accuracy_dir, spark.read.parquet(outcomes)),
            jobs_sql.DAILY_ACCURACY,
        ),
        (jobs.CsvIngestion(ingest_dir), jobs_sql.INGESTED_PASSENGERS),
        (jobs.VoteTracking(votes_dir), saved_predictions_sql.MAJORITY_VOTES),
        (jobs.BayesUpdating(bayes_dir), classification_sql.NAIVE_BAYES_MODEL),
    ]:
        assert_same_table(job.result(spark).toArrow(), run_duckdb_query(data_dir, sql))


def test_both_studies_run_from_raw_files(spark, raw_files, tmp_path):
    run("study", **raw_files, out=tmp_path / "full")
    folders = exported_models(spark, str(tmp_path / "full/submissions"))
    predictions = pd.DataFrame(
        {name: dict(read_submission(Path(path))) for name, path in folders.items()}
    )
    assert predictions.shape[1] == 8 and predictions.isin([0, 1]).all(axis=None)
    assert (
        predictions.vote == (predictions.drop(columns="vote").sum(axis=1) >= 4)
    ).all()
    report_dir = tmp_path / "full/reports"
    assert read_table(spark, report_dir, "model_comparison").count() == 7
    n_candidates = 200 + 100 + 48 + 37 + 9 + 20 + 100
    assert read_table(spark, report_dir, "search_results").count() == n_candidates
    assert (
        read_table(spark, report_dir, "feature_weights")
        .select("model")
        .distinct()
        .count()
        == 6
    )

    run(
        "drop-first-study",
        **raw_files,
        out=tmp_path / "second",
        earlier_forest=folders["forest"],
    )
    new_labels = dict(read_submission(tmp_path / "second/submissions/model=forest.csv"))
    report_dir = tmp_path / "second/reports"
    unencodable = (
        read_table(spark, report_dir, "refused_rows")
        .where("dataset = 'test'")
        .collect()
    )
    assert {row.passenger_id for row in unencodable} == set(predictions.index) - set(
        new_labels
    )
    changed_ids = {
        n
        for n, old_label in predictions.forest.items()
        if new_labels.get(n) != old_label
    }
    diff_rows = read_table(spark, report_dir, "forest_differences").collect()
    assert {row.passenger_id for row in diff_rows} == changed_ids
