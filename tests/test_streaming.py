"""Test streaming jobs with late-arriving data, restarts and replayed batches."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from foldwise.sources.tables import get_or_create_bucketed_table, create_small_df
from foldwise.streaming.jobs import AccuracyTracking, CsvIngestion, VoteTracking
from foldwise.streaming.runs import run_available_now
from foldwise.streaming.sinks import BatchTable, UpsertTable
from tests.support import get_physical_plan, rows_of, spark_settings

JANUARY = datetime(2024, 1, 1, 23, 59)
APRIL = datetime(2024, 4, 1)


def run_streaming_job(spark, job, *rows) -> list[tuple]:
    """Append any new rows to the input, run the job and return its cumulative output."""
    input_dir = str(Path(job.folder) / "inbox")
    if rows:
        create_small_df(spark, rows, job.schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    run_available_now(spark, job, input_dir)
    return rows_of(job.result(spark))


def run_streaming_job_with_crash_recovery(spark, job, *rows) -> list[tuple]:
    """Inject a crash between the batch write and the checkpoint commit, then restart the job."""
    original_append = BatchTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        monkeypatch.setattr(BatchTable, "append", append_and_crash)
        run_streaming_job(spark, job, *rows)
    return run_streaming_job(spark, job)


def test_late_prediction_does_not_overwrite_newer_one(spark, tmp_path):
    job = VoteTracking(str(tmp_path))
    assert run_streaming_job(spark, job, (1, "knn", 7, 1, None, APRIL)) == [
        (1, 7, 1, 1, 1)
    ]
    late_rows = [(1, "knn", 7, 0, None, JANUARY), (1, "bayes", 7, 0, None, JANUARY)]
    assert run_streaming_job_with_crash_recovery(spark, job, *late_rows) == [
        (1, 7, 2, 1, 0)
    ]


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    outcomes_df = create_small_df(spark, [(7, 1)], "passenger_id long, survived long")
    job = AccuracyTracking(str(tmp_path), outcomes_df)
    first_row = (1, "knn", 7, 1, 0.9, APRIL)
    run_streaming_job(spark, job, first_row)
    new_rows = [(1, "knn", 7, 0, 0.2, JANUARY), (2, "knn", 7, 0, 0.2, APRIL)]
    run_streaming_job_with_crash_recovery(spark, job, first_row, *new_rows, *new_rows)
    assert run_streaming_job(
        spark, job, (3, "knn", 7, 1, 0.6, JANUARY), (2, "knn", 7, 0, 0.3, APRIL)
    ) == [
        ("knn", date(2024, 1, 1), 2, 1, 0.5),
        ("knn", date(2024, 4, 1), 2, 1, 0.5),
    ]


def test_restart_rewrites_outcomes_only_if_changed(spark, tmp_path):
    for run_id, (label, n_copies, n_correct) in enumerate(
        [(1, 1, 1), (1, 1, 2), (0, 2, 2)]
    ):
        outcomes_df = create_small_df(
            spark, [(7, label)], "passenger_id long, survived long"
        )
        job = AccuracyTracking(str(tmp_path), outcomes_df)
        assert (
            run_streaming_job(spark, job, (run_id, "knn", 7, 1, 0.9, APRIL))[0][3]
            == n_correct
        )
        assert len(list((tmp_path / "outcomes").iterdir())) == n_copies


@pytest.mark.parametrize("size", [0, 100])
def test_join_does_not_shuffle_bucketed_table(spark, tmp_path, size):
    df = spark.range(size).selectExpr("id", "id % 2 AS odd")
    tables_before = spark.catalog.listTables()
    for _ in ("written", "found again"):
        bucketed_df = get_or_create_bucketed_table(
            df, "id", str(tmp_path / "it's 100% here")
        )
        with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            joined_df = spark.range(200).join(bucketed_df, "id")
            assert get_physical_plan(joined_df).count("Exchange") == 1
            assert rows_of(joined_df) == rows_of(df)
    assert spark.catalog.listTables() == tables_before


def test_malformed_lines_are_quarantined_without_updating_rows(spark, tmp_path):
    # Synthetic CSV lines; the second is intentionally malformed.
    format_line = "5,{},3,Roe,male,,0,0,T,{},,".format
    valid = format_line(1, 9)
    malformed = format_line("x", 8)
    stale = format_line(0, 7)
    job = CsvIngestion(str(tmp_path))
    stored = run_streaming_job(spark, job, ("b.csv", 2, valid))
    assert (
        run_streaming_job(spark, job, ("c.csv", 2, malformed), ("a.csv", 9, stale))
        == stored
    )
    assert stored == [
        (5, 1, 3, "Roe", "male", None, 0, 0, "T", 9.0, None, None, "b.csv", 2)
    ]
    assert rows_of(job.quarantine.read(spark)) == [
        ("c.csv", 2, "bad_number", malformed)
    ]


def test_compaction_preserves_rows_and_reduces_files_scanned(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), "key long, value string", keys=["key"], compact_every=2
    )
    assert rows_of(table.read(spark)) == []
    for batch_id, rows in enumerate(
        [[(1, "z"), (2, "b")], [(1, None)], [(2, "a"), (3, "c")]]
    ):
        table.upsert(create_small_df(spark, rows, table.schema), batch_id)
    assert rows_of(table.read(spark)) == [(1, None), (2, "a"), (3, "c")]
    scanned_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read(spark).inputFiles()
    }
    assert scanned_dirs == {
        "snapshots/batch-000000000001",
        "changes/batch-000000000002",
    }
