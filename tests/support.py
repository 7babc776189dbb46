"""Helpers for comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return pa.table(connection.sql(sql))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b, tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return _sort_rows(map(tuple, df.collect()))


def read_submission(directory: Path) -> list[list[int]]:
    """Read a submission's CSV files without Spark and return the sorted rows."""
    submission = pd.concat(
        pd.read_csv(part_file) for part_file in directory.glob("*.csv")
    )
    assert list(submission.columns) == ["PassengerId", "Survived"]
    return sorted(submission.values.tolist())


def get_executed_plans(spark: SparkSession) -> dict[int, str]:
    """Return the physical plans of the session's recent actions, including checkpoints, by execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    java_executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().toIndexedSeq()
    )
    executions = map(java_executions.apply, range(java_executions.size()))
    return {
        execution.executionId(): execution.physicalPlanDescription()
        for execution in executions
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if hasattr(data_type, "value_type"):
            return f"list of {normalise_type(data_type.value_type)}"
        return str(data_type).removeprefix("large_").removesuffix("_view")

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return [exact_key, [round(v, 6) for v in row if isinstance(v, float)]]

    return sorted(rows, key=sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
