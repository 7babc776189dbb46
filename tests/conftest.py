"""Shared fixtures. `TEST_DATA_DIR` points to the sample tables, with one subdirectory per scale."""

import os
from pathlib import Path

import pytest

from foldwise.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.sample import Sample


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data directory for `TEST_SCALE`, defaulting to the smallest scale."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.001")
    )


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the sample data directory at 10x the smallest scale, for checking accuracy bounds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables in which nearly every row is an edge case."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> Sample:
    return Sample(spark, data_dir)


@pytest.fixture(scope="session")
def larger(spark, larger_dir) -> Sample:
    return Sample(spark, larger_dir)


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def tables(spark, request) -> Sample:
    return Sample(spark, request.getfixturevalue(request.param))
