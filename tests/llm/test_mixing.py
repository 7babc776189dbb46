"""Test that Poisson resampling matches the target source weights and is deterministic."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from foldwise.llm.mixing import mix_sources, poisson_table, compute_temperature_weights
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import create_edge_case_documents_df
from tests.support import rows_of


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 = 6 THEN 'books' WHEN id % 10 = 7 THEN"
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        f"{source_expr} 'spam' END AS source",
        "repeat('x', id % 10) AS text",
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [("web", 1.0), ("books", 2.0), ("books", 3.0), (None, 4.0), ("absent", 9.0)]
    return create_small_df(spark, rows, "source string, weight double")


@pytest.fixture(scope="module")
def mixed(docs, weights):
    return mix_sources(docs, weights, epochs=2).toArrow().to_pandas()


@pytest.mark.parametrize("rate", [1e-9, 0.3, 7.0, 5000.0])
def test_poisson_table_matches_cdf(rate):
    min_count, cdf = poisson_table(rate)
    counts = range(min_count, min_count + len(cdf))
    pmf = [
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in counts
    ]
    assert_allclose(cdf, np.cumsum(pmf), atol=1e-9)


def test_source_byte_fractions_match_weights(mixed):
    sizes = (mixed.text.str.len() + 1).groupby(mixed.source.fillna("none")).sum()
    assert dict(sizes / 440_000) == pytest.approx(
        {"web": 0.1, "books": 0.5, "none": 0.4}, rel=0.03
    )


def test_copies_are_poisson_distributed_and_numbered_sequentially(mixed):
    books = mixed[mixed.source == "books"]
    copies = books.groupby("doc_id").copy_no
    assert all(
        sorted(copy_numbers) == list(range(len(copy_numbers)))
        for _, copy_numbers in copies
    )
    assert_allclose(
        [copies.size().mean(), copies.size().var()], books.rate.iloc[0], rtol=0.07
    )


def test_order_is_shuffled_and_independent_of_partitioning(docs, weights, mixed):
    assert mixed.shuffle_key.is_monotonic_increasing
    assert (mixed.doc_id.diff() == 0).mean() < 0.001
    assert abs(np.corrcoef(mixed.doc_id, mixed.index)[0, 1]) < 0.02
    assert (
        mix_sources(docs.repartition(7), weights, epochs=2)
        .toArrow()
        .to_pandas()
        .equals(mixed)
    )
    assert (
        mix_sources(docs, weights, epochs=2, seed=1).first().doc_id != mixed.doc_id[0]
    )


def test_replicates_edge_case_rows_and_preserves_columns(spark):
    docs = create_edge_case_documents_df(spark)
    mixed = mix_sources(docs, compute_temperature_weights(docs, 1), epochs=30)
    overwritten_cols = ("rate", "copy_no", "shuffle_key")
    assert mixed.columns == docs.columns
    assert rows_of(mixed.drop(*overwritten_cols).distinct()) == rows_of(
        docs.drop(*overwritten_cols)
    )
