"""Tests for cross-validation fold assignment."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ntile

from foldwise.operators.folds import shuffled_fold, stratified_fold
from foldwise.plans import preparation
from foldwise.sources.tables import create_small_df
from tests.support import get_physical_plan, rows_of


def assert_equals_ntile(df, n_folds):
    expected = ntile(n_folds).over(Window.partitionBy("y").orderBy("id")) - 1
    matches_ntile = stratified_fold(df, "id", "y", n_folds).eqNullSafe(expected)
    assert df.select(matches_ntile.alias("same")).filter("NOT same").isEmpty()


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(-(2**63), 2**63 - 1), st.integers(0, 2)),
    st.integers(2, 7),
)
def test_stratified_folds_equal_ntile_for_any_ids(spark, labels, n_folds):
    assert_equals_ntile(
        create_small_df(spark, labels.items(), "id long, y long"), n_folds
    )


def test_stratified_folds_equal_ntile_for_dense_ids_with_large_gap(spark):
    ids_df = spark.range(2**60, 2**60 + 60_001).union(
        spark.range(2**60 + 2**45, 2**60 + 2**45 + 9)
    )
    assert_equals_ntile(ids_df.withColumn("y", (F.hash("id") > 10**9).cast("long")), 5)


def test_stratified_fold_raises_on_duplicate_ids(spark):
    duplicates_df = spark.range(50).selectExpr("7L AS id", "1 AS y")
    with pytest.raises(ValueError, match="Ids repeat"):
        stratified_fold(duplicates_df, "id", "y")


def test_stratified_folds_plan_has_no_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(
        preparation.stratified_folds(spark, data_dir)
    )


def test_shuffled_folds_are_balanced_within_subgroups(sample):
    folds = sample.run(preparation.shuffled_folds).fold
    ids = folds.index.to_series()
    for group_key in (ids * 0, ids % 5, ids > ids.median(), sample.train.survived):
        for _, group in folds.groupby(group_key):
            fold_sizes = group.value_counts().reindex(range(5), fill_value=0)
            assert (fold_sizes - len(group) / 5).abs().max() <= 2 * math.sqrt(
                len(group)
            )


def test_shuffled_folds_depend_only_on_id_and_seed(spark):
    def assign_folds(df, seed):
        return rows_of(df.select("id", shuffled_fold("id", seed)))

    assert assign_folds(spark.range(99), 1) == assign_folds(
        spark.range(99).repartition(3), 1
    )
    assert assign_folds(spark.range(99), 1) != assign_folds(spark.range(99), 2)
