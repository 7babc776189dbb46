"""Tests for feature transformations and encoders on hand-picked rows."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from foldwise.functions.columns import Bins, round_down
from foldwise.operators.encoding import CODES, OneHotEncoder, ThresholdEncoder
from foldwise.operators.projection import (
    MissingColumnsError,
    drop_columns,
    select_columns,
)
from foldwise.plans.passengers import mean_features, sentinel_features
from foldwise.plans.preparation import write_feature_matrices
from foldwise.sources.tables import read_table, create_small_df
from tests.support import get_physical_plan, rows_of


@pytest.fixture(scope="module")
def people(spark):
    # Passenger names are fictional.
    rows = [
        (1, 3, "Ames, Mr. Al", "male", 0, 0, 0.0),
        (2, 2, "Bell, Master. Bo", "Male", 1, 0, 10.5),
        (3, 3, "Cole, Miss. Cy", "female", 1, 2, 24.0),
        (4, 3, "Dunn, Mrs. Di", "female", 2, 2, 24.5),
        (5, 1, "Masters, Mrs. Em", "female ", 0, 0, 75.0),
        (6, 3, "Ford, master Fi", "female", None, 1, math.nan),
        (7, None, None, None, 0, 0, -0.25),
        (8, 11, "Hart, Mr. Hal", "male", 25, 25, 1500.0),
    ]
    columns = "passenger_id long, pclass long, full_name string, sex string, sibsp long, parch long"
    return create_small_df(spark, rows, f"{columns}, fare double")


def create_letters_df(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "letter string")


def test_sentinel_features(people):
    assert rows_of(sentinel_features(people)) == [
        (1, 3, "male", "10.5_below", "0", "No", "No"),
        (2, 2, "Male", "10.5_to_75", "4_below", "Yes", "No"),
        (3, 3, "female", "10.5_to_75", "4_below", "No", "No"),
        (4, 3, "female", "10.5_to_75", "4_above", "No", "Yes"),
        (5, 1, "female ", "75_above", "0", "Yes", "No"),
        (6, 3, "female", "Unknown", "Unknown", "No", "No"),
        (7, -1, "Unknown", "Unknown", "0", "No", "No"),
        (8, 11, "male", None, None, "No", "No"),
    ]


def test_mean_imputation_fills_fare_without_affecting_high_fare_flag(people):
    columns = ["passenger_id", "fare", "fem_hfare_pcl3"]
    assert rows_of(mean_features(people).select(columns))[5:] == [
        (6, "75_above", "No"),
        (7, None, "No"),
        (8, None, "No"),
    ]
    low_fare_df = people.filter("passenger_id < 3")
    missing_fare_df = people.filter("passenger_id = 6")
    assert (
        rows_of(mean_features(people, mean_from=low_fare_df).select(columns))[5][1]
        == "10.5_below"
    )
    assert rows_of(mean_features(missing_fare_df).select(columns)) == [(6, None, "No")]


@pytest.mark.parametrize("recipe", [sentinel_features, mean_features])
@pytest.mark.parametrize("column", ["fare", "full_name"])
def test_feature_transform_raises_on_missing_column(people, recipe, column):
    with pytest.raises(MissingColumnsError, match=column):
        recipe(people.drop(column))


def test_sentinel_features_prune_columns_without_shuffle_or_python_udf(spark, data_dir):
    plan = get_physical_plan(
        sentinel_features(read_table(spark, data_dir, "train_passengers"))
    )
    assert not any(token in plan for token in ("Exchange", "Python", "ticket", "cabin"))


def test_columns_are_resolved_by_name_or_position(people):
    assert select_columns(people, slice(5, None)).columns == ["parch", "fare"]
    with pytest.raises(MissingColumnsError, match="fair"):
        drop_columns(people, ["fair"])


def test_bin_edges_must_be_ascending():
    with pytest.raises(ValueError, match="ascend"):
        Bins((0, 2, 1), ("a", "b"))


def test_round_down_handles_negative_and_large_values(spark):
    values_df = create_small_df(
        spark, [(-1e-20,), (-10.0,), (19.9,), (2.0**200 * 10,)], "x double"
    )
    rounded_df = values_df.select(round_down(col("x"), 10))
    assert rows_of(rounded_df) == [(-10,), (-10,), (10,), (2.0**200 * 10,)]


def test_unseen_categories_are_zero_encoded_or_rejected(spark):
    train_df = create_letters_df(spark, "b", "a", "c", None)
    test_df = create_letters_df(spark, "a", "c", "z", None)
    full_encoder = OneHotEncoder.fit(train_df, {"letter": "Letter"})
    assert full_encoder.names == ["Letter_a", "Letter_b", "Letter_c"]
    assert rows_of(
        full_encoder.encode(test_df).select("letter", full_encoder.dense())
    ) == [
        (None, [0, 0, 0]),
        ("a", [1, 0, 0]),
        ("c", [0, 0, 1]),
        ("z", [0, 0, 0]),
    ]
    drop_first_encoder = OneHotEncoder.fit(
        train_df, {"letter": "Letter"}, drop_first=True
    )
    assert rows_of(drop_first_encoder.encode_strict(test_df)) == [
        (None, None, "Letter", None),
        ("a", [2], None, None),
        ("c", [1], None, None),
        ("z", None, "Letter", "z"),
    ]
    with pytest.raises(SparkRuntimeException, match="Unseen value 'z' of Letter"):
        drop_first_encoder.encode_strict(test_df.dropna(), fail=True).collect()


@pytest.mark.parametrize("categories", [3, 50])
def test_dense_encoding_with_small_and_large_vocabularies(spark, categories):
    df = spark.range(60).selectExpr("id", "id % 2 AS parity")
    encoder = OneHotEncoder.fit(
        df.filter(col("id") < categories), {"id": "Id", "parity": "Odd"}
    )
    assert rows_of(encoder.encode(df).select("id", encoder.dense())) == [
        (n, [*(n == slot for slot in range(categories)), 1 - n % 2, n % 2])
        for n in range(60)
    ]


def test_threshold_encoder_reserves_a_code_for_missing_values(spark):
    values_df = create_small_df(
        spark, enumerate([None, math.nan, -9.0, 1.0, 1.5, 7.0]), "n int, x double"
    )
    encoded_df = ThresholdEncoder({"x": [1.0, 2.0]}).encode(values_df)
    assert [row[CODES] for row in sorted(encoded_df.collect())] == [
        [0],
        [0],
        [1],
        [1],
        [2],
        [3],
    ]


@pytest.mark.parametrize("count", [0, 1, 7, 8, 21])
def test_threshold_encoder_counts_bin_edges_below_each_value(spark, count):
    encoded_df = ThresholdEncoder({"id": range(0, 2 * count, 2)}).encode(
        spark.range(-1, 45)
    )
    expected = [(x, [1 + sum(2 * n < x for n in range(count))]) for x in range(-1, 45)]
    assert rows_of(encoded_df) == expected


def test_feature_matrices_disambiguate_colliding_indicator_names(
    spark, people, tmp_path
):
    write_feature_matrices(people.withColumn("survived", lit(1)), people, str(tmp_path))
    vocabulary = read_table(spark, tmp_path, "vocabulary").orderBy("slot").collect()
    column_names = [row.column_name for row in vocabulary]
    assert read_table(spark, tmp_path, "train").columns == [
        "passenger_id",
        "survived",
        *column_names,
    ]
    assert read_table(spark, tmp_path, "test").columns == [
        "passenger_id",
        *column_names,
    ]
    assert all(row.column_name.startswith(row.indicator) for row in vocabulary)
    assert column_names[:5] == [
        "Pclass_-1",
        "Pclass_1",
        "Pclass_2",
        "Pclass_3",
        "Pclass_11",
    ]
