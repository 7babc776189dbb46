"""Test encoders and classifiers with high cardinality, many features and very deep trees."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from foldwise.models import blocks, elimination, logistic
from foldwise.models.base import Fit
from foldwise.models.bayes import NaiveBayes
from foldwise.models.boosting import GradientBoosting, RegularizedBoosting
from foldwise.models.forest import RandomForest
from foldwise.models.knn import NearestNeighbours
from foldwise.models.logistic import LogisticRegression
from foldwise.models.store import load_model, save_model
from foldwise.models.training_set import TrainingSet
from foldwise.operators import neighbours
from foldwise.operators.encoding import CODES, OneHotEncoder
from foldwise.sources.tables import create_small_df
from tests import brute_force
from tests.support import get_physical_plan, rows_of

N_ROWS, N_TAGS, N_FEATURES = 12_000, 10_000, 16


@pytest.fixture(scope="module")
def tagged(spark):
    """Return rows whose label equals `side`, except that the one frequent tag is always positive."""
    tag_expr = f"if(id < {N_TAGS}, id, 77) AS tag"
    df = spark.range(N_ROWS).selectExpr("id", tag_expr, "id % 2 AS side")
    return df.withColumn("y", expr("if(tag = 77, 1, side)"))


@pytest.fixture(scope="module")
def wide(tagged):
    return TrainingSet.one_hot(
        tagged, {"tag": "Tag", "side": "Side"}, "id", "y"
    ).partitioned(2)


@pytest.fixture(scope="module")
def many_features(spark):
    rng = np.random.default_rng(8)
    values = rng.choice(
        ["a", "b", "c", None], (300, N_FEATURES), p=[0.7, 0.15, 0.1, 0.05]
    )
    rows = [(n, int(rng.random() < 0.5), *row) for n, row in enumerate(values.tolist())]
    names = [f"f{i}" for i in range(N_FEATURES)]
    columns = ["id long", "y long", *(f"{name} string" for name in names)]
    df = create_small_df(spark, rows, ", ".join(columns))
    training = TrainingSet.one_hot(
        df, dict(zip(names, names)), "id", "y", col("id") % 5
    )
    _, x, y = zip(*rows_of(training.rows.select("id", training.encoder.dense(), "y")))
    return training, np.array(x), np.array(y)


def test_large_vocabulary_stays_distributed_and_sorts_numerically(spark, wide):
    assert not wide.encoder.features[0].is_listed
    names = [f"Tag_{tag}" for tag in range(N_TAGS)] + ["Side_0", "Side_1"]
    vocabulary_df = wide.encoder.vocabulary(spark)
    assert rows_of(vocabulary_df.select("slot", "indicator")) == list(enumerate(names))
    test_df = create_small_df(
        spark, [(-1, 1), (None, 5), (9999, 0)], "tag long, side long"
    )
    unknown_slot = N_TAGS + 2
    expected = [
        ([9999, N_TAGS],),
        ([unknown_slot, N_TAGS + 1],),
        ([unknown_slot, unknown_slot],),
    ]
    assert rows_of(wide.encoder.encode(test_df).select(CODES)) == expected


def test_strict_encoding_handles_large_string_vocabulary(spark):
    tags = sorted({"", " ", "É", "é", "😀", "�", *map(str, range(99))})
    df = create_small_df(spark, zip(tags), "tag string")
    encoder = OneHotEncoder.fit(df, {"tag": "Tag"}, drop_first=True)
    encoded_df = encoder.encode_strict(
        create_small_df(spark, zip([*tags, "new"]), "tag string")
    )
    vectors_by_tag = dict(encoded_df.select("tag", encoder.dense()).collect())
    assert vectors_by_tag.pop("new") is None
    assert [vectors_by_tag[tag] for tag in tags] == np.eye(len(tags))[:, 1:].tolist()


def test_logistic_regression_converges_on_high_cardinality_feature(tagged, wide):
    _, tag, side, y = np.array(rows_of(tagged)).T
    weights = np.array(LogisticRegression().fit(wide).weights[0])
    slots = np.array([tag, N_TAGS + side, np.full(N_ROWS, N_TAGS + 2)])
    residuals = brute_force.sigmoid(weights[slots].sum(axis=0)) - y
    assert_allclose(
        weights + np.bincount(slots.ravel(), np.tile(residuals, 3)), 0, atol=1e-5
    )


def test_high_cardinality_weights_stay_distributed(
    spark, tagged, wide, tmp_path, monkeypatch
):
    array_sizes = []
    original_array_sum = blocks.array_sum

    def spy_array_sum(df, terms, shape, partitions):
        array_sizes.append(np.prod(shape))
        return original_array_sum(df, terms, shape, partitions)

    monkeypatch.setattr(blocks, "array_sum", spy_array_sum)
    save_model(spark, LogisticRegression().fit(wide), str(tmp_path / "model"))
    assert max(array_sizes) < 100
    model = load_model(spark, tmp_path / "model")
    scored_df = model.transform(tagged)
    assert (
        len(get_physical_plan(scored_df)) < N_TAGS
        and scored_df.filter("predicted <> y").isEmpty()
    )
    assert (
        model.coefficient_table(spark).dropna(subset="indicator").count() == N_TAGS + 3
    )


def test_block_elimination_weights_match_joint_solver(spark, monkeypatch):
    df = spark.range(1_500).selectExpr(
        "id",
        "CASE id % 7 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id % 300 END AS tag",
        "nullif(pmod(hash(id), 70), 3) AS room",
        "id % 2 AS side",
        "int(pmod(hash(id, 1), 10) < 2 + id % 2 * 4) AS y",
    )
    features = {"room": "Room", "tag": "Tag", "side": "Side"}
    training = TrainingSet.one_hot(df, features, "id", "y", col("id") % 5)
    fits = [Fit(LogisticRegression()), Fit(LogisticRegression(5, "balanced"), 2)]
    joint_model = LogisticRegression.fit_many(training, fits)
    monkeypatch.setattr(logistic, "WIDE_FEATURE", 100)
    monkeypatch.setattr(elimination, "BLOCK_ROWS", 20)
    block_model = LogisticRegression.fit_many(training, fits)
    assert_allclose(block_model.weights, joint_model.weights, atol=1e-5)
    scored_dfs = (
        model.predict(training.rows).orderBy("id")
        for model in (block_model, joint_model)
    )
    assert_allclose(
        *(scored_df.select("probabilities").collect() for scored_df in scored_dfs),
        rtol=1e-4,
    )


@pytest.mark.parametrize(
    "classifier",
    [
        RandomForest(2, max_features=N_ROWS, max_depth=2),
        GradientBoosting(1.0, 2, max_depth=2),
        NaiveBayes(),
        NearestNeighbours(n_neighbors=1),
    ],
    ids=lambda classifier: type(classifier).__name__,
)
def test_saved_models_identify_the_predictive_category(
    spark, tagged, wide, tmp_path, classifier
):
    save_model(spark, classifier.fit(wide), str(tmp_path / "model"))
    assert (
        load_model(spark, tmp_path / "model")
        .transform(tagged)
        .filter("predicted <> y")
        .isEmpty()
    )


def test_knn_on_many_features_matches_brute_force(many_features, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_PATTERNS", 100)
    training, x, y = many_features
    model = NearestNeighbours.fit_many(
        training, [Fit(NearestNeighbours(), n) for n in (-1, 3)]
    )
    actual = rows_of(model.predict(training.rows).select("id", "probabilities"))
    distances = abs(x[:, None] - x).sum(axis=2)
    masked_distances = np.where(np.arange(len(y)) % 5 == 3, np.inf, distances)
    neighbour_indices = np.array([distances, masked_distances]).argsort(kind="stable")
    expected = y[neighbour_indices[..., :9]].mean(axis=2)
    assert_allclose([row[1] for row in actual], np.transpose(expected))


@pytest.mark.parametrize("depth", [12, 40])
def test_deep_boosted_trees_match_brute_force(many_features, depth):
    training, x, y = many_features
    expected, splits = brute_force.gradient_boosting(x, y, x, rounds=2, depth=depth)
    model = GradientBoosting(n_estimators=2, max_depth=depth).fit(training)
    actual = rows_of(model.score_rows(training.rows).select("id", "probability"))
    assert_allclose([row[1] for row in actual], expected, atol=1e-9)
    assert model.trees.agg(F.sum(size("questions"))).first()[0] <= 2 * len(splits) + 3


def test_restricted_training_set_matches_fit_on_feature_subset(many_features):
    training, x, y = many_features
    restricted = training.restricted(["f1", "f9"])
    columns = [
        slot
        for feature_index in (1, 9)
        for slot in training.encoder.slots[feature_index]
    ]
    boosting = replace(RegularizedBoosting(), n_estimators=3)
    expected, _ = brute_force.regularized_boosting(
        x[:, columns], y, x[:, columns], rounds=3
    )
    scored_df = boosting.fit(restricted).score_rows(restricted.rows)
    actual = rows_of(scored_df.select("id", "probability"))
    assert_allclose([row[1] for row in actual], expected, atol=1e-9)
