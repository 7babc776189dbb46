"""Test raw numeric and categorical feature jobs against brute-force and accuracy baselines."""

import itertools

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from foldwise.models import blocks, boosting, residual_trees, subtrees, training_set
from foldwise.models.tree_ensemble import Series
from foldwise.models.trees import SplitConditions
from foldwise.operators.encoding import ThresholdEncoder
from foldwise.plans import preparation_sql, raw_columns
from foldwise.plans.passengers import FEATURES
from foldwise.plans.studies import Study
from foldwise.sources.tables import table_path
from tests import brute_force
from tests.support import read_submission


def open_study(output_dir, sample) -> Study:
    paths = (
        table_path(sample.data_dir, f"{name}_passengers") for name in ("train", "test")
    )
    return Study.open(sample.spark, *paths, str(output_dir))


def test_thresholds_are_exact_quantiles_regardless_of_partitioning(spark):
    df = spark.range(40_000).selectExpr("double(id) AS x", "nullif(id % 3, 2) AS flag")
    for partitioned_df in (df.coalesce(1), df.repartition(13)):
        edges = ThresholdEncoder.fit(partitioned_df, ["x", "flag"], bins=4).edges
        assert edges == {"x": [9999, 19_999, 29_999], "flag": [0, 1]}


@pytest.mark.parametrize(
    "query", [raw_columns.raw_column_boosting, raw_columns.raw_column_forest]
)
def test_models_meet_class_and_sex_baseline_without_broadcast(
    sample, query, monkeypatch
):
    monkeypatch.setattr(training_set, "BroadcastTable", None)
    passengers = sample.sql(
        "SELECT passenger_id, survived, concat(pclass, '/', coalesce(sex = 'female', false))"
        " AS cell FROM train_passengers"
    )
    train = passengers[~sample.held_out[4]]
    holdout = passengers[sample.held_out[4]]
    baseline = holdout.cell.map(train.groupby("cell").survived.mean()).fillna(
        train.survived.mean()
    )

    result = sample.run(query)
    labels = holdout.survived.to_numpy()
    assert result.survived.equals(holdout.survived)
    assert result.probability.between(0, 1, inclusive="neither").all()
    assert (result.predicted == (result.probability > 0.5)).all()
    auc = brute_force.roc_auc(result.probability.to_numpy(), labels)
    assert auc >= brute_force.roc_auc(baseline.to_numpy(), labels)


def test_distributed_deep_forest_matches_single_task_training(sample, monkeypatch):
    monkeypatch.setattr(subtrees, "WIDE_LEVEL", 500)
    result = sample.run(raw_columns.raw_column_deep_forest)
    monkeypatch.setattr(
        training_set.TrainingSet, "partitioned", lambda training: training
    )
    expected = raw_columns.raw_column_deep_forest(
        sample.spark, sample.data_dir
    ).toArrow()
    assert_allclose(
        result.probability, expected.sort_by("passenger_id")["probability"], atol=1e-12
    )
    assert (
        brute_force.roc_auc(result.probability.to_numpy(), result.survived.to_numpy())
        > 0.7
    )


def test_boosting_search_runs_on_partitioned_table(larger, monkeypatch):
    monkeypatch.setattr(training_set, "BroadcastTable", None)
    search = larger.run(raw_columns.raw_column_search).sort_values("candidate_no")
    params = search[["max_depth", "min_child_weight", "subsample"]].itertuples(
        index=False
    )
    assert list(params) == list(itertools.product([2, 3, 4], [1, 10], [0.7, 1]))
    assert search.mean_score.max() >= larger.bounds.lookup_accuracy.mean() - 0.03


def test_forest_search_runs_on_partitioned_table(larger, monkeypatch):
    monkeypatch.setattr(training_set, "BroadcastTable", None)
    search = larger.run(raw_columns.raw_column_forest_search).sort_values(
        "candidate_no"
    )
    params = search[["max_depth", "max_features", "min_samples_leaf"]].itertuples(
        index=False
    )
    assert list(params) == list(itertools.product([4, 7], [2, 4], [1, 20]))
    assert search.mean_score.max() >= larger.bounds.lookup_accuracy.mean() - 0.03


def test_numeric_study_submits_best_cross_validated_model(sample, tmp_path):
    result = (
        raw_columns.tune_on_numeric_features(open_study(tmp_path, sample))
        .toArrow()
        .to_pandas()
    )
    result = result.set_index("passenger_id").sort_index()
    train, test = (result[result.dataset == name] for name in ("train", "test"))
    assert np.array_equal(
        train[["fold", "survived"]], sample.train[["fold", "survived"]]
    )
    accuracy = (train.predicted == train.survived).groupby(train.fold).mean().mean()
    assert_allclose(result.cv_accuracy, accuracy)
    assert accuracy >= sample.bounds.lookup_accuracy.mean() - 0.05
    assert sample.share_of_clear_outcomes(test.predicted) >= 0.9
    assert (result.predicted == (result.probability > 0.5)).all()

    expected_rows = test.predicted.reset_index().values.tolist()
    assert (
        read_submission(tmp_path / "submissions/model=regularized.csv") == expected_rows
    )
    history = pd.read_parquet(tmp_path / "reports/regularized_early_stopping.parquet")
    assert set(result.n_estimators) == {len(history)}
    assert len(pd.read_parquet(tmp_path / "reports/search_results.parquet")) == 37


def test_numeric_study_discretizes_features_into_32_bins(sample, tmp_path, monkeypatch):
    def raise_with_bin_edges(training):
        raise InterruptedError(training.encoder.edges)

    monkeypatch.setattr(raw_columns, "tune_regularized", raise_with_bin_edges)
    study = open_study(tmp_path, sample)
    with pytest.raises(InterruptedError) as exc_info:
        raw_columns.tune_on_numeric_features(study)
    numeric_df = raw_columns.select_numeric_features(study.train)
    assert (
        exc_info.value.args[0]
        == ThresholdEncoder.fit(numeric_df, raw_columns.NUMERIC_FEATURES, 32).edges
    )


@pytest.fixture(scope="module")
def many_patterns(spark):
    feature_exprs = [
        f"pmod(hash(id, {size}), {size}) AS x{size}" for size in (3, 5, 29, 31)
    ]
    df = spark.range(12_000).selectExpr("id", *feature_exprs)
    df = df.selectExpr("*", "int(pmod(hash(id), 90) < x29 + x31 + 9 * x3) AS y")
    encoder = ThresholdEncoder(
        {f"x{size}": list(range(size - 1)) for size in (3, 5, 29, 31)}
    )
    return training_set.TrainingSet.encoded_by(df, encoder, "id", "y", df.id % 5)


def test_early_stopping_on_many_patterns_runs_one_task_per_fold(
    many_patterns, monkeypatch
):
    task_counts = []
    original_run = blocks.BroadcastTable.run

    def spy_run(table, work, batches, schema):
        task_counts.append(len(batches))
        return original_run(table, work, batches, schema)

    monkeypatch.setattr(blocks.BroadcastTable, "run", spy_run)
    model = boosting.RegularizedBoosting(0.5, 40, subsample=0.8, colsample_bytree=0.8)
    parallel_history = boosting.early_stopping(
        many_patterns, model, patience=3
    ).collect()
    assert set(task_counts) == {5} and 6 < len(parallel_history) < 37
    monkeypatch.setattr(boosting, "_PAIRS_WORTH_A_TASK", 10**9)
    single_task_history = boosting.early_stopping(
        many_patterns, model, patience=3
    ).collect()
    assert_allclose(sorted(parallel_history), sorted(single_task_history), atol=1e-12)


def test_feature_bundling_does_not_change_margins(many_patterns, monkeypatch):
    patterns = many_patterns.patterns.selectExpr("*", "0 AS bucket").toArrow()
    model = boosting.RegularizedBoosting(0.3, max_depth=5, subsample=0.8)

    def compute_margins(expect_bundles: bool) -> np.ndarray:
        block = blocks.Block(patterns)
        batch = [Series(model, n, {n: 5}) for n in range(3)]
        list(
            model.grow(
                blocks.LocalBlocks(block, 1),
                SplitConditions(many_patterns.encoder),
                batch,
            )
        )
        assert bool(block.growth.bundles) == expect_bundles
        return block.scores

    bundled_margins = compute_margins(True)
    monkeypatch.setattr(residual_trees, "_BUNDLED_PATTERNS", 10**9)
    assert_allclose(bundled_margins, compute_margins(False), atol=1e-12)


def test_categorical_study_matches_dense_fit(sample, tmp_path):
    raw_sql = "SELECT passenger_id, ticket, cabin, embarked FROM {}_passengers"
    features = sample.sql(preparation_sql.FEATURES_SENTINEL)
    train, test = (
        pd.get_dummies(
            features[features.dataset == name][list(FEATURES)]
            .astype(object)
            .join(sample.sql(raw_sql.format(name)))
        )
        for name in ("train", "test")
    )
    x_test = test.reindex(columns=train.columns, fill_value=False).to_numpy(float)
    weights = brute_force.fit_logistic_regression(
        train.to_numpy(float), sample.y, 1, "none"
    )

    scored_df = raw_columns.fit_on_categorical_features(open_study(tmp_path, sample))
    result = scored_df.toArrow().sort_by("passenger_id")
    expected = brute_force.sigmoid(brute_force.predict_linear_margins(weights, x_test))
    assert_allclose(result["probability"], expected, rtol=1e-5)
    assert np.array_equal(result["unseen_features"], 9 - x_test.sum(axis=1))
    assert set(result["indicators"].to_pylist()) == {train.shape[1]}
    _, predictions = zip(*read_submission(tmp_path / "submissions/model=logistic.csv"))
    assert np.array_equal(predictions, expected > 0.5)
    report = pd.read_parquet(tmp_path / "reports/coefficients.parquet").sort_values(
        "slot"
    )
    assert_allclose(report.coefficient, weights, atol=1e-5)


def test_saved_knn_model_matches_brute_force_search(tables):
    columns = "pclass, age, sibsp, parch, fare, coalesce(sex = 'female', false)"
    train, test = (
        tables.sql(f"SELECT passenger_id, {columns} FROM {name}_passengers")
        .fillna({"fare": -0.5})
        .fillna(-1)
        for name in ("train", "test")
    )
    sq_dists = ((test.to_numpy(float)[:, None] - train.to_numpy(float)) ** 2).sum(
        axis=2
    )
    nearest = sq_dists.round(6).argsort(kind="stable")[:, :9]
    result = tables.run(raw_columns.vector_knn_predict)
    assert np.array_equal(
        np.stack(result.neighbour_ids), train.index.to_numpy()[nearest]
    )
    assert_allclose(
        result.last_distance**2, np.take_along_axis(sq_dists, nearest, axis=1)[:, -1]
    )
    assert np.array_equal(result.survived, tables.y[nearest].sum(axis=1) >= 5)
