"""Tests for classifiers on a small non-passenger dataset, in broadcast and partitioned layouts."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_equal
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr, transform

from foldwise.models import gini_trees, subtrees, tree_ensemble
from foldwise.models.base import Fit
from foldwise.models.bayes import NaiveBayes
from foldwise.models.blocks import BroadcastTable, DistributedBlocks, PartitionedTable
from foldwise.models.boosting import (
    GradientBoosting,
    RegularizedBoosting,
    early_stopping,
)
from foldwise.models.estimator import CategoricalEstimator
from foldwise.models.forest import RandomForest, _bootstrap_bucket
from foldwise.models.knn import NearestNeighbours
from foldwise.models.logistic import LogisticRegression
from foldwise.models.stacking import FoldClasses
from foldwise.models.store import resume_search, load_model, save_model, load_scores
from foldwise.models.training_set import COUNTS, TrainingSet
from foldwise.models.tuning import (
    CandidateResult,
    Search,
    cross_validate,
    grid_candidates,
)
from foldwise.operators.encoding import ThresholdEncoder
from foldwise.sources.tables import create_small_df
from tests import brute_force
from tests.support import rows_of, spark_settings

FEATURES = {"colour": "Colour", "size": "Size", "shape": "Shape"}
N_FOLDS = 3
ONE_FULL_TREE = RandomForest(n_estimators=1, max_features=99, bootstrap=False)


@pytest.fixture(scope="module")
def things(spark):
    rng, rows = np.random.default_rng(5), []
    for row_id in range(400):
        colour = ["red", "green", "blue", None][rng.choice(4, p=[0.5, 0.3, 0.18, 0.02])]
        size = int(rng.geometric(0.5))
        shape = "ox"[rng.integers(2)]
        positive_prob = (
            0.85 if (colour == "red") != (shape == "x") else 0.1 + 0.05 * size
        )
        rows.append((row_id, int(rng.random() < positive_prob), colour, size, shape))
    return create_small_df(
        spark, rows, "id long, y long, colour string, size long, shape string"
    )


def create_training_set(df) -> TrainingSet:
    return TrainingSet.one_hot(df, FEATURES, "id", "y", col("id") % N_FOLDS, N_FOLDS)


@pytest.fixture(scope="module")
def training(things):
    training = create_training_set(things)
    assert isinstance(training.table, BroadcastTable)
    return training


@pytest.fixture(scope="module")
def partitioned(training):
    partitioned = replace(training, block_entries=400, bucket_patterns=16)
    assert isinstance(partitioned.table, PartitionedTable)
    return partitioned


@pytest.fixture(scope="module", params=["training", "partitioned"])
def either(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def dense(training):
    rows = sorted(training.rows.select("id", training.encoder.dense(), "y").collect())
    return np.array([row[1] for row in rows]), np.array([row.y for row in rows])


def probabilities(model, df) -> list[float]:
    return [row.probability for row in model.transform(df).orderBy("id").collect()]


def test_logistic_regression(either, dense):
    x, y = dense
    train_mask = np.arange(len(y)) % N_FOLDS != 1
    model = LogisticRegression(c=30, class_weight="balanced").fit(either, held_out=1)
    expected = brute_force.fit_logistic_regression(
        x[train_mask], y[train_mask], 30, "balanced"
    )
    assert_allclose(model.weights[0], expected, atol=1e-7)


def test_logistic_regression_converges_on_a_trillion_rows(training, dense):
    scaled_counts = {
        name: transform(name, lambda count: count * 2_500_000_000) for name in COUNTS
    }
    scaled_set = replace(
        training, patterns=training.patterns.withColumns(scaled_counts)
    )
    x, y = dense
    margins = brute_force.predict_linear_margins(
        np.array(LogisticRegression().fit(scaled_set).weights[0]), x
    )
    assert_allclose(x.T @ (brute_force.sigmoid(margins) - y), 0, atol=1e-6)


def test_gradient_boosting(either, things, dense):
    x, y = dense
    expected, splits = brute_force.gradient_boosting(
        x, y, x, 12, 0.3, 3, min_samples_split=30
    )
    model = GradientBoosting(0.3, 12, max_depth=3, min_samples_split=30).fit(either)
    assert_allclose(probabilities(model, things), expected, atol=1e-9)
    assert_allclose(
        list(model.importances().values()), brute_force.importances(splits, x.shape[1])
    )


def test_regularized_boosting_with_all_penalties(either, things, dense):
    x, y = dense
    expected, _ = brute_force.regularized_boosting(
        x, y, x, 3, 0.3, 4, 2, gamma=0.5, alpha=0.7
    )
    classifier = RegularizedBoosting(
        0.3, 3, 4, min_child_weight=2, gamma=0.5, reg_alpha=0.7
    )
    assert_allclose(probabilities(classifier.fit(either), things), expected, atol=1e-9)


@pytest.mark.parametrize(
    "limits", [{}, {"min_samples_split": 25, "min_samples_leaf": 4}]
)
def test_forest_without_sampling_matches_single_gini_tree(
    either, things, dense, limits
):
    x, y = dense
    expected, splits = brute_force.fit_predict_gini_tree(x, y, x, **limits)
    model = replace(ONE_FULL_TREE, **limits).fit(either)
    assert_allclose(probabilities(model, things), expected, atol=1e-12)
    importances = list(model.importances().values())
    assert_allclose(importances, brute_force.importances(splits, x.shape[1]), atol=1e-9)


def test_batching_wide_levels_and_large_ensembles_preserves_predictions(
    training, things, monkeypatch
):
    forest = RandomForest(n_estimators=20)
    expected = probabilities(forest.fit(training), things)
    monkeypatch.setattr(gini_trees, "HISTOGRAM_ENTRIES", 100)
    monkeypatch.setattr(tree_ensemble, "BROADCAST_NODES", 300)
    assert_allclose(probabilities(forest.fit(training), things), expected)


@pytest.mark.parametrize(
    "classifier",
    [
        RandomForest(n_estimators=30, max_depth=4),
        GradientBoosting(0.5, 3, max_features=4, subsample=0.7),
        RegularizedBoosting(0.5, 3, colsample_bytree=0.8, subsample=0.7),
    ],
    ids=lambda classifier: type(classifier).__name__,
)
def test_cross_validation_score_matches_standalone_fit(either, things, classifier):
    candidates = [
        replace(classifier, n_estimators=2),
        classifier,
        replace(classifier, seed=1),
    ]
    score = cross_validate(either, candidates).results[1].scores[2]
    predictions_df = classifier.fit(either, held_out=2).transform(
        things.filter(f"id % {N_FOLDS} = 2")
    )
    assert score == pytest.approx(
        predictions_df.selectExpr("avg(int(predicted = y))").first()[0]
    )
    assert score > 0.6


def test_forest_in_ml_pipeline_matches_mllib_accuracy(training, things):
    evaluate_accuracy = MulticlassClassificationEvaluator(
        labelCol="y", metricName="accuracy"
    ).evaluate
    stage = CategoricalEstimator(
        RandomForest(), "id", inputCols=list(FEATURES), labelCol="y"
    )
    pipeline_accuracy = evaluate_accuracy(
        Pipeline(stages=[stage]).fit(things).transform(things)
    )
    features_df = training.rows.withColumn(
        "features", array_to_vector(training.encoder.dense())
    )
    mllib_model = RandomForestClassifier(
        labelCol="y", numTrees=100, maxDepth=12, seed=1
    ).fit(features_df)
    assert pipeline_accuracy == pytest.approx(
        evaluate_accuracy(mllib_model.transform(features_df)), abs=0.02
    )


def test_fitted_pipeline_save_load_round_trip(things, tmp_path):
    column_params = {
        "inputCols": list(FEATURES),
        "labelCol": "y",
        "predictionCol": "guess",
    }
    fitted = Pipeline(
        stages=[CategoricalEstimator(RandomForest(5), "id", **column_params)]
    ).fit(things)
    fitted.save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))
    assert sorted(loaded.transform(things).collect()) == sorted(
        fitted.transform(things).collect()
    )
    assert "guess" in loaded.transform(things).columns


@pytest.mark.parametrize(
    "classifier",
    [
        RandomForest(n_estimators=150, max_depth=3),
        GradientBoosting(0.3, 3, max_depth=2, max_features=4, subsample=0.6),
        RegularizedBoosting(0.3, 3, max_depth=2, colsample_bytree=0.7, subsample=0.6),
    ],
    ids=lambda classifier: type(classifier).__name__,
)
def test_seeded_fit_is_independent_of_layout_and_arrow_batch_size(
    spark, training, things, classifier
):
    bucketed = replace(training, bucket_patterns=6)
    expected = probabilities(classifier.fit(bucketed, held_out=1), things)
    for n_partitions, batch_size in [(1, 7), (3, 7), (3, 10_000)]:
        with spark_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            model = classifier.fit(bucketed.partitioned(n_partitions), held_out=1)
        assert_allclose(probabilities(model, things), expected, atol=1e-12)


@pytest.fixture
def passes(monkeypatch) -> list:
    """Spy on DistributedBlocks.total, recording one entry per aggregation of a partitioned table."""
    calls = []
    original_total = DistributedBlocks.total
    monkeypatch.setattr(
        DistributedBlocks,
        "total",
        lambda *args: calls.append(1) or original_total(*args),
    )
    return calls


def test_forest_fit_many_shares_passes_and_matches_individual_fits(training, passes):
    forests = [
        RandomForest(7, max_depth=2),
        RandomForest(9, max_features=5, min_samples_leaf=20, max_depth=4, seed=3),
        RandomForest(5, min_samples_split=90, bootstrap=False, max_depth=3),
    ]
    fits = [Fit(forest, fold) for forest in forests for fold in (0, 2)]
    bucketed = replace(training, bucket_patterns=6)

    def predict_probabilities(model) -> np.ndarray:
        rows = model.predict(training.rows).select("id", "probabilities").collect()
        return np.array([row.probabilities for row in sorted(rows)])

    batched_probs = predict_probabilities(
        RandomForest.fit_many(bucketed.partitioned(3), fits)
    )
    assert len(passes) == 1 + 4
    individual_probs = [
        predict_probabilities(forest.fit(bucketed, fold)) for forest, fold in fits
    ]
    assert_allclose(batched_probs, np.hstack(individual_probs), atol=1e-12)
    scores = (
        RandomForest.held_out_accuracy(t, fits)
        for t in (bucketed, bucketed.partitioned(3))
    )
    assert_allclose(*map(rows_of, scores))


@pytest.mark.parametrize("bud_rows", [400, 90])
def test_task_local_subtree_training_builds_same_trees_in_fewer_passes(
    training, passes, monkeypatch, bud_rows
):
    forests = [
        RandomForest(6),
        RandomForest(4),
        RandomForest(5, max_depth=4, min_samples_leaf=3),
    ]
    fits = [Fit(forest, fold) for forest in forests for fold in (0, 1)]
    broadcast_set = replace(training, bucket_patterns=6)
    partitioned_set = broadcast_set.partitioned(3)

    def fit_trees(training_set: TrainingSet) -> list:
        passes.clear()
        return sorted(RandomForest.fit_many(training_set, fits).trees.collect())

    expected = fit_trees(broadcast_set)
    assert_equal(fit_trees(partitioned_set), expected)
    baseline_pass_count = len(passes)
    monkeypatch.setattr(subtrees, "WIDE_LEVEL", 50)
    monkeypatch.setattr(subtrees, "BUD_ROWS", bud_rows)
    assert_equal(fit_trees(partitioned_set), expected)
    assert len(passes) < baseline_pass_count
    assert_allclose(
        *(
            rows_of(RandomForest.held_out_accuracy(t, fits))
            for t in (broadcast_set, partitioned_set)
        )
    )


def test_bootstrap_samples_match_table_size_and_vary_across_buckets():
    buckets = [np.array(counts) for counts in ([5, 1], [30], [2, 2, 60])]
    offsets = np.cumsum([0, *map(sum, buckets)])
    draws = [
        [
            _bootstrap_bucket(bucket, offsets, bucket_idx, 42, sample_idx)
            for bucket_idx, bucket in enumerate(buckets)
        ]
        for sample_idx in range(200)
    ]
    samples = np.block(draws)
    sampling_probs = np.concatenate(buckets) / 100
    assert set(samples.sum(axis=1)) == {100}
    assert_allclose(samples.mean(axis=0), 100 * sampling_probs, rtol=0.06)
    assert_allclose(
        samples.var(axis=0), 100 * sampling_probs * (1 - sampling_probs), rtol=0.1
    )


def test_seeded_fit_is_independent_of_input_partitioning(training, things):
    forest = RandomForest(n_estimators=10)
    repartitioned_set = create_training_set(things.repartition(7, "size"))
    expected = probabilities(forest.fit(training), things)
    assert probabilities(forest.fit(repartitioned_set), things) == expected
    assert probabilities(replace(forest, seed=1).fit(training), things) != expected


def test_early_stopping_history_matches_brute_force_auc(either, dense):
    x, y = dense
    folds, expected = np.arange(len(y)) % N_FOLDS, []
    for n_rounds in range(1, 9):
        fold_aucs = []
        for fold in range(N_FOLDS):
            train_mask = folds != fold
            scores, _ = brute_force.regularized_boosting(
                x[train_mask], y[train_mask], x, n_rounds, 0.9, depth=2
            )
            fold_aucs.append(
                [
                    brute_force.roc_auc(scores[mask], y[mask])
                    for mask in (train_mask, ~train_mask)
                ]
            )
        expected.append(
            [
                n_rounds,
                *np.c_[np.mean(fold_aucs, axis=0), np.std(fold_aucs, axis=0)].ravel(),
            ]
        )
        if len(expected) > 1 and expected[-1][3] <= expected[-2][3]:
            break
    assert len(expected) < 8
    history = early_stopping(
        either, RegularizedBoosting(0.9, 8, max_depth=2), patience=1
    )
    assert_allclose(rows_of(history), expected[:-1], atol=1e-9)


def test_threshold_trees_learn_split_direction_for_missing_values(spark):
    df = spark.range(300).selectExpr("id", "if(id % 10 = 0, NULL, id) AS x")
    for missing_label in (0, 1):
        labelled_df = df.withColumn(
            "y", expr(f"coalesce(int(x > 150), {missing_label})")
        )
        encoder = ThresholdEncoder({"x": [50, 150, 250]})
        training = TrainingSet.encoded_by(labelled_df, encoder, "id", "y")
        stump = replace(ONE_FULL_TREE, max_depth=1).fit(training)
        assert stump.transform(labelled_df).filter("predicted <> y").isEmpty()


def test_distance_weighted_knn_prioritizes_exact_matches(spark):
    df = create_small_df(
        spark, [(1, 1, "a"), (2, 0, "b"), (3, 0, "b")], "id long, y long, f string"
    )
    training = TrainingSet.one_hot(df, {"f": "F"}, "id", "y")
    fits = [
        Fit(NearestNeighbours(weights=weights)) for weights in ("uniform", "distance")
    ]
    query_df = training.encoder.encode(df.filter("id = 1"))
    assert NearestNeighbours.fit_many(training, fits).predict(
        query_df
    ).first().classes == [0, 1]


@pytest.mark.parametrize("label", [0, 1])
def test_class_absent_from_training_is_never_predicted(things, label):
    training = create_training_set(things.filter(col("y") == label))
    for classifier in (
        NaiveBayes(),
        LogisticRegression(),
        RandomForest(5),
        GradientBoosting(),
    ):
        predictions_df = classifier.fit(training).transform(things).select("predicted")
        assert rows_of(predictions_df.distinct()) == [(label,)]


def test_non_binary_labels_are_rejected(things):
    with pytest.raises(SparkRuntimeException, match="label of 0 or 1"):
        create_training_set(things.withColumn("y", col("y") + 1))


def test_out_of_fold_predictions_have_no_label_leakage(training, things):
    classifiers = {
        "forest": RandomForest(20),
        "knn": NearestNeighbours(),
        "bayes": NaiveBayes(),
    }
    flipped_set = create_training_set(
        things.withColumn("y", expr(f"if(id % {N_FOLDS} = 0, 1 - y, y)"))
    )

    def predict_fold_zero(training_set: TrainingSet) -> list[tuple]:
        oof_df = FoldClasses.of_classifiers(
            training_set, classifiers, training_set.patterns
        ).training_rows(training_set)
        return rows_of(oof_df.filter("fold = 0").drop("y"))

    assert predict_fold_zero(training) == predict_fold_zero(flipped_set)


def test_search_breaks_ties_by_candidate_order():
    scores = [(0.8, 0.8), (0.1 + 0.7, 1.0), (0.9, 0.9)]
    search = Search(
        [
            CandidateResult(NaiveBayes(alpha), fold_scores)
            for alpha, fold_scores in enumerate(scores, start=1)
        ]
    )
    assert (search.ranks, search.best_no) == ([3, 1, 1], 1)
    assert search.best.deviation == pytest.approx(0.1)


@pytest.mark.parametrize(
    "classifier",
    [NaiveBayes(), RandomForest(5), NearestNeighbours(weights="distance")],
    ids=["linear", "trees", "neighbours"],
)
def test_model_save_load_round_trip(spark, training, things, tmp_path, classifier):
    model = classifier.fit(training)
    model_dir = str(tmp_path / "model")
    save_model(spark, model, model_dir)
    assert probabilities(load_model(spark, model_dir), things) == probabilities(
        model, things
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, model_dir)


def test_interrupted_search_resumes_from_checkpoint(spark, training, tmp_path):
    candidates = grid_candidates(NaiveBayes(), {"alpha": [1, 9, 99, 999, 9999]})
    checkpoint_dir = str(tmp_path)
    assert resume_search(
        training, candidates, checkpoint_dir, budget=3, store_every=2
    ) == [0, 1, 2]
    # Simulate a crash while writing the next batch of scores.
    (tmp_path / "from-000003").mkdir()
    (tmp_path / "from-000003" / "part-0.parquet").write_text("cut off")
    assert resume_search(training, candidates, checkpoint_dir) == [3, 4]
    assert resume_search(training, candidates, checkpoint_dir) == []

    expected = [
        (candidate_idx, fold, score, 1 if candidate_idx < 3 else 2)
        for candidate_idx, result in enumerate(
            cross_validate(training, candidates).results
        )
        for fold, score in enumerate(result.scores)
    ]
    assert rows_of(load_scores(spark, checkpoint_dir).drop("settings")) == expected
    with pytest.raises(ValueError, match="another search"):
        resume_search(training, candidates[::-1], checkpoint_dir)
