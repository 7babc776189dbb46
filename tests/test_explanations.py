"""Test the tuned models' feature weights, the drop-first study and the feature subset search."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from foldwise.models.forest import RandomForest
from foldwise.models.stacking import FoldClasses
from foldwise.plans import (
    classification,
    explanations,
    preparation,
    preparation_sql,
    stacking,
    tuning,
)
from foldwise.plans.passengers import load_drop_first_set, load_training_set
from tests import brute_force
from tests.sample import matrix

SCORE_COLUMNS = [f"score_{fold}" for fold in range(5)]
FOREST_PARAM_COLUMNS = [
    "n_estimators",
    "max_features",
    "min_samples_split",
    "min_samples_leaf",
]


def build_best_forest(search_results) -> RandomForest:
    best_candidate = search_results[search_results.is_best].iloc[0]
    return RandomForest(
        *map(int, best_candidate[FOREST_PARAM_COLUMNS]), bool(best_candidate.bootstrap)
    )


def reference_feature_importances(model) -> np.ndarray:
    """Compute a forest's feature importances from each tree's split gains, averaged over trees."""
    split_features = [split.subject for split in model.encoder.questions]
    splits_by_tree = [
        [
            (split_features[i], gain)
            for i, gain in zip(tree.questions, tree.gains)
            if i >= 0
        ]
        for tree in model.trees.collect()
    ]
    return np.mean(
        [
            brute_force.importances(splits, model.encoder.width)
            for splits in splits_by_tree
        ],
        axis=0,
    )


def test_drop_first_correlations_match_numpy(sample):
    names = load_drop_first_set(
        sample.spark, sample.data_dir, folds=False
    ).encoder.names
    result = sample.run(preparation.drop_first_correlation)
    corr_matrix = result.pivot(
        index="indicator_a", columns="indicator_b", values="r"
    ).loc[names, names]
    expected = np.corrcoef(matrix(sample.sql(preparation_sql.ONEHOT_DROP_FIRST)).T)
    assert len(result) == expected.size and set(names) < set(sample.indicators)
    assert_allclose(corr_matrix, expected, atol=1e-12)


def test_drop_first_search_results_match_brute_force(sample):
    result = sample.run(tuning.drop_first_search_results).sort_values("candidate_no")
    assert dict(result.model.value_counts()) == {"logistic": 200, "forest": 100}
    assert (result.c.isna() != result.bootstrap.isna()).all()
    for _, candidates in result.groupby("model"):
        mean_scores = candidates[SCORE_COLUMNS].mean(axis=1).round(12)
        assert list(candidates.score_rank) == list(
            mean_scores.rank(method="min", ascending=False)
        )
        assert list(candidates.candidate_no[candidates.is_best]) == [
            mean_scores.argmax()
        ]

    train = sample.sql(preparation_sql.ONEHOT_DROP_FIRST)
    x, y = matrix(train), train.survived.to_numpy()
    best_candidate = result.query("is_best and model == 'logistic'").iloc[0]
    stratified_folds = zip(
        *(np.array_split(np.flatnonzero(y == label), 5) for label in (0, 1))
    )
    for fold_indices, score in zip(
        map(np.concatenate, stratified_folds), best_candidate[SCORE_COLUMNS]
    ):
        train_split = np.delete(x, fold_indices, axis=0), np.delete(y, fold_indices)
        weights = brute_force.fit_logistic_regression(
            *train_split, best_candidate.c, best_candidate.class_weight
        )
        predictions = brute_force.predict_linear_margins(weights, x[fold_indices]) > 0
        assert score == pytest.approx((predictions == y[fold_indices]).mean())


def test_tuned_feature_weights_match_best_models_in_both_studies(sample):
    result = sample.run(explanations.tuned_feature_weights)
    drop_first_results = sample.run(tuning.drop_first_search_results)
    cases = {
        "eight_model": (
            load_training_set,
            preparation_sql.ONEHOT_FULL,
            sample.run(tuning.logistic_grid_search),
            sample.run(tuning.forest_random_search),
        ),
        "drop_first": (
            load_drop_first_set,
            preparation_sql.ONEHOT_DROP_FIRST,
            drop_first_results[drop_first_results.model == "logistic"],
            drop_first_results[drop_first_results.model == "forest"],
        ),
    }
    for study, (load_dataset, sql, logistic_search, forest_search) in cases.items():
        study_weights = result[result.study == study]
        train = sample.sql(sql)
        best_candidate = logistic_search.sort_values(
            ["score_rank", "candidate_no"]
        ).iloc[0]
        assert set(zip(study_weights.c, study_weights.class_weight)) == {
            (best_candidate.c, best_candidate.class_weight)
        }
        x, y = matrix(train), train.survived.to_numpy()
        expected = brute_force.fit_logistic_regression(
            x, y, best_candidate.c, best_candidate.class_weight
        )
        assert_allclose(study_weights.coefficient, expected, atol=1e-7)
        forest = build_best_forest(forest_search).fit(
            load_dataset(sample.spark, sample.data_dir)
        )
        assert list(study_weights.indicator) == [*forest.encoder.names, "intercept"]
        assert_allclose(
            study_weights.forest,
            [*reference_feature_importances(forest), np.nan],
            atol=1e-12,
        )

    importances = result.dropna(
        subset=["gradient", "regularized"], how="all"
    ).set_index("indicator")
    assert list(importances.index) == sample.indicators
    assert_allclose(importances[["gradient", "regularized"]].sum(), 1)
    assert (
        importances[["forest", "gradient"]].filter(like="Sex_", axis=0).sum().min()
        >= 0.25
    )
    assert (
        importances[["forest", "gradient"]][sample.x.mean(axis=0) < 0.01].sum().max()
        <= 0.1
    )


def test_stack_importances_match_best_forest_gain_importances(sample):
    training_set = load_training_set(sample.spark, sample.data_dir)
    fold_predictions = FoldClasses.of_classifiers(
        training_set, classification.UNTUNED_CLASSIFIERS, training_set.patterns
    )
    forest = build_best_forest(sample.run(stacking.stack_search)).fit(
        fold_predictions.second_level(training_set)
    )
    result = sample.run(stacking.stack_importances)
    assert_allclose(result.importance, reference_feature_importances(forest))


def test_feature_subset_scores_match_brute_force(sample):
    training_set = load_training_set(sample.spark, sample.data_dir).restricted(
        ["pclass", "sex"]
    )
    result = (
        explanations.score_feature_subsets(training_set)
        .toArrow()
        .to_pandas()
        .set_index("features")
    )
    assert result.feature_count.to_dict() == {"Pclass": 1, "Sex": 1, "Pclass+Sex": 2}
    for features, scores in result.iterrows():
        x = sample.x[
            :, [name.split("_")[0] in features.split("+") for name in sample.indicators]
        ]
        accuracies = []
        for fold_mask in sample.held_out:
            train_split = x[~fold_mask], sample.y[~fold_mask]
            weights = brute_force.fit_logistic_regression(*train_split, 1, "none")
            neighbour_indices = (
                abs(x[fold_mask][:, None] - train_split[0])
                .sum(axis=2)
                .argsort(kind="stable")[:, :9]
            )
            probabilities = [
                brute_force.sigmoid(
                    brute_force.predict_linear_margins(weights, x[fold_mask])
                ),
                brute_force.regularized_boosting(*train_split, x[fold_mask])[0],
                train_split[1][neighbour_indices].mean(axis=1),
            ]
            accuracies.append(
                ((np.array(probabilities) > 0.5) == sample.y[fold_mask]).mean(axis=1)
            )
        assert_allclose(
            scores[["logistic", "regularized", "knn"]], np.mean(accuracies, axis=0)
        )
