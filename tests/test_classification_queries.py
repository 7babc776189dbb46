"""Test the untuned classifiers on the sample tables against brute-force results and accuracy bounds."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from foldwise.plans import classification, preparation_sql, stacking, stacking_sql
from tests import brute_force
from tests.sample import matrix


def test_logistic_coefficients_minimise_the_objective(sample):
    result = sample.run(classification.logistic_coefficients)
    coefficients = result.set_index(["class_weight", "indicator"]).coefficient
    for class_weight in ("none", "balanced"):
        expected = brute_force.fit_logistic_regression(
            sample.x, sample.y, 1, class_weight
        )
        actual = coefficients[class_weight][[*sample.indicators, "intercept"]]
        assert_allclose(actual, expected, atol=1e-7)


def test_saved_model_predictions_match_reference(sample):
    weights = brute_force.fit_logistic_regression(sample.x, sample.y, 1, "none")
    expected = brute_force.sigmoid(
        brute_force.predict_linear_margins(weights, sample.x_test)
    )
    result = sample.run(classification.batch_predict)
    assert_allclose(result.probability, expected, atol=1e-7)
    assert (result.survived == (result.probability > 0.5)).all()


def test_variant_comparison_reports_full_and_drop_first_encodings(sample):
    train = sample.sql(preparation_sql.ONEHOT_DROP_FIRST)
    test = sample.sql(preparation_sql.ONEHOT_APPLY_STRICT).dropna(subset="features")
    weights = brute_force.fit_logistic_regression(
        matrix(train), train.survived.to_numpy(), 1, "none"
    )
    expected = brute_force.sigmoid(
        brute_force.predict_linear_margins(weights, matrix(test))
    )

    result = sample.run(classification.variant_comparison)
    accepted = result.loc[test.index]
    rejected = result.drop(test.index)
    assert_allclose(
        result.probability_full, sample.run(classification.batch_predict).probability
    )
    assert_allclose(accepted.probability_drop_first, expected, atol=1e-7)
    assert (
        accepted.differs == ((accepted.probability_full > 0.5) != (expected > 0.5))
    ).all()
    assert len(rejected) and rejected[["probability_drop_first", "differs"]].isna().all(
        axis=None
    )


@pytest.mark.parametrize(
    ("name", "query", "combine"),
    [
        ("gradient", classification.gradient_boosting_classify, np.sum),
        ("regularized", classification.regularized_boosting_classify, np.mean),
    ],
    ids=["gradient", "regularized"],
)
def test_boosting_matches_brute_force(sample, name, query, combine):
    fit_predict = getattr(brute_force, f"{name}_boosting")
    expected, splits = fit_predict(sample.x, sample.y, sample.x_test)
    result = sample.run(query)
    assert_allclose(result.probability, expected, atol=1e-9)
    assert (result.survived == (expected > 0.5)).all()
    importances = sample.run(classification.feature_importances).set_index("indicator")[
        name
    ]
    expected_importances = brute_force.importances(
        splits, len(sample.indicators), combine
    )
    assert_allclose(importances[sample.indicators], expected_importances, atol=1e-9)


def test_random_forest_learns_survival_rates(sample):
    result = sample.run(classification.random_forest_classify)
    clear_outcomes = sample.combinations("test").dropna(subset="clear_outcome")
    assert sample.share_of_clear_outcomes(result.survived) >= 0.95
    assert (
        result.probability[clear_outcomes.index] - clear_outcomes.survival_rate
    ).abs().mean() < 0.02
    assert result.probability.between(0, 1).all()
    assert (result.survived == (result.probability > 0.5)).all()
    importances = (
        sample.run(classification.feature_importances).set_index("indicator").forest
    )
    assert importances.min() >= 0 and importances.sum() == pytest.approx(1)
    assert importances.idxmax() in ("Sex_female", "Sex_male")


def test_cross_val_scores_are_consistent_with_stack_features(sample):
    scores = sample.run(classification.cross_val_scores).sort_values("fold")
    features = sample.run(stacking.stack_features)
    train, test = (features[features.dataset == name] for name in ("train", "test"))
    assert list(scores.passengers) == list(sample.bounds.passengers)
    for name in classification.UNTUNED_CLASSIFIERS:
        is_correct = (train[name] == train.survived).to_numpy()
        assert_allclose(
            scores[name],
            [is_correct[fold_mask].mean() for fold_mask in sample.held_out],
        )
    sample.assert_near_the_best_possible(scores.forest.mean(), slack=0.03)

    out_of_fold = sample.sql(stacking_sql.OUT_OF_FOLD_CLASSES)
    test_means = sample.sql(stacking_sql.MEAN_FOLD_CLASSES)
    for name in ("bayes", "knn"):
        assert_allclose(train[name], out_of_fold[out_of_fold.model == name].predicted)
        assert_allclose(
            test[name], test_means[test_means.model == name].mean_prediction
        )


@pytest.mark.parametrize("name", ["logistic", "gradient", "regularized"])
def test_stack_features_match_brute_force(sample, name):
    def fit_predict_proba(x, y, x_eval):
        if name != "logistic":
            return getattr(brute_force, f"{name}_boosting")(x, y, x_eval)[0]
        weights = brute_force.fit_logistic_regression(x, y, 1, "none")
        return brute_force.sigmoid(brute_force.predict_linear_margins(weights, x_eval))

    out_of_fold = np.zeros(len(sample.x))
    test_means = np.zeros(len(sample.x_test))
    for fold_mask in sample.held_out:
        x_eval = np.concatenate([sample.x[fold_mask], sample.x_test])
        predictions = (
            fit_predict_proba(sample.x[~fold_mask], sample.y[~fold_mask], x_eval) > 0.5
        )
        out_of_fold[fold_mask] = predictions[: fold_mask.sum()]
        test_means += predictions[fold_mask.sum() :] / 5
    features = sample.run(stacking.stack_features)
    assert_allclose(features[features.dataset == "train"][name], out_of_fold)
    assert_allclose(features[features.dataset == "test"][name], test_means)
