"""Test the full hyperparameter searches and their downstream jobs on the sample tables."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from foldwise.plans import (
    preparation_sql,
    stacking,
    studies,
    studies_sql,
    tuning,
    tuning_sql,
)
from foldwise.plans.classification import UNTUNED_CLASSIFIERS
from foldwise.streaming import jobs
from tests import brute_force
from tests.sample import matrix

SCORE_COLUMNS = [f"score_{fold}" for fold in range(5)]


def assert_best_is_marked(search: pd.DataFrame) -> pd.Series:
    search = search.sort_values("candidate_no")
    assert list(search.candidate_no) == list(range(len(search)))
    assert list(search.candidate_no[search.is_best]) == [
        search.mean_score.round(12).argmax()
    ]
    return search[search.is_best].iloc[0]


def assert_stages_inherit_best_params(
    result: pd.DataFrame, params: dict, grids: dict
) -> pd.Series:
    assert sorted(set(result.stage)) == list(grids)
    for stage, grid in grids.items():
        search = result[result.stage == stage].sort_values("candidate_no")
        expected = [
            {**params, **dict(zip(grid, row))}
            for row in itertools.product(*grid.values())
        ]
        assert search[list(expected[0])].to_dict("records") == expected
        best = assert_best_is_marked(search)
        params = expected[best.candidate_no]
    return best


def assert_sampled_forest_params(search: pd.DataFrame, n_features: int) -> None:
    assert len(search) == 100
    assert search.n_estimators.isin(range(50, 800, 5)).all()
    assert search.max_features.between(1, n_features).all()
    assert abs(search.max_features.mean() - math.sqrt(n_features)) < 1.2
    assert search.min_samples_split.min() == 2
    assert set(search.min_samples_leaf) == {1, 2, 3, 4}
    assert set(search.bootstrap) == {True, False}


def test_logistic_search_scores_match_brute_force(sample):
    search = sample.run(tuning.logistic_grid_search).sort_values("candidate_no")
    assert list(search.class_weight) == ["balanced", "none"] * 100
    assert search.c.is_monotonic_increasing and search.c.nunique() == 100
    assert search.c.between(0.01, 1).all()
    assert_allclose(search.mean_score, search[SCORE_COLUMNS].mean(axis=1))
    assert_allclose(search.sd_score, search[SCORE_COLUMNS].std(axis=1, ddof=0))
    ranks = search.mean_score.round(12).rank(method="min", ascending=False)
    assert list(search.score_rank) == list(ranks)
    for _, candidate in search.iloc[::33].iterrows():
        for holdout_mask, score in zip(sample.held_out, candidate[SCORE_COLUMNS]):
            x = sample.x[~holdout_mask]
            y = sample.y[~holdout_mask]
            weights = brute_force.fit_logistic_regression(
                x, y, candidate.c, candidate.class_weight
            )
            predictions = (
                brute_force.predict_linear_margins(weights, sample.x[holdout_mask]) > 0
            )
            assert score == pytest.approx(
                (predictions == sample.y[holdout_mask]).mean()
            )


def test_logistic_submission_refits_best_candidate(sample):
    search = sample.run(tuning.logistic_grid_search)
    best = search.sort_values(["score_rank", "candidate_no"]).iloc[0]
    result = sample.run(studies.submit_logistic)
    metadata = result[["c", "class_weight", "cv_accuracy"]].drop_duplicates()
    assert metadata.values.tolist() == [[best.c, best.class_weight, best.mean_score]]
    weights = brute_force.fit_logistic_regression(
        sample.x, sample.y, best.c, best.class_weight
    )
    assert (
        result.survived
        == (brute_force.predict_linear_margins(weights, sample.x_test) > 0)
    ).all()


def test_forest_search(sample):
    search = sample.run(tuning.forest_random_search)
    assert_sampled_forest_params(search, len(sample.indicators))
    best = assert_best_is_marked(search)
    sample.assert_near_the_best_possible(best.mean_score, slack=0.03)
    assert set(sample.run(studies.submit_random_forest).cv_accuracy) == {
        best.mean_score
    }


def test_gradient_boosting_search(sample):
    initial_params = {
        "max_depth": 3,
        "min_samples_split": 2,
        "subsample": 0.8,
        "max_features": math.isqrt(len(sample.indicators)),
    }
    learning_rates = [0.001, 0.0015, 0.002, 0.0025]
    grids = {
        1: {"learning_rate": learning_rates, "n_estimators": [1000, 1500, 2000, 2500]},
        2: {"max_depth": [1, 2, 3, 4], "min_samples_split": [2, 3, 4, 5]},
        3: {"max_features": [2, 3, 4, 5], "subsample": [0.4, 0.5, 0.6, 0.7]},
    }
    search = sample.run(tuning.gradient_boosting_staged_search)
    best = assert_stages_inherit_best_params(search, initial_params, grids)
    sample.assert_near_the_best_possible(best.mean_score, slack=0.03)
    assert set(sample.run(studies.submit_gradient_boosting).cv_accuracy) == {
        best.mean_score
    }


def test_early_stopping_history_ends_at_best_round(sample):
    history = sample.run(tuning.boosting_early_stop).sort_values("round_no")
    assert list(history.round_no) == list(range(1, len(history) + 1))
    *earlier_aucs, final_auc = history.valid_auc_mean
    assert all(auc < final_auc for auc in earlier_aucs)
    survival_rates = sample.combinations("train").survival_rate.to_numpy()
    assert final_auc == pytest.approx(
        brute_force.roc_auc(survival_rates, sample.y), abs=0.06
    )


def test_regularized_boosting_search(sample):
    initial_params = {
        "n_estimators": len(sample.run(tuning.boosting_early_stop)),
        "gamma": 0,
        "colsample_bytree": 0.8,
        "subsample": 0.8,
        "reg_alpha": 0,
    }
    search = sample.run(tuning.regularized_boosting_staged_search)
    gammas = search[search.stage == 3].sort_values("candidate_no").gamma
    fractions = [0.6, 0.7, 0.8, 0.9]
    assert (
        gammas.nunique() == 10
        and gammas.between(0.001, 1).all()
        and gammas.min() < 0.01
    )
    grids = {
        2: {"max_depth": [2, 3], "min_child_weight": [1, 2, 3]},
        3: {"gamma": gammas},
        4: {"colsample_bytree": fractions, "subsample": fractions},
        5: {"reg_alpha": [0, 0.001, 0.002, 0.003, 0.004]},
    }
    best = assert_stages_inherit_best_params(search, initial_params, grids)
    sample.assert_near_the_best_possible(best.mean_score, slack=0.05)
    assert set(sample.run(studies.submit_regularized_boosting).cv_accuracy) == {
        best.mean_score
    }


def test_meta_model_search_is_comparable_to_best_base_model(sample):
    search = sample.run(stacking.stack_search)
    assert_sampled_forest_params(search, len(UNTUNED_CLASSIFIERS))
    train = sample.run(stacking.stack_features).query("dataset == 'train'")
    best_base_score = max(
        (train[name] == train.survived).mean() for name in UNTUNED_CLASSIFIERS
    )
    assert assert_best_is_marked(search).mean_score >= best_base_score - 0.03
    assert search.mean_score.max() <= sample.bounds.ceiling_accuracy.mean()
    importances = sample.run(stacking.stack_importances)
    assert list(importances.model) == list(
        UNTUNED_CLASSIFIERS
    ) and importances.importance.sum() == pytest.approx(1)


def test_tuned_models_are_ranked_by_search_score(sample):
    models = sample.run(stacking.tuned_model_comparison).set_index("model")
    assert list(models.index) == [*UNTUNED_CLASSIFIERS, "stack"]
    ranks = models.mean_score.round(12).rank(method="min", ascending=False)
    assert list(models.score_rank) == list(ranks)
    assert (
        models[SCORE_COLUMNS] <= sample.bounds.ceiling_accuracy.to_numpy() + 1e-12
    ).all(axis=None)
    for name in ("forest", "gradient", "regularized", "stack"):
        sample.assert_near_the_best_possible(models.mean_score[name], slack=0.05)
    sql_by_model = {
        "bayes": tuning_sql.BAYES_SEARCH_RESULTS,
        "knn": tuning_sql.KNN_SEARCH_RESULTS,
    }
    for name, sql in sql_by_model.items():
        assert models.mean_score[name] == pytest.approx(
            sample.sql(sql).mean_score.max()
        )


def test_stacked_model_agrees_with_unanimous_base_models(sample):
    result = sample.run(studies.submit_stack)
    base_predictions = result[list(UNTUNED_CLASSIFIERS)]
    assert base_predictions.isin([0, 0.2, 0.4, 0.6, 0.8, 1]).all(axis=None)
    assert result.groupby(list(UNTUNED_CLASSIFIERS)).survived.nunique().max() == 1
    for label in (0, 1):
        assert set(result.survived[(base_predictions == label).all(axis=1)]) == {label}


@pytest.mark.parametrize(
    ("name", "query", "share"),
    [
        ("logistic", studies.submit_logistic, 0.9),
        ("forest", studies.submit_random_forest, 0.95),
        ("gradient", studies.submit_gradient_boosting, 0.95),
        ("regularized", studies.submit_regularized_boosting, 0.9),
        ("stack", studies.submit_stack, 0.95),
    ],
)
def test_study_matches_standalone_submissions(sample, name, query, share):
    predictions = sample.run(query).survived
    assert sample.share_of_clear_outcomes(predictions) >= share
    assert predictions.equals(sample.run(studies.eight_model_study)[name])


def test_study_takes_majority_vote_of_seven_models(sample):
    study = sample.run(studies.eight_model_study)
    assert study.bayes.equals(sample.sql(studies_sql.BAYES_SUBMISSION).survived)
    assert study.knn.equals(sample.sql(studies_sql.KNN_SUBMISSION).survived)
    assert (study.vote == (study.drop(columns="vote").sum(axis=1) >= 4)).all()


def test_study_meets_accuracy_thresholds_on_larger_dataset(larger):
    study = larger.run(studies.eight_model_study)
    thresholds = {
        "logistic": 0.9,
        "forest": 0.95,
        "gradient": 0.95,
        "regularized": 0.9,
        "stack": 0.95,
    }
    for name, threshold in thresholds.items():
        assert larger.share_of_clear_outcomes(study[name]) >= threshold


def test_saved_ensemble_streaming_predictions_match_batch_study(sample):
    assert sample.run(jobs.stream_stored_ensemble).equals(
        sample.run(studies.eight_model_study)
    )


def test_drop_first_study_does_not_score_rejected_passengers(sample):
    study = sample.run(studies.drop_first_study)
    train = sample.sql(preparation_sql.ONEHOT_DROP_FIRST)
    test = sample.sql(preparation_sql.ONEHOT_APPLY_STRICT)
    for rejected_mask in (study.refused, study.logistic.isna(), study.forest.isna()):
        assert rejected_mask.equals(test.features.isna())

    accepted = study[~study.refused]
    c = accepted.c.iloc[0]
    class_weight = accepted.class_weight.iloc[0]
    weights = brute_force.fit_logistic_regression(
        matrix(train), train.survived.to_numpy(), c, class_weight
    )
    margins = brute_force.predict_linear_margins(weights, matrix(test[~study.refused]))
    assert np.array_equal(accepted.logistic, margins > 0)
    assert sample.share_of_clear_outcomes(accepted.forest) >= 0.95
