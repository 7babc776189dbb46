"""Check that every SQL-expressible query returns the same rows and types as DuckDB."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from foldwise.operators.projection import MissingColumnsError
from foldwise.plans import (
    classification,
    classification_sql,
    exploration,
    exploration_sql,
    feature_steps,
    feature_steps_sql,
    preparation,
    preparation_sql,
    raw_files,
    raw_files_sql,
    saved_predictions,
    saved_predictions_sql,
    stacking,
    stacking_sql,
    studies,
    studies_sql,
    tuning,
    tuning_logs,
    tuning_logs_sql,
    tuning_sql,
    vectors,
    vectors_sql,
)
from foldwise.plans.passengers import SCHEMAS, CSV_HEADERS
from foldwise.sources.tables import read_table, write_tables
from foldwise.streaming import jobs, jobs_sql
from tests.support import assert_same_table, run_duckdb_query, get_executed_plans

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]

CASES = [
    (studies.submit_naive_bayes, studies_sql.BAYES_SUBMISSION),
    (studies.submit_knn, studies_sql.KNN_SUBMISSION),
    (raw_files.csv_to_submission, raw_files_sql.LINE_PREDICTIONS),
    (raw_files.csv_scan, raw_files_sql.TYPED_ROWS),
    (raw_files.csv_rejects, raw_files_sql.REJECTED_LINES),
    (raw_files.csv_infer_types, raw_files_sql.INFERRED_TYPES),
    (raw_files.csv_load_by_header, raw_files_sql.LINE_STATUSES),
    (raw_files.csv_read_inferred, raw_files_sql.INFERRED_VALUES),
    (exploration.exploration_report, exploration_sql.EXPLORATION_REPORT),
    (exploration.profile_table, exploration_sql.PROFILE_TABLE),
    (exploration.head_rows, exploration_sql.HEAD_ROWS),
    (exploration.fare_outliers, exploration_sql.FARE_OUTLIERS),
    (exploration.oldest_masters, exploration_sql.OLDEST_MASTERS),
    (exploration.survival_by_family_bin, exploration_sql.SURVIVAL_BY_FAMILY_BIN),
    (exploration.survival_by_ticket, exploration_sql.SURVIVAL_BY_TICKET),
    (exploration.fare_bin_counts, exploration_sql.FARE_BIN_COUNTS),
    (exploration.category_summary, exploration_sql.CATEGORY_SUMMARY),
    (exploration.feature_combinations, exploration_sql.FEATURE_COMBINATIONS),
    (exploration.tickets_seen_in_training, exploration_sql.TICKETS_SEEN_IN_TRAINING),
    (feature_steps.training_labels, feature_steps_sql.TRAINING_LABELS),
    (feature_steps.training_inputs, feature_steps_sql.TRAINING_INPUTS),
    (feature_steps.third_class_passengers, feature_steps_sql.THIRD_CLASS_PASSENGERS),
    (
        feature_steps.high_fare_third_class_women,
        feature_steps_sql.HIGH_FARE_THIRD_CLASS_WOMEN,
    ),
    (feature_steps.titled_boys, feature_steps_sql.MASTER_TITLE_PASSENGERS),
    (feature_steps.family_sizes, feature_steps_sql.FAMILY_SIZES),
    (feature_steps.name_flags, feature_steps_sql.NAME_FLAGS),
    (feature_steps.fare_flags, feature_steps_sql.FARE_FLAGS),
    (feature_steps.filled_values, feature_steps_sql.FILLED_VALUES),
    (feature_steps.binned_values, feature_steps_sql.BINNED_VALUES),
    (feature_steps.survival_by_family_size, feature_steps_sql.SURVIVAL_BY_FAMILY_SIZE),
    (preparation.prepare_matrices, preparation_sql.MATRIX_TOTALS),
    (preparation.features_sentinel, preparation_sql.FEATURES_SENTINEL),
    (preparation.features_mean, preparation_sql.FEATURES_MEAN),
    (preparation.fill_mean, preparation_sql.FILL_MEAN),
    (preparation.onehot_vocabulary, preparation_sql.ONEHOT_VOCABULARY),
    (preparation.onehot_full, preparation_sql.ONEHOT_FULL),
    (preparation.onehot_apply, preparation_sql.ONEHOT_APPLY),
    (preparation.onehot_drop_first, preparation_sql.ONEHOT_DROP_FIRST),
    (preparation.onehot_apply_strict, preparation_sql.ONEHOT_APPLY_STRICT),
    (preparation.correlation_matrix, preparation_sql.CORRELATION_MATRIX),
    (preparation.stratified_folds, preparation_sql.STRATIFIED_FOLDS),
    (preparation.balanced_weights, preparation_sql.BALANCED_WEIGHTS),
    (classification.naive_bayes_model, classification_sql.NAIVE_BAYES_MODEL),
    (classification.knn_classify, classification_sql.NEIGHBOUR_VOTES),
    (classification.accuracy_bounds, classification_sql.ACCURACY_BOUNDS),
    (tuning.naive_bayes_grid_search, tuning_sql.BAYES_SEARCH_RESULTS),
    (tuning.knn_grid_search, tuning_sql.KNN_SEARCH_RESULTS),
    (tuning.resumable_search, tuning_sql.RESUMED_SEARCH_SCORES),
    (stacking.oof_train, stacking_sql.OUT_OF_FOLD_CLASSES),
    (stacking.oof_test_mean, stacking_sql.MEAN_FOLD_CLASSES),
    (tuning_logs.search_results, tuning_logs_sql.SEARCH_RESULTS),
    (tuning_logs.best_candidate, tuning_logs_sql.BEST_CANDIDATES),
    (tuning_logs.staged_best_params, tuning_logs_sql.FINAL_PARAMS),
    (tuning_logs.model_comparison, tuning_logs_sql.MODEL_COMPARISON),
    (tuning_logs.boosting_history, tuning_logs_sql.TRUNCATED_BOOSTING_HISTORIES),
    (
        saved_predictions.compare_submission_files,
        saved_predictions_sql.FOREST_DIFFERENCES,
    ),
    (saved_predictions.submission_export, saved_predictions_sql.CURRENT_SUBMISSIONS),
    (saved_predictions.align_predictions, saved_predictions_sql.ALIGNED_CLASSES),
    (saved_predictions.majority_vote, saved_predictions_sql.MAJORITY_VOTES),
    (saved_predictions.model_agreement, saved_predictions_sql.MODEL_AGREEMENT),
    (saved_predictions.holdout_leaderboard, saved_predictions_sql.LEADERBOARD),
    (saved_predictions.roc_auc, saved_predictions_sql.ROC_AUC_BY_RUN),
    (
        saved_predictions.survival_by_score_band,
        saved_predictions_sql.SURVIVAL_BY_SCORE_BAND,
    ),
    (saved_predictions.submission_check, saved_predictions_sql.SUBMISSION_AUDIT),
    (vectors.vector_knn_classify, vectors_sql.VECTOR_NEIGHBOUR_VOTES),
    (jobs.stream_score_passengers, jobs_sql.SCORED_PASSENGERS),
    (jobs.stream_csv_ingest, jobs_sql.INGESTED_PASSENGERS),
    (jobs.stream_naive_bayes_model, classification_sql.NAIVE_BAYES_MODEL),
    (jobs.stream_majority_vote, saved_predictions_sql.MAJORITY_VOTES),
    (jobs.stream_daily_accuracy, jobs_sql.DAILY_ACCURACY),
]


@pytest.fixture(scope="module")
def earlier_actions(spark) -> set[int]:
    return set(get_executed_plans(spark))


@pytest.fixture(scope="module")
def results(spark, request, earlier_actions):
    """Yield a future per selected case. Small queries are latency-bound, so run four at a time."""

    def run_query(query, input_dir: str):
        return query(spark, input_dir).toArrow()

    selected = [
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        (query, tables): executor.submit(
            run_query, query, request.getfixturevalue(tables)
        )
        for query, tables in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(results, request, tables, query, sql):
    if (query, tables) == (raw_files.csv_load_by_header, "awkward_dir"):
        # The edge-case files have no valid headers. The next test covers them with headers added.
        assert isinstance(results[query, tables].exception(), MissingColumnsError)
        return
    expected = run_duckdb_query(request.getfixturevalue(tables), sql)
    assert_same_table(results[query, tables].result(), expected)


def test_edge_case_lines_with_valid_headers_match_sql(spark, awkward_dir, tmp_path):
    for dataset, schema in SCHEMAS.items():
        name = f"{dataset}_csv_lines"
        columns = map(CSV_HEADERS.get, StructType.fromDDL(schema).names)
        lines_df = read_table(spark, awkward_dir, name).filter("line_no > 1")
        headers_df = lines_df.select(
            "file_name", lit(1), lit(",".join(columns))
        ).distinct()
        write_tables(spark, tmp_path, {name: lines_df.union(headers_df)})
    expected = run_duckdb_query(tmp_path, raw_files_sql.LINE_STATUSES)
    assert_same_table(raw_files.csv_load_by_header(spark, tmp_path).toArrow(), expected)


def test_executed_plans_have_no_unscalable_operators(spark, results, earlier_actions):
    wait(results.values())
    plans = [
        plan
        for exec_id, plan in get_executed_plans(spark).items()
        if exec_id not in earlier_actions
    ]
    assert len(plans) >= len(results)
    assert not {
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    }
