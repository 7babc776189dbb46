"""Tests for shuffles, predicate pushdown and auxiliary reports in selected queries."""

import re

from foldwise.operators import metrics
from foldwise.plans import (
    exploration,
    exploration_sql,
    feature_steps,
    preparation,
    preparation_sql,
    saved_predictions,
)
from foldwise.sources.tables import read_table, write_tables
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    get_physical_plan,
    rows_of,
    spark_settings,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOINS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_roc_auc_uses_at_most_five_exchanges(spark, data_dir):
    with spark_settings(spark, NO_BROADCAST):
        assert (
            get_physical_plan(saved_predictions.roc_auc(spark, data_dir)).count(
                "Exchange "
            )
            <= 5
        )


def test_roc_auc_scales_partition_count_without_changing_results(spark, monkeypatch):
    scores_df = spark.range(20_000).selectExpr(
        "least(id % 100, 50) AS key",
        "id % 997 / 997 AS score",
        "pmod(hash(id), 2) AS label",
    )
    expected = rows_of(metrics.roc_auc(scores_df, ["key"], "score", "label"))
    monkeypatch.setattr(metrics, "TASK_ROWS", 1_000)
    auc_df = metrics.roc_auc(scores_df, ["key"], "score", "label")
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(auc_df)
    ) == ["20", "20"]
    assert rows_of(auc_df) == expected


def test_fare_filter_is_pushed_down_to_scan(spark, data_dir):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            feature_steps.high_fare_third_class_women(spark, data_dir)
        )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(fare,24", plan)


def test_skewed_passenger_id_triggers_aqe_skew_join(spark, tmp_path):
    predictions_df = spark.range(30_000).selectExpr(
        "id AS run_id",
        "'knn' AS model",
        "if(id % 3 = 0, 7, id) AS passenger_id",
        "id % 2 AS predicted",
        "id / 3e4 AS score",
        "TIMESTAMP_NTZ'2024-01-01' AS saved_at",
    )
    labels_df = spark.range(30_000).selectExpr(
        "id AS passenger_id", "id % 2 AS survived"
    )
    write_tables(
        spark,
        tmp_path,
        {"saved_predictions": predictions_df, "train_passengers": labels_df},
    )
    with spark_settings(spark, AGGRESSIVE_SKEW_JOINS):
        score_bands_df = saved_predictions.survival_by_score_band(spark, tmp_path)
        assert sum(row.predictions for row in score_bands_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(score_bands_df)


def test_exploration_writes_auxiliary_reports(spark, data_dir, tmp_path):
    exploration.write_exploration_report(
        read_table(spark, data_dir, "train_passengers"), str(tmp_path)
    )
    combined_profile_sql = exploration_sql.PROFILE_TABLE
    train_profile_sql = f"SELECT * EXCLUDE (dataset) FROM ({combined_profile_sql}) WHERE dataset = 'train'"
    for name, sql in {
        "profile": train_profile_sql,
        "fare_outliers": exploration_sql.FARE_OUTLIERS,
        "oldest_masters": exploration_sql.OLDEST_MASTERS,
    }.items():
        assert_same_table(
            read_table(spark, tmp_path, name).toArrow(), run_duckdb_query(data_dir, sql)
        )


def test_drop_first_encoding_reports_rejected_rows(tables, tmp_path, monkeypatch):
    monkeypatch.setattr(preparation, "fresh_folder", lambda *_: str(tmp_path))
    preparation.onehot_drop_first(tables.spark, tables.data_dir)
    expected = tables.sql(
        f"""SELECT passenger_id, if(fare IS NULL, 'Fare', 'SibSp_Parch') AS feature
            FROM ({preparation_sql.FEATURES_MEAN})
            WHERE dataset = 'train' AND (fare IS NULL OR sibsp_parch IS NULL)"""
    )
    rejected_rows = rows_of(read_table(tables.spark, tmp_path, "refused_rows"))
    assert rejected_rows and rejected_rows == [
        (*pair, None) for pair in expected.feature.items()
    ]
