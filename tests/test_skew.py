"""Check that skew-aware operators return the same rows under both execution strategies."""

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from foldwise.operators.joins import lookup_join, salted_join
from foldwise.operators.ordered import Groups, top_n_per_key
from foldwise.operators.predictions import collect_model_votes
from foldwise.operators.search_logs import (
    aggregate_complete_rounds,
    truncate_at_best_round,
)
from foldwise.plans import tuning_logs_sql
from foldwise.sources.tables import read_table
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    get_physical_plan,
    rows_of,
    spark_settings,
)

NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(0, 30_000, 7).selectExpr("id AS key", "id * 2 AS value")


def test_salted_join_distributes_hot_keys_evenly(spark, skewed, lookup):
    with spark_settings(spark, NO_AQE_OR_BROADCAST):
        joined_df = salted_join(skewed, lookup, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = np.bincount(joined_df.toArrow()["task"])
    assert partition_sizes.max() < 1.5 * partition_sizes.mean()


@pytest.mark.parametrize(("bound", "broadcasts"), [(60_000, False), (70_000, True)])
def test_lookup_join_broadcasts_only_within_threshold(
    spark, skewed, lookup, bound, broadcasts
):
    with spark_settings(spark, NO_AQE_OR_BROADCAST):
        joined_df = lookup_join(skewed, lookup, ["key"], broadcast_bytes=bound)
        assert ("BroadcastExchange" in get_physical_plan(joined_df)) == broadcasts
        assert rows_of(joined_df) == rows_of(skewed.join(lookup, "key", "left"))


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_key(skewed, ["key"], ["id"], 3))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_groups_are_sliced_only_when_largest_exceeds_limit(skewed):
    assert Groups.sized_by(skewed.dropna(), ["key"], limit=10_000).sliced
    assert not Groups.sized_by(skewed.dropna(), ["key"], limit=10_001).sliced


def test_sliced_ranks_match_window_ranks(skewed):
    scored_df = skewed.dropna().selectExpr(
        "*", "nullif(id % 1000 DIV 7, 3) / 10 AS score"
    )
    strategies = (Groups(["key"], sliced) for sliced in (False, True))
    ranked_dfs = [
        groups.ranked(scored_df, col("score"), "rank") for groups in strategies
    ]
    assert_same_table(*(df.toArrow() for df in ranked_dfs))


def test_votes_are_unchanged_when_model_count_exceeds_limit(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, "saved_predictions")
    keys = ["run_id", "passenger_id"]
    assert rows_of(collect_model_votes(log_df, keys, most_named=2)) == rows_of(
        collect_model_votes(log_df, keys)
    )


def test_early_stopping_on_sliced_groups_matches_sql(spark, awkward_dir):
    history_df = aggregate_complete_rounds(
        read_table(spark, awkward_dir, "boosting_rounds"), ["run_id"]
    )
    with spark_settings(spark, NO_AQE_OR_BROADCAST):
        actual = truncate_at_best_round(
            history_df, Groups(["run_id"], sliced=True), patience=50
        ).toArrow()
    assert_same_table(
        actual,
        run_duckdb_query(awkward_dir, tuning_logs_sql.TRUNCATED_BOOSTING_HISTORIES),
    )
