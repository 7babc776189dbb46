"""Deduplication, majority voting, comparison and auditing of prediction logs.

A log has `model`, `predicted`, `score` and `saved_at` columns in addition to its key columns. Rows
may be duplicates, corrections or conflicts. Every step starts with an aggregation, so Spark's
map-side partial aggregation collapses duplicates before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnan,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from foldwise.functions.columns import named, text_literal
from foldwise.functions.scores import majority_vote, row_sum
from foldwise.operators.correlation import explode_item_pairs
from foldwise.operators.projection import union_tagged


def filter_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Return the rows whose predicted class is 0 or 1."""
    return log_df.filter(col("predicted").isin(0, 1))


def get_latest_classes(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest valid class per key and model. Ties go to the lower class."""
    latest_class = _latest_class_agg().alias("predicted")
    return filter_valid_predictions(log_df).groupBy(*keys, "model").agg(latest_class)


def get_latest_scores(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest non-missing score per key and model. Ties go to the lower score."""
    score = col("score")
    latest = F.max(struct("saved_at", (-score).alias("minus_score")))
    valid_df = log_df.filter(score.isNotNull() & ~isnan(score))
    return valid_df.groupBy(*keys, "model").agg((-latest.minus_score).alias("score"))


def pivot_latest_classes(
    log_df: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Pivot the latest classes to one column per model, in one streaming-compatible aggregation."""
    model_cols = [_latest_class_agg(name).alias(name) for name in models]
    return (
        filter_valid_predictions(log_df)
        .filter(col("model").isin(*models))
        .groupBy(*keys)
        .agg(*model_cols)
    )


def align_prediction_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str], class_col: str
) -> DataFrame:
    """Apply `pivot_latest_classes` to one table per model. Conflicts resolve to the lower class."""
    logs_by_model = {
        name: df.select(
            *keys, col(class_col).alias("predicted"), lit(0).alias("saved_at")
        )
        for name, df in tables.items()
    }
    return pivot_latest_classes(
        union_tagged(logs_by_model, "model"), keys, list(tables)
    )


def vote_columns(models: Sequence[str], class_col: str) -> list[Column]:
    """Build the `votes`, `yes_votes` and majority class columns from one class column per model."""
    votes = row_sum(named(name).isNotNull().cast("long") for name in models)
    yes_votes = row_sum(coalesce(named(name), lit(0)) for name in models)
    majority_class = majority_vote(yes_votes, votes)
    return [
        votes.alias("votes"),
        yes_votes.alias("yes_votes"),
        majority_class.alias(class_col),
    ]


def collect_model_votes(
    log_df: DataFrame, keys: Sequence[str], most_named: int = 24
) -> DataFrame:
    """Collect each model's latest class per key into a `ballot` array sorted by model.

    With at most `most_named` models, each model gets its own aggregate expression, which avoids
    one of two shuffles of the full log.
    """
    models = sorted(
        row.model for row in log_df.select("model").distinct().take(most_named + 1)
    )
    if not 0 < len(models) <= most_named:
        sorted_votes = sort_array(collect_list(struct("model", "predicted")))
        return (
            get_latest_classes(log_df, keys)
            .groupBy(*keys)
            .agg(sorted_votes.alias("ballot"))
        )
    classes = array(*map(_latest_class_agg, models))
    all_votes = arrays_zip(lit(models).alias("model"), "predicted")
    non_null_votes = F.filter(all_votes, lambda vote: vote.predicted.isNotNull())
    latest_df = (
        filter_valid_predictions(log_df).groupBy(*keys).agg(classes.alias("predicted"))
    )
    return latest_df.select(*keys, non_null_votes.alias("ballot"))


def explode_with_majority_vote(
    votes_df: DataFrame, voting_models: Sequence[str], ensemble_name: str
) -> DataFrame:
    """Explode the output of `collect_model_votes` to one row per model and add a majority vote.

    The majority class of `voting_models` is emitted as the model `ensemble_name`, replacing any
    prediction logged under that name.
    """
    n_votes = size("_votes")
    majority_class = when(
        n_votes > 0, majority_vote(size(array_remove("_votes", 0)), n_votes)
    )
    ensemble_vote = struct(
        lit(ensemble_name).alias("model"), majority_class.alias("predicted")
    )
    eligible_votes = F.filter("ballot", lambda vote: vote.model.isin(*voting_models))
    return (
        votes_df.withColumn("_votes", eligible_votes.predicted)
        .select(
            "*",
            posexplode(array_prepend("ballot", ensemble_vote)).alias(
                "_place", "_entry"
            ),
        )
        .filter((col("_place") == 0) | (col("_entry.model") != ensemble_name))
        .select(*votes_df.drop("ballot").columns, "_entry.*")
        .dropna(subset="predicted")
    )


def find_mismatches(aligned_df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return rows where two class columns differ or only one is null, tagged with `difference`."""
    mismatch_type = (
        when(named(right_col).isNull(), f"only_{left_col}")
        .when(named(left_col).isNull(), f"only_{right_col}")
        .otherwise("class")
    )
    return aligned_df.filter(~named(left_col).eqNullSafe(named(right_col))).withColumn(
        "difference", mismatch_type
    )


def compute_pairwise_agreement(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the shared key count, disagreement count and agreement rate per pair of models."""
    pattern_counts_df = collect_model_votes(log_df, keys).groupBy("ballot").count()
    pairs_df = explode_item_pairs(pattern_counts_df, "ballot", "count").filter(
        col("a.model") < col("b.model")
    )
    disagreements = when(
        col("a.predicted") != col("b.predicted"), col("count")
    ).otherwise(0)
    return (
        pairs_df.groupBy(
            col("a.model").alias("model_a"), col("b.model").alias("model_b")
        )
        .agg(
            F.sum("count").alias("shared_cases"),
            F.sum(disagreements).alias("disagreements"),
        )
        .withColumn("agreement", 1 - col("disagreements") / col("shared_cases"))
    )


def audit_predictions(log_df: DataFrame, run_col: str, id_col: str) -> DataFrame:
    """Check that each run and model has exactly one valid row for every id of the run.

    An id belongs to a run if any model has a row for it. Each id is attributed to its first model,
    so the run's distinct id count is a sum over models and expected rows are never materialized.
    """
    predicted = col("predicted")
    per_id_df = log_df.groupBy(run_col, id_col, "model").agg(
        count("*").alias("rows"),
        count_if(predicted == 0).alias("zeros"),
        count_if(predicted == 1).alias("ones"),
    )
    is_first = (
        row_number().over(Window.partitionBy(run_col, id_col).orderBy("model")) == 1
    )
    per_model_df = (
        per_id_df.withColumn("is_first", is_first)
        .groupBy(run_col, "model")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("ids"),
            F.sum(col("rows") - col("zeros") - col("ones")).alias("invalid_rows"),
            count_if(least("zeros", "ones") > 0).alias("conflicting_ids"),
            count_if("is_first").alias("credited"),
        )
    )
    missing_count = F.sum("credited").over(Window.partitionBy(run_col)) - col("ids")
    error_count = (
        col("row_count") - col("ids") + col("invalid_rows") + col("missing_ids")
    )
    audit_df = per_model_df.withColumn("missing_ids", missing_count).drop("credited")
    return audit_df.withColumn("is_sound", error_count == 0)


def _latest_class_agg(model: str | None = None) -> Column:
    """Build the aggregate expression for the latest class, optionally restricted to one model.

    It tracks the latest `saved_at` of each class. Two fixed-width buffer values let Spark use hash
    aggregation.
    """
    model_filter = "true" if model is None else f"model = {text_literal(model)}"
    last_zero_at, last_one_at = (
        f"max(if({model_filter} AND predicted = {value}, saved_at, NULL))"
        for value in (0, 1)
    )
    return expr(
        f"CASE WHEN {last_zero_at} >= {last_one_at} THEN 0L WHEN {last_one_at} IS NOT NULL THEN 1L"
        f" WHEN {last_zero_at} IS NOT NULL THEN 0L END"
    )
