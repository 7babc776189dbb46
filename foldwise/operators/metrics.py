"""Evaluation metrics for binary classification. Labels are 0 or 1."""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    try_divide,
    when,
    width_bucket,
)

from foldwise.functions.columns import collection_literal, nan_to_null, with_bin_index
from foldwise.operators.joins import lookup_join
from foldwise.sources.folders import materialize

# Target rows for each task to aggregate and sort. Larger inputs get more tasks, not larger ones.
TASK_ROWS = 500_000

# Number of score slices (contiguous score ranges) per task.
_SLICES_PER_TASK = 2


def accuracy(
    df: DataFrame, groups: list[str], prediction_col: str, label_col: str
) -> DataFrame:
    """Compute the `scored` and `correct` row counts and the `accuracy` for each group."""
    counts_df = df.groupBy(*groups).agg(
        count("*").alias("scored"),
        count_if(col(prediction_col) == col(label_col)).alias("correct"),
    )
    return counts_df.withColumn("accuracy", col("correct") / col("scored"))


def calibration(
    df: DataFrame, groups: list[str], score_col: str, label_col: str, n_bins: int = 10
) -> DataFrame:
    """Compute the observed positive rate and mean score in equal-width score bins over [0, 1]."""
    score = col(score_col)
    score_bin = least(floor(score * n_bins), lit(n_bins - 1)).alias("band")
    positives = count_if(col(label_col) == 1)
    return (
        df.filter(score.between(0, 1))
        .groupBy(*groups, score_bin)
        .agg(
            count("*").alias("rows"),
            positives.alias("positives"),
            (positives / count("*")).alias("rate"),
            avg(score).alias("mean_score"),
        )
    )


def roc_auc(
    df: DataFrame,
    groups: list[str],
    score_col: str,
    label_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC and the counts of `positives` and `negatives` for each group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null for groups missing a class. Partitioning uses the row count and
    score quantiles, optionally estimated from `like`, a cheaper DataFrame with similar scores.
    """
    scores_df = (df if like is None else like).select(col(score_col).alias("score"))
    return roc_auc_from_counts(
        _to_class_counts(df, groups, score_col, label_col), groups, scores_df
    )


def roc_auc_from_counts(
    df: DataFrame, groups: list[str], like: DataFrame | None = None
) -> DataFrame:
    """Compute `roc_auc` from rows with a `score` and counts of `negatives` and `positives`.

    Avoids enumerating pairs or sorting a whole group in one task. A single shuffle by score slice
    both aggregates ties and reduces each slice to one row per group. Only those rows go through a
    window over the whole group. To avoid skew from frequent scores, a score equal to a quantile
    boundary gets its own slice, with one salt value for each quantile it spans.
    """
    n_tasks, quantiles = _estimate_tasks_and_quantiles(df if like is None else like)
    bounds, salt_factors = zip(*sorted(quantiles.items()))
    binned_df = with_bin_index(df, "below", bounds, col("score"), "double")
    bound_index = col("below") - 1
    is_bound = get(collection_literal(bounds, "array<double>"), bound_index) == col(
        "score"
    )
    salt = when(
        is_bound,
        spark_partition_id()
        % collection_literal(salt_factors, "array<int>")[bound_index],
    )

    keys = [*groups, "below", "part"]
    by_score = (
        binned_df.withColumn("part", salt)
        .repartition(n_tasks, *keys)
        .groupBy(*keys, "score")
    )
    slices_df = _merge_ranges(_with_tied_wins(by_score.agg(*_class_totals())), keys)
    tied_wins = F.sum("positives").cast("double") * F.sum("negatives") / 2
    wins = when(count("part") > 0, tied_wins).otherwise(F.sum("wins")).alias("wins")
    # Small groups have about one slice per row, so this step needs the same number of tasks.
    partitioned_df = slices_df.repartition(n_tasks, *groups) if groups else slices_df
    ranges_df = partitioned_df.groupBy(*groups, "score").agg(*_class_totals(), wins)
    return _merge_ranges(ranges_df, groups).select(*groups, *_auc_columns())


def approx_roc_auc(
    df: DataFrame,
    groups: list[str],
    score_col: str,
    label_col: str,
    tolerance: float = 0.001,
    n_bins: int = 4096,
) -> DataFrame:
    """Estimate `roc_auc` within `tolerance` from a histogram of at most `n_bins + 2` bins per group.

    Only pairs in the same bin can be misranked, so the histogram also gives an error bound. Groups
    whose scores are too concentrated to meet the tolerance fall back to the exact AUC.
    """
    counts_df = _to_class_counts(df, groups, score_col, label_col)
    by_bin = counts_df.groupBy(
        *groups, width_bucket("score", lit(0.0), lit(1.0), lit(n_bins))
    )
    histogram_df = materialize(
        by_bin.agg(
            *_class_totals(), F.min("score").alias("score"), F.max("score").alias("top")
        )
    )
    uncertain_wins = when(col("score") < col("top"), col("wins"))
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    ranges_df = _with_tied_wins(histogram_df)
    group_key = struct(lit(0), *groups).alias("_group")
    error_check_df = ranges_df.groupBy(group_key).agg(
        (F.sum(uncertain_wins) > tolerance * n_pairs).alias("too_coarse")
    )
    fallback_groups_df = materialize(error_check_df.filter("too_coarse"))
    estimates_df = _merge_ranges(ranges_df, groups).select(*groups, *_auc_columns())
    if fallback_groups_df.isEmpty():
        return estimates_df

    def filter_groups(input_df: DataFrame, condition: str) -> DataFrame:
        joined_df = lookup_join(
            input_df.select("*", group_key), fallback_groups_df, ["_group"]
        )
        return joined_df.filter(condition).select(*input_df.columns)

    exact_df = roc_auc_from_counts(
        materialize(filter_groups(counts_df, "too_coarse")), groups
    )
    return filter_groups(estimates_df, "too_coarse IS NULL").union(exact_df)


def _estimate_tasks_and_quantiles(df: DataFrame) -> tuple[int, Counter]:
    """Return the task count and score quantiles sized for max(tasks, shuffle partitions)."""
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_rows, quantiles = _score_quantiles(df, n_partitions)
    n_tasks = max(
        math.ceil(n_rows / TASK_ROWS),
        min(n_partitions, spark.sparkContext.defaultParallelism),
    )
    return n_tasks, (
        quantiles if n_tasks <= n_partitions else _score_quantiles(df, n_tasks)[1]
    )


def _score_quantiles(df: DataFrame, n_tasks: int) -> tuple[int, Counter]:
    """Return the row count and a non-empty Counter of the finite quantiles that bound the slices."""
    n_slices = _SLICES_PER_TASK * n_tasks
    probabilities = collection_literal(
        [i / n_slices for i in range(1, n_slices)], "array<double>"
    )
    score = nan_to_null(col("score").cast("double"))
    n_rows, quantiles = df.agg(
        count("*"), percentile_approx(score, probabilities, 4 * n_slices)
    ).first()
    return n_rows, Counter(filter(math.isfinite, quantiles or [])) or Counter([0.0])


def _to_class_counts(
    df: DataFrame, groups: list[str], score_col: str, label_col: str
) -> DataFrame:
    label = col(label_col)
    return df.select(
        *groups,
        col(score_col).alias("score"),
        (label == 0).cast("long").alias("negatives"),
        (label == 1).cast("long").alias("positives"),
    )


def _class_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("negatives", "positives")]


def _pairs() -> Column:
    return col("positives").cast("double") * col("negatives")


def _with_tied_wins(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.withColumn("wins", _pairs() / 2)


def _merge_ranges(ranges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge disjoint score ranges into one row per key.

    Each range has its minimum `score` and `wins`, the Mann-Whitney U statistic within the range.
    Merging adds the pairs between its positives and all negatives in lower ranges.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast(
        "double"
    )
    return (
        ranges_df.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*keys)
        .agg(
            *_class_totals(), F.min("score").alias("score"), F.sum("wins").alias("wins")
        )
    )


def _auc_columns() -> list[Column | str]:
    return ["positives", "negatives", try_divide("wins", _pairs()).alias("auc")]
