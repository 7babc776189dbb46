"""Exploratory analysis of the passenger data: column profiles, outliers and survival by feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc_nulls_last,
    isnan,
    lit,
    try_divide,
    when,
)

from foldwise.operators.encoding import unpivot_features
from foldwise.operators.joins import add_membership_flag
from foldwise.operators.profile import (
    approx_distinct_counts,
    bin_counts,
    label_counts,
    label_distributions,
    label_rates,
    profile_columns,
    quantile_edges,
    top_rows,
)
from foldwise.operators.projection import (
    column_mean,
    fill_missing,
    replace_nan_with_null,
)
from foldwise.plans.passengers import (
    FARE_BINS,
    FEATURES,
    ID,
    LABEL,
    transform_train_and_test,
    family_size,
    has_master_title,
    read_passenger_table,
    sentinel_features,
)
from foldwise.sources.folders import fresh_folder
from foldwise.sources.tables import read_table, write_tables

FARE_OUTLIER_THRESHOLD = 300

# Minimum passenger count and majority class percentage for a feature combination to have a
# clear outcome.
CLEAR_MAJORITY_MIN_PASSENGERS = 30
CLEAR_MAJORITY_MIN_PERCENT = 70

_SURVIVAL_COLUMN_NAMES = {
    "rows": "passengers",
    "positives": "survivors",
    "rate": "survival_rate",
}


def write_exploration_report(train_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the profile, outlier and chart tables to `output_dir` and return the chart data."""
    reports = {
        "profile": profile_columns(train_df),
        "fare_outliers": _fare_outliers(train_df),
        "oldest_masters": _oldest_masters(train_df),
        "survival_charts": survival_charts(train_df),
    }
    write_tables(train_df.sparkSession, output_dir, reports)
    return read_table(train_df.sparkSession, output_dir, "survival_charts")


def survival_charts(train_df: DataFrame) -> DataFrame:
    """Aggregate survival by fare, family size, age per class and sex, and third-class fare.

    The feature recipe's bin edges and both of its flags were derived from these four charts.
    """
    pclass = col("pclass")
    sex = col("sex")
    fare = col("fare")
    known_sex = when(sex.isin("male", "female"), sex)
    class_and_sex = concat(pclass.cast("string"), lit("/"), known_sex)
    charts = {
        "fare": (lit("all"), fare, 10),
        "family": (lit("all"), family_size(), 1),
        "age": (class_and_sex, col("age"), 1),
        "third_class_fare": (when(pclass == 3, sex), fare, 1),
    }
    return label_distributions(train_df, charts, LABEL).withColumnsRenamed(
        _SURVIVAL_COLUMN_NAMES
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report for the training set and return its chart data."""
    return write_exploration_report(
        read_passenger_table(spark, data_dir, "train"),
        fresh_folder(spark, "exploration"),
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column types and non-missing counts of the train and test sets."""
    return transform_train_and_test(spark, data_dir, profile_columns)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training column's cardinality to identify candidates for one-hot encoding."""
    return approx_distinct_counts(read_passenger_table(spark, data_dir, "train"))


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of 32 approximate quantile bins for age and fare, as tree split points."""
    return quantile_edges(
        read_passenger_table(spark, data_dir, "train"), ["age", "fare"], bins=32
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five training passengers with the lowest ids."""
    return (
        replace_nan_with_null(read_passenger_table(spark, data_dir, "train"))
        .orderBy(ID)
        .limit(5)
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training passengers whose fare is too high to show on the fare chart."""
    return _fare_outliers(read_passenger_table(spark, data_dir, "train"))


def oldest_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest passengers titled 'Master', to validate the title as a proxy for age."""
    return _oldest_masters(read_passenger_table(spark, data_dir, "train"))


def survival_by_family_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each label within each family size bin."""
    features_df = sentinel_features(read_passenger_table(spark, data_dir, "train"))
    return label_counts(features_df, "sibsp_parch", LABEL).select(
        "sibsp_parch",
        LABEL,
        col("rows").alias("passengers"),
        (col("rows") / col("key_rows")).alias("share"),
    )


def survival_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by ticket and label, ranking the most frequent label first."""
    counts_df = label_counts(
        read_passenger_table(spark, data_dir, "train"), "ticket", LABEL
    )
    return counts_df.withColumnsRenamed(
        {"rows": "passengers", "key_rows": "ticket_passengers"}
    )


def fare_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test passengers per fare bin after imputing missing fares with the mean."""
    test_df = read_passenger_table(spark, data_dir, "test")
    imputed_df = fill_missing(test_df, {"fare": column_mean(test_df, "fare")})
    return bin_counts(imputed_df, "fare", FARE_BINS).withColumnsRenamed(
        _SURVIVAL_COLUMN_NAMES
    )


def tickets_seen_in_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each test passenger's ticket also appears in the training set."""
    test_df = read_passenger_table(spark, data_dir, "test").select(ID, "ticket")
    return add_membership_flag(
        test_df, read_passenger_table(spark, data_dir, "train"), "ticket", "in_training"
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and survival per category, flagging those `unseen` in model training."""
    features_df = transform_train_and_test(spark, data_dir, sentinel_features)
    patterns_df = label_rates(features_df, ["dataset", *FEATURES], LABEL)
    unpivoted_df = unpivot_features(
        patterns_df, FEATURES, keep=["dataset", "rows", "positives"]
    ).dropna()
    count_exprs = [
        F.sum(when(col("dataset") == name, col("rows")).otherwise(0)).alias(
            f"{name}_rows"
        )
        for name in ("train", "test")
    ]
    return (
        unpivoted_df.groupBy("feature", "category")
        .agg(*count_exprs, F.sum("positives").alias("survivors"))
        .withColumn("survival_rate", try_divide("survivors", "train_rows"))
        .withColumn("unseen", col("train_rows") == 0)
    )


def feature_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival statistics and any clear majority class for each feature combination."""
    features_df = sentinel_features(read_passenger_table(spark, data_dir, "train"))
    row_count = col("rows")
    positives = col("positives")
    clear_outcome = (
        when(row_count < CLEAR_MAJORITY_MIN_PASSENGERS, lit(None))
        .when(positives * 100 >= row_count * CLEAR_MAJORITY_MIN_PERCENT, 1)
        .when(
            (row_count - positives) * 100 >= row_count * CLEAR_MAJORITY_MIN_PERCENT, 0
        )
    )
    return (
        label_rates(features_df, list(FEATURES), LABEL)
        .fillna("out_of_range", ["fare", "sibsp_parch"])
        .withColumn("clear_outcome", clear_outcome.cast("long"))
        .withColumnsRenamed(_SURVIVAL_COLUMN_NAMES)
    )


def _fare_outliers(train_df: DataFrame) -> DataFrame:
    return replace_nan_with_null(
        train_df.filter((col("fare") > FARE_OUTLIER_THRESHOLD) & ~isnan("fare"))
    )


def _oldest_masters(train_df: DataFrame) -> DataFrame:
    masters_df = replace_nan_with_null(train_df.filter(has_master_title())).select(
        ID, "full_name", "sex", "age", LABEL
    )
    return top_rows(masters_df, [desc_nulls_last("age"), ID], 10)
