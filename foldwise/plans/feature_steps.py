"""Individual feature engineering steps, with outputs next to their inputs for manual inspection.

All but the last are simple projections or filters that are pushed down to the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions.columns import to_yes_no
from foldwise.operators.profile import label_counts
from foldwise.operators.projection import (
    drop_columns,
    fill_missing,
    select_columns,
    replace_nan_with_null,
)
from foldwise.plans.passengers import (
    FAMILY_BINS,
    ID,
    LABEL,
    SENTINEL_FARE,
    SENTINEL_FARE_BINS,
    SENTINELS,
    family_size,
    has_master_title,
    is_high_fare_third_class_woman,
    read_passenger_table,
)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training passenger's id and label."""
    return select_columns(_read_train(spark, data_dir), [ID, LABEL])


def training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set without its label column, matching the test set schema."""
    return replace_nan_with_null(drop_columns(_read_train(spark, data_dir), [LABEL]))


def third_class_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return third-class passengers, for whom a high fare does not indicate better survival."""
    return replace_nan_with_null(
        _read_train(spark, data_dir).filter(col("pclass") == 3)
    )


def high_fare_third_class_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers matching the fare flag: third-class women with a high fare."""
    return replace_nan_with_null(
        _read_train(spark, data_dir).filter(is_high_fare_third_class_woman())
    )


def titled_boys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers matching the name flag: those whose name contains 'Master'."""
    return replace_nan_with_null(
        _read_train(spark, data_dir).filter(has_master_title())
    )


def family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `sibsp`, `parch` and their sum for each passenger."""
    return _read_train(spark, data_dir).select(
        ID, "sibsp", "parch", family_size().alias("sibsp_parch")
    )


def name_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name with a flag for whether it contains the title 'Master'."""
    flag = to_yes_no(has_master_title()).alias("name_master")
    return _read_train(spark, data_dir).select(ID, "full_name", flag)


def fare_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class, sex and fare with a flag for third-class women who paid a high fare."""
    flag = to_yes_no(is_high_fare_third_class_woman()).alias("fem_hfare_pcl3")
    return replace_nan_with_null(
        _read_train(spark, data_dir).select(ID, "pclass", "sex", "fare", flag)
    )


def filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four nullable inputs with missing values replaced by sentinels."""
    family_size_col = family_size().alias("sibsp_parch")
    inputs_df = _read_train(spark, data_dir).select(
        ID, "pclass", "sex", "fare", family_size_col
    )
    return fill_missing(inputs_df, {**SENTINELS, "fare": SENTINEL_FARE})


def binned_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed fare and family size with their bin labels."""
    return filled_values(spark, data_dir).select(
        ID,
        "fare",
        SENTINEL_FARE_BINS.label(col("fare")).alias("fare_bin"),
        "sibsp_parch",
        FAMILY_BINS.label(col("sibsp_parch")).alias("family_bin"),
    )


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts by unbinned family size, which were used to choose the family bins."""
    family_sizes_df = _read_train(spark, data_dir).withColumn(
        "sibsp_parch", family_size()
    )
    counts_df = label_counts(family_sizes_df, "sibsp_parch", LABEL)
    return counts_df.select(
        "sibsp_parch", LABEL, col("rows").alias("passengers"), "place"
    )


def _read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_passenger_table(spark, data_dir, "train")
