"""Prepare model input from passenger data: features, one-hot matrices, folds and weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, posexplode

from foldwise.functions.columns import collection_literal, named, nan_to_null
from foldwise.models.training_set import TrainingSet
from foldwise.operators.correlation import indicator_correlations
from foldwise.operators.encoding import OneHotEncoder
from foldwise.operators.folds import balanced_weight, shuffled_fold, stratified_fold
from foldwise.operators.projection import column_mean, require_columns, union_tagged
from foldwise.plans.passengers import (
    FEATURES,
    ID,
    LABEL,
    SEED,
    transform_train_and_test,
    load_drop_first_set,
    load_test_rows,
    load_training_set,
    mean_features,
    read_passenger_table,
    refused_rows,
    sentinel_features,
)
from foldwise.sources.folders import fresh_folder
from foldwise.sources.tables import read_table, write_tables


def features_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six features for train and test, treating missing values as separate categories."""
    return transform_train_and_test(spark, data_dir, sentinel_features)


def features_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six features for train and test, imputing fares with each dataset's own mean."""
    return transform_train_and_test(spark, data_dir, mean_features)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test fares in two ways: with the test mean and with the training mean."""
    train, test = (
        read_passenger_table(spark, data_dir, name) for name in ("train", "test")
    )
    fare = nan_to_null(col("fare"))
    return test.select(
        ID,
        fare.isNull().alias("was_missing"),
        coalesce(fare, lit(column_mean(test, "fare"))).alias("fare_own_mean"),
        coalesce(fare, lit(column_mean(train, "fare"))).alias("fare_train_mean"),
    )


def onehot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vocabulary fitted on the training set, in matrix column order."""
    return _fit_full_encoder(spark, data_dir)[1].vocabulary(spark)


def onehot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the training set with an indicator for every category."""
    features, encoder = _fit_full_encoder(spark, data_dir)
    return encoder.encode(features).select(ID, LABEL, encoder.dense().alias("features"))


def onehot_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set with the training vocabulary and count each row's unseen values."""
    _, encoder = _fit_full_encoder(spark, data_dir)
    return load_test_rows(spark, data_dir, encoder).select(
        ID,
        encoder.dense().alias("features"),
        encoder.unset_features().alias("unseen_features"),
    )


def onehot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply drop-first encoding to the mean-imputed training set and report rejected rows."""
    features, encoder = _fit_drop_first_encoder(spark, data_dir)
    report = {"refused_rows": refused_rows(features, encoder)}
    write_tables(spark, fresh_folder(spark, "drop-first-encoding"), report)
    encoded_df = encoder.encode(features.dropna(subset=list(FEATURES)))
    return encoded_df.select(ID, LABEL, encoder.dense().alias("features"))


def onehot_apply_strict(
    spark: SparkSession, data_dir: str, fail: bool = False
) -> DataFrame:
    """Encode the test set with the drop-first vocabulary.

    A row with an unseen value gets null features and reports the value. With `fail`, the job fails.
    """
    _, encoder = _fit_drop_first_encoder(spark, data_dir)
    features = mean_features(read_passenger_table(spark, data_dir, "test"))
    return encoder.encode_strict(features, fail).select(
        ID, encoder.dense().alias("features"), "refused_feature", "refused_value"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the training set's indicators."""
    return _correlations(load_training_set(spark, data_dir, folds=False))


def drop_first_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations after dropping each feature's first category."""
    return _correlations(load_drop_first_set(spark, data_dir, folds=False))


def write_feature_matrices(train: DataFrame, test: DataFrame, out: str) -> DataFrame:
    """Write the vocabulary and both datasets, with one named column per indicator, to `out`.

    Returns the number of rows with each indicator set, per written matrix.
    """
    spark = train.sparkSession
    require_columns(train, [LABEL])
    features = {"train": sentinel_features(train), "test": sentinel_features(test)}
    encoder = _fit_encoder(features["train"])
    indicators = encoder.named_columns()
    matrices = {
        name: encoder.encode(df).select(*df.drop(*FEATURES).columns, *indicators)
        for name, df in features.items()
    }
    column_name = collection_literal(encoder.column_names(), "array<string>")[
        col("slot")
    ]
    vocabulary = encoder.vocabulary(spark).withColumn("column_name", column_name)
    write_tables(spark, out, {"vocabulary": vocabulary, **matrices})

    indicator_counts = array(
        *(count_if(named(name) == 1) for name in encoder.column_names())
    )
    agg_exprs = [count("*").alias("row_count"), indicator_counts.alias("ones")]
    totals_by_dataset = {
        name: read_table(spark, out, name).agg(*agg_exprs) for name in matrices
    }
    summary_df = union_tagged(totals_by_dataset, "dataset")
    return summary_df.select("dataset", "row_count", posexplode("ones")).select(
        "dataset",
        col("pos").cast("long").alias("slot"),
        collection_literal(encoder.names, "array<string>")[col("pos")].alias(
            "indicator"
        ),
        "row_count",
        col("col").alias("ones"),
    )


def prepare_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test feature matrices and return their column totals."""
    train, test = (
        read_passenger_table(spark, data_dir, name) for name in ("train", "test")
    )
    return write_feature_matrices(train, test, fresh_folder(spark, "matrices"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the five label-stratified folds shared by tuning, scoring and stacking."""
    train = read_passenger_table(spark, data_dir, "train")
    return train.select(ID, LABEL, stratified_fold(train, ID, LABEL).alias("fold"))


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the five random folds used for early stopping."""
    train = read_passenger_table(spark, data_dir, "train")
    return train.select(ID, shuffled_fold(ID, SEED).alias("fold"))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that give both classes the same total weight."""
    train = read_passenger_table(spark, data_dir, "train")
    return train.select(ID, LABEL, balanced_weight(train, LABEL).alias("weight"))


def _correlations(training: TrainingSet) -> DataFrame:
    patterns = training.patterns.withColumn(
        "rows", col("negatives")[0] + col("positives")[0]
    )
    return indicator_correlations(patterns, training.encoder, "rows")


def _fit_encoder(features: DataFrame, drop_first: bool = False) -> OneHotEncoder:
    """Fit on the few distinct feature combinations, which is cheaper than unpivoting every row."""
    return OneHotEncoder.fit(
        features.select(*FEATURES).distinct(), FEATURES, drop_first
    )


def _fit_full_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, OneHotEncoder]:
    features = sentinel_features(read_passenger_table(spark, data_dir, "train"))
    return features, _fit_encoder(features)


def _fit_drop_first_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, OneHotEncoder]:
    features = mean_features(read_passenger_table(spark, data_dir, "train"))
    valid_df = features.dropna(subset=list(FEATURES))
    return features, _fit_encoder(valid_df, drop_first=True)
