"""Models trained on raw numeric and categorical features, where most rows are distinct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    element_at,
    lit,
    size,
)

from foldwise.functions.scores import majority_vote
from foldwise.models.boosting import RegularizedBoosting
from foldwise.models.forest import RandomForest
from foldwise.models.logistic import LogisticRegression
from foldwise.models.stacking import distinct_patterns, fit_folds
from foldwise.models.store import load_vector_index, save_vector_index
from foldwise.models.training_set import FOLD, TrainingSet
from foldwise.models.tree_ensemble import TreeClassifier
from foldwise.models.tuning import grid_search
from foldwise.operators.encoding import CODES, ThresholdEncoder
from foldwise.operators.folds import N_FOLDS, shuffled_fold, stratified_fold
from foldwise.operators.joins import lookup_join
from foldwise.operators.projection import null_if_nan, union_tagged
from foldwise.operators.vector_neighbours import NEW_QUERY_FOLD, VectorIndex
from foldwise.plans.passengers import (
    FEATURES,
    ID,
    LABEL,
    SEED,
    SENTINEL_FARE,
    read_passenger_table,
    sentinel_features,
)
from foldwise.plans.reports import Tuned, tuning_reports
from foldwise.plans.studies import Study
from foldwise.plans.tuning import RANKED_SCORES_DDL, tune_regularized
from foldwise.sources.folders import fresh_folder, materialize
from foldwise.sources.tables import create_df_from_records

NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare", "female"]

# Columns that are one-hot encoded without preprocessing, mapped to their display names.
RAW_CATEGORIES = {"ticket": "Ticket", "cabin": "Cabin", "embarked": "Embarked"}

N_NEIGHBOURS = 9
BOOSTING_TREE_GRID = {
    "max_depth": [2, 3, 4],
    "min_child_weight": [1, 10],
    "subsample": [0.7, 1.0],
}
FOREST_GRID = {"max_depth": [4, 7], "max_features": [2, 4], "min_samples_leaf": [1, 20]}


def select_numeric_features(passengers: DataFrame) -> DataFrame:
    """Select the id, the label if present, and `NUMERIC_FEATURES` without imputation."""
    is_female = col("sex").eqNullSafe("female").cast("int")
    keys = [name for name in (ID, LABEL) if name in passengers.columns]
    return passengers.withColumn("female", is_female).select(*keys, *NUMERIC_FEATURES)


def tune_on_numeric_features(study: Study, bins: int = 32) -> DataFrame:
    """Tune regularised boosting on numeric features, refit the best model and write a submission.

    Returns a probability per passenger: out-of-fold for training rows, and from the refitted model
    for test rows. `bins` bounds the number of distinct feature patterns regardless of row count.
    """
    train = select_numeric_features(study.train)
    test = select_numeric_features(study.test)
    training = _build_numeric_training_set(train, bins)
    tuning = tune_regularized(training)
    model = fit_folds(training, tuning.best.classifier, refit=True)

    encoded_df = training.encoder.encode(test).select(ID, CODES)
    # The patterns are small but each is scored by thousands of trees, so repartition across all cores.
    parallelism = study.spark.sparkContext.defaultParallelism
    patterns = distinct_patterns(training.patterns, encoded_df).repartition(parallelism)
    predictions_df = materialize(model.predict(patterns))
    combined_df = union_tagged({"train": training.rows, "test": encoded_df}, "dataset")
    fit_no = coalesce(col(FOLD), lit(N_FOLDS))
    scored_df = lookup_join(combined_df, predictions_df, [CODES]).select(
        "dataset",
        ID,
        FOLD,
        LABEL,
        col("probabilities")[fit_no].alias("probability"),
        col("classes")[fit_no].alias("predicted"),
        lit(tuning.best.classifier.n_estimators).cast("long").alias("n_estimators"),
        lit(tuning.best.mean).alias("cv_accuracy"),
    )
    submission_df = scored_df.filter("dataset = 'test'").select(
        ID, col("predicted").alias("regularized")
    )
    reports = tuning_reports(
        study.spark, {"regularized": Tuned(tuning, model, N_FOLDS)}
    )
    study.publish(submission_df, ["regularized"], reports)
    return scored_df


def fit_on_categorical_features(study: Study) -> DataFrame:
    """Write a logistic regression submission using the six features plus ticket, cabin and port."""
    train, test = (
        sentinel_features(df, [*RAW_CATEGORIES]) for df in (study.train, study.test)
    )
    training = TrainingSet.one_hot(train, FEATURES | RAW_CATEGORIES, ID, LABEL)
    encoder = training.encoder
    model = LogisticRegression().fit(training.partitioned())
    scored_df = materialize(
        model.score_rows(encoder.encode(test)).select(
            ID,
            encoder.unset_features().alias("unseen_features"),
            lit(encoder.width).cast("long").alias("indicators"),
            "probability",
            (col("probability") > 0.5).cast("long").alias(LABEL),
        )
    )
    reports = {"coefficients": model.coefficient_table(study.spark)}
    study.publish(
        scored_df.select(ID, col(LABEL).alias("logistic")), ["logistic"], reports
    )
    return scored_df


def write_neighbour_index(train: DataFrame, folder: str) -> None:
    """Build and save a nearest-neighbour index of the training set's numeric features."""
    assembled_df = _assemble_vectors(train).withColumn("fold", lit(0).cast("long"))
    vectors_df = assembled_df.withColumnsRenamed({ID: "id", LABEL: "label"})
    save_vector_index(VectorIndex.build(vectors_df, N_NEIGHBOURS, decimals=6), folder)


def classify_by_neighbours(passengers: DataFrame, folder: str) -> DataFrame:
    """Return each passenger's nearest neighbours and their vote, querying each distinct vector once."""
    index = load_vector_index(passengers.sparkSession, folder)
    vectors_df = _assemble_vectors(passengers)
    distinct_df = vectors_df.groupBy("vector").agg(
        F.min(ID).alias("id"), lit(NEW_QUERY_FOLD).alias("fold")
    )
    queries_df = materialize(distinct_df)
    neighbours_df = queries_df.join(index.exact(queries_df).neighbours(), "id").select(
        "vector",
        col("neighbours.id").alias("neighbour_ids"),
        element_at("neighbours.distance", -1).alias("last_distance"),
        majority_vote(
            size(array_remove("neighbours.label", 0)), size("neighbours")
        ).alias(LABEL),
    )
    return lookup_join(vectors_df.select(ID, "vector"), neighbours_df, ["vector"]).drop(
        "vector"
    )


def raw_column_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tuning on numeric features: early stopping, four grid searches, refit and submission."""
    return tune_on_numeric_features(Study.of_tables(spark, data_dir))


def wide_category_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set probabilities with a model that one-hot encodes every ticket and cabin."""
    return fit_on_categorical_features(Study.of_tables(spark, data_dir))


def vector_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a vector index of the training set, then classify the test set from that index alone."""
    folder = fresh_folder(spark, "neighbour-model")
    write_neighbour_index(read_passenger_table(spark, data_dir, "train"), folder)
    return classify_by_neighbours(read_passenger_table(spark, data_dir, "test"), folder)


def raw_column_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last fold with boosting on numeric features, to measure what manual binning loses.

    Thresholds are quantiles of the training rows. Each split learns a direction for missing values.
    """
    return _predict_last_fold(
        spark, data_dir, RegularizedBoosting(max_depth=5), bins=32
    )


def raw_column_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last fold with a random forest on numeric features, using much finer bins."""
    forest = RandomForest(n_estimators=50, max_depth=8, min_samples_leaf=5)
    return _predict_last_fold(spark, data_dir, forest, bins=256)


def raw_column_deep_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last fold with fully grown trees, to measure the effect of the depth limit."""
    return _predict_last_fold(spark, data_dir, RandomForest(seed=SEED), bins=64)


def raw_column_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank twelve boosting configurations by cross-validation on finely binned numeric features.

    All sixty fits share every pass over the partitioned patterns.
    """
    training = _build_numeric_training_set(
        select_numeric_features(read_passenger_table(spark, data_dir, "train")), bins=64
    )
    base_classifier = RegularizedBoosting(learning_rate=0.4, n_estimators=10, seed=SEED)
    search = grid_search(training.partitioned(), base_classifier, BOOSTING_TREE_GRID)
    params_ddl = (
        "candidate_no long, max_depth long, min_child_weight long, subsample double"
    )
    return create_df_from_records(
        spark, search.records(), f"{params_ddl}, {RANKED_SCORES_DDL}"
    )


def raw_column_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eight small forests by cross-validation, to choose hyperparameters for a large forest.

    All candidates and folds are trained together and share passes over the partitioned patterns.
    """
    training = _build_numeric_training_set(
        select_numeric_features(read_passenger_table(spark, data_dir, "train")), bins=64
    )
    base_classifier = RandomForest(n_estimators=10, seed=SEED)
    search = grid_search(training.partitioned(), base_classifier, FOREST_GRID)
    params_ddl = (
        "candidate_no long, max_depth long, max_features long, min_samples_leaf long"
    )
    return create_df_from_records(
        spark, search.records(), f"{params_ddl}, {RANKED_SCORES_DDL}"
    )


def _build_numeric_training_set(rows: DataFrame, bins: int) -> TrainingSet:
    encoder = ThresholdEncoder.fit(rows, NUMERIC_FEATURES, bins)
    fold = stratified_fold(rows, ID, LABEL)
    random_fold = shuffled_fold(ID, SEED)
    return TrainingSet.encoded_by(
        rows, encoder, ID, LABEL, fold, other_fold=random_fold
    )


def _predict_last_fold(
    spark: SparkSession, data_dir: str, classifier: TreeClassifier, bins: int
) -> DataFrame:
    """Predict the held-out last fold after training on the other folds' partitioned patterns."""
    features = select_numeric_features(read_passenger_table(spark, data_dir, "train"))
    is_holdout = stratified_fold(features, ID, LABEL) == N_FOLDS - 1
    train = features.filter(~is_holdout)
    encoder = ThresholdEncoder.fit(train, NUMERIC_FEATURES, bins)
    training = TrainingSet.encoded_by(train, encoder, ID, LABEL)
    scored_df = classifier.fit(training.partitioned()).transform(
        features.filter(is_holdout)
    )
    return scored_df.select(ID, LABEL, "probability", "predicted")


def _assemble_vectors(passengers: DataFrame) -> DataFrame:
    """Assemble numeric features into an unscaled `vector`, with sentinels for missing values."""
    df = select_numeric_features(passengers)
    sentinels = {"fare": SENTINEL_FARE}
    imputed_cols = [
        coalesce(null_if_nan(df, name), lit(sentinels.get(name, -1.0)))
        for name in NUMERIC_FEATURES
    ]
    return df.withColumn("vector", array(*imputed_cols)).drop(*NUMERIC_FEATURES)
