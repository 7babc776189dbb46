"""Classification of high-dimensional continuous vectors, where deduplicating rows saves no work."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, coalesce, col, lit, size

from foldwise.functions.arrays import is_finite_vector
from foldwise.functions.scores import majority_vote
from foldwise.models.logistic import LogisticRegression
from foldwise.operators.folds import stratified_fold
from foldwise.operators.vector_neighbours import Search, VectorIndex
from foldwise.sources.folders import materialize
from foldwise.sources.tables import read_table, create_small_df

EMBEDDING_DIM = 64
N_NEIGHBOURS = 9

# Source labels at or above this threshold map to class 1.
FIRST_POSITIVE_LABEL = 5

_VOTES_SCHEMA = (
    "vec_id long, fold long, actual long, neighbour_ids array<long>, predicted long"
)


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid, labelled embeddings as `id`, `vector` and a binary `label`."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    is_valid = col("label").isNotNull() & is_finite_vector(
        col("embedding"), EMBEDDING_DIM
    )
    return embeddings_df.filter(is_valid).select(
        col("vec_id").alias("id"),
        col("embedding").alias("vector"),
        (col("label") >= FIRST_POSITIVE_LABEL).cast("long").alias("label"),
    )


def vector_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the vectors and return its coefficients, intercept last."""
    vectors_df = labelled_vectors(spark, data_dir)
    coefficients = LogisticRegression().fit_vectors(
        vectors_df, "vector", "label", EMBEDDING_DIM
    )
    return create_small_df(
        spark, enumerate(coefficients), "slot long, coefficient double"
    )


def vector_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vector by majority vote of its nine nearest neighbours in other folds."""
    return _neighbour_votes(spark, data_dir, VectorIndex.exact, fineness=2)


def vector_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `vector_knn_classify` by probing only the most promising index cells."""
    return _neighbour_votes(spark, data_dir, VectorIndex.approximate, fineness=12)


def _neighbour_votes(
    spark: SparkSession,
    data_dir: str,
    search_fn: Callable[[VectorIndex, DataFrame], Search],
    fineness: float,
) -> DataFrame:
    vectors_df = materialize(labelled_vectors(spark, data_dir))
    vectors_df = vectors_df.withColumn(
        "fold", stratified_fold(vectors_df, "id", "label")
    )
    if vectors_df.isEmpty():
        return create_small_df(spark, [], _VOTES_SCHEMA)
    neighbours_df = search_fn(
        VectorIndex.build(vectors_df, N_NEIGHBOURS, fineness), vectors_df
    ).neighbours()
    labels = col("neighbours.label")
    prediction = majority_vote(size(array_remove(labels, 0)), size(labels))
    return vectors_df.join(neighbours_df, "id", "left").select(
        col("id").alias("vec_id"),
        "fold",
        col("label").alias("actual"),
        coalesce("neighbours.id", array()).alias("neighbour_ids"),
        coalesce(prediction, lit(0)).alias("predicted"),
    )
