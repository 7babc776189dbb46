"""Save and load fitted models and hyperparameter search scores as Parquet tables."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwise.functions.arrays import to_matrix
from foldwise.models.base import Classifier, Fit, Model, require
from foldwise.models.knn import NearestNeighbours, NeighbourModel
from foldwise.models.linear import LinearModel, WideLinearModel
from foldwise.models.training_set import TrainingSet
from foldwise.models.tree_ensemble import TreeModel
from foldwise.models.tuning import cross_validate
from foldwise.operators.encoding import (
    Encoder,
    Feature,
    OneHotEncoder,
    ThresholdEncoder,
)
from foldwise.operators.neighbours import PatternIndex
from foldwise.operators.vector_neighbours import VectorIndex
from foldwise.sources import folders
from foldwise.sources.tables import (
    read_parquet_folders,
    read_table,
    create_small_df,
    table_path,
    write_tables,
)

_VOCABULARY_SCHEMA = (
    "position int, column string, feature string, size long, categories array<string>, "
    "drop_first boolean"
)
_EDGES_SCHEMA = "position int, column string, edges array<double>"
_WEIGHTS_SCHEMA = "weights array<array<double>>, threshold double"
_ENSEMBLE_SCHEMA = (
    "divisors array<double>, scores_are_margins boolean, importance string"
)
_VOTES_SCHEMA = (
    "fit_no int, held_out int, k int, metric string, n_neighbors int, weights string"
)
_CENTROIDS_SCHEMA = "cell long, centroid array<double>"
_SCORES_SCHEMA = (
    "candidate_no long, fold long, score double, attempt long, settings string"
)


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model and its encoder to `folder`, which must not already exist."""
    if isinstance(model, LinearModel):
        tables = {
            "weights": create_small_df(
                spark, [(model.weights, model.threshold)], _WEIGHTS_SCHEMA
            )
        }
    elif isinstance(model, WideLinearModel):
        tables = {"coefficients": model.table}
    elif isinstance(model, TreeModel):
        settings = (model.divisors, model.scores_are_margins, model.importance)
        tables = {
            "trees": model.trees,
            "ensemble": create_small_df(spark, [settings], _ENSEMBLE_SCHEMA),
        }
    else:
        fit_rows = [
            (fit_no, held_out, model.index.k, *astuple(classifier))
            for fit_no, (classifier, held_out) in enumerate(model.fits)
        ]
        tables = {
            "groups": model.index.groups,
            "votes": create_small_df(spark, fit_rows, _VOTES_SCHEMA),
        }
    folders.require_absent(spark, folder)
    write_tables(spark, folder, {**_encoder_to_tables(spark, model.encoder), **tables})


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model saved by `save_model`.

    Trees, neighbours and large vocabularies remain DataFrames and are not collected to the driver.
    """

    def table_exists(name: str) -> bool:
        return folders.exists(spark, table_path(folder, name))

    def load_categories(row: Row) -> tuple[str, ...] | DataFrame:
        if row.categories is None:
            return read_table(spark, folder, f"categories_{row.position}")
        return tuple(row.categories)

    if table_exists("edges"):
        rows = sorted(read_table(spark, folder, "edges").collect())
        encoder = ThresholdEncoder({row.column: row.edges for row in rows})
    else:
        rows = sorted(read_table(spark, folder, "vocabulary").collect())
        features = (
            Feature(row.column, row.feature, row.size, load_categories(row))
            for row in rows
        )
        encoder = OneHotEncoder(tuple(features), rows[0].drop_first)
    if table_exists("weights"):
        return LinearModel(encoder, *read_table(spark, folder, "weights").first())
    if table_exists("coefficients"):
        coef_df = read_table(spark, folder, "coefficients")
        return WideLinearModel(
            encoder, coef_df, coef_df.agg(F.max("fit_no")).first()[0] + 1
        )
    if table_exists("votes"):
        rows = sorted(read_table(spark, folder, "votes").collect())
        fits = [Fit(NearestNeighbours(*row[3:]), row.held_out) for row in rows]
        index = PatternIndex(read_table(spark, folder, "groups"), encoder, rows[0].k)
        return NeighbourModel(encoder, index, fits)
    settings = read_table(spark, folder, "ensemble").first()
    return TreeModel(encoder, read_table(spark, folder, "trees"), *settings)


def save_vector_index(index: VectorIndex, folder: str) -> None:
    """Save a dense vector index to `folder`, which must not already exist."""
    spark = index.pool.sparkSession
    tables = {
        "pool": index.pool,
        "centroids": create_small_df(
            spark, enumerate(index.centroids), _CENTROIDS_SCHEMA
        ),
        "settings": create_small_df(
            spark, [(index.k, index.decimals)], "k int, decimals int"
        ),
    }
    folders.require_absent(spark, folder)
    write_tables(spark, folder, tables)


def load_vector_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index saved by `save_vector_index`."""
    centroids = (
        read_table(spark, folder, "centroids").toArrow().sort_by("cell")["centroid"]
    )
    settings = read_table(spark, folder, "settings").first()
    return VectorIndex(
        read_table(spark, folder, "pool"), to_matrix(centroids), *settings
    )


def load_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load the scores checkpointed by `resume_search`, skipping incomplete writes."""
    paths = [
        folders.join_path(folder, name)
        for name in folders.list_names(spark, folder, "from-*")
    ]
    return read_parquet_folders(
        spark,
        [path for path in paths if folders.is_finished(spark, path)],
        _SCORES_SCHEMA,
    )


def resume_search(
    training_set: TrainingSet,
    candidates: Sequence[Classifier],
    folder: str,
    budget: int | None = None,
    store_every: int = 10,
) -> list[int]:
    """Cross-validate the candidates with no saved scores in `folder` and return their indices.

    Scores are checkpointed every `store_every` candidates, so an interruption loses at most one
    batch. `budget` limits the number of candidates evaluated in this attempt.
    """
    spark = training_set.spark
    saved_rows = load_scores(spark, folder).filter(col("fold") == 0).collect()
    completed = {row.candidate_no: row.settings for row in saved_rows}
    expected = dict(enumerate(map(repr, candidates)))
    require(
        completed.items() <= expected.items(),
        f"{folder} holds the scores of another search",
    )
    attempt = 1 + max((row.attempt for row in saved_rows), default=0)
    pending = [
        candidate_no for candidate_no in expected if candidate_no not in completed
    ][:budget]
    for start in range(0, len(pending), store_every):
        batch = pending[start : start + store_every]
        search = cross_validate(
            training_set, [candidates[candidate_no] for candidate_no in batch]
        )
        rows = [
            (candidate_no, fold, score, attempt, expected[candidate_no])
            for candidate_no, result in zip(batch, search.results)
            for fold, score in enumerate(result.scores)
        ]
        writer = create_small_df(spark, rows, _SCORES_SCHEMA).write
        folders.write_once(spark, folder, f"from-{batch[0]:06}", writer.parquet)
    return pending


def _encoder_to_tables(spark: SparkSession, encoder: Encoder) -> dict[str, DataFrame]:
    if isinstance(encoder, OneHotEncoder):
        rows, tables = [], {}
        for position, feature in enumerate(encoder.features):
            if not feature.is_listed:
                tables[f"categories_{position}"] = feature.categories
                feature = feature._replace(categories=None)
            rows.append((position, *feature, encoder.drop_first))
        return {
            "vocabulary": create_small_df(spark, rows, _VOCABULARY_SCHEMA),
            **tables,
        }
    rows = [
        (position, *column_edges)
        for position, column_edges in enumerate(encoder.edges.items())
    ]
    return {"edges": create_small_df(spark, rows, _EDGES_SCHEMA)}
