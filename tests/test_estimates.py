"""Test the error bounds of approximate queries and the accuracy of nearest-neighbour search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from foldwise.functions.arrays import from_matrix
from foldwise.operators import metrics, vector_neighbours
from foldwise.operators.vector_neighbours import VectorIndex
from foldwise.plans import (
    exploration,
    saved_predictions,
    saved_predictions_sql,
    vectors,
)
from foldwise.sources.folders import materialize
from foldwise.sources.tables import create_small_df
from tests import brute_force
from tests.support import spark_settings


def distances_to_other_folds(points: np.ndarray, folds: np.ndarray) -> np.ndarray:
    distances = np.array(
        [np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points]
    )
    return np.where(folds[:, None] == folds, np.inf, distances)


def create_vector_df(spark, points: np.ndarray, folds: np.ndarray):
    columns = {"id": np.arange(len(points)), "label": 0 * folds, "fold": folds}
    return materialize(
        spark.createDataFrame(pa.table({**columns, "vector": from_matrix(points)}))
    )


def neighbour_ids(search) -> list[list[int]]:
    return [
        ids
        for _, ids in sorted(
            search.neighbours().select("id", "neighbours.id").collect()
        )
    ]


def limit_tile_memory(monkeypatch, limit_mb: int) -> None:
    """Make a task fail if its peak allocation exceeds `limit_mb` while searching a tile."""
    nearest_in_tile = vector_neighbours._nearest_in_tile

    def search_with_memory_limit(*args):
        tracemalloc.start()
        try:
            result = nearest_in_tile(*args)
            peak_mb = tracemalloc.get_traced_memory()[1] / 2**20
        finally:
            tracemalloc.stop()
        if peak_mb > limit_mb:
            raise MemoryError(f"A tile took {peak_mb:.0f} MB")
        return result

    monkeypatch.setattr(vector_neighbours, "_nearest_in_tile", search_with_memory_limit)


def test_approx_bin_edges_are_within_quantile_error_bound(tables):
    passengers = tables.sql("SELECT age, fare FROM train_passengers")
    result = tables.run(exploration.approx_bin_edges).sort_values("edge_no")
    for column in passengers:
        values = np.sort(passengers[column].dropna())
        edges = result[result.column_name == column].edge
        quantiles = np.arange(1, 32) / 32
        assert edges.is_monotonic_increasing and edges.isin(values).all()
        assert (
            values.searchsorted(edges, "left") <= (quantiles + 0.001) * len(values) + 1
        ).all()
        assert (
            values.searchsorted(edges, "right") >= (quantiles - 0.001) * len(values) - 1
        ).all()


def test_approx_distinct_counts_are_within_tolerance(tables):
    passengers = tables.sql("SELECT * FROM train_passengers").reset_index()
    result = tables.run(exploration.approx_distinct_profile).set_index("column_name")
    assert result.filled.to_dict() == passengers.count().to_dict()
    assert_allclose(
        result.distinct_values, passengers.nunique()[result.index], rtol=0.03
    )


def test_approx_pooled_roc_auc_is_within_tolerance(tables):
    result = (
        tables.run(saved_predictions.approx_roc_auc).set_index("model").sort_index()
    )
    exact = (
        tables.sql(saved_predictions_sql.POOLED_ROC_AUC).set_index("model").sort_index()
    )
    assert_allclose(result, exact, atol=0.001, rtol=0)


@pytest.mark.parametrize("method", [metrics.roc_auc, metrics.approx_roc_auc])
def test_roc_auc_handles_near_tied_scores_in_one_large_group(spark, method):
    scores_df = spark.range(20_000).selectExpr(
        "1 AS key",
        "0.5D + id DIV 3 * 1e-12 AS score",
        "int(pmod(hash(id), 20000) < id) AS label",
    )
    table = scores_df.toArrow()
    expected = brute_force.roc_auc(table["score"].to_numpy(), table["label"].to_numpy())
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert method(
            scores_df, ["key"], "score", "label"
        ).first().auc == pytest.approx(expected)


@pytest.mark.parametrize("method", [metrics.roc_auc, metrics.approx_roc_auc])
def test_roc_auc_is_computed_independently_per_group(spark, method):
    near_tied_score_expr = "0.5D + id DIV 500 * 1e-12"
    scores_df = spark.range(30_000).selectExpr(
        "nullif(least(id % 120, 60), 0) AS key",
        f"if(id % 120 < 60, {near_tied_score_expr}, if(id % 3 = 0, 0.25, id / 3e4)) AS score",
        "int(pmod(hash(id), 30000) < id) AS label",
    )
    auc_by_key = {
        row.key: row.auc
        for row in method(scores_df, ["key"], "score", "label").collect()
    }
    single_group_auc = (
        method(scores_df.where("key = 60"), ["key"], "score", "label").first().auc
    )
    assert len(auc_by_key) == 61 and auc_by_key[60] == pytest.approx(
        single_group_auc, abs=1e-12
    )
    for key, group in scores_df.toArrow().to_pandas().fillna(0).groupby("key"):
        expected = brute_force.roc_auc(group.score.to_numpy(), group.label.to_numpy())
        assert auc_by_key[key or None] == pytest.approx(
            expected, abs=0.001 if key == 60 else 1e-12
        )


def test_vector_coefficients_minimise_the_objective(tables):
    labelled = tables.run(vectors.labelled_vectors)
    points = np.stack(labelled.vector).astype(float)
    expected = brute_force.fit_logistic_regression(
        points, labelled.label.to_numpy(), 1, "none"
    )
    result = tables.run(vectors.vector_logistic).sort_values("slot")
    assert_allclose(result.coefficient, expected, atol=1e-7)


def test_approx_knn_meets_recall_target(tables):
    labelled = tables.run(vectors.labelled_vectors).sort_values("id")
    result = tables.run(vectors.vector_knn_approx).sort_values("vec_id")
    points = np.stack(labelled.vector).astype(float)
    distances = distances_to_other_folds(points, result.fold.to_numpy())
    neighbour_indices = labelled.id.to_numpy().searchsorted(
        np.stack(result.neighbour_ids)
    )
    neighbour_distances = np.take_along_axis(distances, neighbour_indices, axis=1)
    assert all(len(set(row)) == 9 for row in neighbour_indices)
    assert (
        np.isfinite(neighbour_distances).all()
        and (np.diff(neighbour_distances) >= 0).all()
    )
    assert (neighbour_distances <= np.sort(distances)[:, 8:9]).mean() >= 0.9
    assert np.array_equal(
        result.predicted, labelled.label.to_numpy()[neighbour_indices].sum(axis=1) >= 5
    )


def test_approx_search_meets_recall_target_beyond_calibration_sample(spark):
    points = np.random.default_rng(7).normal(size=(2_000, 64))
    folds = np.arange(2_000) % 5
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = create_vector_df(spark, points, folds)
    distances = distances_to_other_folds(points, folds)
    search = VectorIndex.build(vectors_df, k=9, fineness=12).approximate(vectors_df)
    neighbour_distances = np.take_along_axis(
        distances, np.array(neighbour_ids(search)), axis=1
    )
    assert (neighbour_distances <= np.sort(distances)[:, 8:9]).mean() >= 0.9


def test_approx_search_probes_many_cells_within_memory_limit(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(24_000, 64))
    folds = np.arange(24_000) % 5
    vectors_df = create_vector_df(spark, points, folds)
    search = VectorIndex.build(vectors_df, k=30, fineness=12).approximate(vectors_df)
    limit_tile_memory(monkeypatch, 80)
    assert search.neighbours().where("size(neighbours) = 30").count() == 24_000


def test_exact_search_prunes_clusters_and_stays_exact_with_small_tiles(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(500, 3)) * 2).round() + 30 * rng.integers(
        3, size=(500, 1)
    )
    folds = rng.integers(3, size=500)
    vectors_df = create_vector_df(spark, points, folds)
    search = VectorIndex.build(vectors_df, k=4, tile_rows=16).exact(vectors_df)
    distances = distances_to_other_folds(points, folds)
    assert (
        neighbour_ids(search)
        == distances.argsort(axis=1, kind="stable")[:, :4].tolist()
    )
    assert search.compared_pairs < 0.2 * np.isfinite(distances).sum()


def test_exact_search_handles_many_near_ties_within_memory_limit(spark, monkeypatch):
    rng = np.random.default_rng(4)
    points = 1 + 1e-7 * rng.normal(size=(1_500, 64))
    folds = np.arange(1_500) % 5
    vectors_df = create_vector_df(spark, points, folds)
    limit_tile_memory(monkeypatch, 80)
    expected = distances_to_other_folds(points, folds).argsort(axis=1, kind="stable")[
        :, :9
    ]
    assert (
        neighbour_ids(VectorIndex.build(vectors_df, k=9).exact(vectors_df))
        == expected.tolist()
    )


def test_shard_sizes_are_balanced(spark, monkeypatch):
    nearest_in_tile = vector_neighbours._nearest_in_tile

    def search_with_shard_size_limit(queries, candidates, *args):
        if len(candidates) > 600:
            raise MemoryError(f"A shard has {len(candidates)} vectors")
        return nearest_in_tile(queries, candidates, *args)

    monkeypatch.setattr(
        vector_neighbours, "_nearest_in_tile", search_with_shard_size_limit
    )
    points = np.random.default_rng(6).normal(size=(1_010, 16))
    folds = np.arange(1_010) % 5
    vectors_df = create_vector_df(spark, points, folds)
    search = VectorIndex.build(vectors_df, k=3, tile_rows=1_000).exact(vectors_df)
    expected = distances_to_other_folds(points, folds).argsort(axis=1)[:, :3]
    assert neighbour_ids(search) == expected.tolist()


def test_cell_assignment_prunes_most_centroids():
    points = np.random.default_rng(2).random((5_000, 3)) * [80, 300, 3]
    centroids = np.unique(points[:2_500] + 0.5, axis=0)
    compared_pairs = sum(
        block.size
        for *_, block in vector_neighbours._iter_candidate_cells(points, centroids)
    )
    assert compared_pairs < 0.25 * len(points) * len(centroids)
    expected = [((centroids - point) ** 2).sum(axis=1).argmin() for point in points]
    assert vector_neighbours._assign_cells(points, centroids).tolist() == expected


@pytest.mark.parametrize(
    "query", [vectors.vector_knn_classify, vectors.vector_knn_approx]
)
@pytest.mark.parametrize(
    ("labels", "expected"),
    [([None], []), ([0, 9], [[], []]), ([0, 9, 9], [[2], [2], [1, 0]])],
)
def test_knn_returns_fewer_than_k_neighbours_for_small_inputs(
    spark, tmp_path, query, labels, expected
):
    rows = [(i, [float(i)] * 64, label) for i, label in enumerate(labels)]
    embeddings_df = create_small_df(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert [
        row.neighbour_ids for row in sorted(query(spark, tmp_path).collect())
    ] == expected
