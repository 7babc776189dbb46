"""k-nearest-neighbour search over dense vectors, either exact or tuned to a target recall.

Vectors are partitioned into cells by k-means, and each query probes only some cells: the nearest
ones for an approximate search, or all that the triangle inequality cannot prune for an exact search
(Lu et al., 2012). Cells are packed or split into bounded-size shards, and each shard's queries are
split into bounded-size groups. A tile is one shard paired with one query group. A task processes a
tile with blocked matrix multiplication, retaining a running top `k` for each query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.functions.arrays import to_matrix
from foldwise.functions.batches import Batches, array_sum, run_slices, run_start_mask
from foldwise.functions.columns import collection_literal
from foldwise.operators.ordered import top_n_per_key, hash_sample
from foldwise.sources.folders import materialize

# Maximum number of elements in the broadcast centroid matrix (32 MB).
MAX_CENTROID_ENTRIES = 2**22

# Target limit on the vectors per shard and on the queries per tile.
TILE_ROWS = 50_000

# Queries sampled for ground truth, to calibrate how many cells an approximate search probes.
CALIBRATION_QUERIES = 300

# Target recall on the calibration sample: 0.9, plus about three standard errors.
TARGET_RECALL = 0.92

# Sentinel fold for a new query row, which may match indexed vectors from any fold.
NEW_QUERY_FOLD = -1

_KMEANS_ITERATIONS = 3

# Maximum number of distances that a task holds in memory at once.
_DISTANCE_BATCH_SIZE = 2**18

# Within a tile: the queries per batch, and the side length of a matrix multiplication block.
_QUERY_BATCH_SIZE = 2**12
_MATMUL_BLOCK_SIZE = 2**9

# Conservative bound on the relative rounding error of a distance from matrix multiplication.
_ROUNDING_TOLERANCE = 1e-10

_PROBE_SCHEMA = "id long, fold long, vector {}, reach double, shard int, first_cell int, cells binary"
_NEIGHBOUR_TYPE = pa.struct(
    {
        "closeness": pa.float64(),
        "id": pa.int64(),
        "distance": pa.float64(),
        "label": pa.int64(),
        "cell": pa.int64(),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbours": pa.list_(_NEIGHBOUR_TYPE)}
)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: a `pool` of vectors and the centroids of their cells.

    The pool has `id`, `label`, `fold`, `vector` and `cell` columns; queries have `id`, `fold` and
    `vector`. Neighbours are ranked by Euclidean distance or, if `decimals` is set, by squared
    distance rounded to that many places. Ties go to the lower id.
    """

    pool: DataFrame
    centroids: np.ndarray
    k: int
    decimals: int | None = None
    tile_rows: int = TILE_ROWS

    @classmethod
    def build(
        cls, vectors_df: DataFrame, k: int, fineness: float = 2, **settings
    ) -> "VectorIndex":
        """Index a non-empty table of n finite vectors into roughly `fineness * sqrt(n)` cells.

        Duplicate vectors are capped at the `k` lowest ids per fold; the rest cannot be neighbours.
        """
        hashed_df = vectors_df.withColumn("sort_key", xxhash64("vector"))
        capped_df = top_n_per_key(hashed_df, ["sort_key", "fold", "vector"], ["id"], k)
        pool = materialize(capped_df.select("id", "label", "fold", "vector"))
        n_vectors, n_dims = pool.selectExpr("count(*)", "max(size(vector))").first()
        n_cells = min(
            math.ceil(fineness * math.sqrt(n_vectors)),
            n_vectors // 4,
            MAX_CENTROID_ENTRIES // n_dims,
        )
        seeds_df = hash_sample(pool, xxhash64("id"), max(n_cells, 1))
        centroids = np.unique(_to_float_matrix(seeds_df.toArrow()["vector"]), axis=0)
        for _ in range(_KMEANS_ITERATIONS):
            centroids = _update_centroids(pool, centroids)
        cell = _nearest_centroid(pool, centroids)
        return cls(materialize(pool.withColumn("cell", cell)), centroids, k, **settings)

    def exact(self, queries_df: DataFrame) -> "Search":
        """Build an exact search, bounding its radius with a first pass over the nearest cells."""
        max_distance = array_max("neighbours.distance")
        radius = sqrt(max_distance * max_distance + self.tie_width).alias("reach")
        bounds_df = Search(self, queries_df, cells=1).neighbours().select("id", radius)
        return Search(self, materialize(queries_df.join(bounds_df, "id")), cells=1)

    def approximate(
        self, queries_df: DataFrame, recall: float = TARGET_RECALL
    ) -> "Search":
        """Build an approximate search that achieves roughly the given `recall`.

        The number of cells to probe depends on how clustered the vectors are, so it is calibrated
        on a sample of the queries.
        """
        sample_df = materialize(
            hash_sample(queries_df, xxhash64(lit(1), "id"), CALIBRATION_QUERIES)
        )
        ground_truth_df = sample_df.join(
            Search(self, sample_df, len(self.centroids)).neighbours(), "id"
        )
        cell_ranks = [0]
        for vector, cells in ground_truth_df.select(
            "vector", "neighbours.cell"
        ).collect():
            cells_by_distance = _squares(np.array([vector]), self.centroids)[
                0
            ].argsort()
            cell_ranks.extend(cells_by_distance.argsort()[cells])
        return Search(
            self, queries_df, cells=1 + math.ceil(np.quantile(cell_ranks, recall))
        )

    @property
    def tie_width(self) -> float:
        """Maximum difference between two squared distances that can still compare as equal."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    @cached_property
    def candidates(self) -> np.ndarray:
        """Out-of-fold vector counts by query fold and cell. The last row is `NEW_QUERY_FOLD`."""
        counts = self.pool.groupBy("fold", "cell").count().toArrow()
        fold, cell, row_counts = map(np.asarray, counts.columns)
        sizes = np.zeros((fold.max() + 2, len(self.centroids)), dtype=np.int64)
        sizes[fold, cell] = row_counts
        return sizes.sum(axis=0) - sizes


class Search:
    """A search that probes each query's nearest `cells`, plus any within its radius (`reach`)."""

    def __init__(self, index: VectorIndex, queries_df: DataFrame, cells: int) -> None:
        self._index = index
        self._spark = queries_df.sparkSession
        radius = col("reach") if "reach" in queries_df.columns else lit(-math.inf)
        fold = when(col("fold") < len(index.candidates), col("fold")).otherwise(
            NEW_QUERY_FOLD
        )
        self._queries = queries_df.select(
            "id", fold.cast("long").alias("fold"), "vector", radius.alias("reach")
        )
        # Give the cells contiguous row offsets, then split that range into equal-sized shards.
        self._sizes = index.candidates[NEW_QUERY_FOLD]
        self._starts = self._sizes.cumsum() - self._sizes
        n_shards = math.ceil(self._sizes.sum() / index.tile_rows)
        k = index.k
        self._shard_rows = math.ceil(self._sizes.sum() / n_shards)
        shard_ranges = (
            np.array([self._starts, self._starts + self._sizes - 1]) // self._shard_rows
        )
        routing_bc = self._spark.sparkContext.broadcast(
            (index.centroids, index.candidates, shard_ranges)
        )

        def route_queries(batches: Batches) -> Iterator[_ShardRoutes]:
            centroids, candidate_counts, shard_ranges = routing_bc.value
            for batch in batches:
                for query_idx, cell in _select_probe_cells(
                    batch, centroids, candidate_counts, cells, k
                ):
                    yield _ShardRoutes(
                        batch, query_idx, cell, candidate_counts, shard_ranges
                    )

        self._routes = route_queries
        *self._visits, self.compared_pairs = array_sum(
            self._queries,
            lambda batches: (
                routes.counts(n_shards) for routes in route_queries(batches)
            ),
            (n_shards + 1,),
        )

    def neighbours(self) -> DataFrame:
        """Return each query's `id` and `neighbours`: structs with `id`, `distance` and `label`."""
        route_queries, k = self._routes, self._index.k
        settings = (k, self._index.decimals, self._index.tie_width)

        def search_tile(probes, indexed_vectors):
            return _nearest_in_tile(probes, indexed_vectors, *settings)

        schema = _PROBE_SCHEMA.format(dict(self._queries.dtypes)["vector"])
        probes_df = self._queries.mapInArrow(
            lambda rows: map(_ShardRoutes.visits, route_queries(rows)), schema
        )
        grouped_probes, grouped_vectors = self._tiles(probes_df)
        tile_results_df = grouped_probes.cogroup(grouped_vectors).applyInArrow(
            search_tile, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
        sorted_neighbours = sort_array(flatten(collect_list("neighbours")))
        return tile_results_df.groupBy("id").agg(
            F.slice(sorted_neighbours, 1, k).alias("neighbours")
        )

    def _tiles(self, probes_df: DataFrame) -> list:
        """Salt each shard's probes across tiles, and replicate the shard's vectors to each tile."""
        tile_rows = self._index.tile_rows
        parallelism = self._spark.sparkContext.defaultParallelism
        probes_per_tile = min(tile_rows, sum(self._visits) // parallelism + 1)
        tile_counts = np.ceil(np.array(self._visits) / probes_per_tile).astype(int)
        tile_spans = collection_literal(
            np.c_[tile_counts.cumsum() - tile_counts, tile_counts].tolist(),
            "array<array<long>>",
        )
        cell_spans = collection_literal(
            np.c_[self._starts, self._sizes].tolist(), "array<array<long>>"
        )

        def hash_into_span(span: Column) -> Column:
            return span[0] + pmod(xxhash64("id"), span[1])

        tile_span = tile_spans[
            floor(hash_into_span(cell_spans[col("cell")]) / self._shard_rows)
        ]
        replica_tile = explode(
            when(
                tile_span[1] > 0,
                sequence(tile_span[0], tile_span[0] + tile_span[1] - 1),
            )
        )
        salted_probes_df = probes_df.withColumn(
            "tile", hash_into_span(tile_spans[col("shard")])
        )
        replicated_pool_df = self._index.pool.withColumn("tile", replica_tile)

        # Tiles are few and compute-heavy, so partition them round-robin and never coalesce them.
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(min(int(tile_counts.sum()), shuffle_partitions), parallelism)
        partition_id = (col("tile") % n_partitions).cast("int")
        assigned_dfs = (
            df.withColumn("task", partition_id)
            for df in (salted_probes_df, replicated_pool_df)
        )
        return [
            df.repartitionById(n_partitions, "task").groupBy("task", "tile")
            for df in assigned_dfs
        ]


class _ShardRoutes:
    """Routes queries to shards, given the (query, cell) pairs from `_select_probe_cells`.

    `shard_ranges` holds each cell's first and last shard. A segment is the part of a cell that is
    stored in one shard.
    """

    def __init__(
        self,
        queries: pa.RecordBatch,
        query_idx: np.ndarray,
        cell: np.ndarray,
        candidate_counts: np.ndarray,
        shard_ranges: np.ndarray,
    ) -> None:
        self._queries, (first_shard, last_shard) = queries, shard_ranges
        self._pairs = candidate_counts[
            queries["fold"].to_numpy()[query_idx], cell
        ].sum()
        n_segments = (last_shard[cell] - first_shard[cell] + 1) * (
            candidate_counts[NEW_QUERY_FOLD, cell] > 0
        )
        shard = (first_shard[cell] - n_segments.cumsum() + n_segments).repeat(
            n_segments
        ) + np.arange(n_segments.sum())
        query_idx = query_idx.repeat(n_segments)
        self._cell = cell.repeat(n_segments)
        is_probe_start = run_start_mask(query_idx) | run_start_mask(shard)
        self._query = query_idx[is_probe_start]
        self._shard = shard[is_probe_start]
        self._visit = is_probe_start.cumsum() - 1
        self._first_cell = last_shard.searchsorted(self._shard)
        self._n_cells = (
            first_shard.searchsorted(self._shard, "right") - self._first_cell
        )

    def counts(self, n_shards: int) -> np.ndarray:
        """Return the probe count per shard, followed by the number of vector pairs compared."""
        return np.append(np.bincount(self._shard, minlength=n_shards), self._pairs)

    def visits(self) -> pa.RecordBatch:
        """Return one row per query and probed shard, with a bitmask of the cells to probe."""
        offsets = np.append(0, (-(-self._n_cells // 8)).cumsum())
        bits = np.zeros(8 * offsets[-1], dtype=bool)
        bits[(8 * offsets[:-1] - self._first_cell)[self._visit] + self._cell] = True
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(np.packbits(bits)),
        ]
        return (
            self._queries.take(self._query)
            .append_column("shard", pa.array(self._shard, pa.int32()))
            .append_column("first_cell", pa.array(self._first_cell, pa.int32()))
            .append_column(
                "cells", pa.Array.from_buffers(pa.binary(), len(self._query), buffers)
            )
        )


def _to_float_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_matrix(column).astype(float)


def _split_into_chunks(
    rows, columns: int, max_entries: int = _DISTANCE_BATCH_SIZE
) -> list:
    chunk_size = max(max_entries // columns, 1)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product. Fast, but subject to rounding error."""
    return _augment_queries(left) @ _augment_indexed_vectors(right).T


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    return np.c_[vectors, (vectors**2).sum(axis=1), np.ones(len(vectors))]


def _augment_indexed_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.c_[-2 * vectors, np.ones(len(vectors)), (vectors**2).sum(axis=1)]


def _rounding_error_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an upper bound on the rounding error of `_squares` for each row of `left`."""
    return _ROUNDING_TOLERANCE * ((left**2).sum(axis=1) + (right**2).sum(axis=1).max())


def _iter_candidate_cells(
    vectors: np.ndarray, centroids: np.ndarray, radius: np.ndarray | float = 0.0
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, candidate cells, squared distances) for each group of nearby vectors.

    A few centroids serve as pivots for pruning. For a vector at distance d from a pivot, its
    nearest centroid and that of any point within `radius` lie within 2 (d + radius) of the pivot.
    """
    left = _augment_queries(vectors)
    right = _augment_indexed_vectors(centroids)
    step = math.isqrt(len(centroids))
    pivots = _augment_queries(centroids[::step])
    pivot_sq_dists = left @ right[::step].T
    nearest_pivot = pivot_sq_dists.argmin(axis=1)
    error_bound = _rounding_error_bound(vectors, centroids)
    max_sq_dist = (
        4 * (np.sqrt(abs(pivot_sq_dists.min(axis=1)) + error_bound) + radius) ** 2
        + error_bound
    )
    order = nearest_pivot.argsort(kind="stable")
    for rows in (order[group] for group in run_slices(nearest_pivot[order])):
        is_pruned = right @ pivots[nearest_pivot[rows[0]]] > max_sq_dist[rows].max()
        candidate_cells = np.flatnonzero(~is_pruned)
        candidate_centroids = right[candidate_cells] if is_pruned.any() else right
        for chunk in _split_into_chunks(rows, len(candidate_cells)):
            yield chunk, candidate_cells, left[chunk] @ candidate_centroids.T


def _assign_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cells = np.empty(len(vectors), dtype=np.int64)
    for rows, candidate_cells, sq_dists in _iter_candidate_cells(vectors, centroids):
        cells[rows] = candidate_cells[sq_dists.argmin(axis=1)]
    return cells


def _nearest_centroid(pool: DataFrame, centroids: np.ndarray) -> Column:
    centroids_bc = pool.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("long")
    def assign_cells_udf(column: pa.Array) -> pa.Array:
        return pa.array(_assign_cells(_to_float_matrix(column), centroids_bc.value))

    return assign_cells_udf("vector")


def _update_centroids(pool: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, dropping empty cells."""
    centroids_bc = pool.sparkSession.sparkContext.broadcast(centroids)
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_by_cell(batches: Batches) -> Iterator[np.ndarray]:
        partial_sums = np.zeros(shape)
        for vectors in (_to_float_matrix(batch["vector"]) for batch in batches):
            vectors_with_count = np.c_[vectors, np.ones(len(vectors))]
            np.add.at(
                partial_sums,
                _assign_cells(vectors, centroids_bc.value),
                vectors_with_count,
            )
        yield partial_sums

    totals = array_sum(
        pool.select("vector"), sum_by_cell, shape, pool.rdd.getNumPartitions()
    )
    non_empty = totals[totals[:, -1] > 0]
    # Round to float32 to mask summation-order differences, so reruns produce the same cells.
    return (non_empty[:, :-1] / non_empty[:, -1:]).astype(np.float32).astype(float)


def _select_probe_cells(
    queries: pa.RecordBatch,
    centroids: np.ndarray,
    candidate_counts: np.ndarray,
    cells: int,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query index, cell) pairs to probe, as parallel arrays.

    Each query's pairs are contiguous and sorted by cell. Its cells hold at least `k` candidates, or
    all of them if there are fewer.
    """
    vectors = _to_float_matrix(queries["vector"])
    radius = queries["reach"].to_numpy()
    folds = queries["fold"].to_numpy()
    error_bound = _rounding_error_bound(vectors, centroids)[:, None]
    needs_more_cells = np.zeros(len(vectors), dtype=bool)

    def build_probe_pairs(
        rows: np.ndarray,
        candidate_cells: np.ndarray,
        sq_dists: np.ndarray,
        probe_mask: np.ndarray,
    ):
        if (radius[rows] >= 0).any():
            # A cell lies beyond the hyperplane bisecting its centroid and the query's nearest one.
            centroid_sq_dists = _squares(
                centroids[candidate_cells[sq_dists.argmin(axis=1)]],
                centroids[candidate_cells],
            )
            margin = (
                2
                * radius[rows, None]
                * np.sqrt(abs(centroid_sq_dists) + error_bound[rows])
            )
            probe_mask |= (
                sq_dists - sq_dists.min(axis=1)[:, None] <= margin + error_bound[rows]
            )
        row_idx, col_idx = np.divmod(np.flatnonzero(probe_mask), len(candidate_cells))
        return rows[row_idx], candidate_cells[col_idx]

    pruning_radius = np.maximum(radius, 0) if cells == 1 else math.inf
    for rows, candidate_cells, sq_dists in _iter_candidate_cells(
        vectors, centroids, pruning_radius
    ):
        if cells == 1:
            nearest = sq_dists.argmin(axis=1)[:, None]
        else:
            nearest = sq_dists.argpartition(min(cells, len(candidate_cells)) - 1)[
                :, :cells
            ]
        probe_mask = np.zeros(sq_dists.shape, dtype=bool)
        np.put_along_axis(probe_mask, nearest, True, axis=1)
        needs_more_cells[rows] = (
            candidate_counts[folds[rows, None], candidate_cells[nearest]].sum(axis=1)
            < k
        )
        if (has_enough := ~needs_more_cells[rows]).any():
            yield build_probe_pairs(
                rows[has_enough],
                candidate_cells,
                sq_dists[has_enough],
                probe_mask[has_enough],
            )

    for rows in _split_into_chunks(np.flatnonzero(needs_more_cells), len(centroids)):
        sq_dists = _squares(vectors[rows], centroids)
        order, probe_mask = sq_dists.argsort(axis=1), np.empty(
            sq_dists.shape, dtype=bool
        )
        ordered_counts = candidate_counts[folds[rows, None], order]
        np.put_along_axis(
            probe_mask,
            order,
            ordered_counts.cumsum(axis=1) - ordered_counts < k,
            axis=1,
        )
        yield build_probe_pairs(rows, np.arange(len(centroids)), sq_dists, probe_mask)


def _nearest_in_tile(
    probes: pa.Table,
    indexed_vectors: pa.Table,
    k: int,
    decimals: int | None,
    tie_tolerance: float,
) -> pa.Table:
    """Return each query's `k` nearest neighbours in its probed cells, with exact distances."""
    if not (probes.num_rows and indexed_vectors.num_rows):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shard, results = _Shard(indexed_vectors), []
    for chunk in _split_into_chunks(probes, 1, _QUERY_BATCH_SIZE):
        top_k = _TopKNeighbours(chunk, shard, k, decimals, tie_tolerance)
        for query_idx, vector_slice in shard.meetings(chunk):
            for start in range(
                vector_slice.start, vector_slice.stop, _MATMUL_BLOCK_SIZE
            ):
                stop = min(start + _MATMUL_BLOCK_SIZE, vector_slice.stop)
                for query_block in _split_into_chunks(
                    query_idx, stop - start, _MATMUL_BLOCK_SIZE**2
                ):
                    top_k.compare(query_block, slice(start, stop))
        results.append(top_k.table())
    return pa.concat_tables(results)


class _Shard:
    """A tile's indexed vectors as NumPy arrays, sorted by cell."""

    def __init__(self, indexed_vectors: pa.Table) -> None:
        order = indexed_vectors["cell"].to_numpy().argsort(kind="stable")
        self.ids, self.labels, self.folds, self.cells = (
            indexed_vectors[name].to_numpy()[order]
            for name in ("id", "label", "fold", "cell")
        )
        inverse_order = order.argsort()
        n_dims = len(indexed_vectors["vector"][0])
        self.factors = np.empty((len(order), n_dims + 2))
        for rows in _split_into_chunks(
            range(len(order)), n_dims, _MATMUL_BLOCK_SIZE**2
        ):
            vectors = _to_float_matrix(
                indexed_vectors["vector"][rows.start : rows.stop]
            )
            self.factors[inverse_order[rows.start : rows.stop]] = (
                _augment_indexed_vectors(vectors)
            )

    def meetings(self, probes: pa.Table) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield (query indices, vector slice) for full-shard probes, then for the rest by cell."""
        packed = np.frombuffer(b"".join(probes["cells"].to_numpy()), np.uint8)
        cell_offsets = (
            self.cells[run_start_mask(self.cells)] - probes["first_cell"][0].as_py()
        )
        mask_bytes = packed.reshape(len(probes), -1).T.copy()
        probe_mask = np.unpackbits(mask_bytes, axis=0).view(bool)[cell_offsets]
        is_full_scan = probe_mask.all(axis=0)
        yield np.flatnonzero(is_full_scan), slice(0, len(self.ids))
        probe_mask &= ~is_full_scan
        yield from zip(map(np.flatnonzero, probe_mask), run_slices(self.cells))


class _TopKNeighbours:
    """Tracks the running top `k` neighbours within a shard for a batch of queries.

    Matrix products are used only for pruning. The remaining candidates get exact distances and are
    periodically truncated to `k` per query, which bounds memory even when there are many near ties.
    """

    def __init__(
        self,
        probes: pa.Table,
        shard: _Shard,
        k: int,
        decimals: int | None,
        tie_tolerance: float,
    ) -> None:
        self._shard = shard
        self._k = k
        self._decimals = decimals
        self._ids = probes["id"].to_numpy()
        self._folds = probes["fold"].to_numpy()
        self._factors = _augment_queries(_to_float_matrix(probes["vector"]))
        self._slack = (
            _ROUNDING_TOLERANCE * (self._factors[:, -2] + shard.factors[:, -1].max())
            + tie_tolerance
        )
        self._bound = probes["reach"].to_numpy() ** 2 + self._slack
        self._pairs = np.zeros((2, 0), int)
        self._squares = np.zeros(0)
        self._pending, self._n_pending = [], 0

    def compare(self, query_idx: np.ndarray, vector_slice: slice) -> None:
        """Buffer the vectors that may be in these queries' top `k`, allowing for rounding."""
        shard, k = self._shard, self._k
        sq_dists = self._factors.take(query_idx, axis=0) @ shard.factors[vector_slice].T
        within_bound = sq_dists <= self._bound[query_idx, None]
        if np.count_nonzero(within_bound) > 2 * k * len(query_idx):
            np.putmask(
                sq_dists,
                self._folds[query_idx, None] == shard.folds[vector_slice],
                np.inf,
            )
            kth_bound = np.partition(sq_dists, k - 1)[:, k - 1] + self._slack[query_idx]
            self._bound[query_idx] = np.minimum(self._bound[query_idx], kth_bound)
            within_bound = sq_dists <= self._bound[query_idx, None]
        row_idx, col_idx = np.divmod(
            np.flatnonzero(within_bound), within_bound.shape[1]
        )
        pairs = np.array([query_idx[row_idx], vector_slice.start + col_idx])
        self._pending.append(pairs[:, self._folds[pairs[0]] != shard.folds[pairs[1]]])
        self._n_pending += self._pending[-1].shape[1]
        if self._n_pending > 2 * k * len(self._ids):
            self._settle()

    def table(self) -> pa.Table:
        """Return the nearest neighbours as an Arrow table with `_SEARCH_RESULT_SCHEMA`."""
        self._settle()
        shard, (query_idx, vector_idx) = self._shard, self._pairs
        ranking_fields = [
            self._closeness(self._squares),
            shard.ids[vector_idx],
            np.sqrt(self._squares),
        ]
        fields = [*ranking_fields, shard.labels[vector_idx], shard.cells[vector_idx]]
        neighbours = pa.record_batch(
            fields, schema=pa.schema(_NEIGHBOUR_TYPE)
        ).to_struct_array()
        offsets = np.flatnonzero(run_start_mask(query_idx))
        neighbour_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(query_idx)), neighbours
        )
        return pa.table(
            [self._ids[query_idx[offsets]], neighbour_lists],
            schema=_SEARCH_RESULT_SCHEMA,
        )

    def _settle(self) -> None:
        pairs = np.concatenate([self._pairs, *self._pending], axis=1)
        sq_dists = [self._squares]
        for new_pairs in _split_into_chunks(
            pairs.T[len(self._squares) :], self._factors.shape[1], 2**16
        ):
            left = self._factors[new_pairs[:, 0], :-2]
            right = self._shard.factors[new_pairs[:, 1], :-2]
            # Indexed vectors are stored scaled by -2, so halving gives the exact negated vector.
            sq_dists.append(((left + right / 2) ** 2).sum(axis=1))
        sq_dists = np.concatenate(sq_dists)
        order = np.lexsort(
            (self._shard.ids[pairs[1]], self._closeness(sq_dists), pairs[0])
        )
        pair_counts = np.bincount(pairs[0])
        rank = np.arange(len(order)) - (pair_counts.cumsum() - pair_counts).repeat(
            pair_counts
        )
        top_k_idx = order[rank < self._k]
        kth_idx = order[rank == self._k - 1]
        queries_with_k = pairs[0, kth_idx]
        self._bound[queries_with_k] = np.minimum(
            self._bound[queries_with_k], sq_dists[kth_idx] + self._slack[queries_with_k]
        )
        self._pairs, self._squares = pairs[:, top_k_idx], sq_dists[top_k_idx]
        self._pending, self._n_pending = [], 0

    def _closeness(self, sq_dists: np.ndarray) -> np.ndarray:
        return (
            np.sqrt(sq_dists)
            if self._decimals is None
            else sq_dists.round(self._decimals)
        )
