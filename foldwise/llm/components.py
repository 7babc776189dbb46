"""Distributed connected components over a partitioned edge list."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from foldwise.functions.batches import Batches, align_batches_by_key
from foldwise.operators.joins import salted_join
from foldwise.sources.folders import materialize

# Every edge points from a node to one with a smaller id.
EDGE_SCHEMA = "node long, root long"

Edges = tuple[np.ndarray, np.ndarray]

_EDGE_BUFFER_SIZE = 2**19


def contract_edges(edges: Iterable[Edges]) -> Batches:
    """Contract a task's edges into star graphs with the same connectivity, in bounded memory.

    This reduces the output for a densely connected component to about one edge per node.
    """
    buffer, n_buffered = [], 0
    for src, dst in edges:
        buffer.append(np.stack([src, dst]))
        n_buffered += len(src)
        if n_buffered > _EDGE_BUFFER_SIZE:
            star_edges = _to_star_edges(np.hstack(buffer))
            buffer = [star_edges]
            n_buffered = star_edges.shape[1]
            if n_buffered > _EDGE_BUFFER_SIZE // 2:
                yield pa.record_batch(list(star_edges), names=["node", "root"])
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(buffer))), names=["node", "root"]
        )


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the component's smallest node. Roots have no row.

    Each iteration redirects edges to their target's target (pointer jumping), then merges each
    node's targets. This reduces the edge count or the sum of target ids until only star graphs
    remain. The number of iterations is logarithmic in the length of the longest path.
    """
    edges_df = materialize(edges_df)
    prev_stats = None
    stats = _get_convergence_stats(edges_df)
    while stats != prev_stats and stats.links:
        parents_df = edges_df.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        redirected_df = salted_join(edges_df, parents_df, ["root"]).select(
            "node", coalesce("onward", "root").alias("root")
        )
        partitioned_df = redirected_df.repartition("node").sortWithinPartitions("node")
        edges_df = materialize(partitioned_df.mapInArrow(_merge_targets, EDGE_SCHEMA))
        prev_stats = stats
        stats = _get_convergence_stats(edges_df)
    return edges_df


def _get_convergence_stats(edges_df: DataFrame):
    return edges_df.agg(
        count("*").alias("links"), F.sum(col("root").cast("decimal(38)"))
    ).first()


def _merge_targets(batches: Batches) -> Batches:
    tables = align_batches_by_key(batches, "node")
    return contract_edges(
        (table["node"].to_numpy(), table["root"].to_numpy()) for table in tables
    )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a 2 x N edge array to edges from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]
