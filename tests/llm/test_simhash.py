"""Test SimHash fingerprints, BK-trees and connected components against reference implementations."""

import re

import numpy as np
import pytest
import xxhash

from foldwise.llm import components, queries, simhash
from foldwise.llm.bk_trees import Forest, hamming_distance
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    NULL_AND_DUPLICATE_ID_ROWS,
    create_edge_case_documents_df,
)
from tests.support import rows_of, spark_settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return sum(bit << position for position, bit in enumerate(bits))


def reference_connected_components(
    ids, fingerprints: np.ndarray, radius: int = 4
) -> list[int]:
    adjacency = hamming_distance(fingerprints[:, None], fingerprints) <= radius
    labels = np.array(ids)
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, 2**63 - 1).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, a third in one dense cluster and the rest in small clusters."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63, count // 6)
    fingerprints = centres[
        rng.integers(len(centres), size=count) * (np.arange(count) % 3 > 0)
    ]
    for _ in range(3):
        fingerprints ^= 1 << rng.integers(64, size=count)
    return np.unique(fingerprints)


def test_near_duplicate_groups_match_reference(sample):
    docs = sample.sql("SELECT doc_id, text FROM documents ORDER BY doc_id")
    fingerprints = np.array([plain_fingerprint(text) for text in docs.text], np.uint64)
    result = sample.run(queries.near_duplicate_groups).sort_values("doc_id")
    assert list(result.fingerprint) == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert list(result.component_id) == reference_connected_components(
        docs.doc_id, fingerprints.view(np.int64)
    )
    assert result.component_id.nunique() < result.fingerprint.nunique() < len(result)


def test_edge_case_texts_match_reference(spark):
    ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    fingerprints = np.array(list(map(plain_fingerprint, texts)), np.uint64).view(
        np.int64
    )
    expected = list(
        zip(
            ids,
            fingerprints.tolist(),
            reference_connected_components(ids, fingerprints),
        )
    )
    assert (
        rows_of(
            simhash.find_near_duplicate_groups(create_edge_case_documents_df(spark))
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs_df = create_edge_case_documents_df(
        spark, EDGE_CASE_ROWS + NULL_AND_DUPLICATE_ID_ROWS
    )
    expected_df = docs_df.filter(f"doc_id NOT IN (0, 1, 8, {2**63 - 1})").distinct()
    assert rows_of(simhash.drop_near_duplicates(docs_df)) == rows_of(expected_df)


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_bk_forest_radius_search_matches_brute_force(radius):
    fingerprints = np.append(generate_clustered_fingerprints(900), [0, -1])
    tree_ids = np.arange(len(fingerprints)) % 3
    matches = Forest.grow(tree_ids, fingerprints).matches(
        tree_ids, fingerprints, radius
    )
    actual_pairs = sorted(pair for left, right in matches for pair in zip(left, right))
    distances = hamming_distance(fingerprints[:, None], fingerprints)
    is_match = (distances > 0) & (distances <= radius) & (tree_ids[:, None] == tree_ids)
    assert actual_pairs == sorted(map(tuple, fingerprints[np.argwhere(is_match)]))


@pytest.mark.parametrize(("n_values", "n_masks"), [(0, 5), (10**7, 15), (10**10, 35)])
def test_near_duplicates_share_a_shard_at_any_corpus_size(n_values, n_masks):
    masks = np.array(simhash.build_shard_masks(n_values, 4, simhash.TREE_SIZE))
    bit_flips = np.bitwise_or.reduce(
        1 << np.random.default_rng(2).integers(64, size=(4, 5000))
    )
    assert len(masks) == n_masks and (bit_flips[:, None] & masks == 0).any(axis=1).all()


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_oversized_shards_preserve_connected_components(spark, broadcast_bytes):
    fingerprints = generate_clustered_fingerprints(1200)
    fingerprints_df = create_small_df(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    )
    edges_df = simhash.find_hamming_edges(
        fingerprints_df, 4, tree_size=16, broadcast_bytes=broadcast_bytes
    )
    roots = reference_connected_components(fingerprints, fingerprints)
    expected = [(node, root) for node, root in zip(fingerprints, roots) if node != root]
    assert rows_of(components.find_component_roots(edges_df)) == expected


def generate_near_duplicate_fingerprints(count: int, flip_chance: float) -> np.ndarray:
    """Generate distinct fingerprints around one centre, with skewed per-bit flip probabilities."""
    rng = np.random.default_rng(4)
    bit_flips = rng.random((count, 64)) < flip_chance * rng.random(64) ** 4
    return np.unique(
        np.packbits(bit_flips, axis=1).view(np.int64) ^ 0x1234_5678_9ABC_DEF0
    )


@pytest.mark.parametrize("flip_chance", [0.3, 0.6])
def test_sparse_near_duplicate_cluster_preserves_connected_components(
    spark, flip_chance
):
    fingerprints = generate_near_duplicate_fingerprints(2500, flip_chance)
    fingerprints_df = create_small_df(
        spark, zip(fingerprints.tolist()), "fingerprint long"
    )
    roots = reference_connected_components(fingerprints, fingerprints)
    expected = [(node, root) for node, root in zip(fingerprints, roots) if node != root]
    assert len(set(roots)) > 1
    assert (
        rows_of(
            components.find_component_roots(
                simhash.find_hamming_edges(fingerprints_df, 4, 32)
            )
        )
        == expected
    )


def test_most_pairwise_comparisons_are_pruned_in_large_cluster(spark, monkeypatch):
    fingerprints = generate_near_duplicate_fingerprints(60_000, 0.3)
    open_visits = simhash._open_visits
    compared_ratios = []

    def spy_open_visits(members_df, *args):
        visits_df = open_visits(members_df, *args)
        compared_pairs = visits_df.selectExpr(
            "sum(size(probes) * size(nodes))"
        ).first()[0]
        total_pairs = (
            members_df.groupBy("shard")
            .count()
            .selectExpr("sum(count * count / 2)")
            .first()[0]
        )
        compared_ratios.append(compared_pairs / total_pairs)
        return visits_df

    monkeypatch.setattr(simhash, "_open_visits", spy_open_visits)
    simhash.find_hamming_edges(
        create_small_df(spark, zip(fingerprints.tolist()), "fingerprint long"), 4
    )
    assert compared_ratios[0] < 0.1


def test_long_path_across_partitions_forms_one_component(spark):
    path = np.random.default_rng(3).permutation(np.arange(-300, 300)).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(1000, 999)]
    with spark_settings(spark, NO_PARTITION_COALESCING):
        roots_df = components.find_component_roots(
            create_small_df(spark, edges, components.EDGE_SCHEMA)
        )
    assert rows_of(roots_df) == [(node, -300) for node in range(-299, 300)] + [
        (1000, 999)
    ]
