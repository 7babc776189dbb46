"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated, then sharded by bit masks so that any two within the Hamming radius
share a shard (Manku et al., 2007). Each shard's tree is built and probed in a single task. A skewed
shard is split into several trees, which are broadcast to the tasks holding the rest of the shard,
or shuffle-joined if their measured size exceeds the broadcast threshold.

Skew is caused by large groups of near-duplicates. An initial linear pass connects most of such a
group, and values already known to belong to it are not compared with each other again.
"""

import math
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foldwise.functions.batches import (
    Batches,
    iter_groups,
    run_slices,
    run_start_mask,
    align_batches_by_key,
)
from foldwise.llm.bk_trees import BITS, Forest
from foldwise.llm.components import EDGE_SCHEMA, find_component_roots, contract_edges
from foldwise.llm.texts import (
    encode_texts,
    map_text,
    drop_null_ids,
    select_ids_and_texts,
)
from foldwise.operators.joins import BROADCAST_THRESHOLD_BYTES, lookup_join, salted_join
from foldwise.operators.ordered import top_n_per_key
from foldwise.sources.folders import materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42

# Approximate maximum number of fingerprints per tree.
TREE_SIZE = 512

# More masks give smaller shards, but each mask adds a copy of every fingerprint.
_MAX_MASKS = 128

_TREE_SCHEMA = "shard long, part long, nodes array<long>, edges array<long>"
_PROBES_SCHEMA = "shard long, parts long, probes array<long>"


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the `text` column as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is 1 if it is set in the
    XXH64 of more than half of the shingles, so ties give 0. Text shorter than a shingle is treated
    as a single shingle, and text with no words has fingerprint 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in encode_texts(texts)], pa.int64()
        )

    return map_text(hash_texts, "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, and its group's smallest id as `component_id`.

    Groups are connected components of fingerprints within Hamming distance `radius`. Null and empty
    texts have fingerprint 0, so they share a group. Duplicate input rows are preserved.
    """
    fingerprints = materialize(
        select_ids_and_texts(docs).select(
            "doc_id", fingerprint(shingle_words).alias("fingerprint")
        )
    )
    roots = find_component_roots(
        find_hamming_edges(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    joined = salted_join(fingerprints, roots, ["fingerprint"])
    with_roots = materialize(joined.withColumn("root", coalesce("root", "fingerprint")))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(with_roots, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    canonical_ids = groups.select(col("component_id").alias("doc_id")).distinct()
    keyed_docs = drop_null_ids(docs).select("doc_id", struct("*").alias("doc"))
    unique_docs = top_n_per_key(keyed_docs, ["doc_id"], ["doc.text"], 1)
    return unique_docs.join(canonical_ids, "doc_id", "semi").select("doc.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return edges giving the same components as all `fingerprint` pairs within `radius` bits."""
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be between 0 and {BITS - 1}")
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    masks = build_shard_masks(distinct.count(), radius, tree_size)
    shard_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = distinct.withColumn("shard", explode(array(shard_keys)))
    skewed_shards = materialize(
        members.groupBy("shard").count().filter(col("count") > tree_size)
    )
    if skewed_shards.isEmpty():
        return _find_edges_within_shards(members, radius)

    members = lookup_join(members, skewed_shards, ["shard"], broadcast_bytes)
    skewed_members = materialize(
        members.dropna().drop("count").orderBy("shard", "fingerprint")
    )
    neighbour_edges = skewed_members.mapInArrow(
        partial(_probe_neighbours, radius, tree_size), EDGE_SCHEMA
    )
    small_shard_edges = _find_edges_within_shards(
        members.filter(col("count").isNull()), radius
    )
    known_roots = find_component_roots(small_shard_edges.union(neighbour_edges))
    candidates = _open_visits(skewed_members, known_roots, tree_size, broadcast_bytes)
    return known_roots.union(
        candidates.mapInArrow(partial(_probe_joined_trees, radius), EDGE_SCHEMA)
    )


def build_shard_masks(n_values: int, radius: int, tree_size: int) -> list[int]:
    """Build signed bit masks so that any two values within `radius` bits match under at least one.

    The bits are split into blocks, and each mask omits `radius` of them. The block count is chosen
    so that uniformly distributed values fill about a quarter of a tree per shard.
    """
    target_bits, n_blocks = math.log2(max(4 * n_values / tree_size, 1)), radius + 1
    while (
        BITS * (1 - radius / n_blocks) < target_bits
        and math.comb(n_blocks + 1, radius) <= _MAX_MASKS
    ):
        n_blocks += 1
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _find_edges_within_shards(members: DataFrame, radius: int) -> DataFrame:
    partitioned = _partition_by_tree(
        members.select(col("shard").alias("tree"), "fingerprint")
    )
    return partitioned.mapInArrow(partial(_probe_local_trees, radius), EDGE_SCHEMA)


def _open_visits(
    members: DataFrame, known_roots: DataFrame, tree_size: int, broadcast_bytes: int
) -> DataFrame:
    """Join `probes` to the trees that could yield edges not already implied by `known_roots`.

    A shard's largest known component (`core`) needs no tree. The remaining values are hash
    partitioned into trees. Each tree is probed by the core, its own values and those of later trees.
    """
    roots = known_roots.withColumnRenamed("node", "fingerprint")
    joined = members.join(roots, "fingerprint", "left")
    with_roots = materialize(joined.withColumn("root", coalesce("root", "fingerprint")))
    shard_layouts = (
        with_roots.groupBy("shard", "root")
        .count()
        .groupBy("shard")
        .agg(
            F.max(struct("count", "root"))["root"].alias("core"),
            ceil((F.sum("count") - F.max("count")) / tree_size).alias("parts"),
        )
    )
    unresolved = lookup_join(
        with_roots, shard_layouts, ["shard"], broadcast_bytes
    ).filter("parts > 0")
    non_core = (
        unresolved.filter("root <> core")
        .withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
        .withColumn("tree", xxhash64("shard", "part"))
    )
    trees = materialize(
        _partition_by_tree(non_core).mapInArrow(_build_trees, _TREE_SCHEMA)
    )
    core = unresolved.filter("root = core").sortWithinPartitions("shard")
    probes = (
        core.mapInArrow(_pack_probes, _PROBES_SCHEMA)
        .union(trees.select("shard", col("part") + 1, "nodes"))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    return lookup_join(probes, trees, ["shard", "part"], broadcast_bytes).dropna(
        subset="nodes"
    )


def _partition_by_tree(members: DataFrame) -> DataFrame:
    return members.repartition("tree").sortWithinPartitions("tree", "fingerprint")


def _probe_local_trees(radius: int, batches: Batches) -> Batches:
    def iter_matches():
        for table in align_batches_by_key(batches, "tree"):
            tree_no = np.cumsum(run_start_mask(table["tree"].to_numpy())) - 1
            values = table["fingerprint"].to_numpy()
            yield from Forest.grow(tree_no, values).matches(tree_no, values, radius)

    return contract_edges(iter_matches())


def _probe_neighbours(radius: int, tree_size: int, batches: Batches) -> Batches:
    """Search within chunks of sorted fingerprints, which share leading bits and so often match."""

    def iter_matches():
        for batch in filter(len, batches):
            values = batch["fingerprint"].to_numpy()
            tree_no = np.arange(len(values)) // tree_size
            yield from Forest.grow(tree_no, values).matches(tree_no, values, radius)

    return contract_edges(iter_matches())


def _build_trees(batches: Batches) -> Batches:
    for table in iter_groups(batches, "tree"):
        values = table["fingerprint"].to_numpy()
        tree = Forest.grow(np.zeros_like(values), values)
        tree_key = table.select(["shard", "part"])[:1].to_pydict()
        yield pa.record_batch(
            {**tree_key, "nodes": [tree.values], "edges": [tree.edges]}
        )


def _pack_probes(batches: Batches) -> Batches:
    for batch in batches:
        for rows in run_slices(batch["shard"].to_numpy()):
            shard_info = batch.select(["shard", "parts"])[rows][:1].to_pydict()
            yield pa.record_batch(
                {**shard_info, "probes": [batch["fingerprint"][rows].to_numpy()]}
            )


def _probe_joined_trees(radius: int, batches: Batches) -> Batches:
    def iter_matches():
        for batch in batches:
            for row in zip(batch["probes"], batch["nodes"], batch["edges"]):
                probes, nodes, edges = (cell.values.to_numpy() for cell in row)
                yield from Forest(nodes, edges).matches(
                    np.zeros_like(probes), probes, radius
                )

    return contract_edges(iter_matches())
