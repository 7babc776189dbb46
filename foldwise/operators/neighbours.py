"""Exact k-nearest neighbours on one-hot rows, using equi-joins instead of an all-pairs comparison.

A pattern is a distinct encoded feature vector. Two rows with `q` and `t` active indicators, `s` of
them shared, have Hamming distance `q + t - 2s`. Training patterns are therefore indexed by every
subset of their indicators, and each query joins to this inverted index on its own subsets.
A true neighbour must have one of the `k` lowest ids for the subset it shares with the query,
because every row with that subset and the same indicator count is at least as close. The index
thus needs only `k` entries per subset, indicator count and fold, and the cost is linear in the
number of distinct patterns.

With many features there are too many subsets to enumerate. Distances are then computed by brute
force in tiles of bounded size, which yields the same neighbours.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from foldwise.functions.arrays import from_matrix, to_matrix
from foldwise.functions.batches import run_slices
from foldwise.operators.encoding import CODES, OneHotEncoder
from foldwise.operators.ordered import top_n_per_key
from foldwise.sources.folders import materialize

# A pattern with n features has up to 2^n subsets. Above this feature count, tiling is cheaper.
MAX_SUBSET_FEATURES = 10

# Approximate number of queries, and of training patterns, per tile.
TILE_PATTERNS = 2000


class PatternIndex:
    """Index for finding up to `k` nearest neighbours among training rows.

    `groups` has one row per `codes` and `fold`. Its `members` are limited to the `k` rows with the
    lowest ids, and `head` is the minimum id.
    """

    def __init__(self, groups: DataFrame, encoder: OneHotEncoder, k: int) -> None:
        self.groups = groups
        self.k = k
        self._encoder = encoder
        self._spare = encoder.width
        self._n_features = len(encoder.features)

    @classmethod
    def build(
        cls, rows: DataFrame, encoder: OneHotEncoder, n_folds: int, k: int
    ) -> "PatternIndex":
        """Build an index from `rows` with columns `id`, `label`, `fold` and `codes`."""
        # A single key for codes and fold keeps the sort within each task cheap.
        keyed = rows.withColumn(
            "group_key", expr(_pattern_key_sql(encoder, folds=n_folds))
        )
        groups = (
            top_n_per_key(keyed, ["group_key"], ["id"], k)
            .groupBy("group_key", CODES, "fold")
            .agg(
                expr("min(id) AS head"),
                expr("collect_list(struct(id, label)) AS members"),
            )
        )
        return cls(materialize(groups.drop("group_key")), encoder, k)

    def nearest(self, queries: DataFrame, held_out: Sequence[int]) -> DataFrame:
        """Return the `neighbours` of each distinct `codes` in `queries`, sorted by distance and id.

        Each neighbour is a struct of Hamming `distance`, `id`, `label` and `fold`. The array starts
        with the `k` nearest rows, even after any single fold in `held_out` is filtered out.
        The result is partitioned by `query`, a key that identifies the codes.
        """
        inactive_code = self._spare
        distance_sql = " + ".join(
            f"if({CODES}[{i}] = theirs[{i}], 0,"
            f" int({CODES}[{i}] <> {inactive_code}) + int(theirs[{i}] <> {inactive_code}))"
            for i in range(self._n_features)
        )
        distinct_queries = queries.select(CODES).distinct()
        if self._n_features <= MAX_SUBSET_FEATURES:
            candidates = self._subset_candidates(distinct_queries, held_out)
        else:
            candidates = self._tile_candidates(materialize(distinct_queries))
        groups = self.groups.withColumnRenamed(CODES, "theirs")
        distances = candidates.join(groups, "head").selectExpr(
            "query", CODES, f"{distance_sql} AS distance", "fold", "head", "members"
        )
        # A fold's k nearest rows are always within its k nearest groups.
        nearest_groups = top_n_per_key(
            distances, ["query", "fold"], ["distance", "head"], self.k
        )
        rows_sql = "transform(members, m -> struct(distance, m.id AS id, m.label AS label, fold))"
        top_k_sql = f"slice(sort_array(flatten(collect_list({rows_sql}))), 1, {self.k}) AS nearest"
        return (
            nearest_groups.groupBy("query", "fold", CODES)
            .agg(expr(top_k_sql))
            .groupBy("query", CODES)
            .agg(expr("sort_array(flatten(collect_list(nearest))) AS neighbours"))
        )

    def _tile_candidates(self, queries: DataFrame) -> DataFrame:
        """Pair each query with the `head` of its `k` nearest groups per fold and shard."""
        k, inactive_code = self.k, self._spare

        def find_nearest_groups(query_table, group_table):
            group_table = group_table.sort_by(
                [("fold", "ascending"), ("head", "ascending")]
            )
            left = to_matrix(query_table[CODES])
            right = to_matrix(group_table[CODES])
            distances = np.zeros((len(left), len(right)), np.int16)
            for x, y in zip(left.T[..., None], right.T):
                distances += (x != y) * np.add(
                    x != inactive_code, y != inactive_code, dtype=np.int8
                )
            slices = run_slices(group_table["fold"].to_numpy()) or [slice(0, 0)]
            by_fold = (
                s.start + distances[:, s].argsort(kind="stable")[:, :k] for s in slices
            )
            indices = np.hstack(list(by_fold))
            codes = from_matrix(left.repeat(indices.shape[1], axis=0))
            return pa.table(
                {CODES: codes, "head": group_table["head"].take(indices.ravel())}
            )

        inputs = {"part": queries, "shard": self.groups.select(CODES, "fold", "head")}
        n_buckets = {
            name: df.count() // TILE_PATTERNS + 1 for name, df in inputs.items()
        }
        query_tiles, group_tiles = (
            inputs[hash_col]
            .withColumn(hash_col, pmod(F.hash(CODES), lit(n_buckets[hash_col])))
            .withColumn(
                fanout_col, explode(sequence(lit(0), lit(n_buckets[fanout_col] - 1)))
            )
            .groupBy("part", "shard")
            for hash_col, fanout_col in (("part", "shard"), ("shard", "part"))
        )
        candidates = query_tiles.cogroup(group_tiles).applyInArrow(
            find_nearest_groups, f"{CODES} array<int>, head long"
        )
        return candidates.withColumn("query", expr(_pattern_key_sql(self._encoder)))

    def _subset_candidates(
        self, queries: DataFrame, held_out: Sequence[int]
    ) -> DataFrame:
        """Pair each query with the `head` of every group that may contain one of its neighbours."""
        postings = self._with_subsets(self.groups).selectExpr(
            "subset",
            "indicators AS their_indicators",
            "fold",
            "head",
            "size(members) AS rows",
        )
        fold_checks = [
            f"sum(if(fold = {fold}, 0, rows)) >= {self.k}" for fold in held_out
        ]
        index = (
            top_n_per_key(
                postings, ["subset", "their_indicators", "fold"], ["head"], self.k
            )
            .groupBy("subset", "their_indicators")
            .agg(
                collect_list("head").alias("heads"),
                expr(" AND ".join([f"sum(rows) >= {self.k}", *fold_checks])).alias(
                    "suffices"
                ),
            )
        )
        # The smallest subsets are skewed join keys. Both sides are shuffled only for this join,
        # which lets adaptive query execution split the skewed partitions.
        matches = (
            self._with_subsets(queries)
            .join(index, "subset")
            .selectExpr(
                f"{_pattern_key_sql(self._encoder)} AS query",
                CODES,
                "heads",
                "suffices",
                "indicators + their_indicators - 2 * bit_count(kept) AS bound",
            )
        )
        # Prune candidates beyond the nearest subset that still has k rows for every held-out fold.
        radius_sql = "min(if(suffices, bound, NULL)) OVER (PARTITION BY query)"
        return (
            matches.withColumn("radius", expr(radius_sql))
            .filter("radius IS NULL OR bound <= radius")
            .select("query", CODES, explode("heads").alias("head"))
            .distinct()
        )

    def _with_subsets(self, patterns: DataFrame) -> DataFrame:
        """Explode each pattern into one row per `subset` of its active indicators.

        `indicators` counts the pattern's active indicators, and `kept` is a bitmask of the features
        in the subset.
        """
        n_features = self._n_features
        bit_exprs = (
            f"if({CODES}[{i}] = {self._spare}, 0, {2**i})" for i in range(n_features)
        )
        return (
            patterns.withColumn("present", expr(" + ".join(bit_exprs)))
            .withColumn("kept", expr(f"explode(sequence(0, {2**n_features - 1}))"))
            .filter("(kept & present) = kept")
            .withColumn("subset", expr(_pattern_key_sql(self._encoder, "kept")))
            .withColumn("indicators", bit_count("present"))
        )


def _pattern_key_sql(encoder: OneHotEncoder, kept: str = "-1", folds: int = 0) -> str:
    """Build a SQL key expression for the indicators in the `kept` bitmask (all by default).

    The key includes the fold if `folds` is nonzero. It is a mixed-radix number with one digit per
    feature, or an array of the digits if that number could overflow a long.
    """
    radix_by_digit = {
        f"if(({kept} & {2 ** (i % 62)}) = 0 OR {CODES}[{i}] = {encoder.width}, 0,"
        f" {CODES}[{i}] - {slots.start - 1})": len(slots) + 1
        for i, slots in enumerate(encoder.slots)
    } | ({"fold": folds} if folds else {})
    if math.prod(radix_by_digit.values()) >= 2**63:
        return f"array({', '.join(radix_by_digit)})"
    place_values = accumulate(radix_by_digit.values(), mul, initial=1)
    return " + ".join(
        f"{digit} * {place}L" for digit, place in zip(radix_by_digit, place_values)
    )
