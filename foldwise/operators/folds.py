"""Fold assignment and class weights.

Every public function returns a row-level expression, so the input rows are never sorted or shuffled
and fold assignment is independent of partitioning.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod, when, xxhash64

from foldwise.functions.columns import quote_identifier

N_FOLDS = 5

# The first pass counts ids in log-scale buckets, with this many per factor of e. This requires no
# prior knowledge of the id range and yields fewer than 11,200 ranges per class for 64-bit ids.
_LOG_STEPS = 128

# Each later pass splits the ranges that contain a fold boundary into this many buckets.
_NUM_BUCKETS = 16_384


class _IdRange(NamedTuple):
    """An inclusive id range within one class, with its row count."""

    label: int
    low: int
    high: int
    rows: int


def stratified_fold(
    df: DataFrame, id_col: str, label_col: str, n_folds: int = N_FOLDS
) -> Column:
    """Assign folds by splitting each class, in id order, into contiguous parts of equal size.

    Equivalent to `ntile(n_folds) - 1` per class, but avoids a window that would send all rows
    through two tasks. Only the first id of each fold is needed, which a few counting passes over
    two columns find exactly: two passes for ids in the low millions, and at most six for any ids.
    Ids must be unique integers and labels must be low-cardinality integers.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    row_id = quote_identifier(id_col)
    label = quote_identifier(label_col)
    keys_df = df.selectExpr(
        f"bigint({label}) AS label", f"bigint({row_id}) AS id"
    ).dropna()
    when_clauses = " ".join(
        f"WHEN {label} = {value} AND {row_id} >= {start_id}L THEN {fold}L"
        for (value, fold), start_id in sorted(
            _find_fold_boundaries(keys_df, n_folds).items(), reverse=True
        )
    )
    return expr(
        f"CASE WHEN {label} IS NULL OR {row_id} IS NULL THEN NULL {when_clauses} ELSE 0L END"
    )


def shuffled_fold(id_col: str, seed: int, n_folds: int = N_FOLDS) -> Column:
    """Assign each row a pseudorandom fold determined only by its id and the seed."""
    return pmod(xxhash64(lit(seed).cast("long"), col(id_col)), lit(n_folds))


def balanced_weight(df: DataFrame, label_col: str) -> Column:
    """Return sample weights that balance classes 0 and 1 and have a mean of 1."""
    label = col(label_col)
    class_counts = df.agg(count_if(label == 0), count_if(label == 1)).first()
    n_classes = sum(count > 0 for count in class_counts)
    weights = [
        sum(class_counts) / (n_classes * count) if count else None
        for count in class_counts
    ]
    return when(label == 0, weights[0]).when(label == 1, weights[1]).cast("double")


def _find_fold_boundaries(
    keys_df: DataFrame, n_folds: int
) -> dict[tuple[int, int], int]:
    """Find the lowest id of each (label, fold) after fold 0 by iteratively narrowing id ranges."""
    log_bucket_sql = f"floor(signum(id) * log1p(abs(double(id))) * {_LOG_STEPS})"
    coarse_ranges = _count_ranges(keys_df, "label", log_bucket_sql)
    boundaries = {}
    for label, ranges in coarse_ranges.items():
        n_rows = sum(id_range.rows for id_range in ranges)
        for fold in range(1, min(n_folds, n_rows)):
            rank = fold * (n_rows // n_folds) + min(fold, n_rows % n_folds)
            boundaries[label, fold] = _find_range_for_rank(ranges, rank)

    while unresolved := sorted(
        {id_range for id_range, rank in boundaries.values() if rank > 0}
    ):
        subranges = dict(zip(unresolved, _split_ranges(keys_df, unresolved)))
        for label_fold, (id_range, rank) in boundaries.items():
            if rank > 0:
                boundaries[label_fold] = _find_range_for_rank(subranges[id_range], rank)
    return {
        label_fold: id_range.low for label_fold, (id_range, _) in boundaries.items()
    }


def _find_range_for_rank(ranges: list[_IdRange], rank: int) -> tuple[_IdRange, int]:
    """Return the range containing the row at `rank` and the row's offset within that range."""
    cumulative_counts = list(accumulate(id_range.rows for id_range in ranges))
    index = bisect_right(cumulative_counts, rank)
    id_range = ranges[index]
    if id_range.rows > id_range.high - id_range.low + 1:
        raise ValueError(f"Ids repeat between {id_range.low} and {id_range.high}")
    return id_range, rank - (cumulative_counts[index] - id_range.rows)


def _split_ranges(keys_df: DataFrame, ranges: list[_IdRange]) -> list[list[_IdRange]]:
    """Split disjoint ranges into subranges in one pass. The filter is pushed down to the scan."""
    predicates = [
        "(label = {} AND id BETWEEN {}L AND {}L)".format(*id_range)
        for id_range in ranges
    ]
    bucket_exprs = [
        f"(id - {low}L) div {(high - low) // _NUM_BUCKETS + 1}L"
        for _, low, high, _ in ranges
    ]

    def build_case(values: Iterable) -> str:
        return (
            "CASE "
            + " ".join(map("WHEN {} THEN {}".format, predicates, values))
            + " END"
        )

    indices = range(len(ranges))
    subranges = _count_ranges(
        keys_df.filter(" OR ".join(predicates)),
        build_case(indices),
        build_case(bucket_exprs),
    )
    return [subranges[i] for i in indices]


def _count_ranges(
    keys_df: DataFrame, group_sql: str, bucket_sql: str
) -> dict[int, list[_IdRange]]:
    """Return sorted id ranges per group, one per bucket. `bucket_sql` must be bounded and monotonic."""
    bucketed_df = keys_df.selectExpr(
        "*", f"{group_sql} AS owner", f"{bucket_sql} AS bucket"
    )
    counts_df = bucketed_df.groupBy("owner", "label", "bucket").agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    ranges = defaultdict(list)
    for group_id, *fields in sorted(
        zip(*counts_df.drop("bucket").toArrow().to_pydict().values())
    ):
        ranges[group_id].append(_IdRange(*fields))
    return ranges
