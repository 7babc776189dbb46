"""Co-occurrence and correlation for small item sets, such as indicators or ensemble model votes.

The input is always aggregated into distinct, weighted item lists first. List length is bounded by
the number of features or models, so the number of generated pairs does not grow with the row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    try_divide,
)

from foldwise.functions.columns import collection_literal
from foldwise.operators.encoding import CODES, OneHotEncoder


def explode_item_pairs(df: DataFrame, items_col: str, weight_col: str) -> DataFrame:
    """Explode each item list into all ordered pairs (`a`, `b`), each with the list's weight."""
    exploded_df = df.select(items_col, weight_col, explode(items_col).alias("a"))
    return exploded_df.select("a", explode(items_col).alias("b"), weight_col)


def indicator_correlations(
    patterns: DataFrame, encoder: OneHotEncoder, count_col: str
) -> DataFrame:
    """Compute Pearson's `r` for every ordered pair of indicators, or null if either is constant.

    For binary columns, r is computed from the 2x2 contingency table. This avoids the catastrophic
    cancellation of the sum-of-squares formula, for example when an indicator is almost always 1.
    """
    sentinel = encoder.width
    slots_df = patterns.select(array_remove(CODES, sentinel).alias("slots"), count_col)
    with_total_df = slots_df.select(
        explode(array_append("slots", sentinel)).alias("slot"), count_col
    )
    slot_counts = dict(with_total_df.groupBy("slot").sum(count_col).collect())
    count_lookup = collection_literal(
        [slot_counts.get(slot, 0) for slot in range(sentinel)], "array<double>"
    )
    name_lookup = collection_literal(encoder.names, "array<string>")

    pairs_df = explode_item_pairs(slots_df, "slots", count_col)
    cooccurrence_df = pairs_df.groupBy("a", "b").agg(F.sum(count_col).alias("n"))
    matrix_df = cooccurrence_df.groupBy("a").agg(
        map_from_entries(collect_list(struct("b", "n"))).alias("shared")
    )
    n_a = count_lookup[col("a")]
    n_b = count_lookup[col("b")]
    n_ab = coalesce(col("shared")[col("b")], lit(0))
    n_rows = slot_counts.get(sentinel, 0)
    numerator = n_ab * (n_rows - n_a - n_b + n_ab) - (n_a - n_ab) * (n_b - n_ab)
    denominator = sqrt((n_a * (n_rows - n_a)) * (n_b * (n_rows - n_b)))
    return matrix_df.select(
        "*", posexplode(name_lookup).alias("b", "indicator_b")
    ).select(
        name_lookup[col("a")].alias("indicator_a"),
        "indicator_b",
        try_divide(numerator, denominator).alias("r"),
    )
