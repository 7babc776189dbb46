"""Data profiling: column statistics, previews and label counts for charts.

All counts use map-side partial aggregation, so skewed keys add no extra cost. Labels are 0 or 1.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foldwise.functions.columns import Bins, nan_to_null, round_down
from foldwise.operators.ordered import Groups
from foldwise.operators.projection import null_if_nan
from foldwise.sources.folders import materialize

# 2^15 registers per HyperLogLog sketch: a standard error of about 0.6% on a distinct count.
SKETCH_BITS = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-missing count, plus the total row count."""
    column_stats = [
        struct(
            lit(col_name).alias("column_name"),
            lit(position).cast("long").alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(null_if_nan(df, col_name)).alias("filled"),
        )
        for position, (col_name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return _aggregate_to_rows(df, column_stats)


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's non-missing count and approximate distinct count."""
    column_stats = []
    for col_name in df.columns:
        value = null_if_nan(df, col_name)
        # Hash first so the sketch accepts any type and counts empty strings, which it would skip.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        column_stats.append(
            struct(
                lit(col_name).alias("column_name"),
                count(value).alias("filled"),
                hll_sketch_estimate(sketch).alias("distinct_values"),
            )
        )
    return _aggregate_to_rows(df, column_stats)


def quantile_edges(
    df: DataFrame, col_names: Sequence[str], bins: int, accuracy: int = 2000
) -> DataFrame:
    """Return the `bins - 1` approximate quantiles that split each column into equal-frequency bins.

    Each edge is a value from the column, with a relative rank error of at most `1 / accuracy`.
    """
    probabilities = lit([i / bins for i in range(1, bins)])
    column_quantiles = [
        struct(
            lit(col_name).alias("column_name"),
            percentile_approx(
                null_if_nan(df, col_name).cast("double"), probabilities, accuracy
            ).alias("edges"),
        )
        for col_name in col_names
    ]
    edges_df = _aggregate_to_rows(df, column_quantiles).select(
        "column_name", posexplode("edges")
    )
    return edges_df.select(
        "column_name",
        (col("pos") + 1).cast("long").alias("edge_no"),
        col("col").alias("edge"),
    )


def exact_quantile_edges(
    df: DataFrame, col_names: Sequence[str], bins: int
) -> DataFrame:
    """Return each column's distinct exact quantiles at multiples of `1 / bins`, as `edge`."""
    value_structs = [
        struct(
            lit(col_name).alias("column_name"),
            null_if_nan(df, col_name).cast("double").alias("edge"),
        )
        for col_name in col_names
    ]
    unpivoted_df = df.select(inline(array(*value_structs))).dropna()
    counts_df = materialize(unpivoted_df.groupBy("column_name", "edge").count())
    column_groups = Groups.sized_by(counts_df, ["column_name"])
    ranked_df = column_groups.preceding(
        counts_df, col("edge"), sums={"below": col("count")}
    )
    crosses_quantile = f"below * {bins} DIV total < least((below + count) * {bins} DIV total, {bins - 1})"
    edges_df = column_groups.overall(ranked_df, {"total": F.sum("count")}).filter(
        crosses_quantile
    )
    return edges_df.select("column_name", "edge")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows, with a 1-based row number in a leading `place` column.

    Each task keeps only its local top `n`, which avoids a global sort and limits the unpartitioned
    window to `n` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def bin_counts(df: DataFrame, col_name: str, bins: Bins) -> DataFrame:
    """Count the `rows` in each bin of a column, including empty bins.

    `place` ranks the bins by descending count. Ties go to the lower bin.
    """
    binned_df = df.select(bins.label(col(col_name)).alias("bin"))
    bin_stats = [
        struct(
            (-count_if(col("bin") == label)).alias("minus_rows"),
            lit(bin_idx).alias("number"),
            lit(label).alias("label"),
        )
        for bin_idx, label in enumerate(bins.labels)
    ]
    ranked_df = binned_df.agg(sort_array(array(*bin_stats)).alias("bins")).select(
        posexplode("bins")
    )
    return ranked_df.select(
        col("col.label").alias(col_name),
        (-col("col.minus_rows")).alias("rows"),
        (col("pos") + 1).cast("long").alias("place"),
    )


def label_rates(
    df: DataFrame, keys: Sequence[Column | str], label_col: str
) -> DataFrame:
    """Return the number of `rows`, number of `positives` and positive `rate` per group."""
    counts_df = df.groupBy(*keys).agg(
        count("*").alias("rows"), count_if(col(label_col) == 1).alias("positives")
    )
    return counts_df.withColumn("rate", col("positives") / col("rows"))


def label_counts(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Count the `rows` per non-null key and label, with the key's total in `key_rows`.

    `place` is 1 for the key's most frequent label, with ties going to label 0. Both labels are
    counted in one row per key, so totals and ranks need no window or second shuffle.
    """
    counts_df = label_rates(
        df.filter(null_if_nan(df, key).isNotNull()), [key], label_col
    )
    positives = col("positives")
    negatives = col("rows") - col("positives")
    label_stats = [
        struct(
            lit(label).cast("long").alias(label_col),
            row_count.alias("rows"),
            col("rows").alias("key_rows"),
            when(is_majority, 1).otherwise(2).cast("long").alias("place"),
        )
        for label, row_count, is_majority in [
            (0, negatives, negatives >= positives),
            (1, positives, positives > negatives),
        ]
    ]
    return counts_df.select(key, inline(array(*label_stats))).filter(col("rows") > 0)


def label_distributions(
    df: DataFrame, charts: Mapping[str, tuple[Column, Column, float]], label_col: str
) -> DataFrame:
    """Compute label rates per numeric bucket for several charts in a single pass.

    Each chart is specified as `(facet, value, bucket width)`. Rows with a missing facet or value
    are excluded from that chart, so a facet can also act as a filter.
    """
    points = [
        struct(
            lit(chart_name).alias("chart"),
            facet.alias("facet"),
            round_down(nan_to_null(value.cast("double")), width).alias("bucket"),
        )
        for chart_name, (facet, value, width) in charts.items()
    ]
    points_df = df.select(label_col, inline(array(*points))).dropna(
        subset=["facet", "bucket"]
    )
    return label_rates(points_df, ["chart", "facet", "bucket"], label_col)


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass and return each as a row."""
    return df.agg(array(*aggregates).alias("rows")).select(inline("rows"))
