"""Window operations that stay parallel when group sizes are skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from foldwise.operators.joins import lookup_join
from foldwise.sources.folders import materialize

# Maximum number of rows in a group to sort in a single task.
GROUP_ROWS = 1_000_000


def top_n_per_key(
    df: DataFrame, keys: list[str], order_by: list[str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, ranked by `order_by`.

    Spark applies this limit within each partition before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def hash_sample(df: DataFrame, row_hash: Column, n: int) -> DataFrame:
    """Return the `n` rows with the lowest values of a uniform 64-bit hash, sorted by hash.

    A threshold filter first keeps about twice that many rows, so the final merge stays small
    regardless of the number of partitions.
    """
    fraction = (2 * n + 100) / max(df.count(), 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(n)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full last row for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_df = df.groupBy(*keys).agg(F.max(struct(*order_by, *value_cols)).alias("_row"))
    return last_df.select(*keys, "_row.*").select(*df.columns)


@dataclass(frozen=True)
class Groups:
    """Window operations over groups defined by non-null `keys`.

    Uses a standard window by default. If `sliced`, groups are range partitioned instead: each slice
    is processed independently, then joined with the cumulative aggregates of the preceding slices.
    """

    keys: list[str]
    sliced: bool = False

    @classmethod
    def sized_by(
        cls, df: DataFrame, keys: list[str], limit: int = GROUP_ROWS
    ) -> "Groups":
        """Create an instance that is `sliced` only if a group in `df` exceeds `limit` rows."""
        return cls(
            keys, not df.groupBy(*keys).count().filter(col("count") > limit).isEmpty()
        )

    def preceding(
        self,
        df: DataFrame,
        order_by: Column,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima that exclude the current row. `order_by` must have no ties.

        For the first row in a group, sums are 0 and maxima are null.
        """
        sums, maxima = sums or {}, maxima or {}

        def build_running_aggs(
            window: WindowSpec, columns: Mapping[str, Column]
        ) -> dict[str, Column]:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                **{
                    name: coalesce(F.sum(columns[name]).over(preceding_window), lit(0))
                    for name in sums
                },
                **{
                    name: F.max(columns[name]).over(preceding_window) for name in maxima
                },
            }

        values = {**sums, **maxima}
        group_window = Window.partitionBy(*self.keys)
        if not self.sliced:
            return df.withColumns(
                build_running_aggs(group_window.orderBy(order_by), values)
            )

        slice_keys = [*self.keys, "_slice"]
        partitioned_df = df.repartitionByRange(*self.keys, order_by)
        slices_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        totals_df = slices_df.groupBy(*slice_keys).agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.max(value).alias(name) for name, value in maxima.items()),
        )
        prefix_aggs = build_running_aggs(
            group_window.orderBy("_slice"), {name: col(name) for name in values}
        )
        prefix_struct = struct(
            *(value.alias(name) for name, value in prefix_aggs.items())
        )
        local_aggs = build_running_aggs(
            Window.partitionBy(*slice_keys).orderBy(order_by), values
        )
        return (
            slices_df.withColumns(local_aggs)
            .join(
                totals_df.select(*slice_keys, prefix_struct.alias("_carried")),
                slice_keys,
            )
            .withColumns({name: col(name) + col("_carried")[name] for name in sums})
            .withColumns(
                {name: greatest(name, col("_carried")[name]) for name in maxima}
            )
            .select(*df.columns, *values)
        )

    def overall(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add group-level aggregates to each row."""
        if not self.sliced:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: value.over(window) for name, value in aggregates.items()}
            )
        agg_exprs = [value.alias(name) for name, value in aggregates.items()]
        return lookup_join(df, df.groupBy(*self.keys).agg(*agg_exprs), self.keys)

    def ranked(self, df: DataFrame, score: Column, rank_col: str) -> DataFrame:
        """Add each row's SQL `rank` within its group by descending score; null if the score is null."""
        if not self.sliced:
            rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(score.desc_nulls_last())
            )
            return df.withColumn(rank_col, when(score.isNotNull(), rank).cast("long"))
        score_keys = [*self.keys, "_score"]
        scored_df = materialize(df.withColumn("_score", score))
        counts_df = scored_df.dropna(subset="_score").groupBy(*score_keys).count()
        cumulative_df = self.preceding(
            counts_df, desc("_score"), sums={rank_col: col("count")}
        )
        ranks_df = cumulative_df.select(
            *score_keys, (col(rank_col) + 1).alias(rank_col)
        )
        return lookup_join(scored_df, ranks_df, score_keys).select(
            *df.columns, rank_col
        )
