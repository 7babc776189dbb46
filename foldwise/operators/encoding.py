"""Encode feature columns as integer codes for model training and scoring.

An encoder adds a `codes` array column with one integer per feature. This sparse representation of
a one-hot row takes a few bytes at any matrix width and is a cheap key for grouping identical rows.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from foldwise.functions.columns import (
    prevent_inlining,
    collection_literal,
    named,
    quote_identifier,
    text_literal,
)
from foldwise.operators.joins import lookup_join
from foldwise.operators.ordered import Groups
from foldwise.operators.profile import exact_quantile_edges
from foldwise.operators.projection import null_if_nan, require_columns, union_tagged
from foldwise.sources.folders import materialize
from foldwise.sources.tables import create_small_df

CODES = "codes"

# Maximum categories per feature to inline in the query plan. Larger vocabularies use a lookup table.
MAX_INLINE_CATEGORIES = 64

# One comparison per indicator is fastest, until the generated method becomes too large to compile.
_MAX_CASE_BRANCHES = 32


class SplitCondition(NamedTuple):
    """A candidate tree split that tests `low <= codes[position] < high`.

    `subject` is the index of the tested feature or indicator in the encoder's `names`.
    """

    subject: int
    position: int
    low: int
    high: int


class Encoder(Protocol):
    """The interface that models require of a fitted encoder."""

    @property
    def columns(self) -> list[str]:
        """The input columns, in the order of their codes."""

    @property
    def names(self) -> list[str]:
        """The output feature names used to report coefficients and importances."""

    @property
    def width(self) -> int:
        """The number of output features."""

    @property
    def n_codes(self) -> int:
        """The number of distinct codes."""

    @property
    def questions(self) -> list[SplitCondition]:
        """All candidate split conditions for a tree."""

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `codes` column to `df`."""


class Feature(NamedTuple):
    """A categorical input column, its display name and its `size` categories as strings.

    `categories` is a sorted tuple, or a DataFrame of `category` and its 1-based `rank`.
    """

    column: str
    name: str
    size: int
    categories: tuple[str, ...] | DataFrame

    @property
    def is_listed(self) -> bool:
        """Whether the categories are stored on the driver as a tuple."""
        return isinstance(self.categories, tuple)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the categories as a DataFrame of `rank` and `category`."""
        if not self.is_listed:
            return self.categories
        return create_small_df(
            spark, enumerate(self.categories, 1), "rank long, category string"
        )

    def listed(self) -> tuple[str, ...]:
        """Return all categories in rank order, collecting them to the driver if necessary."""
        if self.is_listed:
            return self.categories
        return tuple(self.categories.toArrow().sort_by("rank")["category"].to_pylist())


def unpivot_features(
    df: DataFrame, features: Mapping[str, str], keep: Iterable[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with `feature` and `category` string columns."""
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            null_if_nan(df, column).cast("string").alias("category"),
        )
        for column, name in features.items()
    ]
    return df.select(*keep, inline(array(*feature_structs)))


@dataclass(frozen=True)
class OneHotEncoder:
    """Assigns one indicator to each training category, indexed by feature and then by category.

    A value's code is the slot of its indicator. Nulls, unseen values and, with `drop_first`, each
    feature's first category set no indicator and get the sentinel code `width`.
    """

    features: tuple[Feature, ...]
    drop_first: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, str], drop_first: bool = False
    ) -> "OneHotEncoder":
        """Learn the categories of `features`, a mapping of column name to display name.

        Numeric categories are sorted by value and strings by code point.
        """
        categories_df = (
            unpivot_features(require_columns(df, features), features, keep=[])
            .dropna()
            .distinct()
        )
        rows = categories_df.take(MAX_INLINE_CATEGORIES + 1)
        cardinalities = Counter(row.feature for row in rows)
        if len(rows) > MAX_INLINE_CATEGORIES:
            categories_df = materialize(categories_df)
            cardinalities = Counter(
                dict(categories_df.groupBy("feature").count().collect())
            )
            inline_features = [
                name
                for name, size in cardinalities.items()
                if size <= MAX_INLINE_CATEGORIES
            ]
            rows = categories_df.filter(col("feature").isin(inline_features)).collect()

        def get_categories(column: str, name: str) -> tuple[str, ...] | DataFrame:
            data_type = df.schema[column].dataType
            is_numeric = isinstance(data_type, NumericType)
            if cardinalities[name] <= MAX_INLINE_CATEGORIES:
                categories = sorted(row.category for row in rows if row.feature == name)
                return tuple(
                    sorted(categories, key=float) if is_numeric else categories
                )
            feature_df = categories_df.filter(col("feature") == name)
            sort_key = col("category")
            ranked_df = Groups(["feature"], sliced=True).preceding(
                feature_df,
                sort_key.cast(data_type) if is_numeric else sort_key,
                sums={"lower": lit(1)},
            )
            return materialize(ranked_df.selectExpr("lower + 1 AS rank", "category"))

        fitted = (
            Feature(*item, cardinalities[item[1]], get_categories(*item))
            for item in features.items()
        )
        return cls(tuple(fitted), drop_first)

    @property
    def columns(self) -> list[str]:
        return [feature.column for feature in self.features]

    @property
    def slots(self) -> list[range]:
        """The range of indicator slots for each feature."""
        sizes = [max(feature.size - self.drop_first, 0) for feature in self.features]
        return [range(end - size, end) for size, end in zip(sizes, accumulate(sizes))]

    @cached_property
    def names(self) -> list[str]:
        """Indicator names for reports, unused in fitting and scoring. See `vocabulary` for a DataFrame."""
        return [
            f"{feature.name}_{category}"
            for feature in self.features
            for category in feature.listed()[self.drop_first :]
        ]

    @property
    def width(self) -> int:
        """The number of indicators."""
        return self.slots[-1].stop

    @property
    def n_codes(self) -> int:
        return self.width + 1

    @property
    def questions(self) -> list[SplitCondition]:
        return [
            SplitCondition(slot, i, slot, slot + 1)
            for i, slots in enumerate(self.slots)
            for slot in slots
        ]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the slot, feature, category and name of each indicator."""
        feature_dfs = {
            feature.name: feature.table(spark)
            .filter(col("rank") > int(self.drop_first))
            .withColumn("slot", col("rank") + (slots.start - 1 - self.drop_first))
            for feature, slots in zip(self.features, self.slots)
        }
        indicator = concat_ws("_", "feature", "category").alias("indicator")
        return union_tagged(feature_dfs, "feature").select(
            "slot", "feature", "category", indicator
        )

    def restricted(self, columns: Sequence[str]) -> tuple["OneHotEncoder", Column]:
        """Return an encoder for a subset of columns and an expression that remaps `codes` to it."""
        indices = [self.columns.index(column) for column in columns]
        encoder = replace(self, features=tuple(self.features[i] for i in indices))
        rank_exprs = (
            f"if({CODES}[{i}] = {self.width}, 0,"
            f" {CODES}[{i}] - {self.slots[i].start} + {1 + self.drop_first})"
            for i in indices
        )
        return encoder, encoder._codes(rank_exprs)

    def encode(self, df: DataFrame) -> DataFrame:
        joined_df, rank_exprs = self._ranks(df)
        return joined_df.withColumn(CODES, self._codes(rank_exprs)).drop(
            *self._joined_columns()
        )

    def encode_strict(self, df: DataFrame, fail: bool = False) -> DataFrame:
        """Encode `df`, rejecting rows with a null or unseen value.

        This matters most with `drop_first`, where such values would encode as the dropped category.
        Rejected rows have null `codes` and report their first invalid value in `refused_feature` and
        `refused_value`. With `fail`, the job fails instead, with an error that includes the value.
        """
        ranks = col("_ranks")
        unseen_pos = col("_unseen")
        names = collection_literal(
            [feature.name for feature in self.features], "array<string>"
        )
        values = array(
            *(expr(f"string({quote_identifier(column)})") for column in self.columns)
        )
        feature = when(unseen_pos > 0, element_at(names, unseen_pos))
        value = when(unseen_pos > 0, element_at(values, unseen_pos))
        positions = range(len(self.features))
        codes = when(unseen_pos == 0, self._codes(f"_ranks[{i}]" for i in positions))
        if fail:
            message = format_string("Unseen value '%s' of %s", value, feature)
            codes = codes.otherwise(raise_error(message))
        joined_df, rank_exprs = self._ranks(df)
        return (
            joined_df.withColumn(
                "_ranks", prevent_inlining(array(*map(expr, rank_exprs)))
            )
            .withColumn("_unseen", array_position(ranks, 0).cast("int"))
            .withColumns(
                {CODES: codes, "refused_feature": feature, "refused_value": value}
            )
            .drop("_ranks", "_unseen", *self._joined_columns())
        )

    def dense(self) -> Column:
        """Expand `codes` into a dense array of zeros and ones for `array_to_vector`."""
        if self.width <= _MAX_CASE_BRANCHES:
            elements = ", ".join(f"double({is_set})" for is_set in self._indicators())
            dense_array = expr(f"array({elements})").cast("array<double>")
        else:
            dense_array = concat(*self._dense_parts())
        return when(col(CODES).isNotNull(), dense_array)

    def unset_features(self) -> Column:
        """Count the features in an encoded row that have no active indicator."""
        return (F.size(CODES) - F.size(array_remove(CODES, self.width))).cast("long")

    def column_names(self) -> list[str]:
        """Return a unique column name for each indicator.

        Most engines treat column names as case-insensitive and some trim them, so names that would
        collide are suffixed with their slot.
        """
        names = self.names
        while True:
            normalized = [name.lower().strip() for name in names]
            name_counts = Counter(normalized)
            if len(name_counts) == len(names):
                return names
            names = [
                f"{name}__{slot}" if name_counts[normalized[slot]] > 1 else name
                for slot, name in enumerate(names)
            ]

    def named_columns(self) -> list[Column]:
        """Expand `codes` into one 0/1 column per indicator."""
        indicators = zip(self._indicators(), self.column_names())
        return [
            expr(f"bigint({is_set}) AS {quote_identifier(name)}")
            for is_set, name in indicators
        ]

    def _ranks(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Build SQL expressions for each value's 1-based category rank, or 0 if it has no match.

        Evaluate them on the returned DataFrame, which has any category lookup tables joined in.
        """
        dtypes = dict(require_columns(df, self.columns).dtypes)
        rank_exprs = []
        for i, feature in enumerate(self.features):
            column_sql = quote_identifier(feature.column)
            data_type = dtypes[feature.column]
            if feature.is_listed:
                literals = ", ".join(map(text_literal, feature.categories))
                rank = f"array_position(CAST(array({literals}) AS array<{data_type}>), {column_sql})"
            else:
                join_key, rank = f"_category_{i}", f"_rank_{i}"
                lookup_df = feature.categories.select("category", "rank").toDF(
                    join_key, rank
                )
                df = lookup_join(
                    df.withColumn(join_key, expr(f"string({column_sql})")),
                    lookup_df,
                    [join_key],
                )
            rank_exprs.append(f"coalesce({rank}, 0)")
        return df, rank_exprs

    def _joined_columns(self) -> list[str]:
        joined_indices = [
            i for i, feature in enumerate(self.features) if not feature.is_listed
        ]
        return [f"_{name}_{i}" for i in joined_indices for name in ("category", "rank")]

    def _codes(self, rank_exprs: Iterable[str]) -> Column:
        codes = []
        unset_codes = [self.width] * (1 + self.drop_first)
        for feature, slots, rank in zip(self.features, self.slots, rank_exprs):
            if feature.is_listed:
                codes.append(
                    f"array({', '.join(map(str, [*unset_codes, *slots]))})[{rank}]"
                )
            else:
                slot = f"int({rank}) + {slots.start - len(unset_codes)}"
                codes.append(f"if({rank} < {len(unset_codes)}, {self.width}, {slot})")
        return expr(f"array({', '.join(codes)})")

    def _dense_parts(self) -> Iterator[Column]:
        """Yield each feature's one-hot array by slicing a constant array with a 1 in the middle."""
        for position, slots in enumerate(self.slots):
            code = f"{CODES}[{position}]"
            zeros = array_repeat(lit(0.0), len(slots))
            start = expr(f"if({code} = {self.width}, 1, {slots.stop + 1} - {code})")
            yield F.slice(concat(zeros, lit([1.0]), zeros), start, len(slots))

    def _indicators(self) -> list[str]:
        return [
            f"{CODES}[{i}] = {slot}"
            for i, slots in enumerate(self.slots)
            for slot in slots
        ]


@dataclass(frozen=True)
class ThresholdEncoder:
    """Bins numeric columns at ascending edges, for trees that split by threshold.

    Each column has one code for missing values, followed by one per bin `(edge, next edge]`.
    """

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], bins: int = 32
    ) -> "ThresholdEncoder":
        """Split each column into at most `bins` bins of roughly equal frequency.

        The edges are exact quantiles, so they do not depend on how the rows are partitioned.
        """
        edges = {name: set() for name in columns}
        for row in exact_quantile_edges(
            require_columns(df, columns), columns, bins
        ).collect():
            edges[row.column_name].add(row.edge)
        return cls({name: sorted(values) for name, values in edges.items()})

    @property
    def columns(self) -> list[str]:
        return list(self.edges)

    @property
    def names(self) -> list[str]:
        return self.columns

    @property
    def width(self) -> int:
        return len(self.edges)

    @property
    def n_codes(self) -> int:
        return self._starts()[-1]

    @property
    def questions(self) -> list[SplitCondition]:
        """Two splits per edge, sending missing values either way, plus an is-missing split per column."""
        starts, splits = self._starts(), []
        for i, (missing_code, end) in enumerate(zip(starts, starts[1:])):
            for threshold in range(missing_code + 2, end):
                splits += [
                    SplitCondition(i, i, threshold, end),
                    SplitCondition(i, i, missing_code + 1, threshold),
                ]
            splits.append(SplitCondition(i, i, missing_code, missing_code + 1))
        return splits

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `codes`, finding each value's bin by binary search with one projection per step."""
        bin_cols = {name: f"_below_{i}" for i, name in enumerate(self.edges)}
        zeros = dict.fromkeys(bin_cols.values(), lit(0))
        search_df = require_columns(df, self.columns).withColumns(zeros)

        def advance_search(name: str, stride: int) -> Column:
            bin_index = col(bin_cols[name])
            edges = collection_literal(list(self.edges[name]), "array<double>")
            exceeds_edge = get(edges, bin_index + (stride - 1)) < named(name)
            return when(exceeds_edge, bin_index + stride).otherwise(bin_index)

        for bit in reversed(range(max(map(len, self.edges.values())).bit_length())):
            active_cols = [
                name for name, edges in self.edges.items() if len(edges) >= 2**bit
            ]
            updates = {
                bin_cols[name]: advance_search(name, 2**bit) for name in active_cols
            }
            search_df = search_df.withColumns(updates)
        codes = [
            when(null_if_nan(df, name).isNull(), start).otherwise(
                col(bin_cols[name]) + (start + 1)
            )
            for name, start in zip(self.edges, self._starts())
        ]
        return search_df.withColumn(CODES, array(*codes)).drop(*bin_cols.values())

    def _starts(self) -> list[int]:
        return list(
            accumulate((len(edges) + 2 for edges in self.edges.values()), initial=0)
        )
