"""Aggregate labelled rows into the class counts used to train classifiers.

Rows with the same codes differ only in label and fold. A single aggregation therefore reduces the
table to its distinct *patterns* (encoded feature vectors), each with negative and positive counts
per fold. This is lossless, and a search with thousands of fits scans the raw rows only once.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from foldwise.models.blocks import (
    BLOCK_ENTRIES,
    BUCKET,
    BroadcastTable,
    PartitionedTable,
)
from foldwise.operators.encoding import CODES, Encoder, OneHotEncoder
from foldwise.operators.folds import N_FOLDS
from foldwise.operators.projection import require_columns
from foldwise.sources.folders import materialize

T = TypeVar("T")

FOLD = "fold"
COUNTS = ("negatives", "positives")

# Target patterns per bucket (the unit of row sampling) and maximum patterns per partition.
BUCKET_PATTERNS = 512
PARTITION_PATTERNS = 2**18

_OTHER_FOLD = "other_fold"
_OTHER_COUNTS = ("other_negatives", "other_positives")


@dataclass(frozen=True)
class TrainingSet:
    """A fitted encoder with the encoded `rows` and their aggregated `patterns`.

    `patterns` contains `codes` and the arrays `negatives` and `positives`, indexed by fold. `rows`
    contains the ID, label, `fold` and `codes`; it is evaluated lazily and is None for a set built
    from other counts. IDs must be unique and labels must be 0 or 1. Patterns are broadcast only if
    their count times `encoder.n_codes` is at most `block_entries`. `other_patterns` holds the
    counts for an alternative fold assignment.
    """

    encoder: Encoder
    rows: DataFrame | None
    patterns: DataFrame
    id_col: str
    label_col: str
    n_folds: int = N_FOLDS
    block_entries: int = BLOCK_ENTRIES
    may_broadcast: bool = True
    partitions: int | None = None
    bucket_patterns: int = BUCKET_PATTERNS
    other_patterns: DataFrame | None = None
    _derived: dict = field(default_factory=dict, init=False, repr=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def one_hot(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        id_col: str,
        label_col: str,
        fold: Column | None = None,
        n_folds: int = N_FOLDS,
        drop_first: bool = False,
        other_fold: Column | None = None,
    ) -> "TrainingSet":
        """Aggregate categorical columns into patterns and fit a one-hot encoder on the result."""
        rows = _select_labelled_rows(
            df, list(features), id_col, label_col, fold, other_fold
        )
        counts_df = materialize(
            _count_patterns(rows, list(features), label_col, n_folds)
        )
        encoder = OneHotEncoder.fit(counts_df, features, drop_first)
        rows, patterns = (
            encoder.encode(table).drop(*features) for table in (rows, counts_df)
        )
        return cls(
            encoder, rows, patterns, id_col, label_col, n_folds
        )._with_foldings_apart()

    @classmethod
    def encoded_by(
        cls,
        df: DataFrame,
        encoder: Encoder,
        id_col: str,
        label_col: str,
        fold: Column | None = None,
        n_folds: int = N_FOLDS,
        other_fold: Column | None = None,
    ) -> "TrainingSet":
        """Encode rows with an already fitted encoder and aggregate them into patterns."""
        rows = _select_labelled_rows(
            df, encoder.columns, id_col, label_col, fold, other_fold
        )
        rows = encoder.encode(rows).drop(*encoder.columns)
        patterns = materialize(_count_patterns(rows, [CODES], label_col, n_folds))
        return cls(
            encoder, rows, patterns, id_col, label_col, n_folds
        )._with_foldings_apart()

    @property
    def spark(self) -> SparkSession:
        return self.patterns.sparkSession

    def patterns_by_fold(self) -> DataFrame:
        """Explode each pattern into one row per `fold`, with that fold's class counts in `rows`."""
        return self.patterns.select(
            "*", posexplode(arrays_zip(*COUNTS)).alias(FOLD, "rows")
        )

    def class_sizes(self) -> list[tuple[int, int]]:
        """Return the negative and positive row counts for each fold."""
        folds = range(self.n_folds)
        sums = [array(*(F.sum(col(name)[fold]) for fold in folds)) for name in COUNTS]
        return list(zip(*self.patterns.agg(*sums).first()))

    def refolded(self) -> "TrainingSet":
        """Return a copy using the `other_fold` counts, computed in the same pass as `fold`."""
        if self.other_patterns is None:
            raise ValueError("The training set was made without an other_fold")
        return replace(
            self, rows=None, patterns=self.other_patterns, other_patterns=self.patterns
        )

    def restricted(self, columns: Sequence[str]) -> "TrainingSet":
        """Return a copy with a subset of the one-hot features, re-aggregated from the patterns."""
        encoder, codes = self.encoder.restricted(columns)
        sums = [
            F.expr(
                f"array({', '.join(f'sum({name}[{n}])' for n in range(self.n_folds))}) {name}"
            )
            for name in COUNTS
        ]
        patterns = materialize(self.patterns.groupBy(codes.alias(CODES)).agg(*sums))
        rows = self.rows.withColumn(CODES, codes)
        return replace(
            self, encoder=encoder, rows=rows, patterns=patterns, other_patterns=None
        )

    def partitioned(self, partitions: int | None = None) -> "TrainingSet":
        """Return a copy that is never broadcast, intended for data with few duplicate rows.

        Defaults to one partition per core, or more if the number of patterns requires it.
        """
        return replace(self, may_broadcast=False, partitions=partitions)

    def shared(self, key: Hashable, factory: Callable[[], T]) -> T:
        """Return the cached value for `key`, computing it once across all fits and threads."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._derived:
                self._derived[key] = factory()
            return self._derived[key]

    @property
    def table(self) -> BroadcastTable | PartitionedTable:
        """The patterns, broadcast or partitioned for iterative training depending on their size."""
        return self.shared("table", self._lay_out)

    def _lay_out(self) -> BroadcastTable | PartitionedTable:
        n_patterns = self.patterns.count()
        if not n_patterns:
            raise ValueError("There are no training rows")
        n_buckets = math.ceil(n_patterns / self.bucket_patterns)
        bucket = pmod(xxhash64(CODES), lit(n_buckets)).cast("int")
        patterns = self.patterns.select(CODES, *COUNTS, bucket.alias(BUCKET))
        if (
            self.may_broadcast
            and n_patterns * self.encoder.n_codes <= self.block_entries
        ):
            return BroadcastTable(patterns, n_patterns, n_buckets)
        parallelism = min(self.spark.sparkContext.defaultParallelism, n_buckets)
        n_partitions = self.partitions or max(
            math.ceil(n_patterns / PARTITION_PATTERNS), parallelism
        )
        return PartitionedTable(patterns, n_partitions, n_buckets)

    def _with_foldings_apart(self) -> "TrainingSet":
        if _OTHER_FOLD not in self.rows.columns:
            return self
        return replace(
            self,
            rows=self.rows.drop(_OTHER_FOLD),
            patterns=self.patterns.drop(*_OTHER_COUNTS),
            other_patterns=self.patterns.select(CODES, *_OTHER_COUNTS).toDF(
                CODES, *COUNTS
            ),
        )


def _select_labelled_rows(
    df: DataFrame,
    columns: Sequence[str],
    id_col: str,
    label_col: str,
    fold: Column | None,
    other_fold: Column | None,
) -> DataFrame:
    fold_exprs = {FOLD: lit(0) if fold is None else fold, _OTHER_FOLD: other_fold}
    fold_cols = [
        expr.cast("long").alias(name)
        for name, expr in fold_exprs.items()
        if expr is not None
    ]
    require_columns(df, [id_col, label_col, *columns])
    return df.select(id_col, label_col, *fold_cols, *columns)


def _count_patterns(
    rows: DataFrame, keys: list[str], label_col: str, n_folds: int
) -> DataFrame:
    fold_to_count_cols = {FOLD: COUNTS}
    if _OTHER_FOLD in rows.columns:
        fold_to_count_cols[_OTHER_FOLD] = _OTHER_COUNTS

    def encode_fold_and_label(fold: str) -> Column:
        return F.expr(
            f"""if(_label IN (0, 1) AND {fold} BETWEEN 0 AND {n_folds - 1}, 2 * {fold} + _label,
            raise_error(printf('Need a label of 0 or 1 and a fold below {n_folds}, not %s and %s',
                               _label, {fold}))) AS _{fold}_cell"""
        )

    def count_per_fold(fold: str, label: int) -> Column:
        counts = ", ".join(
            f"count_if(_{fold}_cell = {2 * n + label})" for n in range(n_folds)
        )
        return F.expr(f"array({counts})").alias(fold_to_count_cols[fold][label])

    encoded_df = rows.withColumnRenamed(label_col, "_label").select(
        *keys, *map(encode_fold_and_label, fold_to_count_cols)
    )
    return encoded_df.groupBy(*keys).agg(
        *(count_per_fold(fold, y) for fold in fold_to_count_cols for y in (0, 1))
    )
