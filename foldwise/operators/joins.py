"""Lookup joins that handle skewed join keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType

from foldwise.functions.columns import collection_literal, named, quote_identifier
from foldwise.sources.folders import materialize

# Maximum size of a lookup table to broadcast, estimated from its row contents.
BROADCAST_THRESHOLD_BYTES = 64 * 2**20

# Hash buckets per shuffle partition for hot key detection. The total is clamped to the bounds below.
_BUCKETS_PER_TASK = 8
_MIN_BUCKETS, _MAX_BUCKETS = 2**10, 2**19


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left-join a derived lookup table that has one row per key and is usually small.

    The lookup table is materialized and its size estimated. If it fits in `broadcast_bytes`, it is
    broadcast to avoid shuffling `df`; otherwise the join is salted.
    """
    lookup_df = materialize(lookup_df)
    size_sql = " + ".join(
        _estimated_size_sql(quote_identifier(field.name), field.dataType)
        for field in lookup_df.schema
    )
    if (lookup_df.selectExpr(f"sum({size_sql})").first()[0] or 0) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), join_keys, "left")
    return salted_join(df, lookup_df, join_keys)


def salted_join(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left-join with a shuffle, salting hot keys (including null) to spread them across tasks.

    Only lookup rows in hot buckets are replicated, once per salt value.
    Adaptive query execution cannot handle this skew when the lookup side comes from an aggregation.
    The join keys must have the same types on both sides.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(max(_BUCKETS_PER_TASK * n_partitions, _MIN_BUCKETS), _MAX_BUCKETS)
    bucket = pmod(xxhash64(*join_keys), lit(n_buckets)).cast("int")
    salt_factor = collection_literal(
        _compute_salt_factors(df, bucket, n_buckets), "array<int>"
    )[bucket]
    salt = pmod(F.hash(*map(named, df.columns)), salt_factor)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_factor - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*join_keys, "_salt"], "left")
        .drop("_salt")
    )


def add_membership_flag(
    df: DataFrame, other_df: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose key exists in `other_df`. Null keys never match."""
    keys_df = other_df.select(join_key).distinct().withColumn(flag_col, lit(True))
    joined_df = salted_join(df, keys_df, [join_key])
    return joined_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def _estimated_size_sql(column_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of a column value in bytes."""
    fixed_width_types = (NumericType, BooleanType)
    if isinstance(data_type, fixed_width_types):
        return "8L"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, fixed_width_types
    ):
        return f"24L + 8L * coalesce(array_size({column_sql}), 0)"
    return f"16L + coalesce(octet_length(string({column_sql})), 0)"


def _compute_salt_factors(df: DataFrame, bucket: Column, n_buckets: int) -> list[int]:
    """Return the number of salt values each bucket needs to stay within the target rows per task."""
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    target_rows = _BUCKETS_PER_TASK * max(sum(bucket_counts.values()) / n_buckets, 1)
    return [
        math.ceil(bucket_counts.get(bucket_id, 1) / target_rows)
        for bucket_id in range(n_buckets)
    ]
