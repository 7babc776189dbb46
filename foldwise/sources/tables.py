"""Parquet table I/O and conversions between small DataFrames and Python values."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from fnmatch import fnmatch
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.session import run_concurrently
from foldwise.sources.folders import join_path, list_names, qualify_path, write_once


class TooLargeError(ValueError):
    """Raised when data that must fit in one process, such as a vocabulary, exceeds its size limit."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read zero or more Parquet directories that share a DDL schema."""
    if not paths:
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def is_csv_location(spark: SparkSession, path: str) -> bool:
    """Return whether a path refers to CSV files, or a directory of them, rather than Parquet."""
    pattern = "*.csv*"
    basename = str(path).rstrip("/").rpartition("/")[2]
    return fnmatch(basename, pattern) or bool(list_names(spark, path, pattern))


def write_tables(
    spark: SparkSession, data_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write named Parquet tables for use with `read_table`. Fails if a table already exists."""
    run_concurrently(
        spark,
        {
            name: lambda df=df, name=name: df.write.parquet(table_path(data_dir, name))
            for name, df in tables.items()
        },
    )


def get_or_create_bucketed_table(
    df: DataFrame, join_key: str, base_dir: str
) -> DataFrame:
    """Return a bucketed copy of a DataFrame that needs no further shuffle to join on `join_key`.

    The directory name includes a checksum of the rows, so later calls reuse it unless they change.
    """
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checksum = df.agg(F.sum(xxhash64(*df.columns).cast("decimal(38)"))).first()[0] or 0
    dir_name = f"{join_key}-{num_buckets}-{int(checksum) % 2**64:016x}"
    path = unquote(qualify_path(spark, join_path(base_dir, dir_name)))
    writer = (
        df.repartition(num_buckets, join_key)
        .write.format("parquet")
        .bucketBy(num_buckets, join_key)
        .sortBy(join_key)
    )
    if not write_once(
        spark, base_dir, dir_name, lambda _: writer.saveAsTable(table_name, path=path)
    ):
        storage_ddl = f"USING parquet CLUSTERED BY ({join_key}) SORTED BY ({join_key}) INTO {num_buckets} BUCKETS"
        schema_ddl = df.schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) {storage_ddl} LOCATION {{path}}",
            path=path,
        )
    # The catalog only supplies bucketing metadata. Dropping an external table keeps its files.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `TooLargeError` above `limit` instead of truncating."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"Found more than {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of parameters or scores. Arrow avoids a Python worker per read."""
    names = StructType.fromDDL(schema).names
    return create_df_from_records(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def create_df_from_records(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from dicts like `create_small_df`, keeping only the fields in the schema."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
