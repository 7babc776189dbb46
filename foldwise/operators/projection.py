"""Column selection, validation and cleaning, and table unions. Nothing here shuffles."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, lit
from pyspark.sql.types import DoubleType, FloatType, StructType

from foldwise.functions.columns import named, nan_to_null


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Validate that `df` has all the given columns and return it unchanged."""
    missing_cols = [name for name in col_names if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"Missing columns {missing_cols}; the table has {df.columns}"
        )
    return df


def select_columns(df: DataFrame, columns: list[str] | slice) -> DataFrame:
    """Select columns by name, or by position when given a slice."""
    col_names = df.columns[columns] if isinstance(columns, slice) else columns
    return require_columns(df, col_names).select(*map(named, col_names))


def drop_columns(df: DataFrame, col_names: list[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, this raises if a column does not exist."""
    return require_columns(df, col_names).drop(*col_names)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match a DDL schema, skipping fields that `df` lacks."""
    fields = [field for field in StructType.fromDDL(schema) if field.name in df.columns]
    return df.select(*(named(field.name).cast(field.dataType) for field in fields))


def null_if_nan(df: DataFrame, col_name: str) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are unchanged."""
    is_float = isinstance(df.schema[col_name].dataType, (DoubleType, FloatType))
    return nan_to_null(named(col_name)) if is_float else named(col_name)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.select(*(null_if_nan(df, name).alias(name) for name in df.columns))


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN in each given column with that column's fill value."""
    require_columns(df, fill_values)
    return df.withColumns(
        {
            name: coalesce(null_if_nan(df, name), lit(value))
            for name, value in fill_values.items()
        }
    )


def column_mean(df: DataFrame, col_name: str) -> float | None:
    """Return the mean of a column's non-missing values for imputation, or None if it has none."""
    return (
        require_columns(df, [col_name]).agg(avg(null_if_nan(df, col_name))).first()[0]
    )


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables by column name, adding each source table's name in a leading `tag_col` column.

    Columns missing from a table are filled with null.
    """
    tagged_dfs = [
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
