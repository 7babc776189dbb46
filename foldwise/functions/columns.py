"""Row-level expressions for cleaning values and deriving features."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, get, lit, nanvl, when


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return `text` as a SQL literal, hex-encoded to avoid escaping."""
    return f"string(X'{text.encode().hex()}')"


def named(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quote_identifier(name))


def collection_literal(values: Sequence | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to Spark as one JSON string rather than per element."""
    return from_json(lit(json.dumps(values)), data_type)


def with_bin_index(
    df: DataFrame, name: str, bounds: Sequence, value: Column, element_type: str
) -> DataFrame:
    """Add a bin index column: the number of ascending `bounds` <= `value`, or 0 for null.

    Uses binary search with one projection per step, so it compiles for any number of bounds.
    """
    bounds_array = collection_literal(bounds, f"array<{element_type}>")
    bin_index = col(name)
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        meets_bound = get(bounds_array, bin_index + (2**bit - 1)) <= value
        df = df.withColumn(
            name, when(meets_bound, bin_index + 2**bit).otherwise(bin_index)
        )
    return df


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a single-element generator so the optimizer cannot inline it.

    Without this barrier, an expensive expression is copied into every filter that references it,
    and the generated method can grow too large for the JVM to compile.
    """
    return explode(array(value))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and includes it in sums."""
    return nanvl(value, lit(None))


def to_yes_no(condition: Column) -> Column:
    """Return 'Yes' where the condition is true and 'No' where it is false or null."""
    return when(condition, "Yes").otherwise("No")


def round_down(value: Column, width: float) -> Column:
    """Round the value down to a multiple of `width`, returning a double.

    Uses the remainder because `floor` saturates at the limits of a bigint.
    """
    number = value.cast("double")
    remainder = number % width
    return number - remainder - when(remainder < 0, float(width)).otherwise(0.0)


@dataclass(frozen=True)
class Bins:
    """Labelled intervals, each closed on the left and open on the right."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("Bins need one more edge than labels")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("Bin edges must ascend")

    def label(self, value: Column) -> Column:
        """Return the value's bin label, or null if the value is missing or out of range."""
        label_expr = when(value < self.edges[0], lit(None))
        for edge, label in zip(self.edges[1:], self.labels):
            label_expr = label_expr.when(value < edge, label)
        return label_expr
