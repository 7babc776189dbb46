"""Read raw CSV files as numbered lines and parse them into typed, validated rows.

A lines DataFrame has the columns `file_name`, `line_no` and `line_text`. Parsing by position is a
projection, so it also works on streams; parsing by header adds a lookup join against each file's
first line. Every invalid line can be traced back to its file and line number.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from foldwise.functions.columns import prevent_inlining
from foldwise.functions.csv_fields import (
    NULL_TOKENS,
    NUMBER_PATTERNS,
    field_text,
    parse_field,
    matches_field_types,
    is_number,
    has_valid_quoting,
    split_fields,
    strip_carriage_return,
)
from foldwise.operators.joins import lookup_join, salted_join
from foldwise.operators.projection import MissingColumnsError, require_columns
from foldwise.sources.folders import materialize

LINE_KEYS = ["file_name", "line_no"]
LINE_COLUMNS = [*LINE_KEYS, "line_text"]
LINE_SCHEMA = "file_name string, line_no long, line_text string"
REJECT_SCHEMA = "file_name string, line_no long, reason string, line_text string"

# Rejection reason for a valid line whose key also appears on a later valid line.
SUPERSEDED = "superseded"

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = [*NUMBER_PATTERNS, "string"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as one row per line, numbered within each file.

    Large files are read by multiple tasks. Line number offsets are derived from the line count of
    each file split, so the text is never shuffled. The text is checkpointed because a second scan
    could split the files differently if executors have been added or removed.
    """
    raw_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    lines = materialize(raw_df)
    split_stats = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("position").alias("last")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = split_stats.select(
        "file_name", "split", (running_count - col("last")).alias("shift")
    )
    return lookup_join(lines, offsets, ["file_name", "split"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def parse_lines(
    lines: DataFrame, schema: StructType, checks: Mapping[str, Column]
) -> DataFrame:
    """Parse lines by position into the schema's columns, plus a rejection `reason`.

    Headers and empty lines are skipped. The reason is null for valid lines. Otherwise it is the
    first failure in this order: 'malformed' (invalid quoting or wrong field count), 'bad_number',
    then the name of a failed check. `checks` maps names to conditions the typed columns must meet.
    """
    types = {field.name: field.dataType.simpleString() for field in schema}
    record, fields = col("record"), col("fields")
    typed_cols = [
        parse_field(fields[i], types[name]).alias(name) for i, name in enumerate(types)
    ]
    parse_error = when(
        matches_field_types(record, ["string"] * len(types)), "bad_number"
    ).otherwise("malformed")
    reason = when(fields.isNull(), parse_error)
    for name, check in checks.items():
        reason = reason.when(~check.eqNullSafe(True), name)
    parsed_df = _split_lines(lines, list(types.values())).select(
        *LINE_COLUMNS, record, fields, *typed_cols
    )
    return parsed_df.select(*LINE_COLUMNS, *types, reason.alias("reason"))


def parse_by_header(
    lines: DataFrame,
    schema: StructType,
    header_names: Sequence[str],
    checks: Mapping[str, Column],
) -> DataFrame:
    """Parse lines like `parse_lines`, locating fields by `header_names` in each file's header.

    Other fields are ignored. Raises `MissingColumnsError` if a file has no header, or if a required
    name is missing from it or duplicated.
    """
    headers = materialize(_parse_headers(lines))
    counts = [
        array_size("header") - array_size(array_remove("header", name))
        for name in header_names
    ]
    invalid_names = array(
        *(when(~n.eqNullSafe(1), lit(name)) for n, name in zip(counts, header_names))
    )
    header_errors = headers.select(
        "file_name", array_compact(invalid_names).alias("titles")
    )
    if error := header_errors.filter(size("titles") > 0).orderBy("file_name").first():
        raise MissingColumnsError("The header of {} lacks or repeats {}".format(*error))

    positions = array(*(array_position("header", name) - 1 for name in header_names))
    layouts = headers.select(
        "file_name", size("header").alias("width"), positions.alias("at")
    )
    selected_fields = array(
        *(col("fields")[col("at")[i]] for i in range(len(header_names)))
    )
    split_df = _split_by_layout(lines, layouts).withColumn("wanted", selected_fields)

    types = {field.name: field.dataType.simpleString() for field in schema}
    error = when(col("fields").isNull(), "malformed")
    for i, data_type in enumerate(types.values()):
        if data_type in NUMBER_PATTERNS:
            field = col("wanted")[i]
            is_valid = field.isin(*NULL_TOKENS) | is_number(field, data_type)
            error = error.when(~is_valid, "bad_number")
    typed_cols = {
        name: when(col("fault").isNull(), parse_field(col("wanted")[i], types[name]))
        for i, name in enumerate(types)
    }
    check_failures = [
        when(~check.eqNullSafe(True), name) for name, check in checks.items()
    ]
    parsed_df = split_df.withColumn("fault", prevent_inlining(error)).withColumns(
        typed_cols
    )
    return parsed_df.select(
        *LINE_COLUMNS, *types, coalesce("fault", *check_failures).alias("reason")
    )


def mark_superseded(parsed_df: DataFrame, key: str) -> DataFrame:
    """Mark all but the last valid line per key as `SUPERSEDED`, ordered by file and line number."""
    parsed_df = materialize(parsed_df)
    line_position = struct(*LINE_KEYS)
    last_positions = (
        accepted_rows(parsed_df).groupBy(key).agg(F.max(line_position).alias("last"))
    )
    reason = coalesce("reason", when(line_position < col("last"), SUPERSEDED))
    return (
        salted_join(parsed_df, last_positions, [key])
        .withColumn("reason", reason)
        .select(*parsed_df.columns)
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid typed rows with their file names and line numbers."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "line_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text of rejected lines with their file names, line numbers and reasons."""
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select(*LINE_KEYS, "reason", "line_text")


def infer_types(lines: DataFrame, field_count: int) -> DataFrame:
    """Infer the narrowest type per file and column from the values of all well-formed lines.

    An all-null column defaults to double, the numeric type that can represent missing values.
    """
    return _infer_column_types(
        _explode_fields(_split_lines(lines, ["string"] * field_count))
    )


def read_inferred(lines: DataFrame) -> DataFrame:
    """Parse files of unknown schema, using header names and the type inference of `infer_types`.

    Returns one row per field, with its value in `bigint_value`, `double_value` or `string_value`.
    Lines with invalid quoting or a different field count from their header are dropped, as are all
    lines of a file without a valid header.
    """
    headers = materialize(_parse_headers(lines))
    layouts = headers.select("file_name", array_size("header").alias("width"))
    split_df = _split_by_layout(lines, layouts)
    cells = _explode_fields(materialize(split_df.select(*LINE_KEYS, "fields").dropna()))
    file_types = (
        _infer_column_types(cells)
        .groupBy("file_name")
        .agg(
            sort_array(collect_list(struct("column_no", "inferred_type"))).alias(
                "types"
            )
        )
    )
    col_index = col("column_no") - 1
    data_type = col("inferred_type")
    value_cols = [
        when(data_type == name, parse_field(col("field"), name)).alias(f"{name}_value")
        for name in _INFERRED_TYPES
    ]
    return (
        lookup_join(cells, headers.join(file_types, "file_name"), ["file_name"])
        .withColumn("inferred_type", col("types.inferred_type")[col_index])
        .select(
            *LINE_KEYS,
            "column_no",
            col("header")[col_index].alias("column_name"),
            data_type,
            *value_cols,
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's column names into `header`; null if line 1 is missing, empty or misquoted."""
    first_line = F.max(
        when(col("line_no") == 1, strip_carriage_return(col("line_text")))
    )
    header_names = transform(split_fields(first_line), field_text)
    header = when((first_line != "") & has_valid_quoting(first_line), header_names)
    return (
        require_columns(lines, LINE_COLUMNS)
        .groupBy("file_name")
        .agg(header.alias("header"))
    )


def _explode_fields(split_df: DataFrame) -> DataFrame:
    exploded_df = split_df.select(
        *LINE_KEYS, posexplode("fields").alias("position", "field")
    )
    return exploded_df.select(
        *LINE_KEYS, (col("position") + 1).cast("long").alias("column_no"), "field"
    )


def _infer_column_types(cells: DataFrame) -> DataFrame:
    field = col("field")
    type_rank = when(field.isin(*NULL_TOKENS), lit(None))
    for rank, data_type in enumerate(NUMBER_PATTERNS):
        type_rank = type_rank.when(is_number(field, data_type), rank)
    widest_rank = coalesce(F.max("kind"), lit(_INFERRED_TYPES.index("double")))
    return (
        cells.withColumn("kind", type_rank.otherwise(_INFERRED_TYPES.index("string")))
        .groupBy("file_name", "column_no")
        .agg(
            lit(_INFERRED_TYPES)[widest_rank].alias("inferred_type"),
            count("*").alias("row_count"),
            count("kind").alias("filled"),
        )
    )


def _extract_records(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and add `record`, the text without its carriage return."""
    return (
        require_columns(lines, LINE_COLUMNS)
        .filter((col("line_no") > 1) & ~col("line_text").isin("", "\r"))
        .withColumn("record", strip_carriage_return(col("line_text")))
    )


def _split_by_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join records to their file's layout and add `fields`, null unless its size equals `width`."""
    record, fields = col("record"), col("fields")
    raw_fields = when(has_valid_quoting(record), split_fields(record))
    return (
        lookup_join(_extract_records(lines), layouts, ["file_name"])
        .withColumn("fields", prevent_inlining(raw_fields))
        .withColumn("fields", when(array_size(fields) == col("width"), fields))
    )


def _split_lines(lines: DataFrame, types: list[str]) -> DataFrame:
    """Split each data line's `record` into `fields`, null unless the record matches `types`."""
    record = col("record")
    fields = when(matches_field_types(record, types), split_fields(record))
    return _extract_records(lines).withColumn("fields", prevent_inlining(fields))
