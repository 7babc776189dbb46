"""Strict validation and parsing of single-line RFC 4180 records.

Spark's built-in CSV reader repairs misplaced quotes, accepts numbers such as `1e3` and supports
only one null token. Validation needs to detect malformed input, so records are matched with regular
expressions. Possessive quantifiers keep matching linear and avoid stack overflows on long records.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# Strings that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Regex for each numeric type, narrowest first. Eighteen digits always fit in a bigint.
NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]++)?",
}

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r'[^",]*+'


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def matches_field_types(record: Column, field_types: Sequence[str]) -> Column:
    """Check that the record is correctly quoted and its fields match `field_types` or are null."""
    return record.rlike(rf"\A{','.join(map(_field_pattern, field_types))}\z")


def has_valid_quoting(record: Column) -> Column:
    """Check that the record is correctly quoted, regardless of field count."""
    field_pattern = _field_pattern("string")
    return record.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields, stripping their enclosing quotes."""
    field_pattern = rf'"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'
    return regexp_extract_all(concat(record, lit(",")), lit(field_pattern), 1)


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in an extracted field."""
    return replace(field, lit('""'), lit('"'))


def parse_field(field: Column, data_type: str) -> Column:
    """Parse an extracted field as `data_type`, mapping null tokens to null."""
    if data_type == "string":
        return when(~field.isin(*NULL_TOKENS), field_text(field))
    return when(~field.isin(*NULL_TOKENS), field.cast(data_type))


def is_number(field: Column, data_type: str) -> Column:
    """Check that an extracted field is a number of the given type."""
    return field.rlike(rf"\A{NUMBER_PATTERNS[data_type]}\z")


def _field_pattern(data_type: str) -> str:
    if data_type == "string":
        return f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
    value_pattern = "|".join([NUMBER_PATTERNS[data_type], *map(re.escape, NULL_TOKENS)])
    return f'(?:{value_pattern}|"(?:{value_pattern})")'
