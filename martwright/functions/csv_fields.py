"""Strict parsing of CSV fields.

Spark's casts are lenient: they ignore padding and accept ``2024`` as a timestamp. Each field is
therefore validated against a regex for its type before it is cast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from martwright.schema import TEXT, Field

MALFORMED_QUOTES = "stray_or_unclosed_quote"

# The quantifiers are possessive, so text of any length is matched without backtracking.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

PLAIN_TYPE_PATTERNS = {
    IntegerType: r"[+-]?\d++",
    DecimalType: r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    TimestampNTZType: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# Database exports also write fractional seconds, and exponents for very small decimals.
EXPORT_TYPE_PATTERNS = PLAIN_TYPE_PATTERNS | {
    DecimalType: PLAIN_TYPE_PATTERNS[DecimalType] + r"(?:[eE][+-]?\d{1,3})?",
    TimestampNTZType: r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def has_valid_quoting(record: Column, bare_breaks: bool = True) -> Column:
    """Check that every quote either encloses a field or is escaped by doubling inside one.

    If ``bare_breaks`` is false, line breaks are allowed only inside quoted fields.
    """
    unquoted_pattern = '[^",]*+' if bare_breaks else r'[^",\r\n]*+'
    field = f"(?:{_QUOTED_FIELD_PATTERN}|{unquoted_pattern})"
    return record.rlike(rf"\A{field}(?:,{field})*+\z")


def split_record(record_col: str, bare_breaks: bool = True) -> Column:
    """Split a CSV record into an array of strings, or return null if its quoting is malformed.

    An unquoted empty field becomes null, and a quoted empty field becomes an empty string.
    """
    text = col(record_col)
    raw_fields = when(
        ~text.contains('"') & ~text.contains("\r"), split(text, ",")
    ).when(
        has_valid_quoting(text, bare_breaks),
        regexp_extract_all(
            concat(text, lit(",")), lit(f'({_QUOTED_FIELD_PATTERN}|[^",]*+),')
        ),
    )
    return transform(raw_fields, _unquote)


def parse_fields(
    fields: Sequence[Field], type_patterns: Mapping[type, str] = PLAIN_TYPE_PATTERNS
) -> list[Column]:
    """Parse the ``fields`` array column into typed columns, by position."""
    return [
        parse_field(get("fields", position), field.type, type_patterns).alias(
            field.name
        )
        for position, field in enumerate(fields)
    ]


def first_parse_error(fields: Sequence[Field], values: Sequence[Column]) -> Column:
    """Return the first error in the ``fields`` column given its parsed ``values``, or null."""
    error = when(isnull("fields"), MALFORMED_QUOTES)
    error = error.when(size("fields") != len(fields), "wrong_field_count")
    for position, (field, value) in enumerate(zip(fields, values)):
        text = get("fields", position)
        if field.type != TEXT:
            error = error.when(
                isnotnull(text) & isnull(value), f"wrong_type:{field.name}"
            )
        elif field.max_length is not None:
            error = error.when(
                length(text) > field.max_length, f"too_long:{field.name}"
            )
    return error


def parse_field(
    text: Column,
    data_type: DataType,
    type_patterns: Mapping[type, str] = PLAIN_TYPE_PATTERNS,
) -> Column:
    """Cast text to ``data_type``, or return null if invalid. Extra decimal places are rounded."""
    if isinstance(data_type, StringType):
        return text
    matches_pattern = text.rlike(rf"\A{type_patterns[type(data_type)]}\z")
    return when(matches_pattern, text.try_cast(data_type.simpleString()))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    unescaped = replace(inner, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
