"""Strict parsing of CSV text in a string column, plus file name and depth column name helpers.

Spark's CSV reader requires the same column order in all files and parses malformed values
leniently. It is not used here because uploads vary in column order and need per-line validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    printf,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    trim,
    try_url_decode,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType, TimestampType

from limnoflow.functions.numeric import finite_or_null

NULL_TEXT = "NA"

_LINE_END_PATTERN = r"\r?\n|\r\z"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def split_csv_lines(text: Column) -> Column:
    """Split text into non-blank lines, stripping LF or CRLF line endings."""
    return F.filter(split(text, _LINE_END_PATTERN), lambda line: trim(line) != "")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def is_null_text(field: Column) -> Column:
    """Return whether a field represents a missing value."""
    return field.isin("", NULL_TEXT)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as a string, finite double or UTC timestamp; null if missing or invalid."""
    match data_type:
        case StringType():
            return when(~is_null_text(field), field)
        case DoubleType():
            return when(
                field.rlike(_DECIMAL_PATTERN), finite_or_null(field.try_cast(data_type))
            )
        case TimestampType():
            return when(field.rlike(_TIMESTAMP_PATTERN), field.try_cast(data_type))
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")


def percent_decode(path: Column) -> Column:
    """Percent-decode a path, preserving plus signs. Malformed input is returned unchanged."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def depth_column_name(depth: Column) -> Column:
    """Format a depth as a wide-table column name in plain decimals: ``wtr_0.5``, ``wtr_10``."""
    depth_str = depth.cast("string")
    fraction_digits = length(regexp_extract(depth_str, r"\.(\d*?)0*E", 1))
    exponent = substring_index(depth_str, "E", -1).try_cast("int")
    decimal_places = greatest(fraction_digits - exponent, lit(0))
    formatted_depth = (
        when(
            depth_str.contains("E"),
            printf(format_string("%%.%df", decimal_places), depth),
        )
        .when(depth_str.endswith(".0"), substring_index(depth_str, ".", 1))
        .otherwise(depth_str)
    )
    return concat(lit("wtr_"), formatted_depth)
