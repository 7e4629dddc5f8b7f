"""Strict CSV parsing and validation for file contents stored in string columns.

Spark's CSV reader silently repairs stray quotes and does not report source line numbers.
Quarantining bad records requires both strict quoting and line numbers, so the import applies
these expressions line by line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from cartmood.functions.times import parse_timestamp

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers prevent recursion in the regex engine, regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_QUOTING = r'\A"|"\z|"(")'

_INTEGER = r"\A[+-]?\d++\z"
_ZERO_FRACTION = r"\A[+-]?\d++\.0++\z"
_NUMBER = r"\A[+-]?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def split_lines(text: Column, limit: int = -1) -> Column:
    """Strip the byte-order mark and split the text on LF or CRLF, even inside quotes."""
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    # Splitting on a single literal character bypasses the regex engine.
    return split(replace(without_bom, lit("\r\n"), lit("\n")), "\n", limit)


def header_line(text: Column) -> Column:
    """Return the first line without splitting the rest of the text."""
    return split_lines(text, limit=2)[0]


def split_fields(line: Column) -> Column:
    """Split a line into fields, mapping empty ones to null. Return null if the quoting is invalid.

    A field must either contain no double quotes or be enclosed in them, with inner quotes doubled.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    unquoted = transform(
        raw_fields, lambda field: regexp_replace(field, _QUOTING, "$1")
    )
    values = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), unquoted
    )
    return transform(values, lambda value: when(value != "", value))


def is_valid_record(line: Column, num_fields: int) -> Column:
    """Check whether the line has exactly ``num_fields`` fields, all with valid quoting."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")


def is_record_fragment(line: Column) -> Column:
    """Check for valid quoting, allowing the line to start or end inside a quoted field."""
    fields_pattern = rf'(?:{_FIELD},)*+(?:{_FIELD}|"{_QUOTED_CONTENT})'
    return line.rlike(
        rf'\A(?:{fields_pattern}|{_QUOTED_CONTENT}(?:"(?:,{fields_pattern})?)?)\z'
    )


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer, accepting decimal notation such as 5.0. Return null for other values."""
    decimal_value = text.try_cast("decimal(38,18)")
    loses_precision = (text.try_cast("double") != decimal_value) | text.rlike(
        r"\.\d{18,}[1-9]"
    )
    is_integer = (decimal_value % 1 == 0) & ~loses_precision
    # A failed cast throws a costly exception internally, so strip the common ".0" suffix first.
    has_zero_fraction = text.contains(".") & text.rlike(_ZERO_FRACTION)
    digits = when(has_zero_fraction, substring_index(text, ".", 1)).otherwise(text)
    return coalesce(
        digits.try_cast(data_type), when(is_integer, decimal_value.try_cast(data_type))
    )


def matches_type_format(text: Column, data_type: DataType) -> Column:
    """Check whether non-null text strictly matches the format and range of ``data_type``."""
    match data_type:
        case StringType():
            return lit(True)
        case DoubleType():
            return text.rlike(_NUMBER)
        case IntegerType() | LongType():
            return text.rlike(_INTEGER) & text.try_cast(data_type).isNotNull()
        case TimestampNTZType():
            return parse_timestamp(text).isNotNull()
    raise ValueError(f"no written form is defined for {data_type.simpleString()}")
