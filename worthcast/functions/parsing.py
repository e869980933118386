"""Strict parsers for numeric and timestamp strings. Each returns null for malformed input.

Spark's built-in casts are too permissive for ledger data: they accept ``Infinity``, ``1d`` or a bare year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    rtrim,
    substring_index,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)

_INTEGER_PATTERN = r"\A-?\d+(\.0)?\z"
# Capture groups: integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse an integral value, such as ``123.0`` or ``1.5e2``, that fits ``integer_type``.

    Integrality is checked on the digits, because a double would lose precision on long IDs and tiny fractions.
    """
    int_digits, frac_digits, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(int_digits, frac_digits), lit("0")))
    decimal_point_pos = length(int_digits) + coalesce(
        exponent.try_cast("double"), lit(0)
    )
    return (
        when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(integer_type),
        )
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(last_nonzero_pos == 0, 0)
        .when(
            last_nonzero_pos <= decimal_point_pos,
            text.try_cast("decimal(38,0)").try_cast(integer_type),
        )
    )


def parse_timestamp(text: Column, date_format: str | None = None) -> Column:
    """A real date and time written like ``2023-03-14 09:20:00``, or else in ``date_format``."""
    standard_timestamp = when(
        text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    if date_format is None:
        return standard_timestamp
    # Used only for validation: the parsed value would be shifted if it fell in a DST gap of the session time zone.
    is_parseable = try_to_timestamp(text, lit(date_format)).isNotNull()
    return coalesce(
        standard_timestamp, when(is_parseable, to_timestamp_ntz(text, lit(date_format)))
    )
