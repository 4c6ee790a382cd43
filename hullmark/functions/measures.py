"""Strict parsers for numeric fields in vessel records.

Spark's casts accept signs, exponents, ``NaN`` and suffixes such as ``12d``. These parsers validate against a regex
first and return null for values that do not match or that overflow the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_like, replace, when

from hullmark.functions.text import WHITESPACE_PATTERN, trim_whitespace

DIGITS_PATTERN = "[0-9]++"
NUMBER_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

# Compound field formats: "274 x 48 m" is length and width, "215° / 11.4 kn" is course and speed.
# The integer-course pattern treats a decimal point as the separator, so it parses "215.4° / 9" as 215 and 4.
SIZE_PATTERN = (
    rf"\A({DIGITS_PATTERN}){WHITESPACE_PATTERN}x{WHITESPACE_PATTERN}({DIGITS_PATTERN})"
)
INTEGER_COURSE_SPEED_PATTERN = rf"\A({DIGITS_PATTERN})[^\p{{L}}\p{{N}}_]++([0-9.]++)"
DECIMAL_COURSE_SPEED_PATTERN = rf"\A({DIGITS_PATTERN}(?:\.{DIGITS_PATTERN})?+)[^\p{{L}}\p{{N}}_.]++({NUMBER_PATTERN})(?![0-9.])"


def _cast_if_matches(text: Column | str, pattern: str, dtype: str) -> Column:
    return when(
        regexp_like(text, lit(rf"\A{pattern}\z")), _to_column(text).try_cast(dtype)
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def parse_unsigned_integer(text: Column | str, dtype: str = "bigint") -> Column:
    """Parse an integer consisting only of ASCII digits."""
    return _cast_if_matches(text, DIGITS_PATTERN, dtype)


def parse_signed_integer(text: Column | str, dtype: str = "bigint") -> Column:
    """Parse an integer consisting of ASCII digits with an optional leading minus sign."""
    return _cast_if_matches(text, f"-?{DIGITS_PATTERN}", dtype)


def parse_decimal(text: Column | str) -> Column:
    """Parse ASCII digits with at most one decimal point as a double."""
    return nullif(_cast_if_matches(text, NUMBER_PATTERN, "double"), lit(float("inf")))


def parse_grouped_integer(text: Column | str) -> Column:
    """Parse an unsigned integer with thousands separators, such as ``151,200``, ignoring surrounding whitespace."""
    return parse_unsigned_integer(replace(trim_whitespace(text), lit(",")))
