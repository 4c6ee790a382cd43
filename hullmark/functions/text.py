"""String cleaning functions that handle Unicode whitespace, unlike Spark's ``trim`` and ``\\s``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    endswith,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    upper,
    when,
)

# Characters with the Unicode White_Space property, and a regex that matches any one of them.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Placeholders the vessel site shows for missing or restricted values.
PLACEHOLDERS = ("N/A", "PREMIUM USERS ONLY")


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def comparable_name(text: Column | str) -> Column:
    """Normalize a manually entered name for matching: trim, collapse whitespace and convert to uppercase."""
    return upper(regexp_replace(trim_whitespace(text), f"{WHITESPACE_PATTERN}+", " "))


def is_placeholder(text: Column | str) -> Column:
    """Check whether the text is one of ``PLACEHOLDERS``, ignoring case."""
    return regexp_like(text, lit(rf"(?iu)\A(?:{'|'.join(PLACEHOLDERS)})\z"))


def strip_unit(text: Column | str, unit: str) -> Column:
    """Strip the ``unit`` suffix and the space before it, returning null if either is missing."""
    suffix = f" {unit}"
    return when(endswith(text, lit(suffix)), left(text, length(text) - len(suffix)))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    """Extract a capture group from the first match of ``pattern``, returning null if it is unmatched or empty."""
    return null_if_empty(regexp_extract(text, pattern, group))
