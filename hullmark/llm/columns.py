"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    sequence,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(F.col(col).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for Python UDFs: null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if an array function references it per element."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the array of integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
