"""Transformations for the string columns of a vessel table. All run in the JVM without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    substring_index,
    when,
)

from hullmark.functions import measures
from hullmark.functions.text import (
    regexp_extract_or_null,
    null_if_empty,
    trim_whitespace,
    strip_unit,
)


def strip_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from the given columns."""
    return df.withColumns({col: trim_whitespace(col) for col in cols})


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace empty strings with nulls."""
    return df.withColumns({col: null_if_empty(col) for col in cols})


def grouped_int_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse values such as ``151,200`` as integers; values with signs, decimals or dashes become null."""
    return df.withColumns({col: measures.parse_grouped_integer(col) for col in cols})


def strip_unit_columns(
    df: DataFrame, units: Mapping[str, str], otherwise: Literal["null", "keep"] = "null"
) -> DataFrame:
    """Strip each column's unit suffix, as in ``14.6 m``. Values without it are nulled or kept, per ``otherwise``."""
    if otherwise not in ("null", "keep"):
        raise ValueError(f"otherwise must be 'null' or 'keep', not {otherwise!r}")
    stripped = {col: strip_unit(col, unit) for col, unit in units.items()}
    return df.withColumns(
        stripped
        if otherwise == "null"
        else {col: coalesce(text, col) for col, text in stripped.items()}
    )


def split_size_x(df: DataFrame, col: str) -> DataFrame:
    """Replace a column like ``274 x 48 m`` with strings ``length_m`` and ``width_m``, both null if parsing fails."""
    return _split_by_pattern(df, col, measures.SIZE_PATTERN, "length_m", "width_m")


def split_course_speed(
    df: DataFrame, col: str, decimal_course: bool = False
) -> DataFrame:
    """Replace a column like ``215° / 11.4 kn`` with strings ``course_deg`` and ``speed_kn``, both null if parsing fails."""
    pattern = (
        measures.DECIMAL_COURSE_SPEED_PATTERN
        if decimal_course
        else measures.INTEGER_COURSE_SPEED_PATTERN
    )
    return _split_by_pattern(df, col, pattern, "course_deg", "speed_kn")


def split_size_slash(df: DataFrame, col: str) -> DataFrame:
    """Replace a column like ``274 / 48`` with integers ``length_m`` and ``width_m``, parsed independently."""
    has_one_slash = expr(f"length({col}) - length(replace({col}, '/')) = 1")
    dimensions = {
        name: when(
            has_one_slash,
            measures.parse_grouped_integer(substring_index(col, "/", side)),
        )
        for name, side in (("length_m", 1), ("width_m", -1))
    }
    return df.withColumns(dimensions).drop(col)


def imo_from_path(df: DataFrame, col: str) -> DataFrame:
    """Add an ``imo`` column from the last segment of a URL path."""
    return df.withColumn("imo", substring_index(col, "/", -1))


def cast_numeric(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to ``double`` or an integer type.

    Unparseable values become null. With ``strict``, a non-empty one fails the job, reporting the column and value.
    """

    def cast_column(col: str, dtype: str) -> Column:
        parsed = (
            measures.parse_decimal(col)
            if dtype == "double"
            else measures.parse_unsigned_integer(col, dtype)
        )
        if not strict:
            return parsed
        parse_error = raise_error(concat(lit(f"unreadable {col}: "), col))
        return coalesce(parsed, when(F.col(col) != "", parse_error))

    return df.withColumns(
        {col: cast_column(col, dtype) for col, dtype in types.items()}
    )


def evaluated_once(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``cols`` so downstream filters do not re-evaluate their parsing expressions.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per reference.
    It cannot push one through a generator, and a generator over a one-element array leaves the rows unchanged.
    """
    passthrough_cols = [quoted(col) for col in df.columns if col not in cols]
    generator_expr = f"inline(array(struct({', '.join(map(quoted, cols))})))"
    return df.selectExpr(*passthrough_cols, generator_expr).selectExpr(
        *map(quoted, df.columns)
    )


def quoted(col: str) -> str:
    """Quote a column name so Spark treats dots, spaces and backticks from a CSV header literally."""
    return "`" + col.replace("`", "``") + "`"


def _split_by_pattern(
    df: DataFrame, col: str, pattern: str, *output_cols: str
) -> DataFrame:
    return df.withColumns(
        {
            name: regexp_extract_or_null(col, pattern, group)
            for group, name in enumerate(output_cols, 1)
        }
    ).drop(col)
