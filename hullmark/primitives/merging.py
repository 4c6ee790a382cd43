"""Deduplicate and merge records into one row per key, such as a ship or page.

All operations reduce rows within each input partition before the shuffle, so hot keys cost no more than other
keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, max_by


def first_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by ``order``."""
    return first_row(df, keys, [desc(col) for col in order])


def latest_per_imo(df: DataFrame, order: str | Sequence[str] = "row_seq") -> DataFrame:
    """Return one row per IMO with the latest non-null value of each column not in ``order``.

    An output row may combine values from several records.
    """
    order = [order] if isinstance(order, str) else list(order)
    value_cols = [col for col in df.columns if col not in ("imo", *order)]
    return df.groupBy("imo").agg(
        *(
            expr(f"max_by(`{col}`, {_as_of_sql(col, order)}) AS `{col}`")
            for col in value_cols
        )
    )


def add_as_of_columns(
    df: DataFrame, cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``<column>_as_of`` for each of ``cols``, holding the row's ``order`` key where the value is non-null."""
    return df.selectExpr(
        "*", *(f"{_as_of_sql(col, order)} AS {col}_as_of" for col in cols)
    )


def build_latest_value_aggs(cols: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that select each column's latest value and its ``<column>_as_of`` key.

    The aggregation is idempotent and order-independent, so its result can be merged with further rows that have
    as-of columns.
    """
    value_aggs = [max_by(col, f"{col}_as_of").alias(col) for col in cols]
    return value_aggs + [F.max(f"{col}_as_of").alias(f"{col}_as_of") for col in cols]


def _as_of_sql(col: str, order: Sequence[str]) -> str:
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    return f"if(`{col}` IS NULL, NULL, {sort_key})"
