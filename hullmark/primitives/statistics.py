"""Exact and approximate summary statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    count,
    expr,
    floor,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from hullmark.primitives.sequences import slice_groups, with_running_totals
from hullmark.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one row with each ``<column>_mean`` and sample standard deviation ``<column>_std``, ignoring nulls."""
    means = (avg(col).alias(f"{col}_mean") for col in cols)
    stddevs = (stddev_samp(col).alias(f"{col}_std") for col in cols)
    return df.agg(*means, *stddevs)


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min``, exact interpolated quantiles and ``max`` per group.

    Spark's ``percentile`` buffers a group's values in a single task's memory. To avoid that, this aggregates the
    rows into a histogram in one pass, then finds the values at the target ranks with a cumulative count computed
    in slices. Rows with a null key or value are excluded.
    """
    histogram = (
        df.filter(" AND ".join(f"{col} IS NOT NULL" for col in (*keys, value_col)))
        .groupBy(*keys, F.col(value_col).cast("double").alias("x"))
        .agg(count("*").alias("hits"))
        .withColumns({"mass": F.col("hits") * F.col("x"), "table": lit(0)})
    )
    group_cols = list(keys) or ["table"]
    sliced = slice_groups(materialize(histogram, "histogram"), group_cols, ["x"])
    ranked = with_running_totals(sliced, group_cols, ["x"], "hits", "mass")

    n = F.sum("hits")
    squared_deviations = F.sum(expr("hits * pow(x - mass_total / hits_total, 2)"))
    return ranked.groupBy(*keys).agg(
        coalesce(n, lit(0)).alias("n"),
        (F.sum("mass") / n).alias("mean"),
        sqrt(try_divide(squared_deviations, n - 1)).alias("std"),
        F.min("x").alias("min"),
        *(
            _quantile_from_histogram(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max("x").alias("max"),
    )


def _quantile_from_histogram(probability: float) -> Column:
    """Build an aggregate expression that interpolates the quantile at ``probability`` from a cumulative histogram."""
    position = (F.col("hits_total") - 1) * probability
    lower = F.min(when(F.col("hits_so_far") > floor(position), F.col("x")))
    upper = F.min(when(F.col("hits_so_far") > ceil(position), F.col("x")))
    return lower + (upper - lower) * F.min(position % 1)


def describe_segments(
    df: DataFrame, cols: Sequence[str], by: str = "segment"
) -> DataFrame:
    """Run ``describe`` on several columns in a single scan, returning one row per group and ``metric``."""
    return describe(
        df.unpivot(by, list(cols), "metric", "value"), [by, "metric"], "value"
    )


def compute_approx_quartiles(
    df: DataFrame, cols: Sequence[str], by: str, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quartiles and exact ``n``, ``min`` and ``max`` per group and ``metric``.

    The rank error of each quartile is at most ``n / accuracy``.
    """
    probabilities = ", ".join(map(str, QUARTILES.values()))
    approx_stats = (
        df.unpivot(by, list(cols), "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy(by, "metric")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min"),
            expr(f"percentile_approx(value, array({probabilities}), {accuracy})").alias(
                "quartiles"
            ),
            F.max("value").alias("max"),
        )
    )
    # percentile_approx uses doubles, so rounding can push a very large integer outside the exact min/max range.
    clamped = (
        f"least(greatest(quartiles[{index}], min), max) AS {name}"
        for index, name in enumerate(QUARTILES)
    )
    return approx_stats.selectExpr(by, "metric", "n", "min", *clamped, "max")
