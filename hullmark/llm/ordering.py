"""Distributed prefix sums, global or per group, that avoid moving a whole table or group into one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from hullmark.session import materialize


def range_partition_and_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort ``df`` and add ``range_no`` (the partition id) and ``place`` (a row id, consecutive within a partition).

    The result is materialized so that task retries cannot renumber rows. Ties are split by input partition id, so
    a skewed sort key can span multiple partitions.
    """
    partitioned = (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*order, "origin")
        .drop("origin")
    )
    id_cols = {"range_no": spark_partition_id(), "place": monotonically_increasing_id()}
    return materialize(
        partitioned.sortWithinPartitions(*order).withColumns(id_cols), "ranges"
    )


def with_prefix_sums(
    sorted_df: DataFrame, keys: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named expression in ``values``, grouped by the non-null ``keys``.

    Each is the running sum within the row's range partition plus the totals of the preceding partitions, which are
    pre-aggregated to one row per group and partition.
    """
    group_cols = [*keys, "range_no"]
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sorted_df.groupBy(*group_cols).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in values)
    )
    return (
        sorted_df.withColumns(
            {name: F.sum(value).over(preceding_rows) for name, value in values.items()}
        )
        .join(totals.select(*group_cols, offsets.alias("carried")), group_cols)
        .withColumns(
            {name: expr(f"nvl({name}, 0) + nvl(carried.{name}, 0)") for name in values}
        )
        .drop("carried")
    )
