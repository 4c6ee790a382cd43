"""Contiguous shards of nearly equal byte size, assigned by a global prefix sum using only built-in functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from hullmark.functions.columns import quoted
from hullmark.llm.columns import text_or_empty
from hullmark.llm.ordering import range_partition_and_sort, with_prefix_sums


def assign_shards(
    docs: DataFrame, n_shards: int = 16, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and consecutive ``slot`` within that shard.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Rows are sorted by ``order`` and their total
    size is split into equal byte ranges. Each row goes to the shard that contains its midpoint, so no shard deviates
    from the mean by more than the largest row. Text is shuffled once, for the sort; boundaries use only the sizes.

    Null text has size 1, and nulls in ``order`` sort first. Ties are broken by a hash of the text, and duplicate rows
    each get their own slot. Shards may be empty if rows are few or very large. Other columns pass through, unless an
    added column has the same name. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    sort_keys = {
        f"key_{i}": key
        for i, key in enumerate([*map(col, map(quoted, order)), xxhash64("text")])
    }
    rows = docs.select(
        *(key.alias(name) for name, key in sort_keys.items()),
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        struct(*map(quoted, docs.drop("size", "shard", "slot").columns)).alias("row"),
    )
    sorted_rows = range_partition_and_sort(rows, *sort_keys)
    segments = broadcast(
        _compute_shard_segments(
            sorted_rows.select("range_no", "place", "size"), n_shards
        )
    )
    assigned = sorted_rows.join(segments, "range_no").filter(
        "place BETWEEN first_place AND last_place"
    )
    return assigned.selectExpr(
        "row.*", "size", "shard", "first_slot + place - first_place AS slot"
    )


def _compute_shard_segments(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Return each shard's row span in each range partition. The result has fewer rows than partitions plus shards."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    shard = expr(
        f"int(cast(2 * bytes_before + size AS decimal(27)) * {n_shards} DIV {2 * total_bytes})"
    )
    return (
        with_prefix_sums(sizes, bytes_before=col("size"), rows_before=lit(1))
        .groupBy("range_no", shard.alias("shard"))
        .agg(
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            F.min("rows_before").alias("at"),
        )
        .withColumn(
            "first_slot", col("at") - F.min("at").over(Window.partitionBy("shard"))
        )
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write ``assign_shards`` output to a new folder as Parquet partitioned by ``shard``, without another shuffle.

    Returns each shard's row count and byte size, read back from the written files.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(folder)
    return written.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum("size").alias("size")
    )
