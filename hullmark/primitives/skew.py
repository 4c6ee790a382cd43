"""Skew-resistant joins for data in which a single key accounts for a large fraction of the rows.

Spark's AQE skew join optimization only applies when both sides of a join come directly from a shuffle, which is not
the case when one side is aggregated on the join key. These helpers do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hullmark.functions.columns import quoted
from hullmark.session import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
HEAVY_GROUP_ROWS = 10_000
MAX_HEAVY_GROUPS = 10_000
MAX_SALTS = 4096
TILE_ROWS = 500

_TILES_PER_TASK = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` fits one task or a broadcast (at most ``MAX_BROADCAST_BYTES``)."""
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += coalesce(
                octet_length(col(quoted(field.name)).cast("string")), lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys and their row counts (``_group_rows``), with a broadcast hint.

    The result is capped at ``MAX_HEAVY_GROUPS`` rows. A group excluded by the cap is not split, and holds less
    than ``1 / MAX_HEAVY_GROUPS`` of the table.
    """
    counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_group_rows"))
        .filter(f"_group_rows > {HEAVY_GROUP_ROWS}")
    )
    return broadcast(counts.orderBy(desc("_group_rows"), *keys).limit(MAX_HEAVY_GROUPS))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting the skewed keys of ``facts`` to distribute them across tasks.

    Only lookup rows with skewed keys are replicated. The salt is a hash of the fact row and its partition ID, which
    distributes even duplicate rows and is deterministic across task retries. Rows with a null join key never match
    and can go to any task. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Set ``hashed`` to use a
    shuffle hash join with the lookup as the build side, which avoids sorting the facts.
    """
    skewed_keys = find_skewed_keys(facts, on)
    n_salts = expr(
        f"int(least(ceil(coalesce(_group_rows, 1) / {HEAVY_GROUP_ROWS}), {MAX_SALTS}))"
    )
    has_null_key = expr(" OR ".join(f"{quoted(key)} IS NULL" for key in on))
    row_hash = _row_hash(facts)
    fact_salt = (
        when(has_null_key, row_hash)
        .when(n_salts > 1, pmod(row_hash, n_salts))
        .otherwise(0)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys, list(on), "left")
            .withColumn("_salt", salt)
            .drop("_group_rows")
        )

    salted_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    if hashed:
        salted_lookup = salted_lookup.hint("shuffle_hash")
    return (
        with_salt(facts, fact_salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output size for keys with many rows on both sides.

    Each side of a skewed key is split into blocks of about ``TILE_ROWS`` rows, and each pair of left and right
    blocks is joined as a separate tile. Both tables are scanned twice.
    """
    all_keys = left.selectExpr(*on, "true AS _is_left").union(
        right.selectExpr(*on, "false")
    )
    n_blocks = (
        ceil(count_if(col("_is_left") == is_left) / TILE_ROWS).alias(name)
        for name, is_left in (("_n_left", True), ("_n_right", False))
    )
    skewed = AdaptiveLookup(
        materialize(
            all_keys.groupBy(*on).agg(*n_blocks).filter("_n_left * _n_right > 1"),
            "crowded",
        ),
        on,
    )
    n_tiles = skewed.table.selectExpr("sum(_n_left * _n_right)").first()[0]
    if not n_tiles:
        return left.join(right, list(on))

    # Tiles are small but expensive to join, so set an explicit partition count to stop AQE coalescing them by size.
    tile_keys = [*on, "_left", "_right"]
    n_tasks = max(
        min(n_tiles, 4 * left.sparkSession.sparkContext.defaultParallelism),
        n_tiles // _TILES_PER_TASK,
    )

    def with_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        return (
            skewed.join(df, "left")
            .withColumn(block_col, pmod(_row_hash(df), expr(f"nvl(_n{block_col}, 1)")))
            .withColumn(
                other_block_col,
                expr(f"explode(sequence(0, nvl(_n{other_block_col}, 1) - 1))"),
            )
            .drop("_n_left", "_n_right")
            .repartition(n_tasks, *tile_keys)
        )

    return (
        with_tiles(left, "_left", "_right")
        .join(with_tiles(right, "_right", "_left"), tile_keys)
        .drop("_left", "_right")
    )


def _row_hash(rows: DataFrame) -> Column:
    return F.hash(
        spark_partition_id(),
        *(quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype),
    )


class AdaptiveLookup:
    """A lookup table that uses a broadcast join if it is small enough, and a salted shuffle join otherwise.

    The size check evaluates the table once, regardless of the number of joins, so pass a cheap or materialized one.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table = table
        self.on = list(on)

    @cached_property
    def is_small(self) -> bool:
        return is_small(self.table)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small:
            return facts.join(broadcast(self.table), self.on, how)
        if facts.isStreaming:
            return facts.join(self.table, self.on, how)
        return salted_join(facts, self.table, self.on, how)


def join_lookup(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``table`` through a single-use ``AdaptiveLookup``."""
    return AdaptiveLookup(table, on).join(facts, how)
