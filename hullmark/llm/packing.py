"""Bin-pack document pieces into training sequences using an island-model grouping genetic algorithm.

Pieces are hash-partitioned into *pools* of bounded size. Each pool is a representative sample of the lengths and an
independent packing problem. Several *islands*, each a group in a Spark shuffle, evolve packings for every pool. After
each epoch, an island's best packing migrates to the next island in a ring topology. The search uses only lengths; row
ids are joined back afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hullmark.llm.packing_island import Island
from hullmark.session import materialize

_ISLANDS_PER_TASK = 64
_PACKINGS_SCHEMA = "pool bigint, island bigint, lengths array<bigint>, packing array<bigint>, cost array<bigint>"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings.

    ``children`` is the number of offspring per island per epoch. Each pool wastes about half a bin because its last
    bin is only partly filled.
    """

    pool_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 60
    seed: int = 0

    def __post_init__(self):
        if min(self.pool_pieces, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "a search needs room for one piece, and at least one island, epoch and packing"
            )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    No sequence exceeds ``capacity``, and no pool uses more sequences than best-fit decreasing would. The only required
    column is ``length``; a value outside 1 to ``capacity`` raises ``ValueError``. Duplicate rows, such as copies from a
    mix, are packed separately, and pieces of equal length are distinguished by read order. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives an empty result. All randomness
    is seeded, so task retries are deterministic.
    """
    rows = pieces.drop("sequence_id", "offset").selectExpr(
        "bigint(length) AS length", "struct(*) AS row"
    )
    rows = materialize(
        rows.withColumn("row_id", monotonically_increasing_id()), "pieces"
    )
    is_valid = col("length").between(1, capacity)
    is_short = col("length") < capacity
    n_rows, n_valid, n_short = rows.agg(
        count("*"), count_if(is_valid), count_if(is_short)
    ).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces have no length from 1 to {capacity}"
        )

    n_pools = max(math.ceil(n_short / config.pool_pieces), 1)
    members = sort_array(collect_list(struct("length", "row_id")), asc=False).alias(
        "members"
    )
    by_pool = rows.filter(is_short).groupBy(
        pmod(xxhash64("row_id"), lit(n_pools)).alias("pool")
    )
    pools = materialize(by_pool.agg(members), "pools")
    sequence_window = Window.partitionBy("pool", "packing").orderBy("members.row_id")
    assignments = (
        pools.join(_search_best_packings(pools, n_pools, capacity, config), "pool")
        .select("pool", inline(arrays_zip("members", "packing")))
        .select(
            "members.row_id",
            first("members.row_id").over(sequence_window).alias("sequence_id"),
            (
                F.sum("members.length").over(sequence_window) - col("members.length")
            ).alias("offset"),
        )
    )
    packed = rows.join(materialize(assignments, "places"), "row_id", "left")
    return packed.selectExpr(
        "row.*",
        "nvl(sequence_id, row_id) AS sequence_id",
        "nvl(`offset`, 0) AS `offset`",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``length``, token ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .withColumn(
            "ids",
            expr("aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _search_best_packings(
    pools: DataFrame, n_pools: int, capacity: int, config: SearchConfig
) -> DataFrame:
    n_islands = n_pools * config.islands
    n_cores = pools.sparkSession.sparkContext.defaultParallelism
    # Islands are small but CPU-heavy, so set the partition count explicitly to stop AQE coalescing them by size.
    n_tasks = max(min(n_islands, 2 * n_cores), n_islands // _ISLANDS_PER_TASK)
    packings = pools.selectExpr(
        "pool",
        f"explode(sequence(0L, {config.islands - 1}L)) AS island",
        "members.length AS lengths",
        "cast(NULL AS array<bigint>) AS packing",
    )
    for epoch in range(config.epochs):
        islands = packings.repartition(n_tasks, "pool", "island").groupBy(
            "pool", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_fn(capacity, config, epoch), _PACKINGS_SCHEMA
        )
    return packings.groupBy("pool").agg(
        F.min(struct("cost", "packing"))["packing"].alias("packing")
    )


def _make_epoch_fn(
    capacity: int, config: SearchConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def evolve_island(population: pa.Table) -> pa.Table:
        """Return an island's next population, plus a copy of its best packing that migrates to the next island."""
        pool_id = population["pool"][0].as_py()
        island_id = population["island"][0].as_py()
        lengths = population["lengths"].drop_null()[0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, pool_id, island_id, epoch]),
        )
        packings = [
            packing.values.to_numpy() for packing in population["packing"].drop_null()
        ]
        packings = island.evolve(packings, config.population, config.children)
        target_islands = [island_id] * len(packings) + [
            (island_id + 1) % config.islands
        ]
        packings.append(packings[0])
        return pa.table(
            {
                "pool": [pool_id] * len(target_islands),
                "island": target_islands,
                "lengths": [lengths] + [None] * (len(target_islands) - 1),
                "packing": packings,
                "cost": [island.cost(packing) for packing in packings],
            }
        )

    return evolve_island
