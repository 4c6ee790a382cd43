"""Traffic metrics by zone, day and grid cell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, count_if, expr

from hullmark.functions.clock import to_utc_date
from hullmark.operators.zones import join_fixes_to_zones
from hullmark.primitives.graphs import connected_components
from hullmark.primitives.skew import join_lookup, salted_join
from hullmark.session import materialize
from hullmark.sources.positions import UNITS_PER_DEGREE, filter_valid_positions

HLL_PRECISION_BITS = 14
_CELL_KEYS = ["cell_y", "cell_x"]


def aggregate_zone_daily_traffic(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Count fixes, ships and first-time visitors per zone and day, with a seven-day rolling average of ships.

    Days with no traffic are filled with zeros.
    """
    counts = (
        join_fixes_to_zones(archive, zones, "day")
        .groupBy("zone_name", "mmsi", "day")
        .count()
        .withColumn(
            "is_new", expr("day = min(day) OVER (PARTITION BY zone_name, mmsi)")
        )
        .selectExpr(
            "zone_name",
            "day",
            "count AS n_fixes",
            "1 AS n_ships",
            "int(is_new) AS n_new_ships",
        )
    )
    all_days = (
        filter_valid_positions(archive)
        .selectExpr("sequence(min(unix_date(day)), max(unix_date(day)))")
        .scalar()
    )
    calendar = (
        zones.select("zone_name", all_days.alias("days"))
        .selectExpr("zone_name", "explode(days) AS day_no")
        .selectExpr("zone_name", "date_from_unix_date(day_no)", "0", "0", "0")
    )
    return (
        counts.union(calendar)
        .groupBy("zone_name", "day")
        .agg(*(F.sum(col).alias(col) for col in ("n_fixes", "n_ships", "n_new_ships")))
        .withColumn(
            "avg_ships_7d",
            expr(
                "avg(n_ships) OVER (PARTITION BY zone_name ORDER BY day ROWS 6 PRECEDING)"
            ),
        )
    )


def build_daily_ship_sketches(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact ``n_fixes`` and a HyperLogLog ``sketch`` of MMSIs (16 KB, about 1% error) per zone and day."""
    return (
        join_fixes_to_zones(archive, zones, "day")
        .groupBy("zone_name", "day")
        .agg(
            count("*").alias("n_fixes"),
            expr(f"hll_sketch_agg(mmsi, {HLL_PRECISION_BITS})").alias("sketch"),
        )
    )


def estimate_zone_ships(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ships per zone for each day and its trailing week, using only the daily sketches."""
    return (
        sketches.withColumn("days_ago", expr("explode(sequence(0, 6))"))
        .groupBy("zone_name", expr("date_add(day, days_ago)").alias("day"))
        .agg(
            expr("max(n_fixes) FILTER (WHERE days_ago = 0)").alias("n_fixes"),
            expr("max(hll_sketch_estimate(sketch)) FILTER (WHERE days_ago = 0)").alias(
                "ships_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch))").alias("ships_7d"),
        )
        .filter("n_fixes IS NOT NULL")
    )


def find_frequent_transmitters(archive: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find MMSIs that account for at least ``min_percent`` of a day's raw rows, valid or not. Counts are exact.

    Only a day's top ``100 / min_percent`` MMSIs can qualify, and Spark applies that limit within each partition first.
    """
    counts = (
        archive.filter("mmsi IS NOT NULL")
        .groupBy(to_utc_date("polled_at").alias("day"), "mmsi")
        .agg(count("*").alias("est_rows"))
    )
    rank = expr("row_number() OVER (PARTITION BY day ORDER BY est_rows DESC, mmsi)")
    top_mmsis = counts.withColumn("place", rank).filter(
        f"place <= {math.ceil(100 / min_percent)}"
    )
    return (
        top_mmsis.join(
            counts.groupBy("day").agg(F.sum("est_rows").alias("day_rows")), "day"
        )
        .filter(f"100 * est_rows >= {min_percent:d} * day_rows")
        .select("day", "mmsi", "day_rows", "est_rows")
    )


def build_traffic_density_grid(
    archive: DataFrame, cell_degrees: float = 0.25
) -> DataFrame:
    """Count fixes, ships and stopped fixes, and compute the mean speed, per grid cell."""
    fixes = _with_cell(filter_valid_positions(archive), cell_degrees)
    return (
        fixes.select(*_CELL_KEYS, "position_id", "mmsi", "speed_kn", "is_stopped")
        .distinct()
        .groupBy(*_CELL_KEYS)
        .agg(
            count("*").alias("n_fixes"),
            count_distinct("mmsi").alias("n_ships"),
            count_if("is_stopped").alias("n_stopped"),
            avg("speed_kn").alias("mean_speed_kn"),
        )
    )


def find_anchorage_clusters(
    archive: DataFrame, cell_degrees: float = 0.02, min_ships: int = 2
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_ships`` stopped ships, labelling clusters by their first cell."""
    # Cell IDs sort by (cell_y, cell_x). The row stride is large enough that IDs never run into the next grid row.
    stride, x_offset = 1 << 32, 1 << 31
    stopped = _with_cell(
        filter_valid_positions(archive).filter("is_stopped"), cell_degrees
    )
    cell_ships = stopped.selectExpr(
        f"cell_y * {stride} + cell_x + {x_offset} AS node", "mmsi"
    ).distinct()
    cell_ships = materialize(cell_ships, "moorings")
    dense_cells = (
        cell_ships.groupBy("node")
        .agg(count("*").alias("n_ships"))
        .filter(F.col("n_ships") >= min_ships)
    )

    forward_neighbours = f"explode(array(node + 1, node + {stride - 1}, node + {stride}, node + {stride + 1})) AS b"
    edges = dense_cells.selectExpr("node AS a", forward_neighbours).join(
        dense_cells.selectExpr("node AS b"), "b"
    )
    cells = dense_cells.join(connected_components(edges), "node", "left")
    cells = materialize(
        cells.selectExpr("node", "n_ships", "coalesce(component, node) AS cluster"),
        "cells",
    )
    cluster_sizes = (
        join_lookup(cell_ships, cells.drop("n_ships"), ["node"])
        .groupBy("cluster")
        .agg(
            count_distinct("node").alias("cluster_cells"),
            count_distinct("mmsi").alias("cluster_ships"),
        )
    )

    def decode_cell_id(cell_id: str, prefix: str) -> list[str]:
        return [
            f"int(shiftright({cell_id}, 32)) AS {prefix}_y",
            f"int(pmod({cell_id}, {stride}) - {x_offset}) AS {prefix}_x",
        ]

    return salted_join(cells, cluster_sizes, ["cluster"]).selectExpr(
        *decode_cell_id("node", "cell"),
        "n_ships",
        *decode_cell_id("cluster", "cluster"),
        "cluster_cells",
        "cluster_ships",
    )


def _with_cell(fixes: DataFrame, cell_degrees: float) -> DataFrame:
    cell_size = round(cell_degrees * UNITS_PER_DEGREE)
    return fixes.selectExpr(
        "*",
        f"int(floor(lat_raw / {cell_size})) AS cell_y",
        f"int(floor(lon_raw / {cell_size})) AS cell_x",
    )
