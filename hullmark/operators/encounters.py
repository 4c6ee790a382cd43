"""Detect ships that are stationary close together at sea, an indicator of ship-to-ship transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hullmark.functions.clock import utc_hour_start
from hullmark.functions.geo import to_ecef_km, haversine_km
from hullmark.operators.zones import ZoneGrid
from hullmark.primitives.merging import latest_row
from hullmark.primitives.skew import tiled_join
from hullmark.session import materialize
from hullmark.sources.positions import TRACK_ORDER, filter_valid_positions

MAX_ENCOUNTER_KM = 0.5

_ROUNDING_MARGIN = 1.000001


def ship_encounters(
    archive: DataFrame, zones: DataFrame, max_km: float = MAX_ENCOUNTER_KM
) -> DataFrame:
    """Find ship pairs whose last fixes in a clock hour are stationary, outside all zones and within ``max_km``."""
    stationary = get_stationary_offshore_fixes(archive, zones)
    return (
        find_hourly_encounters(stationary, stationary, max_km)
        .filter("mmsi_a < mmsi_b")
        .groupBy("mmsi_a", "mmsi_b")
        .agg(
            count("*").alias("n_hours"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.min("km").alias("min_km"),
        )
    )


def get_stationary_offshore_fixes(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Materialize each ship's last fix per clock ``hour``, keeping only stationary fixes outside all zones."""
    hour = utc_hour_start("polled_at").alias("hour")
    fixes = filter_valid_positions(archive).select(
        "mmsi", hour, *TRACK_ORDER, "lat", "lon", "is_stopped"
    )
    hourly = latest_row(fixes, ["mmsi", "hour"], TRACK_ORDER)
    offshore = (
        ZoneGrid(zones).tag(hourly.filter("is_stopped")).filter("size(zones) = 0")
    )
    return materialize(
        offshore.select("hour", "mmsi", "position_id", "lat", "lon"), "still"
    )


def find_hourly_encounters(
    targets: DataFrame, candidates: DataFrame, max_km: float = MAX_ENCOUNTER_KM
) -> DataFrame:
    """Pair each target fix (``mmsi_a``) with every other ship (``mmsi_b``) within ``max_km`` in the same hour.

    Both inputs come from ``get_stationary_offshore_fixes``. The spatial join uses a 3D grid, which needs no special
    handling at the antimeridian or the poles. Each fix probes only the cells within its search radius, at most eight,
    so the cost scales with the number of actual neighbours. Pairs in dense cells are split across tasks to limit skew.
    """
    radius_km = max_km * _ROUNDING_MARGIN
    ecef_cols = to_ecef_km("lat", "lon")
    cell_km = 2 * radius_km
    cell_exprs = (f"floor({axis} / {cell_km}D) AS {axis}" for axis in "xyz")
    indexed = candidates.withColumns(ecef_cols).selectExpr(
        "hour", "mmsi AS mmsi_b", "lat AS lat_b", "lon AS lon_b", *cell_exprs
    )
    probes = targets.withColumns(ecef_cols).withColumnRenamed("mmsi", "mmsi_a")
    for axis in "xyz":
        cell_range = f"sequence(floor(({axis} - {radius_km}D) / {cell_km}D), floor(({axis} + {radius_km}D) / {cell_km}D))"
        probes = probes.withColumn(axis, expr(f"explode({cell_range})"))
    return (
        tiled_join(indexed, probes, ["hour", *"xyz"])
        .withColumn("km", haversine_km("lat", "lon", "lat_b", "lon_b"))
        .filter(expr("mmsi_a != mmsi_b") & (col("km") <= max_km))
    )
