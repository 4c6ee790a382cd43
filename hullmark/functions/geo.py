"""Distances on a spherical Earth. Arguments are column names or SQL expressions, in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371
KM_PER_NAUTICAL_MILE = 1.852


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points in kilometres. Handles the antimeridian and the poles."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_ecef_km(lat: str, lon: str) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in kilometres, which are continuous at the antimeridian and poles."""
    axis_distance = f"{EARTH_RADIUS_KM} * cos(radians({lat}))"
    return {
        "x": expr(f"{axis_distance} * cos(radians({lon}))"),
        "y": expr(f"{axis_distance} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }
