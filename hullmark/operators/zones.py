"""Spatial joins and nearest-zone lookups for port zones, defined as longitude/latitude bounding boxes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    format_string,
    lit,
    struct,
)

from hullmark.functions.geo import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE, haversine_km
from hullmark.functions.text import comparable_name
from hullmark.primitives.merging import latest_row
from hullmark.primitives.skew import AdaptiveLookup, join_lookup
from hullmark.sources.positions import DEFAULT_MMSI, TRACK_ORDER, filter_valid_positions
from hullmark.sources.tables import SCHEMAS

# Map service URL path template for requesting the vessels in a bounding box.
MAP_PATH = "/map/get_data_json/sw_x:%s/sw_y:%s/ne_x:%s/ne_y:%s/zoom:%d/station:0"

# The main US oil ports plus a test zone in the Gulf of Mexico, each as two opposite corners, longitude first.
US_OIL_PORTS = (
    ("Houston", -95.45, 29.83, -93.60, 28.70),
    ("Corpus Christi", -96.20, 26.90, -97.60, 28.30),
    ("New Orleans", -91.00, 30.50, -88.30, 28.85),
    ("Los Angeles", -117.80, 33.46, -118.60, 34.00),
    ("Test", -94.0, 18.0, -89.0, 23.0),
)

_CORNER_COLUMNS = ("sw_x", "sw_y", "ne_x", "ne_y")
_REGION_DEGREES = 10


def create_us_oil_port_zones(spark: SparkSession) -> DataFrame:
    """Create a default zones DataFrame from ``US_OIL_PORTS``."""
    return spark.createDataFrame(US_OIL_PORTS, SCHEMAS["port_zones"])


def normalize_zones(zones: DataFrame) -> DataFrame:
    """Convert each zone's two opposite corners to its south-west and north-east corners."""
    return zones.selectExpr(
        "zone_name",
        "least(x1, x2) AS sw_x",
        "least(y1, y2) AS sw_y",
        "greatest(x1, x2) AS ne_x",
        "greatest(y1, y2) AS ne_y",
    )


def select_zones(zones: DataFrame, names: Iterable[str] | None) -> DataFrame:
    """Filter zones by name, or return all zones if ``names`` is ``None``. Raise ``ValueError`` for unknown names."""
    if names is None:
        return zones
    names = set(names)
    selected = zones.filter(col("zone_name").isin(names))
    if unknown := names - {
        row.zone_name for row in selected.select("zone_name").distinct().collect()
    }:
        raise ValueError(f"unknown zones: {', '.join(sorted(unknown))}")
    return selected


def build_destination_lookup(zones: DataFrame) -> DataFrame:
    """Map each normalized ``destination`` to its ``zone_name``. On a collision, keep the name that sorts first."""
    return zones.groupBy(comparable_name("zone_name").alias("destination")).agg(
        F.min("zone_name").alias("zone_name")
    )


def build_zone_requests(zones: DataFrame, base_url: str, zoom: int = 9) -> DataFrame:
    """Return each zone's normalized corners and the ``url`` to poll for its vessels."""
    corners = (
        expr(f"string(try_cast({corner} AS decimal(38, 2)))")
        for corner in _CORNER_COLUMNS
    )
    url = concat(lit(base_url), format_string(MAP_PATH, *corners, lit(zoom)))
    return normalize_zones(zones).withColumn("url", url)


class ZoneGrid:
    """Spatial index of zones, keyed by the one-degree grid cells they overlap.

    Each position is equi-joined on its cell and tested only against the few bounding boxes in that cell. Build the
    index once and reuse it across batches.
    """

    def __init__(self, zones: DataFrame):
        def explode_degree_range(min_col: str, max_col: str, limit: int) -> str:
            first, last = (
                f"floor(greatest(least({bound}, {limit}), -{limit}))"
                for bound in (min_col, max_col)
            )
            return f"explode(sequence({first}, {last}))"

        boxes = (
            normalize_zones(zones)
            .withColumn("lat", expr(explode_degree_range("sw_y", "ne_y", 90)))
            .withColumn("lon", expr(explode_degree_range("sw_x", "ne_x", 180)))
            .transform(self._with_cell)
            .select("_cell", struct("zone_name", *_CORNER_COLUMNS).alias("_box"))
        )
        self._boxes = AdaptiveLookup(boxes, ["_cell"])
        self._box_lists = AdaptiveLookup(
            boxes.groupBy("_cell").agg(collect_list("_box").alias("_boxes")), ["_cell"]
        )

    def match(self, positions: DataFrame) -> DataFrame:
        """Return one row per position and containing ``zone_name``. Zone boundaries are inclusive."""
        matched = self._boxes.join(self._with_cell(positions)).filter(
            self._contains("_box")
        )
        return matched.selectExpr("* EXCEPT (_cell, _box)", "_box.zone_name")

    def tag(self, positions: DataFrame) -> DataFrame:
        """Add a ``zones`` array to every position with the sorted names of the zones that contain it."""
        names = f"coalesce(sort_array(filter(_boxes, box -> {self._contains('box')}).zone_name), array()) AS zones"
        return self._box_lists.join(self._with_cell(positions), "left").selectExpr(
            "* EXCEPT (_cell, _boxes)", names
        )

    @staticmethod
    def _with_cell(df: DataFrame) -> DataFrame:
        return df.withColumn("_cell", expr("floor(lat) * 361 + floor(lon)"))

    @staticmethod
    def _contains(box: str) -> str:
        return f"lon >= {box}.sw_x AND lon <= {box}.ne_x AND lat >= {box}.sw_y AND lat <= {box}.ne_y"


def join_positions_to_zones(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each ``lat``/``lon`` position to every zone that contains it. Supports batch and streaming input."""
    return ZoneGrid(zones).match(positions)


def join_fixes_to_zones(archive: DataFrame, zones: DataFrame, *cols: str) -> DataFrame:
    """Join archived fixes to their containing zones. Deduplication runs after the join, where there are fewer rows."""
    matched = join_positions_to_zones(filter_valid_positions(archive), zones)
    return matched.select("position_id", "zone_name", "mmsi", *cols).distinct()


def assign_first_zone(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep positions inside a zone and add its ``zone_name``. Where zones overlap, use the name that sorts first."""
    return (
        ZoneGrid(zones)
        .tag(positions)
        .selectExpr("* EXCEPT (zones)", "explode(slice(zones, 1, 1)) AS zone_name")
    )


def find_berth_fixes(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the fixes where a vessel was stopped inside a zone, excluding the shared default MMSI."""
    stopped = filter_valid_positions(archive).filter(
        f"is_stopped AND mmsi != {DEFAULT_MMSI}"
    )
    return assign_first_zone(stopped, zones).select("mmsi", *TRACK_ORDER, "zone_name")


def build_zone_snapshot(
    positions: DataFrame, zones: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Return the vessels whose latest record in the decoded map responses is inside one of the named zones."""
    output_cols = [
        "mmsi",
        "ship_name",
        "polled_at",
        "lat",
        "lon",
        "course_deg",
        "speed_kn",
    ]
    records = positions.select(*output_cols, "response_id", "line_no")
    latest = latest_row(records, ["mmsi"], ["polled_at", "response_id", "line_no"])
    return join_positions_to_zones(latest, select_zones(zones, names)).select(
        "zone_name", *output_cols
    )


def find_nearest_zone(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Find the zone centre nearest to each vessel's latest fix, and the hours to reach it at the current speed."""
    fixes = filter_valid_positions(archive).select(
        "mmsi", *TRACK_ORDER, "lat", "lon", "speed_kn", "is_stopped"
    )
    latest_fixes = latest_row(fixes, ["mmsi"], TRACK_ORDER).selectExpr(
        "*",
        f"int(round(lat / {_REGION_DEGREES})) AS region_y",
        f"int(round(lon / {_REGION_DEGREES})) AS region_x",
    )
    candidates = join_lookup(
        latest_fixes,
        _get_candidate_zones_by_region(zones),
        ["region_y", "region_x"],
        "left",
    )
    distances = candidates.withColumn(
        "distance_km", haversine_km("lat", "lon", "centre_y", "centre_x")
    )
    nearest = distances.groupBy("mmsi", "polled_at", "speed_kn", "is_stopped").agg(
        F.min(struct("distance_km", "zone_name")).alias("nearest")
    )
    return nearest.selectExpr(
        "mmsi",
        "polled_at",
        "nearest.zone_name",
        "nearest.distance_km",
        f"if(is_stopped, NULL, nearest.distance_km / (speed_kn * {KM_PER_NAUTICAL_MILE}D)) AS hours_to_go",
    )


def _get_candidate_zones_by_region(zones: DataFrame) -> DataFrame:
    """Return the nearest-zone candidates for each region of a coarse global grid.

    Every point is within one side length of its region's centre. By the triangle inequality, a zone more than two
    side lengths further from the centre than the closest zone cannot be nearest to any point in the region.
    """
    max_y = 90 // _REGION_DEGREES
    max_x = 180 // _REGION_DEGREES
    region_centre = (
        f"(region_y * {_REGION_DEGREES})",
        f"(region_x * {_REGION_DEGREES})",
    )
    distances = (
        zones.selectExpr(
            "zone_name", "(x1 + x2) / 2 AS centre_x", "(y1 + y2) / 2 AS centre_y"
        )
        .withColumn("region_y", expr(f"explode(sequence(-{max_y}, {max_y}))"))
        .withColumn("region_x", expr(f"explode(sequence(-{max_x}, {max_x}))"))
        .withColumn("km", haversine_km(*region_centre, "centre_y", "centre_x"))
    )
    nearest = distances.groupBy("region_y", "region_x").agg(
        F.min("km").alias("best_km")
    )
    margin_km = f"2 * {EARTH_RADIUS_KM} * radians({_REGION_DEGREES})"
    return (
        distances.join(nearest, ["region_y", "region_x"])
        .filter(f"km <= best_km + {margin_km}")
        .drop("km", "best_km")
    )
