"""Queries over ship positions and port zones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hullmark.jobs import tracking
from hullmark.operators import encounters, polling, tracks, traffic, voyages, zones
from hullmark.plans.settings import MAP_URL
from hullmark.session import new_scratch_path
from hullmark.sources import positions
from hullmark.sources.tables import read_table, read_tables


def _load_archive_and_zones(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "map_positions", "port_zones")


def zone_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized bounding box and map request URL for each zone.

    The map service requires south-west and north-east corners, regardless of which two corners define the zone.
    """
    return zones.build_zone_requests(read_table(spark, data_dir, "port_zones"), MAP_URL)


def load_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse map service responses into typed position records.

    Returns one row per line with eight fields, an MMSI and valid coordinates. Other non-empty lines are quarantined
    with a rejection reason.
    """
    fixes = tracking.decode_responses(
        read_table(spark, data_dir, "map_responses"),
        new_scratch_path(spark, "responses"),
    )
    motion_cols = ("lat", "lon", "course_deg", "speed_kn")
    return fixes.select(
        "response_id",
        "line_no",
        "polled_at",
        "mmsi",
        "ship_name",
        *motion_cols,
        "field_5",
        "field_8",
    )


def zone_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily usable poll count and longest coverage gap for each zone.

    Returns one row per zone and day. Use it to distinguish low traffic from missed polls.
    """
    return polling.compute_zone_poll_coverage(
        *read_tables(spark, data_dir, "map_responses", "port_zones"), MAP_URL
    )


def zone_snapshot(
    spark: SparkSession, data_dir: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Return the ships currently inside the named zones (all zones by default).

    Returns one row per zone and ship, based on the ship's latest record in the map responses. An unknown zone name
    raises an error.
    """
    responses, port_zones = read_tables(spark, data_dir, "map_responses", "port_zones")
    return zones.build_zone_snapshot(
        positions.load_map_positions(responses), port_zones, names
    )


def merge_position_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive, then newly polled responses, into a deduplicated position history partitioned by day.

    Returns one row per ship, timestamp and location. Each merge is idempotent and rewrites only the partitions that
    have incoming records.
    """
    archive, responses = read_tables(spark, data_dir, "map_positions", "map_responses")
    output_dir = new_scratch_path(spark, "position-history")
    tracking.merge_archive(archive, output_dir)
    return tracking.merge_responses(responses, output_dir)


def positions_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived position fix to every zone that contains it.

    Zone boundaries are inclusive, and overlapping zones each produce a row. The traffic reports build on this join.
    """
    return zones.join_fixes_to_zones(
        *_load_archive_and_zones(spark, data_dir), "polled_at", "lat", "lon"
    )


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone nearest to each ship's latest position and estimate the sailing time to it.

    Returns one row per MMSI, using great-circle distance to the zone's centre. The sailing time is null for ships
    that are stationary or have no reported speed.
    """
    return zones.find_nearest_zone(*_load_archive_and_zones(spark, data_dir))


def zone_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily ship counts per zone, with first-time visitors and a seven-day moving average.

    Returns one row per zone and day of the archive. Days without traffic are zero-filled so the result can be
    charted directly.
    """
    return traffic.aggregate_zone_daily_traffic(
        *_load_archive_and_zones(spark, data_dir)
    )


def approx_zone_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ship counts per zone for each day and trailing week.

    Distinct counts are not additive, but the stored daily sketches are mergeable, so longer periods can be computed
    without rescanning the archive.
    """
    return tracking.sketch_zone_ships(
        *_load_archive_and_zones(spark, data_dir), new_scratch_path(spark, "zone-ships")
    )


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize position fixes into zone visits with entry and exit times.

    Returns one row per run of consecutive fixes inside a zone. Only a fix outside the zone ends a visit; ``left_at``
    is null until then.
    """
    return voyages.sessionize_zone_visits(*_load_archive_and_zones(spark, data_dir))


def zone_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics and peak occupancy for each zone.

    Returns one row per zone. Visits shorter than an hour are excluded so ships in transit do not count as waiting.
    """
    return voyages.compute_zone_congestion(zone_visits(spark, data_dir))


def zone_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voyage leg counts and durations for each pair of zones.

    Returns one row per origin-destination pair, with the exact median duration. The shared default MMSI is excluded.
    """
    return voyages.aggregate_zone_legs(
        voyages.build_voyage_legs(*_load_archive_and_zones(spark, data_dir))
    )


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their importance in the voyage network.

    The score is PageRank over all voyage legs: a zone ranks high if ships arrive from other high-ranking zones.
    """
    archive, port_zones = _load_archive_and_zones(spark, data_dir)
    return voyages.rank_zones(
        voyages.build_voyage_legs(archive, port_zones), port_zones
    )


def fastest_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest sailing time between zones over observed voyage legs.

    Returns one row per reachable pair of zones. Only links sailed at least three times are used, each weighted by its
    median duration.
    """
    return voyages.find_fastest_zone_routes(
        voyages.build_voyage_legs(*_load_archive_and_zones(spark, data_dir))
    )


def ship_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ships that were stationary near each other outside all zones.

    Returns one row per pair whose last fixes in a clock hour were within 500 m of each other. Long encounters suggest
    a ship-to-ship transfer.
    """
    return encounters.ship_encounters(*_load_archive_and_zones(spark, data_dir))


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distance sailed by each ship.

    Returns one row per MMSI and day with fixes. Track segments faster than 50 knots are excluded as data errors.
    """
    return tracks.compute_daily_distance(read_table(spark, data_dir, "map_positions"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect implausible position jumps in ship tracks.

    Returns one row per fix that is more than 10 km from the previous fix and implies a speed above 50 knots. Jumps
    indicate bad positions or shared MMSIs.
    """
    return tracks.detect_position_jumps(read_table(spark, data_dir, "map_positions"))


def noon_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each ship's daily position at 12:00 UTC.

    Fixes arrive at irregular intervals, so resampling makes ships and days comparable. Gaps longer than two days are
    not interpolated.
    """
    return tracks.interpolate_noon_positions(
        read_table(spark, data_dir, "map_positions")
    )


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each ship's daily track for storage and map rendering.

    Every dropped fix lies within 0.02 degrees of the simplified line, and both endpoints of each track are
    preserved.
    """
    return tracks.simplify_tracks(read_table(spark, data_dir, "map_positions"))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic into a quarter-degree grid.

    Returns one row per non-empty cell with the fix count, distinct ship count and mean speed, which together reveal
    shipping lanes and waiting areas.
    """
    return traffic.build_traffic_density_grid(
        read_table(spark, data_dir, "map_positions")
    )


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the areas where ships are stationary to identify candidates for new zones.

    Returns one row per small grid cell in which at least two ships stopped, labelled with its cluster of adjacent
    cells.
    """
    return traffic.find_anchorage_clusters(read_table(spark, data_dir, "map_positions"))


def frequent_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter MMSIs in each day's position feed.

    Returns one row per day and MMSI with at least 2% of that day's raw rows, such as a factory default shared by many
    ships.
    """
    return traffic.find_frequent_transmitters(
        read_table(spark, data_dir, "map_positions")
    )
