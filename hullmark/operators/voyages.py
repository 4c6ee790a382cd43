"""Vessel movements between port zones: crossings, visits, voyage legs and the zone graph built from those legs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    expr,
    last,
    min_by,
    struct,
)

from hullmark.functions.clock import MICROS_PER_HOUR, micros_between, time_bucket_index
from hullmark.operators.tracks import slice_fixes
from hullmark.operators.zones import ZoneGrid, assign_first_zone
from hullmark.primitives import graphs
from hullmark.primitives.sequences import (
    SLICE_COLUMN,
    get_slice_keys,
    with_previous,
    with_running_totals,
)
from hullmark.primitives.statistics import describe
from hullmark.session import materialize
from hullmark.sources.positions import DEFAULT_MMSI, TRACK_ORDER

_ZONE_PAIR_KEYS = ["from_zone", "to_zone"]


def sessionize_zone_visits(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per visit, defined as a run of a vessel's consecutive fixes inside one zone.

    Only a fix outside the zone ends a visit; a reporting gap does not. Each fix inside the zone, and the first fix
    after leaving it, is labelled with the visit's first position ID. Long tracks that were split into slices produce
    partial visits, which are then merged with the same logic.
    """
    fixes = ZoneGrid(zones).tag(slice_fixes(archive, "lat", "lon"))
    partition_keys = get_slice_keys(fixes, ["mmsi", "zone_name"])
    visit_events = (
        with_previous(
            fixes.drop("lat", "lon"),
            ["mmsi"],
            TRACK_ORDER,
            "zones_before",
            col("zones"),
        )
        .withColumn(
            "zone_name",
            expr("explode(array_union(zones, coalesce(zones_before, zones)))"),
        )
        .withColumn("is_inside", array_contains("zones", col("zone_name")))
        .selectExpr(
            *partition_keys,
            *TRACK_ORDER,
            "if(array_contains(zones_before, zone_name), NULL, position_id) AS first_position_id",
            "polled_at AS entered_at",
            "if(is_inside, polled_at, NULL) AS last_seen_at",
            "if(is_inside, NULL, polled_at) AS left_at",
            "int(is_inside) AS n_fixes",
        )
    )
    visits = _merge_partial_visits(visit_events, partition_keys, TRACK_ORDER)
    if SLICE_COLUMN in partition_keys:
        # A slice has at most two partial visits per zone: one carried over, which sorts first, and one newly started.
        slice_visits = materialize(visits, "visit-pieces")
        is_complete = expr(
            f"{SLICE_COLUMN} IS NULL OR first_position_id IS NOT NULL AND left_at IS NOT NULL"
        )
        merged = _merge_partial_visits(
            slice_visits.filter(~is_complete),
            ["mmsi", "zone_name"],
            [SLICE_COLUMN, "first_position_id"],
        )
        visits = slice_visits.filter(is_complete).drop(SLICE_COLUMN).unionByName(merged)
    return visits.select(
        "zone_name",
        "first_position_id",
        "mmsi",
        "entered_at",
        "last_seen_at",
        "left_at",
        "n_fixes",
    )


def _merge_partial_visits(
    partial_visits: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Forward-fill ``first_position_id`` and aggregate the partial visits that share it into one row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partial_visits.withColumn(
            "first_position_id",
            last("first_position_id", ignorenulls=True).over(window),
        )
        .groupBy(*keys, "first_position_id")
        .agg(
            F.min("entered_at").alias("entered_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.max("left_at").alias("left_at"),
            F.sum("n_fixes").alias("n_fixes"),
        )
    )


def compute_zone_congestion(visits: DataFrame, min_hours: float = 1) -> DataFrame:
    """Compute dwell time statistics and peak occupancy per zone, for visits lasting at least ``min_hours``."""
    with_dwell = visits.withColumn(
        "stay_hours", micros_between("entered_at", "last_seen_at") / MICROS_PER_HOUR
    )
    port_calls = with_dwell.filter(col("stay_hours") >= min_hours).drop(
        "first_position_id", "left_at", "n_fixes"
    )
    port_calls = materialize(port_calls, "calls")
    dwell_stats = describe(
        port_calls, ["zone_name"], "stay_hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    vessel_counts = port_calls.groupBy("zone_name").agg(
        count_distinct("mmsi").alias("n_ships")
    )
    return (
        dwell_stats.join(vessel_counts, "zone_name")
        .join(_compute_peak_occupancy(port_calls), "zone_name")
        .withColumnsRenamed({"n": "n_calls", "mean": "mean_hours"})
        .select(
            "zone_name",
            "n_calls",
            "n_ships",
            "mean_hours",
            "median_hours",
            "p90_hours",
            "peak_calls",
            "peak_at",
        )
    )


def _compute_peak_occupancy(port_calls: DataFrame) -> DataFrame:
    """Find each zone's peak concurrent port calls with a sweep line. ``last_seen_at`` is inclusive."""
    events_expr = "stack(2, entered_at, 1, timestamp_micros(unix_micros(last_seen_at) + 1), -1) AS (time, present)"
    deltas = (
        port_calls.selectExpr("zone_name", events_expr)
        .groupBy("zone_name", "time")
        .agg(F.sum("present").alias("present"))
        .withColumn(SLICE_COLUMN, time_bucket_index("time", MICROS_PER_HOUR))
    )
    return (
        with_running_totals(deltas, ["zone_name"], ["time"], "present")
        .groupBy("zone_name")
        .agg(
            F.max("present_so_far").alias("peak_calls"),
            min_by("time", struct(-col("present_so_far"), "time")).alias("peak_at"),
        )
    )


def build_voyage_legs(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per leg, from the last fix in the origin zone to the first fix in the destination zone.

    The default MMSI is excluded because multiple vessels share it. ``position_id`` identifies the departure fix.
    """
    fixes = slice_fixes(archive.filter(f"mmsi != {DEFAULT_MMSI}"), "lat", "lon")
    zone_fixes = assign_first_zone(fixes, zones)
    return (
        with_previous(
            zone_fixes,
            ["mmsi"],
            TRACK_ORDER,
            "departure",
            struct(*TRACK_ORDER, "zone_name"),
        )
        .filter("departure.zone_name != zone_name")
        .selectExpr(
            "departure.position_id",
            "mmsi",
            "departure.zone_name AS from_zone",
            "zone_name AS to_zone",
            "departure.polled_at AS departed_at",
            "polled_at AS arrived_at",
        )
    )


def aggregate_zone_legs(legs: DataFrame) -> DataFrame:
    """Compute the leg count, distinct vessel count and median duration per origin-destination pair."""
    durations = materialize(
        _add_duration(legs).select(*_ZONE_PAIR_KEYS, "mmsi", "micros"), "legs"
    )
    vessel_counts = durations.groupBy(*_ZONE_PAIR_KEYS).agg(
        count_distinct("mmsi").alias("n_ships")
    )
    stats = describe(durations, _ZONE_PAIR_KEYS, "micros", {"median": 0.5}).join(
        vessel_counts, _ZONE_PAIR_KEYS
    )
    return stats.selectExpr(
        *_ZONE_PAIR_KEYS,
        "n AS n_legs",
        "n_ships",
        f"median / {MICROS_PER_HOUR} AS median_hours",
    )


def rank_zones(legs: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's inbound and outbound leg counts and its PageRank ``score`` in the zone graph."""
    endpoints = legs.selectExpr("from_zone AS source", "to_zone AS target")
    edges = materialize(
        endpoints.groupBy("source", "target").agg(count("*").alias("weight")), "links"
    )
    leg_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, legs_in, legs_out)"
        )
        .groupBy("node")
        .agg(F.sum("legs_in").alias("legs_in"), F.sum("legs_out").alias("legs_out"))
    )
    scores = graphs.page_rank(zones.selectExpr("zone_name AS node"), edges, damping)
    ranked = scores.join(leg_counts, "node", "left").fillna(0)
    return ranked.selectExpr("node AS zone_name", "legs_in", "legs_out", "score")


def find_fastest_zone_routes(legs: DataFrame, min_legs: int = 3) -> DataFrame:
    """Find the shortest travel times between zones, using only edges with at least ``min_legs`` legs.

    An edge's cost is its median duration. Costs are summed in microseconds so that totals and ties are exact.
    """
    medians = describe(
        _add_duration(legs), _ZONE_PAIR_KEYS, "micros", {"cost": 0.5}
    ).filter(col("n") >= min_legs)
    edges = materialize(
        medians.selectExpr("from_zone AS source", "to_zone AS target", "cost"), "links"
    )
    routes = graphs.shortest_paths(edges)
    return routes.selectExpr(
        "source AS from_zone",
        "target AS to_zone",
        f"cost / {MICROS_PER_HOUR} AS hours",
        "n_links",
    )


def _add_duration(legs: DataFrame) -> DataFrame:
    return legs.withColumn("micros", micros_between("departed_at", "arrived_at"))
