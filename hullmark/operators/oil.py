"""Join positions to oil tankers to track capacity, cargo movements and floating storage.

``reports`` comes from ``get_draught_reports`` and ``directory`` from ``build_tanker_directory``. Materialize both
before passing them to functions that read them more than once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, expr, when

from hullmark.functions.clock import to_utc_date
from hullmark.operators.cargo import get_oil_carriers
from hullmark.operators.declarations import MIN_DRAUGHT_CHANGE_M, detect_draught_changes
from hullmark.operators.tenures import (
    TENURE_KEYS,
    assign_fixes_to_tenures,
    build_mmsi_tenures,
    assign_reports_to_tenures,
)
from hullmark.operators.tracks import compute_hops
from hullmark.operators.zones import (
    ZoneGrid,
    find_berth_fixes,
    assign_first_zone,
    join_positions_to_zones,
)
from hullmark.primitives.merging import latest_row
from hullmark.primitives.sequences import as_of_join
from hullmark.primitives.skew import AdaptiveLookup, join_lookup, salted_join
from hullmark.session import run_concurrently, materialize
from hullmark.sources.positions import DEFAULT_MMSI, TRACK_ORDER, filter_valid_positions
from hullmark.sources.reports import REPORT_ORDER

UNKNOWN_ZONE = "(unknown)"


def build_tanker_directory(reports: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per MMSI whose latest reported IMO is an oil tanker, with the ship's capacity in barrels."""
    identified = reports.filter(f"mmsi != {DEFAULT_MMSI} AND imo IS NOT NULL").select(
        "mmsi", *REPORT_ORDER, "imo"
    )
    mmsi_to_imo = latest_row(identified, ["mmsi"], REPORT_ORDER).select("mmsi", "imo")
    return salted_join(mmsi_to_imo, get_oil_carriers(details), ["imo"]).selectExpr(
        "mmsi", "imo", "ship_type", "dwt", "draught_m AS design_draught_m", "barrels"
    )


def filter_tanker_positions(archive: DataFrame, directory: DataFrame) -> DataFrame:
    """Filter positions to the MMSIs in ``directory`` to reduce the input to downstream joins and sorts."""
    positions = archive.drop("received_at", "ship_name", "field_5", "field_8")
    return join_lookup(positions, directory.select("mmsi"), ["mmsi"], "left_semi")


class TankerTracks(NamedTuple):
    """Materialized oil tankers keyed by ``imo``, with the ``fixes`` and ``reports`` from their MMSI tenures.

    The tanker directory attributes an MMSI's entire history to its latest holder. Here each row is attributed to
    the ship that held the MMSI at the time, and no values carry over between tenures.
    """

    ships: DataFrame
    fixes: DataFrame
    reports: DataFrame

    def with_sounding(
        self, df: DataFrame, time_col: str, name: str, forward: bool = False
    ) -> DataFrame:
        """Add column ``name``: the tenure's latest draught report as of ``time_col``, or the next if ``forward``."""
        draughts = self.reports.filter("draught_m IS NOT NULL").select(
            *TENURE_KEYS, *REPORT_ORDER, "draught_m"
        )
        order = {"row_order": (time_col, "position_id"), "event_order": REPORT_ORDER}
        return as_of_join(
            materialize(df, "to-sound"),
            draughts,
            TENURE_KEYS,
            **order,
            name=name,
            forward=forward,
        )

    def unseen_cargo_changes(self, zones: DataFrame) -> DataFrame:
        """Return draught changes with no observed stop in any zone between the two reports."""
        changes = detect_draught_changes(self.reports, within=TENURE_KEYS)
        flagged = self.with_berthing(changes, zones, "previous_at", REPORT_ORDER)
        return flagged.filter("NOT has_berthed").drop("has_berthed")

    def with_berthing(
        self, df: DataFrame, zones: DataFrame, start_col: str, end_cols: Sequence[str]
    ) -> DataFrame:
        """Add ``has_berthed``: whether the ship was stopped in a zone between ``start_col`` and ``end_cols``.

        ``end_cols`` names a timestamp column and an ID column.
        """
        stops = assign_first_zone(
            filter_valid_positions(self.fixes).filter("is_stopped"), zones
        ).select(*TENURE_KEYS, *TRACK_ORDER)
        order = {"row_order": end_cols, "event_order": TRACK_ORDER}
        matched = as_of_join(
            materialize(df, "to-place"), stops, TENURE_KEYS, **order, name="berth"
        )
        return matched.withColumn(
            "has_berthed", expr(f"(berth.polled_at >= {start_col}) IS TRUE")
        ).drop("berth")


def build_tanker_tracks(
    archive: DataFrame, reports: DataFrame, details: DataFrame
) -> TankerTracks:
    """Build each oil tanker's track across all of its MMSI tenures."""
    ship_cols = (
        "imo",
        "ship_type",
        "cargo_t",
        "draught_m AS design_draught_m",
        "barrels",
    )
    ships, tenure_reports = run_concurrently(
        archive.sparkSession,
        lambda: materialize(
            get_oil_carriers(details).selectExpr(*ship_cols), "tankers"
        ),
        lambda: assign_reports_to_tenures(reports),
    )
    tankers = AdaptiveLookup(ships.select("imo"), ["imo"])
    tenures, tanker_reports = run_concurrently(
        archive.sparkSession,
        lambda: build_mmsi_tenures(tenure_reports),
        lambda: materialize(
            tankers.join(tenure_reports, "left_semi"), "tanker-reports"
        ),
    )
    positions = filter_tanker_positions(archive, tankers.join(tenures, "left_semi"))
    fixes = assign_fixes_to_tenures(
        filter_valid_positions(positions).select(*positions.columns), tenures
    )
    return TankerTracks(
        ships,
        materialize(tankers.join(fixes, "left_semi"), "tanker-fixes"),
        tanker_reports,
    )


def aggregate_tanker_capacity_by_zone(
    archive: DataFrame, zones: DataFrame, directory: DataFrame
) -> DataFrame:
    """Aggregate tanker counts and capacity per zone and day, deduplicating ships with multiple MMSIs by IMO."""
    presence = (
        join_positions_to_zones(
            filter_valid_positions(filter_tanker_positions(archive, directory)), zones
        )
        .groupBy("mmsi", "zone_name", "day")
        .agg(bool_or("is_stopped").alias("is_stopped"))
    )
    return (
        presence.join(directory, "mmsi")
        .groupBy("zone_name", "day", "imo", "dwt", "barrels")
        .agg(bool_or("is_stopped").alias("is_stopped"))
        .groupBy("zone_name", "day")
        .agg(
            count("*").alias("n_tankers"),
            count_if("is_stopped").alias("n_stopped"),
            F.sum("dwt").alias("dwt"),
            F.sum("barrels").alias("barrels"),
        )
    )


def detect_cargo_operations(
    reports: DataFrame, directory: DataFrame, archive: DataFrame, zones: DataFrame
) -> DataFrame:
    """Detect tanker loads and discharges, assigning each to the zone of the last stop between its two reports."""

    def materialize_changes() -> DataFrame:
        capacities = directory.select("mmsi", "imo", "barrels")
        return materialize(
            join_lookup(detect_draught_changes(reports), capacities, ["mmsi", "imo"]),
            "changes",
        )

    def materialize_berth_fixes() -> DataFrame:
        return materialize(
            find_berth_fixes(filter_tanker_positions(archive, directory), zones),
            "berths",
        )

    changes, stops = run_concurrently(
        archive.sparkSession, materialize_changes, materialize_berth_fixes
    )
    matched = as_of_join(
        changes,
        stops,
        ["mmsi"],
        row_order=REPORT_ORDER,
        event_order=TRACK_ORDER,
        name="berth",
    )
    zone = expr(
        f"if(berth.polled_at >= previous_at, berth.zone_name, '{UNKNOWN_ZONE}')"
    )
    return matched.withColumn("zone_name", zone).drop("berth")


def find_idle_days(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each ``mmsi`` and ``day`` for which every fix shows the ship stopped outside all zones."""
    return (
        ZoneGrid(zones)
        .tag(filter_valid_positions(archive))
        .groupBy("mmsi", "day")
        .agg(expr("bool_and(is_stopped) AND max(size(zones)) = 0").alias("is_idle"))
        .filter("is_idle")
        .drop("is_idle")
    )


def floating_storage(
    idle_days: DataFrame, reports: DataFrame, directory: DataFrame, min_days: int = 5
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive idle days per tanker, with each run's maximum draught ratio.

    ``idle_days`` comes from ``find_idle_days``. Inputs are reduced to at most one row per ship and day before
    joining, so group sizes are bounded by the number of days.
    """
    draughts = reports.groupBy("mmsi", to_utc_date("reported_at").alias("day")).agg(
        F.max("draught_m").alias("draught_m")
    )
    runs = (
        idle_days.join(draughts, ["mmsi", "day"], "left")
        .withColumn(
            "run",
            expr("date_sub(day, row_number() OVER (PARTITION BY mmsi ORDER BY day))"),
        )
        .groupBy("mmsi", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            expr("int(count(*))").alias("n_days"),
            F.max("draught_m").alias("deepest_m"),
        )
        .filter(col("n_days") >= min_days)
    )
    return runs.join(directory, "mmsi").selectExpr(
        "mmsi",
        "first_day",
        "last_day",
        "n_days",
        "imo",
        "barrels",
        "deepest_m / design_draught_m AS draught_ratio",
    )


def detect_dark_periods(
    tracks: TankerTracks, zones: DataFrame, min_hours: float = 24
) -> DataFrame:
    """Find gaps longer than ``min_hours`` in tanker tracks, with the distance moved and the draught before and after.

    ``cargo_change`` is ``load`` or ``discharge`` if the draught changed by at least ``MIN_DRAUGHT_CHANGE_M`` and the
    ship had no observed stop in any zone between the two draught reports.
    """
    gaps = (
        compute_hops(tracks.fixes, "tenure_no", "imo", track=TENURE_KEYS)
        .filter(col("hop_hours") > min_hours)
        .selectExpr(
            *TENURE_KEYS,
            "position_id",
            "previous.polled_at AS went_dark_at",
            "polled_at AS reappeared_at",
            "hop_hours AS hours",
            "hop_km AS distance_km",
            "imo",
        )
    )
    delta_m = when(
        ~col("has_berthed"),
        F.round(col("after.draught_m") - col("before.draught_m"), 3),
    )
    change = when(delta_m >= MIN_DRAUGHT_CHANGE_M, "load").when(
        delta_m <= -MIN_DRAUGHT_CHANGE_M, "discharge"
    )
    return (
        gaps.transform(tracks.with_sounding, "went_dark_at", "before")
        .transform(tracks.with_sounding, "reappeared_at", "after", forward=True)
        .withColumn("sounded_at", coalesce("after.reported_at", "reappeared_at"))
        .transform(
            tracks.with_berthing,
            zones,
            "before.reported_at",
            ("sounded_at", "position_id"),
        )
        .join(tracks.ships, "imo")
        .select(
            *gaps.drop("tenure_no", "position_id").columns,
            "barrels",
            col("before.draught_m").alias("before_m"),
            col("after.draught_m").alias("after_m"),
            change.alias("cargo_change"),
        )
    )
