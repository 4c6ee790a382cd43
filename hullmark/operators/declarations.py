"""Transformations for the destinations, ETAs and draughts that ships declare in their reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, struct

from hullmark.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    parse_arrival_time,
    seconds_between,
)
from hullmark.functions.text import comparable_name
from hullmark.operators.zones import build_destination_lookup
from hullmark.primitives.merging import latest_row
from hullmark.primitives.sequences import as_of_join, slice_groups, with_previous
from hullmark.primitives.skew import join_lookup
from hullmark.primitives.statistics import describe
from hullmark.session import run_concurrently, materialize
from hullmark.sources.positions import TRACK_ORDER, filter_valid_positions
from hullmark.sources.reports import HAS_IMO, REPORT_ORDER, parse_valid_reports

# Smaller draught changes are due to ballast and fuel rather than cargo.
MIN_DRAUGHT_CHANGE_M = 1


def join_latest_report(archive: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """As-of join each fix to the IMO, destination and draught in the latest report for its MMSI, with no age limit."""
    reports = materialize(
        parse_valid_reports(raw_reports, "imo", "dest", "draught_m"), "reports"
    )
    fixes = filter_valid_positions(archive).select("mmsi", *TRACK_ORDER)
    matched = as_of_join(
        fixes,
        reports,
        ["mmsi"],
        row_order=TRACK_ORDER,
        event_order=REPORT_ORDER,
        name="report",
    )
    age = seconds_between("report.reported_at", "polled_at").alias("age_s")
    return matched.select("position_id", "mmsi", "polled_at", "report.*", age).drop(
        "reported_at"
    )


def get_draught_reports(raw_reports: DataFrame) -> DataFrame:
    """Return deduplicated reports, with ``imo`` null unless valid and ``draught_m`` null unless positive."""
    cleaned_cols = {
        "imo": expr(f"if({HAS_IMO}, imo, NULL)"),
        "draught_m": expr("nullif(draught_m, 0)"),
    }
    return (
        parse_valid_reports(raw_reports, *cleaned_cols)
        .withColumns(cleaned_cols)
        .distinct()
    )


def detect_draught_changes(
    reports: DataFrame,
    min_change_m: float = MIN_DRAUGHT_CHANGE_M,
    within: Sequence[str] = ("imo",),
) -> DataFrame:
    """Detect loads and discharges from draught changes in the materialized output of ``get_draught_reports``.

    Each report is compared with the previous one, partitioned by ``within``. Changes below the threshold are ignored.
    """
    readings = slice_groups(
        reports.filter("imo IS NOT NULL AND draught_m IS NOT NULL"),
        within,
        REPORT_ORDER,
    )
    return (
        with_previous(
            readings,
            within,
            REPORT_ORDER,
            "previous",
            struct("reported_at", "draught_m"),
        )
        .filter(expr("round(abs(draught_m - previous.draught_m), 3)") >= min_change_m)
        .selectExpr(
            "report_id",
            *dict.fromkeys(["imo", "mmsi", *within]),
            "previous.reported_at AS previous_at",
            "reported_at",
            "previous.draught_m AS before_m",
            "draught_m AS after_m",
            "if(draught_m > previous.draught_m, 'load', 'discharge') AS direction",
        )
    )


def expected_arrivals(raw_reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each ship's latest declared destination, the matching zone if any, and its ETA as a timestamp."""
    latest = latest_row(
        parse_valid_reports(raw_reports, "dest", "etastamp"), ["mmsi"], REPORT_ORDER
    )
    return _get_declared_arrivals(latest, zones).drop("report_id")


def eta_accuracy(
    raw_reports: DataFrame, visits: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute quantiles of ETA error in hours, grouped by lead time in whole days (``days_ahead``).

    A report is included if it has a matching zone and a future ETA, and the ship was outside the zone at the time
    but entered it later. Early arrivals have negative errors.
    """
    declarations = _get_declared_arrivals(
        parse_valid_reports(raw_reports, "dest", "etastamp"), zones
    )
    eta_reports, zone_visits = run_concurrently(
        zones.sparkSession,
        lambda: materialize(
            declarations.filter("zone_name IS NOT NULL").drop("destination"), "promises"
        ),
        lambda: materialize(visits.drop("left_at", "n_fixes"), "visits"),
    )
    order_kwargs = {
        "row_order": REPORT_ORDER,
        "event_order": ("last_seen_at", "first_position_id"),
    }
    future_etas = eta_reports.filter("eta > reported_at")
    delays = (
        as_of_join(
            future_etas,
            zone_visits,
            ["mmsi", "zone_name"],
            **order_kwargs,
            name="stay",
            forward=True,
        )
        .filter("stay.entered_at > reported_at")
        .withColumn(
            "days_ahead", floor(micros_between("reported_at", "eta") / MICROS_PER_DAY)
        )
        .withColumn(
            "hours_late", micros_between("eta", "stay.entered_at") / MICROS_PER_HOUR
        )
    )
    quantiles = {"p10_hours_late": 0.1, "median_hours_late": 0.5, "p90_hours_late": 0.9}
    delay_stats = describe(delays, ["days_ahead"], "hours_late", quantiles)
    return delay_stats.select("days_ahead", col("n").alias("n_reports"), *quantiles)


def _get_declared_arrivals(reports: DataFrame, zones: DataFrame) -> DataFrame:
    with_destination = reports.withColumn(
        "destination", comparable_name("dest")
    ).filter("destination != ''")
    eta = parse_arrival_time("etastamp", "reported_at").alias("eta")
    matched = join_lookup(
        with_destination, build_destination_lookup(zones), ["destination"], "left"
    )
    return matched.select("mmsi", *REPORT_ORDER, "destination", "zone_name", eta)
