"""Map MMSIs to ships over time, so that a track never mixes positions from different ships.

A *tenure* is a run of consecutive reports from one MMSI with the same IMO. The shared factory-default MMSI is excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from hullmark.primitives.sequences import (
    as_of_join,
    slice_groups,
    with_previous,
    with_running_totals,
)
from hullmark.session import materialize
from hullmark.sources.positions import DEFAULT_MMSI, TRACK_ORDER, filter_valid_positions
from hullmark.sources.reports import REPORT_ORDER

TENURE_KEYS = ["mmsi", "tenure_no"]


def assign_reports_to_tenures(reports: DataFrame) -> DataFrame:
    """Add ``tenure_no`` to each report, drop reports with no tenure and materialize the result.

    ``reports`` is the materialized output of ``get_draught_reports``.
    """
    identified = reports.filter(f"mmsi != {DEFAULT_MMSI} AND imo IS NOT NULL")
    numbered = (
        slice_groups(identified, ["mmsi"], REPORT_ORDER)
        .transform(with_previous, ["mmsi"], REPORT_ORDER, "imo_before", col("imo"))
        .withColumn("starts", expr("int(NOT imo <=> imo_before)"))
        .transform(with_running_totals, ["mmsi"], REPORT_ORDER, "starts")
    )
    tenure_exprs = (
        "int(starts_so_far) AS tenure_no",
        "starts_so_far = starts_total AS is_last_holder",
    )
    return materialize(
        numbered.selectExpr(*reports.columns, *tenure_exprs), "tenure-reports"
    )


def build_mmsi_tenures(tenure_reports: DataFrame) -> DataFrame:
    """Materialize one row per tenure. ``is_current`` means it has the latest report for both its MMSI and its IMO."""
    last_id = F.max(struct(*REPORT_ORDER))["report_id"].alias("last_id")
    tenures = tenure_reports.groupBy(*TENURE_KEYS, "imo", "is_last_holder").agg(
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
        count("*").alias("n_reports"),
        last_id,
    )
    latest_report_ids = (
        tenure_reports.groupBy("imo")
        .agg(last_id)
        .selectExpr("last_id", "true AS is_last_radio")
    )
    is_current = expr("is_last_holder AND is_last_radio IS NOT NULL")
    flagged = tenures.join(latest_report_ids, "last_id", "left").withColumn(
        "is_current", is_current
    )
    return materialize(
        flagged.drop("last_id", "is_last_holder", "is_last_radio"), "tenures"
    )


def assign_fixes_to_tenures(fixes: DataFrame, tenures: DataFrame) -> DataFrame:
    """Match each fix to at most one tenure, adding ``tenure_no`` and ``imo``. Unmatched fixes are dropped.

    A tenure covers its MMSI's fixes from its first report through its last. Current tenures are open-ended.
    """
    order = {
        "row_order": TRACK_ORDER,
        "event_order": ("first_reported_at", "tenure_no"),
    }
    matched = as_of_join(
        fixes.filter(f"mmsi != {DEFAULT_MMSI}"),
        tenures,
        ["mmsi"],
        **order,
        name="tenure",
    )
    tenure_fixes = matched.filter(
        "tenure.is_current OR polled_at <= tenure.last_reported_at"
    )
    return tenure_fixes.select(*fixes.columns, "tenure.tenure_no", "tenure.imo")


def build_mmsi_history(reports: DataFrame, archive: DataFrame) -> DataFrame:
    """Return every tenure with its fix count and latest fix timestamp.

    ``reports`` is the materialized output of ``get_draught_reports``.
    """
    tenures = build_mmsi_tenures(assign_reports_to_tenures(reports))
    fixes = assign_fixes_to_tenures(
        filter_valid_positions(archive).select("mmsi", *TRACK_ORDER), tenures
    )
    fix_stats = fixes.groupBy(*TENURE_KEYS).agg(
        count("*").alias("n_fixes"), F.max("polled_at").alias("last_fix_at")
    )
    return tenures.join(fix_stats, TENURE_KEYS, "left").fillna(0, "n_fixes")
