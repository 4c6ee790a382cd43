"""Store positions, reports and traffic summaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hullmark.functions.clock import utc_date_sql
from hullmark.operators.traffic import build_daily_ship_sketches, estimate_zone_ships
from hullmark.primitives.merging import first_row
from hullmark.session import run_concurrently, materialize
from hullmark.sources import positions, reports
from hullmark.sources.stored_table import TableLayout
from hullmark.sources.tables import SCHEMAS, write_snapshot

# Deduplicated by ship, timestamp and coordinates. Archive records take precedence over responses, and ties go to the
# lowest source ID and line number, so merges are idempotent and order-independent.
POSITION_HISTORY = TableLayout(
    "position_history",
    "mmsi bigint, polled_at timestamp, lat_raw bigint, lon_raw bigint, day date, origin string, speed_kn double, "
    "course_deg double, source_id bigint, line_no int",
    day="day",
    merge=partial(
        first_row,
        keys=["mmsi", "polled_at", "lat_raw", "lon_raw"],
        order=["origin", "source_id", "line_no"],
    ),
)
REJECTED_POSITIONS = TableLayout(
    "rejected_positions",
    f"{SCHEMAS['map_positions']}, reason string",
    day=utc_date_sql("polled_at"),
    merge=lambda df: df.distinct(),
)
REJECTED_LINES = TableLayout(
    "rejected_lines",
    "response_id bigint, polled_at timestamp, line_no int, line string, reason string",
    day=utc_date_sql("polled_at"),
    merge=lambda df: df.distinct(),
)


def decode_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Decode map responses into valid positions. This run's other non-empty lines are saved in ``rejected_lines``."""
    lines = positions.decode_response_lines(responses)
    write_snapshot(
        positions.filter_rejected_lines(lines), f"{output_dir}/rejected_lines"
    )
    return positions.filter_valid_lines(lines)


def store_reports(raw_reports: DataFrame, output_dir: str) -> DataFrame:
    """Parse every payload once, and return the typed reports as saved in ``reports/status=typed``.

    Payloads that are not JSON objects are kept as they came in ``reports/status=quarantined``.
    """
    status = expr("if(is_object, 'typed', 'quarantined')")
    parsed = (
        reports.parse_distinct_reports(raw_reports)
        .withColumn("status", status)
        .drop("is_object")
    )
    snapshot = write_snapshot(parsed, f"{output_dir}/reports", partition_by="status")
    return snapshot.filter("status = 'typed'").drop("status", "rejected_payload")


def merge_archive(archive: DataFrame, output_dir: str) -> DataFrame:
    """Upsert valid archived positions into ``POSITION_HISTORY`` and invalid ones into ``REJECTED_POSITIONS``."""
    spark = archive.sparkSession
    lineage_exprs = ("'archive' AS origin", "position_id AS source_id", "0 AS line_no")
    history, _ = run_concurrently(
        spark,
        lambda: _merge_into_history(
            positions.filter_valid_positions(archive).selectExpr("*", *lineage_exprs),
            output_dir,
        ),
        lambda: REJECTED_POSITIONS.open(spark, output_dir).upsert(
            positions.filter_rejected_positions(archive)
        ),
    )
    return history


def merge_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Upsert new map responses into ``POSITION_HISTORY`` and ``REJECTED_LINES``, updating only the affected days."""
    spark = responses.sparkSession
    lines = materialize(positions.decode_response_lines(responses), "lines")
    valid_positions = positions.filter_valid_lines(lines).selectExpr(
        "*", "'response' AS origin", "response_id AS source_id"
    )
    history, _ = run_concurrently(
        spark,
        lambda: _merge_into_history(valid_positions, output_dir),
        lambda: REJECTED_LINES.open(spark, output_dir).upsert(
            lines.filter("reason IS NOT NULL")
        ),
    )
    return history


def _merge_into_history(valid_positions: DataFrame, output_dir: str) -> DataFrame:
    history = POSITION_HISTORY.open(valid_positions.sparkSession, output_dir)
    history.upsert(valid_positions)
    return history.read().drop("source_id", "line_no")


def sketch_zone_ships(
    archive: DataFrame, zones: DataFrame, output_dir: str
) -> DataFrame:
    """Write a sketch per zone and day to ``ship_sketches``, then estimate daily and weekly distinct ship counts."""
    return estimate_zone_ships(
        write_snapshot(
            build_daily_ship_sketches(archive, zones), f"{output_dir}/ship_sketches"
        )
    )
