"""Streaming jobs that deduplicate ship reports and enrich them with positions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    desc,
    expr,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hullmark.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    time_bucket_index,
    seconds_between,
    utc_date_sql,
)
from hullmark.primitives.merging import first_row
from hullmark.primitives.skew import join_lookup, salted_join
from hullmark.session import cached, run_concurrently
from hullmark.sources.positions import TRACK_ORDER, filter_valid_positions
from hullmark.sources.reports import validate_reports, parse_valid_reports
from hullmark.sources.stored_table import TableLayout
from hullmark.sources.tables import SCHEMAS
from hullmark.streaming.feeds import (
    record_and_deduplicate_batch,
    append_to_ledger,
    start_job,
)

MAX_OFFSET = MICROS_PER_HOUR

_REPORT_DAY = utc_date_sql("reported_at")
_SHIP_PERIOD_KEYS = ["mmsi", "period"]
_SHIP_TIME_KEYS = ["mmsi", "reported_at"]


def _latest_version(versions: DataFrame) -> DataFrame:
    merged = versions.groupBy("mmsi", "imo", "reported_at").agg(
        F.max(struct("received_at", "report_id", "dest", "draught_m")).alias("latest"),
        F.sum("n_versions").alias("n_versions"),
    )
    return merged.selectExpr("* EXCEPT (latest)", "latest.*")


def _select_best_location(locations: DataFrame) -> DataFrame:
    return first_row(
        locations, ["report_id"], [asc_nulls_last("gap_micros"), "position_id"]
    )


REPORTS = TableLayout(
    "reports",
    "mmsi bigint, imo string, reported_at timestamp, report_id bigint, dest string, draught_m double, "
    "n_versions bigint, received_at timestamp",
    day=_REPORT_DAY,
    merge=_latest_version,
)
REJECTED_REPORTS = TableLayout(
    "rejected_reports", f"{SCHEMAS['vessel_reports']}, reason string"
)
LOCATED_REPORTS = TableLayout(
    "located_reports",
    "report_id bigint, mmsi bigint, reported_at timestamp, position_id bigint, lat double, lon double, "
    "offset_s bigint, gap_micros bigint",
    day=_REPORT_DAY,
    merge=_select_best_location,
)

_REPORT_VERSIONS = TableLayout("versions", REPORTS.schema, day=_REPORT_DAY)
_SEEN_REPORTS = TableLayout(
    "seen_reports",
    "mmsi bigint, reported_at timestamp, report_id bigint",
    day=_REPORT_DAY,
)
_SEEN_FIXES = TableLayout(
    "seen_fixes",
    "mmsi bigint, polled_at timestamp, position_id bigint, lat double, lon double",
    day=utc_date_sql("polled_at"),
)


def deduplicate_reports(
    raw_reports: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the last received report for each ship and report time into ``REPORTS``, with a version count.

    Rows without a valid MMSI and timestamp are written to ``REJECTED_REPORTS``.
    """
    spark = raw_reports.sparkSession
    reports_table, rejected_table, ledger = (
        layout.open(spark, output_dir)
        for layout in (REPORTS, REJECTED_REPORTS, _REPORT_VERSIONS)
    )

    def upsert_reports(valid_reports: DataFrame, batch_id: int) -> None:
        versions = valid_reports.fillna("", ["imo"]).withColumn("n_versions", lit(1))
        new_versions, days = record_and_deduplicate_batch(
            ledger, versions, "report_id", batch_id
        )
        reports_table.upsert(new_versions, batch_id, days)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                spark,
                lambda: rejected_table.append(
                    batch.filter("reason IS NOT NULL"), batch_id
                ),
                lambda: upsert_reports(batch.filter("reason IS NULL"), batch_id),
            )

    feed = validate_reports(raw_reports, "imo", "dest", "draught_m")
    pruned_feed = feed.withColumn("payload", expr("if(reason IS NULL, NULL, payload)"))
    return start_job(pruned_feed, process_batch, output_dir, interval)


def locate_reports(
    raw_reports: DataFrame,
    positions: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each report into ``LOCATED_REPORTS`` with its ship's nearest fix in time, if one is within ``MAX_OFFSET``.

    Either feed may lag the other. A report is stored immediately and rematched whenever a fix near its time arrives.
    """
    spark = positions.sparkSession
    located_table, report_ledger, fix_ledger = (
        layout.open(spark, output_dir)
        for layout in (LOCATED_REPORTS, _SEEN_REPORTS, _SEEN_FIXES)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            (new_reports, report_days), (new_fixes, fix_days) = run_concurrently(
                spark,
                lambda: append_to_ledger(
                    report_ledger, batch.filter("report_id IS NOT NULL"), batch_id
                ),
                lambda: append_to_ledger(
                    fix_ledger, batch.filter("position_id IS NOT NULL"), batch_id
                ),
            )
        existing_reports = report_ledger.read(
            _expand_to_adjacent_days(fix_days), before_batch=batch_id
        )
        days = {*report_days, *_expand_to_adjacent_days(fix_days)}
        with cached(
            new_reports.union(
                _filter_by_time_proximity(
                    existing_reports, "reported_at", new_fixes, "polled_at"
                )
            )
        ) as reports_to_match:
            candidate_fixes = _filter_by_time_proximity(
                fix_ledger.read(_expand_to_adjacent_days(days)),
                "polled_at",
                reports_to_match,
                "reported_at",
            )
            nearest_fixes = _match_nearest_fixes(
                reports_to_match.select(*_SHIP_TIME_KEYS).distinct(), candidate_fixes
            )
            located_table.upsert(
                salted_join(reports_to_match, nearest_fixes, _SHIP_TIME_KEYS),
                batch_id,
                days,
            )

    fix_feed = filter_valid_positions(positions).select(
        "mmsi", *TRACK_ORDER, "lat", "lon"
    )
    feed = parse_valid_reports(raw_reports).unionByName(
        fix_feed, allowMissingColumns=True
    )
    return start_job(feed, process_batch, output_dir, interval)


def _expand_to_adjacent_days(days: Iterable[str]) -> set[str]:
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in (-1, 0, 1)
    }
    return {
        str(date.fromordinal(ordinal))
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _add_period(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("period", time_bucket_index(time_col, MAX_OFFSET))


def _explode_adjacent_periods(df: DataFrame) -> DataFrame:
    """Replicate each row into its own and both adjacent periods, which cover all times within ``MAX_OFFSET`` of it."""
    return df.withColumn(
        "period", expr("explode(array(period - 1, period, period + 1))")
    )


def _filter_by_time_proximity(
    df: DataFrame, time_col: str, other_df: DataFrame, other_time_col: str
) -> DataFrame:
    """Prefilter ``df`` to rows that may be within ``MAX_OFFSET`` of a row for the same ship in ``other_df``."""
    periods = _explode_adjacent_periods(
        _add_period(other_df, other_time_col).select(*_SHIP_PERIOD_KEYS).distinct()
    )
    return join_lookup(
        _add_period(df, time_col), periods, _SHIP_PERIOD_KEYS, "left_semi"
    ).select(*df.columns)


def _match_nearest_fixes(report_times: DataFrame, fixes: DataFrame) -> DataFrame:
    """Match each distinct ship and report time to the nearer of the previous and next fix (a nearest as-of join).

    Report times are whole seconds, so only the first and last fix of each second can be the nearest. This bounds each
    window partition to three periods of per-second rows for one ship, however often that ship transmits.
    """
    fix = struct("position_id", "polled_at", "lat", "lon")
    fixes_by_second = fixes.groupBy(
        "mmsi", timestamp_seconds(unix_seconds("polled_at")).alias("time")
    ).agg(
        min_by(fix, struct(*TRACK_ORDER)).alias("first_fix"),
        max_by(fix, struct("polled_at", bitwise_not("position_id"))).alias("last_fix"),
    )
    report_events = _add_period(
        report_times.withColumn("time", col("reported_at")), "time"
    )
    timeline = report_events.unionByName(
        _explode_adjacent_periods(_add_period(fixes_by_second, "time")),
        allowMissingColumns=True,
    )

    # A report is treated as earlier than any fix in the same second.
    ship_period_window = Window.partitionBy(*_SHIP_PERIOD_KEYS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_fix = last("last_fix", ignorenulls=True).over(
        ship_period_window.orderBy("time", asc_nulls_last("reported_at"))
    )
    next_fix = last("first_fix", ignorenulls=True).over(
        ship_period_window.orderBy(desc("time"), "reported_at")
    )

    def get_fix_within_tolerance(fix_col: str) -> Column:
        gap = F.abs(micros_between("reported_at", f"{fix_col}.polled_at"))
        return when(
            gap <= MAX_OFFSET,
            struct(gap.alias("gap_micros"), col(fix_col).alias("fix")),
        )

    return (
        timeline.withColumns({"before": previous_fix, "after": next_fix})
        .filter("reported_at IS NOT NULL")
        .withColumn(
            "nearest",
            least(
                get_fix_within_tolerance("before"), get_fix_within_tolerance("after")
            ),
        )
        .select(*_SHIP_TIME_KEYS, "nearest.fix.*", "nearest.gap_micros")
        .withColumn("offset_s", seconds_between("reported_at", "polled_at"))
    )
