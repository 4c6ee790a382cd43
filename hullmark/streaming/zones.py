"""Streaming jobs for port zone sightings, hourly traffic counts and boundary crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count_if, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from hullmark.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date_sql,
    utc_hour_start,
)
from hullmark.operators.zones import ZoneGrid
from hullmark.primitives.sequences import slice_groups, with_previous
from hullmark.primitives.skew import join_lookup
from hullmark.session import cached, run_concurrently
from hullmark.sources.positions import (
    TRACK_ORDER,
    filter_valid_lines,
    decode_response_lines,
    filter_valid_positions,
)
from hullmark.sources.stored_table import TableLayout
from hullmark.streaming.feeds import append_to_ledger, start_job
from hullmark.streaming.ship_days import (
    SHIP_DAYS,
    look_up_days,
    read_ship_days,
    upsert_ship_days,
)

_ZONE_HOUR_KEYS = ["zone_name", "hour_start"]
_COUNT_COLUMNS = ("n_fixes", "n_ships", "n_stopped", "n_late")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ZONE_HOUR_KEYS).agg(
        *(F.sum(col).alias(col) for col in _COUNT_COLUMNS)
    )


def _get_latest_revision(events: DataFrame) -> DataFrame:
    revision_rank = expr(
        "rank() OVER (PARTITION BY position_id ORDER BY revision DESC)"
    )
    return events.withColumn("age", revision_rank).filter("age = 1")


def _get_daily_boundary_fixes(fixes: DataFrame) -> DataFrame:
    fix_sql = "struct(polled_at, position_id, zones)"
    boundaries = fixes.groupBy("mmsi", "day").agg(
        expr(f"array(min({fix_sql}), max({fix_sql}))").alias("ends")
    )
    return boundaries.selectExpr("mmsi", "day", "inline(ends)")


SIGHTINGS = TableLayout(
    "sightings",
    "response_id bigint, line_no int, zone_name string, mmsi bigint, ship_name string, polled_at timestamp, "
    "lat double, lon double",
    day=utc_date_sql("polled_at"),
)
REJECTED_LINES = TableLayout(
    "rejected_lines", "response_id bigint, line_no int, line string, reason string"
)
HOURLY_COUNTS = TableLayout(
    "hourly_counts",
    "zone_name string, hour_start timestamp, n_fixes bigint, n_ships bigint, n_stopped bigint, n_late bigint",
    day=utc_date_sql("hour_start"),
    merge=_sum_counts,
)
CROSSINGS = TableLayout(
    "crossings",
    "position_id bigint, zone_name string, mmsi bigint, polled_at timestamp, crossing string, revision bigint",
    day=utc_date_sql("polled_at"),
    merge=_get_latest_revision,
    tombstone="zone_name IS NULL",
)

_COUNTED_FIXES = TableLayout(
    "counted_fixes",
    "zone_name string, hour_start timestamp, mmsi bigint, position_id bigint, is_stopped boolean, is_late boolean",
    day=utc_date_sql("hour_start"),
)
_TAGGED_FIXES = TableLayout(
    "tagged_fixes",
    "mmsi bigint, day date, polled_at timestamp, position_id bigint, zones array<string>",
    day="day",
)
_DAILY_BOUNDARY_FIXES = TableLayout(
    "day_ends", _TAGGED_FIXES.schema, day="day", merge=_get_daily_boundary_fixes
)


def record_sightings(
    responses: DataFrame, zones: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append every record of a ship inside a zone to ``SIGHTINGS``, and invalid lines to ``REJECTED_LINES``."""
    spark = responses.sparkSession
    grid = ZoneGrid(zones)
    sightings = SIGHTINGS.open(spark, output_dir)
    rejected = REJECTED_LINES.open(spark, output_dir)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: rejected.append(lines.filter("reason IS NOT NULL"), batch_id),
            lambda: sightings.append(grid.match(filter_valid_lines(lines)), batch_id),
        )

    return start_job(
        decode_response_lines(responses), process_batch, output_dir, interval
    )


def count_hourly_traffic(
    positions: DataFrame, zones: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact ``HOURLY_COUNTS`` per zone. A fix is late if it arrived more than an hour after it was polled.

    Each batch is deduplicated only against earlier fixes for the same zone, hour and ship, and the resulting
    increments are added to the stored counts.
    """
    spark = positions.sparkSession
    grid = ZoneGrid(zones)
    counts = HOURLY_COUNTS.open(spark, output_dir)
    ledger = _COUNTED_FIXES.open(spark, output_dir)
    ship_hour_keys = [*_ZONE_HOUR_KEYS, "mmsi"]

    def process_batch(fixes: DataFrame, batch_id: int) -> None:
        incoming, days = append_to_ledger(ledger, grid.match(fixes), batch_id)
        affected_keys = incoming.select(*ship_hour_keys).distinct()
        existing = join_lookup(
            ledger.read(days, before_batch=batch_id),
            affected_keys,
            ship_hour_keys,
            "left_semi",
        )
        increments = (
            _union_with_new_flag(incoming, existing)
            .groupBy(*incoming.columns)
            .agg(bool_and("is_new").alias("is_new"))
            .groupBy(*ship_hour_keys)
            .agg(
                count_if("is_new").alias("n_fixes"),
                expr("bigint(bool_and(is_new))").alias("n_ships"),
                expr("count_if(is_new AND is_stopped)").alias("n_stopped"),
                expr("count_if(is_new AND is_late)").alias("n_late"),
            )
        )
        counts.upsert(increments, batch_id, days)

    time_cols = {
        "hour_start": utc_hour_start("polled_at"),
        "is_late": micros_between("polled_at", "received_at") > MICROS_PER_HOUR,
    }
    valid_positions = filter_valid_positions(positions).withColumns(time_cols)
    stream = valid_positions.select(
        "position_id", "mmsi", "lat", "lon", "is_stopped", *time_cols
    )
    return start_job(stream, process_batch, output_dir, interval)


def detect_crossings(
    positions: DataFrame, zones: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``CROSSINGS``, with one row per zone entry or exit event.

    A new fix, however late, affects only its own events and those of the next fix. These are upserted with the
    batch ID as their ``revision``. The two adjacent fixes are either on the same day or at the boundary of the
    ship's previous or next day. Each day's first and last fixes are therefore stored separately and located through
    an index, so a batch reads only those fixes from other days and rewrites only the partitions it has events for.
    """
    spark = positions.sparkSession
    grid = ZoneGrid(zones)
    tables = (CROSSINGS, _TAGGED_FIXES, _DAILY_BOUNDARY_FIXES, SHIP_DAYS)
    crossings, ledger, boundary_fixes, index = (
        table.open(spark, output_dir) for table in tables
    )

    def upsert_crossings(
        incoming: DataFrame,
        days: list[str],
        adjacent_day_fixes: DataFrame,
        batch_id: int,
    ) -> None:
        ship_days = incoming.select("mmsi", "day").distinct()
        same_day_fixes = join_lookup(
            ledger.read(days, before_batch=batch_id),
            ship_days,
            ["mmsi", "day"],
            "left_semi",
        )
        with cached(same_day_fixes.unionByName(adjacent_day_fixes)) as existing:
            with cached(
                _recompute_events(_union_with_new_flag(incoming, existing))
            ) as events:
                crossings.upsert(events.withColumn("revision", lit(batch_id)), batch_id)

    def process_batch(fixes: DataFrame, batch_id: int) -> None:
        incoming, days = append_to_ledger(ledger, grid.tag(fixes), batch_id)
        with cached(look_up_days(index, incoming)) as ships:
            adjacent_day_fixes = read_ship_days(boundary_fixes, ships, "neighbours")
            run_concurrently(
                spark,
                lambda: upsert_crossings(incoming, days, adjacent_day_fixes, batch_id),
                lambda: boundary_fixes.upsert(incoming, batch_id, days),
                lambda: upsert_ship_days(
                    index, ships, "array_union(days, new_days)", batch_id
                ),
            )

    stream = filter_valid_positions(positions).select(
        "mmsi", "day", *TRACK_ORDER, "lat", "lon"
    )
    return start_job(stream, process_batch, output_dir, interval)


def _union_with_new_flag(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Union both DataFrames, adding an ``is_new`` flag that is true for ``incoming`` rows."""
    return incoming.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )


def _recompute_events(fixes: DataFrame) -> DataFrame:
    """Compute crossing events for new fixes and for the existing fixes that directly follow them.

    If such an existing fix has no events, it gets a tombstone (null ``zone_name``). A redelivered fix sorts
    immediately after the original, so it produces no crossing.
    """
    order_by = [*TRACK_ORDER, "is_new"]
    crossed_zones_sql = (
        "concat(array_except(zones, zones_before), array_except(zones_before, zones))"
    )
    return (
        with_previous(
            slice_groups(fixes, ["mmsi"], order_by),
            ["mmsi"],
            order_by,
            "previous",
            struct("zones", "is_new"),
        )
        .withColumn("zones_before", expr("coalesce(previous.zones, array())"))
        .filter("if(is_new, zones != zones_before, previous.is_new)")
        .withColumn("zone_name", expr(f"explode_outer({crossed_zones_sql})"))
        .withColumn(
            "crossing", expr("if(array_contains(zones, zone_name), 'enter', 'exit')")
        )
        .select("mmsi", *TRACK_ORDER, "zone_name", "crossing")
    )
