"""Ship tracks from the position archive: hops, jump detection, resampling and simplification."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    hypot,
    lead,
    least,
    lit,
    pmod,
    row_number,
    signum,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from hullmark.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
)
from hullmark.functions.columns import evaluated_once
from hullmark.functions.geo import haversine_km
from hullmark.primitives import polyline
from hullmark.primitives.sequences import (
    SLICE_COLUMN,
    is_first_copy,
    slice_groups,
    with_previous,
)
from hullmark.primitives.skew import AdaptiveLookup, join_lookup
from hullmark.session import materialize
from hullmark.sources.positions import (
    TRACK_ORDER,
    UNITS_PER_DEGREE,
    filter_valid_positions,
)

MAX_SPEED_KMH = 92.6  # 50 knots
MIN_JUMP_KM = 10
MAX_PIECE_FIXES = 1_000_000

IS_PLAUSIBLE_HOP = f"hop_hours > 0 AND hop_km <= {MAX_SPEED_KMH}D * hop_hours"
IS_JUMP = f"hop_km > {MIN_JUMP_KM} AND hop_km > {MAX_SPEED_KMH}D * hop_hours"

_DAILY_TRACK_KEYS = ("mmsi", "day")


def slice_fixes(
    archive: DataFrame, *cols: str, track: Sequence[str] = ("mmsi",)
) -> DataFrame:
    """Prepare valid fixes, with the extra ``cols``, for sliced windows, which drop any remaining duplicates."""
    fixes = filter_valid_positions(archive).select("mmsi", *TRACK_ORDER, *cols)
    return slice_groups(fixes, track, TRACK_ORDER)


def compute_hops(
    archive: DataFrame, *cols: str, track: Sequence[str] = ("mmsi",)
) -> DataFrame:
    """Compute ``hop_km`` and ``hop_hours`` from the ``previous`` fix. All three are null for a track's first fix."""
    fixes = slice_fixes(archive, "lat", "lon", *cols, track=track)
    return (
        with_previous(
            fixes, track, TRACK_ORDER, "previous", struct(*TRACK_ORDER, "lat", "lon")
        )
        .drop(SLICE_COLUMN)
        .withColumn(
            "hop_km", haversine_km("previous.lat", "previous.lon", "lat", "lon")
        )
        .withColumn(
            "hop_hours",
            micros_between("previous.polled_at", "polled_at") / MICROS_PER_HOUR,
        )
        .transform(evaluated_once, ["hop_km"])
    )


def compute_daily_distance(archive: DataFrame) -> DataFrame:
    """Sum distance and time sailed per ship and day, excluding implausible hops. A hop counts on the day it ends."""
    is_plausible = expr(IS_PLAUSIBLE_HOP)
    return (
        compute_hops(archive, "day")
        .groupBy("mmsi", "day")
        .agg(
            count("*").alias("n_fixes"),
            count_if(is_plausible).alias("n_hops"),
            F.sum(when(is_plausible, col("hop_km")).otherwise(0)).alias("distance_km"),
            F.sum(when(is_plausible, col("hop_hours")).otherwise(0)).alias("hours"),
        )
    )


def detect_position_jumps(archive: DataFrame) -> DataFrame:
    """Find fixes too far from the previous one to be reachable, which indicates a bad position or a shared MMSI."""
    return (
        compute_hops(archive)
        .filter(IS_JUMP)
        .withColumn("elapsed_s", seconds_between("previous.polled_at", "polled_at"))
        .withColumn("previous_id", col("previous.position_id"))
        .selectExpr(
            "position_id",
            "mmsi",
            "polled_at",
            "previous_id",
            "hop_km AS distance_km",
            "elapsed_s",
        )
    )


def interpolate_noon_positions(
    archive: DataFrame, max_gap_hours: int = 48
) -> DataFrame:
    """Interpolate each ship's position at 12:00 UTC from surrounding fixes at most ``max_gap_hours`` apart.

    Longitude is interpolated along the shorter arc, which may cross the antimeridian.
    """
    half_turn = 180 * UNITS_PER_DEGREE
    gap = col("after.time") - col("before.time")
    fraction = coalesce(try_divide(col("noon") - col("before.time"), gap), lit(0))
    dlon = col("after.lon_raw") - col("before.lon_raw")
    wrapped_dlon = when(
        F.abs(dlon) > half_turn, dlon - signum(dlon) * 2 * half_turn
    ).otherwise(dlon)
    return (
        _find_fixes_around_noon(archive, max_gap_hours * MICROS_PER_HOUR)
        .withColumn(
            "lat", col("before.lat") + fraction * (col("after.lat") - col("before.lat"))
        )
        .withColumn(
            "lon", (col("before.lon_raw") + fraction * wrapped_dlon) / UNITS_PER_DEGREE
        )
        .selectExpr(
            "mmsi",
            "date_from_unix_date(day_no) AS day",
            "lat",
            "CASE WHEN lon >= 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS lon",
            f"(after.time - before.time) div {MICROS_PER_SECOND} AS gap_s",
        )
    )


def _find_fixes_around_noon(archive: DataFrame, max_gap_micros: int) -> DataFrame:
    """Find each ship's fixes ``before`` and ``after`` every ``noon``. A fix exactly at noon is used for both.

    Only the first and last fix between consecutive noons are needed, so tracks are aggregated to those before sorting.
    """
    fix = struct(
        unix_micros("polled_at").alias("time"), "position_id", "lat", "lon_raw"
    )
    is_afternoon = pmod(unix_micros("polled_at"), MICROS_PER_DAY) > MICROS_PER_DAY // 2
    window = Window.partitionBy("mmsi").orderBy("coming_noon")
    return (
        filter_valid_positions(archive)
        .groupBy(
            "mmsi", (unix_date("day") + is_afternoon.cast("int")).alias("coming_noon")
        )
        .agg(F.min(fix).alias("opening"), F.max(fix).alias("before"))
        .withColumns(
            {
                "after": lead("opening").over(window),
                "next_noon": lead("coming_noon").over(window),
            }
        )
        .withColumn(
            "is_bridged", col("after.time") - col("before.time") <= max_gap_micros
        )
        .withColumn(
            "day_no",
            expr(
                "explode(sequence(coming_noon, if(is_bridged, next_noon - 1, coming_noon)))"
            ),
        )
        .withColumn("noon", col("day_no") * MICROS_PER_DAY + MICROS_PER_DAY // 2)
        .filter("before.time = noon OR is_bridged")
        .withColumn("after", expr("if(before.time = noon, before, after)"))
    )


def simplify_tracks(archive: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Simplify each ship's daily track so that every dropped fix is within ``tolerance`` degrees of the result.

    The output matches Douglas-Peucker for tracks of any length. Tracks longer than ``MAX_PIECE_FIXES`` are first split
    with distributed aggregations. The remaining splits run within tasks, on thousands of sorted tracks per batch.
    """
    fixes = filter_valid_positions(archive).select(
        *_DAILY_TRACK_KEYS, *TRACK_ORDER, "lat", "lon"
    )
    pieces = _split_long_tracks(fixes, tolerance * polyline.ROUNDING_TOLERANCE_FACTOR)
    piece_keys = [*_DAILY_TRACK_KEYS, "split_id"]
    window = Window.partitionBy(*piece_keys).orderBy(*TRACK_ORDER)
    flag_cols = {
        "starts_piece": row_number().over(window) == 1,
        "is_first_copy": is_first_copy(window, TRACK_ORDER),
    }
    ordered = (
        pieces.withColumns(flag_cols)
        .filter("is_first_copy")
        .sortWithinPartitions(*piece_keys, *TRACK_ORDER)
    )
    ordered = ordered.select(
        "position_id", "mmsi", "polled_at", "lat", "lon", "starts_piece", "split_id"
    )
    simplified = ordered.mapInArrow(
        partial(polyline.thin_pieces, tolerance=tolerance), ordered.schema
    )
    return simplified.filter("NOT position_id <=> split_id").drop(
        "starts_piece", "split_id"
    )


def _split_long_tracks(fixes: DataFrame, tolerance: float) -> DataFrame:
    """Split oversized spans at their furthest fix, found by aggregation, until every piece fits in one task.

    ``split_id`` identifies a piece within its track and is the ID of the fix shared with the previous piece. An
    oversized span with no fix beyond ``tolerance`` is reduced to its endpoints.
    """
    fix = struct(*TRACK_ORDER, "lat", "lon")
    unsplit = fixes.withColumn("split_id", lit(None).cast("bigint"))
    sizes = fixes.groupBy(*_DAILY_TRACK_KEYS).count()
    long_tracks = AdaptiveLookup(
        materialize(sizes.filter(f"count > {MAX_PIECE_FIXES}").drop("count"), "tracks"),
        _DAILY_TRACK_KEYS,
    )
    if long_tracks.table.isEmpty():
        return unsplit

    pieces = long_tracks.join(unsplit, "left_anti")
    pending = long_tracks.join(unsplit, "left_semi").distinct()
    endpoints = pending.groupBy(*_DAILY_TRACK_KEYS).agg(
        F.min(fix).alias("start"), F.max(fix).alias("end")
    )
    pending = join_lookup(pending, materialize(endpoints, "ends"), _DAILY_TRACK_KEYS)
    # Break ties by hash so that equidistant fixes are not split off one at a time from one end.
    furthest = struct(
        _distance_to_segment().alias("error"), xxhash64("position_id"), fix.alias("fix")
    )
    is_long = col("n_fixes") > MAX_PIECE_FIXES
    needs_split = is_long & (col("furthest.error") > tolerance)
    split_sql = "stack(2, split_id, start, furthest.fix, furthest.fix.position_id, furthest.fix, end)"
    while True:
        pending = materialize(pending, "spans")
        spans = pending.groupBy("start").agg(
            count("*").alias("n_fixes"), F.max(furthest).alias("furthest")
        )
        pending = join_lookup(pending, spans := materialize(spans, "splits"), ["start"])
        finished = pending.filter(
            ~needs_split
            & (~is_long | expr("position_id IN (start.position_id, end.position_id)"))
        )
        pieces = pieces.unionByName(finished.select(*unsplit.columns))
        if spans.filter(needs_split).isEmpty():
            return pieces
        split_fixes = pending.filter(needs_split).selectExpr(
            *fixes.columns, f"{split_sql} AS (split_id, start, end)"
        )
        pending = split_fixes.filter(fix.between(col("start"), col("end")))


def _distance_to_segment() -> Column:
    """Return the planar distance in degrees from a fix to the segment between ``start`` and ``end``."""
    x, y, dx, dy = (
        col(f"{prefix}{axis}") - col(f"start.{axis}")
        for prefix in ("", "end.")
        for axis in ("lon", "lat")
    )
    fraction = least(
        greatest(try_divide(x * dx + y * dy, dx * dx + dy * dy), lit(0)), lit(1)
    )
    return hypot(x - fraction * dx, y - fraction * dy)
