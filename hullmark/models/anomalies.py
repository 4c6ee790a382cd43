"""Rank tankers by how far their behaviour deviates from the fleet average, for analyst review."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
)

from hullmark.functions.geo import haversine_km
from hullmark.operators.encounters import (
    find_hourly_encounters,
    get_stationary_offshore_fixes,
)
from hullmark.operators.oil import TankerTracks
from hullmark.operators.tenures import TENURE_KEYS
from hullmark.operators.tracks import IS_PLAUSIBLE_HOP, compute_hops
from hullmark.operators.zones import ZoneGrid
from hullmark.primitives.sequences import with_running_totals
from hullmark.primitives.skew import salted_join
from hullmark.primitives.statistics import compute_column_moments
from hullmark.session import run_concurrently, materialize
from hullmark.sources.positions import TRACK_ORDER, filter_valid_positions

# Anomaly signals and their standard deviation floors, which keep small deviations from scoring high at low variance.
SIGNALS = {
    "detour_km": 25.0,
    "longest_silence_hours": 6.0,
    "offshore_idle_days": 1.0,
    "meeting_hours": 1.0,
    "unplaced_draught_changes": 0.5,
}
MAX_Z_SCORE = 6


def compute_voyage_signals(
    tracks: TankerTracks, archive: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the ``SIGNALS`` for each tanker with a track, using the messages sent during its MMSI tenures."""
    track_signals, *other_signals = run_concurrently(
        archive.sparkSession,
        lambda: _compute_track_signals(tracks.fixes, zones),
        lambda: _compute_encounter_hours(
            tracks.fixes, get_stationary_offshore_fixes(archive, zones)
        ),
        lambda: tracks.unseen_cargo_changes(zones)
        .groupBy("imo")
        .agg(count("*").alias("unplaced_draught_changes")),
    )
    signals = reduce(
        lambda left, right: left.join(right, "imo", "left"),
        other_signals,
        track_signals,
    )
    return signals.join(tracks.ships, "imo").fillna(0, list(SIGNALS))


def _compute_track_signals(fixes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the track-based signals. A detour is the distance sailed on a day at sea minus the direct distance."""
    is_plausible = expr(IS_PLAUSIBLE_HOP)
    daily_stats = (
        ZoneGrid(zones)
        .tag(
            compute_hops(
                fixes, "tenure_no", "imo", "day", "is_stopped", track=TENURE_KEYS
            )
        )
        .groupBy(*TENURE_KEYS, "imo", "day")
        .agg(
            count("*").alias("n_fixes"),
            F.max("hop_hours").alias("silence_hours"),
            bool_and(size("zones") == 0).alias("is_at_sea"),
            bool_and("is_stopped").alias("is_still"),
            F.sum(when(is_plausible, col("hop_km"))).alias("sailed_km"),
            F.min(when(is_plausible, col("previous"))).alias("start"),
            F.max(when(is_plausible, struct(*TRACK_ORDER, "lat", "lon"))).alias(
                "finish"
            ),
        )
    )
    detour_km = col("sailed_km") - haversine_km(
        "start.lat", "start.lon", "finish.lat", "finish.lon"
    )
    return daily_stats.groupBy("imo").agg(
        max_by("mmsi", struct("day", "mmsi")).alias("mmsi"),
        F.sum("n_fixes").alias("n_fixes"),
        F.sum(when(col("is_at_sea") & (detour_km > 0), detour_km)).alias("detour_km"),
        F.max("silence_hours").alias("longest_silence_hours"),
        count_if(col("is_at_sea") & col("is_still")).alias("offshore_idle_days"),
    )


def _compute_encounter_hours(fixes: DataFrame, stationary: DataFrame) -> DataFrame:
    """Count each tanker's encounter hours with ships of any type. Only pairs that include a tanker are generated."""
    tankers = stationary.join(
        filter_valid_positions(fixes).filter("is_stopped").select("position_id", "imo"),
        "position_id",
    )
    encounters = find_hourly_encounters(materialize(tankers, "watched"), stationary)
    return encounters.groupBy("imo").agg(count("*").alias("meeting_hours"))


def rank_anomalies(signals: DataFrame) -> DataFrame:
    """Add ``score``, ``rank`` (1 is the most anomalous) and ``main_reason``, the top contributing signal.

    Each signal contributes its z-score relative to the fleet, clipped to between 0 and ``MAX_Z_SCORE`` so that
    several anomalous signals outweigh a single extreme one. Tied scores share a rank.
    """
    signals = materialize(signals, "signals")
    stats = compute_column_moments(signals, list(SIGNALS)).fillna(0).first()

    def z_score(signal: str) -> Column:
        unclipped = (col(signal) - stats[f"{signal}_mean"]) / max(
            stats[f"{signal}_std"], SIGNALS[signal]
        )
        return least(greatest(unclipped, lit(0)), lit(MAX_Z_SCORE))

    largest = greatest(
        *(
            struct(z_score(signal).alias("size"), lit(signal).alias("name"))
            for signal in SIGNALS
        )
    )
    scored = signals.withColumns(
        {
            "score": F.round(sum(map(z_score, SIGNALS)), 3),
            "main_reason": when(largest["size"] > 0, largest["name"]),
        }
    )
    # Scores are bounded and rounded, so there are at most 30,001 distinct values regardless of fleet size.
    counts = with_running_totals(
        scored.groupBy("score").agg(count("*").alias("ships")), [], ["score"], "ships"
    )
    ranks = counts.selectExpr("score", "ships_total - ships_so_far + 1 AS rank")
    return salted_join(scored, ranks, ["score"]).select(
        "rank",
        "imo",
        "mmsi",
        "ship_type",
        "barrels",
        "score",
        "main_reason",
        "n_fixes",
        *SIGNALS,
    )
