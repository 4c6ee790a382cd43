"""Forecast the daily number of ships in each port zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_add, date_diff, lit

from hullmark.models.evaluation import ModelResult
from hullmark.operators.zones import join_positions_to_zones
from hullmark.session import materialize
from hullmark.sources.positions import filter_valid_positions

MAX_PERSISTENCE = 0.9


def forecast_zone_traffic(
    archive: DataFrame,
    zones: DataFrame,
    first_day: date,
    horizon_days: int = 7,
    history_days: int = 14,
) -> ModelResult:
    """Forecast daily ship counts from ``first_day`` using only earlier data, and return them alongside the actuals.

    Ships stay in port for days, so counts are autocorrelated. The model is AR(1): the last day's deviation from the
    zone mean decays by a daily persistence coefficient estimated across all zones. The report compares its mean
    absolute error against a baseline that always predicts the zone mean.
    """
    start, end = (
        datetime.combine(first_day + timedelta(days), time(), UTC)
        for days in (-history_days, horizon_days)
    )
    positions = filter_valid_positions(archive).filter(
        (col("polled_at") >= start) & (col("polled_at") < end)
    )
    fixes = positions.select(
        "mmsi", "lat", "lon", date_diff("day", lit(first_day)).alias("day_no")
    )
    date_spine = zones.selectExpr(
        "zone_name", f"explode(sequence({-history_days}, {horizon_days - 1})) AS day_no"
    )
    counts = (
        join_positions_to_zones(fixes, zones)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("zone_name", "day_no")
        .agg(count_distinct("mmsi").alias("actual_ships"))
    )
    series = counts.selectExpr(
        "*",
        "avg(if(day_no < 0, actual_ships, NULL)) OVER (PARTITION BY zone_name) AS baseline_ships",
        "max(if(day_no = -1, actual_ships, NULL)) OVER (PARTITION BY zone_name) AS last_known",
        "lag(actual_ships) OVER (PARTITION BY zone_name ORDER BY day_no) AS day_before",
    )
    series = materialize(series, "daily-ships")

    # Count variance scales with the mean, so divide by the mean to keep the busiest zones from dominating the fit.
    persistence = series.filter("day_no < 0 AND baseline_ships > 0").selectExpr(
        f"""least(greatest(try_divide(
                sum((actual_ships - baseline_ships) * (day_before - baseline_ships) / baseline_ships),
                sum(pow(day_before - baseline_ships, 2) / baseline_ships)), 0), {MAX_PERSISTENCE}D)"""
    )
    decay_factor = F.pow(persistence.scalar(), col("day_no") + 1)
    rows = series.filter("day_no >= 0").select(
        "zone_name",
        date_add(lit(first_day), "day_no").alias("day"),
        "actual_ships",
        "baseline_ships",
        (
            decay_factor * col("last_known")
            + (1 - decay_factor) * col("baseline_ships")
        ).alias("forecast_ships"),
    )
    report = rows.selectExpr(
        "avg(abs(forecast_ships - actual_ships)) AS forecast_error",
        "avg(abs(baseline_ships - actual_ships)) AS baseline_error",
    )
    return ModelResult(rows, report)
