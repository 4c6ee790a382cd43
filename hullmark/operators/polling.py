"""Map service polling coverage for each port zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, pmod, unix_micros

from hullmark.functions.clock import MICROS_PER_DAY, MICROS_PER_SECOND, to_utc_date
from hullmark.operators.zones import build_zone_requests
from hullmark.primitives.skew import AdaptiveLookup
from hullmark.sources.positions import filter_valid_lines, decode_response_lines

_ZONE_DAY_KEYS = ["zone_name", "day"]
_COUNT_COLUMNS = ("n_polls", "n_usable", "n_records", "n_outside")


def compute_zone_poll_coverage(
    responses: DataFrame, zones: DataFrame, base_url: str
) -> DataFrame:
    """Compute each zone's poll counts, record counts and longest coverage gap for every day with any polling.

    A response counts as a poll of each zone with a matching request URL, and is usable if it contains a valid fix.
    Polls are aggregated to one row per second before sorting, which bounds the size of each window partition.
    """
    requests = AdaptiveLookup(build_zone_requests(zones, base_url), ["url"])
    is_outside = expr("NOT (lon BETWEEN sw_x AND ne_x AND lat BETWEEN sw_y AND ne_y)")
    usable_polls = (
        requests.join(
            filter_valid_lines(decode_response_lines(responses, keep=["url"]))
        )
        .groupBy(
            *_ZONE_DAY_KEYS,
            "response_id",
            pmod(unix_micros("polled_at"), MICROS_PER_DAY).alias("time"),
        )
        .agg(
            lit(1).alias("n_usable"),
            count("*").alias("n_records"),
            count_if(is_outside).alias("n_outside"),
        )
    )
    polls = responses.select("url", to_utc_date("polled_at").alias("day"))
    calendar = zones.select(
        "zone_name", polls.selectExpr("collect_set(day)").scalar().alias("days")
    )
    day_end_markers = calendar.selectExpr(
        "zone_name", "explode(days) AS day", f"{MICROS_PER_DAY} AS time"
    )
    previous_poll_sql = (
        "lag(latest) OVER (PARTITION BY zone_name, day ORDER BY earliest)"
    )
    return (
        usable_polls.unionByName(
            requests.join(polls).selectExpr(*_ZONE_DAY_KEYS, "1 AS n_polls"),
            allowMissingColumns=True,
        )
        .unionByName(day_end_markers, allowMissingColumns=True)
        .groupBy(*_ZONE_DAY_KEYS, expr(f"time div {MICROS_PER_SECOND}"))
        .agg(
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
            *(F.sum(col).alias(col) for col in _COUNT_COLUMNS),
        )
        .withColumn(
            "gap_s",
            expr(f"(earliest - nvl({previous_poll_sql}, 0)) div {MICROS_PER_SECOND}"),
        )
        .groupBy(*_ZONE_DAY_KEYS)
        .agg(
            *(expr(f"nvl(sum({col}), 0)").alias(col) for col in _COUNT_COLUMNS),
            F.max("gap_s").alias("longest_gap_s"),
        )
    )
