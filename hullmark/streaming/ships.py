"""Streaming jobs that track each ship's latest position and signal sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    expr,
    least,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hullmark.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    time_bucket_index,
    seconds_between,
    to_utc_date,
    utc_date_sql,
)
from hullmark.functions.text import null_if_empty, trim_whitespace
from hullmark.primitives.merging import (
    latest_row,
    build_latest_value_aggs,
    add_as_of_columns,
)
from hullmark.session import cached, run_concurrently
from hullmark.sources.positions import (
    TRACK_ORDER,
    filter_rejected_positions,
    filter_valid_positions,
)
from hullmark.sources.stored_table import TableLayout
from hullmark.sources.tables import SCHEMAS
from hullmark.streaming.feeds import record_and_deduplicate_batch, start_job
from hullmark.streaming.ship_days import (
    SHIP_DAYS,
    look_up_days,
    read_ship_days,
    upsert_ship_days,
)

MAX_SESSION_GAP = 12 * MICROS_PER_HOUR

_FIX_COLUMNS = (*TRACK_ORDER, "lat", "lon", "speed_kn", "course_deg")


def _get_latest_fix_per_ship(fixes: DataFrame) -> DataFrame:
    ships = fixes.groupBy("mmsi").agg(
        expr(f"max(struct({', '.join(_FIX_COLUMNS)}))").alias("fix"),
        F.min("first_seen_at").alias("first_seen_at"),
        *build_latest_value_aggs(["ship_name"]),
    )
    return ships.selectExpr("* EXCEPT (fix)", "fix.*")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are at most ``MAX_SESSION_GAP`` apart into sessions.

    A ship has only a few spans per day, regardless of its number of fixes. A stored session keeps its
    ``dark_before_s`` unless an input span ends closer to it, so the input need not include the preceding session.
    """
    window_sql = "PARTITION BY mmsi ORDER BY started_at, ended_at"
    previous_end = expr(
        f"max(ended_at) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    exceeds_max_gap = micros_between("heard_until", "started_at") > MAX_SESSION_GAP
    gap_seconds = least("dark_before_s", seconds_between("heard_until", "started_at"))
    return (
        spans.withColumn("heard_until", previous_end)
        .withColumn(
            "dark_before_s",
            when(col("heard_until").isNull() | exceeds_max_gap, gap_seconds),
        )
        .withColumn("session", expr(f"count(dark_before_s) OVER ({window_sql})"))
        .groupBy("mmsi", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_fixes").alias("n_fixes"),
            F.max("dark_before_s").alias("dark_before_s"),
        )
        .drop("session")
    )


def _diff_sessions(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the new or changed sessions in ``merged``, plus a tombstone for each stored key it no longer contains."""
    keys = ["mmsi", "ended_at"]
    values = "struct(started_at, n_fixes, dark_before_s)"
    joined = stored.selectExpr(*keys, f"{values} AS old").join(
        merged.selectExpr(*keys, f"{values} AS new"), keys, "full"
    )
    return joined.filter("NOT old <=> new").select(*keys, "new.*")


LATEST_POSITIONS = TableLayout(
    "latest_positions",
    "mmsi bigint, position_id bigint, polled_at timestamp, lat double, lon double, speed_kn double, "
    "course_deg double, ship_name string, first_seen_at timestamp, "
    "ship_name_as_of struct<polled_at timestamp, position_id bigint>",
    merge=_get_latest_fix_per_ship,
)
REJECTED_POSITIONS = TableLayout(
    "rejected_positions", f"{SCHEMAS['map_positions']}, reason string"
)
SESSIONS = TableLayout(
    "sessions",
    "mmsi bigint, started_at timestamp, ended_at timestamp, n_fixes bigint, dark_before_s bigint, revision bigint",
    day=utc_date_sql("ended_at"),
    merge=partial(latest_row, keys=["mmsi", "ended_at"], order=["revision"]),
    tombstone="n_fixes IS NULL",
)

_SEEN_FIXES = TableLayout(
    "heard_fixes",
    "mmsi bigint, polled_at timestamp, position_id bigint",
    day=utc_date_sql("polled_at"),
)


def track_latest_positions(
    positions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each ship's latest fix and name into ``LATEST_POSITIONS``; invalid rows go to ``REJECTED_POSITIONS``."""
    spark = positions.sparkSession
    latest = LATEST_POSITIONS.open(spark, output_dir)
    rejected = REJECTED_POSITIONS.open(spark, output_dir)
    derived_cols = {
        "ship_name": null_if_empty(trim_whitespace("ship_name")),
        "first_seen_at": col("polled_at"),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fixes = add_as_of_columns(
            filter_valid_positions(batch).withColumns(derived_cols),
            ["ship_name"],
            TRACK_ORDER,
        )
        run_concurrently(
            spark,
            lambda: rejected.append(filter_rejected_positions(batch), batch_id),
            lambda: latest.upsert(fixes, batch_id),
        )

    return start_job(positions, process_batch, output_dir, interval)


def track_signal_sessions(
    positions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each ship's fixes into ``SESSIONS``, splitting on gaps longer than ``MAX_SESSION_GAP``.

    New fixes are pre-aggregated into spans too short to contain such a gap, then merged with the stored sessions.
    This lets a late fix extend a session or merge two without sorting a ship's full history. Sessions are
    partitioned by end date, and a batch reads only its own days and each ship's nearest indexed days.
    """
    spark = positions.sparkSession
    sessions, ledger, index = (
        table.open(spark, output_dir) for table in (SESSIONS, _SEEN_FIXES, SHIP_DAYS)
    )

    def process_batch(fixes: DataFrame, batch_id: int) -> None:
        new_fixes, _ = record_and_deduplicate_batch(
            ledger, fixes, "position_id", batch_id
        )
        spans = new_fixes.groupBy(
            "mmsi", time_bucket_index("polled_at", MAX_SESSION_GAP).alias("period")
        ).agg(
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("ended_at"),
            count("*").alias("n_fixes"),
        )
        ships = look_up_days(index, spans.withColumn("day", to_utc_date("ended_at")))
        with cached(spans), cached(
            ships.withColumn("near", concat("new_days", "neighbours"))
        ) as ships:
            stored = read_ship_days(sessions, ships, "near")
            merged = _merge_spans(stored.unionByName(spans, allowMissingColumns=True))
            with cached(_diff_sessions(stored, merged)) as changes:
                sessions.upsert(changes.withColumn("revision", lit(batch_id)), batch_id)
            # Derive the index from the stored sessions so it recovers if the job stops between the two upserts.
            end_days = (
                read_ship_days(sessions, ships, "near")
                .groupBy("mmsi")
                .agg(collect_set("day").alias("ends"))
            )
            upsert_ship_days(
                index,
                ships.join(end_days, "mmsi"),
                "array_union(array_except(days, near), ends)",
                batch_id,
            )

    return start_job(
        filter_valid_positions(positions).select("mmsi", *TRACK_ORDER),
        process_batch,
        output_dir,
        interval,
    )
