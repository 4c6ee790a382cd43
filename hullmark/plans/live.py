"""Streaming job backfills from stored tables. Each returns the job's output table once all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hullmark.session import new_scratch_path
from hullmark.streaming.catalog import JOBS
from hullmark.streaming.feeds import replay_table


def _run_backfill(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = JOBS[name]
    output_dir = new_scratch_path(spark, name)
    job.start(
        [replay_table(spark, data_dir, table) for table in job.feeds],
        data_dir,
        output_dir,
    ).awaitTermination()
    return job.result.open(spark, output_dir).read()


def stream_zone_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ship sighting in the map responses that falls inside a zone.

    Responses are decoded as they arrive, and each record is appended once for every zone that contains it.
    """
    return _run_backfill(spark, data_dir, "zone-sightings")


def stream_zone_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic counts per zone.

    One row per zone and hour. Late-arriving fixes update previously written hours, and duplicates are ignored.
    """
    return _run_backfill(spark, data_dir, "hourly-counts")


def stream_zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone entry and exit events.

    Per ship and zone, events alternate and start with ``enter``. A late fix may add events or retract earlier ones.
    """
    return _run_backfill(spark, data_dir, "zone-crossings").drop("revision")


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each ship.

    One row per MMSI, with its last known name. A late or duplicate row never overwrites a newer one.
    """
    return _run_backfill(spark, data_dir, "latest-positions").drop("ship_name_as_of")


def stream_signal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ship's fixes and compute the signal gap before each session.

    A gap of more than twelve hours ends a session. A late fix may merge two sessions.
    """
    return _run_backfill(spark, data_dir, "signal-sessions").drop("revision")


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ship reports, keeping the latest version of each.

    The deduplication key is MMSI, IMO and report time. Versions are ordered by the time they were received.
    """
    return _run_backfill(spark, data_dir, "distinct-reports").drop("received_at")


def stream_locate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ship report to the position fix nearest in time.

    Reports carry no coordinates. A report with no fix within an hour keeps a null position until such a fix arrives.
    """
    return _run_backfill(spark, data_dir, "located-reports").drop("gap_micros")


def stream_registry_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all stored listing pages into a registry with one row per IMO.

    Each column holds the ship's last listed value, so the registry can be used while the crawler is still running.
    """
    registry = _run_backfill(spark, data_dir, "live-registry")
    return registry.select(
        *(col for col in registry.columns if not col.endswith("_as_of"))
    )
