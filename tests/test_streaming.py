"""Tests for the streaming jobs with out-of-order input and crashes injected at table commits."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hullmark.operators.zones import join_positions_to_zones
from hullmark.plans import live, live_sql
from hullmark.session import materialize
from hullmark.sources import files, stored_table
from hullmark.sources.pages import quarantine_pages
from hullmark.sources.positions import (
    decode_response_lines,
    load_map_positions,
    filter_rejected_lines,
    filter_rejected_positions,
)
from hullmark.sources.reports import validate_reports
from hullmark.sources.tables import read_table, table_path
from hullmark.streaming import registry, reports, ships, zones
from hullmark.streaming.catalog import JOBS
from hullmark.streaming.feeds import read_feed, replay_table, start_job
from hullmark.streaming.ship_days import SHIP_DAYS
from tests import brute_force
from tests.handmade import (
    ZONES,
    make_arrow_table,
    timestamp_at,
    make_fix,
    report,
    write_tables,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)


class CrashRecoveryHarness:
    """Run a job on randomly ordered batches of edge-case data, crashing once before each commit of the second batch."""

    def __init__(self, spark, data_dir, folder, monkeypatch):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self._is_fragile = False
        self._crashed_at = set()
        self._publish = files.publish
        monkeypatch.setattr(files, "publish", self._publish_on_second_try)

    def _publish_on_second_try(self, spark, staging_path, path):
        if (
            self._is_fragile
            and path.startswith(str(self.folder))
            and path not in self._crashed_at
        ):
            self._crashed_at.add(path)
            raise OSError("made-up crash")
        self._publish(spark, staging_path, path)

    def raw(self, name):
        return read_table(self.spark, self.data_dir, name)

    def run(self, job, n_batches=3):
        for batch_no in range(n_batches):
            for name in job.feeds:
                table = pq.read_table(table_path(self.data_dir, name))
                row_order = random.Random(name).sample(range(len(table)), len(table))
                (self.folder / name).mkdir(exist_ok=True)
                pq.write_table(
                    table.take(row_order[batch_no::n_batches]),
                    self.folder / name / f"{batch_no}.parquet",
                )
            self._is_fragile = batch_no == 1
            while not self._drains(job):
                pass
        assert self._crashed_at
        return self

    def _drains(self, job):
        streams = [
            read_feed(self.spark, str(self.folder / name), name) for name in job.feeds
        ]
        try:
            job.start(
                streams, self.data_dir, str(self.folder / "out")
            ).awaitTermination()
        except StreamingQueryException as error:
            assert "made-up crash" in str(error)
            return False
        return True

    def table(self, layout):
        return layout.open(self.spark, str(self.folder / "out")).read()

    def assert_holds(self, layout, expected):
        expected_rows = (
            run_sql(expected, self.data_dir).to_pylist()
            if isinstance(expected, str)
            else list(expected)
        )
        assert_same_rows(
            collect_rows(self.table(layout).select(*expected_rows[0])), expected_rows
        )


@pytest.fixture(scope="module")
def ordeals(spark, awkward_dir, tmp_path_factory):
    """Run all jobs concurrently through the crash recovery harness and return futures keyed by job name.

    Delta writes and frequent compaction are forced so that crashes cover those code paths too.
    """
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        len(JOBS)
    ) as pool:
        monkeypatch.setattr(stored_table, "MAX_REWRITE_BYTES", -1)
        monkeypatch.setattr(stored_table, "MAX_DELTAS", 1)
        harnesses = {
            name: CrashRecoveryHarness(
                spark, awkward_dir, tmp_path_factory.mktemp(name), monkeypatch
            )
            for name in JOBS
        }
        return {
            name: pool.submit(harness.run, JOBS[name])
            for name, harness in harnesses.items()
        }


def test_sightings(ordeals):
    harness = ordeals["zone-sightings"].result()
    harness.assert_holds(zones.SIGHTINGS, live_sql.ZONE_SIGHTINGS)
    harness.assert_holds(
        zones.REJECTED_LINES,
        collect_rows(
            filter_rejected_lines(decode_response_lines(harness.raw("map_responses")))
        ),
    )


def test_hourly_counts(ordeals):
    harness = ordeals["hourly-counts"].result()
    harness.assert_holds(zones.HOURLY_COUNTS, live_sql.ZONE_HOURLY_COUNTS)


def test_crossings(ordeals):
    harness = ordeals["zone-crossings"].result()
    harness.assert_holds(zones.CROSSINGS, live_sql.ZONE_CROSSINGS)


def test_latest_positions(ordeals):
    harness = ordeals["latest-positions"].result()
    harness.assert_holds(ships.LATEST_POSITIONS, live_sql.LATEST_POSITIONS)
    harness.assert_holds(
        ships.REJECTED_POSITIONS,
        collect_rows(filter_rejected_positions(harness.raw("map_positions"))),
    )


def test_signal_sessions(ordeals):
    harness = ordeals["signal-sessions"].result()
    harness.assert_holds(ships.SESSIONS, live_sql.SIGNAL_SESSIONS)


def test_report_deduplication(ordeals):
    harness = ordeals["distinct-reports"].result()
    harness.assert_holds(reports.REPORTS, live_sql.DEDUPLICATED_REPORTS)
    rejected_df = (
        validate_reports(harness.raw("vessel_reports"))
        .filter("reason IS NOT NULL")
        .drop("reported_at")
    )
    harness.assert_holds(reports.REJECTED_REPORTS, collect_rows(rejected_df))


def test_located_reports(ordeals):
    harness = ordeals["located-reports"].result()
    harness.assert_holds(reports.LOCATED_REPORTS, live_sql.LOCATED_REPORTS)


def test_live_registry(ordeals):
    harness = ordeals["live-registry"].result()
    harness.assert_holds(
        registry.LIVE_REGISTRY, brute_force.stream_registry_upserts(harness.data_dir)
    )
    harness.assert_holds(
        registry.REJECTED_PAGES,
        collect_rows(quarantine_pages(harness.raw("listing_pages"), "listing")),
    )


@pytest.mark.parametrize(
    "name, sql",
    [
        ("zone-crossings", live_sql.ZONE_CROSSINGS),
        ("hourly-counts", live_sql.ZONE_HOURLY_COUNTS),
        ("signal-sessions", live_sql.SIGNAL_SESSIONS),
    ],
    ids=["crossings", "counts", "sessions"],
)
def test_late_data_accesses_only_its_own_and_adjacent_partitions(
    spark, tmp_path, monkeypatch, name, sql
):
    coords = {9: (4.5, -2.5), 20: (40, 40)}
    fixes = [
        make_fix(hours, 5, hours, *coords[hours % 24])
        for hours in range(61 * 24)
        if hours % 24 in coords
    ]
    data_dir = write_tables(tmp_path, port_zones=ZONES, map_positions=fixes)
    job = JOBS[name]
    out_dir = tmp_path / "out"
    (tmp_path / "inbox").mkdir()

    def ingest_batch(batch_no, rows):
        pq.write_table(
            make_arrow_table("map_positions", rows),
            tmp_path / f"inbox/{batch_no}.parquet",
        )
        job.start(
            [read_feed(spark, str(tmp_path / "inbox"), "map_positions")],
            data_dir,
            str(out_dir),
        ).awaitTermination()

    ingest_batch(0, fixes[:60] + fixes[62:])
    initial_partitions = set(out_dir.rglob("date=*"))
    read_days = set()
    original_scan = stored_table.StoredTable._scan

    def recording_scan(table, folders, days=None):
        read_days.update(
            day
            for folder in folders
            for day in folder.days
            if table.layout is not SHIP_DAYS
        )
        return original_scan(table, folders, days)

    with monkeypatch.context() as patch:
        patch.setattr(stored_table.StoredTable, "_scan", recording_scan)
        ingest_batch(1, fixes[60:62])
    written_days = {
        folder.name.removeprefix("date=")
        for folder in set(out_dir.rglob("date=*")) - initial_partitions
    }
    assert written_days and written_days | read_days <= {
        str(timestamp_at(24 * day).date()) for day in (29, 30, 31)
    }
    assert_matches_sql(
        job.result.open(spark, str(out_dir)).read().drop("revision").toArrow(),
        sql,
        data_dir,
    )


def test_out_of_order_fixes_merge_into_multi_day_sessions(spark, tmp_path):
    rng = random.Random(5)
    gap_hours = [0, 5, 11, 12, 12, 12, 13, 30]
    events = [
        (mmsi, hours)
        for mmsi in range(150)
        for hours in accumulate(rng.choices(gap_hours, k=12))
    ]
    fixes = [
        make_fix(i, *event, 0, 0, late_hours=rng.randrange(10**5))
        for i, event in enumerate(events)
    ]
    data_dir = write_tables(tmp_path, map_positions=fixes)
    out_dir = str(tmp_path / "out")
    ships.track_signal_sessions(
        replay_table(spark, data_dir, "map_positions", n_batches=4), out_dir
    ).awaitTermination()
    sessions_df = ships.SESSIONS.open(spark, out_dir).read().drop("revision")
    assert_matches_sql(sessions_df.toArrow(), live_sql.SIGNAL_SESSIONS, data_dir)


def test_decoding_and_zone_join_support_streaming_input(spark, awkward_dir):
    responses_df, zones_df = (
        read_table(spark, awkward_dir, name) for name in ("map_responses", "port_zones")
    )
    stream_df = spark.readStream.schema(responses_df.schema).parquet(
        awkward_dir, pathGlobFilter="map_responses*"
    )
    sightings_df = join_positions_to_zones(load_map_positions(stream_df), zones_df)
    sightings_df.writeStream.format("memory").queryName("sightings").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert collect_sorted_tuples(spark.table("sightings")) == collect_sorted_tuples(
        join_positions_to_zones(load_map_positions(responses_df), zones_df)
    )


def test_locate_reports_handles_subsecond_fix_intervals(spark, tmp_path):
    rng = random.Random(9)
    seconds = [0, 0.25, 0.5, 0.75, 1, 1.5, 3599.5, 3600, 3600.25, 3601, 7200, 7200.5]
    data_dir = write_tables(
        tmp_path,
        map_positions=[
            make_fix(
                i,
                i % 60,
                rng.choice(seconds) / 3600,
                i / 10,
                0,
                late_hours=rng.randrange(9),
            )
            for i in range(240)
        ],
        vessel_reports=[
            report(
                i,
                i % 60,
                rng.choice([0, 1, 2, 3600, 3601, 10800]) / 3600,
                late_hours=rng.randrange(9),
            )
            for i in range(300)
        ],
    )
    assert_matches_sql(
        live.stream_locate_reports(spark, data_dir).toArrow(),
        live_sql.LOCATED_REPORTS,
        data_dir,
    )


@pytest.mark.parametrize("n_files", [1, 7])
def test_backfill_processes_each_row_once_across_batches(
    spark, awkward_dir, tmp_path, n_files
):
    positions_df = read_table(spark, awkward_dir, "map_positions")
    positions_df.repartition(n_files).write.parquet(
        table_path(tmp_path, "map_positions")
    )
    batches = []
    stream_df = replay_table(spark, str(tmp_path), "map_positions")
    start_job(
        stream_df, lambda df, _: batches.append(collect_rows(df)), str(tmp_path / "out")
    ).awaitTermination()
    assert len(batches) >= 3
    assert_same_rows(
        [row for batch in batches for row in batch], collect_rows(positions_df)
    )


def test_micro_batch_deletes_only_its_own_intermediate_tables(
    spark, awkward_dir, tmp_path
):
    batch_files, other_job_files = [], []

    def apply_batch(batch_df, batch_id):
        batch_files.extend(materialize(batch_df).inputFiles())
        other_job_files.extend(materialize(spark.range(1)).inputFiles())

    start_job(
        replay_table(spark, awkward_dir, "map_positions"), apply_batch, str(tmp_path)
    ).awaitTermination()
    assert {files.exists(spark, path) for path in batch_files} == {False}
    assert {files.exists(spark, path) for path in other_job_files} == {True}
