"""Catalog of streaming jobs by name, with each job's input feeds and output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hullmark.sources.stored_table import TableLayout
from hullmark.sources.tables import read_table
from hullmark.streaming import registry, reports, ships, zones


class StreamingJob(NamedTuple):
    """A job definition. ``function`` takes the ``feeds`` as streams, followed by the ``lookups`` as static tables."""

    function: Callable[..., StreamingQuery]
    result: TableLayout
    feeds: Sequence[str]
    lookups: Sequence[str] = ()

    def start(
        self,
        streams: Sequence[DataFrame],
        data_dir: str,
        output_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        lookups = (
            read_table(streams[0].sparkSession, data_dir, name) for name in self.lookups
        )
        return self.function(*streams, *lookups, output_dir, interval)


JOBS = {
    "zone-sightings": StreamingJob(
        zones.record_sightings, zones.SIGHTINGS, ["map_responses"], ["port_zones"]
    ),
    "hourly-counts": StreamingJob(
        zones.count_hourly_traffic,
        zones.HOURLY_COUNTS,
        ["map_positions"],
        ["port_zones"],
    ),
    "zone-crossings": StreamingJob(
        zones.detect_crossings, zones.CROSSINGS, ["map_positions"], ["port_zones"]
    ),
    "latest-positions": StreamingJob(
        ships.track_latest_positions, ships.LATEST_POSITIONS, ["map_positions"]
    ),
    "signal-sessions": StreamingJob(
        ships.track_signal_sessions, ships.SESSIONS, ["map_positions"]
    ),
    "distinct-reports": StreamingJob(
        reports.deduplicate_reports, reports.REPORTS, ["vessel_reports"]
    ),
    "located-reports": StreamingJob(
        reports.locate_reports,
        reports.LOCATED_REPORTS,
        ["vessel_reports", "map_positions"],
    ),
    "live-registry": StreamingJob(
        registry.maintain_registry, registry.LIVE_REGISTRY, ["listing_pages"]
    ),
}
