"""Queries over ship reports, including joins with positions and the vessel database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hullmark.jobs.tracking import store_reports
from hullmark.models import anomalies
from hullmark.operators import declarations, identity, market, oil, tenures, voyages
from hullmark.session import materialize, new_scratch_path
from hullmark.sources.tables import read_table, read_tables


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return declarations.get_draught_reports(
        read_table(spark, data_dir, "vessel_reports")
    )


def _load_reports_and_directory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the reports and the tanker directory, materialized so that payloads are parsed only once."""
    reports = materialize(_load_reports(spark, data_dir), "reports")
    return reports, materialize(
        oil.build_tanker_directory(reports, read_table(spark, data_dir, "details_raw")),
        "directory",
    )


def _load_tanker_tracks(spark: SparkSession, data_dir: str) -> oil.TankerTracks:
    positions, details = read_tables(spark, data_dir, "map_positions", "details_raw")
    return oil.build_tanker_tracks(
        positions, materialize(_load_reports(spark, data_dir), "reports"), details
    )


def load_vessel_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON ship reports into a typed table.

    One row per report. An unparseable value nulls only its own column; a payload that is not a JSON object is
    quarantined.
    """
    return store_reports(
        read_table(spark, data_dir, "vessel_reports"),
        new_scratch_path(spark, "reports"),
    )


def positions_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each position fix to its ship's latest report.

    Positions carry no IMO, destination or draught. These all come from a single report, and ``age_s`` is the age of
    that report at the time of the fix.
    """
    return declarations.join_latest_report(
        *read_tables(spark, data_dir, "map_positions", "vessel_reports")
    )


def expected_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List expected arrivals from the ships' declared destinations and ETAs.

    One row per MMSI whose latest report has a destination, with the zone matched by name and the ETA's year inferred.
    """
    return declarations.expected_arrivals(
        *read_tables(spark, data_dir, "vessel_reports", "port_zones")
    )


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error between declared ETAs and actual arrival times.

    One row per whole day of lead time, with percentiles of hours late. This shows how reliable expected arrivals are.
    """
    raw_reports, positions, zones = read_tables(
        spark, data_dir, "vessel_reports", "map_positions", "port_zones"
    )
    return declarations.eta_accuracy(
        raw_reports, voyages.sessionize_zone_visits(positions, zones), zones
    )


def shared_radio_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve shared MMSIs into individual ships.

    One row per MMSI and ship name, with its IMO, so that positions sent under a factory-default MMSI need not be
    dropped.
    """
    return identity.resolve_shared_mmsi_ships(
        *read_tables(spark, data_dir, "map_positions", "vessel_reports")
    )


def vessel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ships into connected components linked by shared, changed or reassigned MMSIs.

    One row per reported (IMO, MMSI) pair. In a group with more than one IMO, an MMSI alone does not uniquely identify
    a ship.
    """
    return identity.build_vessel_identity_groups(
        read_table(spark, data_dir, "vessel_reports")
    )


def radio_id_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of which ship held each MMSI, with a fix count per tenure.

    One row per MMSI and run of consecutive reports with the same IMO. Fixes between two tenures count towards neither.
    """
    reports = materialize(_load_reports(spark, data_dir), "reports")
    return tenures.build_mmsi_history(
        reports, read_table(spark, data_dir, "map_positions")
    )


def draught_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect load and discharge events from changes in reported draught.

    One row per report whose draught differs by at least a metre from the previous report for the same IMO.
    """
    return declarations.detect_draught_changes(
        materialize(_load_reports(spark, data_dir), "reports")
    )


def tanker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of oil carrier MMSIs, with each ship's capacity in barrels.

    One row per MMSI, matched on its latest reported IMO. Used to join positions to the vessel database.
    """
    return oil.build_tanker_directory(
        _load_reports(spark, data_dir), read_table(spark, data_dir, "details_raw")
    )


def tanker_capacity_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily count and capacity of oil carriers in each zone.

    One row per zone and day. Each tanker is counted once, regardless of how many fixes or MMSIs it has there.
    """
    positions, zones = read_tables(spark, data_dir, "map_positions", "port_zones")
    return oil.aggregate_tanker_capacity_by_zone(
        positions, zones, materialize(tanker_directory(spark, data_dir), "directory")
    )


def zone_oil_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate barrels loaded and discharged per zone and week.

    Each draught change counts as a full cargo and is attributed to the zone where the tanker last stopped, or to
    ``(unknown)``.
    """
    positions, zones = read_tables(spark, data_dir, "map_positions", "port_zones")
    return market.aggregate_zone_oil_flows(
        oil.detect_cargo_operations(
            *_load_reports_and_directory(spark, data_dir), positions, zones
        )
    )


def oil_trade_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cargoes and barrels for each pair of load and discharge zones.

    Each discharge is paired with the same ship's immediately preceding load, linking exporters to importers.
    """
    positions, zones = read_tables(spark, data_dir, "map_positions", "port_zones")
    return market.aggregate_oil_trade_routes(
        oil.detect_cargo_operations(
            *_load_reports_and_directory(spark, data_dir), positions, zones
        )
    )


def oil_on_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily number of laden tankers and the barrels they carry.

    Oil at sea is inventory that no terminal reports. A ship counts as laden at 75% or more of its design draught.
    """
    reports = materialize(_load_reports(spark, data_dir), "reports")
    return market.compute_oil_on_water(
        reports, read_table(spark, data_dir, "details_raw")
    )


def tanker_tonne_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance, speed and tonne-miles for laden and ballast tankers.

    Tonne-miles measure tanker demand, and ballast speed indicates how keen owners are to take the next
    cargo.
    """
    return market.compute_tanker_tonne_miles(_load_tanker_tracks(spark, data_dir))


def dark_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tanker signal gaps longer than a day and flag cargo changes during them.

    One row per gap, excluding gaps that span an MMSI reassignment. A draught change with no berth sighting between
    the reports before and after the gap indicates an unobserved cargo transfer.
    """
    return oil.detect_dark_periods(
        _load_tanker_tracks(spark, data_dir), read_table(spark, data_dir, "port_zones")
    )


def floating_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect oil carriers that remain stationary offshore for several days.

    One row per run of at least five consecutive idle days outside all zones. A ``draught_ratio`` near 1 means that
    the ship is fully laden, and so is storing oil rather than waiting for a cargo.
    """
    positions, zones = read_tables(spark, data_dir, "map_positions", "port_zones")
    reports, directory = _load_reports_and_directory(spark, data_dir)
    return oil.floating_storage(
        oil.find_idle_days(oil.filter_tanker_positions(positions, directory), zones),
        reports,
        directory,
    )


def unusual_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tracked tankers by detours, signal gaps, offshore stops, ship-to-ship encounters and draught changes.

    One row per IMO with its features, anomaly score and main contributing factor, so analysts can prioritize review.
    """
    positions, zones = read_tables(spark, data_dir, "map_positions", "port_zones")
    return anomalies.rank_anomalies(
        anomalies.compute_voyage_signals(
            _load_tanker_tracks(spark, data_dir), positions, zones
        )
    )
