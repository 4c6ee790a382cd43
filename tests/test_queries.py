"""Compare every query that has an exact result with an independent reference implementation on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hullmark.plans import (
    crawl,
    fleet,
    fleet_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    tankers,
    tankers_sql,
    tracking,
    tracking_sql,
)
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    lower_size_limits,
    normalize_arrow_table,
)

SQL_REFERENCES = {
    fleet.type_registry: fleet_sql.TYPED_REGISTRY,
    fleet.fleet_profile: fleet_sql.FLEET_PROFILE,
    fleet.candidate_snapshots: fleet_sql.CANDIDATES,
    fleet.large_width_profile: fleet_sql.LARGE_WIDTH_PROFILE,
    fleet.tonnage_share: fleet_sql.TONNAGE_SHARE,
    fleet.gt_class_summary: fleet_sql.GT_CLASS_SUMMARY,
    fleet.largest_carriers: fleet_sql.LARGEST_CARRIERS,
    fleet.converged_width_trim: fleet_sql.CONVERGED_WIDTH_TRIM,
    fleet.match_missing_imo: fleet_sql.MISSING_IMO_MATCHES,
    fleet.reconcile_registry_details: fleet_sql.RECONCILIATION,
    fleet.type_details: fleet_sql.TYPED_DETAILS,
    fleet.details_quality_report: fleet_sql.DETAILS_QUALITY,
    fleet.clean_vessel_details: fleet_sql.CLEAN_VESSELS,
    fleet.size_outlier_audit: fleet_sql.SIZE_OUTLIER_AUDIT,
    fleet.upsert_vessel_master: fleet_sql.VESSEL_MASTER,
    fleet.owner_flag_tonnage: fleet_sql.OWNER_FLAG_TONNAGE,
    fleet.flag_changes: fleet_sql.FLAG_CHANGES,
    fleet.fleet_deliveries: fleet_sql.FLEET_DELIVERIES,
    fleet.vessel_barrel_capacity: fleet_sql.BARREL_CAPACITY,
    fleet.fleet_capacity_by_grade: fleet_sql.CAPACITY_BY_GRADE,
    tracking.zone_requests: tracking_sql.ZONE_REQUESTS,
    tracking.load_map_positions: tracking_sql.MAP_POSITIONS,
    tracking.zone_poll_coverage: tracking_sql.ZONE_POLL_COVERAGE,
    tracking.zone_snapshot: tracking_sql.ZONE_SNAPSHOT,
    tracking.merge_position_archive: tracking_sql.POSITION_HISTORY,
    tracking.positions_in_zones: tracking_sql.POSITIONS_IN_ZONES,
    tracking.nearest_zone: tracking_sql.NEAREST_ZONE,
    tracking.zone_daily_traffic: tracking_sql.ZONE_DAILY_TRAFFIC,
    tracking.zone_visits: tracking_sql.ZONE_VISITS,
    tracking.zone_congestion: tracking_sql.ZONE_CONGESTION,
    tracking.zone_legs: tracking_sql.ZONE_LEGS,
    tracking.fastest_zone_routes: tracking_sql.FASTEST_ROUTES,
    tracking.ship_encounters: tracking_sql.SHIP_ENCOUNTERS,
    tracking.daily_distance: tracking_sql.DAILY_DISTANCE,
    tracking.position_jumps: tracking_sql.POSITION_JUMPS,
    tracking.noon_positions: tracking_sql.NOON_POSITIONS,
    tracking.traffic_density_grid: tracking_sql.TRAFFIC_DENSITY,
    tracking.anchorage_clusters: tracking_sql.ANCHORAGE_CLUSTERS,
    tracking.frequent_transmitters: tracking_sql.FREQUENT_TRANSMITTERS,
    tankers.load_vessel_reports: tankers_sql.TYPED_REPORTS,
    tankers.positions_with_report: tankers_sql.POSITIONS_WITH_REPORT,
    tankers.expected_arrivals: tankers_sql.EXPECTED_ARRIVALS,
    tankers.eta_accuracy: tankers_sql.ETA_ACCURACY,
    tankers.shared_radio_ships: tankers_sql.SHARED_MMSI_SHIPS,
    tankers.vessel_identity_groups: tankers_sql.IDENTITY_GROUPS,
    tankers.radio_id_history: tankers_sql.MMSI_HISTORY,
    tankers.draught_changes: tankers_sql.DRAUGHT_CHANGES,
    tankers.tanker_directory: tankers_sql.TANKER_DIRECTORY,
    tankers.tanker_capacity_in_zones: tankers_sql.TANKER_CAPACITY_IN_ZONES,
    tankers.zone_oil_flows: tankers_sql.ZONE_OIL_FLOWS,
    tankers.oil_trade_routes: tankers_sql.OIL_TRADE_ROUTES,
    tankers.oil_on_water: tankers_sql.OIL_ON_WATER,
    tankers.tanker_tonne_miles: tankers_sql.TANKER_TONNE_MILES,
    tankers.dark_periods: tankers_sql.DARK_PERIODS,
    tankers.floating_storage: tankers_sql.FLOATING_STORAGE,
    live.stream_zone_sightings: live_sql.ZONE_SIGHTINGS,
    live.stream_zone_hourly_counts: live_sql.ZONE_HOURLY_COUNTS,
    live.stream_zone_crossings: live_sql.ZONE_CROSSINGS,
    live.stream_latest_positions: live_sql.LATEST_POSITIONS,
    live.stream_signal_sessions: live_sql.SIGNAL_SESSIONS,
    live.stream_report_dedup: live_sql.DEDUPLICATED_REPORTS,
    live.stream_locate_reports: live_sql.LOCATED_REPORTS,
    learning.deadweight_regression: learning_sql.DEADWEIGHT_REGRESSION,
}

PYTHON_REFERENCES = {
    crawl.vessel_type_catalog: brute_force.vessel_type_catalog,
    crawl.extract_listing_rows: brute_force.extract_listing_rows,
    crawl.listing_pagination: brute_force.listing_pagination,
    crawl.listing_fetch_backlog: brute_force.listing_fetch_backlog,
    crawl.listing_changes: brute_force.listing_changes,
    crawl.build_registry: brute_force.build_registry,
    crawl.refresh_registry_types: brute_force.refresh_registry_types,
    crawl.export_listing_files: brute_force.export_listing_files,
    crawl.extract_ais_params: brute_force.extract_ais_params,
    crawl.extract_master_params: brute_force.extract_master_params,
    crawl.extract_last_report: brute_force.extract_last_report,
    crawl.detail_page_attributes: brute_force.detail_page_attributes,
    crawl.detail_attribute_history: brute_force.detail_attribute_history,
    crawl.page_label_census: brute_force.page_label_census,
    crawl.detail_fetch_backlog: brute_force.detail_fetch_backlog,
    crawl.build_details: brute_force.build_details,
    crawl.build_details_head: brute_force.build_details_head,
    crawl.clean_enriched_details: brute_force.clean_enriched_details,
    crawl.resume_build_details: brute_force.resume_build_details,
    crawl.rebuild_fleet_database: brute_force.rebuild_fleet_database,
    crawl.quarantine_pages: brute_force.quarantine_pages,
    crawl.compact_page_store: brute_force.compact_page_store,
    crawl.read_vessel_csv: brute_force.read_vessel_csv,
    crawl.conform_registry: brute_force.conform_registry,
    live.stream_registry_upserts: brute_force.stream_registry_upserts,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Run the selected queries concurrently, yielding the data directory and a future for each query."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    queries = [
        params["query"] for params in selected_params if params["runs"] == request.param
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(5) as pool:
        if request.param == "awkward":
            lower_size_limits(monkeypatch)
        yield data_dir, {
            query: pool.submit(lambda fn=query: fn(spark, data_dir).toArrow())
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_sql_reference(runs, query):
    data_dir, futures = runs
    assert_matches_sql(futures[query].result(), SQL_REFERENCES[query], data_dir)


@pytest.mark.parametrize("query", PYTHON_REFERENCES)
def test_query_matches_python_reference(runs, query):
    data_dir, futures = runs
    assert_same_rows(
        normalize_arrow_table(futures[query].result()).to_pylist(),
        list(PYTHON_REFERENCES[query](data_dir)),
    )
