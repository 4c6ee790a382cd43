"""Tests for the market and identity reports using synthetic voyage data and hand-calculated expected results."""

from datetime import date

import pytest

from hullmark.operators.zones import MAP_PATH
from hullmark.plans import fleet, tankers, tracking
from hullmark.plans.settings import MAP_URL
from hullmark.sources.positions import DEFAULT_MMSI
from tests.handmade import timestamp_at, make_fix, report, write_tables
from tests.helpers import collect_sorted_tuples

MILES_PER_DEGREE = 60.0405
CARGO_T = 80_000
BARRELS = CARGO_T / 0.85 * 6.28981


@pytest.fixture(scope="module")
def voyage_dir(tmp_path_factory):
    """Write tables for a tanker that loads in West, sails along the equator and discharges in East.

    The tanker then departs and loads again during a dark period (a gap in AIS positions).
    """
    track = [
        (0, 0, 0),
        (6, 0, 0),
        (12, 1, 100),
        (18, 2, 0),
        (23, 2, 0),
        (29, 3, 100),
        (77, 3.5, 100),
    ]
    draughts = [(0, 8), (6, 15), (23, 8), (29, 8), (78, 15)]
    report_fields = {"imo": "7", "dest": " east", "etastamp": "Dec 26, 16:00"}
    return write_tables(
        tmp_path_factory.mktemp("voyage"),
        port_zones=[("West", -0.1, -0.1, 0.1, 0.1), ("East", 1.9, -0.1, 2.1, 0.1)],
        map_positions=[
            make_fix(hours, 5, hours, 0, lon, speed) for hours, lon, speed in track
        ],
        vessel_reports=[
            report(hours, 5, hours, draught=draught, **report_fields)
            for hours, draught in draughts
        ],
        details_raw=[
            {
                "row_seq": 1,
                "imo": "7",
                "ship_type": "Oil",
                "deadweight": "100000 t",
                "draught": "16 m",
            }
        ],
    )


def test_trade_route_links_load_and_discharge_zones(spark, voyage_dir):
    (route,) = collect_sorted_tuples(tankers.oil_trade_routes(spark, voyage_dir))
    assert route == pytest.approx(("West", "East", 1, 1, BARRELS, 17 / 24))


def test_tonne_miles_exclude_ballast_legs_and_drifting(spark, voyage_dir):
    daily_rows = tankers.tanker_tonne_miles(spark, voyage_dir).orderBy("day").collect()
    assert [row[:3] for row in daily_rows] == [
        (date(2023, 12, 26), "laden", 1),
        (date(2023, 12, 27), "ballast", 1),
    ]
    speed = MILES_PER_DEGREE / 6
    assert daily_rows[0][3:] == pytest.approx(
        (2 * MILES_PER_DEGREE, speed, 2 * MILES_PER_DEGREE * CARGO_T)
    )
    assert daily_rows[1][3:] == pytest.approx((MILES_PER_DEGREE, speed, 0))


def test_dark_periods_flag_unobserved_loading(spark, voyage_dir):
    dark_periods_df = tankers.dark_periods(spark, voyage_dir)
    assert collect_sorted_tuples(
        dark_periods_df, "imo", "hours", "before_m", "after_m", "cargo_change"
    ) == [("7", 48, 8, 15, "load")]


def test_oil_on_water_uses_end_of_day_load_state(spark, voyage_dir):
    daily_rows = collect_sorted_tuples(tankers.oil_on_water(spark, voyage_dir))
    assert [row[:3] for row in daily_rows] == [
        (date(2023, 12, 26 + n), 1, n_laden) for n, n_laden in enumerate([0, 0, 0, 1])
    ]
    assert [row[3] for row in daily_rows] == pytest.approx([0, 0, 0, BARRELS])


@pytest.fixture(scope="module")
def handover_dir(tmp_path_factory):
    """Write tables covering an MMSI reassignment and a delayed draught report.

    MMSI 5 is reassigned from laden bulk carrier 6 to tanker 7, which appears in ballast two days later and far away.
    Tanker 8 is observed at a berth in West and reports that it has loaded only after a dark period.
    """
    tracks = [
        (5, 0, 10, 100),
        (5, 6, 11, 100),
        (5, 54, 20, 100),
        (5, 60, 21, 100),
        (9, 1, 0, 0),
        (9, 49, 0.5, 100),
    ]
    reports = [
        (5, 0, "6", 15),
        (5, 6, "6", 15),
        (5, 54, "7", 8),
        (9, 0, "8", 8),
        (9, 50, "8", 15),
    ]
    ship_types = {"6": "Bulk Carrier", "7": "Oil", "8": "Oil"}
    return write_tables(
        tmp_path_factory.mktemp("handover"),
        port_zones=[("West", -0.1, -0.1, 0.1, 0.1)],
        map_positions=[
            make_fix(n, mmsi, hours, 0, lon, speed)
            for n, (mmsi, hours, lon, speed) in enumerate(tracks)
        ],
        vessel_reports=[
            report(n, *event, imo=imo, draught=draught)
            for n, (*event, imo, draught) in enumerate(reports)
        ],
        details_raw=[
            {
                "row_seq": int(imo),
                "imo": imo,
                "ship_type": ship_type,
                "deadweight": "100000 t",
                "draught": "16 m",
            }
            for imo, ship_type in ship_types.items()
        ],
    )


def test_dark_periods_do_not_flag_mmsi_reassignment_or_loading_at_observed_berth(
    spark, handover_dir
):
    dark_periods_df = tankers.dark_periods(spark, handover_dir)
    assert collect_sorted_tuples(
        dark_periods_df, "imo", "before_m", "after_m", "cargo_change"
    ) == [("8", 8, 15, None)]


def test_tonne_miles_exclude_distance_before_mmsi_reassignment(spark, handover_dir):
    distances = collect_sorted_tuples(
        tankers.tanker_tonne_miles(spark, handover_dir),
        "day",
        "load_state",
        "nautical_miles",
    )
    assert distances == [
        (date(2023, 12, 28), "ballast", pytest.approx(MILES_PER_DEGREE))
    ]


def test_mmsi_reassignment_does_not_inflate_anomaly_features(spark, handover_dir):
    ranked_df = tankers.unusual_voyages(spark, handover_dir)
    features = collect_sorted_tuples(
        ranked_df, "imo", "n_fixes", "longest_silence_hours", "unplaced_draught_changes"
    )
    assert features == [("7", 2, 6, 0), ("8", 2, 48, 0)]


def test_eta_accuracy_uses_only_etas_reported_before_arrival(spark, voyage_dir):
    assert collect_sorted_tuples(tankers.eta_accuracy(spark, voyage_dir)) == [
        (0, 2, 2.0, 2.0, 2.0)
    ]


def test_only_valid_polls_of_zone_bounding_box_close_coverage_gaps(spark, tmp_path):
    url = f"{MAP_URL}{MAP_PATH % ('0.00', '0.00', '1.00', '1.00', 9)}"
    inside = "600000\t0\t0\t0\t0\t5\tA\t0\n"
    outside = "600001\t0\t0\t0\t0\t6\tB\t0\n"
    polls = [
        (url, 2, inside * 2 + outside),
        (url, 2, inside),
        (url, 9, "<p>Slow down"),
        (url, 15, inside),
    ]
    responses = [
        (n, poll_url, timestamp_at(hours), text)
        for n, (poll_url, hours, text) in enumerate([*polls, ("other", 30, inside)])
    ]
    data_dir = write_tables(
        tmp_path, port_zones=[("West", 1.0, 0.0, 0.0, 1.0)], map_responses=responses
    )
    assert tracking.zone_poll_coverage(spark, data_dir).orderBy("day").collect() == [
        ("West", date(2023, 12, 26), 4, 3, 5, 1, 13 * 3600),
        ("West", date(2023, 12, 27), 0, 0, 0, 0, 24 * 3600),
    ]


def test_shared_mmsi_is_resolved_by_ship_name(spark, tmp_path):
    fixes = [
        make_fix(n, DEFAULT_MMSI, n, 0, 90 * (n % 2), name=("Ash ", "ELM")[n % 2])
        for n in range(6)
    ]
    data_dir = write_tables(
        tmp_path,
        map_positions=[
            *fixes,
            make_fix(8, DEFAULT_MMSI, 8, 0, 0, name=" "),
            make_fix(9, 5, 0, 0, 0, name="OAK"),
        ],
        vessel_reports=[
            report(1, DEFAULT_MMSI, 0, imo="7", name="ash"),
            report(2, 5, 0, imo="8", name="ELM"),
        ],
    )
    ships_df = tankers.shared_radio_ships(spark, data_dir)
    assert collect_sorted_tuples(
        ships_df, "ship_name", "n_fixes", "n_jumps", "imo"
    ) == [("ASH", 3, 0, "7"), ("ELM", 3, 0, None)]


def test_flag_changes_ignore_blanks_and_case_differences(spark, tmp_path):
    history = [
        ("Velmora", "ASH"),
        ("VELMORA ", "ASH"),
        ("", "ELM"),
        ("Tezmark", "ELM"),
        ("Velmora", "elm"),
    ]
    records = [
        {"row_seq": n, "imo": "7", "flag": flag, "ship_name": name}
        for n, (flag, name) in enumerate(history)
    ]
    changes_df = fleet.flag_changes(spark, write_tables(tmp_path, details_raw=records))
    assert collect_sorted_tuples(changes_df) == [
        ("TEZMARK", "VELMORA", 1, 1, 0, 0),
        ("VELMORA", "TEZMARK", 1, 1, 1, 0),
    ]
