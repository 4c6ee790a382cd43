"""Validate approximate queries and ML models against error bounds, exact results and held-out data."""

import bisect
import math
import random
import statistics
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from hullmark.models import deadweight, destinations, segments, size_classes
from hullmark.operators import tracks
from hullmark.plans import (
    common_sql,
    fleet,
    fleet_sql,
    learning,
    tankers,
    tankers_sql,
    tracking,
    tracking_sql,
)
from hullmark.primitives import polyline
from hullmark.sources.tables import read_table, read_tables
from tests.brute_force import group, select_columns
from tests.handmade import ZONES, make_fix, make_df, report, write_tables
from tests.helpers import (
    assert_same_rows,
    lower_size_limits,
    read_raw_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.test_building_blocks import solve_stationary_distribution

APPROXIMATE_QUERIES = (
    tracking.zone_rank,
    tankers.unusual_voyages,
    fleet.approx_fleet_quartiles,
    tracking.approx_zone_ships,
    tracking.simplify_tracks,
    learning.impute_deadweight,
    learning.classify_ship_segment,
    learning.vessel_size_clusters,
    learning.predict_next_zone,
    learning.forecast_zone_traffic,
    learning.resolve_destinations,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize tests over the realistic sample, small edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def rows_from(spark, data_dir, awkward_dir):
    """Run ``APPROXIMATE_QUERIES`` concurrently and return a function that looks up a query's rows.

    Size limits are lowered for the edge-case dataset to exercise the large-input code paths.
    """
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(5) as pool:
        if data_dir == awkward_dir:
            lower_size_limits(monkeypatch)
        futures = {
            query: pool.submit(
                lambda query_fn=query: collect_rows(query_fn(spark, data_dir))
            )
            for query in APPROXIMATE_QUERIES
        }
    return lambda query: futures[query].result()


def sql_rows(sql, data_dir):
    return run_sql(sql, data_dir).to_pylist()


def load_vessels(data_dir):
    return sql_rows(f"WITH {common_sql.VESSELS_CTE} SELECT * FROM vessels", data_dir)


def expected_split(imo):
    return "test" if imo[-1] in "05" else "train"


def test_approximate_quartiles_are_within_rank_error_bound(data_dir, rows_from):
    ships = sql_rows(fleet_sql.TYPED_REGISTRY, data_dir)
    measurements = [
        ((s["ship_type"] or "").strip(), m, s[m])
        for s in ships
        for m in ("gt", "length_m", "width_m")
    ]
    groups = group(
        (entry for entry in measurements if entry[2] is not None),
        lambda entry: entry[:2],
    )
    for row in rows_from(fleet.approx_fleet_quartiles):
        values = sorted(
            entry[2] for entry in groups.pop((row["ship_type"], row["metric"]))
        )
        assert (row["n"], row["min"], row["max"]) == (
            len(values),
            values[0],
            values[-1],
        )
        for col, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = range(
                bisect.bisect_left(values, row[col]) + 1,
                bisect.bisect_right(values, row[col]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )
    assert not groups


def test_approximate_distinct_ship_counts_are_within_tolerance(data_dir, rows_from):
    fixes = sql_rows(tracking_sql.POSITIONS_IN_ZONES, data_dir)
    daily_fixes = dict(
        group(fixes, lambda fix: (fix["zone_name"], fix["polled_at"].date()))
    )
    rows = rows_from(tracking.approx_zone_ships)
    assert {(row["zone_name"], row["day"]): row["n_fixes"] for row in rows} == {
        key: len(f) for key, f in daily_fixes.items()
    }
    for row in rows:
        for col, n_days in (("ships_day", 1), ("ships_7d", 7)):
            keys = [
                (row["zone_name"], row["day"] - timedelta(lag)) for lag in range(n_days)
            ]
            exact_count = len(
                {fix["mmsi"] for key in keys for fix in daily_fixes.get(key, [])}
            )
            assert abs(row[col] - exact_count) <= max(2, 0.05 * exact_count)


def test_zone_scores_match_stationary_distribution(data_dir, rows_from):
    leg_counts = Counter(
        (leg["from_zone"], leg["to_zone"])
        for leg in sql_rows(tracking_sql.VOYAGE_LEGS, data_dir)
    )
    zones = [zone["zone_name"] for zone in read_raw_rows(data_dir, "port_zones")]
    expected = [
        {
            "zone_name": zone,
            "legs_in": sum(leg_counts[other, zone] for other in zones),
            "legs_out": sum(leg_counts[zone, other] for other in zones),
            "score": float(score),
        }
        for zone, score in zip(
            zones,
            solve_stationary_distribution(zones, leg_counts, 0.85) if zones else [],
        )
    ]
    assert_same_rows(rows_from(tracking.zone_rank), expected)


def distance_to_segment(point, start, end):
    (x, y), (dx, dy) = (
        (p["lon"] - start["lon"], p["lat"] - start["lat"]) for p in (point, end)
    )
    projection = (
        min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    )
    return math.hypot(x - projection * dx, y - projection * dy)


def douglas_peucker_count(track):
    n_retained, spans = min(len(track), 2), [track]
    while spans:
        span = spans.pop()
        errors = [distance_to_segment(point, span[0], span[-1]) for point in span]
        if max(errors) > 0.02:
            split_index = errors.index(max(errors))
            n_retained = n_retained + 1
            spans = [*spans, span[: split_index + 1], span[split_index:]]
    return n_retained


def check_track_simplification(simplified_rows, data_dir):
    """Assert the error bound and return the number of fixes retained by the reference Douglas-Peucker algorithm."""
    sql = f"WITH {common_sql.FIXES_CTE} SELECT position_id, mmsi, polled_at, lat, lon FROM fixes ORDER BY 3, 1"
    fixes = sql_rows(sql, data_dir)
    retained_ids = {row["position_id"] for row in simplified_rows}
    assert_same_rows(
        simplified_rows, [fix for fix in fixes if fix["position_id"] in retained_ids]
    )
    daily_tracks = group(
        fixes, lambda fix: (fix["mmsi"], fix["polled_at"].date())
    ).values()
    for track in daily_tracks:
        retained_indices = [
            index
            for index, fix in enumerate(track)
            if fix["position_id"] in retained_ids
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        for start, end in zip(retained_indices, retained_indices[1:]):
            assert all(
                distance_to_segment(fix, track[start], track[end]) <= 0.02 + 1e-12
                for fix in track[start:end]
            )
    return sum(map(douglas_peucker_count, daily_tracks))


def test_simplified_tracks_meet_error_and_size_bounds(data_dir, rows_from):
    simplified_rows = rows_from(tracking.simplify_tracks)
    assert len(simplified_rows) <= 1.25 * check_track_simplification(
        simplified_rows, data_dir
    )


@pytest.mark.parametrize("bend", [0, 5], ids=["straight", "winding"])
def test_track_exceeding_task_limit_retains_no_extra_fixes(
    spark, tmp_path, monkeypatch, bend
):
    monkeypatch.setattr(tracks, "MAX_PIECE_FIXES", 12_000)
    long_track = [
        make_fix(n, 1, n / 1500, bend * math.sin((n / 9000) ** 2), n / 1000)
        for n in range(35_000)
    ]
    data_dir = write_tables(
        tmp_path,
        map_positions=[*long_track, *long_track[::7], make_fix(-1, 2, 0, 0, 0)],
    )
    simplified_rows = collect_rows(tracking.simplify_tracks(spark, data_dir))
    assert len(simplified_rows) == check_track_simplification(
        simplified_rows, data_dir
    ) and (bend or len(simplified_rows) == 3)


@pytest.mark.parametrize(
    "sideways", [0, 0.03, 3], ids=["drifting", "close pair", "two ships"]
)
def test_convex_hull_search_matches_brute_force_point_count(sideways):
    indices = np.arange(900)
    rng = np.random.default_rng(4)
    points = np.cumsum(rng.normal(0.001, 0.003, (900, 2)) @ [1, 1j]) + sideways * (
        1j + indices / 90
    ) * (indices % 2)
    expected = douglas_peucker_count(
        [{"lon": point.real, "lat": point.imag} for point in points.tolist()]
    )
    assert polyline.compute_keep_mask(points, indices == 0, 0.02).sum() == expected


def test_long_zigzag_simplification_avoids_quadratic_runtime():
    indices = np.arange(50_000)
    start_time = time.perf_counter()
    assert polyline.compute_keep_mask(
        indices / 10 + 50j * (indices % 2), indices == 0, 0.02
    ).all()
    assert time.perf_counter() - start_time < 5


def test_deadweight_is_predicted_for_every_ship_with_gross_tonnage(data_dir, rows_from):
    rows = rows_from(learning.impute_deadweight)
    assert all(0 < row.pop("predicted_dwt") < math.inf for row in rows)
    expected = [
        {
            "imo": v["imo"],
            "split": expected_split(v["imo"]) if v["dwt"] else "missing",
            "gt": v["gt"],
            "dwt": v["dwt"],
        }
        for v in load_vessels(data_dir)
        if v["gt"]
    ]
    assert_same_rows(rows, expected)


def test_deadweight_is_accurate_on_test_split_without_leakage(spark, sample_dir):
    details_df = read_table(spark, sample_dir, "details_raw")
    estimates = deadweight.impute_deadweight(details_df)
    errors = [
        abs(row["predicted_dwt"] / row["dwt"] - 1)
        for row in collect_rows(estimates.rows)
        if row["split"] == "test"
    ]
    assert len(errors) >= 100 and statistics.median(errors) <= 0.05
    assert estimates.report.first().median_relative_error == pytest.approx(
        statistics.median(errors), abs=0.002
    )

    corrupted_df = details_df.selectExpr(
        "* EXCEPT (deadweight)",
        r"if(imo RLIKE '[05]\\D*$', '7 t', deadweight) AS deadweight",
    )
    rerun_df = deadweight.impute_deadweight(corrupted_df).rows
    assert collect_sorted_tuples(
        rerun_df, "imo", "predicted_dwt"
    ) == collect_sorted_tuples(estimates.rows, "imo", "predicted_dwt")


def test_models_handle_empty_training_set(spark):
    details_df = make_df(
        spark,
        "details_raw",
        [{"row_seq": 1, "imo": "15", "gross_tonnage": "5 t", "deadweight": "9 t"}],
    )
    assert collect_sorted_tuples(deadweight.impute_deadweight(details_df).rows) == [
        ("15", "test", 5.0, 9.0, None)
    ]
    assert collect_sorted_tuples(segments.classify_ship_segment(details_df).rows) == [
        ("15", "unlabelled", None, "other")
    ]


def test_segment_is_predicted_for_every_ship(data_dir, rows_from):
    ship_types = {}
    for record in sorted(
        read_raw_rows(data_dir, "details_raw"), key=lambda record: record["row_seq"]
    ):
        imo, ship_type = ((record[col] or "").strip() for col in ("imo", "ship_type"))
        ship_types[imo] = (
            ship_types.get(imo)
            if ship_type.lower() in ("", "unknown")
            else ship_type.lower()
        )
    labels = {
        imo: t and ("lng" if "lng" in t else "oil" if "oil" in t else "other")
        for imo, t in ship_types.items()
        if imo
    }
    rows = rows_from(learning.classify_ship_segment)
    assert all(row.pop("predicted") in segments.SEGMENTS for row in rows)
    expected = [
        {
            "imo": imo,
            "split": expected_split(imo) if label else "unlabelled",
            "label": label,
        }
        for imo, label in labels.items()
    ]
    assert_same_rows(rows, expected)


def test_segments_are_accurate_on_test_split(spark, sample_dir):
    counts = collect_sorted_tuples(
        segments.classify_ship_segment(
            read_table(spark, sample_dir, "details_raw")
        ).report
    )
    assert (
        sum(n for label, predicted, n in counts if label == predicted)
        >= 0.88 * sum(n for *_, n in counts)
        > 100
    )


def test_size_clusters_are_compact_converged_and_ordered(data_dir, rows_from):
    rows = rows_from(learning.vessel_size_clusters)
    complete_vessels = [
        v for v in load_vessels(data_dir) if v["dwt"] and v["gt"] and v["draught_m"]
    ]
    assert sorted(row["imo"] for row in rows) == sorted(
        v["imo"] for v in complete_vessels if "Oil" in (v["ship_type"] or "")
    )
    if rows:
        points = np.log([[row["dwt"], row["gt"], row["draught_m"]] for row in rows])
        labels = np.array([row["size_class"] - 1 for row in rows])
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        assert list(centroids[:, 0]) == sorted(centroids[:, 0])
        assert (
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        ).mean() >= 0.98
        assert (
            len(rows) < 100
            or ((points - centroids[labels]) ** 2).sum()
            <= 0.1 * len(rows) * points.var(axis=0).sum()
        )


@pytest.mark.parametrize("sizes", [[7], [7, 9], [7, 8, 9, 10, 10**9]])
def test_low_cardinality_input_yields_one_cluster_per_size(spark, sizes):
    common_fields = {"ship_type": "Oil", "gross_tonnage": "5 t", "draught": "5 m"}
    records = [
        {"row_seq": n, "imo": str(n), "deadweight": f"{size} t", **common_fields}
        for n, size in enumerate(sizes * 30)
    ]
    clustered_df = size_classes.cluster_vessels_by_size(
        make_df(spark, "details_raw", records)
    ).rows
    assert sorted(
        set(collect_sorted_tuples(clustered_df, "size_class", "dwt"))
    ) == list(enumerate(sizes, 1))


def test_next_zone_prediction_matches_or_beats_most_frequent_baseline(
    data_dir, rows_from
):
    legs = sql_rows(tracking_sql.VOYAGE_LEGS, data_dir)
    cutoff = datetime(2024, 1, 1)
    rows = rows_from(learning.predict_next_zone)
    test_legs = [
        tuple(leg.values())[:4] for leg in legs if leg["departed_at"] >= cutoff
    ]
    assert sorted(tuple(row.values())[:4] for row in rows) == sorted(test_legs)
    zones = {zone["zone_name"] for zone in read_raw_rows(data_dir, "port_zones")}
    assert all(row["predicted_zone"] in zones - {row["from_zone"]} for row in rows)

    train_legs = group(
        (leg for leg in legs if leg["arrived_at"] < cutoff),
        lambda leg: leg["from_zone"],
    )
    baseline = {
        zone: min(statistics.multimode(leg["to_zone"] for leg in zone_legs))
        for zone, zone_legs in train_legs.items()
    }
    n_correct = sum(row["predicted_zone"] == row["actual_zone"] for row in rows)
    assert len(rows) < 200 or n_correct >= sum(
        baseline.get(row["from_zone"]) == row["actual_zone"] for row in rows
    )


def test_traffic_forecast_error_is_within_tolerance_of_mean_baseline(
    data_dir, rows_from
):
    traffic = sql_rows(tracking_sql.ZONE_DAILY_TRAFFIC, data_dir)
    counts = Counter(
        {
            (row["zone_name"], (row["day"] - date(2024, 1, 1)).days): row["n_ships"]
            for row in traffic
        }
    )
    expected = [
        {
            "zone_name": zone,
            "day": date(2024, 1, 1 + horizon),
            "actual_ships": counts[zone, horizon],
            "baseline_ships": sum(
                counts[zone, day_offset] for day_offset in range(-14, 0)
            )
            / 14,
        }
        for zone in (row["zone_name"] for row in read_raw_rows(data_dir, "port_zones"))
        for horizon in range(7)
    ]
    rows = rows_from(learning.forecast_zone_traffic)
    errors = {
        col: sum(abs(row[col] - row["actual_ships"]) for row in rows)
        for col in ("forecast_ships", "baseline_ships")
    }
    assert errors["forecast_ships"] <= 1.05 * errors["baseline_ships"]
    assert all(0 <= row.pop("forecast_ships") < math.inf for row in rows)
    assert_same_rows(rows, expected)


def test_destinations_are_learned_from_observed_arrivals(spark, tmp_path):
    zone_coords = {
        "Alder": (-0.5, 1.5),
        "Birch": (4.5, -2.5),
        "Ørsund": (10.5, 10.5),
        "Point": (7, 7),
        "Dateline": (0, 179.5),
    }
    voyages = (
        [("XQ7", "Birch")] * 4
        + [("ald>ørs", "Ørsund")] * 3
        + [("ALDR", "Alder"), ("Unvisited", "Birch")]
    )
    voyages += [("FOR ORDERS", zone) for zone in zone_coords] * 2
    arrival_fixes = [
        make_fix(mmsi, mmsi, 50, *zone_coords[zone])
        for mmsi, (_, zone) in enumerate(voyages)
    ]
    transit_fixes = [
        make_fix(100 + mmsi, mmsi, 20, *zone_coords["Alder"], speed=120)
        for mmsi in range(len(voyages))
    ]
    reports = [
        report(mmsi, mmsi, 10, dest=text) for mmsi, (text, _) in enumerate(voyages)
    ]
    reports += [report(98, 98, 0, dest="birc>point"), report(99, 99, 0, dest="?")]
    data_dir = write_tables(
        tmp_path,
        port_zones=ZONES,
        map_positions=arrival_fixes + transit_fixes,
        vessel_reports=reports,
    )
    assert dict(
        collect_sorted_tuples(
            learning.resolve_destinations(spark, data_dir), "destination", "zone_name"
        )
    ) == {
        "XQ7": "Birch",
        "ALD>ØRS": "Ørsund",
        "ALDR": "Alder",
        "UNVISITED": "Unvisited",
        "BIRC>POINT": "Point",
        "FOR ORDERS": None,
        "?": None,
    }


def test_compound_destinations_resolve_to_final_port(spark, sample_dir):
    estimates = destinations.resolve_destinations(
        *read_tables(spark, sample_dir, "vessel_reports", "map_positions", "port_zones")
    )
    zone_names = {
        zone["zone_name"].upper(): zone["zone_name"]
        for zone in read_raw_rows(sample_dir, "port_zones")
    }
    resolutions = {
        text: (
            zone,
            zone_names.get(
                text.rpartition(">")[2].removeprefix("OFF ").removesuffix(" ANCH")
            ),
        )
        for text, zone in collect_sorted_tuples(
            estimates.rows, "destination", "zone_name"
        )
    }
    labelled_pairs = [
        pair for text, pair in resolutions.items() if pair[1] and text not in zone_names
    ]
    match_flags = [
        zone == expected_zone for zone, expected_zone in labelled_pairs if zone
    ]
    assert (
        len(match_flags) >= 0.7 * len(labelled_pairs) > 20
        and statistics.mean(match_flags) >= 0.95
    )
    assert (
        resolutions["FOR ORDERS"][0] is None
        and estimates.report.first().agreement >= 0.9
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tmp_path):
    rng = random.Random(3)

    def simulate_position(mmsi, hours):
        zigzag = hours % 4 / 8 if mmsi == 1 else 0
        if mmsi == 3 or (mmsi in (4, 5) and 30 <= hours <= 40):
            return (-40, 60 + min(mmsi, 4), 0)
        return (-30 + mmsi + zigzag, 60 + hours / 10 + rng.random() / 100, 120)

    observations = [
        (mmsi, hours)
        for mmsi in range(1, 41)
        for hours in range(0, 120, 2)
        if mmsi != 2 or not 20 < hours < 90
    ]
    data_dir = write_tables(
        tmp_path,
        port_zones=ZONES,
        map_positions=[
            make_fix(position_id, mmsi, hours, *simulate_position(mmsi, hours))
            for position_id, (mmsi, hours) in enumerate(observations)
        ],
        vessel_reports=[
            report(
                100 * mmsi + hours,
                mmsi,
                hours,
                imo=str(mmsi),
                draught=15 if (mmsi, hours) == (6, 50) else 8,
            )
            for mmsi in range(1, 41)
            for hours in (0, 50, 99)
        ],
        details_raw=[
            {"row_seq": n, "imo": str(n), "ship_type": "Oil", "deadweight": "9 t"}
            for n in range(1, 41)
        ],
    )
    ranked = collect_sorted_tuples(
        tankers.unusual_voyages(spark, data_dir), "rank", "mmsi", "main_reason"
    )
    assert len(ranked) == 40
    assert {mmsi: reason for _, mmsi, reason in ranked[:6]} == {
        1: "detour_km",
        2: "longest_silence_hours",
        3: "offshore_idle_days",
        4: "meeting_hours",
        5: "meeting_hours",
        6: "unplaced_draught_changes",
    }


def test_all_tracked_tankers_are_ranked_by_score(data_dir, rows_from):
    rows = rows_from(tankers.unusual_voyages)
    assert_same_rows(
        [select_columns(row, "imo", "n_fixes") for row in rows],
        sql_rows(tankers_sql.TRACKED_TANKERS, data_dir),
    )
    assert all(
        row["rank"] == 1 + sum(other["score"] > row["score"] for other in rows)
        for row in rows
    )


def test_returns_one_row_per_normalized_destination(data_dir, rows_from):
    dest_expr = common_sql.normalize_name("dest")
    sql = f"WITH {common_sql.REPORTS_CTE} SELECT {dest_expr} AS text, count(*) FROM reports WHERE text <> '' GROUP BY 1"
    expected = sorted(tuple(row.values()) for row in sql_rows(sql, data_dir))
    rows = rows_from(learning.resolve_destinations)
    assert sorted((row["destination"], row["n_reports"]) for row in rows) == expected
