"""Tests for batch job outputs, crash recovery, idempotency and input validation."""

import pyarrow.parquet as pq
import pytest

from hullmark.cli import QUERIES, main
from hullmark.jobs import (
    details,
    fleet_database,
    page_store,
    registry,
    tracking,
    vessels,
)
from hullmark.operators import enrichment, listings, zones
from hullmark.operators.details import clean_vessel_details
from hullmark.operators.fleet import profile_fleet
from hullmark.operators.registry import parse_registry
from hullmark.plans import fleet_sql
from hullmark.sources import csv_files, files
from hullmark.sources.csv_files import read_vessels
from hullmark.sources.tables import read_table
from hullmark.streaming.catalog import JOBS
from tests.handmade import (
    SITE,
    ZONES,
    make_arrow_table,
    timestamp_at,
    detail_html,
    detail_page,
    make_fix,
    make_df,
    listing_html,
    listing_page,
    registry_row,
    report,
    ship_row_html,
    write_tables,
)
from tests.helpers import (
    assert_matches_sql,
    read_csv_records,
    get_file_mtimes,
    collect_sorted_tuples,
)

LISTINGS = [
    listing_page(
        1,
        7,
        1,
        listing_html(
            [
                ship_row_html(1, 'ASH, "THE"\nFIRST'),
                ship_row_html(2, "SØN", "LNG Tanker"),
            ],
            4,
        ),
    ),
    listing_page(2, 7, 2, "<p>Slow down"),
    listing_page(3, 7, 4, listing_html([ship_row_html(3)], 4)),
    listing_page(4, 8, 1, listing_html([ship_row_html(4)], 1)),
]
DETAILS = [
    detail_page(
        1,
        1,
        detail_html(
            [("Flag:", "Velmora"), ("flag", "x")],
            [("Ship type", "N/A"), ("Deadweight", "9 t")],
        ),
    ),
    detail_page(2, 3, "<p>Slow down"),
]
REGISTRY = [
    registry_row(10, "1", remarks=' a,"b"\r\nc '),
    registry_row(20, "2", "LNG Tanker"),
    registry_row(30, "3"),
    registry_row(40, "4"),
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def read_saved_rows(spark, folder, *cols):
    return collect_sorted_tuples(spark.read.parquet(str(folder)), *cols)


def read_pending_page_ranges(folder):
    _, ranges = read_csv_records(folder / "fetch_list")
    assert all(
        r["url"] == f"{SITE}/vessels?type={r['type_code']}&page={r['first_page']}"
        for r in ranges
    )
    return sorted(
        (int(r["type_code"]), int(r["first_page"]), int(r["last_page"]), r["reason"])
        for r in ranges
    )


def test_registry_job_writes_csv_quarantine_and_fetch_list(spark, tmp_path):
    registry.build_registry(
        make_df(spark, "listing_pages", LISTINGS), [7, 7, 9], SITE, str(tmp_path)
    )
    header, records = read_csv_records(tmp_path / "registry/type=7")
    assert header == sorted(header) and len(header) == 14
    assert [(r["row_no"], r["ship_name"]) for r in records] == [
        ("1", 'ASH, "THE"\nFIRST'),
        ("2", "SØN"),
        ("3", "ASH"),
    ]
    assert read_csv_records(tmp_path / "registry/type=9") == (header, [])
    assert not (tmp_path / "registry/type=8").exists()
    assert read_saved_rows(spark, tmp_path / "quarantine", "page_id", "reason") == [
        (2, "no_results")
    ]
    assert read_pending_page_ranges(tmp_path) == [
        (7, 2, 2, "broken"),
        (7, 3, 3, "missing"),
        (9, 1, 1, "missing"),
    ]


@pytest.mark.parametrize("total", [10**13, 2**63 - 1])
def test_huge_total_adds_one_fetch_range_and_drops_no_ships(spark, tmp_path, total):
    pages = [
        listing_page(page_no, 7, page_no, listing_html([ship_row_html(page_no)], total))
        for page_no in (1, 2, 9000)
    ]
    registry_df = registry.build_registry(
        make_df(spark, "listing_pages", pages), [7], SITE, str(tmp_path)
    )
    assert registry_df.count() == 3 and read_pending_page_ranges(tmp_path) == [
        (7, 3, 8999, "missing"),
        (7, 9001, total, "missing"),
    ]


def test_refresh_overwrites_only_requested_type_partitions(spark, tmp_path):
    def run_refresh(type_codes, *newer_pages):
        registry.build_registry(
            make_df(spark, "listing_pages", [*LISTINGS, *newer_pages]),
            type_codes,
            SITE,
            str(tmp_path),
        )
        return {
            path: mtime
            for path, mtime in get_file_mtimes(tmp_path).items()
            if "type=7" in path.parts
        }

    mtimes_before = run_refresh([7, 8])
    assert run_refresh([8], listing_page(5, 8, 1, "")) == mtimes_before
    assert read_csv_records(tmp_path / "registry/type=8")[
        1
    ] == [] and read_pending_page_ranges(tmp_path)[-1] == (8, 1, 1, "broken")
    assert read_saved_rows(spark, tmp_path / "quarantine", "type", "page_id") == [
        (7, 2),
        (8, 5),
    ]
    assert run_refresh([8]) == mtimes_before
    assert read_saved_rows(spark, tmp_path / "quarantine", "type") == [(7,)] and [
        page_range[0] for page_range in read_pending_page_ranges(tmp_path)
    ] == [7, 7]


def test_downstream_jobs_read_upstream_outputs(spark, tmp_path, monkeypatch):
    name = 'ASH, "THE"\nFØRST'
    ships = [ship_row_html(n, name, size=f"{250 + n} / {40 + n}") for n in range(5)]
    labels = [
        ("Flag", "Velmora"),
        ("flag", "x"),
        ("IMO", "0"),
        ("Deadweight", "9 t"),
        ("Course/Speed", "90° / 7 kn"),
    ]
    data_dir = write_tables(
        tmp_path,
        listing_pages=[listing_page(1, 7, 1, listing_html(ships, 1))],
        detail_pages=[detail_page(n, n, detail_html(labels)) for n in range(4)],
    )
    monkeypatch.setattr(csv_files, "EXPORT_FILE_RECORDS", 2)
    for command in (
        "build-registry 7 --data-dir {0} --output-dir {0}/crawled",
        "build-details --input {0}/crawled/registry --data-dir {0} --output-dir {0}/enriched",
        "clean-details --input {0}/enriched/details --output-dir {0}/clean",
        "export-registry {0}/crawled/registry --output-dir {0}/crawled",
        "import-exports {0}/crawled/registry --output-dir {0}/from-registry",
        "import-exports {0}/crawled/listings/type_code=7 --layout listing --output-dir {0}/from-listings",
    ):
        main(command.format(data_dir).split())
    cleaned = read_saved_rows(
        spark,
        tmp_path / "clean/vessels",
        "imo",
        "ship_name",
        "flag",
        "gt",
        "dwt",
        "speed_kn",
        "width_m",
    )
    assert cleaned == [
        (str(n), name, "Velmora", 90_000, 9, 7, 40 + n) for n in range(4)
    ]
    for folder in ("from-registry", "from-listings"):
        imported = read_saved_rows(
            spark,
            tmp_path / folder / "vessels",
            "imo",
            "ship_name",
            "ship_type",
            "gt",
            "dwt",
            "length_m",
        )
        assert imported == [
            (str(n), name, "Crude Oil Tanker", 90_000, 170_000, 250 + n)
            for n in range(5)
        ]
    header, records = read_csv_records(tmp_path / "crawled/listings")
    assert header == sorted(csv_files.LAYOUTS["listing"].columns) and [
        record["imo"] for record in records
    ] == [*"01234"]


def test_registry_output_supports_enrichment_and_profiling(spark, tmp_path):
    crawls = (
        make_df(spark, "listing_pages", LISTINGS[:1]),
        make_df(spark, "listing_pages", LISTINGS[1:]).drop("fetched_at"),
    )
    registry.build_registry(
        listings.union_listing_pages(*crawls), [8, 7], SITE, str(tmp_path)
    )
    registry_df = read_vessels(spark, str(tmp_path / "registry"), "registry")
    enriched_df = details.build_details(
        registry_df,
        make_df(spark, "detail_pages", DETAILS),
        SITE,
        str(tmp_path / "next"),
        head=2,
    )
    assert collect_sorted_tuples(enriched_df, "imo", "status") == [
        ("1", "enriched"),
        ("3", "broken"),
    ]
    assert collect_sorted_tuples(
        profile_fleet(registry_df).filter("metric = 'gt'"), "segment", "n"
    ) == [("lng", 1), ("oil", 3)]


def test_listing_requests_always_include_the_start_page(spark, as_if_huge):
    types_df = spark.createDataFrame(
        [(1, 9), (2, None), (3, 1)], "type_code int, page_last bigint"
    )
    requests_df = listings.build_listing_requests(
        types_df, SITE, page_start=2, page_max=6
    )
    assert collect_sorted_tuples(requests_df, "type_code", "page_no") == [
        *((1, page) for page in range(2, 7)),
        (2, 2),
        (3, 2),
    ]
    with pytest.raises(ValueError, match="cannot start at page 0"):
        listings.build_listing_requests(types_df, SITE, page_start=0)
    with pytest.raises(ValueError, match="cannot start at page 0"):
        listings.truncate_at_last_page(types_df, page_start=0)


def build_details(spark, folder, head=None):
    details.build_details(
        make_df(spark, "registry_raw", REGISTRY),
        make_df(spark, "detail_pages", DETAILS),
        SITE,
        str(folder),
        head,
    )
    header, records = read_csv_records(folder / "details")
    return header, {record["IMO"]: record for record in records}


def test_details_csv_includes_all_labels_and_page_values_override_registry(
    spark, tmp_path
):
    header, ships = build_details(spark, tmp_path)
    assert header == sorted(header) and {
        "Flag",
        "flag",
        "NT",
        "DW",
        "last_report_ts",
        "GT",
        "Length",
    } < set(header)
    checked_cols = ("Flag", "flag", "DW", "Ship type", "Remarks")
    assert [ships["1"][col] for col in checked_cols] == [
        "Velmora",
        "x",
        "9",
        "",
        ' a,"b"\r\nc ',
    ]
    assert [ships["4"][col] for col in checked_cols] == [
        "",
        "",
        "",
        "Crude Oil Tanker",
        "",
    ]
    assert read_saved_rows(spark, tmp_path / "candidates/segment=lng", "imo", "gt") == [
        ("2", 90000)
    ]
    assert read_saved_rows(spark, tmp_path / "quarantine", "page_id", "reason") == [
        (2, "no_ais_data")
    ]
    assert build_details(spark, tmp_path, head=2)[1].keys() == {"1", "3"}


def test_details_csv_supports_600_label_columns(spark, tmp_path):
    labels = {f"Label {number}": str(number) for number in range(600)}
    pages_df = make_df(
        spark, "detail_pages", [detail_page(1, 1, detail_html(labels.items()))]
    )
    details.build_details(
        make_df(spark, "registry_raw", REGISTRY[:1]), pages_df, SITE, str(tmp_path)
    )
    _, (ship,) = read_csv_records(tmp_path / "details")
    assert labels.items() < ship.items() and {"NT", "last_report_ts"} < ship.keys()


def test_pivot_keeps_last_value_for_many_duplicate_labels(spark):
    html = detail_html((f"Label {number % 20_000}", number) for number in range(40_000))
    pivoted_df = enrichment.pivot_params(
        make_df(spark, "detail_pages", [detail_page(1, 1, html)])
    )
    assert pivoted_df.selectExpr("size(attrs)", "attrs['Label 7']").first() == (
        20_001,
        "20007",
    )


def test_snapshot_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    registry.snapshot_candidates(
        make_df(spark, "registry_raw", REGISTRY), str(tmp_path)
    )
    subset_df = make_df(spark, "registry_raw", REGISTRY[:1])
    assert collect_sorted_tuples(
        registry.snapshot_candidates(subset_df, str(tmp_path)), "imo", "segment"
    ) == [("1", "non_lng")]
    (tmp_path / "candidates/notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        registry.snapshot_candidates(subset_df, str(tmp_path))


def test_resume_parses_only_new_pages_and_applies_registry_changes(
    spark, tmp_path, monkeypatch
):
    parsed_batches = []
    original_page_details = enrichment.page_details

    def spy_page_details(pages):
        parsed_batches.append(
            [page_id for (page_id,) in collect_sorted_tuples(pages, "page_id")]
        )
        return original_page_details(pages)

    def resume(registry_rows, pages):
        details_df = details.resume_details(
            make_df(spark, "registry_raw", registry_rows),
            make_df(spark, "detail_pages", pages),
            SITE,
            str(tmp_path),
        )
        return collect_sorted_tuples(details_df, "imo", "first_status", "status")

    monkeypatch.setattr(enrichment, "page_details", spy_page_details)
    updated_pages = [*DETAILS, detail_page(3, 3, detail_html())]
    resume(REGISTRY, DETAILS)
    assert resume(REGISTRY[:3], updated_pages) == [
        ("1", "enriched", "enriched"),
        ("3", "broken", "enriched"),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    resume(REGISTRY[:3], updated_pages)
    assert (
        parsed_batches == [[1, 2], [3]] and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_rebuild_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    inputs = (
        make_df(spark, "listing_pages", LISTINGS),
        [7],
        make_df(spark, "detail_pages", DETAILS),
        SITE,
        str(tmp_path),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(enrichment, "enrich_vessels", stop)
        fleet_database.rebuild_fleet_database(*inputs)
    monkeypatch.setattr(listings, "scan_listings", stop)
    fleet_df = fleet_database.rebuild_fleet_database(*inputs)
    assert collect_sorted_tuples(fleet_df, "imo", "enriched", "flag") == [
        ("1", True, "Velmora"),
        ("2", False, None),
        ("3", False, None),
    ]
    assert read_saved_rows(spark, tmp_path / "quarantine", "kind", "reason") == [
        ("detail", "no_ais_data"),
        ("listing", "no_results"),
    ]


def test_rebuild_rejects_saved_stage_with_schema_mismatch(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "registry"))
    pages_df = make_df(spark, "listing_pages", [])
    with pytest.raises(
        ValueError, match="the registry stage lacks the columns type_code"
    ):
        fleet_database.rebuild_fleet_database(
            pages_df, [7], pages_df, SITE, str(tmp_path)
        )


def test_page_store_jobs_preserve_html(spark, tmp_path):
    listing_pages = make_df(spark, "listing_pages", LISTINGS)
    detail_pages = make_df(spark, "detail_pages", DETAILS)
    page_store.validate_page_store({"listing": listing_pages}, str(tmp_path))
    assert read_saved_rows(spark, tmp_path / "quarantine", "html") == [
        ("<p>Slow down",)
    ]
    page_store.compact_page_store(listing_pages, detail_pages, str(tmp_path))
    assert read_saved_rows(spark, tmp_path / "evicted", "url") == [(LISTINGS[1][1],)]
    assert read_saved_rows(
        spark, tmp_path / "pages/kind=detail", "page_id", "html"
    ) == [(page[0], page[3]) for page in DETAILS]


def test_master_upsert_is_crash_safe_and_order_independent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw_df = read_table(spark, awkward_dir, "details_raw")
    folder = str(tmp_path)
    newer_df = raw_df.filter("row_seq >= 400")
    older_df = raw_df.filter("row_seq < 600")
    initial_df = vessels.upsert_vessel_master(newer_df, folder)
    original_publish = files.publish
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            files,
            "publish",
            lambda *args: (
                stop() if "vessel_master" in args[2] else original_publish(*args)
            ),
        )
        vessels.upsert_vessel_master(older_df, folder)
    assert collect_sorted_tuples(
        vessels.VESSEL_MASTER.open(spark, folder).read(), *initial_df.columns
    ) == collect_sorted_tuples(initial_df)
    assert_matches_sql(
        vessels.upsert_vessel_master(older_df, folder).toArrow(),
        fleet_sql.VESSEL_MASTER,
        awkward_dir,
    )
    missing_imo_df = raw_df.filter("coalesce(trim(imo), '') = ''")
    assert collect_sorted_tuples(
        vessels.MISSING_IMO_TABLE.open(spark, folder).read(), "row_seq"
    ) == collect_sorted_tuples(missing_imo_df, "row_seq")


def test_merge_responses_rewrites_only_affected_date_partitions(spark, tmp_path):
    archive_df = make_df(
        spark,
        "map_positions",
        [
            make_fix(1, 5, 0, 0, 0),
            make_fix(2, 5, 24, 0, 0, speed=70),
            make_fix(3, 5, 24, 91, 0),
        ],
    )
    lines = "0\t0\t0\t80\t0\t5\tA\t0\n1\t0\t0\t90\t0\t5\tA\t0\n71014"
    responses_df = make_df(
        spark, "map_responses", [(1, "map", timestamp_at(24), lines)]
    )
    folder = str(tmp_path)

    def list_partition_files(day):
        return (
            tracking.POSITION_HISTORY.open(spark, folder)
            .read([timestamp_at(24 * day).date()])
            .inputFiles()
        )

    tracking.merge_archive(archive_df, folder)
    first_day_files = list_partition_files(0)
    for _ in range(2):
        history_df = tracking.merge_responses(responses_df, folder)
        assert collect_sorted_tuples(history_df, "origin", "speed_kn") == [
            ("archive", 0.0),
            ("archive", 7.0),
            ("response", 9.0),
        ]
    assert list_partition_files(0) == first_day_files and len(first_day_files) == 1
    tracking.merge_archive(
        make_df(spark, "map_positions", [make_fix(4, None, 24, 0, 0)]), folder
    )
    positions, lines = (
        table.open(spark, folder)
        for table in (tracking.REJECTED_POSITIONS, tracking.REJECTED_LINES)
    )
    assert collect_sorted_tuples(positions.read(), "position_id", "reason") == [
        (3, "bad_position"),
        (4, "bad_mmsi"),
    ]
    assert collect_sorted_tuples(lines.read(), "line_no", "line", "reason") == [
        (3, "71014", "wrong_field_count")
    ]


def test_malformed_reports_are_quarantined(spark, tmp_path):
    raw_df = make_df(
        spark,
        "vessel_reports",
        [report(1, 5, 0), (2, 5, timestamp_at(0), "[]"), (2, 5, timestamp_at(0), "[]")],
    )
    assert collect_sorted_tuples(
        tracking.store_reports(raw_df, str(tmp_path)), "report_id"
    ) == [(1,)]
    assert read_saved_rows(
        spark, tmp_path / "reports/status=quarantined", "report_id", "rejected_payload"
    ) == [(2, "[]")]


def test_missing_columns_and_unknown_zones_fail_fast(spark):
    with pytest.raises(ValueError, match="the registry lacks the columns ship_size"):
        profile_fleet(make_df(spark, "registry_raw", []).drop("ship_size"))
    with pytest.raises(ValueError, match="the details export lacks the columns flag"):
        clean_vessel_details(make_df(spark, "details_raw", []).drop("flag"))
    with pytest.raises(ValueError, match="unknown zones: Atlantis"):
        zones.select_zones(make_df(spark, "port_zones", ZONES), ["Alder", "Atlantis"])


def test_rows_without_imo_can_be_kept(spark):
    raw_df = make_df(
        spark,
        "registry_raw",
        [registry_row(1, "  "), registry_row(2, " 7", gt="1,234 t")],
    )
    assert collect_sorted_tuples(parse_registry(raw_df), "imo", "gt") == [(" 7", None)]
    assert parse_registry(raw_df, skip_empty_imo=False).count() == 2


def test_corrected_length_outlier_filter_retains_long_ships(spark, sample_dir):
    retained_df = QUERIES["size_outlier_audit"](spark, sample_dir).filter(
        "corrected_verdict = 'kept'"
    )
    cleaned_df = clean_vessel_details(
        read_table(spark, sample_dir, "details_raw"), sigma_col="length_m"
    )
    assert (
        collect_sorted_tuples(cleaned_df, "imo")
        == collect_sorted_tuples(retained_df, "imo")
        and not retained_df.filter("verdict = 'too_long'").isEmpty()
    )


@pytest.mark.parametrize(
    "command, printed, written",
    [
        ("list-types", "Any", None),
        (
            "build-registry 711 --page-max 3 --output-dir {out}",
            "row_no",
            "registry/type=711",
        ),
        ("build-details --head 5 --output-dir {out}", "status", "details"),
        ("rebuild-database --output-dir {out}", "non_lng", "fleet"),
        (
            "clean-details --sigma-col length_m --output-dir {out}",
            "course_deg",
            "vessels",
        ),
        (
            "snapshot-candidates --output-dir {out}",
            "segment",
            "candidates/segment=non_lng",
        ),
        ("resume-details --output-dir {out}", "first_status", None),
        (
            "plan-listing-fetches 4242 --page-start 2 --output-dir {out}",
            "missing",
            "fetch_list",
        ),
        ("plan-detail-fetches --output-dir {out}", "first_row_seq", "fetch_list"),
        ("validate-pages --output-dir {out}", "is_current", "quarantine"),
        ("compact-pages --output-dir {out}", "n_versions", "pages/kind=detail"),
        ("upsert-master --output-dir {out}", "last_row_seq", None),
        ("merge-archive --output-dir {out}", "archive", "rejected_positions/data"),
        ("merge-responses --output-dir {out}", "response", "rejected_lines/data"),
        ("store-reports --output-dir {out}", "etastamp", "reports/status=typed"),
        ("zone-snapshot Alder", "Alder", None),
        ("zone-snapshot Houston --us-ports", "zone_name", None),
        ("query tonnage_share --save-to {out}/share", "large_gt", "share"),
    ],
)
def test_cli_commands_print_and_write_expected_output(
    spark, awkward_dir, tmp_path, capsys, command, printed, written
):
    main([*command.format(out=tmp_path).split(), "--data-dir", awkward_dir])
    assert printed in capsys.readouterr().out
    assert written is None or any((tmp_path / written).rglob("part-*"))


def test_stream_command_processes_new_files_on_restart(spark, awkward_dir, tmp_path):
    source_dir = tmp_path / "inbox/map_positions"
    source_dir.mkdir(parents=True)
    command = f"stream zone-crossings --inbox {source_dir.parent} --data-dir {awkward_dir} --output-dir {tmp_path}/out"
    inside, outside = (4.5, -2.5), (40, 40)
    batches = (
        [make_fix(1, 5, 0, *inside), make_fix(3, 5, 50, *inside)],
        [make_fix(2, 5, 25, *outside), make_fix(1, 5, 0, *inside)],
    )
    for batch_id, fixes in enumerate(batches):
        pq.write_table(
            make_arrow_table("map_positions", fixes), source_dir / f"{batch_id}.parquet"
        )
        main(command.split())
    crossings_df = JOBS["zone-crossings"].result.open(spark, f"{tmp_path}/out").read()
    assert collect_sorted_tuples(crossings_df, "position_id", "crossing") == [
        (1, "enter"),
        (2, "exit"),
        (3, "enter"),
    ]


def test_describe_command_lists_and_describes_queries(capsys):
    main(["describe"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["describe", "floating_storage"])
    assert "offshore" in capsys.readouterr().out
