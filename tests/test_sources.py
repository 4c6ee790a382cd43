"""Tests for the CSV and JSON report readers, stored tables and the shared scratch directory."""

from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pytest

from hullmark.cli import main
from hullmark.operators.details import clean_vessel_details
from hullmark.primitives.merging import latest_row
from hullmark.session import materialize, scratch_scope, scratch_tables, get_shared_dir
from hullmark.sources import exports, files, stored_table
from hullmark.sources.csv_files import read_vessel_csv, read_vessels
from hullmark.sources.reports import load_vessel_reports
from hullmark.sources.stored_table import TableLayout
from hullmark.sources.tables import read_table
from tests.handmade import timestamp_at, make_df
from tests.helpers import read_raw_rows, collect_rows, collect_sorted_tuples


def write(path, text):
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_csv_reader_preserves_values_and_order(spark, tmp_path):
    header = "\N{BYTE ORDER MARK}IMO,GT,Size,Ship type,a.b\r\n"
    write(
        tmp_path / "b file.csv",
        header + "".join(f"{imo},,,,\r\n" for imo in range(3, 500)),
    )
    write(tmp_path / "a.csv", header + '1, 5 t ,"x, ""y""\nz",\\,#\r\n\r\n2\r\n')
    records = collect_sorted_tuples(read_vessel_csv(spark, str(tmp_path), "registry"))
    assert [record[1:] for record in records[:2]] == [
        ("1", " 5 t ", 'x, "y"\nz', "\\", "#"),
        ("2", "", "", "", ""),
    ]
    assert [int(record[1]) for record in records] == list(range(1, 500))
    with pytest.raises(ValueError, match="lacks the columns Flag, Gross Tonnage"):
        read_vessel_csv(spark, str(tmp_path), "details")


def test_fleet_profile_reads_csv_registry(spark, tmp_path, capsys):
    text = 'Size,IMO,Ship type,GT\n300 x 50 m,1,Oil,90000 t\n310 x 60 m,2,Oil,100001 t\nN/A,3,Oil,"1,2 t"\n'
    main(["fleet-profile", "--input", write(tmp_path / "registry.csv", text)])
    assert "95000.5" in capsys.readouterr().out


def test_clean_vessel_details_preserves_extra_csv_columns(spark, tmp_path):
    header = "IMO,Flag,ship_country_owner,Size,Gross Tonnage,Call sign,Built,Draught,Current draught,Deadweight,"
    records = [
        "1,V,V,250 x 40,9 t,OLD",
        "1,V,V,,,NEW",
        "1,X,V,,,FOREIGN",
        "2,,,260 x 50",
    ]
    path = write(
        tmp_path / "details.csv",
        "\n".join([header + "Net Tonnage,Course/Speed", *records]),
    )
    cleaned_df = clean_vessel_details(read_vessels(spark, path, "details"))
    assert collect_sorted_tuples(cleaned_df, "imo", "Call sign", "gt", "width_m") == [
        ("1", "NEW", 9.0, 40),
        ("2", "", None, 50),
    ]


@pytest.mark.parametrize(
    "layout, text",
    [
        (
            "listing",
            "imo,type,gross-tons,length_meters,width_meters,note\n7, Tug ,500,30,9,x",
        ),
        ("registry", "IMO,Ship type,GT,Size,note\n7,Tug,500 t,30 x 9 m,x"),
        (
            "details",
            "IMO,Ship type,Gross Tonnage,Size,Flag,note\n 7,Tug,500 t,30 x 9,,x",
        ),
    ],
)
def test_conform_registry_is_consistent_across_layouts(spark, tmp_path, layout, text):
    ship_df = exports.conform_registry(
        read_vessel_csv(spark, write(tmp_path / "ships.csv", text), layout), layout
    )
    actual = collect_sorted_tuples(
        ship_df, "imo", "ship_type", "gt", "length_m", "width_m", "flag", "other_cells"
    )
    assert actual == [("7", "Tug", 500, 30, 9, None, [("note", "x")])]


def test_export_folder_matches_export_files_table(spark, awkward_dir, tmp_path):
    for file in read_raw_rows(awkward_dir, "export_files"):
        write(tmp_path / file["file_name"], file["csv_text"] or "")
    folder_df = exports.read_export_folder(spark, str(tmp_path))
    cols = ("row_no", "col_no", "layout", "label", "cell")
    table_df = read_table(spark, awkward_dir, "export_files")
    assert collect_sorted_tuples(
        exports.explode_export_cells(folder_df), *cols
    ) == collect_sorted_tuples(exports.explode_export_cells(table_df), *cols)
    rejected = collect_sorted_tuples(
        exports.quarantine_exports(table_df), "file_id", "reason"
    )
    assert rejected == [(0, "empty"), (1, "empty"), (2, "empty"), (3, "unknown_layout")]
    assert collect_sorted_tuples(exports.quarantine_exports(folder_df), "reason") == [
        (reason,) for _, reason in rejected
    ]


@pytest.mark.parametrize(
    "payload, column, expected",
    [
        ('{"t": "1473496265"}', "reported_at", datetime(2016, 9, 10, 8, 31, 5)),
        ('{"t": 1473496265.0}', "reported_at", None),
        ('{"draught": 1e1}', "draught_m", None),
        ('{"draught": 0.00001}', "draught_m", 0.00001),
        ('{"dest": "A", "dest": "B"}', "dest", "B"),
        ('{"dest": "A", "dest": null}', "dest", None),
        ('{"notice": {"dest": "A"}, "Dest": "B"}', "dest", None),
        ('{"dest": ["A"], "imo": 7}', "imo", "7"),
        ('{"name": "\\" 2.0", "imo": 1.50, "vo": -3}', "imo", "1.50"),
        ('{"pn": [1.0], "pn": 1e999}', "pn", "1e999"),
        ('{"imo": -0}', "imo", "-0"),
        ('{"name": "7.0 \\\\"}', "ship_name", "7.0 \\"),
        (' {"direct_link": "\\/a\\n"}\n', "direct_link", "/a\n"),
        ('{"sar": "true"}', "sar", None),
    ],
)
def test_report_parsing_respects_json_types(spark, payload, column, expected):
    (row,) = collect_rows(
        load_vessel_reports(
            make_df(spark, "vessel_reports", [(1, None, timestamp_at(0), payload)])
        )
    )
    assert row[column] == expected


def test_rejects_payloads_with_injected_end_marker(spark):
    # These synthetic payloads try to close the array that wraps each payload during parsing.
    payloads = [
        f'{{"t": "5"}}, {{"end_of_payload": {marker}}}] junk'
        for marker in ("1", "true", "null", '""')
    ]
    raw_df = make_df(
        spark,
        "vessel_reports",
        [(i, 5, timestamp_at(0), payload) for i, payload in enumerate(payloads)],
    )
    assert load_vessel_reports(raw_df).isEmpty()


def test_opening_table_does_not_scan_all_manifests(spark, tmp_path, monkeypatch):
    (tmp_path / "numbers/manifests").mkdir(parents=True)
    for version in range(1, 3001):
        write(
            tmp_path / f"numbers/manifests/{version:012d}",
            '{"batch_id": null, "folders": []}',
        )
    exists_calls, original_exists = [], files.exists
    monkeypatch.delattr(files, "list_names")
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert (
        TableLayout("numbers", "id bigint").open(spark, str(tmp_path)).version == 3000
        and len(exists_calls) < 30
    )


def test_appends_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_DELTAS", 2)
    layout = TableLayout("numbers", "id bigint", day="date_from_unix_date(int(id % 2))")
    for batch_id in (0, 1, 1, 2, 3, 3):
        added_df, days = layout.open(spark, str(tmp_path)).append(
            spark.range(2 * batch_id, 2 * batch_id + 2), batch_id
        )
    assert collect_sorted_tuples(added_df) == [(6,), (7,)] and sorted(days) == [
        "1970-01-01",
        "1970-01-02",
    ]
    table = layout.open(spark, str(tmp_path))
    assert collect_sorted_tuples(table.read()) == [(i,) for i in range(8)]
    assert collect_sorted_tuples(table.read(["1970-01-02"], before_batch=3)) == [
        (1,),
        (3,),
        (5,),
    ]
    assert sum("date=" in folder for folder in table.current_folders()) == 2


def test_empty_batches_do_not_accumulate_deltas(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_DELTAS", 2)
    table = TableLayout(
        "numbers", "id bigint", day="date_from_unix_date(int(id))"
    ).open(spark, str(tmp_path))
    for batch_id in range(5):
        table.append(spark.range(0), batch_id)
    assert len(table.current_folders()) <= 2 and table.read().isEmpty()


def test_compaction_skips_large_folders_of_append_only_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_REWRITE_BYTES", 0)
    table = TableLayout("numbers", "id bigint").open(spark, str(tmp_path))
    compacted_folders = []
    for start in (0, 2):
        table.append(spark.range(start, start + 2))
        table.compact()
        compacted_folders.append(table.current_folders()[-1])
    assert table.current_folders() == compacted_folders and collect_sorted_tuples(
        table.read()
    ) == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize("max_rewrite_bytes, n_folders", [(10**6, 1), (0, 3)])
def test_copy_on_write_and_merge_on_read_upserts_return_same_rows(
    spark, tmp_path, monkeypatch, max_rewrite_bytes, n_folders
):
    monkeypatch.setattr(stored_table, "MAX_REWRITE_BYTES", max_rewrite_bytes)
    keep_latest = partial(latest_row, keys=["id"], order=["revision"])
    layout = TableLayout(
        "ships",
        "id int, name string, revision int",
        merge=keep_latest,
        tombstone="name IS NULL",
    )
    table = layout.open(spark, str(tmp_path))
    for rows in (
        [(1, "ASH", 0), (2, "ELM", 0)],
        [(1, "OAK", 1), (3, "YEW", 1)],
        [(2, None, 2)],
    ):
        table.upsert(spark.createDataFrame(rows, layout.schema))
    assert (
        collect_sorted_tuples(table.read()) == [(1, "OAK", 1), (3, "YEW", 1)]
        and len(table.current_folders()) == n_folders
    )
    table.compact()
    assert collect_sorted_tuples(spark.read.parquet(*table.current_folders())) == [
        (1, "OAK", 1),
        (3, "YEW", 1),
    ]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    layout = TableLayout("numbers", "id bigint")
    first_writer, second_writer = (layout.open(spark, str(tmp_path)) for _ in range(2))
    first_writer.append(spark.range(2))
    with pytest.raises(FileExistsError, match="another job"):
        second_writer.append(spark.range(9))
    assert layout.open(spark, str(tmp_path)).read().count() == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_scratch_tables_deletes_only_its_own_tables_on_exit(spark):
    with scratch_tables(spark, "passes") as save:
        scratch_df = save(spark.range(3))
        result_df = materialize(scratch_df)
    assert (
        not any(files.exists(spark, path) for path in scratch_df.inputFiles())
        and result_df.count() == 3
    )


def test_scratch_scope_deletes_only_its_own_tables_even_on_failure(spark):
    def is_stored(df):
        return files.exists(spark, df.inputFiles()[0])

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        outer_df = materialize(unscoped_df)
        with pytest.raises(RuntimeError, match="the job fails"), scratch_scope(spark):
            inner_df = materialize(outer_df)
            raise RuntimeError("the job fails")
        resumed_df = materialize(outer_df)
        assert [is_stored(df) for df in (outer_df, inner_df, resumed_df)] == [
            True,
            False,
            True,
        ]
    assert [
        is_stored(df)
        for df in (unscoped_df, outer_df, resumed_df, materialize(unscoped_df))
    ] == [True, False, False, True]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)
