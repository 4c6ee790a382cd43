"""Test helpers for reading and comparing rows from Spark, DuckDB and files."""

import csv
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hullmark.operators import listings
from hullmark.primitives import graphs, sequences, skew
from hullmark.sources import stored_table
from hullmark.sources.tables import SCHEMAS, table_path


def lower_size_limits(monkeypatch) -> None:
    """Lower size thresholds so small inputs exercise the code paths for very large and skewed tables."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 4)
    monkeypatch.setattr(skew, "TILE_ROWS", 2)
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 4)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 8)
    monkeypatch.setattr(stored_table, "MAX_REWRITE_BYTES", 0)
    monkeypatch.setattr(listings, "PAGES_PER_SLICE", 2)


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def normalize_arrow_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and mark all columns as nullable."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(df) -> list[dict]:
    return normalize_arrow_table(df.toArrow()).to_pylist()


def collect_sorted_tuples(df, *cols) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``cols``."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*cols) if cols else df)),
        key=_sort_key,
    )


def read_raw_rows(data_dir: str, name: str) -> list[dict]:
    return normalize_arrow_table(pq.read_table(table_path(data_dir, name))).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return normalize_arrow_table(connection.sql(sql).to_arrow_table())


def read_csv_records(folder) -> tuple[list[str], list[dict]]:
    """Read all CSV files under ``folder`` as an external consumer would. Return the shared header and the records."""
    headers, records = set(), []
    for path in sorted(Path(folder).rglob("*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            records += reader
            headers.add(tuple(reader.fieldnames))
    (header,) = headers
    return list(header), records


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _sort_key(values) -> tuple:
    exact_values = [
        (value is None, value)
        for value in values
        if isinstance(value, (str, int, datetime)) or value is None
    ]
    return [
        (False, str(type(value)), value) if not is_null else (True, "", 0)
        for is_null, value in exact_values
    ], str(values)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and floating-point rounding errors."""
    assert len(actual) == len(expected)
    sorted_actual, sorted_expected = (
        sorted(rows, key=lambda row: _sort_key(tuple(row.values())))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[name], float):
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    actual = normalize_arrow_table(result)
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
