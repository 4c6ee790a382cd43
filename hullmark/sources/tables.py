"""Read the raw tables of a tanker database and write results as typed Parquet snapshots."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hullmark.functions.columns import quoted
from hullmark.sources.files import check_safe_to_overwrite, get_dir_size

_PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, html string"

SCHEMAS = {
    "index_pages": _PAGE_SCHEMA,
    "listing_pages": _PAGE_SCHEMA,
    "detail_pages": _PAGE_SCHEMA,
    "crawl_requests": "request_id bigint, type_code int",
    "registry_raw": (
        "row_seq bigint, imo string, ship_name string, ship_type string, ship_country_owner string, gt string, "
        "ship_size string, ship_details_url_path string, remarks string"
    ),
    "details_raw": (
        "row_seq bigint, imo string, ship_name string, ship_type string, ship_country_owner string, flag string, "
        "built string, current_draught string, draught string, deadweight string, gross_tonnage string, "
        "net_tonnage string, course_speed string, ship_size string, gt string, crude_bbl string"
    ),
    "export_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
    "map_positions": (
        "position_id bigint, mmsi bigint, polled_at timestamp, received_at timestamp, lat_raw bigint, "
        "lon_raw bigint, course_raw int, speed_raw int, field_5 int, ship_name string, field_8 int"
    ),
    "map_responses": "response_id bigint, url string, polled_at timestamp, response_text string",
    "vessel_reports": "report_id bigint, mmsi bigint, received_at timestamp, payload string",
    "port_zones": "zone_name string, x1 double, y1 double, x2 double, y2 double",
    "cargo_grades": "grade string, density double, tonnes_per_barrel double",
}

_MAX_REPARTITION_FILE_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def require_columns(
    df: DataFrame, required: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df``, or fail fast with a ``ValueError`` listing the missing required columns."""
    missing = [col for col in required if col not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns {', '.join(missing)}")
    return df


def write_snapshot(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting the previous snapshot, and return a DataFrame that reads it back.

    With ``partition_by``, each value of that column gets a partition folder that can be read independently.
    """
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    snapshot = df.sparkSession.read.schema(df.schema).parquet(path)
    return snapshot.select(*map(quoted, df.columns)) if partition_by else snapshot


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it comes from a few small files, to parallelize expensive per-row work.

    A large table already has enough input partitions and is returned unchanged, so any shuffle stays small.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    paths = [] if df.isStreaming else df.inputFiles()
    if 0 < len(paths) <= parallelism // 2 and all(
        get_dir_size(spark, unquote(path)) < _MAX_REPARTITION_FILE_BYTES
        for path in paths
    ):
        return df.repartition(parallelism)
    return df


def split_into_batches(df: DataFrame, col: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches by equal-width ranges of a non-null integer column."""
    min_value, max_value = df.agg(F.min(col), F.max(col)).fillna(0).first()
    boundaries = [
        min_value + (max_value + 1 - min_value) * batch_no // n_batches
        for batch_no in range(n_batches + 1)
    ]
    return [
        df.filter(F.col(col).between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]
