"""Layout definitions and readers for the three vessel CSV formats, and CSV writers for job output."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hullmark.primitives.skew import join_lookup
from hullmark.sources.files import list_names, check_safe_to_overwrite
from hullmark.sources.tables import require_columns


@dataclass(frozen=True)
class CsvLayout:
    """The required headers that identify a CSV layout, and its mapping from headers to raw column names."""

    required: tuple[str, ...]
    columns: Mapping[str, str]


# The three vessel CSV layouts, in detection order.
LAYOUTS = {
    "details": CsvLayout(
        required=("IMO", "Flag", "Gross Tonnage", "Size"),
        columns={
            "IMO": "imo",
            "Name": "ship_name",
            "Ship type": "ship_type",
            "ship_country_owner": "ship_country_owner",
            "Flag": "flag",
            "Built": "built",
            "Current draught": "current_draught",
            "Draught": "draught",
            "Deadweight": "deadweight",
            "Gross Tonnage": "gross_tonnage",
            "Net Tonnage": "net_tonnage",
            "Course/Speed": "course_speed",
            "Size": "ship_size",
            "GT": "gt",
            "Crude (bbl)": "crude_bbl",
        },
    ),
    "registry": CsvLayout(
        required=("IMO", "GT", "Size", "Ship type"),
        columns={
            "IMO": "imo",
            "Name": "ship_name",
            "Ship type": "ship_type",
            "ship_country_owner": "ship_country_owner",
            "GT": "gt",
            "Size": "ship_size",
            "ship_details_url_path": "ship_details_url_path",
            "Remarks": "remarks",
        },
    ),
    "listing": CsvLayout(
        required=("imo",),
        columns={
            "imo": "imo",
            "name": "ship_name",
            "type": "ship_type",
            "country": "country",
            "year-built": "year_built",
            "gross-tons": "gt",
            "dead-weight-tons": "dwt",
            "length_meters": "length_m",
            "width_meters": "width_m",
        },
    ),
}

# Headers in the enriched details file: the registry columns, then the page labels used by the cleaning step.
ENRICHED_HEADERS = {
    **{column: header for header, column in LAYOUTS["registry"].columns.items()},
    "row_seq": "row_seq",
    "length_m": "Length",
    "width_m": "Width",
}
_CLEANED_LABELS = {
    "flag": "Flag",
    "year_built": "Built",
    "current_draught_m": "Current draught",
    "draught_m": "Draught",
    "dwt": "DW",
    "nt": "NT",
    "course_speed": "Course/Speed",
}
_REQUIRED_ENRICHED_COLUMNS = (
    "row_seq",
    "imo",
    "ship_type",
    "gt",
    "length_m",
    "width_m",
)

LISTING_CSV_SCHEMA = (
    "country string, detail_path string, dwt bigint, gt bigint, imo string, length_m bigint, page_no bigint, "
    "pos int, row_no bigint, ship_name string, ship_type string, type_code int, width_m bigint, year_built bigint"
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# By default, Spark escapes quotes with a backslash, trims cells on write and splits records at quoted newlines.
_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
_WIDE_READ_OPTIONS = {**_READ_OPTIONS, "enforceSchema": True, "maxColumns": 2**18}

_ROW_NUMBER_BITS = 33
_MAX_ROWS_PER_TYPE = 10**12
EXPORT_FILE_RECORDS = 200_000


def read_vessel_csv(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read CSV files with a common header, returning all cells as strings and blank cells as ``''``.

    ``row_seq`` orders records by file name and then by position; it is not consecutive. Quoted cells may contain
    newlines, so files are not splittable: supply a large table as multiple files. For a directory with mixed
    headers, see ``hullmark.sources.exports``.
    """
    raw_df = spark.read.csv(path, **_READ_OPTIONS)
    raw_df = raw_df.toDF(
        *(header.removeprefix(BYTE_ORDER_MARK) for header in raw_df.columns)
    )
    require_columns(raw_df, LAYOUTS[layout].required, f"the {layout} file {path}")
    files = spark.createDataFrame(
        list(enumerate(sorted(raw_df.inputFiles()))), "_file_no bigint, _file string"
    )
    indexed_df = raw_df.fillna("").selectExpr(
        "*",
        "input_file_name() AS _file",
        f"monotonically_increasing_id() % {1 << _ROW_NUMBER_BITS} AS _row_no",
    )
    return join_lookup(indexed_df, files, ["_file"]).selectExpr(
        f"shiftleft(_file_no, {_ROW_NUMBER_BITS}) + _row_no AS row_seq",
        "* EXCEPT (_file, _file_no, _row_no)",
    )


def read_vessels(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read vessel records from a Parquet table or ``.csv`` files, using the raw tables' column names.

    A registry can also be a directory from ``write_listing_csv``, and details can be the enriched details file, so
    that one job's output can feed the next.
    """
    names = list_names(spark, path)
    if layout == "registry" and any(name.startswith("type=") for name in names):
        listing = read_listing_csv(spark, path).selectExpr(
            f"type_code * {_MAX_ROWS_PER_TYPE} + row_no AS row_seq", "*"
        )
        return listing.withColumnsRenamed(
            {"country": "ship_country_owner", "detail_path": "ship_details_url_path"}
        )
    if any(name.lower().endswith((".csv", ".csv.gz")) for name in [path, *names]):
        if layout == "details" and "row_seq" in _read_header(spark, path):
            return read_enriched_csv(spark, path)
        raw_df = read_vessel_csv(spark, path, layout)
        return raw_df.toDF(
            *(LAYOUTS[layout].columns.get(header, header) for header in raw_df.columns)
        )
    return spark.read.parquet(path)


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the enriched details columns needed for cleaning as strings, with one measure per column and no units.

    Records include their own ``row_seq``, so it does not matter how they are split into files. Columns are selected
    by position, because labels may differ only in case. A label absent from all pages is read as an empty string.
    """
    header = _read_header(spark, path)
    if missing := [
        ENRICHED_HEADERS[col]
        for col in _REQUIRED_ENRICHED_COLUMNS
        if ENRICHED_HEADERS[col] not in header
    ]:
        raise ValueError(
            f"the enriched details file {path} lacks the columns {', '.join(missing)}"
        )
    schema = ", ".join(f"cell_{position} string" for position in range(len(header)))
    df = spark.read.csv(path, schema=schema, **_WIDE_READ_OPTIONS)
    registry_cols = (
        "row_seq",
        "imo",
        "ship_name",
        "ship_type",
        "ship_country_owner",
        "gt",
        "length_m",
        "width_m",
    )
    header_map = {col: ENRICHED_HEADERS[col] for col in registry_cols} | _CLEANED_LABELS
    exprs = (
        (df[header.index(name)] if name in header else lit("")).alias(col)
        for col, name in header_map.items()
    )
    return df.select(*exprs).withColumn("row_seq", F.col("row_seq").cast("bigint"))


def _read_header(spark: SparkSession, path: str) -> tuple[str | None, ...]:
    return tuple(
        spark.read.csv(path, **{**_WIDE_READ_OPTIONS, "header": False}).first() or ()
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV, including a header. An empty DataFrame produces a header-only file."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.csv(path, mode="overwrite", **_WRITE_OPTIONS)


def write_fetch_list(requests: DataFrame, path: str) -> DataFrame:
    """Write URLs as CSV for the crawler, and return a DataFrame that reads the written files."""
    write_csv(requests, path)
    return requests.sparkSession.read.csv(
        path, schema=requests.schema, lineSep="\n", **_READ_OPTIONS
    )


def write_listing_csv(
    rows: DataFrame, path: str, emptied_types: Iterable[int] = (), order: str = "row_no"
) -> None:
    """Write CSV partitioned by vessel type (``type=<code>``), with columns sorted by name.

    Only partitions present in ``rows`` are overwritten. Pass types that no longer have any rows in
    ``emptied_types`` to overwrite their partitions with a header-only file.
    """
    _write_by_type(rows, {col: col for col in rows.columns}, order, path, emptied_types)


def export_listing_csv(
    registry: DataFrame, path: str, emptied_types: Iterable[int] = ()
) -> None:
    """Write CSV like ``write_listing_csv``, but in the listing layout read by other programs and the export importer.

    That layout has no row numbers, so file name order preserves row order within each type. Each file holds at most
    ``EXPORT_FILE_RECORDS`` records.
    """
    partitioned_df = registry.repartitionByRange("type_code", "row_no")
    _write_by_type(
        partitioned_df, LAYOUTS["listing"].columns, "row_no", path, emptied_types
    )


def _write_by_type(
    rows: DataFrame,
    columns: Mapping[str, str],
    order: str,
    path: str,
    emptied_types: Iterable[int],
) -> None:
    output_cols = [F.col(columns[header]).alias(header) for header in sorted(columns)]
    sorted_df = rows.withColumn("_type", F.col("type_code")).sortWithinPartitions(
        "_type", order
    )
    partition_col = "type_code" if "type" in columns else "type"
    writer = sorted_df.select(
        *output_cols, F.col("_type").alias(partition_col)
    ).write.partitionBy(partition_col)
    writer = writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=EXPORT_FILE_RECORDS
    )
    writer.csv(path, mode="overwrite", **_WRITE_OPTIONS)
    for type_code in emptied_types:
        write_csv(
            rows.select(*output_cols).limit(0), f"{path}/{partition_col}={type_code}"
        )


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_listing_csv`` output as typed columns. Empty strings and nulls are both read as null."""
    return spark.read.csv(
        path,
        schema=LISTING_CSV_SCHEMA,
        lineSep="\n",
        recursiveFileLookup=True,
        **_READ_OPTIONS,
    )
