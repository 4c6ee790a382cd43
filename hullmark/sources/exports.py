"""Parse CSV exports with mixed layouts and column orders, loading each file as a single string.

Spark's CSV reader applies one header to all files. Here each file has its own, so records and cells are parsed with
regular expressions in the JVM. Possessive quantifiers keep matching linear and allow cells of any length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    concat,
    expr,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    split,
    transform,
    transform_values,
    when,
)

from hullmark.functions import columns
from hullmark.functions.text import strip_unit
from hullmark.sources.csv_files import BYTE_ORDER_MARK, LAYOUTS, LISTING_CSV_SCHEMA
from hullmark.sources.tables import spread

# A cell is an optional quoted section followed by anything up to a comma or line ending. A record is a non-empty
# line of cells, excluding the file's byte-order mark.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?!\A{BYTE_ORDER_MARK}|\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
)

_TEXT_COLUMNS = ("imo", "ship_name", "ship_type", "country", "flag")
_TONNAGE_COLUMNS = ("gt", "dwt", "nt")
_NUMERIC_COLUMN_TYPES = {
    **dict.fromkeys(("year_built", *_TONNAGE_COLUMNS, "length_m", "width_m"), "bigint"),
    "draught_m": "double",
}
CONFORMED_COLUMNS = (
    *_TEXT_COLUMNS[:4],
    "year_built",
    "gt",
    "dwt",
    "length_m",
    "width_m",
    "flag",
    "nt",
    "draught_m",
)

# Source header for each conformed column, per layout. Crawled registry files are classified as listings, but use
# the conformed column names as headers.
_CRAWLED_HEADERS = [field.split()[0] for field in LISTING_CSV_SCHEMA.split(",")]
_SHARED_HEADERS = {
    "imo": "IMO",
    "ship_name": "Name",
    "ship_type": "Ship type",
    "country": "ship_country_owner",
    "ship_size": "Size",
}
_CONFORMED_HEADERS = {
    "listing": {
        column: header for header, column in LAYOUTS["listing"].columns.items()
    },
    "crawled": {column: column for column in LAYOUTS["listing"].columns.values()},
    "registry": {**_SHARED_HEADERS, "gt": "GT"},
    "details": {
        **_SHARED_HEADERS,
        "year_built": "Built",
        "gt": "Gross Tonnage",
        "dwt": "Deadweight",
        "nt": "Net Tonnage",
        "flag": "Flag",
        "draught_m": "Draught",
    },
}


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the UTF-8 files under ``folder`` as ``file_id``, ``file_name`` and ``csv_text``.

    ``file_id`` is a hash of the path. Each file must fit in a task's memory; ``read_vessel_csv`` streams larger
    ones. Spark's readers skip zero-byte files, so those are added from the file listing with an empty ``csv_text``.
    """
    contents = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    all_files = spark.createDataFrame(
        [(name,) for name in contents.inputFiles()], "file_name string"
    )
    non_empty_files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).selectExpr("input_file_name()")
    empty_files = all_files.subtract(non_empty_files).selectExpr(
        "file_name", "'' AS csv_text"
    )
    return empty_files.union(
        contents.selectExpr("input_file_name()", "value")
    ).selectExpr("xxhash64(file_name) AS file_id", "*")


def classify_exports(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``header`` and detected ``layout``, which is null if no layout matches."""
    layout_matches = (
        when(size(array_except(lit(list(layout.required)), "header")) == 0, name)
        for name, layout in LAYOUTS.items()
    )
    return (
        files.withColumn("header", regexp_substr("csv_text", lit(_RECORD_PATTERN)))
        .withColumn("header", _split_cells("header"))
        .withColumn("layout", coalesce(*layout_matches))
        .transform(columns.evaluated_once, ["header", "layout"])
    )


def quarantine_exports(files: DataFrame) -> DataFrame:
    """Return the files that are empty or have an unknown layout, with the rejection ``reason``."""
    rejected = classify_exports(files).filter("layout IS NULL")
    return rejected.selectExpr(
        *files.columns, "if(header IS NULL, 'empty', 'unknown_layout') AS reason"
    )


def parse_export_records(files: DataFrame) -> DataFrame:
    """Parse accepted files into one row per data record, with ``header`` and ``cells`` arrays.

    ``col_of`` maps each header to its zero-based column index. Duplicate headers map to their last occurrence.
    """
    last_index = "int(size(header) - array_position(reverse(header), label))"
    index_by_header = expr(
        f"map_from_entries(transform(array_distinct(header), label -> struct(label, {last_index})))"
    )
    records = posexplode(regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 0)).alias(
        "row_no", "record"
    )
    return (
        classify_exports(spread(files))
        .filter("layout IS NOT NULL")
        .withColumn("col_of", index_by_header)
        .select("file_id", "layout", "header", "col_of", records)
        .filter("row_no > 0")
        .withColumns(
            {"row_no": F.col("row_no").cast("bigint"), "cells": _split_cells("record")}
        )
        .drop("record")
    )


def explode_export_cells(files: DataFrame) -> DataFrame:
    """Return one row per record and header column, with the raw cell. Missing cells are empty; extras are dropped."""
    exploded_df = parse_export_records(files).selectExpr(
        "*", "posexplode(header) AS (col_no, label)"
    )
    return exploded_df.selectExpr(
        "file_id",
        "row_no",
        "col_no + 1 AS col_no",
        "layout",
        "label",
        "coalesce(get(cells, col_no), '') AS cell",
    )


def conform_exports(files: DataFrame) -> DataFrame:
    """Conform the records of all accepted files to a common typed schema; see ``conform_registry``."""
    cell_map = transform_values(
        "col_of", lambda _, col_no: coalesce(get("cells", col_no), lit(""))
    )
    return _conform_records(
        parse_export_records(files).select(
            "file_id", "row_no", "layout", cell_map.alias("cells")
        )
    )


def conform_registry(df: DataFrame, layout: str) -> DataFrame:
    """Conform ``read_vessel_csv`` output in any layout to the typed ``CONFORMED_COLUMNS``.

    Cells are trimmed; empty, missing and unparseable values become null. Unmapped cells are preserved in the
    ``other_cells`` map, keyed by header.
    """
    headers = [header for header in df.columns if header != "row_seq"]
    cell_map = map_from_arrays(lit(headers), expr("array(* EXCEPT (row_seq))"))
    return _conform_records(
        df.select("row_seq", lit(layout).alias("layout"), cell_map.alias("cells"))
    )


def _conform_records(records: DataFrame) -> DataFrame:
    """Replace each record's ``cells`` map with typed columns, according to its ``layout``."""
    passthrough_cols = [col for col in records.columns if col != "cells"]
    extracted_cols = [*CONFORMED_COLUMNS, "ship_size"]
    mapped_headers = _lookup_by_layout(
        {
            layout: list(headers.values())
            for layout, headers in _CONFORMED_HEADERS.items()
        }
    )
    other_cells = map_filter(
        "cells", lambda header, _: ~array_contains(mapped_headers, header)
    )
    is_listing = F.col("layout") == "listing"
    is_crawled = (size("cells") == len(_CRAWLED_HEADERS)) & (
        map_keys("cells") == lit(_CRAWLED_HEADERS)
    )
    return (
        records.withColumn(
            "headers_of", when(is_crawled, "crawled").otherwise(F.col("layout"))
        )
        .select(
            *passthrough_cols,
            *map(_get_source_cell, extracted_cols),
            other_cells.alias("other_cells"),
        )
        .transform(columns.strip_columns, extracted_cols)
        .transform(columns.blank_to_null, _TEXT_COLUMNS)
        .transform(columns.strip_unit_columns, {"draught_m": "m"})
        .withColumns(
            {
                col: when(is_listing, F.col(col)).otherwise(strip_unit(col, "t"))
                for col in _TONNAGE_COLUMNS
            }
        )
        .withColumnsRenamed(
            {"length_m": "listed_length_m", "width_m": "listed_width_m"}
        )
        .transform(columns.split_size_x, "ship_size")
        .withColumns(
            {col: coalesce(col, f"listed_{col}") for col in ("length_m", "width_m")}
        )
        .transform(columns.cast_numeric, _NUMERIC_COLUMN_TYPES)
        .select(*passthrough_cols, *CONFORMED_COLUMNS, "other_cells")
    )


def _get_source_cell(column: str) -> Column:
    """Return the source cell for a conformed column, or null if the record's layout does not map it."""
    header = _lookup_by_layout(
        {layout: headers.get(column) for layout, headers in _CONFORMED_HEADERS.items()}
    )
    return F.col("cells")[header].alias(column)


def _lookup_by_layout(constants: Mapping[str, object]) -> Column:
    return coalesce(
        *(
            when(F.col("headers_of") == layout, lit(value))
            for layout, value in constants.items()
        )
    )


def _split_cells(record_col: str) -> Column:
    """Split a CSV record into cells. Most records have no quotes and use a plain split, which is much faster."""
    quoted_pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'

    def unquote(cell: Column) -> Column:
        content = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
        return when(
            cell.startswith('"'),
            concat(content, regexp_extract(cell, quoted_pattern, 2)),
        ).otherwise(cell)

    raw_cells = regexp_extract_all(
        concat(lit(","), record_col), lit(f",({_CELL_PATTERN})"), 1
    )
    return when(
        F.col(record_col).contains('"'), transform(raw_cells, unquote)
    ).otherwise(split(record_col, ","))
