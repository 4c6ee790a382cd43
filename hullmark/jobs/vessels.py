"""Maintain vessel tables with one row per IMO number, built from the raw details export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hullmark.functions.text import null_if_empty, trim_whitespace
from hullmark.operators.details import NUMERIC_TYPES, clean_vessel_details, cast_details
from hullmark.primitives.merging import build_latest_value_aggs, add_as_of_columns
from hullmark.session import run_concurrently
from hullmark.sources.stored_table import TableLayout
from hullmark.sources.tables import SCHEMAS, write_snapshot

_TEXT_COLUMNS = ("ship_name", "ship_type", "owner_country", "flag")
_VALUE_COLUMNS = (
    *_TEXT_COLUMNS,
    "year_built",
    "draught_m",
    "dwt",
    "gt",
    "nt",
    "length_m",
    "width_m",
)
_VERSIONED_COLUMNS_DDL = ", ".join(
    f"{col} {NUMERIC_TYPES.get(col, 'string')}, {col}_as_of bigint"
    for col in _VALUE_COLUMNS
)


def _merge_vessels(records: DataFrame) -> DataFrame:
    return records.groupBy("imo").agg(
        *build_latest_value_aggs(_VALUE_COLUMNS),
        F.max("last_row_seq").alias("last_row_seq"),
    )


VESSEL_MASTER = TableLayout(
    "vessel_master",
    f"imo string, {_VERSIONED_COLUMNS_DDL}, last_row_seq bigint",
    merge=_merge_vessels,
)
MISSING_IMO_TABLE = TableLayout(
    "without_imo", SCHEMAS["details_raw"], merge=lambda records: records.distinct()
)


def save_clean_vessels(
    details: DataFrame, output_dir: str, sigma_col: str = "width_m"
) -> DataFrame:
    """Clean the raw or enriched details and overwrite the ``vessels`` table with the result."""
    return write_snapshot(
        clean_vessel_details(details, sigma_col), f"{output_dir}/vessels"
    )


def upsert_vessel_master(batch: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch of raw details into ``VESSEL_MASTER``, column by column, and return the updated table.

    Each column takes the non-null value with the highest ``row_seq``, so blanks never overwrite existing values and
    upserts are idempotent and order-independent. Records without an IMO number go to ``MISSING_IMO_TABLE``.
    """
    spark = batch.sparkSession
    master_table = VESSEL_MASTER.open(spark, output_dir)
    missing_imo_table = MISSING_IMO_TABLE.open(spark, output_dir)
    records = add_as_of_columns(
        cast_details(batch), _VALUE_COLUMNS, ["row_seq"]
    ).withColumnRenamed("row_seq", "last_row_seq")
    missing_imo_records = batch.filter(null_if_empty(trim_whitespace("imo")).isNull())
    run_concurrently(
        spark,
        lambda: master_table.upsert(records),
        lambda: missing_imo_table.upsert(missing_imo_records),
    )
    return master_table.read().select("imo", *_VALUE_COLUMNS, "last_row_seq")
