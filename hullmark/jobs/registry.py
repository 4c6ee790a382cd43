"""Build the vessel registry from stored listing pages and incoming CSV files."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract

from hullmark.operators import listings
from hullmark.operators.registry import select_registry_candidates
from hullmark.primitives.sequences import SLICE_COLUMN, with_running_totals
from hullmark.session import run_concurrently, materialize
from hullmark.sources import exports
from hullmark.sources.csv_files import (
    LAYOUTS,
    export_listing_csv,
    read_vessel_csv,
    write_fetch_list,
    write_listing_csv,
)
from hullmark.sources.files import list_names
from hullmark.sources.pages import quarantine_pages
from hullmark.sources.tables import write_snapshot

log = logging.getLogger(__name__)


def build_registry(
    pages: DataFrame,
    seeds: DataFrame | Iterable[int],
    base_url: str,
    output_dir: str,
    page_start: int = 1,
    page_max: int | None = None,
) -> DataFrame:
    """Build and return a typed registry from the listing pages of the requested vessel types.

    ``seeds`` is an iterable of type codes or a DataFrame with a ``type_code`` column. Writes three datasets under
    ``output_dir``: ``registry`` (CSV), ``quarantine`` (invalid pages) and ``fetch_list`` (CSV of page ranges left to
    crawl). Each is partitioned as ``type=<code>``, and only the partitions of the requested types are overwritten.
    """
    spark, seeds = pages.sparkSession, to_seeds_df(pages, seeds)
    listing_pages, requested_types = run_concurrently(
        spark,
        lambda: listings.scan_listings(pages, seeds, ["ships"]),
        lambda: _types(seeds),
    )

    def write_registry() -> DataFrame:
        registry = materialize(
            listings.extract_registry_rows(
                listings.truncate_at_last_page(listing_pages, page_start, page_max)
            ),
            "ships",
        )
        if empty_types := sorted(requested_types - _types(registry)):
            log.warning("no ships found for the vessel types %s", empty_types)
        write_listing_csv(registry, f"{output_dir}/registry", empty_types)
        return registry

    def find_stale_types(report: DataFrame, path: str) -> set[int]:
        """Return the requested types that have a partition from an earlier run but no rows in ``report``."""
        existing_types = {
            code
            for name in list_names(spark, path)
            for code in requested_types
            if name == f"type={code}"
        }
        return existing_types and existing_types - _types(report)

    def write_quarantine() -> None:
        invalid_pages = listing_pages.filter("reason IS NOT NULL")
        path = f"{output_dir}/quarantine"
        for code in find_stale_types(invalid_pages, path):
            write_snapshot(
                quarantine_pages(listing_pages, "listing").limit(0),
                f"{path}/type={code}",
            )
        writer = invalid_pages.selectExpr(
            "page_id", "url", "reason", "type_code AS type"
        ).write.partitionBy("type")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )

    def write_gaps() -> None:
        gaps = listings.find_listing_gaps(
            listing_pages, seeds, base_url, page_start, page_max
        )
        path = f"{output_dir}/fetch_list"
        write_listing_csv(gaps, path, find_stale_types(gaps, path), order="first_page")

    return run_concurrently(spark, write_registry, write_quarantine, write_gaps)[0]


def export_registry(
    registry: DataFrame, seeds: DataFrame | Iterable[int], output_dir: str
) -> DataFrame:
    """Export the requested vessel types of a typed registry to ``listings/type_code=<code>`` in the listing layout.

    Other partitions are left unchanged. Returns the whole directory, read back with the importer used for external
    files, with ``row_no`` numbered consecutively across each type's files.
    """
    path = f"{output_dir}/listings"
    requested_types = _types(to_seeds_df(registry, seeds))
    requested_rows = registry.filter(col("type_code").isin(requested_types))
    export_listing_csv(requested_rows, path, requested_types - _types(requested_rows))

    files = exports.read_export_folder(registry.sparkSession, path)
    records = materialize(
        exports.conform_exports(files.withColumn("file_id", col("file_name"))),
        "exported",
    )
    type_code = regexp_extract("file_id", "/type_code=(-?[0-9]+)/[^/]*$", 1).cast("int")
    sliced = records.withColumns(
        {"type_code": type_code, SLICE_COLUMN: col("file_id"), "rows": lit(1)}
    )
    numbered = with_running_totals(sliced, ["type_code"], ["row_no"], "rows")
    return numbered.selectExpr(
        "type_code",
        "rows_so_far AS row_no",
        "layout",
        *LAYOUTS["listing"].columns.values(),
    )


def _types(df: DataFrame) -> set[int]:
    return {row.type_code for row in listings.get_distinct_type_codes(df).collect()}


def plan_listing_fetches(
    pages: DataFrame,
    seeds: DataFrame | Iterable[int],
    base_url: str,
    output_dir: str,
    page_start: int = 1,
) -> DataFrame:
    """Write and return ``fetch_list``, the listing pages that a restarted crawl still has to fetch."""
    seeds = to_seeds_df(pages, seeds)
    backlog = listings.listing_backlog(
        listings.scan_listings(pages, seeds), seeds, base_url, page_start
    )
    return write_fetch_list(backlog, f"{output_dir}/fetch_list")


def snapshot_candidates(raw_registry: DataFrame, output_dir: str) -> DataFrame:
    """Save the large ships as the typed tables ``candidates/segment=lng`` and ``candidates/segment=non_lng``."""
    return write_snapshot(
        select_registry_candidates(raw_registry),
        f"{output_dir}/candidates",
        partition_by="segment",
    )


def read_exports(files: DataFrame, output_dir: str) -> DataFrame:
    """Return every cell of the incoming CSV files as a string. Files with an unknown layout go to ``quarantine``."""
    write_snapshot(exports.quarantine_exports(files), f"{output_dir}/quarantine")
    return exports.explode_export_cells(files)


def import_exports(files: DataFrame, output_dir: str) -> DataFrame:
    """Load incoming CSV files into the typed table ``vessels``. Files with an unknown layout go to ``quarantine``."""
    vessels, _ = run_concurrently(
        files.sparkSession,
        lambda: write_snapshot(exports.conform_exports(files), f"{output_dir}/vessels"),
        lambda: write_snapshot(
            exports.quarantine_exports(files), f"{output_dir}/quarantine"
        ),
    )
    return vessels


def import_large_export(
    spark: SparkSession, path: str, layout: str, output_dir: str
) -> DataFrame:
    """Load CSV files of any size that share a header into ``vessels``, without reading whole files into memory."""
    vessels = exports.conform_registry(read_vessel_csv(spark, path, layout), layout)
    return write_snapshot(vessels, f"{output_dir}/vessels")


def to_seeds_df(df: DataFrame, seeds: DataFrame | Iterable[int]) -> DataFrame:
    """Return ``seeds`` as a DataFrame of type codes, creating it in the SparkSession of ``df`` if needed."""
    if isinstance(seeds, DataFrame):
        return seeds
    codes = lit(list(seeds)).cast("array<int>")
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(codes).alias("type_code")
    )
