"""Resumable job that parses stored listings, selects candidates and enriches them, producing one row per large ship."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hullmark.functions.measures import parse_decimal
from hullmark.functions.text import trim_whitespace
from hullmark.jobs.registry import to_seeds_df
from hullmark.operators import enrichment, listings
from hullmark.operators.page_store import resolve_pages
from hullmark.operators.registry import (
    drop_missing_imo,
    select_candidates,
    split_non_lng_lng,
)
from hullmark.primitives.merging import latest_per_imo
from hullmark.session import materialize
from hullmark.sources.files import exists
from hullmark.sources.pages import VESSEL_COLUMNS, quarantine_pages
from hullmark.sources.tables import require_columns, write_snapshot

log = logging.getLogger(__name__)

_LISTING_ORDER = ("type_code", "page_no", "pos")
_SHIP_COLUMNS = ("imo", *VESSEL_COLUMNS)
FLEET_COLUMNS = (*_SHIP_COLUMNS, "segment", "enriched", "flag", "nt", "draught_m")


def rebuild_fleet_database(
    listing_pages: DataFrame,
    seeds: DataFrame | Iterable[int],
    detail_pages: DataFrame,
    base_url: str,
    output_dir: str,
) -> DataFrame:
    """Write the ``registry``, ``candidates`` and ``fleet`` tables in order, and return ``fleet``.

    Each output folder holds one rebuild. Rerunning with the same folder resumes after the last completed stage;
    use a new folder for a full rebuild. Invalid pages are recorded under ``quarantine``.
    """
    spark = listing_pages.sparkSession

    def run_stage(
        name: str, build: Callable[[], DataFrame], required_cols: Sequence[str]
    ) -> DataFrame:
        path = f"{output_dir}/{name}"
        if exists(spark, f"{path}/_SUCCESS"):
            log.info("stage %s had already finished", name)
            table = spark.read.parquet(path)
        else:
            table = write_snapshot(build(), path)
        return require_columns(table, required_cols, f"the {name} stage").select(
            *required_cols
        )

    def build_registry() -> DataFrame:
        scanned_pages = listings.scan_listings(
            listing_pages, to_seeds_df(listing_pages, seeds), ["ships"]
        )
        write_snapshot(
            quarantine_pages(scanned_pages, "listing"),
            f"{output_dir}/quarantine/kind=listing",
        )
        return listings.extract_registry_rows(
            listings.truncate_at_last_page(scanned_pages)
        )

    def build_candidates() -> DataFrame:
        ships = latest_per_imo(drop_missing_imo(registry, strip=False), _LISTING_ORDER)
        return split_non_lng_lng(select_candidates(ships))

    def build_fleet() -> DataFrame:
        with_paths = candidates.withColumn(
            "detail_path", expr("if(segment = 'non_lng', detail_path, NULL)")
        )
        vessels = enrichment.with_detail_url(with_paths, base_url, "detail_path")
        details = materialize(
            resolve_pages(vessels, detail_pages, enrichment.page_details), "details"
        )
        write_snapshot(
            quarantine_pages(details, "detail"), f"{output_dir}/quarantine/kind=detail"
        )
        detail_cols = {
            "enriched": expr("status = 'enriched'"),
            "flag": expr("attrs['Flag']"),
            "nt": parse_decimal(trim_whitespace(expr("attrs['NT']"))),
            "draught_m": parse_decimal(trim_whitespace(expr("attrs['Draught']"))),
        }
        return (
            enrichment.enrich_vessels(vessels, details)
            .withColumns(detail_cols)
            .select(*FLEET_COLUMNS)
        )

    registry = run_stage(
        "registry", build_registry, (*_LISTING_ORDER, *_SHIP_COLUMNS, "detail_path")
    )
    candidates = run_stage(
        "candidates", build_candidates, (*_SHIP_COLUMNS, "detail_path", "segment")
    )
    return run_stage("fleet", build_fleet, FLEET_COLUMNS)
