"""Queries over pages crawled from the vessel site and over incoming CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hullmark.jobs import details, fleet_database, page_store, registry, vessels
from hullmark.operators import enrichment, listings
from hullmark.operators.page_store import filter_fetched_before
from hullmark.plans.settings import CUTOFF, SITE_URL
from hullmark.session import new_scratch_path
from hullmark.sources import pages
from hullmark.sources.csv_files import read_listing_csv, read_vessels
from hullmark.sources.tables import read_table, read_tables, table_path

CRUDE_AND_LNG_TYPE_CODES = (711, 714)

_MAIN_ATTRIBUTES = ("ship_type", "flag", "draught", "nt", "dw")


def vessel_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's vessel types and their codes.

    Types are parsed from the latest stored search form. A registry can be built for any of these codes.
    """
    return listings.build_vessel_type_catalog(
        read_table(spark, data_dir, "index_pages")
    )


def extract_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed vessel rows from every stored listing page.

    Returns one row per page and row position. Older copies are included so that any registry value can be traced to
    its source page. Invalid pages produce no rows.
    """
    return pages.extract_listing_rows(
        read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    )


def listing_pagination(
    spark: SparkSession, data_dir: str, page_start: int = 2, page_max: int = 40
) -> DataFrame:
    """Return each listing page's reported page count and whether a crawl over the given page range would use it.

    The result has one row per vessel type and page number, which helps diagnose where and why pagination stopped.
    """
    paginated = listings.scan_listings(
        read_table(spark, data_dir, "listing_pages")
    ).filter("type_code >= 0")
    states = listings.add_pagination_state(paginated, page_start, page_max)
    return states.select("type_code", "page_no", "page_id", "page_last", "state")


def listing_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages that a restarted crawl still needs to fetch.

    The result has one row per missing or invalid page of a requested type, up to the highest page count reported for
    that type. The backlog is also written as CSV for the crawler.
    """
    listing_pages, seeds = read_tables(
        spark, data_dir, "listing_pages", "crawl_requests"
    )
    return registry.plan_listing_fetches(
        listing_pages, seeds, SITE_URL, new_scratch_path(spark, "listing-backlog")
    )


def listing_changes(
    spark: SparkSession, data_dir: str, since: datetime = CUTOFF
) -> DataFrame:
    """Detect vessels that were added, removed or changed in the listings.

    Returns one row per IMO that differs between the page store as of ``since`` and its current state, with the old
    and new name, country and tonnage.
    """
    return listings.detect_listing_changes(
        read_table(spark, data_dir, "listing_pages"), since
    )


def build_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed registry for all requested vessel types and write it as CSV per type.

    Returns one row per vessel on each type's current, valid pages, up to and including its final page. Vessels listed
    more than once are not deduplicated.
    """
    listing_pages, seeds = read_tables(
        spark, data_dir, "listing_pages", "crawl_requests"
    )
    return registry.build_registry(
        listing_pages, seeds, SITE_URL, new_scratch_path(spark, "registry")
    )


def refresh_registry_types(
    spark: SparkSession,
    data_dir: str,
    type_codes: Sequence[int] = CRUDE_AND_LNG_TYPE_CODES,
    built_at: datetime = CUTOFF,
) -> DataFrame:
    """Build the CSV registry as of ``built_at``, then refresh only the given vessel types.

    Tanker listings are refreshed more often than the rest. Files for other types are left unchanged, and the whole
    output directory is read back and returned.
    """
    listing_pages, seeds = read_tables(
        spark, data_dir, "listing_pages", "crawl_requests"
    )
    output_dir = new_scratch_path(spark, "registry")
    registry.build_registry(
        filter_fetched_before(listing_pages, built_at), seeds, SITE_URL, output_dir
    )
    refreshed = registry.build_registry(listing_pages, type_codes, SITE_URL, output_dir)
    return (
        read_listing_csv(spark, f"{output_dir}/registry")
        .select(*refreshed.columns)
        .drop("row_no", "detail_path")
    )


def export_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry as CSV in the listing layout and read it back.

    Returns one row per exported record. The files are read like any external input, to show what consumers receive.
    """
    seeds = read_table(spark, data_dir, "crawl_requests")
    return registry.export_registry(
        build_registry(spark, data_dir), seeds, new_scratch_path(spark, "listings")
    )


def extract_ais_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label-value pairs from the live AIS section of every detail page.

    Returns one row per page and pair without deduplication, so older copies and duplicate labels are included.
    """
    return pages.extract_ais_params(
        read_table(spark, data_dir, "detail_pages").select("page_id", "html")
    )


def extract_master_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label-value pairs from the master data section of every detail page.

    Returns one row per page and pair, including older copies and duplicate labels. Placeholders such as ``N/A``
    become empty values.
    """
    return pages.extract_master_params(
        read_table(spark, data_dir, "detail_pages").select("page_id", "html")
    )


def extract_last_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vessel's last report time from each detail page, along with the report's age at fetch time.

    Returns one row per valid stored copy. A large ``age_s`` means that the page's AIS data is stale and unreliable.
    """
    return pages.extract_last_report(read_table(spark, data_dir, "detail_pages"))


def detail_page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the deduplicated attributes from each vessel's current detail page.

    Returns one row per URL and label, keeping the last value and stripping units. Enrichment merges these values
    into the registry.
    """
    return enrichment.extract_detail_attributes(
        read_table(spark, data_dir, "detail_pages")
    )


def detail_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each vessel's flag, type and tonnage.

    Returns one row per URL, label and run of equal values across the stored copies, for point-in-time lookups of a
    vessel's attributes.
    """
    return enrichment.build_attribute_history(
        read_table(spark, data_dir, "detail_pages")
    )


def page_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the labels on detail pages, including how often they are populated and when they were seen.

    Returns one row per section and exact label. A new spelling or a label that disappears is an early sign of a page
    layout change.
    """
    return enrichment.profile_labels(read_table(spark, data_dir, "detail_pages"))


def detail_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail pages that a restarted enrichment still needs to fetch.

    The result has one row per missing or invalid page, regardless of how many registry rows reference it. The backlog
    is also written as CSV for the crawler.
    """
    registry_raw, detail_pages = read_tables(
        spark, data_dir, "registry_raw", "detail_pages"
    )
    return details.plan_detail_fetches(
        registry_raw, detail_pages, SITE_URL, new_scratch_path(spark, "detail-backlog")
    )


def build_details(
    spark: SparkSession, data_dir: str, head: int | None = None
) -> DataFrame:
    """Enrich the registry's large non-LNG vessels from their detail pages and write the result as CSV.

    Returns one row per candidate. ``status`` indicates whether it was enriched or had a missing link, a missing page
    or an invalid page.
    """
    registry_raw = read_vessels(spark, table_path(data_dir, "registry_raw"), "registry")
    detail_pages = read_table(spark, data_dir, "detail_pages")
    enriched = details.build_details(
        registry_raw, detail_pages, SITE_URL, new_scratch_path(spark, "details"), head
    )
    return enriched.select(
        "row_seq",
        "imo",
        "status",
        "ship_type",
        "gt",
        "length_m",
        "width_m",
        *enrichment.ATTRIBUTE_COLUMNS,
    )


def build_details_head(spark: SparkSession, data_dir: str, head: int = 50) -> DataFrame:
    """Enrich only the first ``head`` candidates and number them in file order.

    Only their pages are parsed, so this is a cheap smoke test for a new registry or page store.
    """
    preview = build_details(spark, data_dir, head).select(
        "row_seq", "imo", "status", *_MAIN_ATTRIBUTES
    )
    return preview.selectExpr(
        "row_seq",
        "row_number() OVER (ORDER BY row_seq) AS head_pos",
        "* EXCEPT (row_seq)",
    )


def clean_enriched_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment and clean the details CSV it writes, returning one row per IMO.

    The cleaning job reads only that CSV, just as it does when the two jobs run separately.
    """
    registry_raw, detail_pages = read_tables(
        spark, data_dir, "registry_raw", "detail_pages"
    )
    output_dir = new_scratch_path(spark, "details")
    details.build_details(registry_raw, detail_pages, SITE_URL, output_dir)
    return vessels.save_clean_vessels(
        read_vessels(spark, f"{output_dir}/details", "details"), output_dir
    )


def resume_build_details(
    spark: SparkSession, data_dir: str, stopped_at: datetime = CUTOFF
) -> DataFrame:
    """Run the enrichment up to ``stopped_at``, then resume it and flag the reprocessed rows.

    The result matches an uninterrupted run, but the second run parses only pages that the first did not use.
    """
    registry_raw, detail_pages = read_tables(
        spark, data_dir, "registry_raw", "detail_pages"
    )
    output_dir = new_scratch_path(spark, "details")
    details.resume_details(
        registry_raw,
        filter_fetched_before(detail_pages, stopped_at),
        SITE_URL,
        output_dir,
    )
    resumed = details.resume_details(registry_raw, detail_pages, SITE_URL, output_dir)
    is_reprocessed = "NOT page_id <=> first_page_id AS redone"
    return resumed.selectExpr(
        "row_seq",
        "imo",
        "first_status",
        "status",
        "page_id",
        is_reprocessed,
        *_MAIN_ATTRIBUTES,
    )


def rebuild_fleet_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fleet database from stored pages alone, returning one enriched row per large vessel.

    Listing, selection and enrichment run as one job that checkpoints each stage and can resume after an interruption.
    """
    tables = read_tables(
        spark, data_dir, "listing_pages", "crawl_requests", "detail_pages"
    )
    return fleet_database.rebuild_fleet_database(
        *tables, SITE_URL, new_scratch_path(spark, "fleet-database")
    )


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid stored pages and return each with its rejection reason.

    The copies are saved with their HTML for inspection. ``is_current`` marks those not superseded by a later copy.
    """
    pages_by_kind = {
        kind: read_table(spark, data_dir, f"{kind}_pages") for kind in pages.PAGE_KINDS
    }
    return page_store.validate_page_store(
        pages_by_kind, new_scratch_path(spark, "quarantine")
    ).drop("html")


def compact_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the page store, keeping only the current copy of each URL and evicting invalid listings.

    Returns one row per remaining URL, with its copy count and distinct version count before compaction. Evicted
    listings will be refetched.
    """
    tables = read_tables(spark, data_dir, "listing_pages", "detail_pages")
    compacted = page_store.compact_page_store(
        *tables, new_scratch_path(spark, "page-store")
    )
    return compacted.select(
        "kind", "url", "page_id", "fetched_at", "html_bytes", "n_copies", "n_versions"
    )


def read_vessel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every cell of the incoming CSV files as a string, in source order.

    Returns one row per file, record and column, with values unmodified. If a header matches no known layout, the
    entire file is quarantined.
    """
    return registry.read_exports(
        read_table(spark, data_dir, "export_files"), new_scratch_path(spark, "exports")
    )


def conform_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform incoming CSV files in all three layouts to a single typed vessel schema.

    Returns one row per record with common column names, so that files of any layout can be queried together.
    """
    files = read_table(spark, data_dir, "export_files")
    return registry.import_exports(files, new_scratch_path(spark, "exports")).drop(
        "other_cells"
    )
