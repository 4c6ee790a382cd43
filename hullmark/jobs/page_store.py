"""Validation and compaction jobs for the store of fetched pages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length

from hullmark.operators.page_store import (
    count_page_snapshots,
    get_latest_page_ids,
    parse_selected_pages,
)
from hullmark.session import run_concurrently, materialize
from hullmark.sources.pages import quarantine_pages, scan_pages
from hullmark.sources.tables import write_snapshot


def validate_page_store(
    pages_by_kind: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Validate every page snapshot and write invalid ones to ``quarantine`` with their rejection reason and HTML.

    ``is_current`` marks snapshots that have not been superseded by a newer one.
    """

    def find_invalid_pages(kind: str, pages: DataFrame) -> DataFrame:
        scanned_pages = scan_pages(
            pages.select("page_id", "url", "html"), kind, keep_rejected_html=True
        )
        latest_ids = get_latest_page_ids(pages).selectExpr(
            "page_id", "true AS is_current"
        )
        return (
            scanned_pages.filter("reason IS NOT NULL")
            .join(latest_ids, "page_id", "left")
            .selectExpr(
                f"'{kind}' AS kind",
                "page_id",
                "url",
                "reason",
                "is_current IS NOT NULL AS is_current",
                "rejected_html AS html",
            )
        )

    invalid_pages = reduce(
        DataFrame.union,
        (find_invalid_pages(kind, pages) for kind, pages in pages_by_kind.items()),
    )
    return write_snapshot(invalid_pages, f"{output_dir}/quarantine")


def compact_page_store(
    listing_pages: DataFrame, detail_pages: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return a new ``pages`` store containing only the latest snapshot of each URL.

    A listing whose latest snapshot is invalid is excluded and recorded in ``evicted``, so that it is fetched again.
    Snapshots are selected by id first, and the HTML is then joined back on the unique ``page_id``.
    """

    def get_valid_listing_ids() -> DataFrame:
        latest_ids = materialize(
            count_page_snapshots(listing_pages), "current-listings"
        )
        invalid_pages = parse_selected_pages(
            listing_pages, latest_ids, partial(quarantine_pages, kind="listing")
        )
        return latest_ids.join(
            write_snapshot(invalid_pages, f"{output_dir}/evicted"),
            "page_id",
            "left_anti",
        )

    def with_html(kind: str, pages: DataFrame, retained_ids: DataFrame) -> DataFrame:
        metadata_cols = {
            "kind": lit(kind),
            "html_bytes": octet_length("html").cast("bigint"),
        }
        return pages.join(retained_ids, "page_id").withColumns(metadata_cols)

    listing_ids, detail_ids = run_concurrently(
        listing_pages.sparkSession,
        get_valid_listing_ids,
        lambda: materialize(count_page_snapshots(detail_pages), "current-details"),
    )
    compacted = with_html("listing", listing_pages, listing_ids).unionByName(
        with_html("detail", detail_pages, detail_ids)
    )
    return write_snapshot(compacted, f"{output_dir}/pages", partition_by="kind")
