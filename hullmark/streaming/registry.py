"""Incrementally update the registry as the crawler stores listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hullmark.operators.registry import drop_missing_imo
from hullmark.primitives.merging import build_latest_value_aggs, add_as_of_columns
from hullmark.session import cached, run_concurrently
from hullmark.sources.pages import VESSEL_COLUMNS, extract_listing_rows, scan_pages
from hullmark.sources.stored_table import TableLayout
from hullmark.streaming.feeds import start_job

_TEXT_COLUMNS = ("ship_name", "ship_type", "country")
_VERSIONED_COLUMNS_DDL = ", ".join(
    f"{col} {'string' if col in _TEXT_COLUMNS else 'bigint'}, {col}_as_of struct<page_id bigint, pos int>"
    for col in VESSEL_COLUMNS
)


def _merge_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy("imo").agg(
        *build_latest_value_aggs(VESSEL_COLUMNS),
        F.sum("n_listings").alias("n_listings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


LIVE_REGISTRY = TableLayout(
    "live_registry",
    f"imo string, {_VERSIONED_COLUMNS_DDL}, n_listings bigint, first_seen timestamp, last_seen timestamp",
    merge=_merge_listings,
)
REJECTED_PAGES = TableLayout(
    "rejected_pages", "page_id bigint, url string, fetched_at timestamp, reason string"
)


def maintain_registry(
    pages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert one row per IMO into ``LIVE_REGISTRY``, taking each column from the latest listing with a value for it.

    Listings are ordered by ``page_id`` and position on the page, so pages may arrive out of order, but each stored
    page must be delivered only once. Invalid pages are written to ``REJECTED_PAGES``.
    """
    spark = pages.sparkSession
    registry_table = LIVE_REGISTRY.open(spark, output_dir)
    rejected_table = REJECTED_PAGES.open(spark, output_dir)

    def process_batch(parsed_pages: DataFrame, batch_id: int) -> None:
        with cached(parsed_pages):
            ships = drop_missing_imo(
                extract_listing_rows(parsed_pages, ["page_id", "fetched_at"]),
                strip=False,
            )
            listings = add_as_of_columns(
                ships, VESSEL_COLUMNS, ["page_id", "pos"]
            ).selectExpr(
                "*",
                "1 AS n_listings",
                "fetched_at AS first_seen",
                "fetched_at AS last_seen",
            )
            run_concurrently(
                spark,
                lambda: rejected_table.append(
                    parsed_pages.filter("reason IS NOT NULL"), batch_id
                ),
                lambda: registry_table.upsert(listings, batch_id),
            )

    return start_job(
        scan_pages(pages, "listing", ["ships"]), process_batch, output_dir, interval
    )
