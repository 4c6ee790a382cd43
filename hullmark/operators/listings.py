"""Build a vessel registry from stored search results: type catalog, pagination, and gap and change detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, desc, expr, format_string, lit, max_by, when

from hullmark.functions.text import regexp_extract_or_null
from hullmark.operators.page_store import (
    get_latest_pages,
    find_missing_pages,
    parse_selected_pages,
)
from hullmark.primitives.sequences import (
    SLICE_COLUMN,
    with_previous,
    with_running_totals,
)
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize
from hullmark.sources.pages import (
    extract_listing_rows,
    extract_pagination,
    extract_vessel_types,
    scan_pages,
)

# Template for building a listing page URL, and the regex for parsing one.
LISTING_PATH = "/vessels?type=%d&page=%d"
_LISTING_URL_PATTERN = r"/vessels\?type=(-?[0-9]+)&page=([0-9]+)\z"

PAGE_KEY = ("type_code", "page_no")
PAGES_PER_SLICE = 2048


def sort_type_catalog(types: DataFrame) -> DataFrame:
    """Deduplicate a search form's options by type code, keeping the last, and rank them by code in ``sort_pos``."""
    unique_types = types.groupBy("page_id", "type_code").agg(
        max_by("type_name", "pos").alias("type_name")
    )
    return unique_types.selectExpr(
        "type_code",
        "type_name",
        "row_number() OVER (PARTITION BY page_id ORDER BY type_code) AS sort_pos",
    )


def build_vessel_type_catalog(index_pages: DataFrame) -> DataFrame:
    """Extract the vessel types from the most recently stored search form."""
    return sort_type_catalog(
        extract_vessel_types(index_pages.orderBy(desc("page_id")).limit(1))
    )


def get_distinct_type_codes(seeds: DataFrame) -> DataFrame:
    """Return the distinct ``type_code`` values in ``seeds``."""
    return seeds.select("type_code").distinct()


def union_listing_pages(*batches: DataFrame) -> DataFrame:
    """Union the pages or rows of several crawls by column name, keeping duplicates. Missing columns become null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def scan_listings(
    pages: DataFrame, seeds: DataFrame | None = None, parts: Sequence[str] = ()
) -> DataFrame:
    """Parse and materialize the latest snapshot of each listing page, optionally limited to the types in ``seeds``.

    The output has ``type_code``, ``page_no``, ``reason``, ``page_last`` and any requested ``parts``. All snapshots are
    parsed in their input partitions before deduplication, which avoids shuffling HTML.
    """
    key_cols = {
        "type_code": regexp_extract_or_null("url", _LISTING_URL_PATTERN, 1).try_cast(
            "int"
        ),
        "page_no": regexp_extract_or_null("url", _LISTING_URL_PATTERN, 2).try_cast(
            "bigint"
        ),
    }
    listing_pages = pages.withColumns(key_cols).filter(
        "type_code IS NOT NULL AND page_no >= 1"
    )
    if seeds is not None:
        listing_pages = join_lookup(
            listing_pages, seeds.select("type_code"), ["type_code"], "left_semi"
        )
    scanned = scan_pages(listing_pages, "listing", ["pagination", *parts])
    return materialize(
        get_latest_pages(extract_pagination(scanned), PAGE_KEY), "listings"
    )


def add_pagination_state(
    listings: DataFrame, page_start: int = 1, page_max: int | None = None
) -> DataFrame:
    """Add ``state``, classifying each scanned page for a crawl from ``page_start`` to at most ``page_max``.

    Each type's crawl stops at the first valid page that reaches its own reported page count or ``page_max``, or that
    reports no count. That page is ``last``; the others are ``broken``, ``before_start``, ``kept`` or ``after_last``.
    """
    _validate_page_start(page_start)
    has_reached_max = "false" if page_max is None else f"page_no >= {page_max:d}"
    stop_pages = (
        listings.filter(f"reason IS NULL AND page_no >= {page_start:d}")
        .filter(f"page_last IS NULL OR page_no >= page_last OR {has_reached_max}")
        .groupBy("type_code")
        .agg(F.min("page_no").alias("stop_no"))
    )
    state = f"""CASE WHEN reason IS NOT NULL THEN 'broken'
                     WHEN page_no < {page_start:d} THEN 'before_start'
                     WHEN page_no > stop_no THEN 'after_last'
                     WHEN page_no = stop_no THEN 'last'
                     ELSE 'kept' END"""
    return (
        join_lookup(listings, stop_pages, ["type_code"], "left")
        .withColumn("state", expr(state))
        .drop("stop_no")
    )


def truncate_at_last_page(
    listings: DataFrame, page_start: int = 1, page_max: int | None = None
) -> DataFrame:
    """Return the valid pages of each type from ``page_start`` through its ``last`` page."""
    return (
        add_pagination_state(listings, page_start, page_max)
        .filter("state IN ('kept', 'last')")
        .drop("state")
    )


def extract_registry_rows(listings: DataFrame) -> DataFrame:
    """Extract the vessel rows from scanned pages, with a sequential ``row_no`` across all pages of each type."""
    with_counts = listings.selectExpr(
        *PAGE_KEY, "reason", "ships", "size(ships) AS n_ships"
    )
    sliced = with_counts.withColumn(
        SLICE_COLUMN, expr(f"page_no div {PAGES_PER_SLICE}")
    )
    with_totals = with_running_totals(sliced, ["type_code"], ["page_no"], "n_ships")
    rows = extract_listing_rows(with_totals, [*PAGE_KEY, "n_ships", "n_ships_so_far"])
    return rows.selectExpr(
        *PAGE_KEY,
        "pos",
        "n_ships_so_far - n_ships + pos AS row_no",
        "* EXCEPT (type_code, page_no, pos, n_ships, n_ships_so_far)",
    )


def build_listing_requests(
    types: DataFrame, base_url: str, page_start: int = 1, page_max: int | None = None
) -> DataFrame:
    """Generate one URL per ``type_code`` and page up to its ``page_last``. The start page is always included.

    Page ranges are sliced and repartitioned before being exploded, which spreads a skewed type across many tasks.
    """
    _validate_page_start(page_start)
    return (
        types.selectExpr(
            "type_code",
            f"{_last_requested_page_sql(page_start, page_max)} - {page_start:d} AS n_more",
        )
        .withColumn("skipped", expr(f"explode(sequence(0, n_more, {PAGES_PER_SLICE}))"))
        .repartition(
            types.sparkSession.sparkContext.defaultParallelism, "type_code", "skipped"
        )
        .withColumn(
            "step",
            expr(
                f"explode(sequence(0, least(n_more - skipped, {PAGES_PER_SLICE - 1})))"
            ),
        )
        .selectExpr("type_code", f"{page_start:d} + skipped + step AS page_no")
        .withColumn(
            "url", concat(lit(base_url), format_string(LISTING_PATH, *PAGE_KEY))
        )
    )


def listing_backlog(
    listings: DataFrame,
    seeds: DataFrame,
    base_url: str,
    page_start: int = 1,
    page_max: int | None = None,
) -> DataFrame:
    """Return the missing or broken pages of the requested types, up to each type's highest reported page count."""
    requests = build_listing_requests(
        _get_reported_page_counts(listings, seeds), base_url, page_start, page_max
    )
    return find_missing_pages(
        requests, listings, listings.filter("reason IS NOT NULL"), PAGE_KEY
    )


def find_listing_gaps(
    listings: DataFrame,
    seeds: DataFrame,
    base_url: str,
    page_start: int = 1,
    page_max: int | None = None,
) -> DataFrame:
    """Return the ``listing_backlog`` as ranges from ``first_page`` through ``last_page``, with the first page's ``url``.

    Uses a sweep line, so cost scales with the stored pages rather than the reported page count. The requested range
    contributes +1 and each stored page -1 over its own interval. A gap runs from each increase to the next decrease.
    """
    _validate_page_start(page_start)
    last_pages = _get_reported_page_counts(listings, seeds).selectExpr(
        "type_code", f"{_last_requested_page_sql(page_start, page_max)} AS last_no"
    )
    stored_pages = join_lookup(
        listings.select(*PAGE_KEY, "reason"), last_pages, ["type_code"]
    )
    stored_pages = stored_pages.filter(f"page_no BETWEEN {page_start:d} AND last_no")
    boundaries = (
        last_pages.selectExpr(
            "type_code",
            f"stack(2, {page_start - 1:d}L, 1, last_no, -1) AS (behind_no, step)",
        )
        .union(
            stored_pages.selectExpr(
                "type_code", "stack(2, page_no - 1, -1, page_no, 1)"
            )
        )
        .groupBy("type_code", "behind_no")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn(SLICE_COLUMN, expr(f"behind_no div {PAGES_PER_SLICE}"))
    )
    return (
        with_previous(
            boundaries, ["type_code"], ["behind_no"], "rise_no", F.col("behind_no")
        )
        .filter("step < 0")
        .selectExpr(
            "type_code",
            "rise_no + 1 AS first_page",
            "behind_no AS last_page",
            "'missing' AS reason",
        )
        .union(
            stored_pages.filter("reason IS NOT NULL").selectExpr(
                "type_code", "page_no", "page_no", "'broken'"
            )
        )
        .withColumn(
            "url",
            concat(
                lit(base_url), format_string(LISTING_PATH, "type_code", "first_page")
            ),
        )
    )


def _get_reported_page_counts(listings: DataFrame, seeds: DataFrame) -> DataFrame:
    page_counts = listings.select("type_code", "page_last").union(
        seeds.selectExpr("type_code", "NULL")
    )
    return page_counts.groupBy("type_code").agg(F.max("page_last").alias("page_last"))


def _last_requested_page_sql(page_start: int, page_max: int | None) -> str:
    last_page_sql = (
        "coalesce(page_last, 0)"
        if page_max is None
        else f"least(coalesce(page_last, 0), {page_max:d})"
    )
    return f"greatest({last_page_sql}, {page_start:d})"


def detect_listing_changes(pages: DataFrame, since: datetime) -> DataFrame:
    """Return the vessels added, removed or changed in the listings, compared with the page store as of ``since``.

    Only each URL's latest snapshot before ``since`` and its latest overall are compared, and none is parsed twice.
    """
    old_id = F.max(when(F.col("fetched_at") < since, F.col("page_id"))).alias("old_id")
    snapshots = (
        pages.groupBy("url")
        .agg(old_id, F.max("page_id").alias("new_id"))
        .withColumn("page_id", expr("explode(array_distinct(array(old_id, new_id)))"))
        .selectExpr(
            "page_id", "page_id <=> old_id AS is_old", "page_id = new_id AS is_new"
        )
    )
    rows = parse_selected_pages(
        pages.select("page_id", "html"), snapshots.dropna(), extract_listing_rows
    ).join(snapshots, "page_id")
    tracked_cols = ("ship_name", "country", "gt")
    snapshot_aggs = [
        expr(
            f"max_by(struct({', '.join(tracked_cols)}), if(is_{side}, struct(page_id, pos), NULL))"
        ).alias(side)
        for side in ("old", "new")
    ]
    has_changed = " OR ".join(f"old.{col} != new.{col}" for col in tracked_cols)
    change = f"CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN {has_changed} THEN 'changed' END"
    value_exprs = (
        f"{side}.{col} AS {side}_{col}"
        for col in tracked_cols
        for side in ("old", "new")
    )
    vessels = rows.filter("imo != ''").groupBy("imo").agg(*snapshot_aggs)
    return vessels.selectExpr("imo", f"{change} AS change", *value_exprs).filter(
        "change IS NOT NULL"
    )


def _validate_page_start(page_start: int) -> None:
    if page_start < 1:
        raise ValueError(
            f"pages count from 1, so a crawl cannot start at page {page_start}"
        )
