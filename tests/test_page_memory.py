"""Memory usage of page parsing in Python workers. All pages are synthetic and deliberately padded or malformed."""

import tracemalloc

import pyarrow as pa
import pytest

from hullmark.plans import crawl
from hullmark.sources import markup, pages
from tests.handmade import (
    detail_html,
    detail_page,
    make_df,
    listing_html,
    listing_page,
    ship_row_html,
    write_tables,
)
from tests.helpers import settings, collect_sorted_tuples

N_PAGES = 800
PAGE_NUMBERS = range(1, N_PAGES + 1)
PADDING = f"<!--{'x' * 50_000}-->"
MAX_WORKER_BYTES = 24 * 1024 * 1024


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write 40 MB each of listing and detail pages. Odd-numbered pages are late (listings) or malformed (details)."""
    listings = [
        listing_page(
            i,
            711,
            i,
            PADDING + listing_html([ship_row_html(i)], N_PAGES),
            hours=i % 2 * 1000,
        )
        for i in PAGE_NUMBERS
    ]
    details = [
        detail_page(i, i, PADDING if i % 2 else PADDING + detail_html())
        for i in PAGE_NUMBERS
    ]
    data_dir = tmp_path_factory.mktemp("bulky")
    return write_tables(
        data_dir,
        listing_pages=listings,
        detail_pages=details,
        crawl_requests=[(1, 711)],
    )


@pytest.fixture
def in_little_memory(spark, bulky_dir, tmp_path, monkeypatch):
    """Provide a query runner that uses one task per page table, checks peak memory and collects the given columns."""
    read_pages = markup.read_pages

    def traced_read_pages(batches, **options):
        pa.array([""]).take(
            [0]
        )  # Trigger Arrow's lazy imports so they don't count toward peak memory.
        tracemalloc.start()
        try:
            yield from read_pages(batches, **options)
            (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
        finally:
            tracemalloc.stop()

    def run_query(query, *cols) -> list[tuple]:
        rows = collect_sorted_tuples(query(spark, bulky_dir), *cols)
        assert (
            max(int(peak_file.name) for peak_file in tmp_path.iterdir())
            < MAX_WORKER_BYTES
        )
        return rows

    monkeypatch.setattr(markup, "read_pages", traced_read_pages)
    monkeypatch.setattr(pages, "spread", lambda df: df.coalesce(1))
    return run_query


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_scan_pages_preserves_all_columns_for_any_html_length(spark, batch_rows):
    texts = [None, "", " \n" * 600, "a\r\nØ\0\N{SHIP}" * 300_000, None]
    texts += [
        char * length for char in "x\N{SHIP}" for length in (1, 511, 512, 513, 1024)
    ]
    rows = [
        {"page_id": i // 2 or None, "url": f"/{i}", "html": html}
        for i, html in enumerate(texts)
    ] * 2
    pages_df = make_df(spark, "listing_pages", rows).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        scanned_df = pages.scan_pages(pages_df, "listing", keep_rejected_html=True)
        assert collect_sorted_tuples(
            scanned_df.drop("reason")
        ) == collect_sorted_tuples(pages_df)


def test_long_tags_are_not_retained_across_pages():
    tracemalloc.start()
    try:
        for i in PAGE_NUMBERS:
            data_uri = f"data:{i}{'x' * 50_000}"
            page = markup.HtmlPage(f"<img src='{data_uri}'>")
            assert page.attributes(page.first("img"))["src"] == data_uri
        assert tracemalloc.get_traced_memory()[1] < MAX_WORKER_BYTES
    finally:
        tracemalloc.stop()


def test_build_registry_uses_bounded_memory(in_little_memory):
    assert in_little_memory(crawl.build_registry, "row_no", "imo") == [
        (i, str(i)) for i in PAGE_NUMBERS
    ]


def test_refresh_registry_types_uses_bounded_memory(in_little_memory):
    assert in_little_memory(crawl.refresh_registry_types, "page_no", "imo") == [
        (i, str(i)) for i in PAGE_NUMBERS
    ]


def test_quarantine_pages_uses_bounded_memory(in_little_memory):
    expected = [("detail", i, "no_ais_data") for i in PAGE_NUMBERS[::2]]
    assert (
        in_little_memory(crawl.quarantine_pages, "kind", "page_id", "reason")
        == expected
    )


def test_listing_changes_uses_bounded_memory(in_little_memory):
    expected = sorted((str(i), "added") for i in PAGE_NUMBERS[::2])
    assert in_little_memory(crawl.listing_changes, "imo", "change") == expected


def test_rebuild_fleet_database_uses_bounded_memory(in_little_memory):
    expected = sorted((str(i), i % 2 == 0) for i in PAGE_NUMBERS)
    assert in_little_memory(crawl.rebuild_fleet_database, "imo", "enriched") == expected
