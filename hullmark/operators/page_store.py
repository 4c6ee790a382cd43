"""Page store lookups. A URL may have multiple snapshots; the one with the highest ``page_id`` is the latest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, sha2

from hullmark.primitives.merging import latest_row
from hullmark.primitives.skew import AdaptiveLookup
from hullmark.session import materialize

Parser = Callable[[DataFrame], DataFrame]


def filter_fetched_before(pages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the pages fetched before ``cutoff``."""
    return pages.filter(col("fetched_at") < cutoff)


def get_latest_pages(pages: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Return the latest snapshot of each page, even if invalid. This shuffles entire rows, so parse them first."""
    return latest_row(pages, keys, ["page_id"])


def get_latest_page_ids(pages: DataFrame) -> DataFrame:
    """Return the latest ``page_id`` for each ``url`` without reading the HTML."""
    return pages.groupBy("url").agg(F.max("page_id").alias("page_id"))


def resolve_pages(
    requests: DataFrame, pages: DataFrame, parse: Parser = lambda pages: pages
) -> DataFrame:
    """Apply ``parse`` to the latest snapshot of each distinct requested URL in the store.

    Snapshots are selected without their HTML, so a URL with many snapshots cannot overload a task.
    """
    selected_ids = (
        get_latest_page_ids(pages)
        .join(requests.select("url").distinct(), "url")
        .select("page_id")
    )
    return parse_selected_pages(pages, selected_ids, parse)


def parse_selected_pages(
    pages: DataFrame, selected_ids: DataFrame, parse: Parser
) -> DataFrame:
    """Apply ``parse`` to the pages whose ``page_id`` is in ``selected_ids``, without shuffling the HTML.

    The IDs are broadcast if the table is small. Otherwise all pages are parsed and the much smaller output is joined.
    """
    id_lookup = AdaptiveLookup(
        materialize(selected_ids.select("page_id"), "page-ids"), ["page_id"]
    )
    if id_lookup.is_small:
        return parse(id_lookup.join(pages, "left_semi"))
    return parse(pages).join(id_lookup.table, "page_id", "left_semi")


def find_missing_pages(
    requests: DataFrame,
    pages: DataFrame,
    quarantined: DataFrame,
    keys: Sequence[str] = ("url",),
) -> DataFrame:
    """Return the requests that still need fetching, with ``reason`` set to ``missing`` or ``broken``.

    ``requests`` should already be deduplicated. ``quarantined`` holds the pages whose latest snapshot is invalid.
    """
    snapshots = pages.selectExpr(*keys, "false AS is_broken").union(
        quarantined.selectExpr(*keys, "true")
    )
    page_status = snapshots.groupBy(*keys).agg(bool_or("is_broken").alias("is_broken"))
    return (
        requests.join(page_status, list(keys), "left")
        .filter("is_broken IS NOT FALSE")
        .selectExpr(*requests.columns, "if(is_broken, 'broken', 'missing') AS reason")
    )


def count_page_snapshots(pages: DataFrame) -> DataFrame:
    """Count snapshots and distinct HTML versions per URL, keyed by its latest ``page_id``. No HTML is shuffled."""
    per_url = pages.groupBy("url").agg(
        F.max("page_id").alias("page_id"),
        count("*").alias("n_copies"),
        count_distinct(sha2("html", 256)).alias("n_versions"),
    )
    return per_url.drop("url")
