"""Parse detail pages into attribute maps and enrich the registry rows that link to them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    expr,
    inline,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from hullmark.functions.columns import evaluated_once
from hullmark.functions.text import null_if_empty, strip_unit
from hullmark.operators.page_store import (
    get_latest_pages,
    find_missing_pages,
    resolve_pages,
)
from hullmark.primitives.sequences import (
    slice_groups,
    with_previous,
    with_running_totals,
)
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize
from hullmark.sources.pages import scan_pages, normalize_label, normalize_param

DETAIL_PATH_PREFIX = "/vessels"
REPORT_LABEL = "last_report_ts"

# Detail page labels that need special handling during normalization.
_SHORT_TONNAGE_LABELS = {"Net Tonnage": "NT", "Deadweight": "DW"}
_DRAUGHT_LABELS = ("Draught", "Current draught")
_DISCARDED_LABELS = ("Gross Tonnage", "Crude (bbl)", "Size")

ATTRIBUTE_COLUMNS = {
    "flag": "Flag",
    "built": "Built",
    "draught": "Draught",
    "current_draught": "Current draught",
    "nt": "NT",
    "dw": "DW",
    "last_report_ts": REPORT_LABEL,
}
TRACKED_LABELS = ("Flag", "Ship type", "Gross Tonnage")


def with_detail_url(
    vessels: DataFrame, base_url: str, path_col: str = "ship_details_url_path"
) -> DataFrame:
    """Add the vessel's detail page ``url``, or null if ``path_col`` is not a detail page path."""
    path = F.col(path_col)
    return vessels.withColumn(
        "url", when(path.startswith(DETAIL_PATH_PREFIX), concat(lit(base_url), path))
    )


def build_detail_requests(vessels: DataFrame, base_url: str) -> DataFrame:
    """Return ``row_seq`` and ``url`` for each row that links to a detail page."""
    return (
        with_detail_url(vessels, base_url)
        .filter("url IS NOT NULL")
        .select("row_seq", "url")
    )


def detail_backlog(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per requested URL that is missing or broken, with its request count and first ``row_seq``."""
    requested_urls = requests.groupBy("url").agg(
        count("*").alias("n_rows"), F.min("row_seq").alias("first_row_seq")
    )
    broken_pages = resolve_pages(
        requests, pages, partial(scan_pages, kind="detail")
    ).filter("reason IS NOT NULL")
    return find_missing_pages(requested_urls, pages, broken_pages).select(
        "url", "reason", "n_rows", "first_row_seq"
    )


def pivot_params(pages: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Parse each detail page into an ``attrs`` map, optionally limited to ``labels``. Broken pages get null.

    Duplicate labels keep the last value, in the order live data, master data, report time. Each page's label-value
    pairs stay in a single row, which avoids a shuffle.
    """
    report = expr(
        f"array(struct('{REPORT_LABEL}' AS label, report_text AS value_text))"
    )
    params = (
        F.col("params")
        if labels is None
        else F.filter("params", lambda param: normalize_label(param).isin(*labels))
    )
    pairs = transform(params, lambda param: struct(*normalize_param(param)))
    if labels is None or REPORT_LABEL in labels:
        pairs = concat(pairs, report)
    is_last_of_label = (
        "(pair, i) -> pair.label IS DISTINCT FROM get(pairs, i + 1).label"
    )
    entries_sql = f"transform(filter(pairs, {is_last_of_label}), pair -> struct(pair.label, pair.value_text))"
    return (
        scan_pages(pages, "detail", ["params", "report_text"])
        .withColumn("pairs", _sort_pairs(pairs, "label"))
        .withColumn("attrs", map_from_entries(expr(entries_sql)))
        .drop("params", "report_text", "pairs")
        .transform(evaluated_once, ["attrs"])
    )


def _sort_pairs(pairs: Column, *keys: str) -> Column:
    """Sort a page's label-value pairs by ``keys`` and then by position, so that duplicates are adjacent."""

    def to_sort_struct(pair: Column, pos: Column) -> Column:
        return struct(
            *(pair[key].alias(key) for key in keys),
            pos,
            pair["value_text"].alias("value_text"),
        )

    return sort_array(transform(pairs, to_sort_struct))


def normalize_detail_attributes(details: DataFrame) -> DataFrame:
    """Strip units from ``attrs``, abbreviate the tonnage labels and drop attributes already in the registry.

    ``NT`` and ``DW`` are always present, and values without a unit are kept as is. A draught without one becomes null.
    """
    excluded_labels = [
        *_DISCARDED_LABELS,
        *_SHORT_TONNAGE_LABELS,
        *_SHORT_TONNAGE_LABELS.values(),
    ]
    base_attrs = transform_values(
        map_filter("attrs", lambda label, _: ~label.isin(excluded_labels)),
        lambda label, value: when(
            label.isin(*_DRAUGHT_LABELS), strip_unit(value, "m")
        ).otherwise(value),
    )

    def build_tonnage_map(label: str, short_label: str) -> Column:
        value = F.col("attrs")[label]
        return create_map(lit(short_label), coalesce(strip_unit(value, "t"), value))

    normalized = map_concat(
        base_attrs,
        *(build_tonnage_map(*labels) for labels in _SHORT_TONNAGE_LABELS.items()),
    )
    return evaluated_once(details.withColumn("attrs", normalized), ["attrs"])


def page_details(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the failure ``reason`` (if any) and normalized ``attrs`` for each detail page."""
    return normalize_detail_attributes(
        pivot_params(pages.select("page_id", "url", "html"))
    )


def extract_detail_attributes(pages: DataFrame) -> DataFrame:
    """Return one row per normalized attribute of the latest page for each URL."""
    attributes = get_latest_pages(page_details(pages)).selectExpr(
        "*", "explode(attrs) AS (label, value_text)"
    )
    return attributes.select("url", "label", "page_id", "value_text")


def enrich_vessels(vessels: DataFrame, details: DataFrame) -> DataFrame:
    """Left join ``vessels`` to the materialized ``details`` on ``url``, adding ``page_id`` and ``attrs``.

    ``status`` is ``enriched`` on success, and otherwise ``no_link``, ``missing`` or ``broken``.
    """
    status = """CASE WHEN url IS NULL THEN 'no_link'
                     WHEN page_id IS NULL THEN 'missing'
                     WHEN reason IS NOT NULL THEN 'broken'
                     ELSE 'enriched' END"""
    return (
        join_lookup(vessels, details, ["url"], "left")
        .withColumn("status", expr(status))
        .drop("reason")
    )


def coalesce_page_attribute(label: str, cell: Column) -> Column:
    """Return ``attrs[label]`` if the key exists, even when its value is empty, and otherwise fall back to ``cell``."""
    return when(map_contains_key("attrs", label), F.col("attrs")[label]).otherwise(cell)


def add_attribute_columns(enriched: DataFrame) -> DataFrame:
    """Extract ``ATTRIBUTE_COLUMNS`` as string columns and override ``ship_type`` where the page provides one."""
    attributes = {
        col: expr(f"attrs['{label}']") for col, label in ATTRIBUTE_COLUMNS.items()
    }
    return enriched.withColumns(
        {
            "ship_type": coalesce_page_attribute("Ship type", F.col("ship_type")),
            **attributes,
        }
    )


def build_attribute_history(
    pages: DataFrame, labels: Sequence[str] = TRACKED_LABELS
) -> DataFrame:
    """Build an SCD Type 2 history of ``labels`` from all stored snapshots of each page.

    Consecutive equal values form one version. Broken snapshots and blank values are skipped and do not end a version.
    """
    group_keys = ["url", "label"]
    order_cols = ["fetched_at", "page_id"]
    pairs = pivot_params(pages, labels).selectExpr(
        "url", *order_cols, "explode(attrs) AS (label, value_text)"
    )
    observations = materialize(pairs.filter("value_text != ''"), "observations")
    changes = (
        slice_groups(observations, group_keys, order_cols)
        .transform(with_previous, group_keys, order_cols, "before", F.col("value_text"))
        .withColumn("change", expr("int(NOT value_text <=> before)"))
    )
    versioned = with_running_totals(changes, group_keys, order_cols, "change")
    # Also assign each version's first observation to the previous version, where it supplies valid_to.
    versions_sql = "explode(sequence(int(greatest(change_so_far - change, 1)), int(change_so_far)))"
    return (
        versioned.withColumn("version", expr(versions_sql))
        .groupBy(*group_keys, "version")
        .agg(
            expr("min(value_text) FILTER (WHERE version = change_so_far)").alias(
                "value_text"
            ),
            F.min("fetched_at").alias("valid_from"),
            expr("min(fetched_at) FILTER (WHERE version < change_so_far)").alias(
                "valid_to"
            ),
            expr("count_if(version = change_so_far)").alias("n_copies"),
        )
    )


def profile_labels(pages: DataFrame) -> DataFrame:
    """Profile the frequency, completeness and first and last occurrence of detail page labels to detect layout changes.

    Pages are counted by flagging a label's first occurrence in each, so only distinct values are shuffled rather than
    every pair.
    """
    scanned = materialize(
        scan_pages(pages.select("fetched_at", "html"), "detail", ["params"]), "params"
    )
    n_valid_pages = scanned.selectExpr("count_if(reason IS NULL)").scalar()
    pairs = transform(
        "params",
        lambda param: struct(
            param["section"].alias("section"), *normalize_param(param)
        ),
    )
    is_duplicate = " AND ".join(
        f"pair.{key} <=> get(pairs, i - 1).{key}" for key in ("section", "label")
    )
    return (
        scanned.withColumn("pairs", _sort_pairs(pairs, "section", "label"))
        .withColumn(
            "firsts", expr(f"transform(pairs, (pair, i) -> NOT ({is_duplicate}))")
        )
        .select(
            "fetched_at",
            inline(arrays_zip("pairs", "firsts")).alias("pair", "is_first"),
        )
        .groupBy("pair.section", "pair.label")
        .agg(
            count("*").alias("n_pairs"),
            count_if("is_first").alias("n_pages"),
            count_if(F.col("pair.value_text") == "").alias("n_empty"),
            count_distinct(null_if_empty("pair.value_text")).alias("n_values"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("page_share", F.col("n_pages") / n_valid_pages)
    )
