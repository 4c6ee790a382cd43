"""Enrich the large non-LNG ships of a registry from their stored detail pages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, get, lit, map_keys, transform

from hullmark.functions.columns import quoted
from hullmark.jobs.registry import snapshot_candidates
from hullmark.operators import enrichment
from hullmark.operators.page_store import (
    get_latest_page_ids,
    parse_selected_pages,
    resolve_pages,
)
from hullmark.operators.registry import take_first_rows, select_registry_candidates
from hullmark.primitives.merging import latest_row
from hullmark.primitives.skew import salted_join
from hullmark.session import run_concurrently, materialize
from hullmark.sources.csv_files import ENRICHED_HEADERS, write_csv, write_fetch_list
from hullmark.sources.pages import quarantine_pages
from hullmark.sources.stored_table import TableLayout
from hullmark.sources.tables import require_columns, write_snapshot

_CANDIDATE_COLUMNS = ("row_seq", "imo", "ship_type", "gt", "length_m", "width_m", "url")

ENRICHED_TABLE = TableLayout(
    "enriched",
    "row_seq bigint, imo string, ship_type string, gt bigint, length_m bigint, width_m bigint, url string, "
    "page_id bigint, status string, attrs map<string, string>, first_page_id bigint, first_status string, "
    "revision bigint",
    merge=partial(latest_row, keys=["row_seq"], order=["revision"]),
    tombstone="status IS NULL",
)


def build_details(
    registry: DataFrame,
    pages: DataFrame,
    base_url: str,
    output_dir: str,
    head: int | None = None,
) -> DataFrame:
    """Enrich and return a raw registry's candidates, optionally limited to the first ``head`` for a trial run.

    Writes three outputs to ``output_dir``: the typed ``candidates`` of both segments, the invalid pages in
    ``quarantine``, and the ``details`` CSV, which the cleaning job can read.
    """
    candidates = _filter_non_lng(
        snapshot_candidates(_validate_registry(registry), output_dir)
    )
    vessels = enrichment.with_detail_url(
        candidates if head is None else take_first_rows(candidates, head), base_url
    )
    details = materialize(
        resolve_pages(vessels, pages, enrichment.page_details), "details"
    )
    enriched, labels, _ = run_concurrently(
        pages.sparkSession,
        lambda: materialize(enrichment.enrich_vessels(vessels, details), "enriched"),
        lambda: _collect_labels(details),
        lambda: write_snapshot(
            quarantine_pages(details, "detail"), f"{output_dir}/quarantine"
        ),
    )
    write_details_csv(
        enriched.drop("url", "page_id", "status"), f"{output_dir}/details", labels
    )
    return enrichment.add_attribute_columns(enriched)


def write_details_csv(
    enriched: DataFrame, path: str, labels: Sequence[str] | None = None
) -> None:
    """Write a CSV of registry columns plus one column per ``attrs`` label, with sorted headers and nulls left blank.

    A page's ``Ship type`` overrides the registry's. Any other label that collides with a registry header is suffixed
    with ``(page)``, so a page cannot overwrite a ship's identifiers. Passing ``labels`` avoids an extra scan.
    """
    labels = _collect_labels(enriched) if labels is None else list(labels)
    output_cols = {
        ENRICHED_HEADERS.get(name, name): col(quoted(name)).cast("string")
        for name in enriched.drop("attrs").columns
    }
    output_cols["Ship type"] = enrichment.coalesce_page_attribute(
        "Ship type", output_cols["Ship type"]
    )
    for index, header in enumerate(labels):
        if header != "Ship type":
            while header in output_cols:
                header += " (page)"
            output_cols[header] = get("_values", index)

    # A separate map lookup per column would make the generated method too large for the JVM to compile.
    with_values = enriched.withColumn(
        "_values", transform(lit(labels), lambda label: col("attrs")[label])
    )
    write_csv(
        with_values.select(
            *(output_cols[header].alias(header) for header in sorted(output_cols))
        ),
        path,
    )


def _collect_labels(details: DataFrame) -> list[str]:
    return sorted(
        label
        for (label,) in details.select(explode(map_keys("attrs"))).distinct().collect()
    )


def plan_detail_fetches(
    registry: DataFrame, pages: DataFrame, base_url: str, output_dir: str
) -> DataFrame:
    """Write and return ``fetch_list``, the detail pages that still need to be fetched when enrichment restarts."""
    requests = enrichment.build_detail_requests(
        _filter_non_lng(select_registry_candidates(_validate_registry(registry))),
        base_url,
    )
    return write_fetch_list(
        enrichment.detail_backlog(requests, pages), f"{output_dir}/fetch_list"
    )


def resume_details(
    registry: DataFrame, pages: DataFrame, base_url: str, output_dir: str
) -> DataFrame:
    """Create or incrementally update the ``enriched`` table, parsing pages only for stale rows.

    A row is stale if it is new, if it changed in the registry, or if its URL has a newer snapshot. Updates preserve
    each row's ``first_status`` and ``first_page_id``. Nothing is written if no rows are stale.
    """
    table = ENRICHED_TABLE.open(pages.sparkSession, output_dir)
    candidates = enrichment.with_detail_url(
        _filter_non_lng(select_registry_candidates(_validate_registry(registry))),
        base_url,
    )
    source = salted_join(
        candidates.select(*_CANDIDATE_COLUMNS),
        get_latest_page_ids(pages),
        ["url"],
        "left",
    )
    inputs_expr = f"struct({', '.join(_CANDIDATE_COLUMNS)}, page_id)"
    existing = table.read().selectExpr(
        "row_seq", f"{inputs_expr} AS saved", "first_page_id", "first_status"
    )
    joined = source.selectExpr("row_seq", f"{inputs_expr} AS wanted").join(
        existing, "row_seq", "full"
    )
    stale_rows = materialize(
        joined.filter("NOT wanted <=> saved").drop("saved"), "outdated"
    )

    if not stale_rows.isEmpty():
        to_enrich = stale_rows.filter("wanted IS NOT NULL").select(
            "wanted.*", "first_page_id", "first_status"
        )
        page_ids = to_enrich.select("page_id").distinct()
        details = materialize(
            parse_selected_pages(pages, page_ids, enrichment.page_details), "details"
        )
        first_seen_cols = {
            "first_page_id": expr("if(first_status IS NULL, page_id, first_page_id)"),
            "first_status": expr("coalesce(first_status, status)"),
        }
        enriched = enrichment.enrich_vessels(
            to_enrich.drop("page_id"), details
        ).withColumns(first_seen_cols)
        changes = enriched.unionByName(
            stale_rows.filter("wanted IS NULL").select("row_seq"),
            allowMissingColumns=True,
        )
        table.upsert(changes.withColumn("revision", lit(table.version)))
    return enrichment.add_attribute_columns(table.read())


def _validate_registry(registry: DataFrame) -> DataFrame:
    return require_columns(
        registry, ("row_seq", "ship_details_url_path"), "the registry"
    )


def _filter_non_lng(candidates: DataFrame) -> DataFrame:
    return candidates.filter("segment = 'non_lng'").drop("segment")
