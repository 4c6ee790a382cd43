"""Extract tables from the stored HTML pages of the vessel site.

``scan_pages`` parses each page once in Python and drops the HTML. The ``extract_*`` functions accept either raw
pages or the output of ``scan_pages``, so a job that needs several of them parses each page only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    lit,
    regexp_extract_all,
    replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hullmark.functions import columns
from hullmark.functions.clock import report_time, seconds_between
from hullmark.functions.measures import parse_grouped_integer, parse_signed_integer
from hullmark.functions.text import (
    is_placeholder,
    regexp_extract_or_null,
    trim_whitespace,
)
from hullmark.sources import markup
from hullmark.sources.tables import spread


def _string_struct_array_type(*names: str) -> ArrayType:
    return ArrayType(StructType([StructField(name, StringType()) for name in names]))


_PAGE_PARSERS = {
    "index": markup.IndexPage,
    "listing": markup.ListingPage,
    "detail": markup.DetailPage,
}
_PARSED_FIELD_TYPES = {
    "reason": StringType(),
    "rejected_html": StringType(),
    "options": _string_struct_array_type("value", "type_name"),
    "pagination": StringType(),
    "ships": _string_struct_array_type(
        "detail_path",
        "country",
        "ship_name",
        "ship_type",
        "year_built",
        "gt",
        "dwt",
        "ship_size",
    ),
    "params": _string_struct_array_type("section", "form", "label", "value_text"),
    "report_text": StringType(),
}
_CHUNK_CHARS = 512

PAGE_KINDS = tuple(_PAGE_PARSERS)
VESSEL_COLUMNS = (
    "ship_name",
    "ship_type",
    "country",
    "year_built",
    "gt",
    "dwt",
    "length_m",
    "width_m",
)


def scan_pages(
    pages: DataFrame,
    kind: str,
    parts: Sequence[str] = (),
    keep_rejected_html: bool = False,
) -> DataFrame:
    """Parse ``index``, ``listing`` or ``detail`` pages into raw string fields. Other columns pass through.

    ``html`` is replaced by ``reason``, the rejection reason for an invalid page, and by the requested ``parts``:
    ``options`` for an index page, ``pagination`` and ``ships`` for a listing, ``params`` and ``report_text`` for a
    detail page. Malformed pages never fail the job. Spark cannot push filters down through this step, so filter
    the pages first.
    """
    parsed_cols = ["reason", *parts, *(["rejected_html"] if keep_rejected_html else [])]
    if "html" not in pages.columns and set(parsed_cols) <= set(pages.columns):
        return pages
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    schema = StructType(
        passthrough_fields
        + [StructField(name, _PARSED_FIELD_TYPES[name]) for name in parsed_cols]
    )
    parse_batches = partial(
        markup.read_pages,
        reader=_PAGE_PARSERS[kind],
        parts=tuple(parts),
        schema=to_arrow_schema(schema),
    )
    return _split_html_into_chunks(spread(pages)).mapInArrow(parse_batches, schema)


def _split_html_into_chunks(pages: DataFrame) -> DataFrame:
    """Explode each page into consecutive rows of short ``html`` chunks, plus a final row with the other columns.

    Spark caps an Arrow batch at 10,000 rows or 64 MB, and whole pages hit the size limit. Chunking keeps a batch
    at a few MB without changing the caller's session config. The regex's last match is always empty and marks the
    final row.
    """
    chunks = regexp_extract_all("html", lit(f"(?s).{{0,{_CHUNK_CHARS}}}"), 0)
    is_last_chunk = expr("html IS NULL OR html = ''")
    passthrough_cols = {
        name: when(is_last_chunk, col(columns.quoted(name)))
        for name in pages.columns
        if name != "html"
    }
    return pages.withColumn("html", explode_outer(chunks)).withColumns(passthrough_cols)


def quarantine_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Return the invalid pages, each with its first applicable rejection reason."""
    return (
        scan_pages(pages, kind)
        .where("reason IS NOT NULL")
        .select("page_id", "url", "reason")
    )


def extract_vessel_types(pages: DataFrame) -> DataFrame:
    """Extract the search form's vessel type options that have an integer code. Names are not trimmed."""
    options = _explode_records(
        scan_pages(pages, "index", ["options"]), "options", ["page_id"]
    )
    vessel_types = options.select(
        "page_id",
        "pos",
        parse_signed_integer("value", "int").alias("type_code"),
        "type_name",
    )
    return vessel_types.where("type_code IS NOT NULL")


def extract_listing_rows(
    pages: DataFrame, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract one typed row per ship from valid listing pages, starting with the ``keep`` columns and ``pos``."""
    return (
        _explode_records(scan_pages(pages, "listing", ["ships"]), "ships", keep)
        .transform(columns.strip_columns, ["ship_name", "ship_type", "country"])
        .transform(columns.grouped_int_columns, ["year_built", "gt", "dwt"])
        .transform(columns.split_size_slash, "ship_size")
        .transform(columns.imo_from_path, "detail_path")
        .select(*keep, "pos", "imo", *VESSEL_COLUMNS, "detail_path")
    )


def extract_pagination(pages: DataFrame) -> DataFrame:
    """Parse listing pages and add ``page_last``, the total in ``page 3 / 1,150``, or null if it is unparseable."""
    total_pages = parse_grouped_integer(
        regexp_extract_or_null("pagination", r"\A[^/]*+/([^/]*+)\z", 1)
    )
    return (
        scan_pages(pages, "listing", ["pagination"])
        .withColumn("page_last", total_pages)
        .drop("pagination")
    )


def clean_label(label: Column) -> Column:
    """Remove colons from a label. Whitespace is preserved so that page layout changes stay visible."""
    return replace(label, lit(":"))


def mask_placeholder(value: Column) -> Column:
    """Replace placeholders such as ``N/A`` with an empty string."""
    return when(is_placeholder(value), "").otherwise(value)


def normalize_label(param: Column) -> Column:
    """Return the cleaned label of a parsed label-value pair. Microdata pairs keep their colons."""
    return when(param["form"] == "itemprop", param["label"]).otherwise(
        clean_label(param["label"])
    )


def normalize_param(param: Column) -> list[Column]:
    """Return the cleaned ``label`` and ``value_text`` of a parsed pair. Microdata pairs keep their placeholders."""
    value = trim_whitespace(param["value_text"])
    normalized_value = when(param["form"] == "itemprop", value).otherwise(
        mask_placeholder(value)
    )
    return [normalize_label(param).alias("label"), normalized_value.alias("value_text")]


def extract_params(
    pages: DataFrame, keep: Sequence[str] = ("page_id",), section: str | None = None
) -> DataFrame:
    """Extract label-value pairs from valid detail pages: live AIS data then master data, or only one ``section``."""
    params_expr = (
        "params"
        if section is None
        else f"filter(params, param -> param.section = '{section}')"
    )
    pairs = scan_pages(pages, "detail", ["params"]).selectExpr(
        *keep, f"posexplode({params_expr}) AS (pos, param)"
    )
    one_based_pos = (col("pos") + 1).alias("pos")
    return pairs.select(
        *keep,
        one_based_pos,
        "param.section",
        "param.form",
        *normalize_param(col("param")),
    )


def extract_ais_params(pages: DataFrame) -> DataFrame:
    """Extract the label-value pairs of the live AIS section, each with its markup ``form``."""
    return extract_params(pages, section="ais").drop("section")


def extract_master_params(pages: DataFrame) -> DataFrame:
    """Extract the label-value pairs of the master data section."""
    return extract_params(pages, section="master").drop("section", "form")


def extract_last_report(pages: DataFrame) -> DataFrame:
    """Extract the ship's last report time from each valid detail page, with its age in seconds at fetch time."""
    return (
        scan_pages(pages, "detail", ["report_text"])
        .where("reason IS NULL")
        .withColumn("reported_at", report_time(trim_whitespace("report_text")))
        .withColumn("age_s", seconds_between("reported_at", "fetched_at"))
        .select("page_id", "url", "report_text", "reported_at", "age_s")
    )


def _explode_records(
    parsed_pages: DataFrame, array_col: str, keep: Sequence[str]
) -> DataFrame:
    records = parsed_pages.selectExpr(
        *keep, f"posexplode({array_col}) AS (pos, record)"
    )
    return records.selectExpr(*keep, "pos + 1 AS pos", "record.*")
