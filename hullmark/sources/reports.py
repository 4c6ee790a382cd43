"""Parse ship reports: JSON objects with a ship's identity, destination and draught, but no coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    left,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    when,
)

from hullmark.functions.clock import from_epoch_seconds
from hullmark.functions.columns import evaluated_once
from hullmark.functions.measures import parse_decimal, parse_unsigned_integer
from hullmark.sources.tables import spread

# Maps each output column to its JSON payload key and value type.
_FIELDS = {
    "imo": ("imo", "text"),
    "ship_name": ("name", "text"),
    "ship_type": ("type", "text"),
    "reported_at": ("t", "time"),
    "time_text": ("timestamp", "text"),
    "dest": ("dest", "text"),
    "etastamp": ("etastamp", "text"),
    "speed_kn": ("ship_speed", "decimal"),
    "course_deg": ("ship_course", "decimal"),
    "draught_m": ("draught", "decimal"),
    "year_built": ("year", "integer"),
    "gt": ("gt", "integer"),
    "sar": ("sar", "boolean"),
    "ff": ("ff", "boolean"),
    "vo": ("vo", "integer"),
    "site_id": ("__id", "text"),
    "pn": ("pn", "text"),
    "direct_link": ("direct_link", "text"),
}
REPORT_FIELDS = tuple(_FIELDS)
REPORT_ORDER = ("reported_at", "report_id")

# Transponders without a configured IMO send an empty string or a zero.
HAS_IMO = "imo NOT IN ('', '0')"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REWRITTEN_NUMBER = r'\A(?:-?[0-9]++\.|0\z|"-?Infinity)'
_NEXT_BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_payloads(raw_reports: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the typed ``fields`` and ``is_object``, which is true if the payload is exactly one valid JSON object.

    An unparseable value nulls only its own column. ``from_json`` ignores trailing content after the first value, so
    the payload is wrapped in an array and followed by an end marker, which the parser reaches only if the payload
    is complete. The marker is the payload's own SHA-256 hash, so the payload cannot contain it.
    """
    field_specs = [_FIELDS[field] for field in fields]
    fields_ddl = "".join(
        f"`{key}` {'variant' if kind in ('decimal', 'boolean') else 'string'}, "
        for key, kind in field_specs
    )
    wrapped_payload = concat(
        lit("["), "payload", lit(', {"end_of_payload": "'), "_marker", lit('"}]')
    )
    parsed = from_json(
        wrapped_payload,
        f"array<struct<{fields_ddl}end_of_payload string>>",
        _STRICT_JSON,
    )
    is_object = "size(_json) <=> 2 AND get(_json, 0) IS NOT NULL AND get(_json, 1).end_of_payload <=> _marker"
    return (
        spread(raw_reports)
        .withColumn("_marker", sha2("payload", 256))
        .withColumn("_json", parsed)
        .transform(evaluated_once, ["_json"])
        .withColumns(
            {
                "is_object": expr(is_object),
                **{field: _cast_field(*_FIELDS[field]) for field in fields},
            }
        )
        .drop("_json", "_marker")
        .transform(evaluated_once, ["is_object", *fields])
    )


def _cast_field(key: str, kind: str) -> Column:
    """Cast one parsed value. Variants preserve the JSON type but are slow, so they are used only where needed."""
    value = get("_json", 0)[key]
    match kind:
        case "integer":
            return parse_unsigned_integer(value)
        case "time":
            return from_epoch_seconds(parse_unsigned_integer(value))
        case "decimal":
            has_exponent = schema_of_variant(value) == "DOUBLE"
            return when(~has_exponent, parse_decimal(value.cast("string")))
        case "boolean":
            return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))
    # Reparse only in two rare cases: an array or object looks the same as a string that starts with a bracket,
    # and the parser normalizes unquoted numbers (1.50 becomes 1.5).
    is_string = (
        schema_of_variant(from_json("payload", f"`{key}` variant")[key]) == "STRING"
    )
    original_text = from_json(
        regexp_replace("payload", _NEXT_BARE_NUMBER, '$1"$2"'), f"`{key}` string"
    )[key]
    return (
        when(left(value, lit(1)).isin("[", "{"), when(is_string, value))
        .when(value.rlike(_REWRITTEN_NUMBER), original_text)
        .otherwise(value)
    )


def parse_distinct_reports(raw_reports: DataFrame) -> DataFrame:
    """Return one fully typed row per ``report_id``, with ``is_object`` and, if that is false, ``rejected_payload``."""
    validation_exprs = ("is_object", "if(is_object, NULL, payload) AS rejected_payload")
    return (
        parse_payloads(raw_reports, REPORT_FIELDS)
        .selectExpr("report_id", "mmsi", *REPORT_FIELDS, *validation_exprs)
        .distinct()
    )


def load_vessel_reports(raw_reports: DataFrame) -> DataFrame:
    """Return one fully typed row per ``report_id`` whose payload is a JSON object."""
    return (
        parse_distinct_reports(raw_reports)
        .filter("is_object")
        .drop("is_object", "rejected_payload")
    )


def validate_reports(raw_reports: DataFrame, *fields: str) -> DataFrame:
    """Add ``reported_at``, the given fields, and a ``reason`` for an invalid payload or a missing MMSI or timestamp."""
    reason = """CASE WHEN NOT is_object THEN 'not_a_json_object'
                     WHEN mmsi IS NULL THEN 'no_mmsi'
                     WHEN reported_at IS NULL THEN 'no_time' END"""
    return (
        parse_payloads(raw_reports, ["reported_at", *fields])
        .withColumn("reason", expr(reason))
        .drop("is_object")
    )


def parse_valid_reports(raw_reports: DataFrame, *fields: str) -> DataFrame:
    """Return the reports that have an MMSI and a timestamp, parsing only the given fields. Duplicates are kept."""
    return (
        validate_reports(raw_reports, *fields)
        .filter("reason IS NULL")
        .select("mmsi", "reported_at", "report_id", *fields)
    )
