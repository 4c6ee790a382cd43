"""Ship positions, from the map service's responses and from the archive of its records.

A *fix* is a record that names a radio id (MMSI) and a possible place. Nothing here keeps state or starts a job, so
every function also takes a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, posexplode, replace, size, split

from hullmark.functions.clock import to_utc_date
from hullmark.functions.columns import evaluated_once
from hullmark.functions.measures import parse_signed_integer, parse_unsigned_integer

# Units of a map record. 91° and 181°, a course of 3600 and a speed of 1023 stand for "unknown".
UNITS_PER_DEGREE = 600_000
MAX_COURSE_RAW = 3599
MAX_SPEED_RAW = 1022
MAX_STOPPED_SPEED_RAW = 9
FIELDS_PER_RECORD = 8

# A factory setting that many transponders never had changed. Its "track" jumps between oceans.
DEFAULT_MMSI = 100_000_000

TRACK_ORDER = ("polled_at", "position_id")

_HAS_VALID_COORDINATES = (
    f"lat_raw >= {-90 * UNITS_PER_DEGREE} AND lat_raw <= {90 * UNITS_PER_DEGREE}"
    f" AND lon_raw >= {-180 * UNITS_PER_DEGREE} AND lon_raw <= {180 * UNITS_PER_DEGREE}"
)
_REJECTION_REASON = f"CASE WHEN ({_HAS_VALID_COORDINATES}) IS NOT TRUE THEN 'bad_position' WHEN mmsi IS NULL THEN 'bad_mmsi' END"


def decode_response_lines(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty response line, in the archive's columns, with a ``reason`` if it is not a fix."""
    numbered = posexplode(split(replace("response_text", lit("\r\n"), lit("\n")), "\n"))
    lines = responses.select(
        "response_id", "polled_at", *keep, numbered.alias("line_no", "line")
    ).filter("line != ''")
    lat, lon, course, speed, fifth, mmsi, name, eighth = (
        get("fields", n) for n in range(FIELDS_PER_RECORD)
    )
    fields = {
        "n_fields": size("fields"),
        "lat_raw": parse_signed_integer(lat),
        "lon_raw": parse_signed_integer(lon),
        "course_raw": parse_unsigned_integer(course, "int"),
        "speed_raw": parse_unsigned_integer(speed, "int"),
        "field_5": parse_signed_integer(fifth, "int"),
        "mmsi": parse_unsigned_integer(mmsi),
        "ship_name": name,
        "field_8": parse_signed_integer(eighth, "int"),
    }
    reason = expr(
        f"if(n_fields = {FIELDS_PER_RECORD}, {_REJECTION_REASON}, 'wrong_field_count')"
    )
    return (
        lines.withColumn("fields", split("line", "\t"))
        .withColumns(fields)
        .transform(evaluated_once, ["n_fields", "lat_raw", "lon_raw", "mmsi"])
        .withColumns({"line_no": expr("line_no + 1"), "reason": reason})
        .drop("fields", "n_fields")
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """The decoded lines that are fixes, in ordinary units."""
    return _convert_units(lines.filter("reason IS NULL").drop("line", "reason"))


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """The decoded lines that are not fixes, as they came and with the reason."""
    return lines.filter("reason IS NOT NULL").select(
        "response_id", "line_no", "line", "reason"
    )


def load_map_positions(responses: DataFrame) -> DataFrame:
    """The fixes in the map service's tab-separated responses, each known by ``response_id`` and ``line_no``."""
    return filter_valid_lines(decode_response_lines(responses))


def filter_valid_positions(positions: DataFrame) -> DataFrame:
    """The archive's fixes as delivered, repeats included. The filter reaches the Parquet scan."""
    return _convert_units(
        positions.filter(f"mmsi IS NOT NULL AND {_HAS_VALID_COORDINATES}")
    )


def filter_rejected_positions(positions: DataFrame) -> DataFrame:
    """The archive's rows that are not fixes, with the reason."""
    return positions.withColumn("reason", expr(_REJECTION_REASON)).filter(
        "reason IS NOT NULL"
    )


def _convert_units(records: DataFrame) -> DataFrame:
    """Add ordinary units and the UTC ``day``. Course, speed and ``is_stopped`` are null where they are unknown."""
    has_speed = f"speed_raw >= 0 AND speed_raw <= {MAX_SPEED_RAW}"
    return records.selectExpr(
        "*",
        f"lat_raw / {UNITS_PER_DEGREE} AS lat",
        f"lon_raw / {UNITS_PER_DEGREE} AS lon",
        f"if(course_raw >= 0 AND course_raw <= {MAX_COURSE_RAW}, course_raw / 10, NULL) AS course_deg",
        f"if({has_speed}, speed_raw / 10, NULL) AS speed_kn",
        f"if({has_speed}, speed_raw <= {MAX_STOPPED_SPEED_RAW}, NULL) AS is_stopped",
    ).withColumn("day", to_utc_date("polled_at"))
