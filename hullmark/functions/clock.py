"""UTC date and time functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    expr,
    find_in_set,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    trunc,
    try_make_timestamp,
    unix_micros,
    when,
)

from hullmark.functions.text import regexp_extract_or_null

# Durations in microseconds, the resolution of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59

# Timestamp formats on the vessel site: "Jan 3, 2024 07:05 UTC" for reports and "Jan 3, 07:00" for arrivals.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_MONTH_DAY_PATTERN = f"({'|'.join(MONTHS)}) ([0-9]{{1,2}})"
_TIME_OF_DAY_PATTERN = "([0-9]{2}):([0-9]{2})"
REPORT_TIME_PATTERN = (
    rf"\A{_MONTH_DAY_PATTERN}, ((?!0000)[0-9]{{4}}) {_TIME_OF_DAY_PATTERN} UTC\z"
)
ARRIVAL_TIME_PATTERN = rf"\A{_MONTH_DAY_PATTERN}, {_TIME_OF_DAY_PATTERN}\z"


def time_bucket_index(timestamp_col: str, bucket_micros: int | str) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of width ``bucket_micros`` from the epoch."""
    return expr(
        f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {bucket_micros})) div {bucket_micros}"
    )


def utc_date_sql(timestamp_col: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp column."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(utc_date_sql(timestamp_col))


def utc_hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return expr(
        f"timestamp_micros(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {MICROS_PER_HOUR}))"
    )


def utc_week_start(timestamp_col: str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return trunc(to_utc_date(timestamp_col), "week")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed between two timestamp columns."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed between two timestamp columns."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) div {MICROS_PER_SECOND}")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null beyond the year 9999."""
    return when(seconds <= MAX_EPOCH_SECONDS, timestamp_seconds(seconds))


def report_time(text: Column | str) -> Column:
    """Read ``Jan 3, 2024 07:05 UTC``; other text and impossible dates give null."""
    month, day, year, hour, minute = _extract_time_parts(text, REPORT_TIME_PATTERN, 5)
    return _make_utc_timestamp(year, month, day, hour, minute)


def parse_arrival_time(text: Column | str, reported_at: str) -> Column:
    """Parse a yearless ``Jan 3, 07:00`` as the timestamp closest to ``reported_at``, using the earlier year on ties."""
    month, day, hour, minute = _extract_time_parts(text, ARRIVAL_TIME_PATTERN, 4)
    report_year = F.year(to_utc_date(reported_at))
    years = sequence(report_year - 1, least(report_year + 1, lit(9999)))
    candidates = array_compact(
        transform(
            years, lambda year: _make_utc_timestamp(year, month, day, hour, minute)
        )
    )

    def with_distance(timestamp: Column) -> Column:
        return struct(
            F.abs(unix_micros(timestamp) - unix_micros(reported_at)),
            timestamp.alias("time"),
        )

    return array_min(transform(candidates, with_distance))["time"]


def _extract_time_parts(
    text: Column | str, pattern: str, num_groups: int
) -> list[Column]:
    month = find_in_set(regexp_extract_or_null(text, pattern, 1), lit(",".join(MONTHS)))
    return [
        month,
        *(
            regexp_extract_or_null(text, pattern, group).cast("int")
            for group in range(2, num_groups + 1)
        ),
    ]


def _make_utc_timestamp(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    return try_make_timestamp(year, month, day, hour, minute, lit(0), lit("UTC"))
