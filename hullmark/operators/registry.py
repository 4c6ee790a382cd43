"""Parse the raw vessel registry and select the ships relevant to oil and gas transport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from hullmark.functions import columns
from hullmark.functions.text import trim_whitespace
from hullmark.sources.tables import require_columns

MEASURE_COLUMNS = ("gt", "length_m", "width_m")


def drop_missing_imo(df: DataFrame, strip: bool = True) -> DataFrame:
    """Drop rows with a null or empty IMO. If ``strip`` is set, also drop whitespace-only IMOs."""
    return df.filter((trim_whitespace("imo") if strip else col("imo")) != "")


def parse_registry(raw: DataFrame, skip_empty_imo: bool = True) -> DataFrame:
    """Parse ``gt`` and ``ship_size`` into the integer columns ``gt``, ``length_m`` and ``width_m``.

    Malformed values become null instead of failing the job. All other columns pass through unchanged, as do the
    measures of a registry that is already typed.
    """
    is_typed = "ship_size" not in raw.columns and all(
        (measure, "bigint") in raw.dtypes for measure in MEASURE_COLUMNS
    )
    require_columns(
        raw,
        ("imo", "ship_type", *(MEASURE_COLUMNS if is_typed else ("gt", "ship_size"))),
        "the registry",
    )
    df = drop_missing_imo(raw) if skip_empty_imo else raw
    if is_typed:
        return df
    return (
        df.transform(columns.strip_columns, ["gt", "ship_size"])
        .transform(columns.strip_unit_columns, {"gt": "t"})
        .transform(columns.split_size_x, "ship_size")
        .transform(columns.cast_numeric, dict.fromkeys(MEASURE_COLUMNS, "bigint"))
        .transform(columns.evaluated_once, MEASURE_COLUMNS)
    )


def select_large_vessels(
    df: DataFrame, max_length: int = 400, min_gt: int = 80_000
) -> DataFrame:
    """Select ships above ``min_gt`` with a plausible length. Rows where either measure is null are dropped."""
    return df.filter((col("length_m") < max_length) & (col("gt") > min_gt))


def select_candidates(
    df: DataFrame, min_length: int = 200, min_gt: int = 60_000
) -> DataFrame:
    """Select ships above either ``min_length`` or ``min_gt`` as candidates for a detail page lookup."""
    return df.filter((col("length_m") > min_length) | (col("gt") > min_gt))


def split_oil_lng(df: DataFrame) -> DataFrame:
    """Add ``segment`` (``oil`` or ``lng``) based on keywords in ``ship_type``. A row may match both or neither.

    The keyword filter is pushed down to the scan, so rows for other ship types are never parsed.
    """
    is_oil = col("ship_type").contains("Oil")
    is_lng = col("ship_type").contains("LNG")
    segments = array(when(is_oil, "oil"), when(is_lng, "lng"))
    return (
        df.filter(is_oil | is_lng)
        .withColumn("segment", explode(segments))
        .filter("segment IS NOT NULL")
    )


def split_non_lng_lng(df: DataFrame) -> DataFrame:
    """Add ``segment``: ``lng`` for LNG carriers and ``non_lng`` for all other rows, including those with no type."""
    return df.withColumn(
        "segment", expr("if(contains(ship_type, 'LNG'), 'lng', 'non_lng')")
    )


def select_registry_candidates(raw: DataFrame) -> DataFrame:
    """Parse a raw registry, select the candidate ships and assign each to a segment."""
    return split_non_lng_lng(select_candidates(parse_registry(raw)))


def take_first_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows in file order."""
    if n < 0:
        raise ValueError(f"cannot take the first {n} rows")
    return df.orderBy("row_seq").limit(n)
