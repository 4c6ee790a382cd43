"""Cast, merge and clean the details export, which has one record per ship per download."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hullmark.functions import columns
from hullmark.operators.registry import drop_missing_imo
from hullmark.primitives.merging import latest_per_imo
from hullmark.primitives.statistics import compute_column_moments
from hullmark.session import materialize
from hullmark.sources.tables import require_columns

_COLUMN_RENAMES = {
    "ship_country_owner": "owner_country",
    "built": "year_built",
    "current_draught": "current_draught_m",
    "draught": "draught_m",
    "deadweight": "dwt",
    "gross_tonnage": "gt",
    "net_tonnage": "nt",
}
_REQUIRED_COLUMNS = ("imo", "flag", "course_speed", "ship_size", *_COLUMN_RENAMES)
_ENRICHED_COLUMNS = ("imo", "flag", "course_speed", "ship_country_owner", "year_built")
_UNUSED_COLUMNS = ("gt", "crude_bbl")
UNITS = {"current_draught_m": "m", "draught_m": "m", "dwt": "t", "gt": "t", "nt": "t"}
NUMERIC_TYPES = {
    "year_built": "bigint",
    **dict.fromkeys(UNITS, "double"),
    "course_deg": "double",
    "speed_kn": "double",
    "length_m": "bigint",
    "width_m": "bigint",
}
_SIZE_COLUMNS = ("length_m", "width_m")
_MOTION_COLUMNS = ("course_deg", "speed_kn")

OUTLIER_STDDEVS = 6


def measure_texts(raw: DataFrame, decimal_course: bool = False) -> DataFrame:
    """Extract each measurement into its own string column, without the unit. Missing values become null.

    Enriched details already have these columns, except for course and speed.
    """
    if _is_enriched(raw):
        extracted = columns.blank_to_null(
            raw.withColumnsRenamed(_COLUMN_RENAMES), [*UNITS, *_SIZE_COLUMNS]
        )
    else:
        renamed = raw.drop(*_UNUSED_COLUMNS).withColumnsRenamed(_COLUMN_RENAMES)
        extracted = columns.split_size_x(
            columns.strip_unit_columns(renamed, UNITS), "ship_size"
        )
    return columns.split_course_speed(
        columns.blank_to_null(extracted, ["year_built"]), "course_speed", decimal_course
    )


def _is_enriched(details: DataFrame) -> bool:
    return {*UNITS, *_SIZE_COLUMNS} <= set(details.columns)


def cast_details(raw: DataFrame) -> DataFrame:
    """Trim and cast the records that have an IMO. Blank and unparseable values become null."""
    required_cols = (*_REQUIRED_COLUMNS, "ship_name", "ship_type")
    typed = (
        drop_missing_imo(_validate_details(raw, required_cols))
        .transform(columns.strip_columns, required_cols)
        .transform(measure_texts, decimal_course=True)
        .transform(
            columns.blank_to_null, ["ship_name", "ship_type", "owner_country", "flag"]
        )
        .transform(columns.cast_numeric, NUMERIC_TYPES)
    )
    complete_pairs = (
        f"if({a} IS NULL OR {b} IS NULL, NULL, {c}) AS {c}"
        for a, b in (_SIZE_COLUMNS, _MOTION_COLUMNS)
        for c in (a, b)
    )
    return typed.selectExpr(
        "row_seq",
        "imo",
        "ship_name",
        "ship_type",
        "owner_country",
        "flag",
        "year_built",
        *UNITS,
        *complete_pairs,
    )


def get_latest_particulars(
    raw: DataFrame, cols: Sequence[str] = (), positive: Sequence[str] = ()
) -> DataFrame:
    """Return one row per IMO with the latest non-null value of each given ``cast_details`` column.

    Zeros in the ``positive`` columns are treated as null.
    """
    nonzero_exprs = (f"nullif({col}, 0) AS {col}" for col in positive)
    return latest_per_imo(
        cast_details(raw).selectExpr("imo", "row_seq", *cols, *nonzero_exprs)
    )


def require_flag_match(raw: DataFrame) -> DataFrame:
    """Keep records whose flag matches the owner's country. Nulls and empty strings compare as equal."""
    return raw.filter("coalesce(ship_country_owner, '') = coalesce(flag, '')")


def merge_home_flagged(raw: DataFrame, decimal_course: bool = False) -> DataFrame:
    """Merge the records whose flag matches the owner's country into one typed row per IMO.

    Strings are merged before casting, so the latest value takes precedence even if it is unparseable, and a later
    blank name, type or flag overwrites an earlier value. Any additional string columns are merged the same way.
    """
    vessels = (
        drop_missing_imo(
            _validate_details(
                raw, _ENRICHED_COLUMNS if _is_enriched(raw) else _REQUIRED_COLUMNS
            ),
            strip=False,
        )
        .transform(require_flag_match)
        .fillna("")
        .transform(measure_texts, decimal_course)
        .drop("owner_country")
        .transform(latest_per_imo)
        .transform(columns.strip_columns, list(NUMERIC_TYPES))
        .transform(columns.cast_numeric, NUMERIC_TYPES)
    )
    return vessels.selectExpr(f"* EXCEPT ({', '.join(NUMERIC_TYPES)})", *NUMERIC_TYPES)


def drop_width_outliers(vessels: DataFrame, k: float = OUTLIER_STDDEVS) -> DataFrame:
    """Keep ships narrower than the mean width plus ``k`` standard deviations. Ships with a null width are dropped."""
    (limit,) = _compute_upper_bounds(vessels, "width_m", ["width_m"], k)
    return vessels.filter(F.col("width_m") < limit)


def drop_length_outliers(
    vessels: DataFrame, k: float = OUTLIER_STDDEVS, sigma_col: str = "width_m"
) -> DataFrame:
    """Keep ships shorter than the mean length plus ``k`` standard deviations of ``sigma_col``.

    The database's existing rule uses the standard deviation of *width*, which also drops the longest valid ships.
    Pass ``length_m`` for the conventional rule; ``size_outlier_audit`` shows the difference.
    """
    (limit,) = _compute_upper_bounds(vessels, "length_m", [sigma_col], k)
    return vessels.filter(F.col("length_m") < limit)


def clean_vessel_details(
    raw: DataFrame, sigma_col: str = "width_m", decimal_course: bool = False
) -> DataFrame:
    """Return one typed row per home-flagged IMO, with size outliers removed."""
    vessels = materialize(merge_home_flagged(raw, decimal_course), "vessels")
    return drop_length_outliers(drop_width_outliers(vessels), sigma_col=sigma_col)


def size_outlier_audit(raw: DataFrame, k: float = OUTLIER_STDDEVS) -> DataFrame:
    """Report why ``clean_vessel_details`` keeps or drops each ship, and the result of the conventional length rule."""
    vessels = materialize(
        merge_home_flagged(raw).select("imo", *_SIZE_COLUMNS), "sizes"
    )
    (width_limit,) = _compute_upper_bounds(vessels, "width_m", ["width_m"], k)
    width_filtered = vessels.filter(F.col("width_m") < width_limit)
    length_limit, corrected_limit = _compute_upper_bounds(
        width_filtered, "length_m", ["width_m", "length_m"], k
    )

    def build_verdict_sql(limit_col: str) -> str:
        return f"""CASE WHEN width_m IS NULL THEN 'no_size'
                        WHEN (width_m < width_limit) IS NOT TRUE THEN 'too_wide'
                        WHEN (length_m < {limit_col}) IS NOT TRUE THEN 'too_long'
                        ELSE 'kept' END"""

    limits = {
        "width_limit": width_limit,
        "length_limit": length_limit,
        "corrected_limit": corrected_limit,
    }
    return vessels.withColumns(limits).selectExpr(
        "*",
        f"{build_verdict_sql('length_limit')} AS verdict",
        f"{build_verdict_sql('corrected_limit')} AS corrected_verdict",
    )


def _compute_upper_bounds(
    vessels: DataFrame, col: str, sigma_cols: Sequence[str], k: float
) -> list[Column]:
    """Return ``mean(col) + k * stddev(sigma_col)`` as a literal for each of ``sigma_cols``, using one aggregation."""
    limits = (f"{col}_mean + {float(k)}D * {sigma_col}_std" for sigma_col in sigma_cols)
    return [
        lit(limit).cast("double")
        for limit in compute_column_moments(vessels, _SIZE_COLUMNS)
        .selectExpr(*limits)
        .first()
    ]


def _validate_details(raw: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    return require_columns(raw, ("row_seq", *required_cols), "the details export")
