"""Data quality checks for the raw registry and details export."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnull, lit, when

from hullmark.functions.columns import evaluated_once, strip_columns
from hullmark.functions.measures import (
    SIZE_PATTERN,
    parse_decimal,
    parse_unsigned_integer,
)
from hullmark.functions.text import (
    is_placeholder,
    regexp_extract_or_null,
    null_if_empty,
    strip_unit,
)
from hullmark.operators.details import OUTLIER_STDDEVS
from hullmark.operators.registry import MEASURE_COLUMNS, parse_registry
from hullmark.primitives.merging import latest_per_imo
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize

_AUDITED_UNITS = {
    "current_draught": "m",
    "draught": "m",
    "deadweight": "t",
    "gross_tonnage": "t",
    "net_tonnage": "t",
}
_CELL_CATEGORIES = ("null", "blank", "placeholder", "readable", "malformed")


def build_details_quality_report(raw: DataFrame) -> DataFrame:
    """For each measure in the details export, count values by category and ships with no parseable value."""
    length, width = (
        regexp_extract_or_null("ship_size", SIZE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    parsed_cols = {
        "built": parse_unsigned_integer("built"),
        **{
            col: parse_decimal(strip_unit(col, unit))
            for col, unit in _AUDITED_UNITS.items()
        },
        "ship_size": when(length.isNotNull(), width),
    }

    def classify_value(col: str) -> Column:
        conditions = (
            isnull(col),
            F.col(col) == "",
            is_placeholder(col),
            parsed_cols[col].isNotNull(),
            lit(True),
        )
        return coalesce(
            *(when(condition, index) for index, condition in enumerate(conditions))
        )

    trimmed = strip_columns(raw, ["imo", *parsed_cols])
    classified = trimmed.select(
        null_if_empty("imo").alias("imo"),
        *(classify_value(col).alias(col) for col in parsed_cols),
    )
    counters = [
        (col, index, f"{col}_{name}")
        for col in parsed_cols
        for index, name in enumerate(_CELL_CATEGORIES)
    ]
    per_ship = (
        evaluated_once(classified, list(parsed_cols))
        .groupBy("imo")
        .agg(
            *(
                expr(f"count_if({col} = {index})").alias(counter)
                for col, index, counter in counters
            )
        )
    )

    def build_row_sql(col: str) -> str:
        totals_sql = ", ".join(
            f"coalesce(sum({col}_{name}), 0) AS n_{name}" for name in _CELL_CATEGORIES
        )
        missing_count_sql = (
            f"count_if(imo IS NOT NULL AND {col}_readable = 0) AS n_vessels_without"
        )
        return f"struct('{col}' AS column_name, {totals_sql}, {missing_count_sql})"

    return per_ship.selectExpr(
        f"array({', '.join(map(build_row_sql, parsed_cols))}) AS report"
    ).selectExpr("inline(report)")


def reconcile_registry_details(registry: DataFrame, details: DataFrame) -> DataFrame:
    """Compare the latest tonnage and dimensions for each IMO between the registry and the details export.

    The sources are unioned and aggregated once by IMO to avoid a full outer join.
    """

    def parse_measures(raw: DataFrame, source: str, tonnage_col: str) -> DataFrame:
        typed = parse_registry(
            raw.selectExpr(
                "row_seq", "imo", "ship_type", f"{tonnage_col} AS gt", "ship_size"
            )
        )
        return typed.selectExpr(
            "row_seq",
            "imo",
            f"true AS in_{source}",
            *(f"{measure} AS {source}_{measure}" for measure in MEASURE_COLUMNS),
        )

    combined = parse_measures(registry, "registry", "gt").unionByName(
        parse_measures(details, "details", "gross_tonnage"), allowMissingColumns=True
    )
    has_conflict = " OR ".join(
        f"registry_{measure} != details_{measure}" for measure in MEASURE_COLUMNS
    )
    return latest_per_imo(strip_columns(combined, ["imo"])).selectExpr(
        "imo",
        f"""CASE WHEN in_details IS NULL THEN 'registry_only'
                 WHEN in_registry IS NULL THEN 'details_only'
                 WHEN {has_conflict} THEN 'conflict'
                 ELSE 'agree' END AS status""",
        *(
            f"{source}_{measure}"
            for measure in MEASURE_COLUMNS
            for source in ("registry", "details")
        ),
    )


def trim_width_outliers_iteratively(
    registry: DataFrame, num_stddevs: float = OUTLIER_STDDEVS
) -> DataFrame:
    """Apply the width outlier filter within each ship type until it converges.

    An extreme outlier can inflate the standard deviation enough to mask smaller ones, so one pass is not enough.
    ``dropped_round`` is the iteration that rejected a row, or null. Iterations run on a width histogram and skip
    converged ship types, so the input rows are read only twice regardless of the number of iterations.
    """
    with_width = registry.filter("width_m IS NOT NULL").fillna("", ["ship_type"])
    widths = strip_columns(with_width, ["ship_type"]).select(
        "row_seq", "ship_type", "width_m"
    )
    histogram = widths.groupBy("ship_type", "width_m").agg(F.count("*").alias("n"))
    outlier_dfs = []
    for iteration in count(1):
        flagged = materialize(_flag_outliers(histogram, num_stddevs), "widths")
        outlier_dfs.append(
            flagged.filter("is_outlier").selectExpr(
                "ship_type", "width_m", f"{iteration} AS dropped_round"
            )
        )
        if flagged.isEmpty():
            break
        histogram = flagged.filter("NOT is_outlier").drop("is_outlier")
    outliers = reduce(DataFrame.unionByName, outlier_dfs)
    return join_lookup(widths, outliers, ["ship_type", "width_m"], "left").select(
        *widths.columns, "dropped_round"
    )


def _flag_outliers(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Flag outliers in a width histogram and drop ship types that have none.

    Each type has one row per distinct width in whole metres, regardless of its number of ships.
    """
    type_window = "OVER (PARTITION BY ship_type)"
    return (
        histogram.selectExpr(
            "*", f"double(width_m - min(width_m) {type_window}) AS excess"
        )
        .selectExpr(
            "*", f"sum(n * excess) {type_window} / sum(n) {type_window} AS mean"
        )
        .selectExpr(
            "*",
            f"sqrt(try_divide(sum(n * pow(excess - mean, 2)) {type_window}, sum(n) {type_window} - 1)) AS std",
        )
        .selectExpr(
            "*",
            f"coalesce(std > 0 AND excess >= mean + {float(num_stddevs)}D * std, false) AS is_outlier",
        )
        .selectExpr("*", f"bool_or(is_outlier) {type_window} AS is_unsettled")
        .filter("is_unsettled")
        .select("ship_type", "width_m", "n", "is_outlier")
    )
