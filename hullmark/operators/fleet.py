"""Reports on the size, ownership and age of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    regexp_substr,
    row_number,
    when,
)

from hullmark.functions.columns import strip_columns
from hullmark.functions.text import trim_whitespace
from hullmark.operators.details import get_latest_particulars
from hullmark.operators.registry import (
    MEASURE_COLUMNS,
    select_large_vessels,
    split_oil_lng,
    parse_registry,
)
from hullmark.primitives.merging import latest_row
from hullmark.primitives.statistics import (
    compute_approx_quartiles,
    describe,
    describe_segments,
)

# Sum tonnages as decimals so that extreme outliers cannot overflow the sum and fail the job.
_GT_AS_DECIMAL = "CAST(gt AS decimal(28))"


def profile_fleet(raw_registry: DataFrame) -> DataFrame:
    """Compute tonnage, length and width statistics for the large oil and LNG carriers in a raw registry."""
    return describe_segments(
        split_oil_lng(select_large_vessels(parse_registry(raw_registry))),
        MEASURE_COLUMNS,
    )


def profile_large_vessel_widths(registry: DataFrame) -> DataFrame:
    """Return one row of width statistics for all large vessels in a parsed registry, regardless of ship type."""
    return describe(select_large_vessels(registry), [], "width_m")


def compute_quartiles_by_type(registry: DataFrame) -> DataFrame:
    """Compute approximate quartiles of tonnage, length and width per ship type in a single shuffle."""
    cleaned = strip_columns(registry.fillna("", ["ship_type"]), ["ship_type"])
    return compute_approx_quartiles(cleaned, MEASURE_COLUMNS, by="ship_type")


def compute_tonnage_share(
    registry: DataFrame, min_length: int = 250, min_gt: int = 80_000
) -> DataFrame:
    """Return one row with the share of fleet gross tonnage held by vessels above both ``min_length`` and ``min_gt``."""
    totals = registry.withColumn(
        "is_large", (col("length_m") > min_length) & (col("gt") > min_gt)
    ).selectExpr(
        "count_if(is_large) AS n_large",
        f"coalesce(sum({_GT_AS_DECIMAL}) FILTER (WHERE is_large), 0) AS large",
        f"coalesce(sum({_GT_AS_DECIMAL}), 0) AS total",
    )
    return totals.selectExpr(
        "n_large",
        "try_cast(large AS bigint) AS large_gt",
        "try_cast(total AS bigint) AS total_gt",
        "try_divide(double(large), double(total)) AS share",
    )


def add_gt_class(df: DataFrame, threshold: int) -> DataFrame:
    """Add ``gt_class``: ``below`` or ``at_or_above`` the tonnage threshold, or null if ``gt`` is null."""
    tonnage = col("gt")
    return df.withColumn(
        "gt_class",
        when(tonnage < threshold, "below").when(tonnage >= threshold, "at_or_above"),
    )


def summarize_gt_classes(registry: DataFrame, threshold: int) -> DataFrame:
    """Aggregate counts, total tonnage and mean length per tonnage class of the oil and LNG fleets."""
    return (
        add_gt_class(split_oil_lng(strip_columns(registry, ["imo"])), threshold)
        .groupBy("segment", expr("coalesce(gt_class, 'unknown')").alias("gt_class"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("imo").alias("n_vessels"),
            expr(f"try_cast(coalesce(sum({_GT_AS_DECIMAL}), 0) AS bigint)").alias(
                "total_gt"
            ),
            avg("length_m").alias("mean_length_m"),
        )
    )


def rank_largest_carriers(registry: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` oil and LNG carriers by tonnage per owner country, using each vessel's latest record.

    Spark applies the rank limit within each input partition before the shuffle, so skewed countries stay cheap.
    """
    records = registry.filter("gt IS NOT NULL").selectExpr(
        "row_seq",
        "imo",
        "ship_name",
        "ship_type",
        "coalesce(ship_country_owner, '') AS owner_country",
        "gt",
    )
    vessels = latest_row(
        strip_columns(records, ["imo", "ship_name", "owner_country"]),
        ["imo"],
        ["row_seq"],
    )
    rank_window = Window.partitionBy("segment", "owner_country").orderBy(
        desc("gt"), "imo"
    )
    return (
        split_oil_lng(vessels)
        .select(
            "segment",
            "owner_country",
            row_number().over(rank_window).alias("place"),
            "imo",
            "ship_name",
            "gt",
        )
        .filter(col("place") <= top_n)
    )


def aggregate_tonnage_by_owner_flag(details: DataFrame) -> DataFrame:
    """Aggregate vessel count, tonnage and foreign-flagged count by owner country and flag, with ``(all)`` subtotals."""
    return (
        get_latest_particulars(details, ["owner_country", "flag", "gt"])
        .withColumn("is_foreign", expr("owner_country != flag"))
        .fillna("", ["owner_country", "flag"])
        .cube("owner_country", "flag")
        .agg(
            expr("elt(int(grouping_id()) + 1, 'pair', 'owner', 'flag', 'total')").alias(
                "level"
            ),
            count("*").alias("n_vessels"),
            expr("coalesce(sum(gt), 0)").alias("total_gt"),
            count_if("is_foreign").alias("n_foreign"),
        )
        .fillna("(all)", ["owner_country", "flag"])
        .select("level", "owner_country", "flag", "n_vessels", "total_gt", "n_foreign")
    )


def aggregate_fleet_deliveries(details: DataFrame) -> DataFrame:
    """Aggregate oil and LNG carrier counts and deadweight by year built, with cumulative deadweight and share."""
    cleaned = details.withColumn(
        "built", regexp_substr(trim_whitespace("built"), lit(r"\A[0-9]{4}\z"))
    )
    vessels = get_latest_particulars(
        cleaned, ["ship_type", "year_built", "dwt"]
    ).filter("year_built IS NOT NULL")
    return (
        split_oil_lng(vessels)
        .groupBy("segment", expr("int(year_built)").alias("year_built"))
        .agg(count("*").alias("n_vessels"), expr("coalesce(sum(dwt), 0)").alias("dwt"))
        .withColumn(
            "cumulative_dwt",
            expr("sum(dwt) OVER (PARTITION BY segment ORDER BY year_built)"),
        )
        .withColumn(
            "cumulative_share",
            expr("try_divide(cumulative_dwt, sum(dwt) OVER (PARTITION BY segment))"),
        )
    )
