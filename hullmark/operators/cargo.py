"""Convert deadweight to cargo capacity in tonnes and barrels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, when

from hullmark.operators.details import get_latest_particulars
from hullmark.primitives.skew import is_small

# Oil industry approximations. Fuel, stores and crew account for about 20% of a tanker's deadweight.
LOAD_FACTOR = 0.8
CRUDE_DENSITY = 0.85
BARRELS_PER_M3 = 6.28981
M3_PER_BARREL = 0.159
HEAVY_TONNES_PER_BARREL = 0.16
LIGHT_TONNES_PER_BARREL = 0.11


def with_cargo_tonnes(df: DataFrame, load_factor: float = LOAD_FACTOR) -> DataFrame:
    """Add ``cargo_t``, the portion of the deadweight ``dwt`` available for cargo."""
    return df.withColumn("cargo_t", col("dwt") * load_factor)


def barrels_by_density(
    df: DataFrame,
    tonnes_col: str,
    density: float | Column = CRUDE_DENSITY,
    bbl_per_m3: float = BARRELS_PER_M3,
    name: str = "barrels",
) -> DataFrame:
    """Add a column converting ``tonnes_col`` to barrels at ``density`` tonnes per cubic metre."""
    return df.withColumn(name, _safe_divide(tonnes_col, density) * bbl_per_m3)


def barrels_by_factor(
    df: DataFrame, tonnes_col: str, factor: float | Column, name: str = "barrels"
) -> DataFrame:
    """Add a column converting ``tonnes_col`` to barrels at ``factor`` tonnes per barrel."""
    return df.withColumn(name, _safe_divide(tonnes_col, factor))


def get_oil_carriers(details: DataFrame) -> DataFrame:
    """Return one row per oil carrier with a known deadweight, including its flag, design draught and crude capacity."""
    vessels = get_latest_particulars(
        details, ["ship_type", "flag"], positive=["dwt", "draught_m"]
    )
    carriers = vessels.filter("dwt IS NOT NULL AND contains(ship_type, 'Oil')")
    return barrels_by_density(with_cargo_tonnes(carriers), "cargo_t")


def vessel_barrel_capacity(details: DataFrame) -> DataFrame:
    """Compute each oil carrier's capacity in barrels for crude, crude at full deadweight, fuel oil and gasoline."""
    return (
        get_oil_carriers(details)
        .drop("flag", "draught_m")
        .transform(
            barrels_by_density,
            "dwt",
            bbl_per_m3=1 / M3_PER_BARREL,
            name="barrels_full_dwt",
        )
        .transform(
            barrels_by_factor, "cargo_t", HEAVY_TONNES_PER_BARREL, name="barrels_heavy"
        )
        .transform(
            barrels_by_factor, "cargo_t", LIGHT_TONNES_PER_BARREL, name="barrels_light"
        )
    )


def fleet_capacity_by_grade(details: DataFrame, grades: DataFrame) -> DataFrame:
    """Compute oil fleet capacity in barrels by flag and cargo grade.

    Returns one row per flag and grade. Ships are aggregated by flag first, so the cross join is no larger than that.
    """
    fleets = (
        get_oil_carriers(details)
        .groupBy(expr("coalesce(flag, '')").alias("flag"))
        .agg(count("*").alias("n_vessels"), F.sum("cargo_t").alias("cargo_t"))
    )
    return (
        fleets.crossJoin(broadcast(grades) if is_small(grades) else grades)
        .transform(
            barrels_by_density, "cargo_t", col("density"), name="barrels_by_density"
        )
        .transform(
            barrels_by_factor,
            "cargo_t",
            col("tonnes_per_barrel"),
            name="barrels_by_factor",
        )
        .select(
            "flag",
            "grade",
            "n_vessels",
            "cargo_t",
            "barrels_by_density",
            "barrels_by_factor",
        )
    )


def _safe_divide(tonnes_col: str, divisor: float | Column) -> Column:
    """Divide by ``divisor`` if it is positive and finite, otherwise return null. Spark sorts NaN above infinity."""
    divisor = lit(divisor)
    return col(tonnes_col) / when((divisor > 0) & (divisor < float("inf")), divisor)
