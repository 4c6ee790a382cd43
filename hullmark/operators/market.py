"""Oil market metrics: port flows, trade routes, oil on water and tanker demand.

The inputs come from ``hullmark.operators.oil``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from hullmark.functions.clock import (
    MICROS_PER_DAY,
    micros_between,
    to_utc_date,
    utc_week_start,
)
from hullmark.functions.geo import KM_PER_NAUTICAL_MILE
from hullmark.operators.cargo import get_oil_carriers
from hullmark.operators.oil import TankerTracks
from hullmark.operators.tenures import TENURE_KEYS
from hullmark.operators.tracks import IS_PLAUSIBLE_HOP, compute_hops
from hullmark.primitives.merging import latest_row
from hullmark.primitives.sequences import slice_groups, with_previous
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize
from hullmark.sources.positions import TRACK_ORDER
from hullmark.sources.reports import REPORT_ORDER

# Minimum ratio of reported draught to design draught for a tanker to count as laden.
LADEN_DRAUGHT_RATIO = 0.75


def aggregate_zone_oil_flows(operations: DataFrame) -> DataFrame:
    """Aggregate barrels loaded and discharged per zone and week.

    Each row from ``detect_cargo_operations`` is treated as a full cargo.
    """
    return operations.groupBy(
        "zone_name", utc_week_start("reported_at").alias("week_start")
    ).agg(
        expr("count_if(direction = 'load')").alias("n_loads"),
        expr("count_if(direction = 'discharge')").alias("n_discharges"),
        expr("sum(if(direction = 'load', barrels, 0))").alias("loaded_barrels"),
        expr("sum(if(direction = 'discharge', barrels, 0))").alias(
            "discharged_barrels"
        ),
    )


def aggregate_oil_trade_routes(operations: DataFrame) -> DataFrame:
    """Aggregate cargoes by load and discharge zone. A cargo is a vessel's load directly followed by a discharge."""
    sliced = slice_groups(materialize(operations, "operations"), ["imo"], REPORT_ORDER)
    return (
        with_previous(
            sliced,
            ["imo"],
            REPORT_ORDER,
            "before",
            struct("direction", "zone_name", "reported_at"),
        )
        .filter("before.direction = 'load' AND direction = 'discharge'")
        .groupBy(
            col("before.zone_name").alias("load_zone"),
            col("zone_name").alias("discharge_zone"),
        )
        .agg(
            count("*").alias("n_cargoes"),
            count_distinct("imo").alias("n_tankers"),
            F.sum("barrels").alias("barrels"),
            avg(
                micros_between("before.reported_at", "reported_at") / MICROS_PER_DAY
            ).alias("mean_days_laden"),
        )
    )


def compute_oil_on_water(
    reports: DataFrame,
    details: DataFrame,
    laden_ratio: float = LADEN_DRAUGHT_RATIO,
    valid_days: int = 7,
) -> DataFrame:
    """Compute daily totals of oil carriers with a known draught, those laden at end of day, and their barrels on board.

    A vessel is laden at or above ``laden_ratio`` of its design draught. Each report is forward-filled until the next
    one, for at most ``valid_days`` and never beyond the last day of the data.
    """
    draughts = reports.filter("imo IS NOT NULL AND draught_m IS NOT NULL").withColumn(
        "day", to_utc_date("reported_at")
    )
    daily_draughts = latest_row(draughts, ["imo", "day"], REPORT_ORDER)
    carriers = (
        get_oil_carriers(details)
        .selectExpr("imo", "draught_m AS design_m", "barrels")
        .dropna()
    )
    next_day = "lead(day) OVER (PARTITION BY imo ORDER BY day)"
    return (
        daily_draughts.join(carriers, "imo")
        .withColumn("final_day", draughts.selectExpr("max(day)").scalar())
        .withColumn(
            "n_days",
            expr(
                f"least(datediff({next_day}, day), datediff(final_day, day) + 1, {valid_days:d})"
            ),
        )
        .selectExpr("*", f"draught_m >= {float(laden_ratio)}D * design_m AS is_laden")
        .withColumn("days_later", expr("explode(sequence(0, n_days - 1))"))
        .groupBy(expr("date_add(day, days_later)").alias("day"))
        .agg(
            count("*").alias("n_tankers"),
            count_if("is_laden").alias("n_laden"),
            expr("sum(if(is_laden, barrels, 0))").alias("barrels"),
        )
    )


def compute_tanker_tonne_miles(
    tracks: TankerTracks, laden_ratio: float = LADEN_DRAUGHT_RATIO
) -> DataFrame:
    """Compute tanker distance, mean speed and cargo tonne-miles per day and ``load_state``.

    Only hops sailed at one knot or more are included. Each is classified as ``laden`` or ``ballast`` by the latest
    draught as of its end, or as ``unknown`` if that draught or the design draught is missing.
    """
    underway_hops = (
        compute_hops(tracks.fixes, "tenure_no", "imo", "day", track=TENURE_KEYS)
        .withColumn("miles", col("hop_km") / KM_PER_NAUTICAL_MILE)
        .filter(f"{IS_PLAUSIBLE_HOP} AND miles >= hop_hours")
        .select(*TENURE_KEYS, "imo", *TRACK_ORDER, "day", "miles", "hop_hours")
    )
    is_laden = col("draught_m") >= laden_ratio * col("design_draught_m")
    load_state = when(is_laden, "laden").when(~is_laden, "ballast").otherwise("unknown")
    return (
        tracks.with_sounding(underway_hops, "polled_at", "sounding")
        .groupBy("imo", "day", "sounding.draught_m")
        .agg(F.sum("miles").alias("miles"), F.sum("hop_hours").alias("hours"))
        .transform(join_lookup, tracks.ships, ["imo"])
        .groupBy("day", load_state.alias("load_state"))
        .agg(
            count_distinct("imo").alias("n_tankers"),
            F.sum("miles").alias("nautical_miles"),
            (F.sum("miles") / F.sum("hours")).alias("mean_speed_kn"),
            F.sum(when(is_laden, col("miles") * col("cargo_t")).otherwise(0)).alias(
                "tonne_miles"
            ),
        )
    )
