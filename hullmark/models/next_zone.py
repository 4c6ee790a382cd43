"""Predict the zone that a departing ship will reach next."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    min_by,
    struct,
)

from hullmark.models.evaluation import ModelResult
from hullmark.primitives.sequences import SLICE_COLUMN, slice_groups, with_previous
from hullmark.primitives.skew import AdaptiveLookup
from hullmark.session import materialize

# Features to condition on in addition to the departure zone: none, the previous zone, or the MMSI.
_CONTEXTS = {"zone": "''", "origin": "came_from", "ship": "string(mmsi)"}

# Smoothing pseudo-count: a context with this many legs has its confidence halved.
_SMOOTHING_LEGS = 2

_CONTEXT_KEY = ["from_zone", "context"]
_LEG_ORDER = ["departed_at", "position_id"]


def predict_next_zone(
    legs: DataFrame, zones: DataFrame, cutoff: datetime
) -> ModelResult:
    """Train on legs from ``build_voyage_legs`` completed before ``cutoff``, and predict those starting at or after it.

    Each context yields its most frequent destination as a candidate, and the most confident candidate is selected.
    The report compares accuracy against a baseline that always predicts the most frequent destination from the zone.
    """
    sliced = slice_groups(materialize(legs, "legs"), ["mmsi"], _LEG_ORDER)
    contexts = {
        name: expr(f"concat('{name}:', {value})") for name, value in _CONTEXTS.items()
    }
    with_origin = with_previous(
        sliced, ["mmsi"], _LEG_ORDER, "came_from", col("from_zone")
    )
    departures = materialize(with_origin.drop(SLICE_COLUMN), "departures").withColumns(
        contexts
    )

    training = departures.filter(col("arrived_at") < cutoff)
    model = AdaptiveLookup(
        materialize(_most_frequent_destinations(training), "favourites"), _CONTEXT_KEY
    )
    scored = departures.filter(col("departed_at") >= cutoff)
    for name in _CONTEXTS:
        scored = model.join(scored.withColumn("context", col(name)), "left")
        scored = scored.withColumnRenamed("favourite", f"by_{name}")

    # If a zone has no departures in the training data, fall back to an arbitrary other zone.
    fallback_zones = (
        zones.orderBy("zone_name")
        .limit(2)
        .selectExpr("sort_array(collect_list(zone_name))")
        .scalar()
    )
    best_zone = greatest(*(f"by_{name}" for name in _CONTEXTS))["zone_name"]
    prediction = coalesce(
        best_zone, get(array_remove(fallback_zones, col("from_zone")), 0)
    )
    scored = scored.withColumn("predicted_zone", prediction).withColumnRenamed(
        "to_zone", "actual_zone"
    )
    report = scored.selectExpr(
        "count(*) AS n_legs",
        "avg(int(predicted_zone <=> actual_zone)) AS hit_rate",
        "avg(int(by_zone.zone_name <=> actual_zone)) AS baseline_hit_rate",
    )
    return ModelResult(
        scored.select(
            "position_id", "mmsi", "from_zone", "actual_zone", "predicted_zone"
        ),
        report,
    )


def _most_frequent_destinations(departures: DataFrame) -> DataFrame:
    """Return the most frequent destination per zone and context, with its share smoothed to penalize rare contexts."""
    top_destination = struct(
        (F.max("count") / (F.sum("count") + _SMOOTHING_LEGS)).alias("share"),
        min_by("to_zone", struct(-col("count"), "to_zone")).alias("zone_name"),
    )
    return (
        departures.withColumn("context", explode(array_compact(array(*_CONTEXTS))))
        .groupBy(*_CONTEXT_KEY, "to_zone")
        .count()
        .groupBy(*_CONTEXT_KEY)
        .agg(top_destination.alias("favourite"))
    )
