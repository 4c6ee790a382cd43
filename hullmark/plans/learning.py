"""Machine learning queries. Each saves and logs its model report and returns its estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hullmark.models import (
    deadweight,
    destinations,
    next_zone,
    segments,
    size_classes,
    traffic_forecast,
)
from hullmark.operators.voyages import build_voyage_legs
from hullmark.plans.settings import CUTOFF
from hullmark.session import new_scratch_path
from hullmark.sources.tables import read_table, read_tables


def deadweight_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of deadweight on gross tonnage for each ship type.

    Returns one row per type with at least ten ships, with least-squares coefficients and goodness-of-fit metrics.
    """
    return deadweight.fit_deadweight_regression(
        read_table(spark, data_dir, "details_raw")
    )


def impute_deadweight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ship's deadweight from its other attributes.

    The prediction is a proxy for cargo capacity where deadweight is missing. The report gives the holdout error.
    """
    estimates = deadweight.impute_deadweight(read_table(spark, data_dir, "details_raw"))
    return estimates.publish(new_scratch_path(spark, "deadweight"))


def classify_ship_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ship as an oil carrier, an LNG carrier or other from its measurements.

    This assigns a segment to ships with a missing type. The report contains the holdout confusion matrix.
    """
    estimates = segments.classify_ship_segment(
        read_table(spark, data_dir, "details_raw")
    )
    return estimates.publish(new_scratch_path(spark, "segments"))


def vessel_size_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster oil carriers into size classes.

    Uses five clusters over deadweight, tonnage and draught instead of a single fixed threshold. The report gives the
    cluster centres and sizes.
    """
    estimates = size_classes.cluster_vessels_by_size(
        read_table(spark, data_dir, "details_raw")
    )
    return estimates.publish(new_scratch_path(spark, "size-classes"))


def predict_next_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next zone for each departure after the cutoff.

    The model is trained on earlier voyage legs. The report compares its accuracy with a baseline that always predicts
    the most frequent destination.
    """
    positions, zones = read_tables(spark, data_dir, "map_positions", "port_zones")
    estimates = next_zone.predict_next_zone(
        build_voyage_legs(positions, zones), zones, CUTOFF
    )
    return estimates.publish(new_scratch_path(spark, "next-zone"))


def forecast_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual ship counts per zone for the week after the cutoff.

    One row per zone and day. The report compares the forecast error with that of a trailing two-week mean baseline.
    """
    positions, zones = read_tables(spark, data_dir, "map_positions", "port_zones")
    estimates = traffic_forecast.forecast_zone_traffic(positions, zones, CUTOFF.date())
    return estimates.publish(new_scratch_path(spark, "forecast"))


def resolve_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each free-text destination to a zone.

    Crews abbreviate, misspell and combine port names. Returns one row per destination string, with the zone inferred
    from the ships' subsequent visits and a confidence score.
    """
    tables = read_tables(
        spark, data_dir, "vessel_reports", "map_positions", "port_zones"
    )
    return destinations.resolve_destinations(*tables).publish(
        new_scratch_path(spark, "destinations")
    )
