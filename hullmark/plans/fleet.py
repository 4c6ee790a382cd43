"""Queries over the raw registry and the details export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hullmark.jobs import vessels
from hullmark.jobs.registry import snapshot_candidates
from hullmark.operators import (
    cargo,
    details,
    fleet,
    identity,
    matching,
    quality,
    registry,
)
from hullmark.plans.settings import GT_CLASS_THRESHOLD
from hullmark.session import new_scratch_path
from hullmark.sources.csv_files import read_vessels
from hullmark.sources.tables import (
    split_into_batches,
    read_table,
    read_tables,
    table_path,
)


def type_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows that have an IMO, with tonnage, length and width parsed as numbers.

    This is the input to most fleet reports. Duplicate IMOs are kept, string columns are not trimmed, and unparseable
    measures become null.
    """
    parsed = registry.parse_registry(read_table(spark, data_dir, "registry_raw"))
    base_cols = ("row_seq", "imo", "ship_name", "ship_type", "ship_country_owner")
    return parsed.select(
        *base_cols, *registry.MEASURE_COLUMNS, "ship_details_url_path", "remarks"
    )


def fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size statistics for large oil and LNG carriers.

    Returns one row per segment and measure, with exact quartiles, for vessels above 80,000 GT and shorter than 400 m.
    Use it as the first sanity check on a new registry.
    """
    return fleet.profile_fleet(
        read_vessels(spark, table_path(data_dir, "registry_raw"), "registry")
    )


def candidate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the large vessels to separate LNG and non-LNG tables and read them back.

    Returns one row per registry entry longer than 200 m or above 60,000 GT. Only these justify the cost of fetching a
    detail page.
    """
    saved = snapshot_candidates(
        read_table(spark, data_dir, "registry_raw"),
        new_scratch_path(spark, "candidates"),
    )
    return saved.select(
        "row_seq",
        "segment",
        "imo",
        "ship_type",
        *registry.MEASURE_COLUMNS,
        "ship_details_url_path",
    )


def large_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute width statistics for all large vessels.

    Returns a single row covering all vessel types. Outliers are included to show the extent of width errors.
    """
    return fleet.profile_large_vessel_widths(type_registry(spark, data_dir))


def approx_fleet_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of tonnage, length and width for each vessel type.

    Returns one row per type and measure, computed in a single pass with bounded memory. Count, min and max are exact.
    """
    return fleet.compute_quartiles_by_type(type_registry(spark, data_dir))


def tonnage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the fleet's gross tonnage that comes from very large vessels.

    Returns a single row. Very large means longer than 250 m and above 80,000 GT. The share measures the fleet
    coverage achieved by tracking only those vessels.
    """
    return fleet.compute_tonnage_share(type_registry(spark, data_dir))


def gt_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the oil and LNG fleets by gross tonnage class.

    Returns one row per segment and class. The two classes are split at 120,000 GT to separate the largest carriers.
    Vessels with no tonnage are classified as ``unknown``.
    """
    return fleet.summarize_gt_classes(
        type_registry(spark, data_dir), GT_CLASS_THRESHOLD
    )


def largest_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest oil and LNG carriers for each owner country.

    Vessels are deduplicated to their latest listing that has a tonnage. Ties are broken by ascending IMO.
    """
    return fleet.rank_largest_carriers(type_registry(spark, data_dir))


def converged_width_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel with a known size and the iteration, if any, that dropped it as a width outlier.

    The six-sigma filter runs within each vessel type until convergence, so that extreme outliers cannot mask smaller
    ones.
    """
    return quality.trim_width_outliers_iteratively(type_registry(spark, data_dir))


def match_missing_imo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each registry row with a missing IMO to its most likely IMO.

    These rows are otherwise dropped. A match requires equal tonnage, length and width, and a name edit distance of at
    most two.
    """
    return matching.match_missing_imo(read_table(spark, data_dir, "registry_raw"))


def reconcile_registry_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry with the details export, checking for missing vessels and mismatched measures.

    Returns one row per IMO in either source, to identify records that should be downloaded again.
    """
    return quality.reconcile_registry_details(
        *read_tables(spark, data_dir, "registry_raw", "details_raw")
    )


def type_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every details record that has an IMO, with its values trimmed and cast.

    No merging or further filtering is applied, so use this to inspect the values from an individual download.
    """
    return details.cast_details(read_table(spark, data_dir, "details_raw"))


def details_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, placeholder, valid and malformed values of each measure.

    Returns one row per measure in the details export, including the number of vessels with no valid value for it. A
    spike in malformed values indicates a format change on the site.
    """
    return quality.build_details_quality_report(
        read_table(spark, data_dir, "details_raw")
    )


def clean_vessel_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per home-flagged IMO, excluding size outliers, and read the result back.

    Each column takes the vessel's last populated value. This is the table of vessel particulars that analysts use.
    """
    details_raw = read_vessels(spark, table_path(data_dir, "details_raw"), "details")
    return vessels.save_clean_vessels(
        details_raw, new_scratch_path(spark, "clean-vessels")
    )


def size_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why the cleaning job keeps or drops each vessel.

    Returns one row per vessel with the thresholds applied. To show the impact of the existing rule, it also includes
    the outcome under an alternative length threshold based on the spread of lengths.
    """
    return details.size_outlier_audit(read_table(spark, data_dir, "details_raw"))


def upsert_vessel_master(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Upsert the details export into the master table in batches, then replay the first batch.

    Returns one row per IMO with the latest non-null value of each column. The upsert is idempotent and independent of
    batch order.
    """
    batches = split_into_batches(
        read_table(spark, data_dir, "details_raw"), "row_seq", n_batches
    )
    output_dir = new_scratch_path(spark, "vessel-master")
    for batch in [*batches, batches[0]]:
        master = vessels.upsert_vessel_master(batch, output_dir)
    return master


def owner_flag_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet size by owner country and flag, with subtotals.

    ``level`` identifies the grouping: owner-flag pair, owner, flag or grand total. ``n_foreign`` counts the
    foreign-flagged vessels in a country's fleet.
    """
    return fleet.aggregate_tonnage_by_owner_flag(
        read_table(spark, data_dir, "details_raw")
    )


def flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vessel flag changes.

    Returns one row per ordered pair of flags. Reflagging, especially combined with renaming, is a common way to hide
    a tanker's history.
    """
    return identity.count_flag_changes(read_table(spark, data_dir, "details_raw"))


def fleet_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age distribution of the oil and LNG fleets.

    Returns one row per segment and year built, with running totals of deadweight, to show how much capacity is
    nearing end of life.
    """
    return fleet.aggregate_fleet_deliveries(read_table(spark, data_dir, "details_raw"))


def vessel_barrel_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each oil carrier's capacity in tonnes and barrels.

    Oil is traded in barrels, while vessel capacity is measured in deadweight. Returns one row per vessel with the
    conversion for crude and the range from fuel oil to gasoline.
    """
    return cargo.vessel_barrel_capacity(read_table(spark, data_dir, "details_raw"))


def fleet_capacity_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute oil fleet capacity in barrels by flag and cargo grade.

    Returns one row per flag and grade, converted both by density and by tonnes per barrel. A result is null if the
    grade is missing the corresponding conversion factor.
    """
    return cargo.fleet_capacity_by_grade(
        *read_tables(spark, data_dir, "details_raw", "cargo_grades")
    )
