"""Vessel identity resolution for shared, changed or reassigned MMSIs, names and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, struct

from hullmark.functions.text import comparable_name
from hullmark.operators.details import cast_details
from hullmark.operators.tracks import IS_JUMP, compute_hops
from hullmark.primitives.graphs import connected_components
from hullmark.primitives.merging import latest_row
from hullmark.primitives.sequences import slice_groups, with_previous
from hullmark.primitives.skew import join_lookup, salted_join
from hullmark.session import materialize
from hullmark.sources.positions import filter_valid_positions
from hullmark.sources.reports import HAS_IMO, REPORT_ORDER, parse_valid_reports

_NAMED_TRACK_KEYS = ["mmsi", "ship_name"]


def build_vessel_identity_groups(raw_reports: DataFrame) -> DataFrame:
    """Assign each reported (IMO, MMSI) pair to a connected component of transitively linked identifiers.

    Each IMO is represented by its smallest MMSI, so only vessels that used multiple MMSIs link distinct nodes.
    """
    reports = parse_valid_reports(raw_reports, "imo").filter(HAS_IMO)
    pairs = materialize(
        reports.groupBy("imo", "mmsi").agg(
            count_distinct("report_id").alias("n_reports")
        ),
        "pairs",
    )
    edges = salted_join(
        pairs, pairs.groupBy("imo").agg(F.min("mmsi").alias("first_mmsi")), ["imo"]
    )
    components = connected_components(edges.selectExpr("mmsi AS a", "first_mmsi AS b"))
    members = join_lookup(
        pairs, components.withColumnRenamed("node", "mmsi"), ["mmsi"], "left"
    ).selectExpr("imo", "mmsi", "n_reports", "coalesce(component, mmsi) AS group_id")
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("imo").alias("n_imos"), count_distinct("mmsi").alias("n_mmsis")
    )
    return salted_join(members, group_sizes, ["group_id"]).select(
        *members.columns, "n_imos", "n_mmsis"
    )


def resolve_shared_mmsi_ships(archive: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Disambiguate vessels by name for each MMSI whose position fixes have multiple ship names.

    Each (MMSI, name) pair gets its most recently reported IMO. ``n_jumps`` counts the impossible position jumps that
    remain in its track; a low count indicates that the name identifies a single vessel.
    """
    named_fixes = archive.withColumn("ship_name", comparable_name("ship_name")).filter(
        "ship_name != ''"
    )
    shared_ids = (
        filter_valid_positions(named_fixes)
        .groupBy("mmsi")
        .agg(count_distinct("ship_name").alias("n_names"))
        .filter("n_names > 1")
        .select("mmsi")
    )
    shared_fixes = materialize(
        join_lookup(
            named_fixes, materialize(shared_ids, "shared-ids"), ["mmsi"], "left_semi"
        ),
        "shared",
    )
    tracks = (
        compute_hops(shared_fixes, "ship_name", track=_NAMED_TRACK_KEYS)
        .groupBy(*_NAMED_TRACK_KEYS)
        .agg(
            count("*").alias("n_fixes"),
            count_if(expr(IS_JUMP)).alias("n_jumps"),
            F.min("polled_at").alias("first_seen_at"),
            F.max("polled_at").alias("last_seen_at"),
        )
    )
    reports = parse_valid_reports(raw_reports, "imo", "ship_name").filter(HAS_IMO)
    latest = latest_row(
        reports.withColumn("ship_name", comparable_name("ship_name")),
        _NAMED_TRACK_KEYS,
        REPORT_ORDER,
    )
    return tracks.join(
        latest.select(*_NAMED_TRACK_KEYS, "imo"), _NAMED_TRACK_KEYS, "left"
    )


def count_flag_changes(details: DataFrame) -> DataFrame:
    """Count flag transitions between consecutive downloads, and how many also changed the name or owner country.

    Case and whitespace are normalized in both the comparisons and the output. Records without a flag are skipped.
    """
    tracked_cols = ("flag", "ship_name", "owner_country")
    records = cast_details(details).select(
        "imo", "row_seq", *(comparable_name(col).alias(col) for col in tracked_cols)
    )
    sliced = slice_groups(
        materialize(records.filter("flag IS NOT NULL"), "flags"), ["imo"], ["row_seq"]
    )
    return (
        with_previous(sliced, ["imo"], ["row_seq"], "before", struct(*tracked_cols))
        .filter("before.flag != flag")
        .groupBy(
            F.col("before.flag").alias("from_flag"), F.col("flag").alias("to_flag")
        )
        .agg(
            count("*").alias("n_changes"),
            count_distinct("imo").alias("n_vessels"),
            count_if(F.col("before.ship_name") != F.col("ship_name")).alias(
                "n_renamed"
            ),
            count_if(F.col("before.owner_country") != F.col("owner_country")).alias(
                "n_sold_abroad"
            ),
        )
    )
