"""Physical plan checks that keep the main queries efficient on very large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hullmark.plans import crawl, fleet, tankers, tracking
from hullmark.primitives import sequences
from hullmark.sources.positions import DEFAULT_MMSI
from tests.helpers import settings


@pytest.fixture
def final_plan(spark, sample_dir, capsys):
    """Provide a function that runs a query and returns its executed physical plan."""

    def get_executed_plan(query) -> str:
        result_df = query(spark, sample_dir)
        result_df.collect()
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def count_key_shuffles(plan: str) -> int:
    return len(
        re.findall(
            r"- Exchange (?:hashpartitioning|rangepartitioning|SinglePartition)", plan
        )
    )


def test_tonnage_share_prunes_unused_columns(final_plan):
    assert "ReadSchema: struct<imo:string,gt:string,ship_size:string>" in final_plan(
        fleet.tonnage_share
    )


@pytest.mark.parametrize(
    "query, pushed",
    [
        (fleet.gt_class_summary, "StringContains(ship_type,Oil)"),
        (tracking.positions_in_zones, "IsNotNull(mmsi)"),
    ],
)
def test_filters_are_pushed_down(spark, final_plan, query, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert pushed in final_plan(query)


def test_exact_quartiles_use_histogram_without_rescanning_registry(final_plan):
    plan = final_plan(fleet.fleet_profile)
    assert (
        plan.count("FileScan") == 1
        and "ship_size" not in plan
        and "percentile" not in plan
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (fleet.type_details, 0),
        (crawl.extract_listing_rows, 0),
        (fleet.vessel_barrel_capacity, 1),
        (fleet.reconcile_registry_details, 1),
        (tracking.positions_in_zones, 1),
        (tracking.daily_distance, 1),
        (tankers.positions_with_report, 1),
    ],
)
def test_query_has_expected_shuffle_count(final_plan, query, expected):
    assert count_key_shuffles(final_plan(query)) == expected


@pytest.mark.parametrize(
    "query",
    [
        tracking.zone_snapshot,
        tracking.nearest_zone,
        tracking.ship_encounters,
        tracking.zone_visits,
    ],
)
def test_spatial_joins_are_equi_joins_without_python_udfs(final_plan, query):
    assert not re.search(
        "NestedLoopJoin|CartesianProduct|EvalPython|MapIn", final_plan(query)
    )


def test_latest_record_uses_partial_window_group_limit(final_plan):
    assert re.search("WindowGroupLimit .* Partial", final_plan(tracking.zone_snapshot))


def test_pages_are_parsed_once(final_plan):
    assert final_plan(crawl.detail_page_attributes).count("MapInArrow") == 1


@pytest.mark.parametrize(
    "query",
    [crawl.listing_pagination, crawl.detail_page_attributes, crawl.build_details],
)
def test_html_is_not_shuffled_by_key_when_broadcast_is_disabled(
    spark, awkward_dir, as_if_huge, monkeypatch, capsys, query
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query(spark, awkward_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: (?:hash|range)partitioning",
        capsys.readouterr().out,
    )
    assert shuffle_inputs and not any("html#" in columns for columns in shuffle_inputs)


def test_linking_skewed_mmsi_slices_pushes_down_mmsi_filter(
    spark, final_plan, monkeypatch
):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 1000)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = re.findall(
            "FileScan .*map_positions.*", final_plan(tankers.positions_with_report)
        )
    assert sorted(
        bool(re.search(rf"(EqualTo|In)\(mmsi,\W*{DEFAULT_MMSI}", scan))
        for scan in scans
    ) == [False, True]
