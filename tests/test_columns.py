"""Tests for column parsing functions, using handwritten input values."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from hullmark.functions import columns
from hullmark.functions.clock import parse_arrival_time, report_time
from hullmark.functions.geo import haversine_km
from hullmark.functions.text import WHITESPACE_CHARS, comparable_name
from hullmark.operators import cargo
from hullmark.sources.pages import clean_label, mask_placeholder
from tests.helpers import collect_sorted_tuples


def assert_transform_cases(spark, transform, cases):
    """Check a transform of the ``cell`` column against ``cases``, a mapping of input to expected output."""
    input_df = spark.createDataFrame(list(enumerate(cases)), "case_no int, cell string")
    results = [
        row[1:] if len(row) > 2 else row[1]
        for row in collect_sorted_tuples(transform(input_df))
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def assert_function_cases(spark, function, cases):
    assert_transform_cases(
        spark, lambda df: df.withColumn("cell", function(col("cell"))), cases
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        f"{WHITESPACE_CHARS}a \tb{WHITESPACE_CHARS}": "a \tb",
        WHITESPACE_CHARS: "",
        zero_width: zero_width,
        "à ": "à",
        None: None,
    }
    assert_transform_cases(spark, lambda df: columns.strip_columns(df, ["cell"]), cases)


def test_parses_integers_with_thousands_separators(spark):
    cases = {
        "160,000": 160000,
        " 7\n": 7,
        "-": None,
        "12.5": None,
        "-5": None,
        "1 000": None,
        "٩": None,
        "9" * 19: None,
    }
    assert_transform_cases(
        spark, lambda df: columns.grouped_int_columns(df, ["cell"]), cases
    )


def test_strips_units_and_nulls_or_keeps_unitless_values(spark):
    assert_transform_cases(
        spark,
        lambda df: columns.strip_unit_columns(df, {"cell": "m"}),
        {"12.2 m": "12.2", "12.2": None, " m": ""},
    )
    assert_transform_cases(
        spark,
        lambda df: columns.strip_unit_columns(df, {"cell": "t"}, "keep"),
        {"5 t": "5", "500": "500", "5 T": "5 T"},
    )


def test_split_size_x_returns_both_dimensions_or_nulls(spark):
    dimensions, nulls = ("333", "60"), (None, None)
    cases = {
        "333 x 60 m": dimensions,
        "333 x 60.5": dimensions,
        "333\xa0x\xa060": dimensions,
        "333.5 x 60": nulls,
        "333x60": nulls,
    }
    assert_transform_cases(spark, lambda df: columns.split_size_x(df, "cell"), cases)


def test_split_size_slash_parses_dimensions_independently(spark):
    cases = {
        "333 / 60": (333, 60),
        "333 / -": (333, None),
        "333": (None, None),
        "1/2/3": (None, None),
    }
    assert_transform_cases(
        spark, lambda df: columns.split_size_slash(df, "cell"), cases
    )


def test_decimal_course_parsing_is_opt_in(spark):
    default_cases = {
        "132° / 12.7 kn": ("132", "12.7"),
        "132.2° / 12.7 kn": ("132", "2"),
        "132° / -": (None, None),
    }
    assert_transform_cases(
        spark, lambda df: columns.split_course_speed(df, "cell"), default_cases
    )
    decimal_cases = {
        "132.2° / 12.7 kn": ("132.2", "12.7"),
        "132° / 1.2. kn": (None, None),
        "7 .5": ("7", ".5"),
    }
    assert_transform_cases(
        spark,
        lambda df: columns.split_course_speed(df, "cell", decimal_course=True),
        decimal_cases,
    )


def test_extracts_imo_from_last_path_segment(spark):
    cases = {
        "/vessels/details/9000002": "9000002",
        "/vessels/": "",
        "x": "x",
        None: None,
    }
    assert_transform_cases(
        spark, lambda df: columns.imo_from_path(df, "cell").drop("cell"), cases
    )


def test_cast_numeric_is_stricter_than_spark_cast(spark):
    invalid_cases = dict.fromkeys(
        ["nan", "Infinity", "12d", "1e3", "+1", " 1", "1\n", ".", "", "9" * 400]
    )
    assert_transform_cases(
        spark,
        lambda df: columns.cast_numeric(df, {"cell": "double"}),
        {"1.5": 1.5, ".5": 0.5, "5.": 5.0, **invalid_cases},
    )


def test_strict_cast_error_includes_invalid_value(spark):
    assert_transform_cases(
        spark,
        lambda df: columns.cast_numeric(df, {"cell": "bigint"}, strict=True),
        {"7": 7, "": None, None: None},
    )
    with pytest.raises(PySparkException, match="unreadable cell: 1,234"):
        columns.cast_numeric(
            spark.sql("SELECT '1,234' AS cell"), {"cell": "bigint"}, strict=True
        ).collect()


def test_normalizes_labels_placeholders_and_names(spark):
    assert_function_cases(spark, clean_label, {" Flag: ": " Flag ", "a:b:": "ab"})
    assert_function_cases(
        spark,
        mask_placeholder,
        {"n/a": "", "Premium users only": "", "N/A yet": "N/A yet", None: None},
    )
    assert_function_cases(
        spark, comparable_name, {" straße\xa0 \tøst ": "STRASSE ØST", "": ""}
    )


def test_parses_report_times(spark):
    invalid_cases = dict.fromkeys(
        [
            "Feb 29, 2023 00:00 UTC",
            "Jan 3, 2024 24:00 UTC",
            "Jan 3, 2024 7:05 UTC",
            "None",
            None,
        ]
    )
    assert_function_cases(
        spark,
        report_time,
        {"Sep 10, 2016 08:31 UTC": datetime(2016, 9, 10, 8, 31), **invalid_cases},
    )


def test_arrival_time_infers_nearest_valid_year(spark):
    def parse_arrivals(df):
        with_now_df = df.withColumn("now", expr("timestamp'2023-12-30 00:00:00Z'"))
        return with_now_df.select("case_no", parse_arrival_time("cell", "now"))

    cases = {
        "Jan 3, 07:00": datetime(2024, 1, 3, 7),
        "Nov 20, 07:00": datetime(2023, 11, 20, 7),
        "Feb 29, 00:00": datetime(2024, 2, 29),
        "Jun 30, 00:00": datetime(2023, 6, 30),
        "Feb 30, 00:00": None,
    }
    assert_transform_cases(spark, parse_arrivals, cases)


def test_great_circle_distances(spark):
    coordinates = (
        "(0, 179.5, 0, -179.5), (90, 0, 90, 120), (10, 20, -10, -160), (NULL, 0, 0, 0)"
    )
    pairs_df = spark.sql(f"VALUES {coordinates}").toDF(*"abcd")
    distances = [row[0] for row in pairs_df.select(haversine_km(*"abcd")).collect()]
    assert distances == pytest.approx([111.195, 0, 20015.087, None], abs=1e-3)


def test_barrel_conversions_for_20000_tonne_tanker(spark):
    ship_df = (
        cargo.with_cargo_tonnes(spark.sql("SELECT 20000D AS dwt"))
        .transform(cargo.barrels_by_factor, "cargo_t", 0.16, "fuel_oil")
        .transform(cargo.barrels_by_factor, "cargo_t", 0.11, "gasoline")
        .transform(cargo.barrels_by_density, "dwt")
        .transform(cargo.barrels_by_density, "dwt", density=0.0, name="unknown")
    )
    assert tuple(ship_df.first()) == pytest.approx(
        (20000, 16000, 100000, 145454.5, 147995.5, None), abs=0.1
    )
