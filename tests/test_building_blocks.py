"""Test skew-safe joins, window operations, statistics and graph algorithms against simple reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from hullmark.operators import matching
from hullmark.plans import fleet, fleet_sql
from hullmark.primitives import graphs, sequences, skew
from hullmark.primitives.merging import latest_per_imo
from hullmark.primitives.sequences import (
    SLICE_COLUMN,
    as_of_join,
    slice_groups,
    with_previous,
    with_running_totals,
)
from hullmark.primitives.statistics import describe
from tests.handmade import timestamp_at, registry_row, write_tables
from tests.helpers import assert_matches_sql, settings, collect_sorted_tuples


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def make_skewed_events(spark, num_rows, seed):
    """Return rows and a DataFrame of events skewed to key 0, with tied timestamps, long gaps and mostly null values."""
    rng = random.Random(seed)
    hours = [0, 0.5, 1, 30, 31, 500, 9000]
    rows = [
        (
            rng.choice([0, 0, 0, 1, rng.randrange(40)]),
            timestamp_at(rng.choice(hours)),
            id_,
            rng.choice([None, None, id_]),
        )
        for id_ in range(num_rows)
    ]
    return rows, spark.createDataFrame(
        rows, "key int, time timestamp, id bigint, value bigint"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_equals_a_plain_join(spark, either_size, how):
    facts = spark.range(300).selectExpr(
        "CASE WHEN id < 100 THEN 1 WHEN id < 200 THEN id % 9 END AS key", "id"
    )
    lookup = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (77, "e")],
        "key bigint, label string",
    )
    assert collect_sorted_tuples(
        skew.join_lookup(facts, lookup, ["key"], how)
    ) == collect_sorted_tuples(facts.join(lookup, "key", how))


@pytest.mark.parametrize(
    "hot_row", ["(0, id)", "(0, 0)", "(NULL, id)"], ids=["one key", "one row", "no key"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, monkeypatch, hot_row):
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 100)
    facts = spark.range(0, 30_000, numPartitions=64).selectExpr(
        f"if(id % 3 = 0, array{hot_row}, array(id, id)) AS row"
    )
    lookup = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = skew.salted_join(
            facts.selectExpr("row[0] AS key", "row[1] AS id"), lookup, ["key"], "left"
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_tuples(
                joined.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_tiled_join_distributes_hot_key_pairs_across_partitions(spark):
    ships = spark.range(3100).selectExpr("if(id < 3000, 0, id) AS spot", "id")
    pairs = skew.tiled_join(ships, ships.withColumnRenamed("id", "other"), ["spot"])
    partition_stats = collect_sorted_tuples(
        pairs.groupBy(spark_partition_id()).agg(F.count("*"), expr("sum(id * other)"))
    )
    assert (
        sum(count for _, count, _ in partition_stats)
        == 3000**2 + 100
        > 6 * max(count for _, count, _ in partition_stats)
    )
    assert sum(total for *_, total in partition_stats) == sum(range(3000)) ** 2 + sum(
        n * n for n in range(3000, 3100)
    )


def test_is_small_accounts_for_byte_size_of_large_values(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    assert skew.is_small(spark.range(10))
    assert not skew.is_small(spark.range(100))
    assert not skew.is_small(spark.sql("SELECT map('a', repeat('x', 2000)) AS attrs"))


@pytest.mark.parametrize(
    "hot_time, hot_id",
    [("id div 7", "id"), ("7", "id"), ("7", "0")],
    ids=["spread over a day", "sent in one instant", "copies of one row"],
)
def test_slice_groups_splits_hot_key_into_bounded_slices(
    spark, monkeypatch, hot_time, hot_id
):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 10_000)
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key",
        f"timestamp_seconds(if(id % 3 = 0, {hot_time}, id div 7)) AS time",
        f"if(id % 3 = 0, {hot_id}, id) AS id",
    )
    df = df.union(spark.sql("SELECT -1L, timestamp'9000-01-01', -1L"))
    sliced = slice_groups(df, ["key"], ["time", "id"])
    slice_sizes = collect_sorted_tuples(sliced.groupBy("key", SLICE_COLUMN).count())
    assert max(size for *_, size in slice_sizes) < sequences.MAX_WINDOW_ROWS
    assert all(slice_id is None for key, slice_id, _ in slice_sizes if key >= 0)
    assert sliced.distinct().count() == df.distinct().count()


def test_slice_groups_is_noop_for_small_groups(spark):
    df = spark.range(1000).selectExpr("id % 10 AS key", "id")
    assert slice_groups(df, ["key"], ["id"]) is df


def test_previous_value_equals_a_whole_group_window(spark, either_size):
    _, events = make_skewed_events(spark, 200, seed=1)
    sliced_with_duplicates = slice_groups(
        events.union(events.filter("id % 3 = 0")), ["key"], ["time", "id"]
    )
    actual = with_previous(
        sliced_with_duplicates, ["key"], ["time", "id"], "before", col("value")
    )
    window = "PARTITION BY key ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    assert collect_sorted_tuples(actual, "id", "before") == collect_sorted_tuples(
        events.selectExpr("id", f"last(value, true) OVER ({window})")
    )


def test_results_are_correct_when_heavy_group_limit_is_exceeded(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HEAVY_GROUPS", 1)
    monkeypatch.setattr(sequences, "MAX_CUTS", 15)
    test_previous_value_equals_a_whole_group_window(spark, None)
    test_lookup_join_equals_a_plain_join(spark, None, "left")


@pytest.mark.parametrize("cuts", ["fixed", "measured"])
def test_running_totals_equal_a_whole_group_window(spark, either_size, cuts):
    _, events = make_skewed_events(spark, 200, seed=2)
    events = (
        events.withColumn(SLICE_COLUMN, expr("id div 16"))
        if cuts == "fixed"
        else slice_groups(events, ["key"], ["id"])
    )
    expected = events.selectExpr(
        "id",
        "sum(id) OVER (PARTITION BY key ORDER BY id) AS so_far",
        "sum(id) OVER (PARTITION BY key) AS total",
    )
    assert collect_sorted_tuples(
        with_running_totals(events, ["key"], ["id"], "id"),
        "id",
        "id_so_far",
        "id_total",
    ) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_equals_brute_force_search(spark, as_if_huge, forward):
    (left_rows, left_df), (right_rows, right_df) = make_skewed_events(
        spark, 120, seed=3
    ), make_skewed_events(spark, 25, seed=4)
    order_cols = ("time", "id")
    duplicated_df = left_df.union(left_df)
    joined = as_of_join(
        duplicated_df,
        right_df,
        ["key"],
        row_order=order_cols,
        event_order=order_cols,
        name="hit",
        forward=forward,
    )

    def find_expected_event_id(key, time):
        candidates = [
            (t, id_)
            for k, t, id_, _ in right_rows
            if k == key and (t >= time if forward else t <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    assert collect_sorted_tuples(joined.selectExpr("id", "hit.id AS hit")) == [
        (id_, find_expected_event_id(k, t)) for k, t, id_, _ in left_rows
    ]


def test_describe_equals_numpy(spark, either_size):
    rng = np.random.default_rng(5)
    groups = {
        "textbook": np.array([1.0, 2, 3, 10]),
        "signed": rng.normal(0, 1000, 500).round(),
        "tied": rng.integers(0, 3, 101).astype(float),
        "offset": 1e12 + rng.integers(0, 9, 50),
    }
    df = spark.createDataFrame(
        [(name, float(x)) for name, values in groups.items() for x in values],
        "name string, v double",
    )
    for name, *statistics in collect_sorted_tuples(
        describe(df.repartition(5), ["name"], "v")
    ):
        values = groups.pop(name)
        assert statistics == pytest.approx(
            [
                len(values),
                values.mean(),
                values.std(ddof=1),
                *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
            ]
        )
    assert not groups


def test_latest_per_imo_skips_nulls_but_keeps_empty_strings(spark):
    records = spark.createDataFrame(
        [("1", 2, None, ""), ("1", 1, 2001, "X")],
        "imo string, row_seq int, built int, t string",
    )
    assert collect_sorted_tuples(latest_per_imo(records)) == [("1", 2001, "")]


def test_connected_components_handles_chain_star_and_isolated_edges(spark, either_size):
    rng = random.Random(6)
    chain = rng.sample(range(-20, 40), 60)
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 130)),
        (201, 200),
        (200, 201),
        (300, 300),
    ]
    components = graphs.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = {
        **dict.fromkeys(range(-19, 40), -20),
        **dict.fromkeys([*range(101, 130), 150], 100),
        201: 200,
    }
    assert collect_sorted_tuples(components) == sorted(expected.items())


def solve_stationary_distribution(nodes, edge_weights, damping):
    adjacency = np.array(
        [
            [edge_weights.get((source, target), 0) for target in nodes]
            for source in nodes
        ],
        float,
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )


def test_page_rank_equals_stationary_distribution(spark):
    edge_weights = Counter(["ab", "ab", "ac", "bc", "ca", "cd"])
    ranks = graphs.page_rank(
        spark.createDataFrame([(node,) for node in "abcde"], "node string"),
        spark.createDataFrame(
            [(*edge, weight) for edge, weight in edge_weights.items()],
            "source string, target string, weight int",
        ),
        damping=0.5,
        tolerance=1e-3,
    )
    expected = solve_stationary_distribution(
        "abcde", {tuple(edge): weight for edge, weight in edge_weights.items()}, 0.5
    )
    assert [score for _, score in collect_sorted_tuples(ranks)] == pytest.approx(
        expected, abs=1e-3
    )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, either_size):
    edges = [
        ("a", "b", 1),
        ("b", "c", 1),
        ("a", "c", 2),
        ("c", "d", 0),
        ("d", "c", 0),
        ("a", "d", 9),
    ]
    paths = graphs.shortest_paths(
        spark.createDataFrame(edges, "source string, target string, cost int")
    )
    assert collect_sorted_tuples(paths) == [
        ("a", "b", 1, 1),
        ("a", "c", 2, 1),
        ("a", "d", 2, 2),
        ("b", "c", 1, 1),
        ("b", "d", 1, 2),
        ("c", "d", 0, 1),
        ("d", "c", 0, 1),
    ]


@pytest.mark.parametrize(
    "series",
    [None, "NORDIC STAR ", "A VERY LONG NAME " * 4],
    ids=["any", "numbered", "long"],
)
def test_name_signatures_preserve_all_matches_in_hot_block(spark, tmp_path, series):
    rng = random.Random(8)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "A", "Ø"])
                + name[position + rng.randrange(2) :]
            )
        return name

    names = [
        "".join(rng.choices("ABØ", k=rng.randrange(1, 30)))
        for _ in range(6 * matching.HOT_BLOCK_THRESHOLD)
    ]
    if series:
        names = [
            f"{series}{number}" for number in range(4 * matching.HOT_BLOCK_THRESHOLD)
        ]
    rows = [(str(number), name) for number, name in enumerate(names)] + [
        ("", add_typos(name)) for name in names * 3
    ]
    registry = [
        registry_row(row_seq, imo, ship_name=name)
        for row_seq, (imo, name) in enumerate(rows)
    ]
    data_dir = write_tables(tmp_path, registry_raw=registry)
    assert_matches_sql(
        fleet.match_missing_imo(spark, data_dir).toArrow(),
        fleet_sql.MISSING_IMO_MATCHES,
        data_dir,
    )
