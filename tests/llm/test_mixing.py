"""Tests for source mixing: check targets against a reference allocation and rates against entropy balancing conditions."""

import math
from collections import Counter
from itertools import cycle

import pytest

from hullmark.llm import queries
from hullmark.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.brute_force import group
from tests.helpers import collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_document_rows,
    split_words,
)


def expected_source_targets(sizes, weights, total_budget, max_copies):
    targets, active_sources = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while active_sources:
        budget_per_weight = (
            total_budget
            - sum(targets[source] for source in sizes.keys() - active_sources)
        ) / sum(map(weights.get, active_sources))
        targets |= {
            source: min(budget_per_weight * weights[source], max_copies * sizes[source])
            for source in active_sources
        }
        if not (
            capped_sources := {
                source
                for source in active_sources
                if targets[source] < budget_per_weight * weights[source]
            }
        ):
            break
        active_sources -= capped_sources
    return targets


def assert_valid_plan(plan, mix):
    rows_by_source = group(plan, lambda row: row["source"])
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = (
        mix.weights
        if isinstance(mix.weights, dict)
        else dict(zip(sorted_sources, cycle(mix.weights)))
    )
    for source, target in expected_source_targets(
        sizes, weights, mix.scale * sum(sizes.values()), mix.max_copies
    ).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["rate"] <= mix.max_copies
            for row in rows
        )
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )
        unclipped_rows = [
            row for row in rows if row["size"] and 1e-200 < row["rate"] < mix.max_copies
        ]
        multipliers = [
            math.log(row["rate"]) / row["size"] ** mix.tilt for row in unclipped_rows
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(unclipped_rows))


def get_errors_and_targets(plan):
    for rows in group(plan, lambda row: row["source"]).values():
        yield abs(sum(row["taken"] for row in rows) - rows[0]["target"]), rows[0][
            "target"
        ]


def test_edge_case_mix_is_independent_of_partitioning(spark, odd_docs):
    plan = collect_rows(plan_mix(odd_docs, queries.TRAINING_MIX))
    assert_valid_plan(plan, queries.TRAINING_MIX)
    expected_sizes = Counter(
        (doc_id, len(split_words(text)), source)
        for doc_id, text, source in EDGE_CASE_ROWS
    )
    assert (
        Counter((row["doc_id"], row["size"], row["source"]) for row in plan)
        == expected_sizes
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed = collect_document_rows(
            mix_sources(odd_docs.repartition(5), queries.TRAINING_MIX)
        )
    expected_copies = Counter(
        (row["doc_id"], row["size"]) for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter((doc_id, len(split_words(text))) for doc_id, text, _ in mixed)
        == expected_copies
    )


@pytest.mark.parametrize(
    "mix",
    [
        MixConfig({"Z": 3, "é": 1, None: 2, "absent": 9}, scale=0.05, tilt=0),
        MixConfig([1], scale=50, max_copies=2),
    ],
    ids=["named weights and level rates", "more than the corpus can supply"],
)
def test_custom_mix_configs_produce_valid_plans(odd_docs, mix):
    assert_valid_plan(collect_rows(plan_mix(odd_docs, mix)), mix)


@pytest.mark.parametrize("n_docs", [40, 400])
def test_short_documents_offset_rounding_error_from_long_documents(spark, n_docs):
    sizes = [1000 + i if i % 8 == 0 else 1 + i * 7 % 90 for i in range(n_docs)]
    rows = [
        (doc_id, f"{source} " * size, source)
        for source in "abcdef"
        for doc_id, size in enumerate(sizes)
    ]
    mix = MixConfig([7, 5, 4], scale=0.5, tilt=0)
    plan = collect_rows(plan_mix(make_documents_df(spark, rows), mix))
    assert_valid_plan(plan, mix)
    assert max(error for error, _ in get_errors_and_targets(plan)) < 10


def test_handles_empty_input_and_null_text_and_rejects_empty_weights(odd_docs, no_docs):
    assert plan_mix(no_docs, MixConfig([1])).collect() == []
    null_text_plan_df = plan_mix(odd_docs.filter("text IS NULL"), MixConfig({"hot": 1}))
    assert (
        null_text_plan_df.select("target", "taken", "copies").collect()
        == [(0, 0, 1)] * 2
    )
    with pytest.raises(ValueError, match="needs weights"):
        MixConfig([])


def test_query_meets_all_source_targets(spark, sample_dir):
    plan = collect_rows(queries.source_mix(spark, sample_dir))
    assert_valid_plan(plan, queries.TRAINING_MIX)
    assert all(
        error <= 0.005 * target for error, target in get_errors_and_targets(plan)
    )
