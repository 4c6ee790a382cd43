"""Tests for chat formatting and tool argument validation. All conversations and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import input_file_name, lit, parse_json

from hullmark.llm.chat import format_conversations, link_messages
from hullmark.llm.json_schema import find_schema_violations
from tests.brute_force import group
from tests.helpers import settings

PORT_SCHEMA = {
    "type": "object",
    "properties": {"name": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"}},
}
ROUTE_SCHEMA = {
    "type": "object",
    "properties": {
        "ports": {"type": "array", "items": PORT_SCHEMA, "maxItems": 2},
        "knots": {"type": ["integer", "null"], "minimum": 1},
        "a.b": {"enum": ["é", 2, True]},
    },
    "required": ["ports"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"route": ROUTE_SCHEMA, "clock": {"type": "object"}}


def make_tool_call(call_id, *depends_on, name="clock", **fields):
    return "tool_call", json.dumps(
        {"name": name, "id": call_id, "depends_on": depends_on, **fields}
    )


def result(call_id, content="done"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["json", "place", "step", "link", "part"], lit("clash"))
    )


def messages_by_conversation(parts):
    for part in parts:
        canonical = json.dumps(
            json.loads(part.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
        assert part.json == canonical and part.n_messages == len(
            json.loads(part.json)["messages"]
        )
    parts_by_conv = group(
        sorted(parts, key=lambda part: (part.first_turn, part["split"])),
        lambda part: part.conv_id,
    )
    return {
        conv_id: [
            message
            for part in conv_parts
            for message in json.loads(part.json)["messages"]
        ]
        for conv_id, conv_parts in parts_by_conv.items()
    }


def generate_shuffled_tool_turns(seed):
    """Generate a random DAG of tool calls and return the calls and their results in shuffled order."""
    rng = random.Random(seed)
    dependencies = {
        str(n): [str(upstream) for upstream in range(n) if rng.random() < 0.4]
        for n in range(5)
    }
    return rng.sample(
        [
            message
            for call_id in dependencies
            for message in (
                make_tool_call(call_id, *dependencies[call_id]),
                result(call_id),
            )
        ],
        10,
    )


CONVERSATIONS = {
    1: [
        ("user", 'How far is "Ørsund"?\n'),
        make_tool_call(
            "b",
            "a",
            name="route",
            arguments='{"ports": [{"z": 1, "name": "Ash"}], "knots": 12}',
        ),
        make_tool_call("a"),
        ("assistant", "One moment."),
        result("b", {"miles": 7.5, "days": None}),
        result("a"),
    ],
    2: [
        *(
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("z", "y"),
            result("x"),
            result("y"),
            result("z"),
        ),
        *(
            make_tool_call("a", "nobody", name="oracle"),
            result("lost"),
            ("tool_call", "{not json"),
            ("tool", None),
        ),
        *(
            make_tool_call("r", name="route", arguments={"knots": 0}),
            make_tool_call("r", arguments=[]),
            result("r", 1),
            result("r", 2),
        ),
    ],
    3: [make_tool_call("self", "self"), result("self")],
    **{seed: generate_shuffled_tool_turns(seed) for seed in range(10, 30)},
}
EDGE_CASE_TURNS = [
    (None, None, None, None),
    (None, -5, "user", "x" * 500_000),
    *[(None, 2, "user", "again")] * 3,
]


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in CONVERSATIONS.items()
        for turn, message in enumerate(turns)
    ]
    return messages_by_conversation(
        format_conversations(
            make_turns_df(spark, [*rows, *EDGE_CASE_TURNS]), TOOL_SCHEMAS
        ).collect()
    )


def test_calls_and_results_are_linked_ordered_and_canonical(formatted):
    arguments = {"knots": 12, "ports": [{"name": "Ash", "z": 1}]}
    assert formatted[1] == [
        {"role": "user", "content": 'How far is "Ørsund"?\n'},
        {"role": "tool_call", "id": "a", "name": "clock", "arguments": {}},
        {"role": "tool", "tool_call_id": "a", "name": "clock", "content": "done"},
        {
            "role": "tool_call",
            "id": "b",
            "name": "route",
            "arguments": arguments,
            "depends_on": ["a"],
        },
        {
            "role": "tool",
            "tool_call_id": "b",
            "name": "route",
            "content": {"days": None, "miles": 7.5},
        },
        {"role": "assistant", "content": "One moment."},
    ]


def test_invalid_messages_are_retained_with_validation_errors(formatted):
    assert [
        (message.get("id", message.get("content")), message.get("problems"))
        for message in formatted[2]
    ] == [
        *(pair for call_id in "xyz" for pair in ((call_id, ["cycle"]), ("done", None))),
        ("a", ["unknown_tool", "unanswered", "unknown_dependency"]),
        ("done", ["orphan"]),
        ("{not json", ["malformed"]),
        ("", ["malformed"]),
        ("r", ["$.ports: required", "$.knots: minimum"]),
        (1, None),
        (2, ["repeated_id"]),
        ("r", ["$: type", "repeated_id"]),
    ]
    assert formatted[3][0]["problems"] == ["cycle"]


@pytest.mark.parametrize("seed", range(10, 30))
def test_shuffled_tool_calls_are_topologically_sorted(formatted, seed):
    completed_ids = set()
    for call, response in zip(formatted[seed][::2], formatted[seed][1::2]):
        assert (
            call["id"] == response["tool_call_id"] and "problems" not in call | response
        )
        assert completed_ids >= set(call.get("depends_on", ()))
        completed_ids.add(call["id"])
    assert len(completed_ids) == 5


def test_handles_null_duplicate_and_very_long_turns(formatted):
    messages = [(message["role"], message["content"]) for message in formatted[None]]
    assert messages == [("user", "x" * 500_000), ("user", "again"), ("unknown", "")]


def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [(1, min(i, 200), "user", str(i)) for i in range(600)]
    parts = format_conversations(
        make_turns_df(spark, rows), {}, part_turns=50
    ).collect()
    indices = [
        int(message["content"]) for message in messages_by_conversation(parts)[1]
    ]
    assert (
        indices[:200] + sorted(indices[200:]) == list(range(600))
        and max(part.n_messages for part in parts) < 100
    )


def test_hot_call_id_and_malformed_messages_do_not_skew_tasks(spark, as_if_huge):
    raw_messages = [
        message
        for n in range(600)
        for message in (
            result("hot", n),
            ("tool", f"{{{n}"),
            make_tool_call(str(n), "hot"),
        )
    ]
    rows = [
        (1, turn, *message)
        for turn, message in enumerate([*raw_messages, make_tool_call("hot")])
    ]
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        linked_df = link_messages(make_turns_df(spark, rows), TOOL_SCHEMAS).filter(
            "role LIKE 'tool%'"
        )
        messages = (
            linked_df.withColumn("task", input_file_name()).orderBy("place").collect()
        )
    assert (
        max(map(len, group(messages, lambda message: message.task).values()))
        < len(rows) / 4
    )
    well_formed = [
        json.loads(message.json)
        for message in messages
        if "malformed" not in message.problems
    ]
    assert [message.get("id", message.get("content")) for message in well_formed] == [
        "hot",
        *range(600),
        *map(str, range(600)),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_turns_df(spark, []), TOOL_SCHEMAS).collect() == []


def test_validates_nested_arguments(spark):
    cases = {
        '{"ports": [], "knots": null, "a.b": "\\u00e9"}': [],
        '{"ports": [{}], "knots": 2.0, "a.b": true}': [],
        '{"ports": null, "knots": 1.5, "a.b": "2"}': [
            "$.ports: type",
            "$.knots: type",
            "$.a.b: enum",
        ],
        '{"ports": [1, 2, 3], "knots": "3"}': [
            "$.ports: maxItems",
            "$.ports[]: type",
            "$.knots: type",
        ],
        '{"ports": [{"name": "a"}]}': [
            "$.ports[].name: pattern",
            "$.ports[].name: minLength",
        ],
        '{"Ports": []}': ["$: additionalProperties", "$.ports: required"],
        "[]": ["$: type"],
        None: [],
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            texts_df.select(
                "text", find_schema_violations(parse_json("text"), ROUTE_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="unsupported keywords"):
        find_schema_violations(parse_json("text"), {"items": {"oneOf": []}})


# Mirrors the structure of schemas generated from typed function signatures.
CARGO_SCHEMA = {
    "$defs": {"Port": PORT_SCHEMA, "a/b": {"const": {"unit": "t", "net": True}}},
    "properties": {
        "port": {
            "anyOf": [{"$ref": "#/$defs/Port"}, {"type": "null"}],
            "default": None,
        },
        "via": {
            "allOf": [
                {"$ref": "#/properties/port/anyOf/0"},
                {"minProperties": 1, "maxProperties": 1},
            ]
        },
        "basis": {"$ref": "#/$defs/a~1b"},
        "share": {"exclusiveMinimum": 0, "exclusiveMaximum": 1, "multipleOf": 0.1},
        "lots": {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}], "not": {"const": 9}},
        "spot": {
            "prefixItems": [{"type": "string"}, True],
            "items": {"type": "number"},
            "uniqueItems": True,
        },
        "legacy": False,
    },
    "additionalProperties": {"type": "boolean"},
}


def test_validates_refs_schema_composition_and_exclusive_bounds(spark):
    cases = {
        "{}": [],
        '{"port": null, "via": {"name": "Ash"}, "basis": {"net": true, "unit": "t"}, "wet": false}': [],
        '{"port": {"name": "Ash"}, "share": 0.3, "lots": 4, "spot": ["a", null, 1, 2]}': [],
        '{"port": {"name": "a"}, "via": {}}': ["$.port: anyOf", "$.via: minProperties"],
        '{"via": {"name": "ash", "z": 1}}': [
            "$.via.name: pattern",
            "$.via: maxProperties",
        ],
        '{"basis": null, "share": 0, "lots": 6}': [
            "$.basis: const",
            "$.share: exclusiveMinimum",
            "$.lots: oneOf",
        ],
        '{"share": 1.05, "lots": 9}': [
            "$.share: multipleOf",
            "$.share: exclusiveMaximum",
            "$.lots: not",
        ],
        '{"lots": 10000000001}': ["$.lots: oneOf"],
        '{"spot": [{"a": 1, "b": 2}, {"b": 2, "a": 1}]}': [
            "$.spot: uniqueItems",
            "$.spot[0]: type",
        ],
        '{"spot": ["a", "b", "c"], "legacy": null, "wet": 1}': [
            "$.spot[]: type",
            "$.legacy: not",
            "$.*: type",
        ],
        None: [],
    }
    texts_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            texts_df.select(
                "text", find_schema_violations(parse_json("text"), CARGO_SCHEMA)
            ).collect()
        )
        == cases
    )


@pytest.mark.parametrize(
    "schema, reason",
    [
        ({"items": {"$ref": "#"}}, "is recursive"),
        ({"$ref": "#/$defs/Missing"}, "names no part"),
        ({"$ref": "https://tools.example/port.json"}, "names no part"),
        (
            {"anyOf": [{"patternProperties": {}}]},
            "unsupported keywords: patternProperties",
        ),
    ],
)
def test_rejects_unsupported_schemas(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        find_schema_violations(parse_json(lit("{}")), schema)
