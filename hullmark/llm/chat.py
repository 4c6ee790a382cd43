"""Logged conversations as canonical JSON, with tool calls linked to their results. Built-in functions only.

A log has rows of ``conv_id``, ``turn``, ``role`` and ``text``. Two roles carry a JSON object as their text:

- ``tool_call``: ``id``, ``name``, ``arguments`` (an object, or one written as a string) and perhaps ``depends_on``,
  the ids of calls whose results it uses;
- ``tool``: ``tool_call_id`` and ``content``.

Tools run side by side, so a log may have results late and calls before those that they depend on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    parse_json,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hullmark.functions.columns import evaluated_once
from hullmark.llm.columns import text_or_empty
from hullmark.llm.json_schema import Schema, find_schema_violations
from hullmark.primitives.skew import join_lookup, salted_join
from hullmark.session import materialize, scratch_tables

CALL, RESULT = "tool_call", "tool"
UNKNOWN_ROLE = "unknown"
MAX_TURN_INDEX = 2**63 - 1


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Schema], part_turns: int = 4096
) -> DataFrame:
    """The ``link_messages`` of each conversation in order, as ``{"messages":[...]}`` in the column ``json``.

    So that no row or task holds an endless conversation, there is one row per ``part_turns`` turn numbers, named by
    ``first_turn``. A part that repeated turn numbers make larger than that is split by turn, and then by ``split``.
    Each row also has ``n_messages``, ``n_calls`` and ``n_flawed``, the messages with problems. Plain turns are
    shuffled once. Repeated rows count once, and the other odd cases are as in ``link_messages``.
    """
    turn = col("place")[0]["turn"]
    messages = link_messages(turns, tools).withColumn(
        "part",
        struct("conv_id", (turn - pmod(turn, lit(part_turns))).alias("first_turn")),
    )
    parts = messages.groupBy("part").agg(
        ceil(count("*") / part_turns).alias("n_splits")
    )
    return (
        join_lookup(
            messages,
            materialize(parts.filter("n_splits > 1"), "crowded"),
            ["part"],
            "left",
        )
        .groupBy(
            "conv_id",
            when(col("n_splits").isNull(), col("part.first_turn"))
            .otherwise(turn)
            .alias("first_turn"),
            expr("nvl(pmod(place[0].tie, n_splits), 0)").alias("split"),
        )
        .agg(
            expr(
                "sort_array(collect_set(struct(place, json, role, size(problems) AS n_problems))) AS said"
            )
        )
        .selectExpr(
            "* EXCEPT (said)",
            "size(said) AS n_messages",
            f"size(filter(said.role, role -> role = '{CALL}')) AS n_calls",
            "size(array_remove(said.n_problems, 0)) AS n_flawed",
            """concat('{"messages":[', array_join(said.json, ','), ']}') AS json""",
        )
    )


def link_messages(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """One row per row of ``turns``: ``conv_id``, a ``place`` to sort by, ``role``, ``problems`` and canonical ``json``.

    Every result comes directly after its call, and every call after the results that it depends on; otherwise the
    order is the log's. ``tools`` maps a tool's name to the JSON Schema of its arguments. The JSON has sorted keys at
    every depth and no spaces. No message is dropped. Its ``problems`` are its arguments' ``violations``, or
    ``malformed``, ``unknown_tool``, ``repeated_id``, ``unanswered``, ``orphan``, ``unknown_dependency`` or ``cycle``;
    a call on or behind a cycle stays where it was logged.

    A null text is empty, a null role is ``UNKNOWN_ROLE``, a null turn is ``LAST_TURN``, and rows without ``conv_id``
    form one conversation. Ties are ordered by a hash of role and text. Texts of any length stay whole. Other columns
    are ignored, and an empty table gives an empty result.
    """
    role = coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE))
    text = text_or_empty()
    turn = coalesce(col("turn").cast("bigint"), lit(MAX_TURN_INDEX))
    step = struct(
        lit(1).alias("lane"), turn.alias("turn"), xxhash64(role, text).alias("tie")
    )
    log = turns.select(
        "conv_id", step.alias("step"), role.alias("role"), text.alias("text")
    )
    is_traffic = col("role").isin(CALL, RESULT)
    plain = log.filter(~is_traffic).select(
        "conv_id",
        array("step").alias("place"),
        "role",
        array().cast("array<string>").alias("problems"),
        _to_canonical_json(content=col("text"), role=col("role")),
    )
    with scratch_tables(turns.sparkSession, "traffic") as save:
        traffic = save(_parse_tool_messages(log.filter(is_traffic), tools))
        ledger = _sort_calls_topologically(save(_build_call_index(traffic)))
        return plain.unionByName(
            materialize(_join_call_index(traffic, ledger), "linked")
        )


def _to_canonical_json(**fields: Column) -> Column:
    ordered = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return to_json(ordered, {"ignoreNullFields": "true"}).alias("json")


def _parse_tool_messages(traffic: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Calls and results with their ``link``, which is null if they are malformed, and their ``body`` as sorted JSON."""

    def field(name: str, dtype: str = "string") -> Column:
        return try_variant_get("message", f"$.{name}", dtype)

    is_call = col("role") == CALL
    call_id = when(is_call, field("id")).otherwise(field("tool_call_id"))
    no_arguments = parse_json(lit("{}"))
    arguments = coalesce(
        try_parse_json(field("arguments")), field("arguments", "variant"), no_arguments
    )
    messages = evaluated_once(
        traffic.withColumn("message", try_parse_json("text")), ["message"]
    )
    bodies = messages.withColumn(
        "body", when(is_call, arguments).otherwise(field("content", "variant"))
    )
    has_odd_needs = (
        field("depends_on").isNotNull() & field("depends_on", "array<string>").isNull()
    )
    is_sound = call_id.isNotNull() & ~has_odd_needs
    faults = when(~is_sound, lit(["malformed"])).when(~is_call, array())
    for name, schema in tools.items():
        faults = faults.when(
            field("name") == name, find_schema_violations(col("body"), schema)
        )
    needs = sort_array(
        array_distinct(array_compact(field("depends_on", "array<string>")))
    )
    return evaluated_once(bodies, ["body"]).select(
        "conv_id",
        "step",
        "role",
        when(is_sound, struct("conv_id", call_id.alias("id"))).alias("link"),
        when(is_sound & is_call, field("name")).alias("name"),
        when(is_sound & is_call, needs).alias("depends_on"),
        to_json(
            when(is_sound, col("body")).otherwise(col("text").cast("variant"))
        ).alias("body"),
        faults.otherwise(lit(["unknown_tool"])).alias("faults"),
    )


def _build_call_index(traffic: DataFrame) -> DataFrame:
    """One narrow row per identifier, with its first ``call`` and the step of its first ``answer``."""
    is_call = col("role") == CALL
    firsts = (
        F.min(when(is_call, struct("step", "name", "depends_on"))).alias("call"),
        F.min(when(~is_call, col("step"))).alias("answer"),
    )
    return traffic.filter("link IS NOT NULL").groupBy("link").agg(*firsts)


def _join_call_index(traffic: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hash-join calls and results to the ledger. Overused identifiers and malformed messages are spread by salt."""
    is_call = col("role") == CALL
    is_sound = col("link").isNotNull()
    is_first = col("step") == when(is_call, col("call.step")).otherwise(col("answer"))
    flags = {
        "repeated_id": ~is_first,
        "unanswered": is_sound & col("answer").isNull(),
        "orphan": is_sound & col("call").isNull(),
        "unknown_dependency": is_call & is_first & col("lacks_dependency"),
        "cycle": is_call & is_first & col("is_cyclic"),
    }
    problems = concat(
        "faults",
        array_compact(array(*(when(holds, name) for name, holds in flags.items()))),
    )
    behind_call = array_append("call_place", col("step").withField("lane", lit(0)))
    place = coalesce(
        when(~is_call, behind_call).when(is_first, col("call_place")), array("step")
    )
    body = try_parse_json("body")
    json = _to_canonical_json(
        arguments=when(is_sound & is_call, body),
        content=when(~(is_sound & is_call), body),
        depends_on=when(size("depends_on") > 0, col("depends_on")),
        id=when(is_call, col("link.id")),
        name=when(is_call, col("name")).otherwise(col("call.name")),
        problems=when(size("problems") > 0, col("problems")),
        role=col("role"),
        tool_call_id=when(~is_call, col("link.id")),
    )
    joined = salted_join(traffic, ledger, ["link"], "left", hashed=True).withColumn(
        "problems", problems
    )
    return joined.select("conv_id", place.alias("place"), "role", "problems", json)


def _sort_calls_topologically(ledger: DataFrame) -> DataFrame:
    """Add ``call_place``, a topological order, with ``is_cyclic`` and ``lacks_dependency``.

    A place is a list of steps, at first just the call's own. A call that is not yet behind a dependency takes that
    one's place plus its own step, until no call moves. Only calls that move are kept from pass to pass, so a log in
    good order needs one pass however deep its dependencies go.
    """
    needs = ledger.selectExpr(
        "link AS dependant", "call.step", "explode(call.depends_on) AS id"
    )
    needs = needs.selectExpr(
        "dependant", "step", "struct(dependant.conv_id, id) AS link"
    )
    as_logged = ledger.filter("call IS NOT NULL").select(
        "link", _position_sort_key(array("call.step")).alias("rank")
    )
    with scratch_tables(ledger.sparkSession, "ranks") as save:
        needs = save(salted_join(needs, as_logged, ["link"], "left"))
        ranks = moved = save(
            _propose_ranks(needs).groupBy("link").agg(F.max("rank").alias("rank"))
        )
        while not moved.isEmpty():
            offers = _propose_ranks(
                join_lookup(needs.drop("rank"), moved.drop("before"), ["link"])
            )
            both = ranks.selectExpr("link", "rank", "rank AS before").unionByName(
                offers, allowMissingColumns=True
            )
            ranks = save(
                both.groupBy("link").agg(
                    F.max("rank").alias("rank"), F.max("before").alias("before")
                )
            )
            moved = ranks.filter("NOT rank <=> before")
        lacking = (
            needs.filter("rank IS NULL")
            .selectExpr("dependant AS link", "true AS lacks_dependency")
            .distinct()
        )
        irregular = materialize(
            ranks.drop("before").join(lacking, "link", "full"), "irregular-calls"
        )
    place = "nvl2(call, nvl(rank.place, array(call.step)), NULL) AS call_place"
    ordered = join_lookup(ledger, irregular, ["link"], "left")
    return ordered.selectExpr(
        *ledger.columns, "lacks_dependency", "rank.is_cyclic", place
    )


def _position_sort_key(place: Column) -> Column:
    """A place in the form in which offers are compared. A call on a cycle has none, and that outranks every place."""
    return struct(place.isNull().alias("is_cyclic"), place.alias("place"))


def _propose_ranks(needs: DataFrame) -> DataFrame:
    """For each call that was not logged behind a dependency's ``rank``, the rank directly behind that one.

    If the dependency's place already holds the call's own step, the two lie on a cycle.
    """
    behind = when(
        ~array_contains("rank.place", col("step")),
        array_append("rank.place", col("step")),
    )
    misplaced = needs.filter(col("rank") >= _position_sort_key(array("step")))
    return misplaced.select(
        col("dependant").alias("link"), _position_sort_key(behind).alias("rank")
    )
