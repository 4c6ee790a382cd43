"""Column expressions that validate ``VARIANT`` values against the subset of JSON Schema used for tool arguments."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    get,
    left,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    parse_json,
    rint,
    size,
    to_json,
    transform,
    try_element_at,
    when,
)

Schema = Mapping[str, Any] | bool

SUPPORTED_KEYWORDS = {
    *("type", "enum", "const", "minLength", "maxLength", "pattern"),
    *("minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "minProperties",
        "maxProperties",
    ),
    *("prefixItems", "items", "minItems", "maxItems", "uniqueItems"),
    *("allOf", "anyOf", "oneOf", "not", "$ref", "$defs", "definitions"),
    *(
        "$schema",
        "$comment",
        "title",
        "description",
        "default",
        "examples",
        "format",
        "deprecated",
        "discriminator",
    ),
}

# Maps the first character of a serialized JSON value to its type. Any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Relative tolerance for floating-point rounding error in divisions such as 0.3 / 0.1.
_FLOAT_TOLERANCE = 2.0**-51


def find_schema_violations(value: Column, schema: Schema) -> Column:
    """Return an array of error messages, such as ``$.ports[].name: type``, one per keyword that ``value`` violates.

    A missing value (SQL null) has no violations. To avoid partial validation, raises ``ValueError`` if the schema uses
    keywords outside ``SUPPORTED_KEYWORDS`` or has an external or recursive ``$ref``.
    """
    return _collect_violations(value, schema, "$", root=schema, followed=())


def _collect_violations(
    value: Column, schema: Schema, path: str, root: Schema, followed: tuple[str, ...]
) -> Column:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    if invalid_keywords := [
        key
        for key, setting in schema.items()
        if key not in SUPPORTED_KEYWORDS or key.endswith("Of") and not setting
    ]:
        raise ValueError(
            f"the schema of {path} has empty or unsupported keywords: {', '.join(invalid_keywords)}"
        )
    validate = partial(_collect_violations, root=root, followed=followed)

    def validate_each(values: Column, subschema: Schema, suffix: str) -> Column:
        item_violations = flatten(
            transform(values, lambda item: validate(item, subschema, path + suffix))
        )
        return coalesce(array_distinct(item_violations), array())

    def matches(subschema: Schema) -> Column:
        return when(value.isNotNull(), size(validate(value, subschema, path)) == 0)

    fields = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    properties = schema.get("properties", {})
    prefix_schemas = schema.get("prefixItems", ())
    checks = (
        *_keyword_checks(value, fields, items, schema),
        *_combinator_checks(schema, matches),
    )
    direct_violations = [
        when(~is_valid, f"{path}: {keyword}") for keyword, is_valid in checks
    ]
    direct_violations += [
        when(~map_contains_key(fields, key), f"{path}.{key}: required")
        for key in schema.get("required", ())
    ]
    violations = [array(*direct_violations).cast("array<string>")]
    violations += [
        validate(try_element_at(fields, lit(key)), subschema, f"{path}.{key}")
        for key, subschema in properties.items()
    ]
    violations += [
        validate(get(items, index), subschema, f"{path}[{index}]")
        for index, subschema in enumerate(prefix_schemas)
    ]
    violations += [
        validate(value, subschema, path) for subschema in schema.get("allOf", ())
    ]
    if "items" in schema:
        remaining_items = (
            F.filter(items, lambda _, index: index >= len(prefix_schemas))
            if prefix_schemas
            else items
        )
        violations.append(validate_each(remaining_items, schema["items"], "[]"))
    if isinstance(schema.get("additionalProperties"), Mapping):
        additional_values = map_values(
            map_filter(fields, lambda key, _: ~key.isin(list(properties)))
        )
        violations.append(
            validate_each(additional_values, schema["additionalProperties"], ".*")
        )
    if (pointer := schema.get("$ref")) is not None:
        if pointer in followed:
            raise ValueError(f"the schema of {path} is recursive through {pointer}")
        violations.append(
            _collect_violations(
                value,
                _resolve_json_pointer(root, pointer),
                path,
                root,
                (*followed, pointer),
            )
        )
    return array_compact(concat(*violations))


def _resolve_json_pointer(root: Schema, pointer: str) -> Schema:
    """The part of ``root`` that a JSON pointer such as ``#/$defs/Port`` names."""
    node: Any = {"#": root}
    try:
        for token in unquote(pointer).split("/"):
            node = node[
                (
                    int(token)
                    if isinstance(node, list)
                    else token.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise ValueError(f"{pointer} names no part of its own schema") from None
    return node


def _combinator_checks(
    schema: Schema, matches: Callable[[Schema], Column]
) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_valid)`` for ``anyOf``, ``oneOf`` and ``not``, testing each subschema with ``matches``."""
    if "anyOf" in schema:
        yield "anyOf", sum(
            matches(subschema).cast("int") for subschema in schema["anyOf"]
        ) >= 1
    if "oneOf" in schema:
        yield "oneOf", sum(
            matches(subschema).cast("int") for subschema in schema["oneOf"]
        ) == 1
    if "not" in schema:
        yield "not", ~matches(schema["not"])


def _keyword_checks(
    value: Column, fields: Column, items: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_valid)`` pairs. ``is_valid`` is null if the keyword does not apply to the value's type."""
    json_text = to_json(value)
    first_char = left(json_text, lit(1))
    type_map = map_from_arrays(
        lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
        lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
    )
    json_type = coalesce(
        try_element_at(type_map, first_char), when(value.isNotNull(), "number")
    )
    number = json_text.try_cast("double")
    string = when(first_char == '"', value.try_cast("string"))
    if "type" in schema:
        allowed_types = (
            [schema["type"]]
            if isinstance(schema["type"], str)
            else list(schema["type"])
        )
        is_allowed = json_type.isin(allowed_types)
        yield "type", (
            is_allowed | (number % 1).eqNullSafe(0)
            if "integer" in allowed_types
            else is_allowed
        )
    if "enum" in schema:
        yield "enum", json_text.isin(
            [_to_canonical_json(enum_value) for enum_value in schema["enum"]]
        )
    if "const" in schema:
        yield "const", json_text == _to_canonical_json(schema["const"])
    if "pattern" in schema:
        yield "pattern", string.rlike(schema["pattern"])
    if "multipleOf" in schema:
        quotient = F.abs(number / schema["multipleOf"])
        yield "multipleOf", F.abs(
            quotient - rint(quotient)
        ) <= _FLOAT_TOLERANCE * quotient
    if schema.get("uniqueItems"):
        distinct_items = array_distinct(transform(items, lambda item: to_json(item)))
        yield "uniqueItems", array_size(distinct_items) == array_size(items)
    if schema.get("additionalProperties") is False:
        allowed_keys = list(schema.get("properties", ()))
        yield "additionalProperties", forall(
            map_keys(fields), lambda key: key.isin(allowed_keys)
        )
    bound_checks = {
        "minimum": (number, operator.ge),
        "maximum": (number, operator.le),
        "exclusiveMinimum": (number, operator.gt),
        "exclusiveMaximum": (number, operator.lt),
        "minLength": (length(string), operator.ge),
        "maxLength": (length(string), operator.le),
        "minItems": (array_size(items), operator.ge),
        "maxItems": (array_size(items), operator.le),
        "minProperties": (array_size(map_keys(fields)), operator.ge),
        "maxProperties": (array_size(map_keys(fields)), operator.le),
    }
    for keyword, (actual, compare) in bound_checks.items():
        if keyword in schema:
            yield keyword, compare(actual, schema[keyword])


def _to_canonical_json(constant: Any) -> Column:
    return to_json(parse_json(lit(json.dumps(constant))))
