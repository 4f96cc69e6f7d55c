"""Test JSON Schema validation against hand-written cases and a recursive validator. All schemas are synthetic."""

from __future__ import annotations

import json
import random
import re

from sunledger.llm import json_schema
from sunledger.workspace import materialize
from tests.llm.support import make_df

JSON_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "integer": int,
    "boolean": bool,
    "null": type(None),
}
PROPERTY_NAMES = ("a", "ab", "b/~")


def get_validation_errors(spark, cases: list[tuple]) -> list[list[str] | None]:
    """Return the validation errors for each (schema, text) case, or None if either is malformed."""
    rows = [(i, json.dumps(schema), text) for i, (schema, text, *_) in enumerate(cases)]
    parsed_df = make_df(spark, "at long, schema string, text string", rows).selectExpr(
        "at",
        f"{json_schema.parse('text')} AS value",
        f"{json_schema.compile_schema('schema')} AS rules",
    )
    errors_expr = f"IF(value IS NULL OR rules IS NULL, NULL, {json_schema.find_violations('value', 'rules')})"
    return [
        errors
        for _, errors in sorted(
            materialize(parsed_df).selectExpr("at", errors_expr).collect()
        )
    ]


def assert_validation_errors(spark, cases: list[tuple]) -> None:
    assert get_validation_errors(spark, cases) == [expected for *_, expected in cases]


def test_validates_nested_values(spark):
    point = {
        "type": "object",
        "required": ["x"],
        "additionalProperties": False,
        "properties": {"x": {"minimum": 0}},
    }
    cases = [
        (
            {"items": {"items": point}},
            '[[{"x": 0}, {"x": -1}], [{"y": 1}, 5]]',
            [
                "$[0][1].x: minimum",
                "$[1][0].y: not allowed",
                "$[1][0]: required",
                "$[1][1]: type",
            ],
        ),
        (
            {"items": {"type": ["integer", "null"]}},
            '[1, 2.0, null, 2.5, "3", true]',
            ["$[3]: type", "$[4]: type", "$[5]: type"],
        ),
        (
            {"items": {"enum": [1, "a", None, {"p": 1, "q": 2}]}},
            '[1e0, "a", null, {"q": 2, "p": 1}, "1"]',
            ["$[4]: enum"],
        ),
        (
            {"additionalProperties": {"const": 5, "exclusiveMaximum": 6}},
            '{"a": 5, "b": 6}',
            ["$.b: const", "$.b: exclusiveMaximum"],
        ),
        (
            {"items": {"minLength": 2, "maxLength": 3, "pattern": "^é"}, "maxItems": 3},
            '["é", "éabc", "ab", 7]',
            ["$: maxItems", "$[0]: minLength", "$[1]: maxLength", "$[2]: pattern"],
        ),
        ({"required": ["a"], "minItems": 1, "maximum": 1}, '{"a": null}', []),
        *(
            ({}, text, None)
            for text in ('{"a": 1} x', "[1],2", '{"a": 1, "a": 2}', "", None)
        ),
    ]
    assert_validation_errors(spark, cases)


def test_validates_refs_and_combinators(spark):
    nullable = {"anyOf": [{"$ref": "#/$defs/a~1b%20c"}, {"type": "null"}]}
    tree = {"properties": {"n": {"type": "integer"}, "kids": {"items": {"$ref": "#"}}}}
    conditional = {
        "if": {"minimum": 0},
        "then": {"multipleOf": 0.1},
        "else": {"not": {"const": -1}},
    }
    cases = [
        (
            {"$defs": {"a/b c": {"type": "integer"}}, "items": nullable},
            '[1, null, "x"]',
            ["$[2]: anyOf"],
        ),
        (
            tree,
            '{"kids": [{"n": 1}, {"kids": [{"n": "2"}]}]}',
            ["$.kids[1].kids[0].n: type"],
        ),
        (
            {"type": "array", "items": {"$ref": "#"}},
            "[" * 100 + "1" + "]" * 100,
            ["$" + "[0]" * 100 + ": type"],
        ),
        (
            {"items": {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}},
            "[2, 3, 5, 6]",
            ["$[2]: oneOf", "$[3]: oneOf"],
        ),
        (
            {"items": conditional},
            "[0, 0.3, 0.35, -1, -2]",
            ["$[2]: then", "$[3]: else"],
        ),
        (
            {"allOf": [{"minProperties": 2}, {"maxProperties": 0}]},
            '{"a": 1}',
            ["$: maxProperties", "$: minProperties"],
        ),
        (
            {"prefixItems": [True], "items": False, "uniqueItems": True},
            '[{"p": 1, "q": 2}, {"q": 2, "p": 1}]',
            ["$: uniqueItems", "$[1]: not allowed"],
        ),
    ]
    assert_validation_errors(spark, cases)


def test_rejects_unsupported_and_malformed_schemas_without_failing_the_job(spark):
    malformed_schemas = [
        {"pattern": "("},
        {"patternProperties": {"[": {}}},
        {"$ref": "#/$defs/none"},
        {"$ref": "other.json"},
        {"minimum": "low"},
        {"items": [{}]},
        5,
    ]
    cases = [
        (
            {"not": {"contains": {"const": 1}}},
            "[2]",
            ["$: not", "$: unsupported contains"],
        ),
        ({"$ref": "#"}, "1", ["$: circular $ref"]),
        ({"anyOf": [{"$ref": "#"}, {"$ref": "#"}]}, "1", ["$: circular $ref"]),
        *((schema, '"text"', None) for schema in malformed_schemas),
    ]
    assert_validation_errors(spark, cases)


def is_valid(value: object, schema: dict | bool, root: dict) -> bool:
    if isinstance(schema, bool):
        return schema

    def matches(subschema: dict | bool) -> bool:
        return is_valid(value, subschema, root)

    keyword_checks = {
        "type": lambda name: type(value) is JSON_TYPES[name],
        "minimum": lambda limit: type(value) is not int or value >= limit,
        "required": lambda names: type(value) is not dict or set(names) <= set(value),
        "$ref": lambda pointer: matches(
            root if pointer == "#" else root["$defs"]["shared"]
        ),
        "allOf": lambda branches: all(map(matches, branches)),
        "anyOf": lambda branches: any(map(matches, branches)),
        "oneOf": lambda branches: sum(map(matches, branches)) == 1,
        "not": lambda branch: not matches(branch),
        "if": lambda branch: matches(
            schema.get("then" if matches(branch) else "else", True)
        ),
    }
    children = []
    if type(value) is list:
        children = zip(
            value,
            schema.get("prefixItems", []) + [schema.get("items", True)] * len(value),
        )
    for name, member in value.items() if type(value) is dict else ():
        subschemas = [
            sub for key, sub in schema.get("properties", {}).items() if key == name
        ]
        subschemas += [
            sub
            for key, sub in schema.get("patternProperties", {}).items()
            if re.search(key, name)
        ]
        children += [
            (member, sub)
            for sub in subschemas or [schema.get("additionalProperties", True)]
        ]
    is_node_valid = all(
        check(schema[keyword])
        for keyword, check in keyword_checks.items()
        if keyword in schema
    )
    return is_node_valid and all(is_valid(child, sub, root) for child, sub in children)


def random_schema(rng: random.Random, depth: int, allow_shared_ref: bool) -> dict:
    def make_subschema() -> dict:
        return random_schema(rng, depth - 1, allow_shared_ref)

    def make_member_schema() -> dict | bool:
        return rng.choice((make_subschema(), make_subschema(), {"$ref": "#"}, False))

    factories = {
        "type": lambda: rng.choice(list(JSON_TYPES)),
        "minimum": lambda: rng.randrange(4),
        "required": lambda: ["a"],
    }
    if allow_shared_ref:
        factories["$ref"] = lambda: "#/$defs/shared"
    if depth:
        factories |= dict.fromkeys(
            ("allOf", "anyOf", "oneOf"), lambda: [make_subschema(), make_subschema()]
        )
        factories |= dict.fromkeys(("not", "if", "then", "else"), make_subschema)
        factories |= dict.fromkeys(
            ("items", "additionalProperties"), make_member_schema
        )
        factories["prefixItems"] = lambda: [make_member_schema()]
        factories["properties"] = lambda: {
            rng.choice(PROPERTY_NAMES): make_member_schema()
        }
        factories["patternProperties"] = lambda: {
            rng.choice(("^a", "b/?")): make_member_schema()
        }
    return {
        keyword: factories[keyword]()
        for keyword in rng.sample(list(factories), rng.randint(1, depth + 1))
    }


def random_value(rng: random.Random, depth: int) -> object:
    if not depth or rng.random() < 0.3:
        return rng.choice((0, 1, 2, 3, "a", True, None))
    members = {
        name: random_value(rng, depth - 1)
        for name in rng.sample(PROPERTY_NAMES, rng.randrange(4))
    }
    return rng.choice((members, list(members.values())))


def test_matches_recursive_reference_validator(spark):
    rng = random.Random(23)
    schemas = [
        random_schema(rng, 3, True)
        | {"$defs": {"shared": random_schema(rng, 1, False)}}
        for _ in range(300)
    ]
    pairs = [(schema, random_value(rng, 3)) for schema in schemas for _ in range(5)]
    expected = [is_valid(value, schema, schema) for schema, value in pairs]
    actual = get_validation_errors(
        spark, [(schema, json.dumps(value)) for schema, value in pairs]
    )
    assert [errors == [] for errors in actual] == expected
    assert None not in actual and 0.2 < sum(expected) / len(expected) < 0.8
