"""Tests for linking, ordering, validating and serializing tool calls, using synthetic chat turns."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import lit, parse_json

from tillstar.llm.json_schema import schema_violations
from tillstar.llm.tool_calls import CALL, RESULT, conversation_json, link_tool_calls
from tillstar.operators.frames import create_small_dataframe

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["c", 5]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {
                "type": "object",
                "required": ["at"],
                "properties": {"at": {"type": "number"}},
            },
        },
    },
}


def call(call_id, *dependencies, name="weather", arguments=None) -> tuple[str, str]:
    body = {"name": name, "id": call_id, "arguments": arguments or {"city": "Ulm"}}
    return CALL, json.dumps(
        body | ({"depends_on": dependencies} if dependencies else {}), indent=1
    )


def result(call_id, content="sunny") -> tuple[str, str]:
    return RESULT, json.dumps({"content": content, "call_id": call_id})


def run_link_tool_calls(spark, rows):
    turns_df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string, place int"
    )
    tools = [("weather", json.dumps(SCHEMA))] * 2 + [("free", None), (None, "{}")]
    return link_tool_calls(
        turns_df, create_small_dataframe(spark, tools, "name string, parameters string")
    )


def conversation(conv_id, *turns) -> list[tuple]:
    return [(conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)]


def test_schema_violations(spark):
    cases = {
        '{"city": "Ulm", "days": 7.0, "unit": 5, "stops": [{"at": 1.5, "x": 1}]}': [],
        '{"city": "Ulm", "days": null}': [],
        '{"city": null, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"days": 0.5, "unit": "5"}': [
            "$.city: required",
            "$.days: minimum",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": "X", "days": 8, "a.b": 1}': [
            "$.a.b: not allowed",
            "$.city: minLength",
            "$.days: maximum",
        ],
        '{"city": "Ulm", "stops": [{}, {"at": true}, 3]}': [
            "$.stops: maxItems",
            "$.stops[0].at: required",
            "$.stops[1].at: type",
            "$.stops[2]: type",
        ],
        "[]": ["$: type"],
    }
    violations = schema_violations(
        parse_json("value"), parse_json(lit(json.dumps(SCHEMA)))
    )
    values_df = create_small_dataframe(spark, zip(cases), "value string")
    assert dict(values_df.select("value", violations).collect()) == cases


def test_schema_composition_refs_and_unchecked_constraints(spark):
    string_schema = {"type": "string"}
    int_schema = {"type": "integer"}
    pattern_schema = {"pattern": "("}
    recursive_schema = {
        "properties": {"n": int_schema, "kids": {"items": {"$ref": "#"}}}
    }
    nested_schema = {
        "items": {"anyOf": [string_schema, {"oneOf": [int_schema, {"minimum": 5}]}]}
    }
    ref_schema = {
        "$defs": {"a/b": {"allOf": [int_schema]}},
        "$ref": "#/$defs/a~1b/allOf/0",
    }
    nested_value = {"n": "x"}
    for _ in range(6):
        nested_value = {"n": 1, "kids": [nested_value]}
    cases = [
        ({"items": {"const": 1}}, [1, 1.0, "1"], ["$[2]: const"]),
        ({"items": {"const": None}}, [None, 0], ["$[1]: const"]),
        ({"items": {"exclusiveMinimum": 0}}, [0, 0.5], ["$[0]: exclusiveMinimum"]),
        (
            {"items": {"maximum": 9, "exclusiveMaximum": True}},
            [8, 9],
            ["$[1]: exclusiveMaximum"],
        ),
        ({"allOf": [int_schema, {"minimum": 2}]}, 1.5, ["$: minimum", "$: type"]),
        (nested_schema, ["a", 1, 5.5, 7, 1.5], ["$[3]: anyOf", "$[4]: anyOf"]),
        ({"oneOf": [int_schema, True]}, 1, ["$: oneOf"]),
        ({"items": {"not": string_schema}}, [1, "a"], ["$[1]: not"]),
        (
            {"prefixItems": [string_schema], "items": int_schema},
            ["a", 1, "b"],
            ["$[2]: type"],
        ),
        (ref_schema, "x", ["$: type"]),
        (recursive_schema, nested_value, ["$" + ".kids[0]" * 6 + ".n: type"]),
        ({"$ref": "#"}, 1, ["$: unchecked: $ref"]),
        ({"$ref": "other.json"}, 1, ["$: unchecked: $ref"]),
        (
            {"oneOf": [pattern_schema, {"not": pattern_schema}]},
            "a",
            ["$: unchecked: pattern"],
        ),
        (
            {"title": "T", "properties": {"pattern": string_schema}},
            {"pattern": "a"},
            [],
        ),
    ]
    rows = [(n, *map(json.dumps, case[:2])) for n, case in enumerate(cases)]
    violations = schema_violations(parse_json("value"), parse_json("schema"))
    cases_df = create_small_dataframe(spark, rows, "n int, schema string, value string")
    assert dict(cases_df.select("n", violations).collect()) == {
        n: case[2] for n, case in enumerate(cases)
    }


def test_orders_turns_and_reports_problems_for_edge_cases(spark, spread_out):
    long_text = "long " * 100_000
    rows = [
        *conversation(
            1,
            ("user", "Hi"),
            result("b"),
            call("b", "a"),
            call("a"),
            ("x", ""),
            result("a"),
        ),
        *conversation(
            2, call("a"), call("a"), result("a"), result("a", 2), result("z")
        ),
        *conversation(
            3, call("a", "gone", name="nope"), (CALL, "{broken"), (RESULT, None)
        ),
        *conversation(
            4, call("a", "b"), call("b", "a"), call("c", "c"), *map(result, "abc")
        ),
        *conversation(
            5, call(7, arguments="{no json"), result(7), call("f", name="free")
        ),
        *conversation(None, (None, None), ("user", long_text)) * 2,
        *[(None, None, "user", "last"), (None, 1, "user", "tie")],
    ]
    actual = {}
    for row in run_link_tool_calls(spark, rows).orderBy("position").collect():
        assert row.position == len(actual.setdefault(row.conv_id, []))
        actual[row.conv_id].append((row.turn, *row.problems))
    assert actual == {
        1: [(0,), (3,), (5,), (2,), (1,), (4,)],
        2: [
            (0,),
            (2,),
            (1, "duplicate_call"),
            (3, "duplicate_result"),
            (4, "orphan_result"),
        ],
        3: [
            (0, "missing_result", "unknown_tool", "unknown_dependency"),
            (1, "malformed"),
            (2, "malformed"),
        ],
        4: [(1, "cyclic_dependency"), (4,), (0,), (3,), (2, "cyclic_dependency"), (5,)],
        5: [(0, "$: type"), (1,), (2, "missing_result")],
        None: [(0,), (1,), (1,), (None,)],
    }


def test_sorts_shuffled_calls_topologically(spark):
    rng = random.Random(0)
    predecessors = {n: rng.sample(range(n // 3), min(n // 3, 2)) for n in range(90)}
    dependencies = {
        f"c{n}": [f"c{m}" for m in parents] for n, parents in predecessors.items()
    }
    turns = [call(call_id, *deps) for call_id, deps in dependencies.items()] + list(
        map(result, dependencies)
    )
    rng.shuffle(turns)
    parts = conversation_json(
        run_link_tool_calls(spark, conversation(1, *turns)), messages_per_part=50
    )
    parts = parts.orderBy("part").collect()
    assert [(part.n_messages, part.n_faulty) for part in parts] == [(50, 0)] * 3 + [
        (30, 0)
    ]
    messages = [message for part in parts for message in json.loads(part.messages)]
    order = [message["tool_calls"][0]["id"] for message in messages[::2]]
    assert order == [message["tool_call_id"] for message in messages[1::2]]
    assert all(
        order.index(dep) < order.index(call_id)
        for call_id in dependencies
        for dep in dependencies[call_id]
    )


def test_equivalent_content_serializes_to_canonical_json(spark):
    json_args = '{ "days" : 3,\n"city": "K\\u00f6ln" }'
    dict_args = {"city": "Köln", "days": 3}
    rows = conversation(
        1, call("a", arguments=dict_args), result("a", {"b": 1, "a": []})
    )
    rows += conversation(
        2, result("a", {"a": [], "b": 1}), call("a", arguments=json_args)
    )
    (actual,) = {
        row.messages
        for row in conversation_json(run_link_tool_calls(spark, rows)).collect()
    }
    calls = [{"id": "a", "name": "weather", "arguments": {"city": "Köln", "days": 3}}]
    expected = [
        {"role": "assistant", "tool_calls": calls},
        {"role": "tool", "tool_call_id": "a", "content": {"a": [], "b": 1}},
    ]
    assert actual == json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )


def test_empty_input(spark):
    assert conversation_json(run_link_tool_calls(spark, [])).collect() == []
