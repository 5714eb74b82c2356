"""Tests for chat formatting and tool call validation. All conversations are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from rollbook.llm.chat import TOOL_COLUMNS, format_chats
from rollbook.llm.corpus import SCHEMAS, read_table
from rollbook.llm.tool_calls import (
    canonical_json,
    conforms_to_schema,
    validate_and_sort_calls,
)
from tests.llm.samples import stored_rows, table

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    },
    "now": {"type": "object", "additionalProperties": False},
}
TURNS_SCHEMA = SCHEMAS["conversations"] + "".join(
    f", {name} {dtype}" for name, dtype in TOOL_COLUMNS.items()
)


def call(call_id, arguments='{"x": 1}', name="add"):
    return {"id": call_id, "name": name, "arguments": arguments}


def after(call_id, *dependencies):
    return call(
        call_id,
        json.dumps(
            {
                "x": {"$ref": dependencies[0]},
                "more": [{"$ref": dep} for dep in dependencies],
            }
        ),
    )


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"of {call_id}", None, call_id


def records(spark, turns, **options):
    return (
        format_chats(table(spark, turns, TURNS_SCHEMA), TOOLS, **options)
        .orderBy("conv_id", "segment", "part")
        .collect()
    )


@pytest.mark.parametrize(
    ("schema", "fitting", "unfitting"),
    [
        ({"type": "integer"}, [1, {"$ref": "a"}], [1.5, True, "1", None]),
        (
            {"type": ["string", "null"], "minLength": 2, "pattern": "^a"},
            ["ab", None],
            ["a", "ba", 3],
        ),
        ({"exclusiveMinimum": 0, "maximum": 2}, [2, 0.5, "text"], [0, 3]),
        ({"enum": [1, "a"]}, [1, "a"], [True, 2]),
        ({"const": None}, [None], [0]),
        ({"enum": [0.5, 1.0]}, [0.5, 1], [2, True]),
        ({"multipleOf": 0.1}, [0.3, 7], [0.35]),
        (
            {"uniqueItems": True},
            [[1, True], [[1], [2]]],
            [[{"a": 1, "b": 2}, {"b": 2, "a": 1}]],
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            [[], ["a"]],
            [[1], ["a", "b"]],
        ),
        (
            {"patternProperties": {"^x": {"const": 1}}, "additionalProperties": False},
            [{"x1": 1}],
            [{"x": 2}, {"y": 1}],
        ),
        (
            {"allOf": [{"minProperties": 1}, {"maxProperties": 1}]},
            [{"a": 1}],
            [{}, {"a": 1, "b": 2}],
        ),
        ({"oneOf": [{"minimum": 2}, {"maximum": 3}]}, [1, 4], [2, 3]),
        (
            {"oneOf": [{"items": {"const": 1}}, {"items": {"const": 2}}]},
            [[1], [{"$ref": "a"}]],
            [[], [3]],
        ),
        ({"not": {"items": {"type": "null"}}}, [[1], [{"$ref": "a"}]], [[None]]),
        (
            {"$defs": {"a/b": {"type": "integer"}}, "items": {"$ref": "#/$defs/a~1b"}},
            [[1]],
            [["1"]],
        ),
        ({"type": "array", "items": {"$ref": "#"}}, [[[], [[]]]], [[[1]]]),
        (
            {"items": {"type": "boolean"}, "maxItems": 1},
            [[], [True]],
            [[1], [True, True]],
        ),
        (
            {"anyOf": [{"type": "array"}, {"required": ["a"], "type": "object"}]},
            [[], {"a": 1}],
            [{}, 1],
        ),
        (
            {"properties": {"a": True}, "additionalProperties": {"type": "number"}},
            [{"a": "", "b": 1}],
            [{"b": ""}],
        ),
    ],
)
def test_schema_keywords(schema, fitting, unfitting):
    assert all(conforms_to_schema(value, schema) for value in fitting)
    assert not any(conforms_to_schema(value, schema) for value in unfitting)


def test_calls_are_sorted_in_stable_topological_order():
    calls = [
        after("d", "b", "c"),
        after("x", "y"),
        after("c", "a"),
        call("b"),
        after("a", "old"),
        after("y", "x"),
    ]
    sorted_calls = validate_and_sort_calls(calls, TOOLS)
    assert [tool_call.id for tool_call in sorted_calls] == list("bacdxy")
    assert [tool_call.problems for tool_call in sorted_calls] == [[]] * 4 + [
        ["dependency_cycle"]
    ] * 2
    assert [tool_call.needs for tool_call in sorted_calls] == [
        [],
        ["old"],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        "{",
        '{"x": NaN}',
        '{"x": 1e999}',
        r'{"x": "\ud800"}',
        '{"x": "a", "x": 1}',
        "[" * 100_000,
    ],
)
def test_malformed_arguments_are_preserved_as_text(arguments):
    (validated_call,) = validate_and_sort_calls([call("a", arguments)], TOOLS)
    assert (
        validated_call.problems == ["malformed_arguments"]
        and json.loads(validated_call.json)["arguments"] == arguments
    )


def test_record_is_canonical_and_results_follow_their_calls(spark):
    turns = [
        (1, 0, "user", 'Add "é"\n', None, None),
        make_tool_call_turn(
            1,
            1,
            call("b", '{"x": {"$ref": "a"}}'),
            call("a", '{ "y": "\\u00e9", "x": 2.0 }'),
        ),
        result(1, 2, "b"),
        (1, 3, "assistant", "Done", [], None),
        result(1, 4, "a"),
    ]
    (record,) = records(spark, turns[::-1])
    assert record[:-1] == (1, 0, 0, 5, 2, [])
    assert record.json == canonical_json(json.loads(record.json))
    assert record.json == (
        '{"messages":[{"content":"Add \\"é\\"\\n","role":"user"},{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"x":2,"y":"é"},"id":"a","name":"add"},{"arguments":{"x":{"$ref":"a"}},"id":"b","name":"add"}]},'
        '{"content":"of a","name":"add","role":"tool","tool_call_id":"a"},'
        '{"content":"of b","name":"add","role":"tool","tool_call_id":"b"},{"content":"Done","role":"assistant"}],'
        f'"tools":[{{"name":"add","parameters":{canonical_json(TOOLS["add"])}}}]}}'
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = [
        (
            "invalid_arguments",
            [make_tool_call_turn(0, 0, call("a", "{}")), result(0, 1, "a")],
        ),
        (
            "unknown_tool",
            [make_tool_call_turn(1, 0, call("a", name="sub")), result(1, 1, "a")],
        ),
        ("unanswered_call", [make_tool_call_turn(2, 0, call("a"))]),
        ("orphan_result", [result(3, 1, "a"), result(3, 2, None)]),
        (
            "duplicate_call",
            [
                make_tool_call_turn(4, 0, call("a")),
                make_tool_call_turn(4, 1, call("a")),
                result(4, 2, "a"),
            ],
        ),
        (
            "duplicate_result",
            [
                make_tool_call_turn(5, 0, call("a")),
                result(5, 1, "a"),
                result(5, 1, "a"),
            ],
        ),
        (
            "result_before_call",
            [result(6, 0, "a"), make_tool_call_turn(6, 1, call("a"))],
        ),
        (
            "unknown_dependency",
            [make_tool_call_turn(7, 0, after("a", "b")), result(7, 1, "a")],
        ),
        ("call_without_id unknown_tool", [make_tool_call_turn(8, 0, None)]),
        ("", [make_tool_call_turn(9, 0, call("a", None, "now")), result(9, 1, "a")]),
        (
            "",
            [
                make_tool_call_turn(10, 0, call("a")),
                result(10, 1, "a"),
                make_tool_call_turn(10, 2, after("b", "a")),
                result(10, 3, "b"),
            ],
        ),
    ]
    actual = records(spark, [turn for _, turns in cases for turn in turns])
    assert [(row.problems, row.n_messages) for row in actual] == [
        (errors.split(), len(turns)) for errors, turns in cases
    ]


def test_long_conversation_is_split_across_records(spark, many_partitions):
    turns = [
        (1, n, "user", f"{n:04}" * (5000 if n == 7 else 1), None, None)
        for n in range(1000)
    ]
    actual = records(spark, turns, turns_per_segment=300, max_record_chars=4000)
    assert {row.segment for row in actual} == {0, 1, 2, 3} and max(
        row.part for row in actual
    ) > 1
    assert [
        message["content"]
        for row in actual
        for message in json.loads(row.json)["messages"]
    ] == [t[3] for t in turns]


def test_accepts_tool_calls_as_json_strings(spark):
    turns = table(
        spark, [make_tool_call_turn(1, 0, call("a")), result(1, 1, "a")], TURNS_SCHEMA
    )
    json_turns = turns.withColumn("tool_calls", F.to_json("tool_calls"))
    assert (
        format_chats(json_turns, TOOLS).collect()
        == format_chats(turns, TOOLS).collect()
    )


def test_edge_case_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", ""), (2, 0, "user", "b")] + [
        (2, 0, "user", "a")
    ] * 2
    rows += [(2, None, "system", "\x00" + "x" * 2_000_000)]
    turns = table(spark, rows, "conversations").selectExpr(
        "*", "1 AS json", "2 AS conversation", "3 AS tool_calls"
    )
    actual = {
        row.conv_id: json.loads(row.json)["messages"]
        for row in format_chats(turns, TOOLS).collect()
    }
    assert actual[None] == [
        {"role": None, "content": None},
        {"role": "user", "content": ""},
    ]
    assert [message["content"] for message in actual[2]] == [rows[-1][3], "a", "a", "b"]
    assert format_chats(turns.limit(0), TOOLS).isEmpty()


def test_conversations_without_tools_round_trip(spark, small_dir):
    chats = sorted(
        format_chats(read_table(spark, small_dir, "conversations"), {}).collect()
    )
    messages = [
        (row.conv_id, message)
        for row in chats
        for message in json.loads(row.json)["messages"]
    ]
    actual = [
        (conv_id, message["role"], message["content"]) for conv_id, message in messages
    ]
    assert actual == [
        (conv_id, *fields)
        for conv_id, _, *fields in sorted(stored_rows(small_dir, "conversations"))
    ]
