"""Tests for tool call linking and JSON Schema validation. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df
from volute.llm.json_schema import find_violations
from volute.llm.tool_calls import link_tool_calls

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {"f": {"type": "object", "properties": {"n": {"type": "integer"}}}}
LONG_TEXT = "word } " * 300_000


def make_tool_call_message(conv_id, turn, *calls):
    tool_calls = [{"id": call_id, "name": "f", **fields} for call_id, fields in calls]
    return conv_id, turn, "assistant", None, json.dumps(tool_calls), None


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def depends_on(*ids):
    return {"depends_on": ids}


ROWS = [
    make_tool_call_message(
        1, 0, ("a", {"arguments": {"z": [1.50, {"b": None, "a": "é"}], "n": 1}})
    ),
    result(1, 1, "a", '{ "y": 2,\n "x": 1 }'),
    make_tool_call_message(
        2,
        0,
        ("d", depends_on("b", "c")),
        ("c", depends_on("a")),
        ("b", depends_on("a")),
        ("a", {}),
        ("e", {}),
    ),
    *(result(2, 1, call_id, f"result of {call_id}") for call_id in "edcba"),
    make_tool_call_message(
        3,
        0,
        ("a", depends_on("b")),
        ("b", depends_on("a")),
        ("c", depends_on("a")),
        ("d", {}),
    ),
    *(result(3, 1, call_id) for call_id in "abcd"),
    make_tool_call_message(4, 0, ("a", depends_on("b"))),
    make_tool_call_message(4, 2, ("b", depends_on("a"))),
    *(result(4, 3, call_id) for call_id in "ab"),
    make_tool_call_message(5, 1, ("a", {}), ("b", {}), (None, {})),
    make_tool_call_message(5, 4, ("a", {})),
    *(
        result(5, turn, call_id, f"at {turn}")
        for turn, call_id in ((0, "a"), (2, "a"), (3, "x"), (5, None))
    ),
    make_tool_call_message(
        6,
        0,
        ("a", {"arguments": '{"n": "one"}'}),
        ("b", {"arguments": "{n:"}),
        ("c", {"name": "g"}),
    ),
    *(result(6, 1, call_id) for call_id in "abc"),
    (6, 2, "assistant", "", "[{", None),
    *[(7, 0, "user", LONG_TEXT, None, None)] * 2,
    (7, 1, None, None, None, None),
    *((7, 2, "user", text, None, None) for text in "xy"),
    make_tool_call_message(None, 0, ("a", {})),
    result(None, None, "a"),
]


@pytest.fixture(scope="module")
def linked(strained):
    rows = link_tool_calls(
        create_documents_df(strained, ROWS, MESSAGES_SCHEMA).withColumn(
            "message", F.lit(0)
        ),
        TOOLS,
    ).collect()
    return lambda conv_id: sorted(
        (row for row in rows if row.conv_id == conv_id), key=lambda row: row.turn
    )


def parse_tool_calls(row):
    return json.loads(row.message_json)["tool_calls"]


def test_serializes_message_and_result_as_canonical_json(linked):
    [row] = linked(1)
    assert (row.n_calls, row.problems) == (1, [])
    assert row.message_json == (
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{"n":1,"z":[1.5,{"a":"é","b":null}]},'
        '"id":"a","name":"f","result":"{\\"x\\":1,\\"y\\":2}"}]}'
    )


def test_sorts_calls_topologically_with_ties_in_input_order(linked):
    [row] = linked(2)
    assert [(call["id"], call["result"]) for call in parse_tool_calls(row)] == [
        (call_id, f"result of {call_id}") for call_id in "aecbd"
    ]
    assert row.problems == []


def test_calls_in_or_downstream_of_cycle_sort_last(linked):
    [row] = linked(3)
    assert [call["id"] for call in parse_tool_calls(row)] == list(
        "dabc"
    ) and row.problems == ["cyclic_dependency"]


def test_call_can_depend_on_earlier_but_not_later_message(linked):
    assert [row.problems for row in linked(4)] == [["unmet_dependency"], []]


def test_unmatched_calls_and_results_are_kept_and_flagged(linked):
    assert {row.turn: row.problems for row in linked(5)} == {
        1: ["call_without_result", "missing_id", "result_before_call"],
        2: ["repeated_result"],
        3: ["result_without_call"],
        4: ["repeated_id"],
        5: ["result_without_call"],
    }
    assert [call.get("result") for call in parse_tool_calls(linked(5)[0])] == [
        "at 0",
        None,
        None,
    ]


def test_invalid_arguments_tools_and_call_lists_are_kept_and_flagged(linked):
    calls_row, malformed_row = linked(6)
    assert calls_row.problems == ["f.n:type", "malformed_arguments", "unknown_tool"]
    assert parse_tool_calls(calls_row)[1]["raw_arguments"] == "{n:"
    assert (
        malformed_row.problems == ["malformed_calls"]
        and json.loads(malformed_row.message_json)["raw_tool_calls"] == "[{"
    )


def test_handles_nulls_long_texts_duplicate_rows_and_tied_turns(linked):
    assert sorted(json.loads(row.message_json)["content"] for row in linked(7)) == [
        "",
        LONG_TEXT,
        "x",
        "y",
    ]
    assert [
        (row.problems, parse_tool_calls(row)[0]["result"]) for row in linked(None)
    ] == [([], "ok")]


def test_empty_input_yields_no_rows_and_plan_has_no_python_udfs(strained):
    assert (
        link_tool_calls(
            create_documents_df(strained, [], MESSAGES_SCHEMA), TOOLS
        ).count()
        == 0
    )
    linked_df = link_tool_calls(
        create_documents_df(strained, ROWS[:2], MESSAGES_SCHEMA), TOOLS
    )
    plan = linked_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_validates_each_schema_keyword_at_any_depth(spark):
    point_schema = {
        "type": "object",
        "properties": {"x": {"type": "number", "minimum": 0, "maximum": 1}},
        "required": ["x"],
    }
    schema = {
        "type": "object",
        "properties": {
            "name": {"type": ["string", "null"], "minLength": 1, "maxLength": 3},
            "mode": {"enum": ["a", 2]},
            "n": {"type": "integer"},
            "points": {
                "type": "array",
                "items": point_schema,
                "minItems": 1,
                "maxItems": 2,
            },
        },
        "additionalProperties": False,
    }
    expected = {
        '{"name": null, "mode": 2.0, "n": 3.0, "points": [{"x": 0}, {"x": 1}]}': [],
        "[]": ["$:type"],
        '{"other": 1}': ["$:additionalProperties"],
        '{"name": "", "mode": "2", "n": "3"}': [
            "$.name:minLength",
            "$.mode:enum",
            "$.n:type",
        ],
        '{"name": "four", "n": 1.5, "points": []}': [
            "$.name:maxLength",
            "$.n:type",
            "$.points:minItems",
        ],
        '{"n": null, "points": [null]}': ["$.n:type", "$.points[]:type"],
        '{"points": [{"x": -1}, {"x": 2}, {}]}': [
            "$.points:maxItems",
            *(
                f"$.points[].x:{keyword}"
                for keyword in ("minimum", "maximum", "required")
            ),
        ],
    }
    json_df = create_documents_df(spark, [(1, text) for text in expected])
    assert (
        dict(
            json_df.select(
                "text", find_violations(F.parse_json("text"), schema)
            ).collect()
        )
        == expected
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []})
