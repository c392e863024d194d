"""All turns and tool calls in these tests are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, parse_json

from starmart.llm import jobs
from starmart.llm.chat import format_conversations
from starmart.llm.json_schema import violations
from tests.llm.support import (
    TURNS_SCHEMA,
    assert_runs_in_the_jvm,
    collect_by_key,
    read_records,
    with_conflicting_columns,
)
from tests.support import collect_rows

TOOLS = {"find": {"type": "object", "properties": {"q": {"type": "string"}}}}


def make_tool_call(
    call_id: str, *depends_on: str, name: str = "find", **arguments
) -> str:
    fields = {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": depends_on or None,
    }
    return f"<tool_call>{json.dumps(fields, indent=1)}</tool_call>"


def result(call_id: str, content="ok") -> str:
    return json.dumps({"tool_call_id": call_id, "content": content})


def parse_messages(row: dict) -> list[dict]:
    return json.loads(row["transcript"])["messages"]


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_plain_conversations_preserve_turn_order(spark, corpus_dir):
    expected = {}
    distinct_turns = {
        tuple(turn.values()) for turn in read_records(corpus_dir, "conversations")
    }
    for conv_id, _, role, text in sorted(
        distinct_turns, key=lambda turn: (turn[1] is None, turn[1])
    ):
        message = {"content": text or ""} | ({"role": role} if role else {})
        expected.setdefault(conv_id, []).append(message)
    formatted_df = jobs.format_chats(spark, corpus_dir)
    assert collect_rows(formatted_df, "conv_id", "transcript") == [
        (conv_id, to_canonical_json({"messages": messages}))
        for conv_id, messages in sorted(expected.items())
    ]
    assert_runs_in_the_jvm(formatted_df)


def test_tool_calls_and_results_are_sorted_topologically(table, either_size):
    root_call = make_tool_call("a", z={"y": 1, "x": [2.5]}, q="é")
    assistant_text = f"Looking.\n{make_tool_call('c', 'b', 'a')}\n{make_tool_call('b', 'a')}{root_call}"
    turns_df = table(
        TURNS_SCHEMA,
        (1, 5, "tool", result("a", {"n": 1, "m": None})),
        (1, 0, "tool", result("c")),
        (1, 1, "user", "Where?"),
        (1, 2, "assistant", assistant_text),
        (1, 3, "tool", result("b")),
        (1, 4, "Assistant", "There."),
        (2, 0, "tool", result("a")),
    )
    actual = collect_by_key(
        format_conversations(with_conflicting_columns(turns_df), TOOLS), "conv_id"
    )
    calls = [
        {"id": "a", "name": "find", "arguments": {"q": "é", "z": {"x": [2.5], "y": 1}}},
        {"id": "b", "name": "find", "arguments": {}, "depends_on": ["a"]},
        {"id": "c", "name": "find", "arguments": {}, "depends_on": ["b", "a"]},
    ]
    expected = [
        {"role": "user", "content": "Where?"},
        {"role": "assistant", "content": "Looking.", "tool_calls": calls},
        {
            "role": "tool",
            "name": "find",
            "tool_call_id": "a",
            "content": {"m": None, "n": 1},
        },
        {"role": "tool", "name": "find", "tool_call_id": "b", "content": "ok"},
        {"role": "tool", "name": "find", "tool_call_id": "c", "content": "ok"},
        {"role": "assistant", "content": "There."},
    ]
    assert tuple(actual[1].values()) == (
        1,
        0,
        6,
        3,
        3,
        [],
        to_canonical_json({"messages": expected}),
    )
    assert (actual[2]["problems"], actual[2]["n_results"]) == (["orphan_result"], 0)


def test_reports_each_problem_without_dropping_messages(table):
    result_turn = ("tool", result("a"))
    string_args_call = '<tool_call>{"id": "a", "name": "find", "arguments": "{\\"q\\": 1}"}</tool_call>'
    cases = {
        "unknown_role": [("narrator", "Once")],
        "malformed_call": [("assistant", "<tool_call>{not json")],
        "unknown_tool": [("assistant", make_tool_call("a", name="fly")), result_turn],
        "type:find.q": [("assistant", string_args_call), result_turn],
        "unanswered_call": [("assistant", make_tool_call("a"))],
        "orphan_result": [("user", make_tool_call("a")), ("tool", "not json")],
        "duplicate_result": [
            ("assistant", make_tool_call("a")),
            result_turn,
            result_turn,
        ],
        "duplicate_call_id": [
            ("assistant", make_tool_call("a")),
            ("assistant", make_tool_call("a")),
            result_turn,
        ],
        "dependency_cycle": [("assistant", make_tool_call("a", "a")), result_turn],
        "unknown_dependency": [("assistant", make_tool_call("a", "x")), result_turn],
        "later_dependency": [
            ("assistant", make_tool_call("a", "b")),
            ("assistant", make_tool_call("b")),
            result_turn,
            ("tool", result("b")),
        ],
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, messages in enumerate(cases.values())
        for i, turn in enumerate(messages)
    ]
    actual = collect_by_key(
        format_conversations(table(TURNS_SCHEMA, *turns), TOOLS), "conv_id"
    )
    for conv_id, (problem, messages) in enumerate(cases.items()):
        assert (actual[conv_id]["problems"], actual[conv_id]["n_messages"]) == (
            [problem],
            len(messages),
        )
    assert parse_messages(actual[1])[0]["content"] == "<tool_call>{not json"
    assert parse_messages(actual[5])[1] == {"content": "not json", "role": "tool"}


def test_splits_long_conversations_into_parts(table, as_if_large):
    turns = [(2, 0, "user", "x" * 200_000), *[(3, 0, "user", "again")] * 9]
    for i in range(7):
        turns += [
            (None, i, "assistant", make_tool_call(f"c{i}")),
            (None, None, "tool", result(f"c{i}")),
        ]
    turns.pop()
    unsplit = collect_by_key(
        format_conversations(table(TURNS_SCHEMA, *turns), TOOLS), "conv_id"
    )
    split_df = format_conversations(
        table(TURNS_SCHEMA, *turns), TOOLS, part_messages=4
    ).orderBy("part")
    parts = split_df.toArrow().to_pylist()
    long_conv_parts = [part for part in parts if part["conv_id"] is None]
    assert [(part["n_messages"], part["problems"]) for part in long_conv_parts] == [
        (4, [])
    ] * 3 + [(1, ["unanswered_call"])]
    assert [
        message for part in long_conv_parts for message in parse_messages(part)
    ] == parse_messages(unsplit[None])
    assert {part["conv_id"]: part for part in parts if part["conv_id"]} == {
        2: unsplit[2],
        3: unsplit[3],
    }
    assert unsplit[3]["n_messages"] == 1


def test_tied_turns_are_ordered_deterministically(table):
    turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "system", "c"),
        (1, 0, "user", None),
    ]
    forward, backward = (
        collect_rows(format_conversations(table(TURNS_SCHEMA, *rows), {}))
        for rows in (turns, turns[::-1])
    )
    assert forward == backward


def test_reports_schema_violations(table):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": "integer", "minimum": 1, "maximum": 5},
            "mode": {"enum": ["a", 2, None]},
            "tags": {"type": ["array", "null"], "items": {"type": "boolean"}},
            "sizes": {"additionalProperties": {"type": "number"}},
        },
    }
    expected = {
        '{"n": 5.0, "mode": null, "tags": null, "sizes": {"w": -1.5}}': [],
        '{"n": 1, "mode": 2, "tags": [true, false]}': [],
        "{}": ["required:$.n"],
        "[]": ["type:$"],
        '{"n": "3"}': ["type:$.n"],
        '{"n": null}': ["type:$.n"],
        '{"n": 0.5}': ["type:$.n", "minimum:$.n"],
        '{"n": 6, "mode": "2"}': ["maximum:$.n", "enum:$.mode"],
        '{"n": 1, "tags": [true, 1, 2], "sizes": {"w": "x"}}': [
            "type:$.tags[]",
            "type:$.sizes.*",
        ],
        '{"n": 1, "other": 1}': ["additionalProperties:$"],
        None: [],
    }
    json_df = table("text string", *zip(expected))
    assert (
        dict(
            collect_rows(json_df.select("text", violations(parse_json("text"), schema)))
        )
        == expected
    )


def test_rejects_unsupported_schema(spark):
    with pytest.raises(ValueError, match="oneOf"):
        violations(col("value"), {"properties": {"a": {"oneOf": []}}})
