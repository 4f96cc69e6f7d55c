"""Tests for tool call linking, ordering, validation and serialisation, using synthetic conversations."""

from __future__ import annotations

import graphlib
import json
import random
import re

import pytest

from sunledger.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls
from tests.llm.support import make_df, get_executed_plan, with_conflicting_columns

TOOLS = [
    ("any", None),
    ("add", '{"properties": {"n": {"type": "integer"}}}'),
    ("broken", "{"),
    ("any", None),
]


def call(
    call_id: str | None,
    *depends_on: str,
    name: str | None = "any",
    arguments: str | None = "{}",
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def tool_call_turn(conv_id: int | None, turn: int | None, *calls: dict | None) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_turn(
    conv_id: int | None, turn: int | None, call_id: str | None
) -> tuple:
    return conv_id, turn, "tool", f"result {turn}", None, call_id


RNG = random.Random(19)
CALL_GRAPH = {
    f"g{n}": [f"g{m}" for m in RNG.sample(range(n), min(n, RNG.randrange(3)))]
    for n in range(40)
}
CHAT_TURNS = [
    (1, 0, "user", 'Say "é"\n', None, None),
    tool_result_turn(1, 1, "b"),
    tool_call_turn(
        1,
        2,
        call("b", "a"),
        call("a", name="add", arguments=' {"z": {"y": 1.50, "x": null}, "n": 2} '),
    ),
    (1, 3, "assistant", "x" * 100_000, None, None),
    tool_result_turn(1, 4, "a"),
    tool_call_turn(
        2,
        0,
        call("a", "b"),
        call("b", "a"),
        call("c", "later"),
        call("d", "never"),
        call(None),
        None,
    ),
    tool_call_turn(
        2,
        1,
        call("later", name="add", arguments='{"n": "1"}'),
        call("d", name="other", arguments="{"),
    ),
    tool_call_turn(2, 2, call("e", "c", name="broken")),
    *(
        tool_result_turn(2, turn, call_id)
        for turn, call_id in enumerate(["a", "b", "c", "c", "x", None, "later", "e"], 3)
    ),
    tool_call_turn(
        3,
        0,
        *(
            call(call_id, *CALL_GRAPH[call_id])
            for call_id in RNG.sample(sorted(CALL_GRAPH), len(CALL_GRAPH))
        ),
    ),
    *(tool_result_turn(3, RNG.randrange(5), call_id) for call_id in CALL_GRAPH),
    *(tool_call_turn(4, turn, call("same")) for turn in range(-100, 200)),
    (None, None, None, None, None, None),
    (None, 5, "user", "", None, None),
    (None, 5, "user", "tie", None, None),
]


@pytest.fixture(scope="module")
def chats(spark) -> dict:
    messages_df = with_conflicting_columns(
        make_df(spark, MESSAGES_SCHEMA, CHAT_TURNS * 2), "place", "kind", "position"
    )
    linked_df = link_tool_calls(
        messages_df, make_df(spark, "name string, parameters string", TOOLS)
    )
    plan = get_executed_plan(linked_df)
    assert re.search(r"ShuffledHashJoin \[conversation#\d+, call_id#\d+, salt", plan)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )
    rows_by_conv_id = {}
    for row in linked_df.orderBy("position").collect():
        rows_by_conv_id.setdefault(row.conv_id, []).append(row)
    assert all(
        [row.position for row in rows] == list(range(len(rows)))
        for rows in rows_by_conv_id.values()
    )
    return rows_by_conv_id


def test_results_follow_their_calls_in_canonical_json(chats):
    assistant = {"role": "assistant"}
    arguments = {"n": 2, "z": {"x": None, "y": 1.5}}
    expected = [
        {"type": "message", "role": "user", "content": 'Say "é"\n'},
        {"type": "message"} | assistant,
        {"type": "call", "id": "a", "name": "add", "arguments": arguments} | assistant,
        {
            "type": "result",
            "id": "a",
            "name": "add",
            "role": "tool",
            "content": "result 4",
        },
        {"type": "call", "id": "b", "name": "any", "arguments": {}, "depends_on": ["a"]}
        | assistant,
        {
            "type": "result",
            "id": "b",
            "name": "any",
            "role": "tool",
            "content": "result 1",
        },
        {"type": "message", "content": "x" * 100_000} | assistant,
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert [row.json for row in chats[1]] == [
        json.dumps(event, **json_options) for event in expected
    ]
    assert not any(row.faults for row in chats[1])


def test_reports_all_validation_errors_without_dropping_rows(chats):
    assert [
        (row.kind, row.call_id, row.faults) for row in chats[2] if row.kind != "message"
    ] == [
        ("call", "c", ["unmet_dependency"]),
        ("call", "d", ["missing_result", "unmet_dependency"]),
        ("call", None, ["missing_result"]),
        ("call", None, ["missing_result", "unknown_tool", "malformed_arguments"]),
        ("result", "c", []),
        ("result", "c", ["duplicate_result"]),
        ("call", "a", ["dependency_cycle"]),
        ("call", "b", ["dependency_cycle"]),
        ("result", "a", []),
        ("result", "b", []),
        ("call", "later", ["$.n: type"]),
        (
            "call",
            "d",
            ["duplicate_call", "missing_result", "unknown_tool", "malformed_arguments"],
        ),
        ("result", "later", []),
        ("call", "e", ["malformed_schema"]),
        ("result", "e", []),
        ("result", "x", ["orphan_result"]),
        ("result", None, ["orphan_result"]),
    ]


def test_orders_calls_and_results_by_topological_level(chats):
    sorter = graphlib.TopologicalSorter(CALL_GRAPH)
    events = [row for row in chats[3] if row.kind != "message"]
    sorter.prepare()
    while ready_ids := sorter.get_ready():
        for kind in ("call", "result"):
            level_events, events = events[: len(ready_ids)], events[len(ready_ids) :]
            assert {(row.kind, row.call_id) for row in level_events} == {
                (kind, call_id) for call_id in ready_ids
            }
        sorter.done(*ready_ids)
    assert not events


def test_long_conversation_with_duplicate_call_ids_preserves_order(chats):
    calls = [row for row in chats[4] if row.kind == "call"]
    assert [row.turn for row in calls] == list(range(-100, 200))
    assert ["duplicate_call" in row.faults for row in calls] == [False] + [True] * 299


def test_sorts_null_turns_last_and_keeps_ties(chats):
    assert [row.turn for row in chats[None]] == [5, 5, None] and chats[None][
        -1
    ].json == '{"type":"message"}'
