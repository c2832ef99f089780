"""Tests for tool call linking and validation. All chat turns and tool calls are synthetic."""

import json
import random

import pytest

from tabwright.llm import json_values
from tabwright.llm.tool_calls import TURN_COLUMNS, link_tool_calls, topological_sort
from tests.llm.helpers import add_conflicting_columns

TURNS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TURN_COLUMNS.items()
)
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer", "minimum": 0}},
        "required": ["n"],
    }
}


def call(call_id, *dependencies, name="add", arguments='{"n": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies),
    }


def make_tool_call_turn(turn, *calls, conv_id=1, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_result_turn(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", "done", None, call_id


@pytest.fixture
def link(table):
    def run(rows):
        turns_df = add_conflicting_columns(
            table(TURNS_SCHEMA, rows), "position", "place", "row", "kind", "message"
        )
        return sorted(
            link_tool_calls(turns_df, TOOL_SCHEMAS).collect(),
            key=lambda row: (row.conv_id or 0, row.position),
        )

    return run


def test_orders_calls_after_dependencies_and_results_after_calls(link):
    dependent_call = call(
        "c", "b", "a", arguments='{ "z": [1.0, 2e0, "\\u00e9"], "n": 3 }'
    )
    rows = link(
        [
            make_tool_result_turn(9, "a"),
            make_tool_call_turn(
                1, dependent_call, call("b", "a"), call("a"), text="Wait"
            ),
            (1, 0, "user", 'Add "them"', None, None),
            make_tool_result_turn(2, "c"),
            make_tool_result_turn(0, "b"),
            make_tool_call_turn(5, text="Six"),
            make_tool_result_turn(1, "a", conv_id=2),
        ]
    )
    expected_order = (
        ["text None"] * 2
        + [f"{kind} {call_id}" for call_id in "abc" for kind in ("call", "result")]
        + ["text None"]
    )
    assert [f"{row.kind} {row.call_id}" for row in rows[:-1]] == expected_order
    assert [(row.position, row.valid) for row in rows] == [
        *((position, True) for position in range(9)),
        (0, False),
    ]
    assert [row.message for row in (rows[0], rows[6], rows[7])] == [
        '{"content":"Add \\"them\\"","role":"user"}',
        '{"role":"assistant","tool_calls":[{"arguments":{"n":3,"z":[1,2,"é"]},'
        '"depends_on":["a","b"],"id":"c","name":"add"}]}',
        '{"content":"done","role":"tool","tool_call_id":"c"}',
    ]
    assert rows[7].tool == "add"


def test_reports_all_validation_errors_without_dropping_rows(link):
    calls = [
        call("unknown", name="divide"),
        call("cut", arguments='{"n": '),
        call("negative", arguments='{"n": -1}'),
        call("hen", "egg"),
        call("egg", "hen"),
        call("early", "late"),
        call("lost", "nowhere"),
    ]
    result_turns = [make_tool_result_turn(2, tool_call["id"]) for tool_call in calls]
    later_turns = [
        make_tool_call_turn(3, call("late", "cut"), call(None), call("cut")),
        make_tool_result_turn(4, "hen"),
        make_tool_result_turn(4, "x"),
        make_tool_result_turn(4, None),
    ]
    rows = link([make_tool_call_turn(1, *calls), *result_turns, *later_turns])
    assert len(rows) == 20
    assert sorted(
        (row.call_id or "", *row.problems) for row in rows if not row.valid
    ) == [
        ("", "missing_id"),
        ("", "orphan_result"),
        ("cut", "duplicate_id"),
        ("cut", "malformed_arguments"),
        ("early", "unmet_dependency"),
        ("egg", "dependency_cycle"),
        ("hen", "dependency_cycle"),
        ("hen", "duplicate_result"),
        ("late", "no_result"),
        ("lost", "unmet_dependency"),
        ("negative", "invalid_arguments $.n: minimum"),
        ("unknown", "unknown_tool"),
        ("x", "orphan_result"),
    ]


def test_duplicate_call_ids_in_large_conversation_do_not_cause_join_fanout(link):
    rows = link(
        [
            row
            for turn in range(2_000)
            for row in (
                make_tool_call_turn(2 * turn, call("same")),
                make_tool_result_turn(2 * turn + 1, "same"),
            )
        ]
    )
    assert [row.position for row in rows] == list(range(4_000))
    assert [(row.turn, row.kind) for row in rows if row.valid] == [
        (0, "call"),
        (1, "result"),
    ]


def test_salted_joins_on_hot_key_match_unsalted_result(link, request):
    turns = [
        make_tool_call_turn(turn, call("hot"), call(f"own-{turn}", "hot", "gone"))
        for turn in range(0, 300, 2)
    ]
    turns += [make_tool_result_turn(turn, "hot") for turn in range(1, 300, 2)] + [
        make_tool_call_turn(None, call("a", "b"), conv_id=None)
    ]
    expected = link(turns)
    request.getfixturevalue("nothing_is_small")
    assert link(turns) == expected
    assert sum("unmet_dependency" in row.problems for row in expected) == 151


def test_handles_nulls_duplicates_and_long_texts(link):
    long_turn = (1, 2, "user", "long " * 500_000, None, None)
    rows = link(
        [
            (None,) * 6,
            (None,) * 6,
            long_turn,
            (1, None, "user", "", [], None),
            make_tool_call_turn(3, None),
        ]
    )
    assert [(row.conv_id, row.position, row.turn) for row in rows] == [
        (None, 0, None),
        (None, 1, None),
        (1, 0, None),
        (1, 1, 2),
        (1, 2, 3),
    ]
    assert (
        rows[0].message == '{"content":null,"role":null}'
        and json.loads(rows[3].message)["content"] == long_turn[3]
    )
    assert rows[4].problems == ["unknown_tool", "missing_id"]


def test_handles_text_only_conversations_and_empty_input(spark, small_dir, link):
    turns_df = spark.read.parquet(f"{small_dir}/conversations.parquet")
    rows = sorted(link_tool_calls(turns_df, {}).collect())
    assert [json.loads(row.message)["content"] for row in rows] == [
        row.text for row in sorted(turns_df.collect())
    ]
    assert link([]) == []


def test_topological_sort_orders_random_dags():
    rng = random.Random(4)
    for _ in range(50):
        permutation = rng.sample(range(12), 12)
        dependencies = [
            {
                other
                for other in permutation[: permutation.index(node)]
                if rng.random() < 0.3
            }
            for node in range(12)
        ]
        order = topological_sort(dependencies)
        assert sorted(order) == list(range(12))
        assert all(
            dependencies[node] <= set(order[:position])
            for position, node in enumerate(order)
        )


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '{"a": 1, "a": 2}', '"\\ud800"', "[" * 100_000, "{'a': 1}"],
    ids=len,
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse_json(text)


@pytest.mark.parametrize(
    "text, schema, expected",
    [
        ("2.0", {"type": "integer", "enum": [2]}, []),
        ("true", {"type": ["integer", "null"], "const": 1}, ["$: type", "$: const"]),
        (
            '["ab", 3]',
            {"items": {"type": "string", "maxLength": 1}},
            ["$[0]: maxLength", "$[1]: type"],
        ),
        (
            '{"b": 1}',
            {"required": ["a"], "additionalProperties": False},
            ["$.a: required", "$.b: not allowed"],
        ),
        ('"x"', {"anyOf": [{"type": "number"}, {"pattern": "^y"}]}, ["$: anyOf"]),
    ],
)
def test_schema_violations(text, schema, expected):
    assert (
        list(json_values.iter_schema_violations(json_values.parse_json(text), schema))
        == expected
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.check_schema_supported({"properties": {"a": {"oneOf": []}}})
