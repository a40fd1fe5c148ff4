"""Tests for tool-call linking on synthetic conversations with hand-computed results."""

import json
import random

import pytest

from geomarts.llm import json_values
from geomarts.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from tests.llm.corpus import make_documents, read_export_rows
from tests.support import assert_rows, collect_sorted_rows

BASE_MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = f"{BASE_MESSAGE_SCHEMA}, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    }
}


def make_tool_call(call_id, arguments='{"a": 1}', name="add"):
    return {"id": call_id, "name": name, "arguments": arguments}


def make_dependent_call(call_id, *dependency_ids):
    return make_tool_call(
        call_id,
        json.dumps({"a": 1, "inputs": [{"$ref": dep_id} for dep_id in dependency_ids]}),
    )


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def collect_summary(rows):
    linked_df = link_tool_calls(
        make_documents(rows, MESSAGE_SCHEMA), TOOL_SCHEMAS
    ).sort("conv_id", "position")
    summary_df = linked_df.select("conv_id", "position", "kind", "call_id", "status")
    return [tuple(row) for row in summary_df.collect()]


def test_transcript_is_canonical_json_in_dependency_order():
    first = make_tool_call("first", '{ "b":"\\u00e9", "a":2.0 }')
    second = make_tool_call("second", '{"a":{"$ref":"first"}}')
    rows = [
        make_tool_response(1, 2, "second", "3"),
        (1, 4, "assistant", "It is 3.", None, None),
        make_assistant_message(1, 1, second, first),
        (1, 0, "user", 'Say "é"\n', [], None),
        make_tool_response(1, 3, "first", "2"),
    ]
    assert_rows(
        build_transcripts(
            link_tool_calls(make_documents(rows, MESSAGE_SCHEMA), TOOL_SCHEMAS),
            entries_per_part=5,
        ),
        [
            (
                *(1, 0, 0),
                '[{"content":"Say \\"é\\"\\n","role":"user","type":"message"},'
                '{"arguments":{"a":2,"b":"é"},"id":"first","name":"add","type":"call"},'
                '{"content":"2","id":"first","type":"result"},'
                '{"arguments":{"a":{"$ref":"first"}},"id":"second","name":"add","type":"call"},'
                '{"content":"3","id":"second","type":"result"}]',
            ),
            (1, 1, 0, '[{"content":"It is 3.","role":"assistant","type":"message"}]'),
        ],
    )


def test_invalid_calls_and_results_are_flagged_not_dropped():
    rows = [
        make_assistant_message(
            1,
            0,
            make_tool_call("a", "{"),
            make_tool_call("b", name="nope"),
            make_tool_call("c", '{"a": true}'),
            make_tool_call(None),
        ),
        make_assistant_message(
            2,
            0,
            make_dependent_call("a", "b"),
            make_dependent_call("b", "a"),
            make_dependent_call("c", "late"),
            make_tool_call("d"),
        ),
        make_assistant_message(
            2,
            1,
            make_tool_call("late"),
            make_tool_call("d"),
            make_dependent_call("e", "d"),
        ),
        make_tool_response(2, 2, "late"),
        make_tool_response(2, 3, "late", "again"),
        make_tool_response(3, 0, "late"),
        make_tool_response(3, 1, None),
    ]
    assert [(row[0], *row[3:]) for row in collect_summary(rows)] == [
        (1, "a", "malformed_arguments"),
        (1, "b", "unknown_tool"),
        (1, "c", "invalid_arguments"),
        (1, None, "missing_id"),
        (2, "c", "unmet_dependency"),
        (2, "d", "unanswered"),
        (2, "a", "cyclic"),
        (2, "b", "cyclic"),
        (2, "late", "ok"),
        (2, "late", "ok"),
        (2, "late", "duplicate_result"),
        (2, "d", "duplicate_id"),
        (2, "e", "unmet_dependency"),
        (3, "late", "orphan"),
        (3, None, "orphan"),
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(shuffled_joins):
    rows = [
        (None,) * 6,
        make_assistant_message(None, 1, None, make_tool_call("a")),
        *[make_tool_response(None, None, "a")] * 40,
    ]
    rows += [(5, 0, "user", "x" * 500_000, None, None), (5, 0, "user", "", None, None)]
    assert collect_summary(rows) == [
        (None, 0, "call", "a", "ok"),
        (None, 1, "result", "a", "ok"),
        (None, 2, "message", None, "ok"),
        (5, 0, "message", None, "ok"),
        (5, 1, "message", None, "ok"),
    ]


def test_large_conversation_is_topologically_sorted(shuffled_joins):
    rng = random.Random(8)
    dependencies = {
        str(n): [str(m) for m in rng.sample(range(n), min(n, 2))] for n in range(600)
    }
    rows = [
        make_tool_response(1, rng.randrange(100), call_id) for call_id in dependencies
    ]
    for turn in range(6):
        call_ids = rng.sample(list(dependencies)[100 * turn : 100 * turn + 100], 100)
        rows.append(
            make_assistant_message(
                1,
                turn,
                *(
                    make_dependent_call(call_id, *dependencies[call_id])
                    for call_id in call_ids
                ),
            )
        )
    actual = collect_summary(rows)
    positions = {(kind, call_id): position for _, position, kind, call_id, _ in actual}
    assert [(row[1], row[4]) for row in actual] == [(n, "ok") for n in range(1200)]
    assert all(
        positions["result", call_id] == positions["call", call_id] + 1
        for call_id in dependencies
    )
    assert all(
        positions["result", m] < positions["call", n]
        for n in dependencies
        for m in dependencies[n]
    )


def test_conversations_without_tool_calls_are_unchanged(spark, sample):
    turns = read_export_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    linked_df = link_tool_calls(
        spark.read.parquet(f"{sample}/conversations.parquet"), {}
    )
    parsed = sorted(
        (row.conv_id, json.loads(row.json))
        for row in build_transcripts(linked_df).collect()
    )
    actual = [
        (conv_id, entry["role"], entry["content"])
        for conv_id, entries in parsed
        for entry in entries
    ]
    assert actual == [(conv_id, role, text) for conv_id, _, role, text in sorted(turns)]


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"', "[" * 5000 + "]" * 5000],
    ids=["nan", "infinite", "repeated key", "surrogate", "deep"],
)
def test_parse_rejects_json_without_unique_canonical_form(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": ["integer", "null"], "enum": [1]}, ["$: type", "$: enum"]),
        (
            1.5,
            {"type": "number", "exclusiveMaximum": 1.5, "minLength": 9},
            ["$: exclusiveMaximum"],
        ),
        (
            ["ab", 3],
            {"items": {"pattern": "^b"}, "maxItems": 1},
            ["$: maxItems", "$[0]: pattern"],
        ),
        ({"b": 1}, {"required": ["a"]}, ["$.a: required"]),
        ({"b": 1}, {"additionalProperties": False}, ["$.b: not allowed"]),
        (2, {"anyOf": [{"const": 1}, {"minimum": 3}]}, ["$: anyOf"]),
        ({"$ref": "earlier"}, {"type": "string"}, []),
    ],
)
def test_schema_violations(value, schema, expected):
    assert list(json_values.iter_violations(value, schema)) == expected


def test_empty_input_and_unsupported_schemas():
    assert (
        build_transcripts(
            link_tool_calls(make_documents([], BASE_MESSAGE_SCHEMA), TOOL_SCHEMAS)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="oneOf"):
        link_tool_calls(
            make_documents([], BASE_MESSAGE_SCHEMA), {"add": {"items": {"oneOf": []}}}
        )
