"""Tests for linking, ordering, validating and serializing tool calls. All turns are synthetic."""

import json
import random
from itertools import permutations

import pytest

from lakegauge.llm.chats import TOOL_CALLS_TYPE, topological_sort, format_chats
from lakegauge.llm.tool_arguments import (
    canonical_json,
    parse_arguments,
    require_supported_schema,
    iter_violations,
)
from lakegauge.sources.tables import load_table
from tests.llm.corpus import with_clashing_columns

SEARCH_SCHEMA = {
    "type": "object",
    "properties": {
        "query": {"type": "string", "minLength": 1, "pattern": "^[a-z]*$"},
        "limit": {"type": "integer", "minimum": 1, "maximum": 9},
        "tags": {"type": "array", "maxItems": 2, "items": {"enum": ["a", 1]}},
        "near": {"anyOf": [{"type": "null"}, {"type": "number"}]},
    },
    "required": ["query"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"search": SEARCH_SCHEMA, "any": True}


def make_tool_call(
    call_id: str | None,
    *depends_on: str,
    name: str | None = "any",
    arguments: str | None = None,
) -> tuple:
    return call_id, name, arguments, list(depends_on) or None


def make_tool_call_turn(turn: int, *calls: tuple | None, conv_id: int = 1) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def result(turn: int, call_id: str, text: str = "done", conv_id: int = 1) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def collect_formatted_chats(spark, rows: list[tuple], **options) -> list:
    schema = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
    turns = with_clashing_columns(spark.createDataFrame(rows, schema))
    return (
        format_chats(turns, TOOL_SCHEMAS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def messages(chat) -> list[dict]:
    return json.loads(chat.chat_json)["messages"]


def test_results_follow_their_calls_in_dependency_order_as_canonical_json(spark):
    rows = [
        result(0, "b", "second"),
        (1, 1, "user", 'é "\n', None, None),
        make_tool_call_turn(
            2,
            make_tool_call("b", "a"),
            make_tool_call(
                "a", name="search", arguments='{ "query": "\\u0078", "limit": 2.0 }'
            ),
        ),
        (1, 3, "assistant", "so", None, None),
        result(4, "a", "first"),
        result(0, "a", conv_id=2),
    ]
    chat, orphan_chat = collect_formatted_chats(spark, rows)
    assert chat.chat_json == (
        '{"messages":[{"content":"é \\"\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"limit":2,"query":"x"},"id":"a","name":"search"},{"arguments":{},"id":"b","name":"any"}]},'
        '{"content":"first","name":"search","role":"tool","tool_call_id":"a"},'
        '{"content":"second","name":"any","role":"tool","tool_call_id":"b"},'
        '{"content":"so","role":"assistant"}]}'
    )
    assert (chat.n_messages, chat.n_calls, chat.problems) == (5, 2, [])
    assert orphan_chat.problems == ["a: orphaned result"]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    rows = [
        make_tool_call_turn(
            0,
            make_tool_call("a", name="other"),
            make_tool_call("b", arguments="{"),
            make_tool_call("c", name="search"),
            make_tool_call("a"),
            None,
        ),
        make_tool_call_turn(
            1,
            make_tool_call("d", "e"),
            make_tool_call("e", "d"),
            make_tool_call("f", "a"),
            make_tool_call("g", "later"),
            make_tool_call(None),
            make_tool_call("b"),
        ),
        make_tool_call_turn(2, make_tool_call("later", "absent")),
        *(result(3, call_id) for call_id in "abcdefg"),
        result(4, "a", "again"),
    ]
    (chat,) = collect_formatted_chats(spark, rows)
    assert chat.problems == [
        "a: unknown tool",
        "b: malformed arguments",
        "c: invalid arguments ($.query required)",
        "a: reused id",
        "g: unmet dependency",
        ": missing id",
        "b: reused id",
        "d: circular dependency",
        "e: circular dependency",
        "later: missing result",
        "later: unmet dependency",
        "a: second result",
    ]
    assert len(messages(chat)) == chat.n_messages == len(rows) and chat.n_calls == 11


@pytest.mark.usefixtures("at_scale")
def test_splits_large_conversation_keeping_results_with_their_calls(spark):
    rows = [
        make_tool_call_turn(turn * 7, make_tool_call(str(turn), *["0"][:turn]))
        for turn in range(250)
    ]
    rows += [result(10_000 - turn, str(turn)) for turn in range(250)]
    parts = collect_formatted_chats(
        spark, [*rows, make_tool_call_turn(0, conv_id=0)], turns_per_part=100
    )[1:]
    assert [(part.part, part.n_messages, part.problems) for part in parts] == [
        (0, 200, []),
        (1, 200, []),
        (2, 100, []),
    ]
    result_call_ids = [
        message["tool_call_id"] for part in parts for message in messages(part)[1::2]
    ]
    assert result_call_ids == [str(turn) for turn in range(250)]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    base_rows = [
        (None, None, None, None),
        (None, 1, "user", ""),
        (None, 1, "user", ""),
        (None, 1, "user", "x" * 2_000_000),
    ]
    rows = [(*row, None, None) for row in base_rows]
    (chat,) = collect_formatted_chats(spark, rows)
    assert sorted(len(message["content"]) for message in messages(chat)[:2]) == [
        0,
        2_000_000,
    ]
    assert messages(chat)[2:] == [{"content": None, "role": None}]
    assert collect_formatted_chats(spark, rows[::-1]) == [chat]
    assert collect_formatted_chats(spark, []) == []


def test_deduplicates_calls_and_results(spark):
    (chat,) = collect_formatted_chats(
        spark,
        [
            make_tool_call_turn(0, make_tool_call("b", "a"), make_tool_call("a")),
            result(1, "b"),
            result(2, "a"),
        ]
        * 50,
    )
    assert (chat.n_calls, chat.problems) == (2, [])
    assert [message.get("tool_call_id") for message in messages(chat)] == [
        None,
        "a",
        "b",
    ]


def test_conversations_without_tool_columns_round_trip_exactly(spark, small_dir):
    turns = load_table(spark, small_dir, "conversations")
    chats = (
        format_chats(turns, {}, turns_per_part=3).orderBy("conv_id", "part").collect()
    )
    actual = [
        (chat.conv_id, message["role"], message["content"])
        for chat in chats
        for message in messages(chat)
    ]
    assert (
        actual
        == turns.orderBy("conv_id", "turn").select("conv_id", "role", "text").collect()
    )


@pytest.mark.parametrize("seed", range(20))
def test_topological_sort_returns_lexicographically_smallest_order(seed):
    rng = random.Random(seed)
    shuffled_nodes = rng.sample(range(6), 6)
    dependencies = [
        {
            parent
            for parent in shuffled_nodes[: shuffled_nodes.index(node)]
            if rng.random() < 0.3
        }
        for node in range(6)
    ]
    valid_orders = (
        order
        for order in permutations(range(6))
        if all(dependencies[node] <= set(order[: order.index(node)]) for node in order)
    )
    assert tuple(topological_sort(dependencies)) == min(valid_orders)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"query": "a", "limit": 9, "tags": ["a", 1.0], "near": 3}', []),
        ('{"query": "", "limit": 10}', ["$.limit maximum", "$.query minLength"]),
        (
            '{"query": "A", "limit": true, "x": 1}',
            ["$.limit type", "$.query pattern", "$.x not allowed"],
        ),
        (
            '{"tags": [true, 1, 1]}',
            ["$.query required", "$.tags maxItems", "$.tags[0] enum"],
        ),
        ('{"query": "a", "near": ""}', ["$.near anyOf"]),
        ("[]", ["$ type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert list(iter_violations(parse_arguments(arguments), SEARCH_SCHEMA)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[" * 101 + "]" * 101,
        "[" * 10**6,
    ],
    ids=len,
)
def test_rejects_malformed_ambiguous_or_too_deeply_nested_json(text):
    with pytest.raises(ValueError):
        parse_arguments(text)


def test_equal_values_have_same_canonical_json():
    equivalent_texts = [
        '{"b": [1.0, 0.50, -0.0], "a": "\\u00e9"}',
        '{"a":"é","b":[1e0,5e-1,0]}',
    ]
    assert {canonical_json(parse_arguments(text)) for text in equivalent_texts} == {
        '{"a":"é","b":[1,0.5,0]}'
    }


def test_rejects_schema_with_unsupported_keyword(spark, small_dir):
    with pytest.raises(ValueError, match="contains"):
        format_chats(
            load_table(spark, small_dir, "conversations"),
            {"tool": {"items": {"contains": {}}}},
        )


@pytest.mark.parametrize(
    ("schema", "valid", "invalid", "violation"),
    [
        ({"const": [1]}, "[1.0]", "[true]", "$ const"),
        ({"exclusiveMinimum": 0}, "0.1", "0", "$ exclusiveMinimum"),
        ({"exclusiveMaximum": 1}, '"text"', "1", "$ exclusiveMaximum"),
        ({"multipleOf": 0.1}, "0.3", "0.35", "$ multipleOf"),
        (
            {"uniqueItems": True},
            "[1, true, [1]]",
            '[{"a":1,"b":2}, {"b":2,"a":1}]',
            "$ uniqueItems",
        ),
        ({"minProperties": 1, "maxProperties": 1}, '{"a":1}', "{}", "$ minProperties"),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            '["a"]',
            '["a", 1]',
            "$[1] not allowed",
        ),
        ({"oneOf": [{"minimum": 1}, {"maximum": 2}]}, "3", "2", "$ oneOf"),
        ({"allOf": [{"minimum": 1}, {"maximum": 2}]}, "2", "3", "$ maximum"),
        ({"not": {"type": "null"}}, "0", "null", "$ not"),
        (
            {"$defs": {"a/b": {"type": "string"}}, "items": {"$ref": "#/$defs/a~1b"}},
            '["a"]',
            "[1]",
            "$[0] type",
        ),
        (
            {"type": "array", "items": {"$ref": "#"}},
            "[[], [[]]]",
            "[[], [1]]",
            "$[1][0] type",
        ),
    ],
)
def test_schema_keywords_accept_valid_and_reject_invalid_values(
    schema, valid, invalid, violation
):
    require_supported_schema(schema)
    assert [
        list(iter_violations(parse_arguments(text), schema))
        for text in (valid, invalid)
    ] == [[], [violation]]


def test_recursive_schema_validates_arguments_at_max_depth():
    recursive_schema = {
        "anyOf": [{"type": "null"}, {"type": "array", "items": {"$ref": "#"}}]
    }
    assert (
        list(
            iter_violations(
                parse_arguments("[" * 100 + "null" + "]" * 100), recursive_schema
            )
        )
        == []
    )
    assert list(
        iter_violations(parse_arguments("[" * 100 + "1" + "]" * 100), recursive_schema)
    ) == ["$ anyOf"]


@pytest.mark.parametrize(
    "schema",
    [
        {"$ref": "other.json#/a"},
        {"$ref": "#/$defs/absent"},
        {"anyOf": [{"$ref": "#"}]},
        {"$defs": {"a": {"contains": {}}}, "items": {"$ref": "#/$defs/a"}},
        {"items": [{"type": "string"}]},
        {"minimum": 0, "exclusiveMinimum": True},
    ],
)
def test_rejects_invalid_refs_and_legacy_schema_syntax(schema):
    with pytest.raises(ValueError):
        require_supported_schema(schema)
