"""Tool-use chat formatting: calls are linked to their results, ordered, validated and serialized as canonical JSON.

The input has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. A turn may have ``tool_calls``, each
with an ``id``, a tool ``name``, JSON ``arguments`` and prerequisite call ids in ``depends_on``. A turn with a
``tool_call_id`` is the result of that call. Ids are scoped to a conversation, and results may be logged in any order.

Linking and ordering use only ids; text is shuffled only to assemble the final chats. Joins are keyed by call or by
turn, and long conversations are split into parts, so they are never collected in a single task.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    explode,
    expr,
    lit,
    struct,
    to_json,
)

from lakegauge.functions.expressions import alias_columns
from lakegauge.llm.blocks import decode_utf8, map_blocks, encode_utf8
from lakegauge.llm.columns import text_hash_key
from lakegauge.llm.ordering import with_rank
from lakegauge.llm.tool_arguments import (
    JsonSchema,
    canonical_json,
    parse_arguments,
    require_supported_schema,
    iter_violations,
)
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.joins import join_per_key
from lakegauge.sources.scratch import materialize

TOOL_CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)

_CONTENT_COLUMNS = ("key", "role", "text", "tool_calls", "tool_call_id")
_CHAT_TYPE = pa.struct(
    {
        "n_messages": pa.int64(),
        "n_calls": pa.int64(),
        "problems": pa.list_(pa.string()),
        "chat_json": pa.string(),
    }
)


def format_chats(
    turns_df: DataFrame, schemas: Mapping[str, JsonSchema], turns_per_part: int = 256
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``chat_json``, ``n_messages``, ``n_calls`` and ``problems``.

    ``schemas`` maps each tool to the JSON Schema of its arguments. Messages are sorted by turn, with nulls last and
    ties broken deterministically. A turn's calls are sorted in dependency order, and their results directly follow the
    turn in that order, in the same part. Invalid records stay in place and are reported in ``problems``: an unknown
    tool, malformed or invalid arguments, a missing or reused id, a missing, orphaned or second result, or an unmet or
    circular dependency.

    Identical rows are deduplicated. Null roles and texts become JSON nulls, and rows with a null ``conv_id`` form one
    conversation. The two tool columns are optional, and other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    for schema in schemas.values():
        require_supported_schema(schema)

    def format_block(block: list[bytes]) -> list[tuple]:
        return [
            _build_chat(schemas=schemas, **json.loads(part))
            for part in decode_utf8(block)
        ]

    keyed_df = _with_turn_keys(turns_df)
    parts_df = _collect_parts(
        keyed_df,
        _split_into_parts(_linked(_extract_turn_metadata(keyed_df)), turns_per_part),
    )
    chats_df = parts_df.withColumn(
        "chat",
        map_blocks(
            format_block, _CHAT_TYPE, encode_utf8(_to_json("steps", "contents"))
        ),
    )
    return chats_df.select("conv_id", "part", "chat.*")


def topological_sort(dependencies: Sequence[set[int]]) -> list[int]:
    """Sort nodes ``0 .. n - 1`` with Kahn's algorithm, smallest ready node first. Omit nodes blocked by a cycle."""
    in_degree = [len(node_dependencies) for node_dependencies in dependencies]
    dependents = defaultdict(list)
    for node, node_dependencies in enumerate(dependencies):
        for dependency in node_dependencies:
            dependents[dependency].append(node)
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


def _with_turn_keys(turns_df: DataFrame) -> DataFrame:
    """Select the expected columns and add a hash of all of them as the turn's ``key``."""
    tool_columns = {
        name: (col(name) if name in turns_df.columns else lit(None)).cast(dtype)
        for name, dtype in {
            "tool_calls": TOOL_CALLS_TYPE,
            "tool_call_id": "string",
        }.items()
    }
    normalized_df = turns_df.select(
        "conv_id", "turn", "role", "text", *alias_columns(**tool_columns)
    )
    return normalized_df.withColumn("key", text_hash_key(to_json(struct("*"))))


def _extract_turn_metadata(keyed_df: DataFrame) -> DataFrame:
    """Return each turn's sort key (``place``) and the ids of the calls it makes, depends on and answers."""
    metadata_columns = alias_columns(
        place="struct(turn IS NULL AS is_last, turn, key)",
        called="nvl(tool_calls.id, array())",
        needed="nvl(flatten(array_compact(tool_calls.depends_on)), array())",
        answered="tool_call_id",
    )
    return materialize(keyed_df.select("conv_id", *metadata_columns))


def _link_calls_to_results(metadata_df: DataFrame) -> DataFrame:
    """Join the first call with each id to its first result. Both sides of the hash join have one row per join key."""
    calls_df = (
        metadata_df.withColumn("id", explode(array_compact("called")))
        .groupBy(*alias_columns(reference="struct(conv_id, id)"))
        .agg(*alias_columns(caller="min(place)"))
    )
    results_df = (
        metadata_df.filter("answered IS NOT NULL AND size(called) = 0")
        .groupBy(*alias_columns(reference="struct(conv_id, answered AS id)"))
        .agg(*alias_columns(result_key="min(place).key"))
    )
    return calls_df.join(results_df.hint("shuffle_hash"), "reference", "left")


def _linked(metadata_df: DataFrame) -> DataFrame:
    """Return distinct turns with ``links`` to the calls they reference, excluding results attached to their calls."""
    call_ids = expr("array_compact(array_union(called || needed, array(answered)))")
    references_df = metadata_df.withColumn("id", explode(call_ids))
    link_expr = """struct(
        id,
        caller = place AS is_own,
        caller < place AS is_earlier,
        if(caller = place, result_key, NULL) AS result_key
    )"""
    matched_df = join_per_key(
        references_df.withColumn("reference", struct("conv_id", "id")),
        _link_calls_to_results(metadata_df),
        ["reference"],
    )
    combined_df = union_by_name(
        [
            metadata_df,
            matched_df.select(
                "conv_id",
                "place",
                *alias_columns(link=link_expr, has_moved="result_key = place.key"),
            ),
        ]
    )
    turn_links_df = combined_df.groupBy("conv_id", "place").agg(
        *alias_columns(links="collect_set(link)", has_moved="max(has_moved)")
    )
    return turn_links_df.filter("has_moved IS NOT TRUE").drop("has_moved")


def _split_into_parts(linked_df: DataFrame, turns_per_part: int) -> DataFrame:
    ranked_df = with_rank(linked_df, ["conv_id", "place"], "rank")
    conv_stats_df = ranked_df.groupBy("conv_id").agg(
        *alias_columns(first_rank="min(rank)", size="count(*)")
    )
    with_offsets_df = join_per_key(
        ranked_df,
        conv_stats_df.filter(col("size") > turns_per_part),
        ["conv_id"],
        "left",
    )
    part_expr = f"nvl((rank - first_rank) div {turns_per_part:d}, 0)"
    return with_offsets_df.select(
        "conv_id", *alias_columns(part=part_expr, step="struct(rank, place.key, links)")
    )


def _collect_parts(keyed_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Aggregate each part's ordered ``steps`` and turn ``contents``. Only turns after the first part need a lookup."""
    turn_keys = explode(
        array_compact(array_append("step.links.result_key", col("step.key")))
    )
    part_lookup_df = steps_df.filter("part > 0").select("part", turn_keys.alias("key"))
    contents_df = join_per_key(keyed_df, part_lookup_df, ["key"], "left").select(
        "conv_id",
        *alias_columns(part="nvl(part, 0)", content=_to_json(*_CONTENT_COLUMNS)),
    )
    aggregations = alias_columns(
        steps="sort_array(collect_list(step))", contents="collect_set(content)"
    )
    return (
        union_by_name([steps_df, contents_df])
        .groupBy("conv_id", "part")
        .agg(*aggregations)
    )


def _to_json(*column_names: str) -> Column:
    return to_json(struct(*column_names), {"ignoreNullFields": "false"})


def _build_chat(
    steps: list[dict], contents: list[str], schemas: Mapping[str, JsonSchema]
) -> tuple:
    """Build the ``_CHAT_TYPE`` field values for one conversation part."""
    turns_by_key = {turn["key"]: turn for turn in map(json.loads, contents)}
    messages, problems = [], []
    for step in steps:
        turn, links = turns_by_key[step["key"]], {
            link["id"]: link for link in step["links"]
        }
        message = {"role": turn["role"], "content": turn["text"]}
        messages.append(message)
        if (answered_id := turn["tool_call_id"]) is not None:
            message["tool_call_id"] = answered_id
            problems.append(
                f"{answered_id}: {'second result' if answered_id in links else 'orphaned result'}"
            )

        for call, link, link_errors in _ordered_calls(
            [call for call in turn["tool_calls"] or () if call], links
        ):
            arguments, argument_errors = _validate_arguments(call, schemas)
            call_id, name = call["id"], call["name"]
            message.setdefault("tool_calls", []).append(
                {"id": call_id, "name": name, "arguments": arguments}
            )
            if link and link["result_key"]:
                result_text = turns_by_key[link["result_key"]]["text"]
                messages.append(
                    {
                        "role": "tool",
                        "tool_call_id": call_id,
                        "name": name,
                        "content": result_text,
                    }
                )
            problems.extend(
                f"{call_id or ''}: {error}"
                for error in (*link_errors, *argument_errors)
            )
    n_calls = sum(len(message.get("tool_calls", ())) for message in messages)
    return len(messages), n_calls, problems, canonical_json({"messages": messages})


def _ordered_calls(
    calls: list[dict], links: dict[str, dict]
) -> Iterator[tuple[dict, dict | None, list[str]]]:
    """Yield ``(call, link, link_errors)`` in dependency order. Only the first call to use an id has a link."""
    index_by_id = {}
    for index, call in enumerate(calls):
        if call["id"] is not None and links[call["id"]]["is_own"]:
            index_by_id.setdefault(call["id"], index)
    dependencies = [
        {
            index_by_id[dep_id]
            for dep_id in call["depends_on"] or ()
            if dep_id in index_by_id
        }
        for call in calls
    ]
    order = topological_sort(dependencies)
    blocked = set(range(len(calls))).difference(order)
    available_ids = index_by_id.keys() | {
        call_id for call_id, link in links.items() if link["is_earlier"]
    }

    for index in (*order, *sorted(blocked)):
        call = calls[index]
        link = links[call["id"]] if index_by_id.get(call["id"]) == index else None
        error_flags = {
            "missing id": call["id"] is None,
            "reused id": call["id"] is not None and not link,
            "missing result": link and not link["result_key"],
            "unmet dependency": not available_ids.issuperset(call["depends_on"] or ()),
            "circular dependency": index in blocked,
        }
        yield call, link, [error for error, applies in error_flags.items() if applies]


def _validate_arguments(
    call: dict, schemas: Mapping[str, JsonSchema]
) -> tuple[object, list[str]]:
    """Return the parsed arguments (or the raw text if malformed) and any validation errors."""
    errors = [] if call["name"] in schemas else ["unknown tool"]
    try:
        arguments = parse_arguments(call["arguments"])
    except ValueError:
        return call["arguments"], [*errors, "malformed arguments"]
    try:
        violations = list(iter_violations(arguments, schemas.get(call["name"], True)))
    except RecursionError:
        violations = ["$ too deep for its recursive schema"]
    return arguments, [
        *errors,
        *(f"invalid arguments ({violation})" for violation in violations),
    ]
