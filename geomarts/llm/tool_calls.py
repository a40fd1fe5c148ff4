"""Normalize chat logs to canonical JSON in which every tool call is followed by its result.

Logs are in recording order: results arrive late and out of order, and an assistant may list a call
before one it depends on. Each message is parsed independently and linked by joining on call ids,
so a whole conversation never has to be held in memory.
"""

from __future__ import annotations

import collections
import functools
import heapq
import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from geomarts.llm import json_values, tasks
from geomarts.llm.documents import join_by_size, row_key, text_or_empty
from geomarts.llm.prefix_sums import with_prefix_sums
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"

_ENTRIES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "call_id": pa.string(),
            "fault": pa.string(),
            "detail": pa.string(),
            "needs": pa.list_(pa.string()),
            "json": pa.string(),
        }
    )
)


def _build_call_entry(call: dict, schemas: Mapping[str, dict]) -> dict:
    fault = detail = None
    try:
        arguments = json_values.parse(call["arguments"] or "{}")
    except ValueError as error:
        arguments, fault, detail = call["arguments"], "malformed_arguments", str(error)
    else:
        if call["name"] not in schemas:
            fault = "unknown_tool"
        elif violations := list(
            json_values.iter_violations(arguments, schemas[call["name"]])
        ):
            fault, detail = "invalid_arguments", "; ".join(violations)
    return {
        "kind": "call",
        "call_id": call["id"],
        "fault": fault,
        "detail": detail,
        "needs": sorted(json_values.references(arguments)),
        "json": json_values.canonical(call | {"type": "call", "arguments": arguments}),
    }


def _sort_topologically(calls: list[dict]) -> list[dict]:
    """Sort calls topologically, breaking ties by input order. Calls blocked by a cycle go last."""
    first_index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependents = collections.defaultdict(list)
    in_degree = [0] * len(calls)
    for index, call in enumerate(calls):
        for dependency_id in first_index_by_id.keys() & call["needs"]:
            dependents[first_index_by_id[dependency_id]].append(index)
            in_degree[index] += 1
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    ordered = []
    while ready:
        ordered.append(calls[current := heapq.heappop(ready)])
        for index in dependents[current]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    blocked = (call for call, degree in zip(calls, in_degree) if degree)
    return ordered + [call | {"fault": call["fault"] or "cyclic"} for call in blocked]


def _iter_message_entries(message: dict, schemas: Mapping[str, dict]) -> Iterator[dict]:
    calls = [
        _build_call_entry(call, schemas) for call in message["tool_calls"] or [] if call
    ]
    text = message["text"]
    call_id = message["tool_call_id"]
    if message["role"] == "tool" or call_id is not None:
        result_json = json_values.canonical(
            {"type": "result", "id": call_id, "content": text}
        )
        yield {"kind": "result", "call_id": call_id, "json": result_json}
    elif text or not calls:
        message_json = json_values.canonical(
            {"type": "message", "role": message["role"], "content": text}
        )
        yield {"kind": "message", "json": message_json}
    yield from _sort_topologically(calls)


def _parse_message_batches(
    batches: tasks.Batches, schemas: Mapping[str, dict]
) -> tasks.Batches:
    for batch in batches:
        entries = [
            list(_iter_message_entries(message, schemas))
            for message in tasks.iter_rows([batch])
        ]
        keys = batch.select(["chat", "message"])
        yield keys.append_column("entries", pa.array(entries, _ENTRIES_TYPE))


def _extract_entries(messages: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    """Materialize one row per text, call and result, keyed by ``entry``, its log position."""
    for name, data_type in (("tool_calls", CALLS_TYPE), ("tool_call_id", "string")):
        if name not in messages.columns:
            messages = messages.withColumn(name, lit(None).cast(data_type))
    content_cols = ("role", "text", "tool_calls", "tool_call_id")
    keyed = messages.withColumn("text", text_or_empty()).select(
        struct("conv_id").alias("chat"),
        row_key("turn", to_json(struct(*content_cols))).alias("message"),
        *content_cols,
    )
    schema = keyed.select("chat", "message").schema.add(
        "entries", from_arrow_type(_ENTRIES_TYPE)
    )
    parsed = tasks.map_batches(
        keyed, functools.partial(_parse_message_batches, schemas=schemas), schema
    )
    exploded = parsed.select(
        "chat", "message", posexplode("entries").alias("step", "part")
    )
    entry = struct("chat", "message", "step").alias("entry")
    return materialize(exploded.select(entry, "part.*"), "entries")


def _link_results_to_calls(entries: DataFrame) -> DataFrame:
    """Return ``entry``, ``status`` and ``anchor`` (a result's call, otherwise the entry itself)."""
    entry, kind = col("entry"), col("kind")
    deduped = entries.select("entry", "kind", "call_id", "fault", "needs").distinct()
    deduped = materialize(deduped.withColumn("chat", entry["chat"]), "outline")
    with_call_id = deduped.dropna(subset="call_id")
    first_entries = with_call_id.groupBy("chat", "call_id").agg(
        F.min(when(kind == "call", entry)).alias("call"),
        F.min(when(kind == "result", entry)).alias("result"),
    )
    first_entries = materialize(first_entries, "call-ids").hint("shuffle_hash")
    call, result = col("call"), col("result")

    deps = deduped.select("entry", "chat", explode("needs").alias("call_id"))
    deps = lookup_join(deps, first_entries, ["chat", "call_id"], "left")
    unmet = (
        deps.where(call.isNull() | (call > entry) | result.isNull())
        .select("entry")
        .distinct()
    )

    joined = lookup_join(with_call_id, first_entries, ["chat", "call_id"])
    joined = joined.unionByName(
        deduped.where("call_id is null"), allowMissingColumns=True
    )
    joined = joined.join(unmet.withColumn("unmet", lit(True)), "entry", "left")
    call_fault = (
        when(call.isNull(), "missing_id")
        .when(call != entry, "duplicate_id")
        .when(col("unmet"), "unmet_dependency")
        .when(result.isNull(), "unanswered")
    )
    result_fault = when(call.isNull(), "orphan").when(
        result != entry, "duplicate_result"
    )
    link_fault = when(kind == "call", call_fault).when(kind == "result", result_fault)
    return joined.select(
        "entry",
        coalesce("fault", link_fault, lit("ok")).alias("status"),
        coalesce(when(kind == "result", call), entry).alias("anchor"),
    )


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, dict]) -> DataFrame:
    """Link tool calls to their results, then order, validate and serialize the entries as JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have ``tool_calls`` (see
    ``CALLS_TYPE``) and, on results, ``tool_call_id``. An argument ``{"$ref": id}`` makes a call
    depend on another. ``schemas`` maps each tool name to the JSON Schema of its arguments.

    Returns one row per text, call and result: ``conv_id``, ``position`` (consecutive from 0),
    ``turn``, ``kind``, ``call_id``, ``status``, ``detail`` and ``json``. Turn order is preserved,
    calls within a message follow their dependencies, and a result directly follows its call.
    Invalid entries are kept: ``status`` is ``ok`` or the first fault found. Call faults are
    ``malformed_arguments``, ``unknown_tool``, ``invalid_arguments``, ``cyclic``, ``missing_id``,
    ``duplicate_id``, ``unmet_dependency`` and ``unanswered``. Result faults are ``orphan`` and
    ``duplicate_result``.

    Null text is treated as empty and null arguments as ``{}``; a null role stays null. Null
    conversation ids form one conversation, null turns sort last, and tied turns are ordered by
    content hash. Identical rows are deduplicated. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    schemas = json_values.parse(json.dumps(dict(schemas)))
    for schema in schemas.values():
        json_values.check_schema(schema)
    entries = _extract_entries(messages, schemas)
    sort_keys = ["anchor", col("entry") != col("anchor"), "entry"]
    ranked = with_prefix_sums(
        materialize(_link_results_to_calls(entries), "links"),
        sort_keys,
        {"rank": lit(1)},
    )
    ranked = materialize(
        ranked.select("entry", "entry.chat", "status", "rank"), "ranks"
    )
    first_ranks = ranked.groupBy("chat").agg(F.min("rank").alias("first_rank"))
    with_first_rank = join_by_size(ranked, first_ranks, "chat", hot_keys=True)
    return with_first_rank.join(entries.dropDuplicates(["entry"]), "entry").select(
        "chat.conv_id",
        (col("rank") - col("first_rank")).alias("position"),
        col("entry.message.id").alias("turn"),
        "kind",
        "call_id",
        "status",
        "detail",
        "json",
    )


def build_transcripts(
    linked_entries: DataFrame, entries_per_part: int = 1000
) -> DataFrame:
    """Aggregate the output of ``link_tool_calls`` into canonical JSON arrays by conversation.

    Returns ``conv_id``, ``part``, ``n_faults`` and ``json``. Conversations longer than
    ``entries_per_part`` are split into multiple parts to limit row size.
    """
    part = floor(col("position") / entries_per_part).alias("part")
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return linked_entries.groupBy("conv_id", part).agg(
        count_if(col("status") != "ok").alias("n_faults"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )
