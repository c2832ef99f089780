"""Link tool calls to their results, sort conversations in causal order, and serialize them as canonical JSON.

Turns are sequential, so turn order already satisfies dependencies on earlier turns. Only calls within a
turn need a topological sort, which runs per row. The remaining steps are joins on ids and a
range-partitioned ranking, so no task has to hold an entire conversation.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm import json_values
from tabwright.llm.batches import slice_by_bytes
from tabwright.llm.frames import materialize
from tabwright.operators.joins import join_lookup
from tabwright.operators.ranking import add_row_number

TURN_COLUMNS = {
    "conv_id": "long",
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>",
    "tool_call_id": "string",
}
OPTIONAL_COLUMNS = ("tool_calls", "tool_call_id")
MESSAGE_COLUMNS = ("turn", "role", "kind", "call_id", "tool", "message", "problems")
# ``place`` is a message's original position. ``anchor`` is the same, except that a result uses its call's ``place``.
POSITIONED_COLUMNS = ("conv_id", "anchor", "place", *MESSAGE_COLUMNS)
MESSAGE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "content_hash": pa.int64(),
        "row": pa.int64(),
        "step": pa.int32(),
        "role": pa.string(),
        "kind": pa.string(),
        "call_id": pa.string(),
        "tool": pa.string(),
        "needs": pa.list_(pa.string()),
        "problems": pa.list_(pa.string()),
        "message": pa.string(),
    }
)


def link_tool_calls(turns: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per message, with each call after its dependencies and immediately before its results.

    ``turns`` must have the ``TURN_COLUMNS``, of which the ``OPTIONAL_COLUMNS`` may be omitted. A turn with
    role ``tool`` is the result of call ``tool_call_id`` in the same conversation. ``schemas`` maps each tool
    name to the JSON Schema of its arguments. The output columns are ``conv_id``, ``position`` (zero-based),
    ``turn``, ``role``, ``kind`` (text, call or result), ``call_id``, ``tool``, ``message`` (canonical JSON),
    ``problems`` and ``valid``.

    Invalid messages are flagged in ``problems``, never dropped. Calls can be flagged with ``missing_id``,
    ``duplicate_id`` (results link to the first occurrence), ``unknown_tool``, ``malformed_arguments``,
    ``invalid_arguments`` with a path, ``dependency_cycle``, ``unmet_dependency`` (no earlier turn makes that
    call) and ``no_result``. Results can be flagged with ``orphan_result`` (left at their own turn) or
    ``duplicate_result``.

    Null texts and roles become JSON nulls, and rows with a null ``conv_id`` form one conversation. Null turns
    sort first, ties are broken by content hash, and duplicate rows are retained. Other columns are ignored.
    """
    for schema in schemas.values():
        json_values.check_schema_supported(schema)

    def split_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                rows = [
                    message
                    for turn in batch[row_slice].to_pylist()
                    for message in _turn_to_messages(turn, schemas)
                ]
                yield pa.RecordBatch.from_pylist(rows, MESSAGE_SCHEMA)

    missing_cols = {
        name: F.lit(None) for name in OPTIONAL_COLUMNS if name not in turns.columns
    }
    typed_df = turns.withColumns(missing_cols).select(
        *(F.col(name).cast(dtype) for name, dtype in TURN_COLUMNS.items())
    )
    indexed_df = typed_df.select(
        "*",
        F.xxhash64("*").alias("content_hash"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Materializing stabilises the row ids that distinguish duplicate rows, and lets most scans skip the text.
    messages_df = materialize(
        indexed_df.mapInArrow(split_turns, from_arrow_schema(MESSAGE_SCHEMA)),
        "messages",
    ).withColumns(
        {
            "place": F.struct("turn", "content_hash", "row", "step"),
            "link": F.struct("conv_id", "call_id"),
        }
    )
    unlinked_df = (
        messages_df.where("call_id IS NULL")
        .withColumn("anchor", F.col("place"))
        .select(*POSITIONED_COLUMNS)
    )
    linked_df = materialize(
        _join_calls_and_results(messages_df.where("call_id IS NOT NULL")).select(
            *POSITIONED_COLUMNS
        ),
        "linked",
    )
    ordered_df = add_row_number(
        unlinked_df.union(linked_df),
        ["anchor", F.col("kind") == "result", "place"],
        ["conv_id"],
    )
    return ordered_df.selectExpr(
        "conv_id",
        "position - 1 AS position",
        *MESSAGE_COLUMNS,
        "size(problems) = 0 AS valid",
    )


def topological_sort(dependencies: Sequence[set[int]]) -> list[int]:
    """Sort indices with Kahn's algorithm, breaking ties by lowest index and omitting those blocked by a cycle."""
    in_degree = [len(deps) for deps in dependencies]
    dependents = defaultdict(list)
    for index, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(index)
    ready = [index for index, count in enumerate(in_degree) if not count]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents[order[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return order


def _join_calls_and_results(messages_df: DataFrame) -> DataFrame:
    """Hash-join calls and results to the first call and first result with the same id.

    A hot id causes no join fan-out, and its rows are distributed across all tasks to avoid skew.
    """
    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    first_seen_df = messages_df.groupBy("link").agg(
        F.min(F.when(is_call, F.struct("place", "tool"))).alias("call"),
        F.min(F.when(is_result, F.col("place"))).alias("result"),
    )
    first_seen_df = materialize(first_seen_df, "first-uses").hint("shuffle_hash")
    dependencies_df = messages_df.select(
        "conv_id", "place", F.explode("needs").alias("call_id")
    )
    unmet_df = (
        join_lookup(
            dependencies_df.select(
                "place", F.struct("conv_id", "call_id").alias("link")
            ),
            first_seen_df,
            ["link"],
        )
        .where("call IS NULL OR call.place > place")
        .groupBy("place")
        .agg(F.lit(True).alias("unmet"))
    )
    problems = _collect_condition_names(
        duplicate_id=is_call & (F.col("place") > F.col("call.place")),
        unmet_dependency=F.col("unmet"),
        no_result=is_call & F.col("result").isNull(),
        orphan_result=is_result & F.col("call").isNull(),
        duplicate_result=is_result & (F.col("place") > F.col("result")),
    )
    joined_df = join_lookup(
        join_lookup(messages_df, first_seen_df, ["link"], "inner"),
        materialize(unmet_df, "unmet"),
        ["place"],
        keys=messages_df,
    )
    return joined_df.withColumns(
        {
            "anchor": F.coalesce(F.when(is_result, F.col("call.place")), "place"),
            "tool": F.when(is_result, F.col("call.tool")).otherwise(F.col("tool")),
            "problems": F.concat("problems", problems),
        }
    )


def _collect_condition_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _turn_to_messages(turn: dict, schemas: Mapping[str, Mapping]) -> Iterator[dict]:
    """Yield a turn's text or result message, followed by its calls in topological order."""
    base_row = {
        name: turn[name] for name in ("conv_id", "turn", "content_hash", "row", "role")
    } | {"problems": []}
    calls = [call or {} for call in turn["tool_calls"] or ()]
    payload = {"content": turn["text"], "role": turn["role"]}
    if turn["role"] == "tool":
        call_id = turn["tool_call_id"]
        message = json_values.to_canonical_json(payload | {"tool_call_id": call_id})
        problems = ["orphan_result"] if call_id is None else []
        yield base_row | {
            "step": 0,
            "kind": "result",
            "call_id": call_id,
            "problems": problems,
            "message": message,
        }
    elif turn["text"] or not calls:
        yield base_row | {
            "step": 0,
            "kind": "text",
            "message": json_values.to_canonical_json(payload),
        }

    index_by_id = {
        call["id"]: index
        for index, call in reversed(list(enumerate(calls)))
        if call.get("id") is not None
    }
    dependencies = [
        sorted(set(call.get("depends_on") or ()) - {None}) for call in calls
    ]
    order = topological_sort(
        [
            {index_by_id[dep] for dep in deps if dep in index_by_id}
            for deps in dependencies
        ]
    )
    blocked = sorted(set(range(len(calls))) - set(order))
    for step, index in enumerate([*order, *blocked], 1):
        call_id = calls[index].get("id")
        tool = calls[index].get("name")
        arguments, problems = _validate_arguments(
            calls[index].get("arguments"), schemas.get(tool)
        )
        problems += ["missing_id"] * (call_id is None) + ["dependency_cycle"] * (
            step > len(order)
        )
        call = {
            "id": call_id,
            "name": tool,
            "arguments": arguments,
            "depends_on": dependencies[index],
        }
        yield base_row | {
            "step": step,
            "kind": "call",
            "call_id": call_id,
            "tool": tool,
            "needs": [dep for dep in dependencies[index] if dep not in index_by_id],
            "problems": problems,
            "message": json_values.to_canonical_json(
                {"role": turn["role"], "tool_calls": [call]}
            ),
        }


def _validate_arguments(
    raw_arguments: str | None, schema: Mapping | None
) -> tuple[object, list[str]]:
    """Return the parsed arguments and any validation problems.

    Missing arguments default to an empty object, and malformed JSON is returned as the raw string.
    """
    tool_problems = ["unknown_tool"] if schema is None else []
    try:
        arguments = json_values.parse_json(raw_arguments or "{}")
    except ValueError:
        return raw_arguments, [*tool_problems, "malformed_arguments"]
    return arguments, tool_problems or [
        f"invalid_arguments {violation}"
        for violation in json_values.iter_schema_violations(arguments, schema)
    ]
