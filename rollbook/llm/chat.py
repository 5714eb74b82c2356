"""Format tool-use conversations as canonical JSON records, linking each tool result to its call.

Logs store results in arrival order. A hash join on the call id places each result directly after
the message that made the call, in the topological order of that message's calls.
Anything that fails linking or validation is retained and reported in the record's ``problems``:

``call_without_id``, ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``,
``dependency_cycle``, ``unknown_dependency``, ``duplicate_call``, ``unanswered_call``,
``duplicate_result``, ``orphan_result`` and ``result_before_call``.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from rollbook.llm.tool_calls import canonical_json, validate_and_sort_calls
from rollbook.workspace import checkpoint

TOOL_COLUMNS = {
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}

_STRING_LIST_TYPE = pa.list_(pa.string())
_VALIDATED_CALLS_TYPE = pa.list_(
    pa.struct(
        {
            "id": pa.string(),
            "name": pa.string(),
            "json": pa.string(),
            "needs": _STRING_LIST_TYPE,
            "problems": _STRING_LIST_TYPE,
        }
    )
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "segment", "part", "n_messages", "n_calls"], pa.int64())
    | {"problems": _STRING_LIST_TYPE, "json": pa.string()}
)
_CALL_KEY_COLUMNS = ["conversation", "call_id"]
_BATCH_CHARS = 1 << 22


def _problems(**conditions: str) -> Column:
    checks = (F.when(F.expr(condition), name) for name, condition in conditions.items())
    return F.array_compact(F.array(*checks)).alias("problems")


def _with_tool_columns(turns: DataFrame) -> DataFrame:
    """Select and normalize the required columns, adding a null-safe ``conversation`` join key."""
    dtypes = dict(turns.dtypes)
    calls, call_id = (
        F.col(name) if name in dtypes else F.lit(None) for name in TOOL_COLUMNS
    )
    if not dtypes.get("tool_calls", "").startswith("array<struct"):
        calls = F.from_json(calls.cast("string"), TOOL_COLUMNS["tool_calls"])
    return turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        *("turn", "role", "text"),
        calls.alias("tool_calls"),
        call_id.cast("string").alias("tool_call_id"),
    )


def _validate_tool_call_turns(
    turns: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_VALIDATED_CALLS_TYPE))
    def validate_calls(call_lists: pa.Array) -> pa.Array:
        return pa.array(
            [validate_and_sort_calls(calls, tools) for calls in call_lists.to_pylist()],
            _VALIDATED_CALLS_TYPE,
        )

    return turns.select(
        "conversation",
        "turn",
        "role",
        "text",
        validate_calls("tool_calls").alias("calls"),
    )


def _aggregate_call_stats(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the position of the ``first`` call, the call count and the result count for each call id."""
    result_counts = results.groupBy(_CALL_KEY_COLUMNS).agg(
        F.count("*").alias("n_results")
    )
    return (
        calls.where("call_id IS NOT NULL")
        .groupBy(_CALL_KEY_COLUMNS)
        .agg(
            F.min(F.struct("turn", "rank", "name")).alias("first"),
            F.count("*").alias("n_calls"),
        )
        .join(result_counts.hint("shuffle_hash"), _CALL_KEY_COLUMNS, "left")
    )


def _link_calls_and_results(
    turns: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Return message and problem rows, positioned by ``anchor`` turn and, for results, by call ``rank``."""
    is_result = F.expr("role <=> 'tool'")
    has_calls = F.expr("array_size(tool_calls) > 0").eqNullSafe(True)
    results = turns.where(is_result).selectExpr(
        "conversation", "turn", "role", "text", "tool_call_id AS call_id"
    )
    call_turns = checkpoint(
        _validate_tool_call_turns(turns.where(has_calls & ~is_result), tools)
    )
    calls = call_turns.select(
        "conversation", "turn", F.posexplode("calls").alias("rank", "call")
    )
    calls = calls.selectExpr(
        "conversation", "turn", "rank", "call.id AS call_id", "call.name", "call.needs"
    )
    call_stats = checkpoint(_aggregate_call_stats(calls, results))

    def join_call_stats(df: DataFrame) -> DataFrame:
        return df.join(call_stats.hint("shuffle_hash"), _CALL_KEY_COLUMNS, "left")

    message_columns = [
        "conversation",
        "turn",
        "role",
        "text",
        F.lit(True).alias("is_message"),
    ]
    turn_anchor = F.col("turn").alias("anchor")
    entry_dfs = [
        turns.where(~has_calls & ~is_result).select(*message_columns, turn_anchor),
        call_turns.select(
            *message_columns,
            turn_anchor,
            "calls",
            F.flatten("calls.problems").alias("problems"),
        ),
        join_call_stats(results).select(
            *message_columns,
            F.expr("if(first IS NULL, turn, first.turn) AS anchor"),
            "first.rank",
            "first.name",
            "call_id",
            _problems(
                orphan_result="first IS NULL", result_before_call="turn < first.turn"
            ),
        ),
    ]
    problem_dfs = [
        call_stats.select(
            "conversation",
            F.col("first.turn").alias("anchor"),
            _problems(
                duplicate_call="n_calls > 1",
                unanswered_call="n_results IS NULL",
                duplicate_result="n_results > 1",
            ),
        ),
        join_call_stats(
            calls.select("conversation", "turn", F.explode("needs").alias("call_id"))
        ).select(
            "conversation",
            turn_anchor,
            _problems(unknown_dependency="(first.turn < turn) IS NOT TRUE"),
        ),
    ]
    entry_dfs += [df.where("size(problems) > 0") for df in problem_dfs]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entry_dfs
    )


def _serialize_message(entry: dict) -> str:
    fields = {"role": entry["role"], "content": entry["text"]}
    if entry["role"] == "tool":
        fields |= {"name": entry["name"], "tool_call_id": entry["call_id"]}
    if not entry["calls"]:
        return canonical_json(fields)
    return (
        canonical_json(fields)[:-1]
        + ',"tool_calls":['
        + ",".join(call["json"] for call in entry["calls"])
        + "]}"
    )


def _chunk_by_size(rows: Iterable[dict], max_chars: int) -> Iterator[list[dict]]:
    """Split rows into chunks of at most ``max_chars`` of ``json``, unless a single row exceeds the limit."""
    chunk, n_chars = [], 0
    for row in rows:
        if n_chars and row["json"] and n_chars + len(row["json"]) > max_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append(row)
        n_chars += len(row["json"])
    if chunk:
        yield chunk


def _build_records(
    entries: Iterable[dict], tools: Mapping[str, Mapping], max_chars: int
) -> Iterator[dict]:
    tool_definitions = {
        name: canonical_json({"name": name, "parameters": schema})
        for name, schema in tools.items()
    }
    serialized = (
        entry | {"json": _serialize_message(entry) if entry["is_message"] else ""}
        for entry in entries
    )
    for (conv_id, segment), segment_entries in groupby(
        serialized, itemgetter("conv_id", "segment")
    ):
        for part, chunk in enumerate(_chunk_by_size(segment_entries, max_chars)):
            messages = [entry["json"] for entry in chunk if entry["is_message"]]
            call_names = [
                call["name"] for entry in chunk for call in entry["calls"] or ()
            ]
            used_tools = (
                tool_definitions[name]
                for name in sorted(tool_definitions.keys() & call_names)
            )
            yield {
                "conv_id": conv_id,
                "segment": segment,
                "part": part,
                "n_messages": len(messages),
                "n_calls": len(call_names),
                "problems": sorted(
                    {problem for entry in chunk for problem in entry["problems"] or ()}
                ),
                "json": '{"messages":['
                + ",".join(messages)
                + '],"tools":['
                + ",".join(used_tools)
                + "]}",
            }


def format_chats(
    turns: DataFrame,
    tools: Mapping[str, Mapping],
    turns_per_segment: int = 4096,
    max_record_chars: int = 1 << 24,
) -> DataFrame:
    """Build conversation records: ``(conv_id, segment, part, n_messages, n_calls, problems, json)``.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text`` and, if tools were used, ``TOOL_COLUMNS``.
    ``tool_calls`` may also be a JSON string; anything but a list of calls is treated as no calls. Other
    columns are ignored. Tool results have the role ``tool``. ``tools`` maps each tool name to the JSON
    Schema of its arguments. An argument ``{"$ref": <call id>}`` references another call's result.

    Each conversation produces one record, but long ones are split to bound task memory: a new ``segment``
    starts every ``turns_per_segment`` turn numbers, and a new ``part`` after ``max_record_chars``.
    No messages are dropped, including duplicates. Null ids form one conversation, null turns sort first,
    ties on turn are broken by content, and null roles and texts are serialized as JSON nulls.
    Empty input produces empty output.
    """

    def build_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for records in _chunk_by_size(
            _build_records(entries, tools, max_record_chars), _BATCH_CHARS
        ):
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    sort_columns = ["anchor", "rank", "turn", "role", "text", "call_id", "calls"]
    return (
        _link_calls_and_results(_with_tool_columns(turns), tools)
        .selectExpr(
            "*",
            "conversation.conv_id",
            f"coalesce(anchor DIV {turns_per_segment:d}, 0) AS segment",
        )
        .drop("conversation")
        .repartition("conv_id", "segment")
        .sortWithinPartitions("conv_id", "segment", *sort_columns)
        .drop("anchor", "rank", "turn")
        .mapInArrow(build_record_batches, from_arrow_schema(_RECORD_SCHEMA))
    )
