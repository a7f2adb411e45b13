"""Chat formatting for tool use: link calls to their results, sort and validate them, and serialise to canonical JSON.

Uses only built-in DataFrame functions. Rows are grouped by message or by call, never by conversation, so conversations
can be of any length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.json_schema import find_violations
from volute.llm.steps import nulls_last, materialise

_TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_STRING_COLUMNS = ("role", "text", "tool_calls", "tool_call_id")
_JSON_CONTAINER_PATTERN = r"(?s)^\s*[\[{].*[\]}]\s*$"


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Merge each tool result into the message that made the call.

    `messages` has `conv_id`, `turn`, `role`, `text`, `tool_calls` and `tool_call_id`. `tool_calls` is a JSON list of
    calls, each with an `id`, a `name`, its `arguments` (an object or a JSON string) and the ids it `depends_on`. A
    message with role `tool` is the result of the call in the same conversation whose id is `tool_call_id`.
    `tool_schemas` maps each tool name to the JSON Schema of its arguments.

    Returns `conv_id`, `turn`, `role`, `n_calls`, `problems` and `message_json` for every message except merged results.
    The JSON is compact, has sorted keys, omits null fields, and lists each call after its dependencies.

    Invalid rows are kept, with their errors listed in `problems`. If calls or results share an id, the earliest is
    linked. Rows equal in all six columns are deduplicated, but distinct messages in the same turn are all kept. Rows
    with a null `conv_id` form one conversation, null turns sort last, and empty input gives an empty result.
    """
    messages = messages.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.col(name).cast("string") for name in _STRING_COLUMNS)
    )
    # Identifies a message within its conversation and sorts by turn.
    message_key = F.struct(
        *nulls_last("turn"),
        F.xxhash64(F.to_json(F.struct(*_STRING_COLUMNS))).alias("digest")
    )
    is_result = F.col("role").eqNullSafe("tool")
    calls = F.when(~is_result, F.from_json("tool_calls", _TOOL_CALLS_SCHEMA))
    messages = messages.withColumns({"message": message_key, "calls": calls})

    calls = materialise(_sort_calls_topologically(messages))
    links = materialise(
        _match_calls_to_results(calls, messages.filter(is_result))
    ).hint("shuffle_hash")
    call_entries = _validate_calls(calls, links, tool_schemas).select(
        "owner", F.struct("step", "call", "json", "problems").alias("entry")
    )

    is_linked = F.col("first_call").isNotNull() & F.col("message").eqNullSafe(
        F.col("first_result.message")
    )
    message_problems = _list_failed_checks(
        malformed_calls=F.col("tool_calls").isNotNull() & F.col("calls").isNull(),
        result_without_call=is_result & F.col("first_call").isNull(),
        repeated_result=is_result & F.col("first_call").isNotNull(),
    )
    # Join only the results; the many messages with a null call id would skew the join into one task.
    results = (
        messages.filter(is_result)
        .withColumn("key", _call_join_key("tool_call_id"))
        .join(links, "key", "left")
    )
    output_messages = messages.filter(~is_result).unionByName(
        results.filter(~is_linked), allowMissingColumns=True
    )
    header = F.struct(
        "role", message_problems.alias("problems"), _json_without_calls().alias("json")
    )
    headers = output_messages.select(
        F.struct("conv_id", "message").alias("owner"), header.alias("head")
    )

    # A single shuffle both groups each message with its calls and removes duplicate rows.
    parts = headers.unionByName(call_entries, allowMissingColumns=True)
    grouped = parts.groupBy("owner").agg(
        F.max("head").alias("head"), F.sort_array(F.collect_set("entry")).alias("calls")
    )
    json_with_calls = F.concat(
        F.rtrim("head.json", F.lit("}")),
        F.lit(',"tool_calls":['),
        F.array_join("calls.json", ","),
        F.lit("]}"),
    )
    return grouped.select(
        "owner.conv_id",
        "owner.message.turn",
        "head.role",
        F.size("calls").cast("long").alias("n_calls"),
        F.array_sort(F.array_union("head.problems", F.flatten("calls.problems"))).alias(
            "problems"
        ),
        F.when(F.size("calls") > 0, json_with_calls)
        .otherwise(F.col("head.json"))
        .alias("message_json"),
    )


def _call_join_key(id_column: str) -> Column:
    return F.struct("conv_id", F.col(id_column).alias("id"))


def _list_failed_checks(**checks: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )


def _sort_calls_topologically(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its `step` in a topological order of its message's calls.

    Each iteration of Kahn's algorithm appends, in input order, the calls with no pending dependency in the message.
    Calls that are in a cycle or depend on one are never appended and sort last. Dependencies on earlier messages are
    already satisfied by turn order.
    """
    call_ids = F.col("calls.id")

    def append_ready_calls(sorted_ids: Column, _: Column) -> Column:
        def is_ready(call: Column) -> Column:
            return ~F.arrays_overlap(
                call["depends_on"], F.array_except(call_ids, sorted_ids)
            ).eqNullSafe(True)

        extended_ids = F.array_union(sorted_ids, F.filter("calls", is_ready)["id"])
        return F.when(F.size(sorted_ids) < F.size("calls"), extended_ids).otherwise(
            sorted_ids
        )

    sort_position = F.array_position("order", F.col("id"))
    return (
        messages.withColumn(
            "order",
            F.aggregate("calls", F.array().cast("array<string>"), append_ready_calls),
        )
        .select(
            "conv_id",
            "message",
            "order",
            call_ids.alias("ids"),
            F.posexplode("calls").alias("position", "written"),
        )
        .select("*", "written.*")
        .select(
            "conv_id",
            F.struct("conv_id", "message").alias("owner"),
            F.struct("message", "position").alias("call"),
            _call_join_key("id").alias("key"),
            F.when(sort_position > 0, sort_position)
            .otherwise(F.size("ids") + 1)
            .alias("step"),
            (sort_position == 0).alias("is_stuck"),
            F.array_except("depends_on", "ids").alias("needs"),
            "written.*",
        )
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the earliest call and the earliest result, if any, for each call id."""
    first_calls = (
        calls.filter(F.col("id").isNotNull())
        .groupBy("key")
        .agg(F.min("call").alias("first_call"))
    )
    first_results = results.groupBy(_call_join_key("tool_call_id").alias("key")).agg(
        F.min(F.struct("message", "text")).alias("first_result")
    )
    return first_calls.hint("shuffle_hash").join(first_results, "key", "left")


def _validate_calls(
    calls: DataFrame, links: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Add each call's validation errors as `problems` and its canonical JSON as `json`."""
    unmet_dependencies = (
        calls.select("conv_id", "owner", "call", F.explode("needs").alias("needed"))
        .withColumn("key", _call_join_key("needed"))
        .join(links, "key", "left")
        .filter(~(F.col("first_call.message") < F.col("call.message")).eqNullSafe(True))
        .select("owner", "call", F.lit(True).alias("is_unmet"))
        .distinct()
    )
    violations = F.array(F.lit("unknown_tool"))
    for name, schema in tool_schemas.items():
        violations = F.when(
            F.col("name") == name, find_violations(F.col("parsed"), schema, name)
        ).otherwise(violations)

    is_first = F.col("call") == F.col("first_call")
    problems = _list_failed_checks(
        missing_id=F.col("id").isNull(),
        repeated_id=~is_first,
        call_without_result=is_first & F.col("first_result").isNull(),
        result_before_call=is_first
        & (F.col("first_result.message.turn") < F.col("call.message.turn")),
        cyclic_dependency=F.col("is_stuck"),
        unmet_dependency=F.col("is_unmet"),
        malformed_arguments=F.col("parsed").isNull(),
    )
    result = F.when(is_first, F.col("first_result.text"))
    fields = F.struct(
        F.col("parsed").alias("arguments"),
        F.when(
            F.size("depends_on") > 0, F.array_sort(F.array_distinct("depends_on"))
        ).alias("depends_on"),
        "id",
        "name",
        F.when(F.col("parsed").isNull(), F.col("arguments")).alias("raw_arguments"),
        F.coalesce(
            F.when(
                result.rlike(_JSON_CONTAINER_PATTERN),
                F.to_json(F.try_parse_json(result)),
            ),
            result,
        ).alias("result"),
    )
    return (
        calls.join(links, "key", "left")
        .join(unmet_dependencies, ["owner", "call"], "left")
        .withColumn("parsed", F.try_parse_json(F.coalesce("arguments", F.lit("{}"))))
        .withColumns(
            {
                "problems": F.concat(problems, violations),
                "json": _to_canonical_json(fields),
            }
        )
    )


def _json_without_calls() -> Column:
    fields = F.struct(
        F.coalesce("text", F.lit("")).alias("content"),
        F.when(F.col("calls").isNull(), F.col("tool_calls")).alias("raw_tool_calls"),
        "role",
        "tool_call_id",
    )
    return _to_canonical_json(fields)


def _to_canonical_json(fields: Column) -> Column:
    """Serialise a struct to JSON, omitting null fields.

    Fields must be passed in alphabetical order. The variant encoding already sorts a variant's keys at every depth.
    """
    return F.to_json(fields, {"ignoreNullFields": "true"})
