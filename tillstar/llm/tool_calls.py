"""Convert logged conversations with tool calls into ordered, validated, canonical JSON.

A turn with the role ``tool_call`` holds ``{"id", "name", "arguments", "depends_on"}`` as JSON, and
one with the role ``tool`` holds ``{"call_id", "content"}``. Any other turn is plain text. Logs from
parallel agents are often out of order, so calls and results are joined on the call id and sorted
topologically. No step collects a whole conversation.

Linking and ordering use only metadata, without turn text or result content. Those payloads are
never staged, and are shuffled once, for the join with their final positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillstar.llm.corpus import workspace
from tillstar.llm.json_schema import schema_violations
from tillstar.operators.joins import join_spread
from tillstar.operators.ranking import number_in_order
from tillstar.operators.staging import release, restage, stage, stage_with_metrics

CALL, RESULT = "tool_call", "tool"

_LAST_TURN = 2**63 - 1


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each turn as a JSON ``message`` with sorted keys, and its zero-based ``position``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; the first three are also returned,
    along with ``call_id``. ``tools`` has a ``name`` and the JSON Schema of its ``parameters``. If a
    name has several rows, the maximum ``parameters`` value is used.

    Message order is preserved, except that a call moves after its dependencies and a result moves
    directly after its call. Invalid messages are retained, with their errors in ``problems``:
    ``malformed``, ``duplicate_call``, ``duplicate_result``, ``missing_result``, ``orphan_result``,
    ``unknown_tool``, ``unknown_dependency``, ``cyclic_dependency`` (on the call where the cycle
    was broken), or one of ``json_schema.schema_violations``.

    Identical rows are deduplicated. Ties on ``turn`` are broken by a content hash, and null turns
    sort last. A null role or text is omitted from the JSON, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input returns no rows.
    ``turns`` is read twice and must be deterministic.
    """
    messages = _parse_turns(turns)
    with workspace(turns.sparkSession) as retain:
        metadata = stage(messages.drop("turn", "text", "content").distinct(), "outline")
        is_linkable = col("call_id").isNotNull()
        linkable = metadata.where(is_linkable).withColumn(
            "link", struct("conv_id", "call_id")
        )
        schemas = tools.groupBy("name").agg(F.max("parameters").alias("parameters"))
        schemas = stage(schemas.withColumn("is_known", lit(True)), "tools")
        joined = join_spread(
            linkable, _match_calls_to_results(linkable), "link", "place"
        )
        joined = join_spread(joined, schemas, "name", "place", probe=linkable)
        joined = joined.unionByName(
            metadata.where(~is_linkable), allowMissingColumns=True
        )

        is_call, is_result = (col("place") == col(name) for name in ("call", "result"))
        uses_call_slot = (is_call | is_result) & col("call").isNotNull()
        with_slots = joined.select(
            "conv_id",
            when(uses_call_slot, col("slot"))
            .otherwise(_initial_slot("place"))
            .alias("slot"),
            when(uses_call_slot, struct("call", col("role") == RESULT)).alias(
                "within_slot"
            ),
            "place",
            _validation_errors().alias("problems"),
        )
        positions = retain(_assign_positions(stage(with_slots, "outline")))

    join_key = struct("conv_id", "place").alias("key")
    serialized = messages.select(
        join_key, "turn", "role", "call_id", _canonical_json().alias("message")
    )
    return (
        serialized.dropDuplicates(["key"])
        .join(positions.select(join_key, "position", "problems"), "key")
        .select(
            "key.conv_id", "position", "turn", "role", "call_id", "problems", "message"
        )
    )


def conversation_json(
    messages: DataFrame, *, messages_per_part: int = 256
) -> DataFrame:
    """Aggregate linked messages into JSON arrays of at most ``messages_per_part`` messages.

    Returns one row per conversation part: ``conv_id``, ``part`` (zero-based), ``messages``,
    ``n_messages``, ``n_calls`` and ``n_faulty``.
    """
    sorted_messages = sort_array(collect_list(struct("position", "message")))["message"]
    part = floor(col("position") / messages_per_part).alias("part")
    return messages.groupBy("conv_id", part).agg(
        concat(lit("["), array_join(sorted_messages, ","), lit("]")).alias("messages"),
        count("*").alias("n_messages"),
        count_if(col("role") == CALL).alias("n_calls"),
        count_if(size("problems") > 0).alias("n_faulty"),
    )


def _parse_turns(turns: DataFrame) -> DataFrame:
    """Parse each turn's JSON fields and add ``place``, a sort key shared only by its duplicates."""
    role, body = col("role"), col("body")

    def get_field(expected_role: str, name: str, data_type: str) -> Column:
        return when(
            role == expected_role, try_variant_get(body, f"$.{name}", data_type)
        )

    turn = coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn")
    tiebreaker = xxhash64(isnull("turn"), isnull("role"), "role", "text").alias("tie")
    call_id = coalesce(
        get_field(CALL, "id", "string"), get_field(RESULT, "call_id", "string")
    )
    dependencies = array_distinct(
        array_compact(get_field(CALL, "depends_on", "array<string>"))
    )
    return (
        turns.select("conv_id", "turn", "role", "text")
        .withColumn("body", when(role.isin(CALL, RESULT), try_parse_json("text")))
        .withColumn("call_id", call_id)
        .select(
            "conv_id",
            "turn",
            "role",
            "call_id",
            struct(turn, tiebreaker).alias("place"),
            when(isnull("call_id"), col("text")).alias("text"),
            get_field(CALL, "name", "string").alias("name"),
            # Reading as a string yields JSON for both objects and JSON-encoded strings.
            coalesce(get_field(CALL, "arguments", "string"), lit("{}")).alias(
                "arguments"
            ),
            sort_array(dependencies).alias("depends_on"),
            to_json(get_field(RESULT, "content", "variant")).alias("content"),
        )
    )


def _match_calls_to_results(linkable: DataFrame) -> DataFrame:
    """Return each call id's ``slot`` and the sort keys of its first ``call`` and ``result``."""
    calls = linkable.where(col("role") == CALL).groupBy("link")
    calls = calls.agg(
        F.min("place").alias("call"), min_by("depends_on", "place").alias("needs")
    )
    results = linkable.where(col("role") == RESULT).groupBy("link")
    results = results.agg(F.min("place").alias("result"))
    ordered_calls = _assign_topological_slots(stage(calls, "calls"))
    return stage(
        ordered_calls.join(results.hint("shuffle_hash"), "link", "full"), "links"
    )


def _initial_slot(sort_column: str) -> Column:
    return struct(col(sort_column).alias("place"), lit(0).alias("step"))


def _assign_topological_slots(calls: DataFrame) -> DataFrame:
    """Assign each call the earliest ``slot`` that follows the slots of all its dependencies.

    Each iteration moves every out-of-order call one step past its latest dependency. The iteration
    count therefore depends on the longest chain of such calls, and an ordered log needs only one.
    To break cycles, a call records the ``chain`` that moved it and is never moved by a chain that
    already contains it.
    """
    dependency_key = struct("link.conv_id", "call_id").alias("needed")
    edges = calls.select("link", explode("needs").alias("call_id")).select(
        "link", dependency_key
    )
    chain = array("link.call_id").alias("chain")
    slots = stage(
        calls.select("link", "call", _initial_slot("call").alias("slot"), chain),
        "slots",
    )
    is_cycle = array_contains("earlier.chain", col("link.call_id"))
    while True:
        dependency_slots = slots.selectExpr(
            "link AS needed", "struct(slot, chain) AS earlier"
        )
        unmet_edges = (
            join_spread(edges, dependency_slots, "needed", "link")
            .join(slots, "link")
            .where("earlier IS NULL OR earlier.slot >= slot")
            .select("link", "earlier")
        )
        unmet_edges, (out_of_order_count,) = stage_with_metrics(
            unmet_edges, "unmet", count_if(~is_cycle)
        )
        if not out_of_order_count:
            break
        latest_dependencies = (
            unmet_edges.where(~is_cycle)
            .groupBy("link")
            .agg(F.max("earlier").alias("earlier"))
        )
        next_slot = col("earlier.slot").withField("step", col("earlier.slot.step") + 1)
        updated_slots = slots.join(latest_dependencies, "link", "left").select(
            "link",
            "call",
            coalesce(next_slot, "slot").alias("slot"),
            coalesce(concat("earlier.chain", array("link.call_id")), "chain").alias(
                "chain"
            ),
        )
        slots = restage(slots, updated_slots, "slots")
        release(unmet_edges)

    dependency_errors = unmet_edges.groupBy("link").agg(
        bool_or(isnull("earlier")).alias("unknown_dependency"),
        bool_or(is_cycle).alias("cyclic_dependency"),
    )
    return slots.drop("chain").join(dependency_errors, "link", "left")


def _validation_errors() -> Column:
    has_id = col("call_id").isNotNull()
    is_call, is_result = (has_id & (col("role") == role) for role in (CALL, RESULT))
    is_first_call = col("place") == col("call")
    checks = {
        "malformed": ~has_id & col("role").isin(CALL, RESULT),
        "duplicate_call": is_call & ~is_first_call,
        "duplicate_result": is_result & (col("place") != col("result")),
        "missing_result": is_first_call & isnull("result"),
        "orphan_result": is_result & isnull("call"),
        "unknown_tool": is_call & isnull("is_known"),
        "unknown_dependency": is_first_call & col("unknown_dependency"),
        "cyclic_dependency": is_first_call & col("cyclic_dependency"),
    }
    violations = when(
        is_call, schema_violations(_parse_arguments(), try_parse_json("parameters"))
    )
    errors = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return concat(errors, coalesce(violations, array()))


def _parse_arguments() -> Column:
    """Parse the arguments as a VARIANT, keeping invalid JSON as a string."""
    return coalesce(try_parse_json("arguments"), col("arguments").cast("variant"))


def _canonical_json() -> Column:
    """Serialize a message as JSON with sorted keys.

    Struct fields are listed alphabetically here, and a VARIANT keeps its keys sorted.
    """
    call_id = col("call_id").alias("id")
    call = struct(_parse_arguments().alias("arguments"), "depends_on", call_id, "name")
    call_message = struct(
        lit("assistant").alias("role"), array(call).alias("tool_calls")
    )
    result_message = expr(
        "struct(try_parse_json(content) AS content, role, call_id AS tool_call_id)"
    )
    return (
        when(isnull("call_id"), to_json(expr("struct(text AS content, role)")))
        .when(col("role") == CALL, to_json(call_message))
        .otherwise(to_json(result_message))
    )


def _assign_positions(messages: DataFrame) -> DataFrame:
    """Assign global row numbers in sort order, then subtract each conversation's first number."""
    numbered = number_in_order(
        messages, ["conv_id", "slot", "within_slot"], "number"
    ).rows
    numbered = numbered.withColumn("conversation", struct("conv_id"))
    offsets = numbered.groupBy("conversation").agg(F.min("number").alias("first"))
    return join_spread(
        numbered, stage(offsets, "firsts"), "conversation", "number"
    ).selectExpr("conv_id", "place", "number - first AS position", "problems")
