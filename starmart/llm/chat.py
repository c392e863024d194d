"""Chat formatting: convert logged turns, including tool calls, into canonical JSON transcripts.

Turns are rows of `conv_id, turn, role, text`. An assistant calls a tool by writing

    <tool_call>{"id": "b", "name": "search", "arguments": {...}, "depends_on": ["a"]}</tool_call>

any number of times in its text, with `depends_on` optional. A result is a turn with role `tool`
whose text is `{"tool_call_id": "b", "content": ...}`. Results may be logged out of order, so they
are joined to their calls by id and sorted topologically: each call follows its dependencies, and
results directly follow the message that made the calls, in call order.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    lit,
    lower,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from starmart.llm.expressions import let, null_to_empty
from starmart.llm.json_schema import collect_flags, violations
from starmart.operators.columns import with_pushdown_barrier
from starmart.operators.joins import join_lookup
from starmart.operators.ordering import with_running_total
from starmart.operators.reshape import union_tables
from starmart.sources.scratch import materialize

ROLES = ("system", "user", "assistant", "tool")
_CALL_TAG = "<tool_call>"
# An unclosed call extends to the end of the text.
_CALL_PATTERN = rf"(?s){_CALL_TAG}(.*?)(?:</tool_call>|\z)"

# Filters a DataFrame to a subset of conversations.
DataFrameTransform = Callable[[DataFrame], DataFrame]


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], *, part_messages: int = 512
) -> DataFrame:
    """Return `conv_id, part, n_messages, n_calls, n_results, problems, transcript` per conversation.

    `tools` maps each tool to the JSON Schema of its arguments. `transcript` is compact JSON of the
    form `{"messages": [...]}` with keys sorted recursively. A new `part` starts after every
    `part_messages` messages, so no row holds an unbounded conversation. `n_results` counts results
    matched to a call. `problems` lists validation errors, which never cause a message to be dropped.

    Turns are ordered by turn number (nulls last), then role, then a hash of the text. Rows that
    match on all four columns are deduplicated. Null text is treated as empty, long text is not
    truncated, and a null role is flagged as `unknown_role`. Null ids form one conversation. If calls
    share an id, results match the first. Other columns are ignored, and empty input returns no rows.
    """
    role = lower(trim("role"))
    sort_keys = [
        col("turn").isNull(),
        col("turn"),
        role,
        xxhash64(null_to_empty("text")),
    ]
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        struct(*(key.alias(f"by{i}") for i, key in enumerate(sort_keys))).alias(
            "place"
        ),
        role.alias("role"),
        null_to_empty("text").alias("text"),
    )
    is_result = col("role").eqNullSafe("tool")
    calls = materialize(
        _with_ordered_calls(turns.filter(col("text").contains(_CALL_TAG)))
        .select("conversation", "place", posexplode("calls").alias("rank", "call"))
        .select(
            "conversation", "place", "rank", "call.id", "call.name", "call.depends_on"
        )
        .distinct()
    )
    first_calls = materialize(
        calls.groupBy("conversation", "id").agg(
            F.min(struct("place", "rank", "name")).alias("owner"),
            count("*").alias("calls"),
        )
    )
    results = materialize(
        _join_calls(_parse_tool_results(turns.filter(is_result)), first_calls)
    )
    link_problems = materialize(_find_call_link_problems(calls, first_calls, results))

    def build_entries(subset: DataFrameTransform) -> DataFrame:
        messages = _build_message_entries(
            _with_ordered_calls(subset(turns.filter(~is_result))), tools
        )
        return union_tables(
            [messages, _build_result_entries(subset(results)), subset(link_problems)]
        )

    return _build_transcripts(_assign_parts(build_entries, turns, part_messages))


def _with_ordered_calls(turns: DataFrame) -> DataFrame:
    """Add the topologically sorted `calls`, and the `cyclic` and `malformed` flags."""

    def parse_call(call: Column) -> Column:
        arguments = try_variant_get(call, "$.arguments", "variant")
        # Many logs store the arguments as a JSON-encoded string.
        decoded = try_parse_json(arguments.try_cast("string"))
        return struct(
            coalesce(decoded, arguments, parse_json(lit("{}"))).alias("arguments"),
            try_variant_get(call, "$.depends_on", "array<string>").alias("depends_on"),
            try_variant_get(call, "$.id", "string").alias("id"),
            try_variant_get(call, "$.name", "string").alias("name"),
        )

    assistant_text = when(col("role") == "assistant", col("text")).otherwise("")
    raw_calls = regexp_extract_all(assistant_text, lit(_CALL_PATTERN))
    parsed_calls = transform(
        raw_calls, lambda text: let(try_parse_json(text), parse_call)
    )
    valid_calls = F.filter(
        "listed", lambda call: call["id"].isNotNull() & call["name"].isNotNull()
    )
    sorted_calls = with_pushdown_barrier(
        with_pushdown_barrier(turns, listed=parsed_calls),
        order=_topological_sort(valid_calls),
    )
    calls = concat("order.placed", "order.waiting")
    return sorted_calls.select(
        *turns.columns,
        calls.alias("calls"),
        (size("order.waiting") > 0).alias("cyclic"),
        (size("listed") > size(calls)).alias("malformed"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm.

    `placed` holds the sorted calls, and `waiting` holds those blocked by a dependency cycle.
    """

    def make_state(ordered: Column, pending: Column, changed: Column) -> Column:
        return struct(
            ordered.alias("placed"), pending.alias("waiting"), changed.alias("moved")
        )

    def append_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(
                call["depends_on"], state["waiting"]["id"]
            ).eqNullSafe(True)

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        blocked = F.filter(state["waiting"], is_blocked)
        next_state = make_state(
            concat(state["placed"], ready), blocked, size(ready) > 0
        )
        return when(state["moved"], next_state).otherwise(state)

    return aggregate(
        calls, make_state(F.slice(calls, 1, 0), calls, lit(True)), append_ready_calls
    )


def _parse_tool_results(turns: DataFrame) -> DataFrame:
    """Parse tool results. A result without a `tool_call_id` keeps its full text as its content."""
    call_id = try_variant_get("parsed", "$.tool_call_id", "string")
    content = when(call_id.isNull(), col("text").cast("variant")).otherwise(
        try_variant_get("parsed", "$.content", "variant")
    )
    return with_pushdown_barrier(turns, parsed=try_parse_json("text")).select(
        "conversation", "place", call_id.alias("id"), to_json(content).alias("content")
    )


def _join_calls(df: DataFrame, first_calls: DataFrame) -> DataFrame:
    """Hash join to the first call with each `id`, spreading a conversation across partitions."""
    return join_lookup(
        df, first_calls, ["conversation", "id"], identity=["place"], by_hash=True
    )


def _build_entries(
    df: DataFrame,
    anchor: Column,
    problems: Column,
    *,
    step: Column | int = 0,
    message: Column | None = None,
    n_calls: Column | int = 0,
) -> DataFrame:
    """Build message or problem-only entries, sorted at offset `step` from the message at `anchor`."""
    sort_key = struct(anchor.alias("anchor"), lit(step).alias("step"), "place")
    return df.select(
        "conversation",
        sort_key.alias("order"),
        (lit(None) if message is None else to_json(message))
        .cast("string")
        .alias("message"),
        lit(n_calls).alias("n_calls"),
        problems.alias("problems"),
    )


def _build_message_entries(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    def validate_call(call: Column) -> Column:
        violations_by_tool = [
            when(call["name"] == name, violations(call["arguments"], schema, name))
            for name, schema in tools.items()
        ]
        return coalesce(*violations_by_tool, array(lit("unknown_tool")))

    has_calls = size("calls") > 0
    text = col("text")
    stripped_text = btrim(regexp_replace(text, _CALL_PATTERN, ""), lit(" \t\r\n"))
    message = struct(
        when(has_calls & ~col("malformed"), stripped_text)
        .otherwise(text)
        .alias("content"),
        "role",
        when(has_calls, col("calls")).alias("tool_calls"),
    )
    message_checks = {
        "unknown_role": ~null_to_empty("role").isin(*ROLES),
        "malformed_call": col("malformed"),
        "dependency_cycle": col("cyclic"),
    }
    problems = concat(
        collect_flags(message_checks), flatten(transform("calls", validate_call))
    )
    return _build_entries(
        messages, col("place"), problems, message=message, n_calls=size("calls")
    )


def _build_result_entries(results: DataFrame) -> DataFrame:
    message = struct(
        parse_json("content").alias("content"),
        "owner.name",
        lit("tool").alias("role"),
        col("id").alias("tool_call_id"),
    )
    return _build_entries(
        results,
        coalesce("owner.place", "place"),
        collect_flags({"orphan_result": col("owner").isNull()}),
        step=coalesce(col("owner.rank") + 1, lit(0)),
        message=message,
    )


def _find_call_link_problems(
    calls: DataFrame, first_calls: DataFrame, results: DataFrame
) -> DataFrame:
    """Check call ids, results and dependencies across turns. Return one entry per failing message."""
    result_counts = results.groupBy("conversation", "id").agg(
        count_distinct("place").alias("answers")
    )
    count_checks = {
        "duplicate_call_id": col("calls") > 1,
        "unanswered_call": col("answers").isNull(),
        "duplicate_result": col("answers") > 1,
    }
    count_problems = first_calls.join(
        result_counts, ["conversation", "id"], "left"
    ).select(
        "conversation",
        "owner.place",
        explode(collect_flags(count_checks)).alias("problem"),
    )
    dependencies = calls.select(
        "conversation", "place", explode("depends_on").alias("id")
    )
    dependency_checks = {
        "unknown_dependency": col("owner").isNull(),
        "later_dependency": col("owner.place") > col("place"),
    }
    dependency_problems = _join_calls(dependencies, first_calls).select(
        "conversation",
        "place",
        explode(collect_flags(dependency_checks)).alias("problem"),
    )
    grouped = count_problems.unionByName(dependency_problems).groupBy(
        "conversation", "place"
    )
    return _build_entries(
        grouped.agg(collect_set("problem").alias("found")), col("place"), col("found")
    )


def _assign_parts(
    build_entries: Callable[[DataFrameTransform], DataFrame],
    turns: DataFrame,
    part_messages: int,
) -> DataFrame:
    """Assign a `part` to each entry. Long conversations are numbered in parallel, by range."""
    turn_counts = turns.groupBy("conversation").agg(count("*").alias("_rows"))
    long_convs = materialize(turn_counts.filter(col("_rows") > part_messages))
    if long_convs.isEmpty():
        return build_entries(lambda df: df).withColumn("part", lit(0))

    def join_convs(
        df: DataFrame, lookup: DataFrame = long_convs, how: str = "left"
    ) -> DataFrame:
        id_cols = [name for name in ("place", "order") if name in df.columns]
        return join_lookup(
            df, lookup, ["conversation"], how, census=long_convs, identity=id_cols
        )

    # A problem-only entry has the same sort key as its message, so both get the same number.
    long_entries = materialize(
        build_entries(partial(join_convs, how="left_semi")).distinct()
    )
    has_message = col("message").isNotNull().cast("int")
    numbered = with_running_total(
        long_entries, ["conversation", "order"], has_message, "n"
    )
    offsets = materialize(
        numbered.groupBy("conversation").agg(F.min("n").alias("first"))
    )
    part = expr(f"int((n - first) DIV {part_messages})")
    multi_part = join_convs(numbered, offsets).select(
        *long_entries.columns, part.alias("part")
    )
    single_part = build_entries(partial(join_convs, how="left_anti")).withColumn(
        "part", lit(0)
    )
    return single_part.unionByName(multi_part)


def _build_transcripts(entries: DataFrame) -> DataFrame:
    entry = struct("order", "message", "n_calls", "problems")
    parts = entries.groupBy("conversation", "part").agg(
        sort_array(collect_set(entry)).alias("entries")
    )
    messages = array_compact("entries.message")
    return parts.select(
        "conversation.conv_id",
        "part",
        size(messages).alias("n_messages"),
        aggregate("entries.n_calls", lit(0), lambda acc, x: acc + x).alias("n_calls"),
        size(F.filter("entries.order.step", lambda step: step > 0)).alias("n_results"),
        sort_array(array_distinct(flatten("entries.problems"))).alias("problems"),
        concat(lit('{"messages":['), concat_ws(",", messages), lit("]}")).alias(
            "transcript"
        ),
    )
