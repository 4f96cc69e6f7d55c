"""Chat formatting for tool use: calls linked to their results, ordered, validated and serialised.

Everything is a built-in function. No step gathers a conversation: calls and results meet by a hash
join on their identifier, and places are counted in blocks of turns.

A call may depend on calls of earlier messages, which the order of turns already respects, and on calls
of its own message. Only those need sorting, and they share a row. They are sent in waves: each wave
holds the calls whose dependencies have all been answered, and is followed by its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.sql import exprs, comma_join
from sunledger.llm import json_schema
from sunledger.llm.rows import numbered
from sunledger.operators.skew import skew_aware_join, salted_join
from sunledger.workspace import materialize, stage_table

CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_SCHEMA}, tool_call_id string"
TURN_BLOCK = 64

_MAX_TURN = 2**63 - 1
_CALL_KEY = ["conversation", "call_id"]

# Each call's longest chain of dependencies within its message, relaxed once per call. A chain as
# long as the number of calls must run through a cycle.
_DEPENDENCY_LEVELS_SQL = """aggregate(
    needs,
    array_repeat(0, size(needs)),
    (waves, pass) -> transform(needs, own -> coalesce(array_max(transform(own, at -> waves[at])) + 1, 0)))"""
_DEPENDENCY_INDEXES_SQL = """transform(calls, call -> filter(
    transform(coalesce(call.depends_on, array()), id -> int(array_position(calls.id, id)) - 1), at -> at >= 0))"""


def _faults_sql(conditions: dict[str, str]) -> str:
    cases = comma_join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({cases}))"


def _explode_events(messages: DataFrame) -> DataFrame:
    """A row for each distinct message and each of its calls, with the ``place`` where it was logged."""
    distinct = messages.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS text",
        f"coalesce(CAST(tool_calls AS {CALLS_SCHEMA}), array()) AS calls",
        "string(tool_call_id) AS answers",
    ).distinct()
    planned = distinct.selectExpr(
        "*",
        f"{_DEPENDENCY_INDEXES_SQL} AS needs",
        "xxhash64(to_json(struct(*))) AS tie",
    )
    unrolled = planned.selectExpr("*", f"{_DEPENDENCY_LEVELS_SQL} AS waves").selectExpr(
        "*", "explode(sequence(-1, size(calls) - 1)) AS at"
    )
    return unrolled.selectExpr(
        "conversation",
        "turn",
        "role",
        "CASE WHEN at >= 0 THEN 'call' WHEN role = 'tool' OR answers IS NOT NULL THEN 'result'"
        " ELSE 'message' END AS kind",
        "IF(at < 0, text, NULL) AS text",
        "IF(at < 0, answers, calls[at].id) AS call_id",
        "get(calls, at).name AS tool",
        "get(calls, at).arguments AS arguments",
        "array_sort(array_distinct(array_compact(get(calls, at).depends_on))) AS depends_on",
        "get(waves, at) >= size(calls) AS in_cycle",
        f"struct(coalesce(turn, {_MAX_TURN}) AS turn, tie, coalesce(get(waves, at), -1) AS wave,"
        " false AS is_result, at) AS place",
    )


def _validate_calls(events: DataFrame, tools: DataFrame) -> DataFrame:
    """Add the ``faults`` that a call shows by itself, and its ``canonical`` arguments."""
    schemas = tools.groupBy(F.col("name").alias("tool")).agg(
        F.min("parameters").alias("parameters")
    )
    schemas = schemas.fillna("{}", ["parameters"]).selectExpr(
        "tool",
        "true AS is_known",
        f"{json_schema.compile_schema('parameters')} AS rules",
    )
    ruled = skew_aware_join(
        events, stage_table(schemas), ["tool"], "left", ["conversation", "place"]
    )
    parsed = ruled.selectExpr("*", f"{json_schema.parse('arguments')} AS value")
    faults = _faults_sql(
        {
            "unknown_tool": "kind = 'call' AND is_known IS NULL",
            "malformed_schema": "is_known AND rules IS NULL",
            "malformed_arguments": "kind = 'call' AND value IS NULL",
            "dependency_cycle": "in_cycle",
        }
    )
    violations = json_schema.find_violations("value", "rules")
    return parsed.selectExpr(
        *(name for name in events.columns if name not in ("arguments", "in_cycle")),
        "to_json(value) AS canonical",
        "IF(value IS NULL, arguments, NULL) AS raw_arguments",
        f"{faults} || IF(value IS NULL OR rules IS NULL, array(), {violations}) AS faults",
    )


def _first_events_by_call_id(events: DataFrame) -> DataFrame:
    """The first call and the first result that bear each identifier."""
    return (
        events.where("call_id IS NOT NULL")
        .groupBy(_CALL_KEY)
        .agg(
            *exprs(
                "min(struct(place, tool)) FILTER (WHERE kind = 'call') AS first_call",
                "min(place) FILTER (WHERE kind = 'result') AS first_result",
                "count(*) AS n_rows",
            )
        )
    )


def _with_unmet_dependencies(identifiers: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``unmet_at``, the first call of each identifier that needs one made later or never."""
    needs = events.selectExpr(
        "conversation", "call_id AS own_id", "place", "explode(depends_on) AS call_id"
    )
    met = salted_join(needs, identifiers, _CALL_KEY, "left", ["place"], hashed=True)
    later = "(first_call.place.turn, first_call.place.tie) > (place.turn, place.tie)"
    unmet = met.where(f"first_call IS NULL OR {later}").groupBy(
        "conversation", F.col("own_id").alias("call_id")
    )
    return identifiers.join(
        unmet.agg(F.min("place").alias("unmet_at")), _CALL_KEY, "left"
    )


def _link_results_to_calls(events: DataFrame) -> DataFrame:
    """Move each result to its call, and add the faults that only the links reveal."""
    identifiers = materialize(_first_events_by_call_id(events))
    named = events.where("call_id IS NOT NULL")
    known = _with_unmet_dependencies(identifiers, events)
    met = salted_join(
        named, known, _CALL_KEY, "inner", ["place"], counts=identifiers, hashed=True
    )
    met = met.unionByName(events.where("call_id IS NULL"), allowMissingColumns=True)
    faults = _faults_sql(
        {
            "duplicate_call": "kind = 'call' AND place != first_call.place",
            "missing_result": "kind = 'call' AND first_result IS NULL",
            "unmet_dependency": "place = unmet_at",
            "orphan_result": "kind = 'result' AND first_call IS NULL",
            "duplicate_result": "kind = 'result' AND place != first_result",
        }
    )
    answers_call = F.expr("kind = 'result' AND first_call IS NOT NULL")
    after_call = F.col("first_call.place").withField("is_result", F.lit(True))
    return met.withColumns(
        {
            "faults": F.expr(f"{faults} || faults"),
            "tool": F.when(answers_call, F.col("first_call.tool")).otherwise(
                F.col("tool")
            ),
            "slot": F.when(answers_call, after_call).otherwise(F.col("place")),
        }
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Turn ``MESSAGES`` into ordered events, given tools (name, parameters as a JSON Schema).

    Each row has conv_id, position (gapless from 0), turn, kind (message, call or result), call_id,
    tool, faults and json. A call stands after the results it depends on, and a result after its call,
    wherever it was logged. The JSON has sorted keys at every depth, no spaces and no null fields, so
    equal events give equal text. ``faults`` lists what makes an event unfit for training: a
    duplicate_call or duplicate_result (any but the first with its identifier), missing_result,
    orphan_result, unmet_dependency, dependency_cycle, unknown_tool, malformed_schema,
    malformed_arguments (kept as ``raw_arguments``), and the violations of the schema.

    A null conv_id is one conversation, null turns come last, and messages of one turn are ordered by
    a hash of their content. A null identifier links to nothing. A tool without parameters accepts any
    arguments; of two with one name the lesser schema text counts. Texts stay whole, empty or
    long. Repeated rows count once, other columns are ignored, and no messages give no events.
    """
    events = materialize(_validate_calls(_explode_events(messages), tools))
    fields = (
        "struct(text AS content, nullif(depends_on, array()) AS depends_on,"
        " call_id AS id, tool AS name, raw_arguments, role, kind AS type)"
    )
    # The arguments sort first and are canonical already, so they go in front as they are.
    opening = """coalesce('{"arguments":' || canonical || ',', '{')"""
    rest = f"substr(to_json({fields}, map('ignoreNullFields', 'true')), 2)"
    rendered = _link_results_to_calls(events).withColumn(
        "json", F.expr(f"{opening} || {rest}")
    )
    ordered = numbered(
        rendered,
        ["conversation"],
        f"slot.turn DIV {TURN_BLOCK}",
        "slot, place",
        "position",
    )
    return ordered.select(
        "conversation.conv_id",
        "position",
        "turn",
        "kind",
        "call_id",
        "tool",
        "faults",
        "json",
    )
