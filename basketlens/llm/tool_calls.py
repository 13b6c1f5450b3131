"""Tool calls in chat transcripts, linked with their results and checked.

Calls and results meet by identifier.  A call may say which earlier call it
builds on; calls are put in an order in which each follows what it builds on.
Arguments are checked against the tools' parameters, and every linked call
becomes one line of canonical JSON: sorted keys, no blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.workspace import materialize

_CALL = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``level`` of every call (conv_id, call_id, after_id): how many calls come before it.

    A call that follows nothing known has level 0; one in or behind a circle has
    none.  Each round doubles the distance that links reach, so a chain of n
    calls takes about log2(n) rounds.
    """
    known = calls.select(*_CALL).distinct()
    after = calls.where("after_id is not null").groupBy(*_CALL).agg(F.min("after_id").alias("to"))
    after = after.join(known.withColumnRenamed("call_id", "to"), ["conv_id", "to"], "left_semi")
    links = materialize(after.select(*_CALL, "to", F.lit(1).cast("long").alias("level")), "call-links")
    open_before = None
    while True:
        next_ = links.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("_to"), F.col("level").alias("_level"))
        still_open = links.where("to is not null").join(next_, ["conv_id", "to"], "left")
        links = materialize(
            still_open.select(*_CALL, F.col("_to").alias("to"), (F.col("level") + F.coalesce("_level", F.lit(0))).alias("level"))
            .unionByName(links.where("to is null")),
            "call-links",
        )
        open_now = links.where("to is not null").count()
        if open_now in (0, open_before):
            break
        open_before = open_now
    return known.join(links, _CALL, "left").select(
        *_CALL, F.when(F.col("to").isNull(), F.coalesce("level", F.lit(0))).alias("level")
    )


def argument_problems(arguments, parameters):
    """Problems of parsed ``arguments`` with ``parameters``, an array of
    (parameter, type, required) or null for an unknown tool.

    Types are those of JSON: string, integer, number, boolean, array, object."""
    given = F.try_variant_get(arguments, "$", "map<string, variant>")
    types = F.transform_values(given, lambda _, v: F.lower(F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)))
    json_type = lambda t: (
        F.when(t == "bigint", "integer").when(t.isin("double", "decimal", "float"), "number").otherwise(t)
    )
    fits = lambda p: F.coalesce(
        (json_type(types[p["parameter"]]) == p["type"])
        | ((p["type"] == "number") & (json_type(types[p["parameter"]]) == "integer")),
        F.lit(False),
    )
    has = lambda p: F.coalesce(F.map_contains_key(given, p["parameter"]), F.lit(False))
    name = lambda text: lambda p: F.concat(F.lit(text), p["parameter"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~has(p)), name("missing "))
    wrong = F.transform(F.filter(parameters, lambda p: has(p) & ~fits(p)), name("wrong type "))
    declared = F.transform(parameters, lambda p: p["parameter"])
    extra = F.transform(F.array_except(F.map_keys(given), declared), lambda k: F.concat(F.lit("unknown "), k))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(F.array_sort(F.concat(missing, wrong, extra)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for every call, and one for every result that belongs to none.

    ``calls``: conv_id, turn, call_id, after_id, name, arguments (JSON text).
    ``results``: conv_id, turn, call_id, content.  ``tools``: name, parameter,
    type, required; a tool without parameters has one row with a null parameter.

    Returns conv_id, call_id, turn, ``level`` (sorting a conversation by level,
    turn and call_id puts every call behind what it builds on), ``problems`` and
    ``message``.  A call takes the first result at or after its turn.  Of calls
    that share an identifier the first takes the result and the others are
    marked; equal rows are treated alike.  A call without an identifier can't be
    linked.  Nothing is dropped.
    """
    first_call = calls.groupBy(*_CALL).agg(F.min("turn").alias("first_turn"))
    timed = results.join(first_call, _CALL, "left")
    answers = timed.where("turn >= first_turn").groupBy(*_CALL).agg(
        F.min(F.struct("turn", "content")).alias("answer"), F.count("*").alias("answers")
    )
    parameters = tools.groupBy("name").agg(
        F.array_sort(
            F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required")))
        ).alias("parameters")
    )
    parsed = F.try_parse_json("arguments")
    first = F.col("turn").eqNullSafe(F.col("first_turn"))
    answer = F.when(first, F.col("answer.content"))
    mark = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    problems = F.concat(
        mark(F.col("call_id").isNull(), "no identifier"),
        mark(F.col("first_turn").isNotNull() & ~first, "identifier used before"),
        mark(F.col("level").isNull() & F.col("first_turn").isNotNull(), "circular order"),
        mark(F.col("answer").isNull(), "no result"),
        mark(F.col("answers") > 1, "several results"),
        argument_problems(F.col("parsed"), F.col("parameters")),
    )
    message = F.to_json(
        F.struct(
            F.coalesce("parsed", F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"),
            F.col("call_id").alias("id"),
            "name",
            answer.alias("result"),
        )
    )
    linked = (
        calls.withColumn("parsed", parsed)
        .join(first_call, _CALL, "left")
        .join(answers, _CALL, "left")
        .join(call_levels(calls), _CALL, "left")
        .join(parameters, "name", "left")
        .select(*_CALL, "turn", "level", problems.alias("problems"), message.alias("message"))
    )
    orphans = timed.where("first_turn is null or turn < first_turn or turn is null").select(
        *_CALL,
        "turn",
        F.lit(None).cast("long").alias("level"),
        F.array(F.when(F.col("first_turn").isNull(), "result without call").otherwise("result before call")).alias("problems"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"))).alias("message"),
    )
    return linked.unionByName(orphans)
