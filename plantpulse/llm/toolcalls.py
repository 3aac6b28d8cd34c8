"""Link tool calls in chats to their results, order, check and serialise them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.common import stored

KEY = ["conv_id", "call_id"]
# JSON schema types and how Spark names the kinds of a parsed value.
KINDS = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """Topological level of each of ``calls`` (conv_id, call_id, needs), as (conv_id, call_id, level).

    Calls that need no other have level 0, others one more than the highest level
    they need. Needs that name no call of the conversation don't count. Calls in a
    circle, or behind one, are left out.
    """
    needs = calls.select(*KEY, F.explode_outer("needs").alias("need")).where("need is not null")
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    waiting = stored(needs.join(known, ["conv_id", "need"], "left_semi").distinct(), "waiting_calls")
    ready = stored(calls.select(*KEY).join(waiting, KEY, "left_anti").withColumn("level", F.lit(0)), "ready_calls")
    levels, number = ready, 0
    while not ready.isEmpty():
        number += 1
        done = ready.select("conv_id", F.col("call_id").alias("need"))
        left = stored(waiting.join(done, ["conv_id", "need"], "left_anti"), "waiting_calls")
        ready = stored(waiting.select(*KEY).distinct().join(left, KEY, "left_anti").withColumn("level", F.lit(number)), "ready_calls")
        levels, waiting = levels.unionByName(ready), left
    return levels


def argument_problems(tool: Column, arguments: Column, tools: Mapping[str, Mapping[str, str]]) -> Column:
    """What is wrong with ``arguments`` (a parsed value) of a call of ``tool``, as an array of messages.

    ``tools`` maps a tool's name to its parameters and their JSON types; a type
    that ends in ``?`` is optional.
    """
    given = arguments.try_cast("map<string,variant>")
    found = F.when(~F.coalesce(tool.isin(*tools), F.lit(False)), F.array(F.lit("unknown tool")))
    found = found.when(given.isNull(), F.array(F.lit("arguments are not an object")))
    for name, parameters in tools.items():
        checks = [F.transform(F.array_except(F.map_keys(given), F.array(*map(F.lit, parameters)).cast("array<string>")), lambda p: F.concat(F.lit("unknown "), p))]
        for parameter, kind in parameters.items():
            value = F.try_element_at(given, F.lit(parameter))
            absent = F.lit(None).cast("string") if kind.endswith("?") else F.lit(f"missing {parameter}")
            fits = F.schema_of_variant(value).rlike(f"^(?:{KINDS[kind.rstrip('?')]})$")
            checks.append(F.array(F.when(value.isNull(), absent).when(~fits, F.lit(f"{parameter} is not {kind.rstrip('?')}"))))
        found = found.when(tool == name, F.array_compact(F.concat(*checks)))
    return found


def _after_calls(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Add to ``rows`` (conv_id, call_id, turn, before, ...) the last call of their id so far, as ``head``.

    Of calls in one turn the first is named. With ``before``, only calls of earlier
    turns count. A row without a turn comes after all calls.
    """
    marks = calls.where("place = 1").select(*KEY, "turn", "head", F.lit(1).alias("rank"))
    rows = rows.withColumn("rank", F.when(F.col("before"), 0).otherwise(2)).drop("before")
    late = F.when(F.col("rank") != 1, F.col("turn").isNull()).otherwise(False)
    so_far = Window.partitionBy(*KEY).orderBy(late, "turn", "rank")
    met = rows.unionByName(marks, allowMissingColumns=True).withColumn("head", F.last("head", True).over(so_far))
    return met.where("rank != 1").drop("rank")


def _numbered_needs(calls: DataFrame) -> DataFrame:
    """``calls`` for :func:`call_levels`: ids and needs carry the number of the call that they mean."""
    own = F.struct("call_id", F.col("number").alias("number"))
    needs = calls.select("conv_id", own.alias("own"), "turn", F.explode("needs").alias("call_id")).where("call_id is not null")
    # A call that needs its own id means an earlier call, if there is one.
    found = _after_calls(needs.withColumn("before", F.col("call_id") == F.col("own.call_id")).withColumn("head", F.lit(None).cast("int")), calls)
    # Without an earlier call, the first later one is meant.
    meant = F.struct("call_id", F.coalesce("head", F.lit(1)).alias("number"))
    needs = found.groupBy("conv_id", F.col("own").alias("call_id")).agg(F.collect_set(meant).alias("needs"))
    return calls.select("conv_id", own.alias("call_id")).join(needs, KEY, "left")


def link_calls(calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Join ``calls`` (conv_id, turn, call_id, tool, arguments, needs) with ``results`` (conv_id, turn, call_id, content).

    Returns one row per call, and one per result that belongs to none: conv_id,
    call_id, level (see :func:`call_levels`), turn, problems and record, the exchange
    as canonical JSON: keys sorted at every depth and no spaces. Sorting a
    conversation by level, turn and call_id puts every call after those it needs.

    An id may be used again in a later turn: a call is linked to the result that
    follows it, in its own turn or before the id's next call, and a need means the
    last call of that id so far. Further calls of an id in one turn, and further
    results before its next call, are reported as a repeated id. So are a call
    without result, a result without call, a call in a circle, and rows without
    conversation or call id, which are linked with nothing.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    in_order = ["tool", "arguments", "needs"]
    number = F.row_number().over(Window.partitionBy(*KEY).orderBy("turn", *in_order))
    place = F.row_number().over(Window.partitionBy(*KEY, "turn").orderBy(*in_order))
    # head is the number of the first call of the id in the same turn.
    placed = calls.where(named).select(*KEY, "turn", *in_order, number.alias("number"), place.alias("place"))
    known = stored(placed.withColumn("head", F.col("number") - F.col("place") + 1), "calls")
    answers = results.where(named).select(*KEY, "turn", "content", F.lit(False).alias("before"), F.lit(None).cast("int").alias("head"))
    answers = _after_calls(answers, known).withColumn("head", F.coalesce("head", F.lit(0)))
    place = F.row_number().over(Window.partitionBy(*KEY, "head").orderBy(F.col("turn").asc_nulls_last(), "content"))
    answers = answers.select(*KEY, "head", place.alias("place"), F.struct("turn", "content").alias("answer"))
    levels = call_levels(_numbered_needs(known)).select("conv_id", "call_id.*", "level")
    linked = known.withColumn("called", F.lit(True)).join(answers, [*KEY, "head", "place"], "full").join(levels, [*KEY, "number"], "left")
    nameless = calls.where(~named).select(*KEY, "turn", "tool", "arguments", F.lit(True).alias("called")).unionByName(
        results.where(~named).select(*KEY, F.struct("turn", "content").alias("answer")), allowMissingColumns=True
    )
    linked = linked.drop("needs", "number", "head").unionByName(nameless, allowMissingColumns=True)
    linked = linked.withColumn("arguments", F.try_parse_json("arguments"))
    problem = lambda wrong, text: F.when(wrong, F.lit(text))
    orphan = F.col("called").isNull()
    problems = F.array_compact(F.array(
        problem(~named, "no id"), problem(F.col("place") > 1, "repeated id"),
        problem(orphan, "result without call"), problem(F.col("answer").isNull(), "call without result"),
        problem(named & ~orphan & F.col("level").isNull(), "needs itself"),
    ))
    wrong = F.when(orphan, F.array().cast("array<string>")).otherwise(argument_problems(F.col("tool"), F.col("arguments"), tools))
    record = F.to_json(F.struct("arguments", "call_id", F.col("answer.content").alias("result"), "tool"))
    return linked.select(
        *KEY, "level", F.coalesce("turn", "answer.turn").alias("turn"), F.concat(problems, wrong).alias("problems"), record.alias("record")
    )
