"""Tool calls of conversations, linked with their results and written as canonical JSON.

Messages are rows of conv_id, turn, role and text. An assistant's message may be JSON like
``{"tool_calls": [{"id": "c1", "name": "search", "arguments": {...}, "after": "c0"}]}``, where
the optional `after` names the call whose result this one builds on. A message of
role `tool` is ``{"tool_call_id": "c1", "content": ...}``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import saved

#: What the type of a JSON value must look like for a type named in a schema.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call: conv_id, turn, nth, call_id, name, step, status, result_turn, json.

    `schemas` maps a tool's name to ``{"properties": {name: type}, "required": [names]}``;
    arguments that it doesn't list are refused.

    `step` is 0 for calls that build on no other and one more than that of the call they
    build on otherwise; by (step, turn, nth) every call comes after those it needs.
    `status` is the first that applies of: `repeated id`, `unknown tool`, `invalid arguments`,
    `missing dependency`, `circular` (`step` is null), `no result`, `ok`. `json` has the call and
    its result with sorted keys and without white space.

    Of calls with the same id in a conversation the first counts, of results the last.
    Messages that are null or not of this form are plain talk and give no row, nor do
    calls without an id. Other columns are ignored.
    """
    value = F.try_parse_json("text")
    rows = messages.select("conv_id", "turn", "role", value.alias("value")).where("value is not null")
    calls = rows.where("role = 'assistant'").select("conv_id", "turn", F.posexplode(F.try_variant_get("value", "$.tool_calls", "array<variant>")).alias("nth", "call"))
    text = lambda path: F.try_variant_get("call", path, "string")
    calls = calls.select("conv_id", "turn", "nth", text("$.id").alias("call_id"), text("$.name").alias("name"), text("$.after").alias("after"), F.try_variant_get("call", "$.arguments", "variant").alias("arguments"))
    calls = calls.where("call_id is not null").withColumn("problem", _problem(schemas))

    results = rows.where("role = 'tool'").select("conv_id", "turn", F.try_variant_get("value", "$.tool_call_id", "string").alias("call_id"), F.to_json(F.try_variant_get("value", "$.content", "variant")).alias("content"))
    results = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(F.max(F.struct("turn", "content")).alias("result"))

    first = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "nth", "after")).alias("first"))
    steps = _steps(first.select("conv_id", "call_id", "first.after"))
    linked = calls.join(first.select("conv_id", "call_id", "first"), ["conv_id", "call_id"]).join(steps, ["conv_id", "call_id"]).join(results, ["conv_id", "call_id"], "left")
    repeated = ~(F.struct("turn", "nth").eqNullSafe(F.struct("first.turn", "first.nth")))
    status = (
        F.when(repeated, "repeated id")
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("missing"), "missing dependency")
        .when(F.col("step").isNull(), "circular")
        .when(F.col("result").isNull(), "no result")
        .otherwise("ok")
    )
    # field names in ascending order; keys within a JSON value are sorted when it is parsed
    json = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", F.try_parse_json("result.content").alias("result")))
    return linked.select("conv_id", "turn", "nth", "call_id", "name", "step", status.alias("status"), F.col("result.turn").alias("result_turn"), json.alias("json"))


def _problem(schemas: Mapping[str, Mapping]) -> Column:
    """Null if a call's arguments fit the schema of its tool."""
    problem = F.lit("unknown tool")
    for name, schema in schemas.items():
        fits = F.coalesce(F.schema_of_variant("arguments").startswith("OBJECT"), F.lit(False))
        for field, kind in schema["properties"].items():
            value = F.try_variant_get("arguments", f"$['{field}']", "variant")
            missing = F.lit(field not in schema.get("required", ()))
            fits &= F.when(value.isNull(), missing).otherwise(F.schema_of_variant(value).rlike(f"^(?:{TYPES[kind]})$"))
        keys = F.map_keys(F.try_variant_get("arguments", "$", "map<string,variant>"))
        fits &= F.coalesce(F.size(F.array_except(keys, F.array(*map(F.lit, schema["properties"])))) == 0, F.lit(False))
        problem = F.when(F.col("name") == name, F.when(~fits, "invalid arguments")).otherwise(problem)
    return problem


def _steps(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on, one after the other: conv_id, call_id, step, missing.

    Every round doubles how far back a call has looked, so even a chain over a whole
    conversation takes few rounds. Calls that never reach a first one are in a circle.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    calls = calls.join(known, ["conv_id", "after"], "left")
    missing = F.col("after").isNotNull() & F.col("known").isNull()
    ahead = F.when(F.col("known"), F.col("after"))
    state = saved(calls.select("conv_id", "call_id", missing.alias("missing"), ahead.alias("ahead"), F.when(ahead.isNull(), 0).otherwise(1).alias("step")), "steps")
    total, reach = state.count(), 1
    while reach <= total and not state.where("ahead is not null").isEmpty():
        back = state.select("conv_id", F.col("call_id").alias("ahead"), F.col("ahead").alias("further"), F.col("step").alias("more"))
        open_ = state.where("ahead is not null").join(back, ["conv_id", "ahead"])
        open_ = open_.select("conv_id", "call_id", "missing", F.col("further").alias("ahead"), (F.col("step") + F.col("more")).alias("step"))
        state, reach = saved(state.where("ahead is null").unionByName(open_), "steps"), reach * 2
    return state.select("conv_id", "call_id", F.when(F.col("ahead").isNull(), F.col("step")).alias("step"), "missing")
