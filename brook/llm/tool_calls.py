"""Tool calls of chats: linked with their results, ordered, validated and written as JSON.

All steps are column expressions and joins; JSON is handled as variants, whose fields are
sorted, so that equal values are written alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.session import discard, stage

KEY = ["conv_id", "call_id"]

#: What the type names of a tool schema allow, as patterns of Spark type names.
TYPES = {
    "string": "STRING", "integer": "BIGINT|DECIMAL\\(\\d+,0\\)", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*",
}


def _levels(calls: DataFrame) -> DataFrame:
    """Topological level of each call: 0 if it needs none, else one more than the highest it needs.

    Each round takes the calls whose needs are all met, so there are as many rounds as the
    longest chain has calls. Calls in or behind a cycle get no level.
    """
    ids = calls.select(*KEY).distinct()
    open_ = stage(calls.select(*KEY, F.explode("needs").alias("need")).distinct()
                  .join(ids.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_semi"), "tool-calls")
    waiting, done, level = stage(ids, "tool-calls"), [], 0
    while True:
        ready = stage(waiting.join(open_, KEY, "left_anti").withColumn("level", F.lit(level)), "tool-calls")
        done.append(ready)
        if not ready.take(1):
            break
        met = ready.select("conv_id", F.col("call_id").alias("need"))
        next_waiting = stage(waiting.join(ready, KEY, "left_anti"), "tool-calls")
        next_open = stage(open_.join(met, ["conv_id", "need"], "left_anti"), "tool-calls")
        discard(waiting, open_)
        waiting, open_, level = next_waiting, next_open, level + 1
    levels = done[0]
    for ready in done[1:]:
        levels = levels.union(ready)
    return levels


def _faults(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Per call the parameters that are missing or have a value of another type, sorted."""
    fields = F.from_json("arguments", "map<string,variant>")
    kind = F.schema_of_variant(F.col("fields")[F.col("parameter")])
    allowed = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))
    missing = F.coalesce(~F.map_contains_key("fields", F.col("parameter")), F.lit(True))
    wrong = F.when(missing, F.col("required")).otherwise(
        ~F.coalesce(F.regexp_like(kind, F.concat(F.lit("^("), allowed[F.col("type")], F.lit(")$"))), F.lit(False)))
    return (calls.select(*KEY, "name", fields.alias("fields")).join(F.broadcast(schemas), "name")
            .where(wrong).groupBy(*KEY).agg(F.sort_array(F.collect_set("parameter")).alias("faults")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call with its result, place in order, verdict and canonical JSON.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON text) and
    ``needs`` (ids of calls whose results it uses); ``results`` has ``conv_id``, ``call_id``,
    ``turn`` and ``content``; ``schemas`` lists the tools' parameters as ``name``,
    ``parameter``, ``type`` (a JSON schema type) and ``required``. It is the one table that is
    taken to be small. Other columns are ignored.

    Returns ``conv_id``, ``call_id``, ``turn``, ``level``, ``valid``, ``faults`` and ``json``.
    Within a conversation the order by (level, turn, call_id) puts each call behind those it
    needs; in a cycle ``level`` is null. Needs that name no call are ignored. A call is valid
    if its tool is known, its arguments are one JSON object and no parameter is at fault. Of
    several results the earliest counts, and of repeated calls too; without one, ``result`` is
    null in the JSON. Calls without an id or a conversation are left out.
    """
    named = calls.where("conv_id is not null and call_id is not null")
    calls = stage(named.groupBy(*KEY).agg(F.min(F.struct("turn", "name", "arguments", F.coalesce(
        "needs", F.array().cast("array<string>")).alias("needs"))).alias("c")).select(*KEY, "c.*"), "tool-calls")
    first = results.groupBy(*KEY).agg(F.min(F.struct("turn", "content"))["content"].alias("result"))
    tools = F.broadcast(schemas.select("name").distinct().withColumn("known", F.lit(True)))
    value = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    text = F.to_json(F.struct(value.alias("arguments"), F.col("call_id").alias("id"), "name", "result"),
                     {"ignoreNullFields": "false"})
    faults = F.coalesce("faults", F.array().cast("array<string>"))
    return (calls.join(first, KEY, "left").join(_levels(calls), KEY, "left").join(_faults(calls, schemas), KEY, "left")
            .join(tools, "name", "left")
            .select(*KEY, "turn", "level",
                    (F.coalesce("known", F.lit(False)) & is_object & (F.size(faults) == 0)).alias("valid"),
                    faults.alias("faults"), text.alias("json")))
