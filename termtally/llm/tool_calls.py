"""Linking tool calls with their results in chat data.

Calls and results are hash-joined by identifier, put in an order in which every
call comes after the call it builds on, checked against the tools' schemas and
written as canonical JSON: keys sorted, no white space, one form for each number.
Everything is made of built-in column functions and joins.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import settle

#: JSON Schema types by the type names that Spark gives to JSON values.
_TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "DOUBLE": "number", "FLOAT": "number",
          "DECIMAL": "number", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def depths(calls: DataFrame) -> DataFrame:
    """(conversation, call_id, depth): how many calls each call builds on, one after another.

    ``calls`` has these and ``after``, the identifier of the call that it builds
    on (null: none; one that doesn't exist counts as none).  Each round doubles the
    distance looked back, so a chain takes a number of rounds that is the logarithm
    of its length.  Calls that build on themselves, directly or not, get null.
    """
    key = ["conversation", "call_id"]
    nodes = calls.where("call_id is not null").groupBy(*key).agg(F.min("after").alias("after"))
    there = nodes.select(F.col("conversation"), F.col("call_id").alias("after"), F.lit(True).alias("there"))
    steps = settle(nodes.join(there, ["conversation", "after"], "left").select(
        *key, F.when(F.col("there"), F.col("after")).alias("after"), F.when(F.col("there"), 1).otherwise(0).alias("depth")))
    longest, reach = steps.groupBy("conversation").count().agg(F.max("count")).first()[0] or 0, 1
    while reach <= longest and not steps.where("after is not null").isEmpty():
        back = steps.select("conversation", F.col("call_id").alias("after"), F.col("after").alias("before"), F.col("depth").alias("more"))
        open_steps = steps.where("after is not null").join(back, ["conversation", "after"]).select(
            *key, F.col("before").alias("after"), (F.col("depth") + F.col("more")).alias("depth"))
        steps, reach = settle(open_steps.union(steps.where("after is null"))), 2 * reach
    return steps.select(*key, F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def _by_tool(tools: dict[str, dict[str, Any]], name: Column, value, default: Column) -> Column:
    """A value for the tool that ``name`` names; ``value`` makes it from the tool's schema."""
    chosen = F
    for tool, schema in sorted(tools.items()):
        chosen = chosen.when(name == tool, value(schema))
    return chosen.otherwise(default) if tools else default


def _strings(*values: str) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _kind(value: Column) -> Column:
    """The JSON Schema type of a variant."""
    types = F.create_map(*(F.lit(x) for pair in _TYPES.items() for x in pair))
    return types[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)]


def _inner_errors(value: Column, schema: dict[str, Any], path: str) -> Column:
    """What is wrong within a value: with its choice among ``enum``, its properties and its items, at any depth."""
    found = [_strings()]
    if "enum" in schema:
        allowed = [F.to_json(F.parse_json(F.lit(json.dumps(choice)))) for choice in schema["enum"]]
        found.append(F.when(~F.to_json(value).isin(allowed), _strings(f"value of {path}")))
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        inner, known = F.try_variant_get(value, "$", "map<string,variant>"), schema.get("properties", {})
        for name in schema.get("required", []):
            found.append(F.when(~F.map_contains_key(inner, name), _strings(f"missing {path}.{name}")))
        if schema.get("additionalProperties", True) is False:
            found.append(F.transform(F.array_except(F.map_keys(inner), _strings(*known)), lambda n: F.concat(F.lit(f"unknown {path}."), n)))
        found += [F.when(F.map_contains_key(inner, n), _value_errors(inner[n], s, f"{path}.{n}")) for n, s in known.items()]
    if "items" in schema:
        items = F.try_variant_get(value, "$", "array<variant>")
        found.append(F.flatten(F.transform(items, lambda item: _value_errors(item, schema["items"], f"{path}[]"))))
    return F.concat(*(F.coalesce(x, _strings()) for x in found))


def _value_errors(value: Column, schema: dict[str, Any], path: str) -> Column:
    """What is wrong with a value's type and within it."""
    want, have = schema.get("type"), _kind(value)
    if want is None:
        return _inner_errors(value, schema, path)
    fits = have.isin("number", "integer") if want == "number" else have == want
    return F.when(fits, _inner_errors(value, schema, path)).otherwise(_strings(f"type of {path}"))


def argument_errors(name: Column, arguments: Column, tools: dict[str, dict[str, Any]]) -> Column:
    """What is wrong with a call's JSON arguments, as a sorted array of short messages; empty if nothing is.

    ``tools`` maps names to JSON Schemas, of which type, enum, properties, required,
    additionalProperties (allowed unless false) and items are checked at any depth.
    An error names its place, such as ``a.b`` or ``a[]`` for the items of an array.
    """
    expected = _by_tool(tools, name, lambda s: F.create_map(*(F.lit(x) for p, d in sorted(s.get("properties", {}).items())
                                                              for x in (p, d.get("type", "any")))).cast("map<string,string>"),
                        F.lit(None).cast("map<string,string>"))
    required = _by_tool(tools, name, lambda s: _strings(*sorted(s.get("required", []))), _strings())
    closed = _by_tool(tools, name, lambda s: F.lit(s.get("additionalProperties", True) is False), F.lit(False))
    given = F.map_entries(F.from_json(arguments, "map<string,variant>"))
    names = F.transform(given, lambda e: e["key"])

    def wrong(entry: Column) -> Column:
        want, have = expected[entry["key"]], _kind(entry["value"])
        return want.isNotNull() & (want != "any") & (want != have) & ~((want == "number") & (have == "integer"))

    def within(schema: dict[str, Any]) -> Column:
        """Errors inside the arguments, of those whose own type is right."""
        deep = {p: d for p, d in schema.get("properties", {}).items() if d.keys() - {"type", "description"}}
        values = F.from_json(arguments, "map<string,variant>")
        found = [F.when(F.map_contains_key(values, p), _value_errors(values[p], d, p)) for p, d in sorted(deep.items())]
        return F.concat(_strings(), *(F.coalesce(x, _strings()) for x in found))

    errors = F.concat(
        _by_tool(tools, name, within, _strings()),
        F.transform(F.filter(required, lambda p: ~F.array_contains(names, p)), lambda p: F.concat(F.lit("missing "), p)),
        F.transform(F.filter(given, lambda e: closed & expected[e["key"]].isNull()), lambda e: F.concat(F.lit("unknown "), e["key"])),
        F.transform(F.filter(given, wrong), lambda e: F.concat(F.lit("type of "), e["key"])))
    return (F.when(expected.isNull(), _strings("unknown tool"))
            .when(F.try_parse_json(arguments).isNull() | given.isNull(), _strings("arguments are no JSON object"))
            .otherwise(F.array_sort(F.array_distinct(errors))))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict[str, Any]]) -> DataFrame:
    """One row for each distinct call, and for each identifier that only results have.

    ``calls``: conversation, call_id, position, name, arguments (JSON), after;
    ``results``: conversation, call_id, position, content.  Of calls or results
    that share an identifier, the first by position counts; n_calls and n_results
    say how many there were.  Without an identifier they link with nothing, and
    those of a conversation are counted together in the same way.

    Returns conversation, depth (sorting a conversation by depth and position is a
    topological order; null in a cycle), position, call_id, status (linked,
    unanswered, early if the result comes before its call, or orphan for results
    without a call), errors, n_calls, n_results and message, the canonical JSON.
    It has null arguments if they are no JSON.
    """
    key = ["conversation", "call_id"]
    first = lambda df, *columns: df.groupBy(*key).agg(
        F.min(F.struct("position", *columns)).alias("x"), F.count("*").alias("n"))
    called = settle(first(calls, "name", "arguments").select(*key, F.col("x").alias("call"), F.col("n").alias("n_calls")))
    answered = settle(first(results, "content").select(*key, F.col("x").alias("result"), F.col("n").alias("n_results")))
    linked = (called.join(answered.where("call_id is not null").hint("shuffle_hash"), key, "left")
              .join(depths(calls), key, "left")
              .withColumn("errors", argument_errors(F.col("call.name"), F.col("call.arguments"), tools)))
    orphans = answered.join(called.select(*key), key, "left_anti")
    rows = linked.unionByName(orphans, allowMissingColumns=True)
    message = F.to_json(F.struct(
        F.try_parse_json("call.arguments").alias("arguments"), F.col("call_id").alias("id"), F.col("call.name").alias("name"),
        F.col("result.content").alias("result")), {"ignoreNullFields": "false"})
    status = (F.when(F.col("call").isNull(), "orphan").when(F.col("result").isNull(), "unanswered")
              .when(F.col("result.position") < F.col("call.position"), "early").otherwise("linked"))
    return rows.select(
        "conversation", "depth", F.coalesce("call.position", "result.position").alias("position"), "call_id",
        status.alias("status"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"), F.coalesce("n_results", F.lit(0)).alias("n_results"),
        message.alias("message"))
