"""Link the tool calls of conversations with their results and write them as canonical JSON.

Calls and results meet in a join on conversation and call id. A call may use the result of another
by holding ``{"$result": "<call id>"}`` anywhere in its arguments; its depth is the length of the
longest chain of calls it waits for, so sorting by depth and turn is a topological order.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.plans.storage import materialize

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}
#: Rules of a JSON schema that are checked, and words that only describe a value.
_RULES = set(
    "type enum const minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength pattern minItems maxItems "
    "required properties additionalProperties items".split()
)
_REMARKS = set("title description default examples format deprecated readOnly writeOnly $schema $id $comment".split())


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: conv_id, call_id, turn, name, depth, problems, json; and one per result left over.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text); ``results`` has conv_id,
    call_id and content. ``schemas`` gives each tool's JSON schema for its arguments. Equal rows count
    once. Of several results of a call the smallest text is linked, and of several calls with one id
    the first by turn, then by name and arguments; the others are rows of their own, as are results
    without a call. Only linked calls have a depth, and only results lack turn and name. Calls without
    conv_id or call_id are left out.

    problems lists what is wrong, in this order: ``unknown tool``, ``arguments are not JSON``, one entry
    per broken schema rule, ``no result``, ``repeated call id``, ``repeated result``, ``no call``, ``waits
    for a missing call``, ``waits for itself``; depth is null for the last two. json has sorted keys, no
    spaces, and the arguments and result parsed where they are JSON. NaN, Infinity and numbers beyond the
    range of a double are not JSON here; equal numbers are written alike, so 1.0 becomes 1.

    Raises ValueError for a schema with a rule that ``violations`` does not check.
    """
    schemas = {name: _loads(json.dumps(schema)) for name, schema in schemas.items()}
    for name, schema in schemas.items():
        _check_schema(schema, name)
    ids, call = ["conv_id", "call_id"], F.struct("turn", "name", "arguments")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls, nameless, results = calls.where(named), results.where(~named), results.where(named)
    first = calls.groupBy(*ids).agg(F.min(call).alias("c"), (F.min(call) != F.max(call)).alias("calls_repeat"))
    yes, no = F.lit(True), F.lit(False)
    several = F.coalesce(F.min("content") != F.max("content"), no) | F.count("content").between(1, F.count("*") - 1)
    answer = results.groupBy(*ids).agg(F.min("content").alias("content"), several.alias("results_repeat"))
    linked = first.withColumn("called", yes).join(answer.withColumn("answered", yes), ids, "full").select(
        *ids, "c.*", "content", *[F.coalesce(c, no).alias(c) for c in ("called", "answered", "calls_repeat", "results_repeat")], yes.alias("linked")
    )
    more_calls = calls.join(first.where("calls_repeat").select(*ids, "c"), ids).where(~call.eqNullSafe(F.col("c")))
    more_calls = more_calls.select(*ids, "turn", "name", "arguments", yes.alias("called"), yes.alias("calls_repeat")).distinct()
    more_results = results.join(answer.where("results_repeat").select(*ids, F.col("content").alias("c")), ids)
    more_results = more_results.where(~F.col("content").eqNullSafe(F.col("c"))).select(*ids, "content", yes.alias("results_repeat"))
    more = more_results.unionByName(nameless.select(*ids, "content", no.alias("results_repeat"))).distinct()
    more = more.withColumn("answered", yes).unionByName(more_calls, allowMissingColumns=True)
    linked = linked.unionByName(more, allowMissingColumns=True)
    kinds = ", ".join(f"{c} {linked.schema[c].dataType.simpleString()}" for c in (*ids, "turn", "name"))
    linked = linked.mapInArrow(
        lambda batches: _checked(batches, schemas),
        f"{kinds}, problems array<string>, needs array<string>, json string, linked boolean",
    )
    linked = materialize(linked, "tool-calls")
    depths = _depths(linked.where("linked"), ids).withColumn("linked", yes)
    waits = F.when(F.col("missing"), F.array(F.lit("waits for a missing call"))).when(
        ~F.col("missing") & F.col("depth").isNull(), F.array(F.lit("waits for itself"))
    )
    return linked.join(depths, [*ids, "linked"], "left").select(
        *ids, "turn", "name", F.when(~F.col("missing"), F.col("depth")).alias("depth"),
        F.concat("problems", F.coalesce(waits, F.array().cast("array<string>"))).alias("problems"), "json",
    )


def _depths(calls: DataFrame, ids: list[str]) -> DataFrame:
    """conv_id, call_id, depth, missing: calls are settled once all calls they wait for are.

    One round settles one depth. Calls left when nothing more settles wait for each other, or for a
    call that does; calls that wait for one that does not exist count as missing, with all that
    wait for them.
    """
    needs = calls.where(F.size("needs") > 0).select(*ids, F.explode("needs").alias("need"))
    known = calls.select("conv_id", F.col("call_id").alias("need"), F.lit(True).alias("known"))
    needs = materialize(needs.join(known, ["conv_id", "need"], "left"), "needs")
    settled = calls.where(F.size("needs") == 0).select(*ids, F.lit(0).alias("depth"), F.lit(False).alias("missing"))
    lost = needs.where("known is null").select(*ids).distinct()
    settled = materialize(settled.unionByName(lost.select(*ids, F.lit(0).alias("depth"), F.lit(True).alias("missing"))), "settled")
    layers, waiting = settled, materialize(needs.join(lost, ids, "left_anti").drop("known"), "waiting")
    while True:
        done = settled.select("conv_id", F.col("call_id").alias("need"), "depth", "missing")
        state = waiting.join(done, ["conv_id", "need"], "left").groupBy(*ids).agg(
            F.count_if(F.col("depth").isNull()).alias("open"), (F.max("depth") + 1).alias("depth"), F.max("missing").alias("missing")
        )
        fresh = materialize(state.where("open = 0").select(*ids, "depth", "missing"), "settled")
        if fresh.isEmpty():
            left = waiting.select(*ids).distinct().select(*ids, F.lit(None).cast("int").alias("depth"), F.lit(False).alias("missing"))
            return layers.unionByName(left)
        waiting = materialize(waiting.join(fresh, ids, "left_anti"), "waiting")
        layers = materialize(layers.unionByName(fresh), "settled")
        settled = layers


def _checked(batches: Iterator[pa.RecordBatch], schemas: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        problems, needs, texts, linked = [], [], [], []
        for row in batch.drop_columns(["conv_id", "turn"]).to_pylist():
            found, arguments, out = [], row["arguments"], {"id": row["call_id"]}
            if row["called"]:
                if row["name"] not in schemas:
                    found.append("unknown tool")
                try:
                    arguments = _loads(arguments or "")
                except (ValueError, RecursionError):
                    found.append("arguments are not JSON")
                else:
                    found += violations(arguments, schemas.get(row["name"], {}))
                if row["linked"] and not row["answered"]:
                    found.append("no result")
                out |= {"name": row["name"], "arguments": arguments}
            if row["answered"] or row["linked"]:
                out["result"] = _parsed(row["content"])
            found += ["repeated call id"] * bool(row["calls_repeat"]) + ["repeated result"] * bool(row["results_repeat"])
            if row["answered"] and not row["called"] and (row["linked"] or not row["results_repeat"]):
                found.append("no call")
            problems.append(found)
            linked.append(bool(row["linked"] and row["called"]))
            needs.append(sorted(_references(arguments)))
            texts.append(canonical_json(out))
        kept = [batch.column(c) for c in ("conv_id", "call_id", "turn", "name")]
        strings = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(problems, strings), pa.array(needs, strings), pa.array(texts, pa.string()), pa.array(linked, pa.bool_())],
            names=["conv_id", "call_id", "turn", "name", "problems", "needs", "json", "linked"],
        )


def canonical_json(value: Any) -> str:
    """JSON with sorted keys, no spaces and unescaped letters: equal values give equal texts."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text.encode("utf-8", "replace").decode()


def _loads(text: str) -> Any:
    """The value of a JSON text; whole numbers are integers however they are written."""

    def number(digits: str) -> int | float:
        value = float(digits)
        if math.isinf(value):
            raise ValueError(f"{digits} is out of range")
        return int(Decimal(digits)) if value.is_integer() else value

    def constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_float=number, parse_constant=constant)


def _parsed(text: str | None) -> Any:
    try:
        return _loads(text) if text is not None else None
    except (ValueError, RecursionError):
        return text


def _references(value: Any) -> set[str]:
    found, stack = set(), [value]
    while stack:
        x = stack.pop()
        if isinstance(x, dict):
            if isinstance(x.get("$result"), str):
                found.add(x["$result"])
            stack += x.values()
        elif isinstance(x, list):
            stack += x
    return found


def _check_schema(schema: dict, path: str) -> None:
    """Raise ValueError where the schema, or one inside it, has a rule that is not checked."""
    unknown = sorted(set(schema) - _RULES - _REMARKS)
    if not isinstance(schema.get("additionalProperties", True), bool):
        unknown.append("additionalProperties with a schema")
    if not isinstance(schema.get("items", {}), dict):
        unknown.append("items without a schema")
    unknown += [f"type {kind}" for kind in _kinds(schema) if kind not in {*_TYPES, "number", "integer"}]
    if unknown:
        raise ValueError(f"the schema of {path} has rules that are not supported: {', '.join(unknown)}")
    re.compile(schema.get("pattern", ""))
    for name, inner in schema.get("properties", {}).items():
        _check_schema(inner, f"{path}.{name}")
    if "items" in schema:
        _check_schema(schema["items"], f"{path}[]")


def _kinds(schema: dict) -> list[str]:
    kinds = schema.get("type", [])
    return [kinds] if isinstance(kinds, str) else kinds


def _is_kind(value: Any, kind: str) -> bool:
    if kind in ("number", "integer"):
        number = isinstance(value, int | float) and not isinstance(value, bool)
        return number and (kind == "number" or isinstance(value, int) or value.is_integer())
    return isinstance(value, _TYPES[kind])


def violations(value: Any, schema: dict, path: str = "$") -> list[str]:
    """The broken rules of a JSON schema: type (one or several), enum, const, the limits of numbers, texts
    and lists, pattern, required, properties, additionalProperties (true or false) and items. A reference
    to a result fits anywhere."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    kinds = _kinds(schema)
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return [f"{path} is not of type {' or '.join(kinds)}"]
    found = []
    choices = [[schema[rule]] if rule == "const" else schema[rule] for rule in ("enum", "const") if rule in schema]
    if any(canonical_json(value) not in map(canonical_json, allowed) for allowed in choices):
        found.append(f"{path} is not an allowed value")
    if _is_kind(value, "number"):
        inside = schema.get("minimum", value) <= value <= schema.get("maximum", value)
        if not inside or value <= schema.get("exclusiveMinimum", -math.inf) or value >= schema.get("exclusiveMaximum", math.inf):
            found.append(f"{path} is out of range")
    if isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", math.inf):
            found.append(f"{path} has a wrong length")
        if not re.search(schema.get("pattern", ""), value):
            found.append(f"{path} does not match its pattern")
    if isinstance(value, dict):
        rules = schema.get("properties", {})
        found += [f"{path}.{k} is missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in rules:
                found += violations(value[k], rules[k], f"{path}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{k} is not allowed")
    if isinstance(value, list):
        if not schema.get("minItems", 0) <= len(value) <= schema.get("maxItems", math.inf):
            found.append(f"{path} has a wrong number of items")
        for i, x in enumerate(value if "items" in schema else []):
            found += violations(x, schema["items"], f"{path}[{i}]")
    return found
