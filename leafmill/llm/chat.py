"""Formatting conversations with tool calls as canonical JSON lines.

Calls are joined with their results by identifier, ordered so that each
follows the calls whose results it uses, and checked against the schemas of
the tools. A conversation is a run of numbered lines and never one value, so
that it may have any length.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from leafmill.operators.ranking import number_rows
from leafmill.session import cut_lineage

#: In arguments, ``"$result:ID"`` stands for the result of the call with that identifier.
REFERENCE = r'"\$result:([^"]+)"'
_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys, no spare white space and plain Unicode; halves of surrogate pairs stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub(r"[\uD800-\uDFFF]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _finite(number: str) -> float:
    """A number of a JSON text; infinity and NaN are none."""
    value = float(number)
    if not math.isfinite(value):
        raise ValueError(f"{number} is no JSON number")
    return value


def parsed(arguments: str | None) -> object:
    """The value of a JSON text. Raises ValueError for anything else, and for values nested too deeply to be read."""
    try:
        value = json.loads(arguments or "", parse_float=_finite, parse_constant=_finite)
        canonical(value)
        return value
    except RecursionError:
        raise ValueError("nested too deeply") from None


def _is_kind(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _KINDS.get(kind, object))


def argument_errors(arguments: object, schema: dict, name: str = "arguments") -> list[str]:
    """What is wrong with a call's arguments, by a JSON schema.

    Heeds ``type`` (one or a list), ``enum``, ``required``, ``properties``,
    ``additionalProperties`` and ``items`` at every level. Objects may hold
    known properties alone unless the schema allows more. A reference to a result fits any type.
    """
    if name == "arguments":
        schema = {"type": "object"} | schema
    elif isinstance(arguments, str) and arguments.startswith("$result:"):
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_kind(arguments, kind) for kind in kinds):
        return [f"{name} is no {' or '.join(kinds)}"]
    if "enum" in schema and arguments not in schema["enum"]:
        return [f"{name} is not allowed"]
    inner = lambda key: f"{key}" if name == "arguments" else f"{name}.{key}"
    errors = []
    if isinstance(arguments, dict):
        known, more = schema.get("properties", {}), schema.get("additionalProperties", "properties" not in schema)
        errors += [f"{inner(key)} is missing" for key in schema.get("required", []) if key not in arguments]
        for key, value in sorted(arguments.items()):
            rule = known.get(key, more)
            if isinstance(rule, dict):
                errors += argument_errors(value, rule, inner(key))
            elif not rule:
                errors.append(f"{inner(key)} is unknown")
    elif isinstance(arguments, list) and isinstance(schema.get("items"), dict):
        for n, value in enumerate(arguments):
            errors += argument_errors(value, schema["items"], f"{name}[{n}]")
    return errors


def order_calls(calls: DataFrame) -> DataFrame:
    """Add ``after_turn, level`` and ``lost``: sorted by the first two, every call follows those it refers to.

    ``calls`` has ``conv_id, call_id, turn, n, arguments``. Most calls refer to
    earlier ones and keep their turn, with level 0. Only a call that refers to a later one,
    or to a call that has to wait itself, is ordered in rounds: each resolves
    all calls whose references are resolved. Calls in a cycle, or behind one, get level -1 and keep
    their turn. ``lost`` says that a call refers to an unknown one.
    """
    key = ["conv_id", "call_id"]
    asks = calls.select(*key, F.struct("turn", "n").alias("own"), F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("needs"))
    exists = calls.select("conv_id", F.col("call_id").alias("needs"), F.struct("turn", "n").alias("place"))
    asks = cut_lineage(asks.join(exists, ["conv_id", "needs"], "left"))
    lost = asks.where("place is null").select(*key, F.lit(True).alias("lost")).distinct()
    asks = asks.where("place is not null")
    late = found = cut_lineage(asks.where("place >= own").select(*key).distinct())
    while not found.isEmpty():
        behind = asks.join(found.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"]).select(*key).distinct()
        found = cut_lineage(behind.join(late, key, "left_anti"))
        late = late.unionByName(found)
    waiting = cut_lineage(asks.join(late, key, "left_semi").select(*key, "needs"))
    done = calls.join(late, key, "left_anti").select(*key, F.col("turn").alias("after_turn"), F.lit(0).alias("level"))
    while not waiting.isEmpty():
        met = waiting.join(done.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"], "left").groupBy(key).agg(
            F.count("*").alias("n"), F.count("level").alias("n_met"), F.max("after_turn").alias("latest"), (F.max("level") + 1).alias("level")
        )
        ready = met.where("n = n_met").join(calls.select(*key, "turn"), key)
        found = cut_lineage(ready.select(*key, F.greatest("turn", "latest").alias("after_turn"), "level"))
        if found.isEmpty():
            break
        done, waiting = done.unionByName(found), cut_lineage(waiting.join(found, key, "left_anti"))
    ordered = calls.join(done, key, "left").join(lost, key, "left")
    return ordered.withColumns({"after_turn": F.coalesce("after_turn", "turn"), "level": F.coalesce("level", F.lit(-1)), "lost": F.coalesce("lost", F.lit(False))})


def format_conversations(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """``conv_id, position, line, errors``: the lines of each conversation, in order from 0.

    ``messages`` has ``conv_id, turn, role, text``, ``calls`` (an array of
    structs ``id, name, arguments`` with arguments as JSON) and ``result_of``
    (the identifier that a tool's message answers). ``tools`` maps names to
    schemas. A result stands right behind its call. ``errors`` lists what is
    wrong: bad arguments, an unknown tool, a call without a result, a result without
    a call, a reference to an unknown call, a cycle. Of calls or results repeated under one identifier the
    first counts. Null texts become empty; rows without ``conv_id`` or ``turn`` are left out.
    """
    rows = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), "calls", "result_of")
    key = ["conv_id", "call_id"]
    each = rows.select("conv_id", "turn", F.posexplode("calls").alias("n", "call")).where("call.id is not null")
    calls = each.groupBy("conv_id", F.col("call.id").alias("call_id")).agg(F.min(F.struct("turn", "n", F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"))).alias("c"))
    calls = order_calls(cut_lineage(calls.select(*key, "c.*")))
    results = rows.where("result_of is not null").groupBy("conv_id", F.col("result_of").alias("call_id")).agg(F.min(F.struct("turn", "text")).alias("result"))
    linked = calls.join(results, key, "full")
    place = lambda turn, step, level, n, last: F.struct(F.col(turn).alias("turn"), F.lit(step).alias("step"), F.col(level).alias("level") if isinstance(level, str) else F.lit(level).alias("level"), F.col("turn").alias("own_turn"), F.col(n).alias("n") if isinstance(n, str) else F.lit(n).alias("n"), F.lit(last).alias("last"))
    empty = F.lit(None).cast("string")
    missing = F.concat_ws(
        "\n", F.when(F.col("result").isNull(), F.lit("no result")), F.when(F.col("level") < 0, F.lit("cycle")), F.when(F.col("lost"), F.lit("refers to an unknown call"))
    )
    lines = [
        rows.where("result_of is null").select("conv_id", place("turn", 0, 0, 0, 0).alias("place"), "role", "text", empty.alias("call_id"), empty.alias("name"), empty.alias("arguments"), empty.alias("error")),
        linked.where("turn is not null").select("conv_id", place("after_turn", 1, "level", "n", 0).alias("place"), F.lit("call").alias("role"), empty.alias("text"), "call_id", "name", "arguments", missing.alias("error")),
        linked.where("turn is not null and result is not null").select("conv_id", place("after_turn", 1, "level", "n", 1).alias("place"), F.lit("tool").alias("role"), "result.text", "call_id", empty.alias("name"), empty.alias("arguments"), empty.alias("error")),
        linked.where("turn is null").withColumn("turn", F.col("result.turn")).select("conv_id", place("turn", 2, 0, 0, 0).alias("place"), F.lit("tool").alias("role"), "result.text", "call_id", empty.alias("name"), empty.alias("arguments"), F.lit("no call").alias("error")),
    ]
    whole = lines[0].unionByName(lines[1]).unionByName(lines[2]).unionByName(lines[3])

    def write(batches):
        for batch in batches:
            out = []
            for role, text, call_id, name, arguments, error in batch[["role", "text", "call_id", "name", "arguments", "error"]].itertuples(index=False):
                errors = error.split("\n") if error else []
                if role == "call":
                    try:
                        value = parsed(arguments)
                        errors += argument_errors(value, tools[name]) if name in tools else ["unknown tool"]
                    except ValueError:
                        value = arguments
                        errors.append("arguments are no JSON")
                    line = {"role": "assistant", "call": {"id": call_id, "name": name, "arguments": value}}
                else:
                    line = {"role": role, "text": text} | ({"result_of": call_id} if call_id else {})
                out.append((canonical(line), errors))
            yield pd.DataFrame({"conv_id": batch["conv_id"], "place": batch["place"], "line": [x for x, _ in out], "errors": [x for _, x in out]})

    kinds = {f.name: f.dataType for f in whole.schema}
    schema = StructType().add("conv_id", kinds["conv_id"]).add("place", kinds["place"]).add("line", "string").add("errors", ArrayType(StringType()))
    written = cut_lineage(whole.mapInPandas(write, schema).select("conv_id", "place.*", "line", "errors"))
    order = ["turn", "step", "level", "own_turn", "n", "last", "line"]
    return number_rows(written, order, group=["conv_id"]).select("conv_id", "position", "line", "errors")
