"""Agent event parsing shared by the live-event streams.

An event is JSON: either ``{"messages": [...]}`` (whole state) or
``{"<node>": {"messages": [...]}}`` (one node's update).  Its lists are the
top-level ``messages`` value, or else each node's ``messages`` value in key
order.  A value that is not a list (rarely a string) is kept as a raw item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.jsontext import json_obj, varray, vpath, vtext, vtype
from stockscope.operators.messages import result_text


def _is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def event_lists(doc: Column) -> Column:
    """The event's message-list values, in order (``array<variant>``)."""
    top = vpath(doc, "$.messages")
    nodes = F.array_sort(F.map_entries(F.try_variant_get(doc, "$", "map<string,variant>")),
                         lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    per_node = F.filter(F.transform(nodes, lambda e: vpath(e["value"], "$.messages")), lambda v: v.isNotNull())
    return F.when(top.isNotNull(), F.array(top)).otherwise(F.coalesce(per_node, F.array()))


def event_items(doc: Column) -> Column:
    """``array<struct<is_msg boolean, v variant>>``: list elements, and raw non-list values."""
    def expand(v):
        msgs = F.transform(F.coalesce(varray(v, "$"), F.array()),
                           lambda m: F.named_struct(F.lit("is_msg"), F.lit(True), F.lit("v"), m))
        raw = F.array(F.named_struct(F.lit("is_msg"), F.lit(False), F.lit("v"), v))
        return F.when(_is_array(v), msgs).otherwise(raw)

    return F.flatten(F.transform(event_lists(doc), expand))


def parse_events(events: DataFrame) -> DataFrame:
    """Events with their parsed document (null when the JSON does not parse)."""
    return events.withColumn("doc", F.try_parse_json("event"))


def explode_items(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item of every parsed event, ``msg_index`` counting from 0 across the event."""
    return parsed.where(F.col("doc").isNotNull()).select(
        *keep, F.posexplode(event_items(F.col("doc"))).alias("msg_index", "item"))


def tool_calls_of(m: Column) -> Column:
    return F.coalesce(varray(m, "$.tool_calls"), F.array())


def render_item(item: Column) -> Column:
    """The output chunk of one item."""
    m = item["v"]

    def call(c):
        args = F.coalesce(vtext(vpath(c, "$.args")), vtext(vpath(c, "$.arguments")), F.lit("{}"))
        body = json_obj(("id", vtext(vpath(c, "$.id"))), ("name", vtext(vpath(c, "$.name"))), ("arguments", args))
        return F.concat(F.lit("<tool_call>"), body, F.lit("</tool_call>"))

    kind = vtext(vpath(m, "$.type"))
    calls = tool_calls_of(m)
    piece = (F.when(kind == "tool", result_text(vtext(vpath(m, "$.tool_call_id")), vtext(vpath(m, "$.content"))))
             .when(F.size(calls) > 0, F.array_join(F.transform(calls, call), ""))
             .otherwise(F.coalesce(vtext(vpath(m, "$.content")), F.lit(""))))
    return F.when(item["is_msg"], F.concat(piece, F.lit("\n\n"))).otherwise(F.coalesce(vtext(m), F.lit("")))


def count_tool_calls(doc: Column) -> Column:
    """Number of tool_calls elements over the event's list messages."""
    items = F.filter(event_items(doc), lambda it: it["is_msg"])
    return F.aggregate(items, F.lit(0), lambda acc, it: acc + F.size(tool_calls_of(it["v"])))
