"""Turn reply trees into training conversations: find paths, choose the best, format them.

A tree holds messages that reply to each other.  Every leaf ends one possible
conversation, from the root down to it.  The best-scored paths of each tree are
written in a chat template whose control strings cannot occur inside a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockscope.sources.tables import materialize

#: What opens and closes a turn of each role; any other role is named in its opening.
TURNS = {"user": ("[INST] ", " [/INST]"), "assistant": ("[REPLY] ", "</s>"), "system": ("[SYS] ", " [/SYS]")}
OTHER = ("[ROLE=%s] ", " [/ROLE]")
#: Control strings, with any backslashes that mark one inside a text as escaped.
CONTROL = re.compile(r"([\[<])(\\*)(/?(?:INST|REPLY|SYS|ROLE)\b|/?s>)")
OPENING = re.compile(r"\[(?:(INST|REPLY|SYS)|ROLE=([^\]]*))\] ")
ROLES = {"INST": "user", "REPLY": "assistant", "SYS": "system"}


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left; other text stays as it is."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _name(role: str) -> str:
    """A role name without the characters that end an opening."""
    return role.replace("%", "%25").replace("]", "%5D").replace("[", "%5B").replace("<", "%3C")


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation in the template, and the spans of assistant texts in it, on which a model is trained."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, closing = TURNS.get(role, (OTHER[0] % _name(role), OTHER[1]))
        inner = escape(text)
        if role == "assistant":
            spans.append((at + len(opening), at + len(opening) + len(inner)))
        parts += [opening, inner, closing]
        at += len(opening) + len(inner) + len(closing)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation, exactly as they were before."""
    turns, at = [], 0
    while at < len(formatted):
        opening = OPENING.match(formatted, at)
        if not opening:
            raise ValueError(f"no turn starts at {at}")
        if opening[1]:
            role = ROLES[opening[1]]
            closing = TURNS[role][1]
        else:
            role = opening[2].replace("%3C", "<").replace("%5B", "[").replace("%5D", "]").replace("%25", "%")
            closing = OTHER[1]
        end = formatted.index(closing, opening.end())
        turns.append(Turn(role, unescape(formatted[opening.end():end])))
        at = end + len(closing)
    return turns


def replies_by_reach(messages: DataFrame) -> tuple[list[DataFrame], bool]:
    """Who stands 1, 2, 4, ... steps above each message, and whether some messages have no root above them.

    Item k has ``tree_id``, ``message_id``, its ancestor ``up`` 2**k steps above, and
    ``total``, the summed scores from the message up to just below that ancestor.
    ``messages`` has ``tree_id`` (not null), ``message_id`` (unique in its tree),
    ``parent_id`` and ``score``; a parent that is null or missing makes a root.
    Every item is found by joining the one before with itself, so a chain of n
    messages takes log2(n) joins.  If messages reply to each other in a circle,
    the last item holds those on or below it, as no way up from them ends.
    """
    parents = messages.select("tree_id", F.col("message_id").alias("parent_id"))
    reach = [materialize(messages.join(parents, ["tree_id", "parent_id"]).select(
        "tree_id", "message_id", F.col("parent_id").alias("up"), F.col("score").alias("total")))]
    left = most = reach[0].count()
    while left and 2 ** (len(reach) - 1) <= most:
        above = reach[-1].select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"))
        reach.append(materialize(reach[-1].join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("_up").alias("up"), (F.col("total") + F.col("_total")).alias("total"))))
        left = reach[-1].count()
    return reach, left > 0


def scored_leaves(messages: DataFrame, reach: list[DataFrame], circles: bool) -> DataFrame:
    """(``tree_id``, ``leaf_id``, ``path_score``) of every leaf that has a root: the mean score of its path.

    Each leaf climbs to its root in ever smaller leaps and adds up their totals,
    so there is one row per leaf at all times, whatever the length of the paths.
    """
    replied = reach[0].select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = messages.join(replied, ["tree_id", "message_id"], "left_anti")
    if circles:
        leaves = leaves.join(reach[-1], ["tree_id", "message_id"], "left_anti")
    climbing = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("steps"),
                             F.lit(0.0).alias("sum"))
    for k in range(len(reach) - 1, -1, -1):
        leap = F.col("up").isNotNull()
        climbing = climbing.join(reach[k], ["tree_id", "message_id"], "left").select(
            "tree_id", "leaf_id", F.coalesce("up", "message_id").alias("message_id"),
            (F.col("steps") + F.when(leap, 1 << k).otherwise(0)).alias("steps"), (F.col("sum") + F.coalesce("total", F.lit(0.0))).alias("sum"))
    return climbing.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", ((F.col("sum") + F.col("score")) / (F.col("steps") + 1)).alias("path_score"))


def paths_to_root(leaves: DataFrame, reach: list[DataFrame]) -> DataFrame:
    """All messages on the way up from each leaf: (``tree_id``, ``leaf_id``, ``message_id``, ``steps`` up from the leaf).

    Ways are halved from the widest reach down to single messages.
    """
    # a stretch goes up from ``message_id``: to the root while ``open``, else for a known number of messages
    paths = leaves.select("tree_id", "leaf_id", F.col("leaf_id").alias("message_id"), F.lit(0).cast("long").alias("steps"),
                          F.lit(True).alias("open"))
    for k in range(len(reach) - 1, -1, -1):
        lower = F.struct("message_id", "steps", F.lit(False).alias("open"))
        upper = F.struct(F.col("up").alias("message_id"), (F.col("steps") + (1 << k)).alias("steps"), "open")
        whole = F.struct("message_id", "steps", "open")
        halves = F.when(F.col("up").isNull(), F.array(whole)).otherwise(F.array(lower, upper))
        paths = materialize(paths.join(reach[k].drop("total"), ["tree_id", "message_id"], "left")
                            .select("tree_id", "leaf_id", F.inline(halves)))
    return paths.drop("open")


def best_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Format the ``per_tree`` best paths of every reply tree, one row per conversation.

    Paths are ranked by sums of scores; only chosen ones are written out in full.

    ``messages``: ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text``,
    ``score``.  A path scores the mean of its messages' scores (null: 0); ties go
    to the smaller leaf id.  Null roles and texts are empty.  Messages with a null
    ``tree_id`` make up a tree of their own.  Returns ``tree_id``,
    ``leaf_id``, ``path_score``, ``n_turns``, ``formatted`` and ``loss_spans``
    (start and end of every assistant text in code points).  Other columns are
    ignored; an empty table gives an empty result.
    """
    kinds = {f.name: f.dataType.simpleString() for f in messages.schema}
    messages = messages.withColumn("tree_id", F.struct("tree_id"))  # joins match a null inside a struct
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    reach, circles = replies_by_reach(nodes)
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf_id"))
    chosen = materialize(scored_leaves(nodes, reach, circles).withColumn("_rank", rank).filter(F.col("_rank") <= per_tree).drop("_rank"))
    content = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (paths_to_root(chosen, reach).join(chosen, ["tree_id", "leaf_id"]).join(content, ["tree_id", "message_id"])
             .groupBy("tree_id", "leaf_id", "path_score")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("position"), "role", "text"))).alias("turns"))
             .withColumn("tree_id", F.col("tree_id.tree_id")))

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [format_turns([Turn(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            yield pd.DataFrame({
                "tree_id": batch["tree_id"], "leaf_id": batch["leaf_id"], "path_score": batch["path_score"],
                "n_turns": [len(turns) for turns in batch["turns"]], "formatted": [text for text, _ in done],
                "loss_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in done]})

    return turns.mapInPandas(formatted, f"tree_id {kinds['tree_id']}, leaf_id {kinds['message_id']}, path_score double, "
                                        "n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>")
