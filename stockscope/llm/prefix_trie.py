"""The trie of conversation openings: who shares which first turns, and what sharing them saves.

Every distinct sequence of first turns is a node.  Its identity is the exclusive
or of 128-bit hashes of its turns and their places, so taking away the last
turn's hash gives the parent.

Sums over subtrees go up in depth bands: a node adds its values only to its
ancestors within its band of ``HEIGHT`` depths.  The band roots, with the sums of
their bands, form a smaller trie that is summed in the same way; each root's
total then passes to the ancestors in the band above.  A node is thus copied at
most ``HEIGHT`` times, and a conversation of n turns takes log(n) rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.llm.mixing import WORD
from stockscope.sources.tables import materialize

HEIGHT = 8
#: Consecutive conversation ids whose text is joined before hashing.
ID_BLOCK = 4096


def _so_far(rows: DataFrame, values: dict[str, Column], fold: Callable, both: Callable[[Column, Column], Column]) -> DataFrame:
    """Fold ``values`` over the rows of a conversation up to each one, in the order of ``_place``.

    ``_place`` holds the number of the task that sorted the row in its upper bits.  A
    conversation that several tasks sorted is folded task by task; at most one
    conversation per task continues in the next, so few rows carry over.
    """
    task = F.shiftright("_place", 33)
    up_to_here = Window.partitionBy("conv_id", "_task").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", task.alias("_task"), *[value.alias(f"_{name}") for name, value in values.items()])
    carried = rows.groupBy("conv_id", "_task").agg(*[fold(f"_{name}").alias(f"_{name}") for name in values]).select(
        "conv_id", "_task", *[fold(f"_{name}").over(earlier).alias(f"_before_{name}") for name in values])
    carried = carried.filter(F.col(f"_before_{[*values][0]}").isNotNull())
    here = rows.select("*", *[fold(f"_{name}").over(up_to_here).alias(name) for name in values]).join(
        carried, ["conv_id", "_task"], "left")
    for name in values:
        here = here.withColumn(name, both(F.col(name), F.coalesce(f"_before_{name}", F.lit(0))))
    return here.drop("_task", *[f"_{name}" for name in values], *[f"_before_{name}" for name in values])


def number_turns(turns: DataFrame, **keep: Column) -> DataFrame:
    """``conv_id``, ``depth`` (from 1) and the columns of ``keep`` for every turn (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by ``turn``, nulls first, equal ones by role and text; null roles and
    texts are empty.  No task has to hold or sort a whole conversation.
    """
    whole = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    placed = materialize(whole.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("_place"), *[column.alias(name) for name, column in keep.items()]))
    return _so_far(placed, {"depth": F.lit(1).cast("long")}, F.sum, lambda a, b: a + b)


def _subtree_sums(rows: DataFrame, deepest: int, height: int) -> DataFrame:
    """``node``, ``leaves`` and ``saved`` summed over the subtree of every node.

    ``rows`` has all nodes on the way of every conversation (``conv_id``, ``depth``,
    ``node``); ``owner`` marks one row per node, whose values count.
    """
    band = F.floor(F.col("depth") / height)
    # the root of a band is also the last row of the band above, to which it passes its total
    bands = F.when((F.col("depth") % height == 0) & (F.col("depth") > 0), F.array(band - 1, band)).otherwise(F.array(band))
    way = Window.partitionBy("conv_id", "_band").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up = rows.withColumn("_band", F.explode(bands)).withColumn("_way", F.collect_list("node").over(way)).filter("owner")
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    totals = up.filter(F.col("_band") == band).select(F.explode("_way").alias("node"), "leaves", "saved").groupBy("node").agg(*sums)
    if deepest < height:
        return totals
    totals = materialize(totals)
    roots = rows.filter(F.col("depth") % height == 0)
    own = roots.filter("owner").select("conv_id", "depth", "node").join(totals, "node").drop("node")
    above = roots.drop("leaves", "saved").join(own, ["conv_id", "depth"], "left").withColumn("depth", F.col("depth") / height)
    complete = _subtree_sums(materialize(above.withColumn("depth", F.col("depth").cast("long"))), deepest // height, height)
    passed = up.filter(F.col("_band") < band).drop("leaves", "saved").join(complete, "node").select(
        F.explode(F.slice("_way", F.lit(1), F.size("_way") - 1)).alias("node"), "leaves", "saved")
    return totals.unionByName(passed).groupBy("node").agg(*sums)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` values of every ``node``.

    Ids are joined block by block; what is left for one task is to feed a node's
    blocks to its digest, one after the other and without holding them.
    """
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("_block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
                                              + [pa.array([r[3] for r in rows], pa.string())], names=["depth", "a", "b", "sha"])

        for batch in batches:
            finished = []
            for *key, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        finished.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
            yield done(finished)
        if node:
            yield done([(*node, state.hexdigest())])

    in_order = blocks.repartition("node").sortWithinPartitions("node", "_block").select("node.depth", "node.a", "node.b", "ids")
    return in_order.mapInArrow(digest, "depth long, a long, b long, sha string").select(
        F.struct("depth", "a", "b").alias("node"), F.col("sha").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row per node of the trie of conversations, the empty opening included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as in
    ``number_turns``; ``conversations`` may name (``conv_id``) some that have no
    turn.  Conversations that start with a node's turns are its members.

    Returns ``conv_id`` (smallest member) and ``depth``, which together name the node;
    ``parent_conv_id``, the parent's ``conv_id``; ``n_convs``, members; ``n_children``;
    ``n_leaves``, childless nodes in the subtree; ``saved_tokens``, words that need
    no second copy if the subtree stores each node's last text once; and
    ``ends_sha256``, a digest of the members that end here (ascending ids, joined by
    commas).  Rows without ``conv_id`` are left out, repeated rows are turns of
    their own, other columns are ignored, and without conversations there is no node.
    """
    numbered = number_turns(turns, hash_a=F.xxhash64("role", "text"), hash_b=F.xxhash64(F.lit(1), "text", "role"),
                            words=F.regexp_count("text", F.lit(WORD)).cast("long"))
    steps = numbered.select("conv_id", "_place", "depth", "words", F.xxhash64("depth", "hash_a").alias("step_a"),
                            F.xxhash64("depth", "hash_b").alias("step_b"))
    steps = _so_far(steps, {"a": F.col("step_a"), "b": F.col("step_b")}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    parent = F.struct((F.col("depth") - 1).alias("depth"), F.col("a").bitwiseXOR(F.col("step_a")).alias("a"),
                      F.col("b").bitwiseXOR(F.col("step_b")).alias("b"))
    below = steps.select("conv_id", "depth", F.struct("depth", "a", "b").alias("node"), parent.alias("parent"), "words")
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    top = everyone.filter("conv_id IS NOT NULL").distinct().select(
        "conv_id", zero.alias("depth"), F.struct(zero.alias("depth"), zero.alias("a"), zero.alias("b")).alias("node"),
        F.lit(None).cast(below.schema["parent"].dataType).alias("parent"), zero.alias("words"))
    members = materialize(top.unionByName(below))

    nodes = members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                        F.first("parent").alias("parent"), F.first("words").alias("words"))
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("depth", F.col("node.depth")))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0

    values = nodes.select("conv_id", "depth", F.lit(True).alias("owner"), (F.col("n_children") == 0).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    rows = members.select("conv_id", "depth", "node").join(values, ["conv_id", "depth"], "left")
    sums = _subtree_sums(materialize(rows), deepest, height)
    ends = members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(_digests(ends), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
