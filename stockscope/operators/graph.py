"""Connected components by randomised contraction, and the groups of securities that share aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component_id``) for every id in ``links`` (``a``, ``b``); the component is named by its smallest id.

    Every round, each node merges into the first among itself and its neighbours,
    and links between merged nodes are dropped.  "First" goes by id and by a fresh
    random order in turn: the former joins groups around their smallest id at
    once, the latter shrinks any graph by a constant factor, so even a long chain
    takes a logarithmic number of rounds.  Links with a null end,
    repeated links and links of a node to itself change nothing but that the
    node is listed.
    """
    links = materialize(links.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL").distinct())
    names = materialize(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("node", F.col("id")))
    left, turn = links.filter("a != b"), 0
    while left.limit(1).count():
        turn += 1
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = [F.struct((F.lit(0) if turn % 2 else F.xxhash64(F.col(end), F.lit(turn))).alias("rank"), F.col(end).alias("node"))
                 for end in ("a", "b")]
        merged = materialize(both.groupBy("a").agg(F.min(order[1]).alias("_next"))
                             .select(F.col("a").alias("node"), F.least("_next", order[0])["node"].alias("into")))
        names = materialize(names.join(merged, "node", "left").select("id", F.coalesce("into", "node").alias("node")))
        for end in ("a", "b"):
            left = left.join(merged.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        # inline() makes new columns; else what the optimizer infers about renamed ones doubles every round
        left = materialize(left.filter("a != b").select(F.inline(F.array(F.struct("a", "b")))).distinct())
    smallest = names.groupBy("node").agg(F.min("id").alias("component_id"))
    return names.join(smallest, "node").select("id", "component_id")


def alias_edges(securities: DataFrame) -> DataFrame:
    """(security_id, alias) for every trimmed, lower-cased, non-empty alias."""
    rows = securities.select("security_id", F.explode(F.coalesce("aliases", F.array())).alias("a"))
    return rows.select("security_id", F.lower(F.trim("a")).alias("alias")).where(
        F.col("alias").isNotNull() & (F.col("alias") != "")).distinct()


def alias_components(securities: DataFrame) -> DataFrame:
    """Securities linked by shared aliases, directly or through chains, with the size of each group.

    Every security is linked to the first one with the same alias, which keeps
    the groups and adds one link per security and alias.
    """
    edges = alias_edges(securities)
    first = edges.groupBy("alias").agg(F.min("security_id").alias("b"))
    groups = connected_components(edges.join(first, "alias").select(F.col("security_id").alias("a"), "b"))
    labels = (securities.select("security_id").distinct().join(groups, F.col("security_id") == F.col("id"), "left")
              .select("security_id", F.coalesce("component_id", "security_id").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("security_id", "component_id", "component_size")
