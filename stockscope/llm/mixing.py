"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight; the
smallest keys of a source are a weighted sample of it.  A source whose target
exceeds its own size first gives complete epochs; the rest of its budget is
filled in key order until the running size reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.llm.columns import free_name
from stockscope.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BUCKETS = 4096


def quality_weight(text: Column, words: Column) -> Column:
    """A weight from 0.25 to 1 by two public quality rules: 50 to 100,000 words, of 3 to 10 characters on average."""
    mean_chars = F.length(text) / F.greatest(words, F.lit(1)) - 1
    fits = F.when(words.between(50, 100_000), 1).otherwise(0) + F.when(mean_chars.between(3, 10), 1).otherwise(0)
    return F.element_at(F.array(F.lit(0.25), F.lit(0.5), F.lit(1.0)), fits + 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Target size of each source from (``source``, ``source_size``), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all sizes.  No target exceeds ``max_epochs`` times its
    source; what is cut off goes to the others by weight.  That ends with the
    uncut targets in proportion to their weights at one common level, which is
    found by sorting the sources by the level at which they are cut.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
              .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs))))
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * F.lit(float(total_share)) - F.coalesce(
        F.sum("_cap").over(before), F.lit(0.0))
    levelled = (ranked.withColumn("_level", left / F.sum("_weight").over(after))
                .withColumn("_level", F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level")))
                .withColumn("_level", F.max("_level").over(everyone)))
    return levelled.select("source", "source_size", F.least(
        F.col("_cap"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row per document: the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``epochs`` (times the whole document is taken) and
    ``taken`` = ``size * epochs``.  Documents are taken whole; the last one of a
    source is taken when that brings the source nearer to its target.  Null text
    has size 0, a null source is a source of its own, and ties of keys go to the
    smaller id.  The keys depend only on id and ``seed``, so reruns agree.  Other
    columns are ignored, and an empty table gives an empty result.

    A source is never sorted as a whole: sizes are first summed per key range,
    and only the range in which the budget ends is sorted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                          F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                          text.alias("_text"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("_id"), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    key = -F.log(uniform) / quality_weight(F.col("_text"), F.col("size"))
    sizes = materialize(counted.select("_id", "source", "size", key.alias("_key")).withColumn(
        "_bucket", F.floor((1 - F.exp(-F.col("_key"))) * buckets).cast("int")))

    def same_source(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total_share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("_whole", whole.cast("long"))
               .withColumn("_budget", F.col("target") - F.col("_whole") * F.col("source_size")))

    ranges = sizes.groupBy("source", "_bucket").agg(F.sum("size").alias("_range_size"))
    running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("_through", F.sum("_range_size").over(running))
    ends = (targets.join(ranges, same_source(targets, ranges), "left").drop(ranges["source"])
            .groupBy("source", "source_size", "target", "_whole", "_budget")
            .agg(F.min(F.when(F.col("_through") > F.col("_budget"), F.struct(
                F.col("_bucket"), (F.col("_through") - F.col("_range_size")).alias("before")))).alias("_end")))
    ends = materialize(ends)

    rows = sizes.join(ends, same_source(sizes, ends), "left").drop(ends["source"])
    last = rows.filter(F.col("_bucket") == F.col("_end._bucket"))
    in_order = Window.partitionBy("source").orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.col("_end.before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    last = last.withColumn("_extra", (prior + F.col("size") / 2 <= F.col("_budget")).cast("int"))
    rest = rows.filter(F.col("_end").isNull() | (F.col("_bucket") != F.col("_end._bucket"))).withColumn(
        "_extra", (F.col("_end").isNotNull() & (F.col("_bucket") < F.col("_end._bucket"))
                   | F.col("_end").isNull() & (F.col("_budget") > 0)).cast("int"))
    epochs = F.col("_whole") + F.col("_extra")
    return last.unionByName(rest).select(
        F.col("_id").alias(id_col), "source", "size", "source_size", "target",
        epochs.alias("epochs"), (F.col("size") * epochs).alias("taken"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as ``mix`` takes it (rows taken zero times go)."""
    copy = free_name(docs, "copy")
    times = mix.filter("epochs > 0").select(F.col(id_col).alias("_id"), F.explode(F.sequence(F.lit(1), F.col("epochs").cast("int"))).alias(copy))
    return docs.join(times, docs[id_col] == times["_id"]).select(*[docs[c] for c in docs.columns])
