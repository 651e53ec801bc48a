"""As-of lookups: for each (key, day), the newest event of that key on or before the day.

Spark has no as-of join, and a range join of requests against events would
pair every request with every earlier event of its key.  Instead:

1. events are reduced to the single best event per (key, day) -- a partial
   aggregation, so a hot key collapses map-side;
2. the distinct lookup (key, day) pairs and the reduced events are unioned
   and ordered per key by day, events before lookups on the same day; the
   last event seen so far is carried forward with ``last(..., ignorenulls)``.
   Both sides now hold at most one row per key and calendar day, so a window
   partition is bounded by the calendar, not by the data volume;
3. the answers join back to the lookups on (key, day), an equi-join that
   adaptive execution can split when one key dominates.

Because days partition time, the best event of the latest day with events
is the best event overall up to that day, so carrying the per-day best
forward is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.parsing import utc_day


def latest_per_day(events: DataFrame, key: str, day: Column, order: list[Column],
                   payload: list[str]) -> DataFrame:
    """One row per (key, day): the event with the greatest ``order`` struct, and its payload."""
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in payload])).alias("_best")
    return (events.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("_key"), day.alias("_day")).agg(best))


def asof_lookup(lookups: DataFrame, key: str, day: str, events_per_day: DataFrame,
                payload: list[str]) -> DataFrame:
    """Attach to every lookup row the newest reduced event with the same key and day <= its day.

    ``events_per_day`` comes from ``latest_per_day``.  Payload columns are
    null when there is no such event.
    """
    wanted = lookups.select(F.col(key).alias("_key"), F.col(day).alias("_day")) \
        .where(F.col("_key").isNotNull() & F.col("_day").isNotNull()).distinct()
    ev = events_per_day.select("_key", "_day", F.lit(0).alias("_side"), "_best")
    lk = wanted.select("_key", "_day", F.lit(1).alias("_side"),
                       F.lit(None).cast(events_per_day.schema["_best"].dataType).alias("_best"))
    w = (Window.partitionBy("_key").orderBy("_day", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = ev.unionByName(lk).select(
        "_key", "_day", "_side", F.last("_best", ignorenulls=True).over(w).alias("_found"))
    answers = carried.where(F.col("_side") == 1).select(
        "_key", "_day", *[F.col(f"_found.{c}").alias(c) for c in payload])
    cond = (lookups[key] == answers["_key"]) & (lookups[day] == answers["_day"])
    return lookups.join(answers, cond, "left").drop("_key", "_day")


def asof_moment(lookups: DataFrame, key: str, moment: str, events: DataFrame, at: str, order: list[Column],
                payload: list[str]) -> DataFrame:
    """Attach to every lookup row the newest event with the same key whose time ``at`` is not after ``moment``.

    Events of the moment's own day are compared by time, within that day of the
    key; without one, the newest event of an earlier day counts.  So no window
    partition holds more than a key's calendar or one of its days.
    """
    events = events.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    own_day = latest_per_day(events.withColumn("_slot", F.struct(F.col(key).alias("k"), utc_day(at).alias("d"))), "_slot", F.col(at),
                             order, [at, *payload])
    slot = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("k"), utc_day(moment).alias("d")))
    asked = lookups.withColumns({"_slot": slot, "_eve": F.date_sub(utc_day(moment), 1)})
    same_day = asof_lookup(asked, "_slot", moment, own_day, [at, *payload]).select(
        *lookups.columns, "_eve", F.when(F.col(at).isNotNull(), F.struct(*payload)).alias("_same"))
    found = asof_lookup(same_day, key, "_eve", latest_per_day(events, key, utc_day(at), order, payload), payload)
    return found.select(*lookups.columns, *[F.when(F.col("_same").isNotNull(), F.col(f"_same.{c}")).otherwise(F.col(c)).alias(c)
                                            for c in payload])
