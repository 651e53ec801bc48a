"""Past requests answered from what was known when they were submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.parsing import MICROS_PER_DAY, norm_text
from stockscope.operators import history
from stockscope.operators import requests as rq
from stockscope.operators.asof import asof_moment
from stockscope.sources.price_files import ingest_price_files

SIGNALS = ["trend", "valuation", "rating_score", "fit", "risk"]


def close_versions(lines: DataFrame) -> DataFrame:
    """Every close that was ever current for a ticker and day, with the time from which and until which it was."""
    landed = ingest_price_files(lines).where("trade_date IS NOT NULL").groupBy("ticker", "trade_date", "ingested_at").agg(
        F.max(F.struct("file_path", "line_no", "close_price")).alias("w"))
    later = F.lead("ingested_at").over(Window.partitionBy("ticker", "trade_date").orderBy("ingested_at"))
    return landed.select("ticker", "trade_date", F.col("w.close_price").alias("close_price"),
                         F.col("ingested_at").alias("since"), later.alias("until"))


def known_history(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per request with prices: ``last_date`` and ``pct_change`` of its history as it stood at ``submitted_at``."""
    windows = history.request_windows(requests, F.col("ticker")).join(requests.select("request_id", "submitted_at"), "request_id")
    bars = history.window_join(windows, versions, ["close_price", "since", "until"]).where(
        "since <= submitted_at AND (until IS NULL OR until > submitted_at)")
    ends = bars.groupBy("request_id").agg(F.min(F.struct("trade_date", "close_price")).alias("first"),
                                          F.max(F.struct("trade_date", "close_price")).alias("last"))
    first, last = F.col("first.close_price"), F.col("last.close_price")
    return ends.select("request_id", F.col("last.trade_date").alias("last_date"),
                       F.when(first != 0, (last.cast("double") / first.cast("double") - 1.0) * 100.0).alias("pct_change"))


def recommend_as_known(requests: DataFrame, securities: DataFrame, profiles: DataFrame, lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """The rule's signals, score and verdict for each request from data landed by its ``submitted_at``.

    ``requests`` are resolved ones.  Securities carry no load time and are used as
    they are.  Price history is only read for requests whose quote gives no yearly change.
    """
    end_of_day = F.timestamp_micros((F.unix_date("as_of").cast("bigint") + 1) * MICROS_PER_DAY - 1)
    asked = requests.withColumn("moment", F.least("submitted_at", end_of_day))
    quoted = asof_moment(asked, "ticker", "moment", quotes.withColumnRenamed("symbol", "ticker"), "fetched_at",
                         [F.col("fetched_at"), F.col("fetch_id"), -F.col("position")],
                         ["trailing_pe", "rating", "change_52w_pct", "low_52w", "high_52w"])
    preferences = ["preferred_industries", "preferred_stock_types", "risk_tolerance"]
    known = asof_moment(quoted, "customer_id", "submitted_at", profiles, "updated_at", [F.col("updated_at")], preferences)
    past = known_history(quoted.where("change_52w_pct IS NULL"), close_versions(lines))
    evidence = known.join(past, "request_id", "left").join(rq.security_attributes(securities), "ticker", "left").withColumn(
        "stale", F.coalesce(F.datediff("as_of", "last_date") > rq.STALE_AFTER_DAYS, F.lit(True)))
    industry_match, type_match = rq.preference_matches()
    evidence = evidence.withColumns({"industry_match": industry_match, "type_match": type_match,
                                     "risk_tolerance": norm_text(F.col("risk_tolerance"))})
    return rq.score(evidence).select("request_id", *SIGNALS, "score", "verdict")


def compare_answers(then: DataFrame, now: DataFrame) -> DataFrame:
    """Both scores and verdicts per request, and the signals whose values differ."""
    changed = F.array_compact(F.array(*[F.when(F.col(f"then.{s}") != F.col(f"now.{s}"), F.lit(s)) for s in SIGNALS]))
    return then.alias("then").join(now.alias("now"), "request_id").select(
        "request_id", F.col("then.score").alias("score_then"), F.col("then.verdict").alias("verdict_then"),
        F.col("now.score").alias("score_now"), F.col("now.verdict").alias("verdict_now"), changed.alias("changed_signals"))
