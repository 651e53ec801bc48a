"""Market-data jobs: classify and land payloads, quote and report lookups, feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.operators.asof import asof_lookup, latest_per_day
from stockscope.plans import prices as price_jobs
from stockscope.plans.shared import reuse
from stockscope.sources import payloads as pl
from stockscope.sources.tables import read_table, write_table
from stockscope.functions.parsing import utc_day

QUOTES_TABLE = "quotes"
REPORTS_TABLE = "analyst_reports"
PAYLOAD_QUARANTINE_TABLE = "payload_quarantine"
FETCHED_TABLE = "fetched_payloads"


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct fetch with its status and parsed body (reused within a session)."""
    return reuse(spark, root, "classified_payloads", ("api_payloads",),
                 lambda: pl.classify_payloads(read_table(spark, root, "api_payloads")))


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    return classified(spark, root).select("fetch_id", "kind", "query", "fetched_at", "status", "legacy")


def flatten_quotes(spark: SparkSession, root: str) -> DataFrame:
    return pl.flatten_quotes(classified(spark, root)).drop("quote_json")


def first_provider_report(spark: SparkSession, root: str, provider: str = pl.DEFAULT_PROVIDER) -> DataFrame:
    return pl.first_provider_report(classified(spark, root), provider)


def land_market_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Classify every payload, land quotes, reports and the quarantine; return per-fetch outcomes."""
    cls = classified(spark, root)
    write_table(pl.flatten_quotes(cls), QUOTES_TABLE)
    write_table(pl.reports(cls), REPORTS_TABLE)
    write_table(cls.where(F.col("status") != "ok").select("fetch_id", "kind", "query", "fetched_at", "status", "legacy"),
                PAYLOAD_QUARANTINE_TABLE)
    summary = cls.select("fetch_id", "kind", "status", "legacy", pl.item_count(cls).cast("int").alias("n_items"))
    return write_table(summary, "payload_outcomes")


def payload_error_rates(spark: SparkSession, root: str) -> DataFrame:
    return pl.payload_error_rates(classified(spark, root))


def provider_coverage(spark: SparkSession, root: str) -> DataFrame:
    return pl.provider_coverage(classified(spark, root))


def quote_days(spark: SparkSession, root: str) -> DataFrame:
    """Per (symbol, fetch day) the newest quote of the payloads under ``root`` (reused within a session)."""
    return reuse(spark, root, "quote_days", ("api_payloads",), lambda: quote_events(classified(spark, root)))


def insight_days(spark: SparkSession, root: str) -> DataFrame:
    """Per (query, fetch day) the newest insight fetch and its summary (reused within a session)."""
    return reuse(spark, root, "insight_days", ("api_payloads",), lambda: insight_events(classified(spark, root)))


def quote_events(cls: DataFrame) -> DataFrame:
    """Per (symbol, fetch day) the newest quote: fetched_at, then fetch_id, then smaller position."""
    quotes = pl.flatten_quotes(cls)
    return latest_per_day(
        quotes, "symbol", utc_day("fetched_at"),
        [F.col("fetched_at"), F.col("fetch_id"), -F.col("position")],
        ["fetch_id", "fetched_at", "price", "trailing_pe", "rating", "change_52w_pct", "low_52w",
         "high_52w", "position"])


QUOTE_FIELDS = ["fetch_id", "fetched_at", "price", "trailing_pe", "rating", "change_52w_pct",
                "low_52w", "high_52w"]


def latest_quote_asof(requests_resolved: DataFrame, events: DataFrame) -> DataFrame:
    """Newest quote of each request's ticker fetched on or before its as_of date.

    ``events`` is the per-(symbol, day) reduction of ``quote_events``.
    """
    out = asof_lookup(requests_resolved.select("request_id", "ticker", "as_of"), "ticker", "as_of",
                      events, QUOTE_FIELDS)
    return out.select("request_id", "ticker", *QUOTE_FIELDS)


def insight_events(cls: DataFrame, provider: str = pl.DEFAULT_PROVIDER) -> DataFrame:
    fpr = pl.first_provider_report(cls, provider)
    return latest_per_day(fpr, "query", utc_day("fetched_at"),
                          [F.col("fetched_at"), F.col("fetch_id")], ["fetch_id", "summary"])


def fetch_quotes(spark: SparkSession, root: str, transport: pl.Transport | None = None) -> DataFrame:
    """Fetch one quote payload per distinct securities ticker and land the raw responses."""
    return _fetch(spark, root, "quote", transport)


def fetch_insights(spark: SparkSession, root: str, transport: pl.Transport | None = None) -> DataFrame:
    """Fetch one insight payload per distinct securities ticker and land the raw responses."""
    return _fetch(spark, root, "insight", transport)


def _fetch(spark: SparkSession, root: str, kind: str, transport: pl.Transport | None) -> DataFrame:
    if transport is None:
        url = spark.conf.get("stockscope.market_api.url", None)
        key_env = spark.conf.get("stockscope.market_api.key_env", None)
        transport = pl.http_transport(url, key_env) if url else pl.unconfigured_transport
    fetched = pl.fetch_payloads(read_table(spark, root, "securities"), kind, transport)
    return write_table(fetched.select("fetch_id", "kind", "query", "fetched_at", "http_status", "body", "error"),
                       f"{FETCHED_TABLE}_{kind}")


def quote_history_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Compare each quote's previous close with the stored close of the prior trading day."""
    quotes = pl.flatten_quotes(classified(spark, root)).where(
        F.col("regular_market_time").isNotNull() & F.col("previous_close").isNotNull())
    # the stored day strictly before the quote's day is the newest day <= quote day - 1
    lookups = quotes.select("fetch_id", "position", "symbol", "previous_close",
                            F.date_sub(utc_day("regular_market_time"), 1).alias("_before"))
    current = price_jobs.current(spark, root)
    days = latest_per_day(current, "ticker", F.col("trade_date"), [F.col("trade_date")],
                          ["trade_date", "close_price"])
    out = asof_lookup(lookups, "symbol", "_before", days, ["trade_date", "close_price"])
    rel = F.when(F.col("close_price") != 0,
                 F.col("previous_close") / F.col("close_price").cast("double") - 1.0)
    return out.select("fetch_id", "position", "symbol", "previous_close",
                      F.col("trade_date").alias("ref_date"), F.col("close_price").alias("stored_close"),
                      rel.alias("rel_diff"))
