"""Market-data payloads: classification, typed quotes, analyst reports and fetching.

A payload is one logged fetch of the quote or insight service with the body
kept as returned.  Bodies are read as JSON, or as Python-literal text when an
older client logged ``str(dict)``; anything else is classified, never fatal.
"""

from __future__ import annotations

import datetime as dt
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.jsontext import (is_json_null, parse_body, varray, vbool, vnumber, vpath,
                                           vstring, vtext)
from stockscope.functions.parsing import utc_day

# Provider whose report the insight tool quotes.
DEFAULT_PROVIDER = "Argus Research"

STATUSES = ["ok", "empty", "malformed", "api_error", "transport_error"]


def distinct_fetches(payloads: DataFrame) -> DataFrame:
    """One row per fetch_id (a fetch logged twice is an identical copy)."""
    return payloads.dropDuplicates(["fetch_id"])


def _expected_list(doc: Column, kind: Column) -> Column:
    return (F.when(kind == "quote", varray(doc, "$.quoteResponse.result"))
            .when(kind == "insight", varray(doc, "$.finance.result.reports")))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Label every distinct fetch ok, empty, malformed, api_error or transport_error.

    Keeps the parsed document (``doc``, VARIANT) and the expected list
    (``items``) for the jobs that read quotes and reports.
    """
    fetches = distinct_fetches(payloads)
    doc, legacy = parse_body(F.col("body"))
    parsed = fetches.select("fetch_id", "kind", "query", "fetched_at", "http_status", "error", "body",
                            doc.alias("doc"), legacy.alias("legacy"))
    api_err = ~is_json_null(vpath(F.col("doc"), "$.quoteResponse.error")) | \
        ~is_json_null(vpath(F.col("doc"), "$.finance.error"))
    items = _expected_list(F.col("doc"), F.col("kind"))
    status = (F.when(F.col("http_status").isNull() | F.col("error").isNotNull(), F.lit("transport_error"))
              .when(F.col("http_status") != 200, F.lit("api_error"))
              .when(F.col("body").isNull() | F.col("doc").isNull(), F.lit("malformed"))
              .when(api_err, F.lit("api_error"))
              .when(items.isNull(), F.lit("malformed"))
              .when(F.size(items) == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return parsed.select("fetch_id", "kind", "query", "fetched_at", status.alias("status"),
                         F.coalesce(F.col("legacy"), F.lit(False)).alias("legacy"),
                         "doc", items.alias("items"))


def item_count(classified: DataFrame) -> Column:
    return F.when(F.col("status") == "ok", F.size("items")).otherwise(F.lit(0))


def _leading_number(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, r"^\s*([+-]?[0-9]+(\.[0-9]+)?)", 1), F.lit("")).try_cast("double")


def flatten_quotes(classified: DataFrame) -> DataFrame:
    """One typed row per element of every ok quote payload's result list."""
    ok = classified.where((F.col("kind") == "quote") & (F.col("status") == "ok"))
    elems = ok.select("fetch_id", "fetched_at", F.posexplode("items").alias("position", "q"))
    q = F.col("q")
    rating_text = vstring(q, "$.averageAnalystRating")
    return elems.select(
        "fetch_id", F.col("position").cast("int").alias("position"), "fetched_at",
        vstring(q, "$.symbol").alias("symbol"),
        vstring(q, "$.longName").alias("long_name"),
        vstring(q, "$.currency").alias("currency"),
        vnumber(q, "$.regularMarketPrice").alias("price"),
        vnumber(q, "$.regularMarketPreviousClose").alias("previous_close"),
        vnumber(q, "$.regularMarketChangePercent").alias("change_pct"),
        F.timestamp_seconds(vnumber(q, "$.regularMarketTime", "bigint")).alias("regular_market_time"),
        F.timestamp_seconds(vnumber(q, "$.preMarketTime", "bigint")).alias("pre_market_time"),
        vnumber(q, "$.fiftyTwoWeekLow").alias("low_52w"),
        vnumber(q, "$.fiftyTwoWeekHigh").alias("high_52w"),
        vnumber(q, "$.fiftyTwoWeekChangePercent").alias("change_52w_pct"),
        vnumber(q, "$.fiftyTwoWeekHighChangePercent").alias("high_change_52w"),
        vnumber(q, "$.fiftyDayAverage").alias("avg_50d"),
        vnumber(q, "$.twoHundredDayAverage").alias("avg_200d"),
        vnumber(q, "$.averageDailyVolume3Month", "bigint").alias("avg_volume_3m"),
        vnumber(q, "$.marketCap", "bigint").alias("market_cap"),
        vnumber(q, "$.trailingPE").alias("trailing_pe"),
        vnumber(q, "$.trailingAnnualDividendYield").alias("dividend_yield"),
        rating_text.alias("rating_text"),
        _leading_number(rating_text).alias("rating"),
        vbool(q, "$.tradeable").alias("tradeable"),
        F.to_json(q).alias("quote_json"),
    )


def first_provider_report(classified: DataFrame, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    """The first report of ``provider`` in each ok or empty insight payload, in array order.

    Reports without a provider are skipped; the first match wins even when
    newer reports follow.  The array is filtered in place, without a shuffle.
    """
    fetches = classified.where((F.col("kind") == "insight") & F.col("status").isin("ok", "empty"))
    match = F.try_element_at(
        F.filter("items", lambda r: vstring(r, "$.provider") == F.lit(provider)), F.lit(1))
    return fetches.select(
        "fetch_id", "query", "fetched_at", F.size("items").alias("n_reports"),
        vtext(vpath(match, "$.id")).alias("report_id"),
        vtext(vpath(match, "$.summary")).alias("summary"))


def reports(classified: DataFrame) -> DataFrame:
    """One row per report object of every ok insight payload, in array order."""
    ok = classified.where((F.col("kind") == "insight") & (F.col("status") == "ok"))
    rows = ok.select("fetch_id", "fetched_at", vstring(F.col("doc"), "$.finance.result.symbol").alias("symbol"),
                     F.posexplode("items").alias("position", "r"))
    r = F.col("r")
    return rows.select(
        "fetch_id", "fetched_at", "symbol", F.col("position").cast("int").alias("position"),
        vtext(vpath(r, "$.id")).alias("report_id"),
        vstring(r, "$.provider").alias("provider"),
        vstring(r, "$.reportDate").alias("report_date"),
        vstring(r, "$.reportTitle").alias("report_title"),
        vstring(r, "$.summary").alias("summary"))


def provider_coverage(classified: DataFrame) -> DataFrame:
    """Distinct reports and latest report date per (provider, symbol)."""
    rows = reports(classified).where(F.col("provider").isNotNull() & F.col("report_id").isNotNull())
    day = F.try_to_date(F.substring("report_date", 1, 10), "yyyy-MM-dd")
    per_report = rows.groupBy("provider", "symbol", "report_id").agg(F.max(day).alias("day"))
    return per_report.groupBy("provider", "symbol").agg(
        F.count(F.lit(1)).alias("n_reports"), F.max("day").alias("latest_report_date"))


def payload_error_rates(classified: DataFrame) -> DataFrame:
    """Daily counts of fetch outcomes per payload kind."""
    counts = [F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES]
    return classified.groupBy("kind", utc_day("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_fetches"), *counts, F.count_if("legacy").alias("n_legacy"))


# ---------------------------------------------------------------- fetching

Transport = Callable[[str, str], tuple[int | None, str | None, str | None]]


def http_transport(base_url: str, api_key_env: str | None = None, timeout: float = 10.0) -> Transport:
    """A transport calling ``<base_url>/<kind>`` with the symbol as query parameter.

    The API key is read inside the task from the named environment variable,
    so it never enters a plan or a table.
    """

    def call(kind: str, symbol: str):
        param = "symbols" if kind == "quote" else "symbol"
        url = f"{base_url.rstrip('/')}/{kind}?{urllib.parse.urlencode({param: symbol})}"
        headers = {}
        if api_key_env and os.environ.get(api_key_env):
            headers["x-api-key"] = os.environ[api_key_env]
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), None
        except Exception as exc:  # any transport failure becomes a row, never a failed task
            return None, None, f"{type(exc).__name__}: {exc}"

    return call


def unconfigured_transport(kind: str, symbol: str):
    """Used when no endpoint is configured: records a transport error without a network call."""
    return None, None, "no market data endpoint configured"


def fetch_payloads(tickers: DataFrame, kind: str, transport: Transport | None = None,
                   parallelism: int = 8) -> DataFrame:
    """Call the service once per distinct ticker and return raw responses as rows.

    Concurrency is bounded by ``parallelism`` partitions.  Spark may rerun a
    task, so callers land the result (``write_table``) before using it.
    """
    call = transport or unconfigured_transport
    distinct = tickers.select(F.col("ticker")).where(F.col("ticker").isNotNull()).distinct() \
        .repartition(parallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for symbol in pdf["ticker"]:
                fetched_at = dt.datetime.now(dt.timezone.utc)
                status, body, error = call(kind, symbol)
                out.append((kind, symbol, fetched_at, status, body, error))
            yield pd.DataFrame(out, columns=["kind", "query", "fetched_at", "http_status", "body", "error"])

    schema = "kind string, query string, fetched_at timestamp, http_status int, body string, error string"
    raw = distinct.mapInPandas(run, schema)
    return raw.withColumn("fetch_id", F.xxhash64("kind", "query", "fetched_at"))
