"""Price history lookups: single-ticker filters and batched per-request windows.

A lookback of ``years`` covers ``days_per_year * years`` days ending at an
explicit ``as_of`` (both ends included); 400 days per year is the tool's
convention.  ``as_of`` is always an argument, never the clock, and rows after
it are excluded unless asked for.

Batched lookups are range joins (ticker equal, date inside the request's
window).  They are expressed as an equi-join on (ticker, 32-day bucket): each
request window is exploded into the few buckets it touches, so the join never
pairs a request with prices outside its window's buckets, and a bucket of the
current table holds at most 32 rows per ticker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.operators.asof import asof_lookup, latest_per_day

DAYS_PER_YEAR = 400
BUCKET_DAYS = 32
# Over 400 years, which is before the first stock exchange: longer lookbacks cannot find more.
MAX_LOOKBACK_DAYS = 150_000


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def lookback_days(years: Column, days_per_year: int = DAYS_PER_YEAR) -> Column:
    """Days in a lookback: null years count as 1, zero or fewer years give the as_of day only."""
    days = F.greatest(F.coalesce(years.cast("long"), F.lit(1)), F.lit(0)) * F.lit(days_per_year)
    return F.when(years > MAX_LOOKBACK_DAYS, MAX_LOOKBACK_DAYS).otherwise(F.least(days, F.lit(MAX_LOOKBACK_DAYS))).cast("int")


def distinct_tickers(prices: DataFrame) -> DataFrame:
    """Tickers present in a price table (exact comparison, nulls left out)."""
    return prices.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def filter_ticker(prices: DataFrame, ticker: str) -> DataFrame:
    """Rows of one ticker, matched exactly (case and spaces matter)."""
    return prices.where(F.col("ticker") == F.lit(ticker))


def filter_lookback(prices: DataFrame, years: int, as_of, days_per_year: int = DAYS_PER_YEAR,
                    include_future: bool = False) -> DataFrame:
    """Rows whose trade_date lies in the trailing window ending at ``as_of``.

    The bounds are literal dates compared with the bare column, so Parquet
    scans receive them as pushed filters.
    """
    end = _as_date(as_of)
    days = min(max(int(years), 0) * days_per_year, MAX_LOOKBACK_DAYS)
    cond = F.col("trade_date") >= F.date_sub(end, days)
    if not include_future:
        cond = cond & (F.col("trade_date") <= end)
    return prices.where(cond)


def price_history(prices: DataFrame, ticker: str, years: int, as_of,
                  days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """One ticker's (trade_date, close_price, volume) in the lookback, oldest first."""
    rows = filter_lookback(filter_ticker(prices, ticker), years, as_of, days_per_year)
    return rows.select("trade_date", "close_price", "volume").orderBy("trade_date")


def _bucket(date_col: Column) -> Column:
    return F.floor(F.unix_date(date_col) / F.lit(BUCKET_DAYS)).cast("int")


def window_join(keys: DataFrame, prices: DataFrame, price_cols: list[str]) -> DataFrame:
    """Pair every key (ticker, start_date, end_date, ...) with its prices in [start, end].

    ``keys`` must carry ``ticker``, ``start_date`` and ``end_date``.  Each key
    is exploded into the 32-day buckets its window touches; prices get their
    bucket, and the two sides meet on an equi-join of (ticker, bucket).
    """
    k = keys.withColumn(
        "_bucket", F.explode(F.sequence(_bucket(F.col("start_date")), _bucket(F.col("end_date")))))
    p = prices.select(F.col("ticker").alias("_pt"), "trade_date", *price_cols) \
        .withColumn("_pbucket", _bucket(F.col("trade_date")))
    joined = k.join(p, (k["ticker"] == p["_pt"]) & (k["_bucket"] == p["_pbucket"]))
    return joined.where(F.col("trade_date").between(F.col("start_date"), F.col("end_date"))) \
        .drop("_bucket", "_pbucket", "_pt")


def request_windows(requests: DataFrame, ticker: Column, days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """(request_id, ticker, start_date, end_date) for requests with a ticker."""
    return (requests.select(
        "request_id", ticker.alias("ticker"), F.col("as_of").alias("end_date"),
        lookback_days(F.col("years"), days_per_year).alias("_days"))
        .where(F.col("ticker").isNotNull())
        .select("request_id", "ticker", F.date_sub("end_date", F.col("_days")).alias("start_date"),
                "end_date"))


def batch_price_history(requests: DataFrame, prices: DataFrame, days_per_year: int = DAYS_PER_YEAR,
                        first: int | None = None, row: Column | None = None) -> DataFrame:
    """Every request's history rows at once: one row per (request_id, trade_date).

    The request's ticker is trimmed but its case is kept; a request without a
    ticker or without matching rows contributes nothing.  With ``first`` and
    ``row`` the rows come folded, see ``first_history_rows``.
    """
    if first is not None:
        return first_history_rows(requests, prices, first, row, days_per_year)
    keys = request_windows(requests, F.nullif(F.trim(F.col("ticker")), F.lit("")), days_per_year)
    rows = window_join(keys, prices, ["close_price", "volume"])
    return rows.select("request_id", "ticker", "trade_date", "close_price", "volume")


def first_history_rows(requests: DataFrame, prices: DataFrame, first: int, row: Column,
                       days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """``batch_price_history`` folded: per request its number of rows (``n_rows``) and its ``first`` earliest ones (``head``).

    ``row`` is what ``head`` holds of a price row.  Prices are numbered per ticker
    by day, so the rows of a window are a stretch of numbers, whose ends two as-of
    lookups find.  Each ticker's rows lie in chunks that overlap by ``first`` rows: any
    head is part of one chunk, so no request meets its rows one by one, and
    heads aren't shuffled.  Requests without a ticker or rows have an empty head.
    """
    numbered = prices.where("ticker IS NOT NULL AND trade_date IS NOT NULL").select(
        "ticker", "trade_date", row.alias("row"), F.row_number().over(Window.partitionBy("ticker").orderBy("trade_date")).alias("number"))
    chunk = F.floor((F.col("number") - 1) / first).cast("int")
    chunks = numbered.withColumn("chunk", F.explode(F.array(chunk, chunk - 1))).where("chunk >= 0").groupBy("ticker", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("number", "row")))["row"].alias("rows"))
    days = latest_per_day(numbered, "ticker", F.col("trade_date"), [F.col("number")], ["number"])
    ticker = F.nullif(F.trim(F.col("ticker")), F.lit(""))
    windows = request_windows(requests, ticker, days_per_year).withColumn("eve", F.date_sub("start_date", 1))
    for day, name in (("eve", "before"), ("end_date", "through")):
        windows = asof_lookup(windows, "ticker", day, days, ["number"]).withColumn(name, F.coalesce("number", F.lit(0))).drop("number")
    places = windows.select("request_id", "ticker", (F.col("through") - F.col("before")).cast("bigint").alias("n_rows"),
                            F.floor(F.col("before") / first).cast("int").alias("chunk"), (F.col("before") % first + 1).alias("place"))
    none = F.array().cast("array<string>")
    heads = places.where("n_rows > 0").join(chunks, ["ticker", "chunk"]).select(
        "request_id", "n_rows", F.slice("rows", F.col("place"), F.least("n_rows", F.lit(first)).cast("int")).alias("head"))
    without = places.where("n_rows <= 0").select("request_id").unionByName(requests.where(ticker.isNull()).select("request_id"))
    return heads.unionByName(without.select("request_id", F.lit(0).cast("bigint").alias("n_rows"), none.alias("head")))


def _partial_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable statistics of price rows grouped by ``keys``."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min(F.struct("trade_date", "close_price")).alias("first"),
        F.max(F.struct("trade_date", "close_price")).alias("last"),
        F.min("close_price").alias("low"),
        F.max("close_price").alias("high"),
        F.sum("volume").cast("double").alias("vol_sum"),
        F.count("volume").alias("vol_cnt"))


def summarize_windows(keys: DataFrame, prices: DataFrame) -> DataFrame:
    """Summary of each distinct (ticker, start_date, end_date) window.

    Requests sharing a window are summarised once.  A window is split into
    32-day buckets: buckets it covers entirely use statistics precomputed
    once per (ticker, bucket), and only the two boundary buckets are read row
    by row.  A window of n days thus touches about n / 32 summary rows plus
    at most 64 price rows, instead of all of its rows.
    """
    distinct_keys = keys.select("ticker", "start_date", "end_date").distinct()
    win = ["ticker", "start_date", "end_date"]
    k = distinct_keys.select(*win, _bucket(F.col("start_date")).alias("_bs"), _bucket(F.col("end_date")).alias("_be"))
    k = k.withColumn("_bucket", F.explode(F.sequence(F.col("_bs"), F.col("_be"))))
    full = k.where((F.col("_bucket") > F.col("_bs")) & (F.col("_bucket") < F.col("_be")))
    edge = k.where((F.col("_bucket") == F.col("_bs")) | (F.col("_bucket") == F.col("_be")))
    p = prices.select(F.col("ticker").alias("_pt"), "trade_date", "close_price", "volume",
                      _bucket(F.col("trade_date")).alias("_pbucket"))
    bucket_stats = _partial_stats(p, ["_pt", "_pbucket"])
    full_stats = full.join(bucket_stats, (full["ticker"] == bucket_stats["_pt"]) &
                           (full["_bucket"] == bucket_stats["_pbucket"])).select(
        *win, "cnt", "first", "last", "low", "high", "vol_sum", "vol_cnt")
    edge_rows = edge.join(p, (edge["ticker"] == p["_pt"]) & (edge["_bucket"] == p["_pbucket"])).where(
        F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
    edge_stats = _partial_stats(edge_rows, win)
    agg = full_stats.unionByName(edge_stats).groupBy(*win).agg(
        F.sum("cnt").alias("n_bars"),
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("low").alias("low_close"), F.max("high").alias("high_close"),
        (F.sum("vol_sum") / F.sum("vol_cnt")).alias("avg_volume"))
    out = agg.select(*win, "n_bars", F.col("first.trade_date").alias("first_date"),
                     F.col("last.trade_date").alias("last_date"), F.col("first.close_price").alias("first_close"),
                     F.col("last.close_price").alias("last_close"), "low_close", "high_close", "avg_volume")
    pct = F.when(F.col("first_close") != 0,
                 (F.col("last_close").cast("double") / F.col("first_close").cast("double") - 1.0) * 100.0)
    return out.withColumn("pct_change", pct)


def history_summary(requests: DataFrame, prices: DataFrame, ticker: Column | None = None,
                    days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """One summary row per request over its history window.

    ``ticker`` is the column expression naming each request's ticker (by
    default the request's own ticker, trimmed).  Without rows: n_bars is 0 and
    every other value null.
    """
    tick = ticker if ticker is not None else F.nullif(F.trim(F.col("ticker")), F.lit(""))
    keys = request_windows(requests, tick, days_per_year)
    summary = summarize_windows(keys, prices)
    per_request = keys.join(summary, ["ticker", "start_date", "end_date"], "left")
    out = requests.select("request_id", "as_of").join(per_request.drop("ticker"), "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce(F.col("n_bars"), F.lit(0)).cast("bigint").alias("n_bars"),
        "first_date", "last_date", "first_close", "last_close", "low_close", "high_close",
        "pct_change", "avg_volume",
        F.datediff(F.col("as_of"), F.col("last_date")).alias("stale_days"),
    )
