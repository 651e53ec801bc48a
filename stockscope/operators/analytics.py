"""Per-ticker time-series analytics over the current price table.

All windows partition by ticker and order by trade_date.  The current table
holds one row per (ticker, trading day), so a window partition is bounded by
the number of trading days in the history (about 250 a year) however many
times a popular ticker was re-delivered; growth in data volume adds tickers
and partitions, not longer partitions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.parsing import norm_text


def _by_ticker():
    return Window.partitionBy("ticker").orderBy("trade_date")


def closes(prices: DataFrame) -> DataFrame:
    """Current rows with a close."""
    return prices.where(F.col("close_price").isNotNull())


def daily_returns(prices: DataFrame) -> DataFrame:
    """Day-over-day close return per ticker, skipping gaps and null-close days."""
    w = _by_ticker()
    rows = closes(prices).select(
        "ticker", "trade_date", "close_price",
        F.lag("trade_date").over(w).alias("prev_date"),
        F.lag("close_price").over(w).alias("prev_close"))
    ret = F.when(F.col("prev_close") != 0,
                 F.col("close_price").cast("double") / F.col("prev_close").cast("double") - 1.0)
    return rows.where(F.col("prev_date").isNotNull()).select(
        "ticker", "trade_date", "prev_date", ret.alias("ret"))


def moving_averages(prices: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Mean close over the current row and the n-1 rows before it; null until n rows exist.

    Each mean is a difference of exact decimal running sums (one running
    window and two lags), so the cost does not grow with n.
    """
    base = _by_ticker()
    running = F.sum("close_price").over(base.rowsBetween(Window.unboundedPreceding, 0))
    rows = closes(prices).select("ticker", "trade_date", "close_price", running.alias("_s"),
                                 F.row_number().over(base).alias("_n"))

    def mean_of_last(size):
        before = F.coalesce(F.lag("_s", size).over(base), F.lit(0))
        return F.when(F.col("_n") >= size, ((F.col("_s") - before) / F.lit(size)).cast("double"))

    return rows.select("ticker", "trade_date", "close_price", mean_of_last(short).alias(f"ma{short}"),
                       mean_of_last(long).alias(f"ma{long}"))


def rolling_volatility(returns: DataFrame, size: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``size`` daily returns (null until full)."""
    base = _by_ticker()
    w = base.rowsBetween(-(size - 1), 0)
    rows = returns.where(F.col("ret").isNotNull())
    vol = F.when(F.row_number().over(base) >= size, F.stddev_samp("ret").over(w))
    return rows.select("ticker", "trade_date", vol.alias(f"vol{size}"))


def _ema_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date")
    close = pdf["close_price"].astype("float64")
    out = {"ticker": pdf["ticker"].to_numpy(), "trade_date": pdf["trade_date"].to_numpy()}
    for span in (12, 26):
        out[f"ema{span}"] = close.ewm(span=span, adjust=False).mean().to_numpy()
    frame = pd.DataFrame(out)
    frame["macd"] = frame["ema12"] - frame["ema26"]
    return frame


def ema_macd(prices: DataFrame) -> DataFrame:
    """Recursive 12- and 26-day exponential averages of close and their difference.

    The recursion depends on the whole earlier series, which no bounded
    window frame expresses, so each ticker's series goes through one Arrow
    batch.  The group is bounded by the ticker's trading days.
    """
    rows = closes(prices).select("ticker", "trade_date", "close_price")
    return rows.groupBy("ticker").applyInPandas(
        _ema_frame, "ticker string, trade_date date, ema12 double, ema26 double, macd double")


SCALE = 1_000_000


def _micros(price):
    """A decimal(18,6) price as its exact unscaled long, for fast sliding-frame comparisons."""
    return (price * F.lit(SCALE)).cast("long")


def _from_micros(value):
    return (value.cast("decimal(24,0)") / F.lit(SCALE)).cast("decimal(18,6)")


def trailing_year_stats(prices: DataFrame, days: int = 365) -> DataFrame:
    """52-week low, high, change and row count over trade_date in (d - days, d].

    Computed in linear time instead of re-scanning each sliding frame.  Days
    are cut into blocks of ``days``; a window then covers a prefix of its own
    block and a suffix of the previous one, whose extremes come from running
    (prefix and suffix) windows per block.  The first row of each window --
    for its suffix extremes, its close and its position -- is found by one
    as-of pass per ticker: window starts are unioned with the rows and the
    last row seen is carried backwards in time.  Extremes run on the exact
    unscaled long of each price.
    """
    dn = F.unix_date("trade_date")
    rows = closes(prices).select("ticker", "trade_date", _micros(F.col("close_price")).alias("m"),
                                 dn.alias("dn"), F.floor(dn / F.lit(days)).cast("long").alias("blk"))
    block = Window.partitionBy("ticker", "blk")
    up = block.orderBy("dn").rowsBetween(Window.unboundedPreceding, 0)
    down = block.orderBy(F.desc("dn")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "*", F.min("m").over(up).alias("pmin"), F.max("m").over(up).alias("pmax"),
        F.min("m").over(down).alias("smin"), F.max("m").over(down).alias("smax"),
        F.row_number().over(Window.partitionBy("ticker").orderBy("dn")).alias("rn"))
    found_type = "struct<rn:int,m:bigint,blk:bigint,smin:bigint,smax:bigint>"
    own_type = "struct<trade_date:date,m:bigint,blk:bigint,pmin:bigint,pmax:bigint,rn:int>"
    events = rows.select("ticker", F.col("dn").alias("at"), F.lit(0).alias("side"),
                         F.struct("rn", "m", "blk", "smin", "smax").alias("row"),
                         F.lit(None).cast(own_type).alias("own"))
    starts = rows.select("ticker", (F.col("dn") - F.lit(days - 1)).alias("at"), F.lit(1).alias("side"),
                         F.lit(None).cast(found_type).alias("row"),
                         F.struct("trade_date", "m", "blk", "pmin", "pmax", "rn").alias("own"))
    back = (Window.partitionBy("ticker").orderBy(F.desc("at"), F.asc("side"))
            .rowsBetween(Window.unboundedPreceding, 0))
    found = events.unionByName(starts).select("ticker", "side", "own",
                                              F.last("row", ignorenulls=True).over(back).alias("first"))
    out = found.where(F.col("side") == 1)
    prev_block = F.col("first.blk") == F.col("own.blk") - 1
    low = F.least(F.col("own.pmin"), F.when(prev_block, F.col("first.smin")))
    high = F.greatest(F.col("own.pmax"), F.when(prev_block, F.col("first.smax")))
    base = F.col("first.m")
    change = F.when(base != 0, (F.col("own.m").cast("double") / base.cast("double") - 1.0) * 100.0)
    return out.select(
        "ticker", F.col("own.trade_date").alias("trade_date"), _from_micros(low).alias("low_52w"),
        _from_micros(high).alias("high_52w"), change.alias("change_pct"),
        (F.col("own.rn") - F.col("first.rn") + 1).cast("bigint").alias("n_in_window"))


def industry_daily_returns(returns: DataFrame, securities: DataFrame) -> DataFrame:
    """Equal-weight mean daily return per (industry, trade_date).

    A ticker listed under several industries counts in each; tickers without
    an industry or without a securities row are left out.
    """
    industries = (securities.select("ticker", norm_text(F.col("industry")).alias("industry"))
                  .where(F.col("industry").isNotNull() & F.col("ticker").isNotNull()).distinct())
    rows = returns.where(F.col("ret").isNotNull()).join(industries, "ticker")
    return rows.groupBy("industry", "trade_date").agg(
        F.countDistinct("ticker").alias("n_tickers"), F.avg("ret").alias("avg_ret"))


def approx_close_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th close percentiles per ticker (rank error about n/accuracy)."""
    q = F.percentile_approx("close_price", [0.05, 0.5, 0.95], accuracy)
    return (closes(prices).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("ticker", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of close per ticker, with the peak and trough dates."""
    w = _by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    rows = prices.where(F.col("close_price") > 0).select(
        "ticker", "trade_date", "close_price",
        # running maximum close; among equal closes the earliest date wins
        F.max(F.struct(F.col("close_price"), (-F.unix_date("trade_date")).alias("neg_day")))
        .over(w).alias("peak"))
    rows = rows.select(
        "ticker", "trade_date",
        (F.col("close_price").cast("double") / F.col("peak.close_price").cast("double") - 1.0)
        .alias("drawdown"),
        F.date_from_unix_date(-F.col("peak.neg_day")).alias("peak_date"))
    worst = F.min(F.struct("drawdown", "trade_date", "peak_date")).alias("m")
    return rows.groupBy("ticker").agg(worst).select(
        "ticker", F.col("m.drawdown").alias("max_drawdown"),
        F.col("m.peak_date").alias("peak_date"), F.col("m.trade_date").alias("trough_date"))


def price_gaps(prices: DataFrame) -> DataFrame:
    """Trading days missing from each ticker's history between its first and last day.

    The calendar is every date any ticker trades.  Each present day is paired
    with the ticker's next present day; calendar positions strictly between
    the two are the gaps, so only gaps are generated and no ticker is crossed
    with the whole calendar.  The calendar index is a single ordered pass over
    distinct dates, bounded by the number of trading days.
    """
    days = prices.select("ticker", "trade_date").distinct()
    calendar = (days.select("trade_date").distinct()
                .withColumn("day_idx", F.row_number().over(Window.orderBy("trade_date"))))
    indexed = days.join(F.broadcast(calendar), "trade_date")
    nxt = F.lead("day_idx").over(Window.partitionBy("ticker").orderBy("day_idx"))
    spans = indexed.select("ticker", "day_idx", nxt.alias("next_idx")).where(
        F.col("next_idx") > F.col("day_idx") + 1)
    missing = spans.select("ticker", F.explode(F.sequence(F.col("day_idx") + 1, F.col("next_idx") - 1))
                           .alias("day_idx"))
    return missing.join(F.broadcast(calendar), "day_idx").select(
        "ticker", F.col("trade_date").alias("missing_date"))


def price_quality_report(parsed_lines: DataFrame) -> DataFrame:
    """Per ticker: lines, files, duplicate lines, unreadable dates and closes, days and restated days.

    Each count is a chain of partial aggregations on progressively coarser
    keys, so duplicate copies collapse before any per-ticker shuffle.
    """
    lines = parsed_lines.where(F.col("ticker").isNotNull())
    per_line = lines.groupBy("ticker", "file_path", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("trade_date").isNull()).alias("bad_date"),
        F.count_if(F.col("close_price").isNull()).alias("bad_close"))
    per_file = per_line.groupBy("ticker", "file_path").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        F.sum("bad_date").alias("bad_date"), F.sum("bad_close").alias("bad_close"))
    per_ticker = per_file.groupBy("ticker").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files"),
        (F.sum("n") - F.sum("n_distinct")).alias("n_duplicate_lines"),
        F.sum("bad_date").alias("n_bad_date"), F.sum("bad_close").alias("n_bad_close"))
    day_closes = (lines.where(F.col("trade_date").isNotNull())
                  .groupBy("ticker", "trade_date", "close_price").agg(F.lit(1).alias("_one")))
    per_day = day_closes.groupBy("ticker", "trade_date").agg(
        F.count("close_price").alias("n_close"))
    days = per_day.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("n_close") >= 2).alias("n_restated_days"))
    out = per_ticker.join(days, "ticker", "left")
    return out.select(
        "ticker", "n_lines", "n_files", "n_duplicate_lines", "n_bad_date", "n_bad_close",
        F.coalesce("n_days", F.lit(0)).alias("n_days"),
        F.coalesce("n_restated_days", F.lit(0)).alias("n_restated_days"))
