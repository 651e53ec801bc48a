"""Price jobs: ingest, quarantine, merge, lookups and per-ticker analytics."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.operators import analytics, correlations, history
from stockscope.plans.shared import input_state, reuse
from stockscope.sources import price_files
from stockscope.sources.tables import read_parts, read_table, replace_parts, table_path, write_table
from stockscope.streaming.sources import run_to_end, table_stream

PRICES_TABLE = "prices"
TYPED_PRICES_TABLE = "prices_typed"
QUARANTINE_TABLE = "price_quarantine"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_rows")


def current(spark: SparkSession, root: str) -> DataFrame:
    """The current price table derived from the landed lines under ``root`` (reused within a session)."""
    return reuse(spark, root, "current_prices", ("price_rows",),
                 lambda: price_files.current_prices(_lines(spark, root)))


def ticker_from_filename(spark: SparkSession, root: str) -> DataFrame:
    return price_files.ticker_from_filename(_lines(spark, root))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    return price_files.normalize_columns(_lines(spark, root))


def typed_prices(spark: SparkSession, root: str) -> DataFrame:
    return price_files.typed_prices(_lines(spark, root))


def quarantine_price_rows(spark: SparkSession, root: str) -> DataFrame:
    return price_files.quarantine_price_rows(_lines(spark, root))


def ingest_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Type every landed line, write the typed table and the quarantine, return the typed table."""
    lines = _lines(spark, root)
    write_table(price_files.quarantine_price_rows(lines).where(F.col("reason") == "no_ticker"),
                QUARANTINE_TABLE)
    typed = price_files.ingest_price_files(lines).select(*price_files.TYPED_COLUMNS)
    return write_table(typed, TYPED_PRICES_TABLE)


def union_price_feeds(spark: SparkSession, root: str) -> DataFrame:
    """All landed lines of every feed with the feed's name, duplicates kept, in one scan."""
    return _lines(spark, root).select(price_files.feed_of(F.col("file_path")).alias("feed"), "file_path", "line_no",
                                      "date_text", "close_text", "volume_text", "ingested_at")


def overwrite_prices_table(spark: SparkSession, root: str, name: str = "prices_snapshot",
                           fmt: str = "parquet") -> DataFrame:
    """Replace the named table with the typed prices and scan it back."""
    return write_table(price_files.typed_prices(_lines(spark, root)), name, fmt=fmt)


# Bumped whenever the layout of the stored prices changes.
PRICES_LAYOUT_VERSION = 2
PRICE_GROUPS = 16
#: Input state up to which the stored prices of a session and folder are merged.
_MERGED: dict[tuple, tuple] = {}


def _price_groups(spark: SparkSession) -> int:
    return int(spark.conf.get("stockscope.price_groups", str(PRICE_GROUPS)))


def prices_table_name(spark: SparkSession, root: str) -> str:
    """The current prices table fed by the landing folder ``root`` (one table per folder and number of groups)."""
    return f"{PRICES_TABLE}_v{PRICES_LAYOUT_VERSION}_{zlib.crc32(root.rstrip('/').encode()):08x}_{_price_groups(spark)}"


def merge_deliveries(spark: SparkSession, root: str) -> str:
    """Merge landed price files that are new since the last run into the stored prices; returns the table's name.

    Stored prices lie in groups of tickers, sorted by ticker and day.  A stream's
    checkpoint knows which landed files were read.  New lines are reduced to the
    latest delivery per ticker and day and merged with the stored rows of their
    groups only; files of other groups stay untouched.  After a stop the same
    files are merged again, which changes nothing.
    """
    name, groups = prices_table_name(spark, root), _price_groups(spark)

    def merge(batch: DataFrame, _: int) -> None:
        group = F.pmod(F.crc32("ticker"), F.lit(groups)).cast("int").alias("price_group")
        new = price_files.latest_delivery_wins(price_files.ingest_price_files(batch)).persist()
        touched = [row[0] for row in new.select(group).distinct().collect()]
        if touched:
            merged = price_files.merge_price_deliveries(read_parts(new.sparkSession, name, touched), new)
            in_order = merged.select("*", group).repartitionByRange("price_group", "ticker", "trade_date") \
                .sortWithinPartitions("price_group", "ticker", "trade_date")
            replace_parts(in_order, name, "price_group")
        new.unpersist()

    lines = table_stream(spark, root, "price_rows", at_once=True)
    run_to_end(lines.writeStream.foreachBatch(merge), f"{table_path(spark, name)}/_stream")
    return name


def stored(spark: SparkSession, root: str, ticker: str | None = None) -> DataFrame:
    """The stored current prices (of one ticker's group, if given), merged up to the landed files first."""
    key, state = (spark.sparkContext.applicationId, prices_table_name(spark, root)), input_state(spark, root, ("price_rows",))
    if _MERGED.get(key) != state:
        merge_deliveries(spark, root)
        _MERGED[key] = state
    group = None if ticker is None else [zlib.crc32(ticker.encode()) % _price_groups(spark)]
    found = read_parts(spark, key[1], group)
    return (found if found is not None else spark.createDataFrame([], price_files.CURRENT_SCHEMA)).drop("line_no")


def upsert_price_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Merge new deliveries into the stored prices and return all current rows."""
    merge_deliveries(spark, root)
    return stored(spark, root)


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    files = price_files.ticker_from_filename(_lines(spark, root))
    return files.select("ticker").where(F.col("ticker").isNotNull()).distinct()


def filter_ticker(spark: SparkSession, root: str, ticker: str = "LMDA") -> DataFrame:
    return history.filter_ticker(stored(spark, root, ticker), ticker).select(
        "ticker", "trade_date", "close_price", "volume")


def filter_lookback(spark: SparkSession, root: str, years: int = 2, as_of: str = "2021-03-31",
                    include_future: bool = False) -> DataFrame:
    rows = history.filter_lookback(stored(spark, root), years, as_of, include_future=include_future)
    return rows.select("ticker", "trade_date", "close_price", "volume")


def price_history(spark: SparkSession, root: str, ticker: str = "QVRN", years: int = 1,
                  as_of: str = "2024-06-28") -> DataFrame:
    return history.price_history(stored(spark, root, ticker), ticker, years, as_of)


def batch_price_history(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "advice_requests")
    return history.batch_price_history(requests, current(spark, root))


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "advice_requests")
    return history.history_summary(requests, current(spark, root))


def price_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_quality_report(price_files.parse_price_lines(_lines(spark, root)))


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_gaps(current(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_returns(current(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return analytics.moving_averages(current(spark, root))


def rolling_volatility_20d(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_volatility(analytics.daily_returns(current(spark, root)), 20)


def ema_macd(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ema_macd(current(spark, root))


def trailing_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.trailing_year_stats(current(spark, root))


def industry_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    returns = analytics.daily_returns(current(spark, root))
    return analytics.industry_daily_returns(returns, read_table(spark, root, "securities"))


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_close_quantiles(current(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return analytics.max_drawdown(current(spark, root))


def stock_correlations(spark: SparkSession, root: str, min_days: int = 60) -> DataFrame:
    """Correlation of the daily returns of every two stocks, over days that both have a positive close."""
    return correlations.stock_correlations(analytics.daily_returns(current(spark, root).where("close_price > 0")), min_days)
