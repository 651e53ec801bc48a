"""Landed daily price files: ticker derivation, cell typing, quarantine and merge.

A landed line is one data line of a ``<TICKER>_prices.csv`` file with its
cells kept as text (the ``price_rows`` table, or CSV files read by
``read_price_csv``).  The jobs here turn those lines into typed prices, set
aside lines that cannot be used, and merge re-deliveries into one current row
per (ticker, trade_date) with the latest delivery winning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockscope.functions.parsing import (file_name, parse_decimal, parse_iso_date,
                                          parse_whole_number, ticker_from_file_name)

# Raw text columns and the price file header each one holds.
HEADER_OF_COLUMN = {
    "date_text": "Date",
    "open_text": "Open",
    "high_text": "High",
    "low_text": "Low",
    "close_text": "Close",
    "adj_close_text": "Adj Close",
    "volume_text": "Volume",
}

TYPED_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close_price", "adj_close",
                 "volume", "file_path", "line_no", "ingested_at"]

CURRENT_SCHEMA = ("ticker string, trade_date date, open decimal(18,6), high decimal(18,6), low decimal(18,6), "
                  "close_price decimal(18,6), adj_close decimal(18,6), volume bigint, file_path string, line_no bigint, "
                  "ingested_at timestamp")


def ticker_from_filename(lines: DataFrame) -> DataFrame:
    """One row per distinct file_path with its file name and derived ticker (null if none)."""
    files = lines.select("file_path").distinct()
    name = file_name(F.col("file_path"))
    return files.select("file_path", name.alias("file_name"),
                        ticker_from_file_name(name).alias("ticker"))


def normalize_columns(lines: DataFrame, header_of_column: dict[str, str] | None = None) -> DataFrame:
    """Rename raw text columns to their file header names, spaces replaced by '_'.

    Only spaces are replaced.  Two columns that would end up with the same name
    make the job fail instead of silently merging them.
    """
    mapping = header_of_column or HEADER_OF_COLUMN
    names = [mapping.get(c, c).replace(" ", "_") for c in lines.columns]
    seen: dict[str, str] = {}
    for original, new in zip(lines.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} would both be named {new!r}")
        seen[new] = original
    return lines.toDF(*names)


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its derived ticker (null if none) and typed cells."""
    return lines.select(
        ticker_from_file_name(file_name(F.col("file_path"))).alias("ticker"),
        parse_iso_date(F.col("date_text")).alias("trade_date"),
        parse_decimal(F.col("open_text")).alias("open"),
        parse_decimal(F.col("high_text")).alias("high"),
        parse_decimal(F.col("low_text")).alias("low"),
        parse_decimal(F.col("close_text")).alias("close_price"),
        parse_decimal(F.col("adj_close_text")).alias("adj_close"),
        parse_whole_number(F.col("volume_text")).alias("volume"),
        "file_path", "line_no", "ingested_at",
    )


def ingest_price_files(lines: DataFrame) -> DataFrame:
    """Typed price lines that have a ticker; duplicates kept, nothing else dropped."""
    return parse_price_lines(lines).where(F.col("ticker").isNotNull())


def typed_prices(lines: DataFrame) -> DataFrame:
    """The four columns the history tools use, for every line with a ticker."""
    return ingest_price_files(lines).select("ticker", "trade_date", "close_price", "volume")


def quarantine_price_rows(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a usable price row, with the first failing check."""
    parsed = lines.select(
        "file_path", "line_no",
        F.col("date_text").alias("raw_date"), F.col("close_text").alias("raw_close"),
        ticker_from_file_name(file_name(F.col("file_path"))).alias("_ticker"),
        parse_iso_date(F.col("date_text")).alias("_date"),
        parse_decimal(F.col("close_text")).alias("_close"),
    )
    reason = (F.when(F.col("_ticker").isNull(), F.lit("no_ticker"))
              .when(F.col("_date").isNull(), F.lit("bad_date"))
              .when(F.col("_close").isNull(), F.lit("bad_close")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "raw_date", "raw_close", "reason"))


def feed_of(path_col):
    """The feed of a landed file: the second '/'-separated segment of its path."""
    return F.split_part(path_col, F.lit("/"), F.lit(2))


def union_price_feeds(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of feeds aligned by column name; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)


def latest_delivery_wins(typed: DataFrame) -> DataFrame:
    """One current row per (ticker, trade_date): latest ingested_at, then greater file_path, then line_no.

    A single aggregation on the (ticker, trade_date) key with a struct maximum.
    Partial aggregation collapses re-delivered copies before the shuffle, and
    the key holds at most one row per trading day per ticker afterwards, so a
    hot ticker does not concentrate in one task.
    """
    winner = F.max(F.struct("ingested_at", "file_path", "line_no", "open", "high", "low",
                            "close_price", "adj_close", "volume")).alias("w")
    return (typed.where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
            .groupBy("ticker", "trade_date").agg(winner)
            .select("ticker", "trade_date", "w.open", "w.high", "w.low", "w.close_price",
                    "w.adj_close", "w.volume", "w.file_path", "w.line_no", "w.ingested_at"))


def current_prices(lines: DataFrame) -> DataFrame:
    """The current price table derived from landed lines (without the merge tie-break column)."""
    return latest_delivery_wins(ingest_price_files(lines)).drop("line_no")


def merge_price_deliveries(existing: DataFrame | None, new_typed: DataFrame) -> DataFrame:
    """Merge new typed lines into an existing current table (with line_no); idempotent."""
    cols = TYPED_COLUMNS
    incoming = new_typed.select(*cols)
    if existing is not None:
        incoming = existing.select(*cols).unionByName(incoming)
    return latest_delivery_wins(incoming)


def read_price_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read headered price CSV files as text lines shaped like ``price_rows``.

    Every cell is read as a string and data lines are numbered from 1.  Each file keeps its own header layout:
    ``enforceSchema`` is off, so a file whose header differs fails instead of
    silently swapping columns; read differing layouts separately and combine
    them with ``union_price_feeds``.
    """
    header_to_col = {v: k for k, v in HEADER_OF_COLUMN.items()}
    raw = (spark.read.option("header", True).option("enforceSchema", False)
           .option("inferSchema", False).csv(paths))
    cols = [F.col(f"`{c}`").alias(header_to_col.get(c, c.replace(" ", "_"))) for c in raw.columns]
    out = raw.select(
        *cols,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
    )
    for c in HEADER_OF_COLUMN:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    in_file = Window.partitionBy("file_path").orderBy("_block", "_order")
    return out.withColumn("line_no", F.row_number().over(in_file).cast("bigint")).drop("_block", "_order")
