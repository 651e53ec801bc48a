"""Cell parsing for landed price files and other text columns.

All parsers are built-in Spark expressions (no Python), so they stay inside
whole-stage code generation and never fail a job: a cell that does not parse
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File names of landed price files: ``<TICKER>_prices.csv``.
PRICE_FILE_SUFFIX = "_prices.csv"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def ticker_from_file_name(name: Column) -> Column:
    """Everything before a final '_prices.csv'; null when absent or empty. Case is kept."""
    n = len(PRICE_FILE_SUFFIX)
    return F.when(name.endswith(PRICE_FILE_SUFFIX) & (F.length(name) > n),
                  F.substring(name, F.lit(1), F.length(name) - F.lit(n)))


def ticker_from_path(path: Column) -> Column:
    return ticker_from_file_name(file_name(path))


def clean_cell(text: Column) -> Column:
    return F.trim(text)


def parse_iso_date(text: Column) -> Column:
    """A trimmed ``YYYY-MM-DD`` text naming a real calendar day, else null."""
    t = clean_cell(text)
    # the strict parser accepts exactly yyyy-MM-dd; the length rules out wider years
    return F.when((F.length(t) == 10) & (F.substring(t, 1, 4) != F.lit("0000")), F.try_to_date(t, "yyyy-MM-dd"))


def parse_decimal(text: Column, precision: int = 18, scale: int = 6) -> Column:
    """The decimal value of a trimmed numeric text, else null."""
    return clean_cell(text).try_cast(f"decimal({precision},{scale})")


def parse_whole_number(text: Column) -> Column:
    """A whole number, also when written with a zero fraction such as '120.0'."""
    t = clean_cell(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN),
                  F.regexp_extract(t, r"^[+-]?[0-9]+", 0).try_cast("bigint"))


def strict_bigint(text: Column) -> Column:
    """The text as a whole number if it is one (no fraction), else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """The text as a number if it is one, else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def short_tool_name(name: Column) -> Column:
    """Tool name after its last '.', the whole name if none; null stays null."""
    return F.when(name.isNotNull(), F.regexp_extract(name, r"[^.]*$", 0))


def norm_text(text: Column) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(text))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute_micros(ts) -> Column:
    """Start of the UTC minute of a timestamp, in microseconds since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE)
