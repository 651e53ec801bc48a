"""Correlations of daily returns between all pairs of stocks.

Every pair is part of the result, but pairing rows day by day would shuffle each
pair once per day.  Instead, stocks are dealt into blocks, and one task per pair of
blocks computes all its correlations with a few matrix products.  Each series is
sent once per block, so blocks are large; a task builds its matrices for a few
stocks and days at a time, so that its memory doesn't follow the calendar squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TICKERS = 1536
#: Fewer stocks than fill that many blocks are dealt into smaller blocks, down to ``SMALL_BLOCK``, so that all cores have work.
LEAST_BLOCKS, SMALL_BLOCK = 8, 128
#: Stocks and steps whose products are made at a time.
SLAB_TICKERS, SLAB_STEPS = 256, 512
#: Returns closer together than this are equal; rounding of closes to doubles causes such differences.
EQUAL_WITHIN = 1e-12
RESULT = "ticker_a string, ticker_b string, n_days bigint, correlation double"


class Series(NamedTuple):
    """Returns of a block's tickers, each less its ticker's mean: entries by ticker (from ``start`` on), and their ``order`` by step."""

    tickers: pa.Array
    start: np.ndarray
    row: np.ndarray
    step: np.ndarray
    value: np.ndarray
    order: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.start[row], self.start[row + 1])
        return self.step[own], self.value[own]


def block_series(table: pa.Table) -> Series:
    table = table.combine_chunks()
    tickers, steps, returns = (pa.concat_arrays(table[name].chunks) if len(table) else pa.array([], table.schema.field(name).type)
                               for name in ("ticker", "steps", "returns"))
    sizes = pc.list_value_length(steps).to_numpy(zero_copy_only=False).astype(np.int64)
    row, step, value = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), steps.flatten().to_numpy(), returns.flatten().to_numpy()
    means = np.bincount(row, value, minlength=len(sizes)) / np.maximum(sizes, 1)
    return Series(tickers, np.concatenate([[0], np.cumsum(sizes)]), row, step, value - means[row], np.argsort(step, kind="stable"))


def _matrices(series: Series, steps: np.ndarray, first: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Returns (0 where missing) and presence (0 or 1) of ``n`` tickers from ``first`` on, one column per step."""
    since = np.searchsorted(series.step, steps[0], sorter=series.order)
    until = np.searchsorted(series.step, steps[-1], "right", sorter=series.order)
    entries = series.order[since:until]
    row, at = series.row[entries] - first, np.searchsorted(steps, series.step[entries])
    inside = (row >= 0) & (row < n) & (steps[at] == series.step[entries])
    row, at = row[inside], at[inside]
    returns, present = np.zeros((n, len(steps))), np.zeros((n, len(steps)))
    returns[row, at], present[row, at] = series.value[entries[inside]], 1.0
    return returns, present


def _correlation(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """The correlation on common steps, NaN if either side's returns are all equal there."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    x, y = one[1][i], other[1][j]
    if np.ptp(x) <= EQUAL_WITHIN or np.ptp(y) <= EQUAL_WITHIN:
        return np.nan
    return float(np.corrcoef(x, y)[0, 1])


def correlate_blocks(table: pa.Table, min_days: int) -> Iterator[pa.RecordBatch]:
    """Correlations between the tickers of two blocks (``side`` 0 and 1), or within one block if both are the same."""
    same_block = table["block_a"][0] == table["block_b"][0]
    left = block_series(table.filter(pc.equal(table["side"], 0)))
    right = left if same_block else block_series(table.filter(pc.equal(table["side"], 1)))
    steps = np.intersect1d(left.step, right.step)
    names = pa.concat_arrays([left.tickers, right.tickers])
    place = np.argsort(np.argsort(np.array(names.to_pylist(), dtype=object), kind="stable"), kind="stable")
    for first in range(0, len(left.tickers), SLAB_TICKERS):
        rows, columns = min(SLAB_TICKERS, len(left.tickers) - first), len(right.tickers)
        n, sum_x, sum_y, square_x, square_y, product = np.zeros((6, rows, columns))
        for since in range(0, len(steps), SLAB_STEPS):
            x, in_x = _matrices(left, steps[since:since + SLAB_STEPS], first, rows)
            y, in_y = _matrices(right, steps[since:since + SLAB_STEPS], 0, columns)
            n += in_x @ in_y.T
            sum_x += x @ in_y.T
            sum_y += in_x @ y.T
            product += x @ y.T
            square_x += (x * x) @ in_y.T
            square_y += in_x @ (y * y).T
        kept = n >= max(min_days, 1)
        if same_block:
            kept &= np.arange(first, first + rows)[:, None] < np.arange(columns)
        i, j = np.nonzero(kept)
        n, sum_x, sum_y, square_x, square_y, product = (total[kept] for total in (n, sum_x, sum_y, square_x, square_y, product))
        spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        with np.errstate(divide="ignore", invalid="ignore"):
            found = np.clip((product - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y), -1.0, 1.0)
        tiny = n * EQUAL_WITHIN
        for k in np.nonzero((spread_x <= 1e-6 * square_x + tiny) | (spread_y <= 1e-6 * square_y + tiny))[0]:  # sums have lost their digits
            found[k] = _correlation(left.of(first + i[k]), right.of(j[k]))
        one, other = first + i, len(left.tickers) + j
        swapped = place[one] > place[other]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(np.where(swapped, other, one))), names.take(pa.array(np.where(swapped, one, other))),
             pa.array(n.astype(np.int64)), pa.array(found, from_pandas=True)], names=["ticker_a", "ticker_b", "n_days", "correlation"])


def stock_correlations(returns: DataFrame, min_days: int = 60, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Pearson's correlation of every two tickers with at least ``min_days`` common days.

    ``returns`` has one row per ``ticker`` and ``trade_date`` with ``prev_date`` and
    ``ret``.  A day is common if both returns start from the same previous day.  The
    correlation is null where either ticker's returns on the common days are all equal.
    """
    step = (F.unix_date("trade_date").cast("bigint") * 1_000_000 + F.datediff("trade_date", "prev_date")).alias("step")
    series = returns.where("ret IS NOT NULL").groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(step, "ret"))).alias("s")) \
        .select("ticker", F.col("s.step").alias("steps"), F.col("s.ret").alias("returns")).where(F.size("steps") >= min_days)
    tickers = returns.select(F.count_distinct("ticker")).first()[0]
    blocks = max(tickers // block_tickers + 1, min(LEAST_BLOCKS, tickers // SMALL_BLOCK + 1))
    own = F.pmod(F.crc32("ticker"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "ticker", "steps", "returns")

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return correlate_blocks(pa.Table.from_batches(batches), min_days)

    return dealt.groupBy("block_a", "block_b").applyInArrow(correlate, RESULT)
