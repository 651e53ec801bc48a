"""Correlations of all pairs against a plain computation per pair."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from stockscope.operators.correlations import LEAST_BLOCKS, stock_correlations


def test_every_pair_as_computed_one_by_one(spark):
    draw, first = random.Random(4), dt.date(2024, 1, 1)
    series: dict[str, dict] = {}
    for t in range(14):
        days = sorted(draw.sample(range(120), draw.choice([10, 70, 115])))
        flat = t in (3, 7)  # equal returns on every common day, but for the first
        series[f"T{t:02}" if t % 2 else f"t{t:02}"] = {
            (first + dt.timedelta(b), first + dt.timedelta(a)): (0.5 if n == 0 and t == 3 else 0.01) if flat else draw.gauss(0, 0.02)
            for n, (a, b) in enumerate(zip(days, days[1:]))}
    rows = [(t, day, before, ret) for t, own in series.items() for (day, before), ret in own.items()] + [("T01", first, first, None)]
    returns = spark.createDataFrame(rows, "ticker string, trade_date date, prev_date date, ret double")
    want = {}
    for a, b in itertools.combinations(sorted(series), 2):
        common = sorted(series[a].keys() & series[b].keys())
        if len(common) >= 8:
            x, y = [np.array([series[t][day] for day in common]) for t in (a, b)]
            want[a, b] = (len(common), None if np.ptp(x) < 1e-12 or np.ptp(y) < 1e-12 else np.corrcoef(x, y)[0, 1])
    for block in (3, 128):
        found = {(r.ticker_a, r.ticker_b): (r.n_days, r.correlation) for r in stock_correlations(returns, 8, block).collect()}
        assert found.keys() == want.keys() and len(want) > 20 and any(value is None for _, value in want.values())
        for pair, (n, value) in want.items():
            assert found[pair][0] == n and (found[pair][1] is None) == (value is None), pair
            assert value is None or abs(found[pair][1] - value) < 1e-9


def test_series_are_sent_to_few_blocks(spark):
    """The copies made of every series stay few, however many stocks there are."""
    days = spark.range(3).select(F.date_add(F.lit(dt.date(2024, 1, 2)), F.col("id").cast("int")).alias("trade_date"), "id")
    returns = spark.range(1500).crossJoin(days.withColumnRenamed("id", "n")).select(
        F.concat(F.lit("T"), "id").alias("ticker"), "trade_date", F.date_sub("trade_date", 1).alias("prev_date"), F.rand(3).alias("ret"))
    assert f"sequence(0, {LEAST_BLOCKS - 1}" in stock_correlations(returns, 3)._jdf.queryExecution().analyzed().toString()
    assert stock_correlations(returns, 3).count() == 1500 * 1499 // 2


def test_no_returns_give_no_pairs(spark):
    empty = spark.createDataFrame([], "ticker string, trade_date date, prev_date date, ret double")
    assert stock_correlations(empty).collect() == []
