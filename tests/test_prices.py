"""Price ingest, merge, lookbacks and per-ticker analytics on small made-up lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from stockscope.operators import analytics, history
from stockscope.sources import price_files as pf

LINE_SCHEMA = ("file_path string, line_no bigint, date_text string, open_text string, high_text string, "
               "low_text string, close_text string, adj_close_text string, volume_text string, ingested_at timestamp")
T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def _line(path, n, date, close, volume="100", at=T1):
    return (path, n, date, "1", "2", "0.5", close, "1", volume, at)


# Landed lines made up for the test, with deliberately broken cells and file names.
LINES = [
    _line("landing/feed-a/d/1/ABCD.E_prices.csv", 1, "2024-01-03", "10.5"),
    _line("landing/feed-a/d/1/ABCD.E_prices.csv", 1, "2024-01-03", "10.5"),      # exact copy
    _line("landing/feed-a/d/1/ABCD.E_prices.csv", 2, " 2024-01-04 ", " 11"),
    _line("landing/feed-a/d/1/ABCD.E_prices.csv", 3, "01/05/2024", "12"),         # other date format
    _line("landing/feed-a/d/1/ABCD.E_prices.csv", 4, "2024-02-30", "12"),         # impossible day
    _line("landing/feed-a/d/1/ABCD.E_prices.csv", 5, "2024-01-08", "-", "3000000000.0"),
    _line("landing/feed-b/d/2/ABCD.E_prices.csv", 1, "2024-01-04", "11.25", at=T2),  # later delivery restates
    _line("landing/feed-b/d/2/ABCD.E_prices.csv", 2, "2024-01-08", "null", at=T2),
    _line("landing/feed-a/d/3/QVRNX.csv", 1, "2024-01-03", "1"),                 # no ticker
    _line("landing/feed-a/d/4/_prices.csv", 1, "2024-01-03", "1"),               # empty ticker
    _line("landing/feed-a/d/5/abcd_prices.csv", 1, "2024-01-03", "N/A", "12.5"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def test_typed_cells_and_quarantine(lines):
    typed = pf.ingest_price_files(lines).collect()
    assert len(typed) == 9
    by = {(r.file_path.split("/")[3], r.line_no): r for r in typed}
    first = by[("1", 2)]
    assert (first.ticker, first.trade_date, first.close_price) == ("ABCD.E", dt.date(2024, 1, 4), Decimal("11"))
    assert by[("1", 3)].trade_date is None
    assert by[("1", 4)].trade_date is None
    big = by[("1", 5)]
    assert big.close_price is None and big.volume == 3_000_000_000
    assert by[("5", 1)].ticker == "abcd" and by[("5", 1)].volume is None
    reasons = sorted((r.file_path.split("/")[3], r.line_no, r.reason) for r in pf.quarantine_price_rows(lines).collect())
    assert reasons == [("1", 3, "bad_date"), ("1", 4, "bad_date"), ("1", 5, "bad_close"), ("2", 2, "bad_close"),
                       ("3", 1, "no_ticker"), ("4", 1, "no_ticker"), ("5", 1, "bad_close")]


def test_latest_delivery_wins_and_merge_is_idempotent(lines):
    current = {(r.ticker, r.trade_date): r for r in pf.current_prices(lines).collect()}
    assert current[("ABCD.E", dt.date(2024, 1, 4))].close_price == Decimal("11.25")
    # the later delivery wins even with a null close
    assert current[("ABCD.E", dt.date(2024, 1, 8))].close_price is None
    assert len(current) == 4
    typed = pf.ingest_price_files(lines)
    once = pf.merge_price_deliveries(None, typed)
    twice = pf.merge_price_deliveries(once, typed)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_normalize_columns_rejects_collisions(lines):
    assert "Adj_Close" in pf.normalize_columns(lines).columns
    with pytest.raises(ValueError):
        pf.normalize_columns(lines.withColumnRenamed("open_text", "Adj_Close"))


def _prices(spark, rows):
    return spark.createDataFrame(rows, "ticker string, trade_date date, close_price decimal(18,6), volume bigint")


def test_lookback_edges(spark):
    as_of = dt.date(2025, 2, 7)
    rows = [("TSLA", as_of - dt.timedelta(days=d), Decimal(100 + d), 1) for d in (401, 400, 10, 0)]
    rows += [("TSLA", as_of + dt.timedelta(days=1), Decimal(1), 1), ("tsla", as_of, Decimal(1), 1)]
    prices = _prices(spark, rows)
    got = [r.trade_date for r in history.price_history(prices, "TSLA", 1, as_of).collect()]
    assert got == [as_of - dt.timedelta(days=400), as_of - dt.timedelta(days=10), as_of]
    assert history.price_history(prices, "TSLA", 0, as_of).count() == 1
    assert history.filter_lookback(prices, 1, as_of, include_future=True).count() == 5
    assert history.price_history(prices, "NOPE", 1, as_of).count() == 0


def test_history_summary_covers_the_window_only(spark):
    closes = {4: "50.00", 5: "52.00", 8: "55.50", 25: "40.25", 29: "44.00", 30: "45.00", 3: "1"}  # by day of January 2024
    rows = [("TSLA", dt.date(2024, 1, day), Decimal(close), 100 * day) for day, close in closes.items()]
    years = {1: 1, 3: 2_000_000_000, 4: -5}
    req = spark.createDataFrame([(i, "TSLA", n, dt.date(2025, 2, 7)) for i, n in years.items()] + [(2, None, 1, dt.date(2025, 2, 7))],
                                "request_id bigint, ticker string, years int, as_of date")
    out = {r.request_id: r for r in history.history_summary(req, _prices(spark, rows)).collect()}
    assert out[1].n_bars == 6 and out[1].stale_days == 374
    assert (out[1].low_close, out[1].high_close) == (Decimal("40.25"), Decimal("55.50"))
    assert round(out[1].pct_change, 4) == -10.0
    assert out[2].n_bars == 0 and out[2].pct_change is None
    assert out[3].n_bars == 7 and out[4].n_bars == 0
    found = history.batch_price_history(req, _prices(spark, rows)).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in found} == {1: 6, 3: 7}


def test_ema_matches_pandas(spark):
    rng = np.random.default_rng(1)
    closes = (100 + rng.normal(size=80).cumsum()).round(2)
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(str(c)), 1) for i, c in enumerate(closes)]
    rows.append(("A", dt.date(2023, 1, 1), None, 1))
    got = pd.DataFrame([r.asDict() for r in analytics.ema_macd(_prices(spark, rows)).collect()]) \
        .sort_values("trade_date")
    s = pd.Series(closes)
    np.testing.assert_allclose(got["ema12"], s.ewm(span=12, adjust=False).mean(), rtol=1e-12)
    np.testing.assert_allclose(got["ema26"], s.ewm(span=26, adjust=False).mean(), rtol=1e-12)


def test_max_drawdown_and_gaps(spark):
    d = [dt.date(2024, 1, i) for i in range(1, 9)]
    rows = [("A", d[0], Decimal(10), 1), ("A", d[1], Decimal(12), 1), ("A", d[2], Decimal(6), 1),
            ("A", d[3], Decimal(12), 1), ("A", d[6], Decimal(9), 1),
            ("B", d[0], Decimal(5), 1), ("B", d[3], None, 1), ("B", d[4], Decimal(5), 1), ("B", d[5], Decimal(7), 1),
            ("B", d[7], Decimal(8), 1)]
    prices = _prices(spark, rows)
    dd = {r.ticker: r for r in analytics.max_drawdown(prices).collect()}
    assert (dd["A"].max_drawdown, dd["A"].peak_date, dd["A"].trough_date) == (-0.5, d[1], d[2])
    assert (dd["B"].max_drawdown, dd["B"].peak_date, dd["B"].trough_date) == (0.0, d[0], d[0])
    gaps = sorted((r.ticker, r.missing_date) for r in analytics.price_gaps(prices).collect())
    assert gaps == [("A", d[4]), ("A", d[5]), ("B", d[1]), ("B", d[2]), ("B", d[6])]
