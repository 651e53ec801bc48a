"""Stored prices: deliveries change only what they touch, and lookups read only what they need."""

from __future__ import annotations

import datetime as dt

import pytest

from stockscope.plans import prices
from stockscope.sources.tables import _parts

LINE = ("file_path string, line_no long, date_text string, open_text string, high_text string, low_text string, "
        "close_text string, adj_close_text string, volume_text string, ingested_at timestamp")
TICKERS = ["AAAA", "BBBB", "CCCC", "DDDD", "EEEE", "FFFF"]


@pytest.fixture
def landing(spark, tmp_path):
    """A folder of landed lines (made up) and a function that lands one more file of a ticker."""
    def land(ticker: str, day: int, closes: list[str]) -> None:
        rows = [(f"landing/a/{day}/1/{ticker}_prices.csv", i + 1, f"2024-01-{i + 1:02d}", None, None, None, close, None, "5",
                 dt.datetime(2024, 2, day)) for i, close in enumerate(closes)]
        spark.createDataFrame(rows, LINE).write.mode("append").parquet(str(tmp_path / "price_rows.parquet"))

    for ticker in TICKERS:
        land(ticker, 1, ["1.5", "2.5", "bad"])
    return str(tmp_path), land


def test_a_delivery_rewrites_only_the_group_of_its_ticker(spark, landing):
    root, land = landing
    table = prices.prices_table_name(spark, root)
    assert prices.upsert_price_deliveries(spark, root).count() == 18
    before = _parts(spark, table)
    assert prices.upsert_price_deliveries(spark, root).count() == 18 and _parts(spark, table) == before
    land("BBBB", 2, ["7", "8", "9", "10"])
    found = {(r.ticker, r.trade_date.day): r.close_price for r in prices.upsert_price_deliveries(spark, root).collect()}
    assert len(found) == 19 and found["BBBB", 3] == 9 and found["AAAA", 1] == 1.5 and found["AAAA", 3] is None
    changed = [part for part, folder in _parts(spark, table).items() if before.get(part) != folder]
    assert len(changed) == 1 and len(before) > 1


def test_lookups_follow_new_deliveries_and_push_their_filters_down(spark, landing, capsys):
    root, land = landing
    assert [r.close_price for r in prices.price_history(spark, root, "CCCC", 1, "2024-01-02").collect()] == [1.5, 2.5]
    land("CCCC", 3, ["4"])
    history = prices.price_history(spark, root, "CCCC", 1, "2024-01-02")
    assert [r.close_price for r in history.collect()] == [4, 2.5]
    history.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "EqualTo(ticker,CCCC)" in pushed and "GreaterThanOrEqual(trade_date" in pushed and "LessThanOrEqual(trade_date" in pushed
    assert prices.filter_ticker(spark, root, "none").collect() == []


def test_a_stop_before_the_list_of_parts_leaves_the_table_as_it_was(spark, landing, monkeypatch):
    root, land = landing
    prices.upsert_price_deliveries(spark, root)
    land("DDDD", 4, ["100"])
    with monkeypatch.context() as patch:
        patch.setattr(prices, "replace_parts", lambda df, name, part: (df.write.partitionBy(part).parquet(f"{root}/lost"), 1 / 0))
        with pytest.raises(Exception, match="division|ZeroDivision"):
            prices.upsert_price_deliveries(spark, root)
    assert {r.close_price for r in prices.price_history(spark, root, "DDDD", 1, "2024-01-01").collect()} == {100}
    assert prices.upsert_price_deliveries(spark, root).count() == 18
