"""Tool calls replayed from landed tables, and envelope cells, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from stockscope.operators import history
from stockscope.operators.envelopes import history_row_json, pack_history, unpack_results
from stockscope.plans.tools import classify_calls


def test_calls_without_a_known_tool_or_argument(spark):
    calls = [("a", None, '{"query": "X"}'), ("b", "cat.sch.finance_stock_quote", '{"query": "X"}'), ("c", "finance_stock_quote", "[]"),
             ("d", "finance_stock_quote", None), ("e", "other", "{}"), ("f", "get_historical_closing_price", '{"stock_ticker": "X"}')]
    log = spark.createDataFrame([(1, 0, dt.datetime(2025, 1, 2), calls)], "conv_id long, turn long, logged_at timestamp, "
                                "tool_calls array<struct<id: string, name: string, arguments: string>>")
    assert {r.call_id: r.status for r in classify_calls(log).collect()} == {
        "a": "unknown_tool", "b": "ok", "c": "bad_arguments", "d": "bad_arguments", "e": "unknown_tool", "f": "ok"}


def test_cells_keep_plain_digits(spark):
    cells = [12345678.5, 0.0005, 3.0, 20000000.0, 7, True, None, "{'a': 1e5}"]
    text = '{"is_truncated": false, "columns": ["x"], "rows": [[12345678.5, 0.0005, 3.0, 20000000.0, 7, true, null, "{\'a\': 1e5}"]]}'
    assert json.loads(text)["rows"] == [cells]
    found = unpack_results(spark.createDataFrame([(1, 0, "tool", text)], "conv_id long, turn long, role string, content string"))
    assert [r.value for r in found.orderBy("col_no").collect()] == [
        "12345678.5", "0.0005", "3.0", "20000000.0", "7", "true", None, "{'a': 1e5}"]


def test_whole_history_is_packed_without_a_limit(spark):
    rows = spark.range(250).select(F.lit("k").alias("key"), F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("trade_date"),
                                   F.col("id").cast("decimal(18,6)").alias("close_price"), F.col("id").alias("volume"))
    for limit, kept in ((None, 250), (100, 100)):
        packed = pack_history(spark.createDataFrame([("k",), ("none",)], "key string"), rows, "key", limit)
        found = {r.key: (r.n_rows, json.loads(r.envelope)) for r in packed.collect()}
        assert found["k"][0] == 250 and found["none"][1]["rows"] == []
        assert len(found["k"][1]["rows"]) == kept and found["k"][1]["is_truncated"] == (kept < 250)
        assert found["k"][1]["rows"][0][0] == "2024-01-01"


def test_packed_requests_match_their_history_rows(spark):
    """Envelopes cut from shared chunks hold what packing every history row gives, without a join on single days."""
    first = dt.date(2022, 1, 3)
    prices = spark.range(900).select(
        F.when(F.col("id") % 3 == 0, "B").otherwise("A").alias("ticker"), F.date_add(F.lit(first), F.col("id").cast("int")).alias("trade_date"),
        F.when(F.col("id") % 7 > 0, F.col("id")).cast("decimal(18,6)").alias("close_price"), F.col("id").alias("volume"))
    asked = [(i, ticker, years, first + dt.timedelta(days)) for i, (ticker, years, days) in enumerate(
        [("A", 1, 10), (" A ", 1, 700), ("A", 3, 2000), ("B", 0, 3), ("B", 0, 4), ("B", None, 899), ("C", 1, 50), (None, 1, 50), (" ", 1, 50),
         ("A", 1, -1), ("A", 1, 1310), ("A", 1, 400)])]
    requests = spark.createDataFrame(asked, "request_id bigint, ticker string, years int, as_of date")
    rows = history.batch_price_history(requests, prices)
    for limit in (1, 7, 100):
        row = history_row_json(F.col("trade_date"), F.col("close_price"), F.col("volume"))
        packed = pack_history(requests, history.batch_price_history(requests, prices, first=limit, row=row), "request_id", limit)
        assert "_bucket" not in packed._jdf.queryExecution().analyzed().toString()
        want = {tuple(r) for r in pack_history(requests, rows, "request_id", limit).collect()}
        assert {tuple(r) for r in packed.collect()} == want and len(want) == len(asked)
