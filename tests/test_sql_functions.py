"""Tool functions: published ones work in later sessions, and answers come from the landed rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stockscope.plans import prices, sql_functions


@pytest.fixture
def root(spark, tmp_path):
    """Made-up quotes, reports and securities: AA has two quotes and one report, BB nothing usable, CC an older form."""
    def quote(price: float) -> str:
        return json.dumps({"quoteResponse": {"result": [{"symbol": "AA", "regularMarketPrice": price}], "error": None}})

    report = {"finance": {"result": {"symbol": "AA", "reports": [
        {"id": "r0", "provider": "Elsewhere", "summary": "not this"},
        {"id": "r1", "provider": sql_functions.pl.DEFAULT_PROVIDER, "summary": 'grows "fast"'}]}, "error": None}}
    at = [dt.datetime(2024, 5, day) for day in range(1, 9)]
    payloads = [(1, "quote", "AA", at[1], 200, None, quote(10.0)), (2, "quote", "AA", at[3], 200, None, quote(12.5)),
                (3, "quote", "AA", at[5], 500, None, "<html>"), (4, "insight", "AA", at[2], 200, None, json.dumps(report)),
                (5, "quote", "BB", at[2], None, "timeout", None)]
    spark.createDataFrame(payloads, "fetch_id long, kind string, query string, fetched_at timestamp, http_status int, error string, "
                                    "body string").write.parquet(f"{tmp_path}/api_payloads.parquet")
    spark.createDataFrame([("AA",), ("BB",), ("AA",), (None,)], "ticker string").write.parquet(f"{tmp_path}/securities.parquet")
    return str(tmp_path)


def test_quotes_and_insights_come_from_the_newest_usable_fetch(spark, root):
    quotes = {r.ticker: r for r in sql_functions.finance_stock_quote(spark, root).collect()}
    assert set(quotes) == {"AA", "BB"} and (quotes["BB"].fetch_id, quotes["BB"].quote_json) == (None, None)
    assert quotes["AA"].fetch_id == 2 and json.loads(quotes["AA"].quote_json)["regularMarketPrice"] == 12.5
    insights = {r.ticker: r for r in sql_functions.finance_insight_api(spark, root).collect()}
    assert insights["AA"].fetch_id == 4 and json.loads(insights["AA"].output) == ['grows "fast"'] and insights["BB"].output is None


def test_published_functions_serve_other_sessions_and_can_be_dropped(spark, sf_mid):
    first = sql_functions.publish_tool_functions(spark, sf_mid).collect()
    assert sql_functions.publish_tool_functions(spark, sf_mid).collect() == first
    assert [(r.function_name, r.position, r.parameter_name, r.data_type) for r in first] == [
        ("get_hist_closing_price", 0, "stock_ticker", "STRING"), ("get_hist_closing_price", 1, "yr_duration", "BIGINT"),
        ("cust_investment_pref", 0, "customerID", "BIGINT"), ("finance_stock_quote", 0, "query", "STRING"),
        ("finance_insight_api", 0, "query", "STRING")]
    assert all(r.comment.strip() for r in first)
    other = spark.newSession()
    want = [tuple(r) for r in prices.price_history(spark, sf_mid).collect()]
    assert [tuple(r) for r in other.sql("SELECT * FROM get_hist_closing_price('QVRN', 1) ORDER BY Date").collect()] == want
    assert first[0].n_rows == len(want) > 0
    assert first[2].n_rows == sql_functions.cust_investment_pref(spark, sf_mid).count()
    sql_functions.drop_tool_functions(other, temporary=False)
    sql_functions.drop_tool_functions(other, temporary=False)
    with pytest.raises(Exception, match="get_hist_closing_price"):
        spark.newSession().sql("SELECT * FROM get_hist_closing_price('QVRN', 1)").collect()


@pytest.mark.parametrize("years", [0, -3, 376, 10_000_000])
def test_any_number_of_years_gives_the_same_history_as_the_lookup(spark, sf_small, years):
    found = sql_functions.hist_closing_price(spark, sf_small, "LMDA", years, "2021-03-31").collect()
    assert [tuple(r) for r in found] == [tuple(r) for r in prices.price_history(spark, sf_small, "LMDA", years, "2021-03-31").collect()]
