"""Outcomes of past advice, verdict shares and outdated prices, on small made-up rows and the smallest tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from stockscope.plans import advice, model, prices
from stockscope.sources.tables import read_output

PRICES = "ticker string, trade_date date, close_price decimal(18,6)"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_shares_sum_to_one(spark, sf_mid):
    rows = advice.verdict_drift(spark, sf_mid).collect()
    assert rows and len({r.month for r in rows}) == len(rows)
    for r in rows:
        assert abs(r.logged_buy + r.logged_hold + r.logged_sell - 1) < 1e-9 and abs(r.rule_buy + r.rule_hold + r.rule_sell - 1) < 1e-9
        assert 0 <= r.agreement <= 1 and r.month.day == 1


def test_outdated_tickers_name_the_requests_that_relied_on_them(spark, sf_mid):
    found = advice.stale_price_tickers(spark, sf_mid).collect()
    newest: dict[str, dt.date] = {}
    for r in prices.upsert_price_deliveries(spark, sf_mid).select("ticker", "trade_date").collect():
        newest[r.ticker] = max(r.trade_date, newest.get(r.ticker, r.trade_date))
    end = max(newest.values())
    stale = {t: d for t, d in newest.items() if (end - d).days > 30}
    want = {(r.ticker, r.request_id) for r in advice.evidence_bundle(spark, sf_mid).select("ticker", "request_id", "last_date").collect()
            if stale.get(r.ticker) == r.last_date is not None}
    asked = {r.request_id: r.as_of for r in spark.read.parquet(f"{sf_mid}/advice_requests.parquet").collect()}
    want = {(t, i) for t, i in want if (asked[i] - stale[t]).days > 30}
    assert {(r.ticker, r.request_id) for r in found if r.request_id is not None} == want
    assert {r.ticker for r in found} == set(stale) and all(r.lag_days == (end - stale[r.ticker]).days for r in found)


def test_outcomes_keep_every_request(spark, sf_small):
    found = advice.advice_outcomes(spark, sf_small)
    assert found.count() == spark.read.parquet(f"{sf_small}/advice_requests.parquet").count()
    assert sum(r.n_requests for r in read_output(spark, "advice_outcome_summary").collect()) == found.where("year_return IS NOT NULL").count()


def test_logs_are_read_once_for_all_evidence(spark, sf_small):
    """The questions taken from the chat log are stored before profiles, prices, quotes and reports are looked up for them."""
    for job in (advice.verdict_drift, model.learned_verdict_model):
        assert "tool_calls" not in job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
