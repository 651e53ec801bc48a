"""Evidence as of each request's date: newest quote and insight fetch, history, profile and missing list."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockscope.operators import requests as rq
from stockscope.plans import market
from stockscope.sources import payloads as pl

D = dt.date(2025, 2, 7)
PAY_SCHEMA = "fetch_id bigint, kind string, query string, fetched_at timestamp, http_status int, body string, error string"


def _quote(price, pe):
    return ('{"quoteResponse": {"result": [{"symbol": "TSLA", "regularMarketPrice": %s, "trailingPE": %s, '
            '"fiftyTwoWeekChangePercent": 12.0, "fiftyTwoWeekLow": 10.0, "fiftyTwoWeekHigh": 30.0}], "error": null}}'
            % (price, pe))


def _insight(provider, summary):
    return ('{"finance": {"result": {"symbol": "TSLA", "reports": [{"id": "r", "provider": "%s", "summary": "%s"}]}, '
            '"error": null}}' % (provider, summary))


# Payloads, prices and profiles below are made up for the test.
PAYLOADS = [
    (1, "quote", "TSLA", dt.datetime(2025, 2, 1, 10), 200, _quote(100, 12.0), None),
    (2, "quote", "TSLA", dt.datetime(2025, 2, 7, 23, 59), 200, _quote(110, 14.0), None),   # on as_of: counts
    (3, "quote", "TSLA", dt.datetime(2025, 2, 8, 0, 1), 200, _quote(999, 1.0), None),      # after as_of
    (4, "insight", "TSLA", dt.datetime(2025, 1, 5), 200, _insight("Argus Research", "older view"), None),
    (5, "insight", "TSLA", dt.datetime(2025, 2, 6), 200, _insight("Other Desk", "no argus"), None),
    (6, "insight", "AMZN", dt.datetime(2025, 1, 5), 200, _insight("Argus Research", "amazon view"), None),
]


def test_evidence_uses_newest_fetches_as_of_the_request(spark):
    cls = pl.classify_payloads(spark.createDataFrame(PAYLOADS, PAY_SCHEMA))
    requests = spark.createDataFrame(
        [(1, "TSLA", 1, 1, D), (2, "TSLA", None, 1, dt.date(2025, 1, 10)), (3, "NOPE", 2, 1, D), (4, None, None, 1, D)],
        "request_id bigint, ticker string, customer_id bigint, years int, as_of date")
    prices = spark.createDataFrame(
        [("TSLA", D - dt.timedelta(days=40), Decimal("10"), 1), ("TSLA", D - dt.timedelta(days=31), Decimal("11"), 1)],
        "ticker string, trade_date date, close_price decimal(18,6), volume bigint")
    profiles = spark.createDataFrame(
        [(1, 30, "Male", "low", "low", "long-term", "savings", ["tech"], "growth", 1.0, "daily", "days", None, "",
          dt.datetime(2024, 1, 1))],
        "customer_id bigint, age bigint, gender string, income_range string, risk_tolerance string, "
        "investment_horizon string, investment_goals string, preferred_industries array<string>, "
        "preferred_stock_types string, average_investment_amount double, trading_frequency string, "
        "holding_period string, historical_performance string, special_requirements string, updated_at timestamp")
    ev = {r.request_id: r for r in rq.evidence_bundle(requests, profiles, prices, market.quote_events(cls),
                                                        market.insight_events(cls)).collect()}
    first = ev[1]
    assert (first.quote_fetch_id, first.price, first.trailing_pe) == (2, 110.0, 14.0)
    # the newest insight fetch has no report of the provider, so there is no insight
    assert first.insight is None
    assert (first.n_bars, first.stale, first.profile_status) == (2, True, "matched")
    assert first.missing == ["insight"]
    second = ev[2]
    assert (second.quote_fetch_id, second.insight, second.profile_status) == (None, "older view", "generic")
    assert second.missing == ["quote"] and second.n_bars == 2
    assert ev[3].missing == ["profile", "quote", "insight", "history"] and ev[3].profile_status == "unknown"
    assert ev[4].missing == ["quote", "insight", "history"] and ev[4].stale
