"""Payload classification, quote flattening and report selection on small made-up payloads."""

from __future__ import annotations

import datetime as dt

from stockscope.functions.jsontext import literal_to_json_text
from stockscope.sources import payloads as pl

T0 = dt.datetime(2025, 2, 7, 12, 0, 0)
SCHEMA = "fetch_id bigint, kind string, query string, fetched_at timestamp, http_status int, body string, error string"

# All bodies and their figures are made up for the test.
QUOTE_JSON = ('{"quoteResponse": {"result": [{"symbol": "TSLA", "longName": "Tesla, Inc.", "currency": "USD", '
              '"regularMarketPrice": 210.5, "regularMarketTime": 1735862400, "fiftyTwoWeekLow": 101.25, '
              '"fiftyTwoWeekHigh": 333.75, "trailingPE": 42.125, "averageAnalystRating": "3.1 - Hold", '
              '"tradeable": false, "marketCap": 670000000000}], "error": null}}')
QUOTE_LITERAL = ("{'quoteResponse': {'result': [{'symbol': 'TSLA', 'longName': 'Tesla, Inc.', 'currency': 'USD', "
                 "'regularMarketPrice': 210.5, 'regularMarketTime': 1735862400, 'fiftyTwoWeekLow': 101.25, "
                 "'fiftyTwoWeekHigh': 333.75, 'trailingPE': 42.125, 'averageAnalystRating': '3.1 - Hold', "
                 "'tradeable': False, 'marketCap': 670000000000}], 'error': None}}")
INSIGHT_LITERAL = ("{'finance': {'result': {'symbol': 'AMZN', 'reports': [{'id': 'r0', 'summary': 'no provider'}, "
                   "{'id': 'r1', 'provider': 'Other Desk', 'summary': 'other'}, "
                   "{'id': 'r2', 'provider': 'Argus Research', 'summary': \"Amazon's cloud keeps growing\"}, "
                   "{'id': 'r3', 'provider': 'Argus Research', 'summary': 'newer'}]}, 'error': None}}")

ROWS = [
    (1, "quote", "TSLA", T0, 200, QUOTE_JSON, None),
    (2, "quote", "TSLA", T0, 200, QUOTE_LITERAL, None),
    (3, "insight", "AMZN", T0, 200, INSIGHT_LITERAL, None),
    (4, "quote", "TSLA", T0, 200, '{"quoteResponse": {"result": [', None),
    (5, "quote", "TSLA", T0, 429, '{"message": "rate limited"}', None),
    (6, "quote", "TSLA", T0, 500, "<html>oops</html>", None),
    (7, "quote", "TSLA", T0, None, None, "ConnectTimeout"),
    (8, "quote", "TSLA", T0, 200, '{"quoteResponse": {"result": [], "error": {"code": "bad"}}}', None),
    (9, "quote", "TSLA", T0, 200, '{"quoteResponse": {"result": [], "error": null}}', None),
    (10, "quote", "TSLA", T0, 200, '{"quoteResponse": {"result": {}, "error": null}}', None),
    (11, "insight", "AMZN", T0, 200, '{"finance": {"result": {"symbol": "AMZN"}, "error": null}}', None),
    (11, "insight", "AMZN", T0, 200, '{"finance": {"result": {"symbol": "AMZN"}, "error": null}}', None),
    (12, "quote", "TSLA,AMZN", T0, 200,
     '{"quoteResponse": {"result": [{"symbol": "TSLA"}, {"symbol": "AMZN", "regularMarketPrice": "77.7"}], '
     '"error": null}}', None),
    (13, "quote", "TSLA", T0, 200, None, None),
    (14, "quote", "TSLA", T0, 200, '{"quoteResponse": {"result": [{"symbol": "X"}], "error": null, "error": null}}',
     None),
]

EXPECTED_STATUS = {1: "ok", 2: "ok", 3: "ok", 4: "malformed", 5: "api_error", 6: "api_error",
                   7: "transport_error", 8: "api_error", 9: "empty", 10: "malformed", 11: "malformed",
                   12: "ok", 13: "malformed", 14: "ok"}


def _classified(spark):
    return pl.classify_payloads(spark.createDataFrame(ROWS, SCHEMA))


def test_literal_reader_accepts_only_plain_values():
    assert literal_to_json_text("{'a': True, 'b': None, 'c': [1, 2.5, 'x']}") == \
        '{"a": true, "b": null, "c": [1, 2.5, "x"]}'
    assert literal_to_json_text("{'a': (1, 2)}") is None
    assert literal_to_json_text("__import__('os')") is None
    assert literal_to_json_text("{'a': 1") is None


def test_every_fetch_gets_one_status(spark):
    got = {r.fetch_id: (r.status, r.legacy) for r in _classified(spark).collect()}
    assert {k: v[0] for k, v in got.items()} == EXPECTED_STATUS
    assert got[2][1] and got[3][1] and not got[1][1] and not got[14][1]


def test_literal_quote_equals_json_quote(spark):
    quotes = pl.flatten_quotes(_classified(spark)).drop("fetch_id", "quote_json").collect()
    by_fetch = {}
    for r in pl.flatten_quotes(_classified(spark)).collect():
        by_fetch.setdefault(r.fetch_id, []).append(r)
    a, b = by_fetch[1][0], by_fetch[2][0]
    for field in ["symbol", "long_name", "price", "regular_market_time", "low_52w", "high_52w", "trailing_pe",
                  "rating_text", "rating", "tradeable", "market_cap"]:
        assert getattr(a, field) == getattr(b, field), field
    assert a.rating == 3.1 and a.tradeable is False
    assert a.regular_market_time == dt.datetime(2025, 1, 3, 0, 0, 0)
    assert len(quotes) == 5


def test_two_symbols_and_mistyped_field(spark):
    rows = sorted(pl.flatten_quotes(_classified(spark)).where("fetch_id = 12").collect(), key=lambda r: r.position)
    assert [r.symbol for r in rows] == ["TSLA", "AMZN"]
    assert rows[1].price is None


def test_first_provider_report_skips_reports_without_provider(spark):
    got = pl.first_provider_report(_classified(spark)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.fetch_id, r.n_reports, r.report_id, r.summary) == (3, 4, "r2", "Amazon's cloud keeps growing")


def test_error_rates_sum_to_fetches(spark):
    for r in pl.payload_error_rates(_classified(spark)).collect():
        assert r.n_ok + r.n_empty + r.n_malformed + r.n_api_error + r.n_transport_error == r.n_fetches
