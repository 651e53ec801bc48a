"""Request resolution, profile status, evidence and the verdict rule on small made-up tables."""

from __future__ import annotations

import datetime as dt

from stockscope.operators import requests as rq

SEC_SCHEMA = ("security_id bigint, ticker string, company_name string, aliases array<string>, industry string, "
              "stock_type string")
SECURITIES = [
    (1, "TSLA", "Tesla, Inc.", ["tesla"], "consumer goods", "growth"),
    (2, "AMZN", "Amazon.com, Inc.", ["amazon", "amazon.com", "Amazon Web"], "tech", "blue-chip"),
    (3, "ACMA", "Acme Alpha", ["acme"], "energy", None),
    (4, "ACMB", "Acme Beta", [" ACME "], "finance", "value"),
    (5, "ABCD.E", "Abcd", None, None, None),
]
REQ_SCHEMA = "request_id bigint, customer_id bigint, ticker string, question string, years int, as_of date"
D = dt.date(2025, 2, 7)
# All questions, customers and their ids are made up for the test.
REQUESTS = [
    (1, None, None, "good morning, anyone there?", 1, D),
    (2, None, None, "would Tesla suit customer id 5501, who likes growth?", 1, D),
    (3, None, None, "customer 8802 wants in on amazon, good idea?", 1, D),
    (4, None, None, "Give me price, size and momentum of Amazon, please", 1, D),
    (5, None, None, "teslas are great", 1, D),
    (6, None, None, "buy ACME?", 1, D),
    (7, None, None, "Is ABCD.E good? client: 12", 1, D),
    (8, None, None, "¿Vale la pena comprar amazon.com? cliente 9903", 1, D),
    (9, None, " tsla ", "anything", 1, D),
    (10, 42, None, "tesla or amazon, customer_id=55", 1, D),
    (11, None, None, "amazon web or tesla? CUSTOMER ID: 77", 1, D),
    (12, None, None, "customers 5 like xtesla", 1, D),
]
EXPECTED = {
    1: (None, "none", None), 2: ("TSLA", "text", 5501), 3: ("AMZN", "text", 8802), 4: ("AMZN", "text", None),
    5: (None, "none", None), 6: (None, "ambiguous", None), 7: ("ABCD.E", "text", 12), 8: ("AMZN", "text", 9903),
    9: ("TSLA", "given", None), 10: ("TSLA", "text", 42), 11: ("AMZN", "text", 77), 12: (None, "none", None),
}


def test_resolve_requests(spark):
    sec = spark.createDataFrame(SECURITIES, SEC_SCHEMA)
    req = spark.createDataFrame(REQUESTS, REQ_SCHEMA)
    got = {r.request_id: (r.ticker, r.ticker_source, r.customer_id)
           for r in rq.resolve_requests(req, sec).collect()}
    assert got == EXPECTED


PROFILE_SCHEMA = ("customer_id bigint, age bigint, gender string, income_range string, risk_tolerance string, "
                  "investment_horizon string, investment_goals string, preferred_industries array<string>, "
                  "preferred_stock_types string, average_investment_amount double, trading_frequency string, "
                  "holding_period string, historical_performance string, special_requirements string, "
                  "updated_at timestamp")
T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
PROFILES = [
    (5501, 41, "Female", "low", "high", "long-term", "savings", ["healthcare"], "dividend", 4000.5, "daily",
     "years", None, "", T1),
    (8802, 40, "Female", "low", " Low ", "long-term", "savings", ["Tech "], "blue-chip", 72000.25, "weekly",
     "months", '{"avg_return": 1.5, "volatility": 2}', "", T1),
    (8802, 40, "Female", "low", " Low ", "long-term", "savings", ["Tech "], "blue-chip", 72000.25, "weekly",
     "months", '{"avg_return": 1.5, "volatility": 2}', "", T1),
    (7000, 50, "Male", "high", "low", "short-term", "retirement", ["energy"], "growth", 100.0, "daily", "days",
     None, None, T1),
    (7000, 51, "Male", "high", "medium", "short-term", "retirement", ["energy"], "growth", 100.0, "daily", "days",
     None, None, T2),
]


def test_attach_profiles_status(spark):
    prof = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    req = spark.createDataFrame([(1, 5501), (2, 8802), (3, 7000), (4, None), (5, 9999)],
                                "request_id bigint, customer_id bigint")
    got = {r.request_id: (r.profile_status, r.n_versions, r.risk_tolerance)
           for r in rq.attach_profiles(req, prof).collect()}
    assert got == {1: ("matched", 1, "high"), 2: ("matched", 1, " Low "), 3: ("ambiguous", 2, "medium"),
                   4: ("generic", 0, None), 5: ("unknown", 0, None)}


def test_preference_fit(spark):
    prof = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    sec = spark.createDataFrame(SECURITIES, SEC_SCHEMA)
    res = spark.createDataFrame([(1, "TSLA", 5501), (2, "AMZN", 8802), (3, "AMZN", None), (4, "ACMA", 7000),
                                 (5, "ZZZ", 5501)], "request_id bigint, ticker string, customer_id bigint")
    got = {r.request_id: (r.industry_match, r.type_match) for r in rq.preference_fit(res, sec, prof).collect()}
    assert got == {1: (False, False), 2: (True, True), 3: (None, None), 4: (True, None), 5: (None, None)}


def _evidence_row(**kw):
    base = dict(request_id=1, ticker="T", customer_id=1, profile_status="matched", n_bars=10,
                last_date=dt.date(2025, 1, 31), pct_change=None, stale=False, quote_fetch_id=1, price=1.0,
                trailing_pe=None, rating=None, change_52w_pct=None, low_52w=None, high_52w=None, insight="x",
                missing=[], as_of=dt.date(2025, 2, 7))
    base.update(kw)
    return base


def test_recommend_thresholds(spark):
    schema = ("request_id bigint, ticker string, customer_id bigint, profile_status string, n_bars bigint, "
              "last_date date, pct_change double, stale boolean, quote_fetch_id bigint, price double, "
              "trailing_pe double, rating double, change_52w_pct double, low_52w double, high_52w double, "
              "insight string, missing array<string>, as_of date")
    cases = [
        (_evidence_row(request_id=1, change_52w_pct=10.0, trailing_pe=15.0, rating=2.0), (1, 1, 1, 0, 0), "Buy"),
        (_evidence_row(request_id=2, change_52w_pct=-10.0, trailing_pe=100.5, rating=4.0), (-1, -1, -1, 0, 0), "Sell"),
        (_evidence_row(request_id=3, change_52w_pct=9.99, trailing_pe=0.0, rating=3.0), (0, 0, 0, 0, 0), "Hold"),
        (_evidence_row(request_id=4, pct_change=12.0, stale=False), (1, 0, 0, 0, 0), "Hold"),
        (_evidence_row(request_id=5, pct_change=12.0, stale=True), (0, 0, 0, 0, 0), "Hold"),
        (_evidence_row(request_id=6, low_52w=10.0, high_52w=20.01, trailing_pe=100.0), (0, 0, 0, 1, -1), "Hold"),
    ]
    ev = spark.createDataFrame([c[0] for c in cases], schema)
    fit = spark.createDataFrame([(1, "tech", None, None, "high"), (2, "tech", False, True, None),
                                 (6, "tech", True, True, "low")],
                                "request_id bigint, industry string, industry_match boolean, type_match boolean, "
                                "risk_tolerance string")
    got = {r.request_id: ((r.trend, r.valuation, r.rating_score, r.fit, r.risk), r.verdict)
           for r in rq.recommend(ev, fit).collect()}
    for row, signals, verdict in cases:
        assert got[row["request_id"]] == (signals, verdict), row["request_id"]


def test_answer_starts_with_bold_verdict_and_names_missing(spark):
    schema = ("request_id bigint, ticker string, customer_id bigint, profile_status string, n_bars bigint, "
              "last_date date, pct_change double, stale boolean, quote_fetch_id bigint, price double, "
              "trailing_pe double, rating double, change_52w_pct double, low_52w double, high_52w double, "
              "insight string, missing array<string>, as_of date")
    ev = spark.createDataFrame([_evidence_row(n_bars=0, stale=True, quote_fetch_id=None, price=None, insight=None,
                                              missing=["quote", "insight", "history"])], schema)
    fit = spark.createDataFrame([], "request_id bigint, industry string, industry_match boolean, "
                                    "type_match boolean, risk_tolerance string")
    out = rq.answer_requests(rq.recommend(ev, fit)).collect()[0]
    assert out.answer.startswith("**Hold**")
    for item in ["quote", "insight", "history"]:
        assert item in out.answer
    assert out.missing == ["quote", "insight", "history"]


def test_top_requested_tickers_ranks_ties_by_ticker(spark):
    rows = [(i, t, dt.date(2025, 1, 3)) for i, t in enumerate(["B", "A", "A", "C", "B", "D"])]
    df = spark.createDataFrame(rows, "request_id bigint, ticker string, as_of date")
    got = [(r.rank, r.ticker, r.n_requests) for r in rq.top_requested_tickers(df, k=3).orderBy("rank").collect()]
    assert got == [(1, "A", 2), (2, "B", 2), (3, "C", 1)]


def test_alias_collisions_count_whole_word_hits(spark):
    sec = spark.createDataFrame(SECURITIES, SEC_SCHEMA)
    req = spark.createDataFrame(REQUESTS, REQ_SCHEMA)
    got = [(r.name, r.tickers, r.n_tickers, r.n_requests) for r in rq.alias_collisions(req, sec).collect()]
    assert got == [("acme", ["ACMA", "ACMB"], 2, 1)]


def test_profile_history_merges_new_loads(spark):
    from stockscope.sources import profiles as pr

    loads = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    first = pr.profile_change_history(loads.where("updated_at = timestamp'2024-01-01 00:00:00'"))
    merged = pr.profile_change_history(loads, first)
    direct = pr.profile_change_history(loads)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, direct.collect()))
    v7000 = sorted((r.version_no, r.is_current, r.risk_tolerance) for r in merged.where("customer_id = 7000").collect())
    assert v7000 == [(1, False, "low"), (2, True, "medium")]
    again = pr.profile_change_history(loads, merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
