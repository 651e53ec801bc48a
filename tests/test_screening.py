"""The shortlist agrees with answering a request for every customer and stock."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from stockscope.operators import requests as rq
from stockscope.plans import advice
from stockscope.sources.tables import read_table


def test_shortlist_equals_asking_about_every_stock(spark, sf_small):
    as_of, years = "2024-06-28", 1
    securities = read_table(spark, sf_small, "securities")
    profiles = read_table(spark, sf_small, "customer_profiles")
    customers = profiles.select("customer_id").distinct().orderBy(F.xxhash64("customer_id")).limit(60)
    tickers = securities.select(F.upper(F.trim("ticker")).alias("ticker")).distinct()
    every = customers.crossJoin(tickers).select(
        F.struct("customer_id", "ticker").alias("request_id"), "ticker", "customer_id", F.lit(years).alias("years"),
        F.lit(as_of).cast("date").alias("as_of"))
    summary = advice.profile_summary(spark, sf_small)
    scored = rq.recommend(advice._evidence(spark, sf_small, every), rq.preference_fit(every, securities, profiles, summary))
    buys = collections.defaultdict(list)
    for r in scored.where("verdict = 'Buy'").select("customer_id", "ticker", "score").collect():
        buys[r.customer_id].append((-r.score, r.ticker))
    want = {(customer, rank + 1, ticker, -score) for customer, found in buys.items() for rank, (score, ticker) in enumerate(sorted(found)[:5])}
    chosen = {r.customer_id for r in customers.collect()}
    found = advice.customer_shortlist(spark, sf_small, as_of, years)
    rows = [tuple(r) for r in found.collect() if r.customer_id in chosen]
    assert set(rows) == want and len(rows) == len(want) > 20
