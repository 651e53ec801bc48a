"""Past requests answered from the data of their time, against the rule run on tables cut at one moment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockscope.operators import hindsight
from stockscope.operators.asof import asof_moment
from stockscope.plans import advice, market
from stockscope.sources.payloads import flatten_quotes
from stockscope.sources.tables import read_table

LOADED_AT = {"price_rows": "ingested_at", "api_payloads": "fetched_at", "customer_profiles": "updated_at"}


@pytest.mark.parametrize("moment", ["2019-06-15 12:00:00", "2024-02-01 09:30:00"])
def test_answers_use_only_what_had_landed(spark, sf_mid, tmp_path, moment):
    at = F.timestamp_micros(F.unix_micros(F.lit(moment).cast("timestamp")))
    for table, time in LOADED_AT.items():
        read_table(spark, sf_mid, table).where(F.col(time) <= at).write.parquet(str(tmp_path / f"{table}.parquet"))
    for table in ("advice_requests", "securities"):
        read_table(spark, sf_mid, table).write.parquet(str(tmp_path / f"{table}.parquet"))
    columns = ["request_id", *hindsight.SIGNALS, "score", "verdict"]
    want = {r.request_id: tuple(r) for r in advice.recommend(spark, str(tmp_path)).select(*columns).collect()}
    found = hindsight.recommend_as_known(
        advice.resolved(spark, sf_mid).withColumn("submitted_at", at), read_table(spark, sf_mid, "securities"),
        read_table(spark, sf_mid, "customer_profiles"), read_table(spark, sf_mid, "price_rows"),
        flatten_quotes(market.classified(spark, sf_mid))).select(*columns).collect()
    assert len(found) == len(want) and len({r.verdict for r in found}) > 1
    assert {r.request_id: tuple(r) for r in found} == want


def test_verdicts_differ_only_with_their_signals(spark, sf_mid):
    rows = advice.reproduce_past_answers(spark, sf_mid).collect()
    assert len(rows) == read_table(spark, sf_mid, "advice_requests").count()
    assert any(r.changed_signals for r in rows)
    assert all(r.changed_signals or (r.score_then, r.verdict_then) == (r.score_now, r.verdict_now) for r in rows)


def test_newest_event_up_to_a_moment(spark):
    times = "timestamp '2024-01-0{} {}:00:00'"
    events = spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"({key}, {times.format(day, hour)}, {value})" for key, day, hour, value in
        [("'a'", 1, "08", 1), ("'a'", 1, "20", 2), ("'a'", 3, "09", 3), ("'a'", 3, "09", 4), ("'a'", 4, "10", "null"), ("null", 1, "01", 9)])
        + " AS t(k, at, v)")
    asked = spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"({i}, {key}, {times.format(day, hour)})" for i, key, day, hour in
        [(0, "'a'", 1, "07"), (1, "'a'", 1, "08"), (2, "'a'", 2, "00"), (3, "'a'", 3, "08"), (4, "'a'", 3, "09"), (5, "'a'", 4, "11"),
         (6, "null", 4, "11"), (7, "'b'", 4, "11")]) + " AS t(i, k, moment)")
    found = asof_moment(asked, "k", "moment", events, "at", [F.col("at"), F.col("v")], ["v"]).collect()
    assert {r.i: r.v for r in found} == {0: None, 1: 1, 2: 2, 3: 2, 4: 4, 5: None, 6: None, 7: None}
