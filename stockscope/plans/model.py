"""Learned verdict model job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.functions.jsontext import is_object, vpath, vtext
from stockscope.functions.parsing import short_tool_name, utc_day
from stockscope.operators import messages as ms
from stockscope.operators import model as ml
from stockscope.operators import requests as rq
from stockscope.plans import conversations, market, research
from stockscope.plans import prices as price_jobs
from stockscope.sources.tables import materialize, read_table


def conversation_requests(current: DataFrame) -> DataFrame:
    """Each answered conversation as a request: its stock, customer and answer date, with the verdict."""
    verdicts = ms.conversation_verdicts(current).where(F.col("verdict").isin(*ms.VERDICTS))
    answer_dates = current.select("conv_id", F.col("turn").alias("answer_turn"),
                                  utc_day("logged_at").alias("as_of"))
    calls = current.select("conv_id", "turn", F.posexplode("tool_calls").alias("i", "c"))
    args = F.try_parse_json(F.col("c.arguments"))
    customers = calls.where(short_tool_name(F.col("c.name")) == "cust_investment_pref").select(
        "conv_id", "turn", "i", F.when(is_object(args), vtext(vpath(args, "$.customerID"))).try_cast("bigint")
        .alias("customer_id")).where(F.col("customer_id").isNotNull()) \
        .groupBy("conv_id").agg(F.min(F.struct("turn", "i", "customer_id")).alias("f")) \
        .select("conv_id", F.col("f.customer_id").alias("customer_id"))
    tickers = research.chat_tickers(current)
    rows = verdicts.join(answer_dates, ["conv_id", "answer_turn"]).join(tickers, "conv_id", "left") \
        .join(customers, "conv_id", "left")
    return rows.select(F.col("conv_id").alias("request_id"), "ticker", "customer_id",
                       F.lit(1).alias("years"), "as_of", F.col("verdict").alias("label"))


def learned_verdict_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on most answered conversations and predict all; held-out rows measure accuracy.

    Columns: conv_id, split ('train' or 'test'), actual verdict, predicted
    verdict and the fixed rule's verdict for comparison.
    """
    requests = materialize(conversation_requests(conversations.current(spark, root)))  # every kind of evidence reads it
    profiles = read_table(spark, root, "customer_profiles")
    evidence = rq.evidence_bundle(requests, profiles, price_jobs.current(spark, root),
                                  market.quote_days(spark, root), market.insight_days(spark, root))
    fit = rq.preference_fit(requests, read_table(spark, root, "securities"), profiles)
    rec = materialize(rq.recommend(evidence, fit).drop("insight", "missing"))  # training reads it several times
    predictions = ml.fit_and_predict(ml.feature_frame(rec), requests.select("request_id", "label"))
    return predictions.join(rec.select("request_id", F.col("verdict").alias("rule_verdict")), "request_id").select(
        F.col("request_id").alias("conv_id"), "split", F.col("label").alias("actual"), "predicted", "rule_verdict")
