"""Advice jobs: resolve requests, gather evidence, score and answer them in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.operators import hindsight, outcomes, screening
from stockscope.operators import requests as rq
from stockscope.operators.chat_questions import chat_questions
from stockscope.plans import conversations, market
from stockscope.plans import prices as price_jobs
from stockscope.plans.shared import reuse
from stockscope.sources.payloads import flatten_quotes
from stockscope.sources.tables import materialize, read_table, write_table

RECOMMENDATIONS_TABLE = "recommendations"
CHAT_QUESTIONS_TABLE = "chat_questions"


def resolved(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its resolved ticker and customer id (reused within a session)."""
    return reuse(spark, root, "resolved_requests", ("advice_requests", "securities"),
                 lambda: rq.resolve_requests(read_table(spark, root, "advice_requests"),
                                             read_table(spark, root, "securities")))


def resolve_requests(spark: SparkSession, root: str) -> DataFrame:
    return resolved(spark, root).select("request_id", "ticker", "ticker_source", "customer_id")


def ticker_alias_collisions(spark: SparkSession, root: str) -> DataFrame:
    return rq.alias_collisions(read_table(spark, root, "advice_requests"), read_table(spark, root, "securities"))


def attach_profiles(spark: SparkSession, root: str) -> DataFrame:
    return rq.attach_profiles(read_table(spark, root, "advice_requests"),
                              read_table(spark, root, "customer_profiles"))


def preference_fit(spark: SparkSession, root: str) -> DataFrame:
    return rq.preference_fit(resolved(spark, root), read_table(spark, root, "securities"),
                             read_table(spark, root, "customer_profiles")).drop("risk_tolerance")


def latest_quote_asof(spark: SparkSession, root: str) -> DataFrame:
    return market.latest_quote_asof(resolved(spark, root), market.quote_days(spark, root))


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id: version count and latest profile row (reused within a session)."""
    return reuse(spark, root, "profile_summary", ("customer_profiles",),
                 lambda: rq.profile_summary(read_table(spark, root, "customer_profiles")))


def _evidence(spark: SparkSession, root: str, res: DataFrame | None = None) -> DataFrame:
    res = res if res is not None else resolved(spark, root)
    return rq.evidence_bundle(res, read_table(spark, root, "customer_profiles"), price_jobs.current(spark, root),
                              market.quote_days(spark, root), market.insight_days(spark, root),
                              profile_summary(spark, root))


def customer_shortlist(spark: SparkSession, root: str, as_of: str = "2024-06-28", years: int = 1, k: int = 5) -> DataFrame:
    """Screen every stock for every customer: each one's ``k`` best buys on a day."""
    securities = read_table(spark, root, "securities")
    evidence = _evidence(spark, root, screening.screened_stocks(securities, as_of, years))
    return screening.shortlist(evidence, securities, profile_summary(spark, root), k)


def evidence_bundle(spark: SparkSession, root: str) -> DataFrame:
    return _evidence(spark, root).drop("as_of")


def _recommendations(spark: SparkSession, root: str, res: DataFrame | None = None) -> DataFrame:
    """Scored requests (all landed ones by default); inputs that several branches read are reused within the session."""
    res = res if res is not None else resolved(spark, root)
    profiles = read_table(spark, root, "customer_profiles")
    summary = profile_summary(spark, root)
    evidence = rq.evidence_bundle(res, profiles, price_jobs.current(spark, root), market.quote_days(spark, root),
                                  market.insight_days(spark, root), summary)
    fit = rq.preference_fit(res, read_table(spark, root, "securities"), profiles, summary)
    return rq.recommend(evidence, fit)


def recommend(spark: SparkSession, root: str) -> DataFrame:
    return _recommendations(spark, root).select(
        "request_id", "trend", "valuation", "rating_score", "fit", "risk", "score", "verdict")


def answer_advice_requests(spark: SparkSession, root: str) -> DataFrame:
    """Flagship job: answer every advice request and replace the recommendations table.

    Reads only landed tables: no network call happens during the run.
    """
    answers = rq.answer_requests(_recommendations(spark, root))
    return write_table(answers, RECOMMENDATIONS_TABLE)


def verdict_mix_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return rq.verdict_mix_by_segment(_recommendations(spark, root))


def top_requested_tickers(spark: SparkSession, root: str) -> DataFrame:
    return rq.top_requested_tickers(resolved(spark, root))


def approx_distinct_customers_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    return rq.approx_distinct_customers(resolved(spark, root))


def request_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    return rq.request_data_gaps(_evidence(spark, root))



def advice_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Past verdicts with the following year's return; also writes their mean per verdict."""
    found = write_table(outcomes.advice_outcomes(_recommendations(spark, root), price_jobs.stored(spark, root)), "advice_outcomes")
    write_table(outcomes.outcome_summary(found), "advice_outcome_summary")
    return found


def verdict_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monthly verdict shares of logged answers beside those of the rule for the same questions."""
    asked = materialize(outcomes.questions_behind_answers(conversations.current(spark, root)))  # every kind of evidence reads it
    scored = _recommendations(spark, root, asked).select("request_id", "verdict")
    return outcomes.verdict_drift(asked.select("request_id", "as_of", "logged").join(scored, "request_id"))


def stale_price_tickers(spark: SparkSession, root: str, max_lag_days: int = 30) -> DataFrame:
    """Tickers whose prices stopped arriving; evidence is gathered for requests made after that only."""
    stale = materialize(outcomes.stale_tickers(price_jobs.current(spark, root), max_lag_days))
    asked = materialize(outcomes.asked_after_prices_stopped(resolved(spark, root), stale, max_lag_days))
    return outcomes.stale_price_tickers(stale, _evidence(spark, root, asked), max_lag_days)


def answer_chat_questions(spark: SparkSession, root: str) -> DataFrame:
    """Find the questions in chats, write them as a table of requests and answer each by the rule."""
    asked = write_table(chat_questions(conversations.current(spark, root), read_table(spark, root, "securities")), CHAT_QUESTIONS_TABLE)
    given = F.upper(F.nullif(F.trim("ticker"), F.lit("")))  # as a ticker given in a request is read
    scored = _recommendations(spark, root, asked.withColumn("ticker", given)).select("request_id", "score", "verdict")
    return asked.join(scored, "request_id").select(
        "conv_id", "message_id", "ticker", "carried", "customer_id", "as_of", "score", "verdict")


def reproduce_past_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer every request from the data landed when it was submitted, beside today's answer."""
    submitted = read_table(spark, root, "advice_requests").select("request_id", "submitted_at")
    then = hindsight.recommend_as_known(
        resolved(spark, root).join(submitted, "request_id"), read_table(spark, root, "securities"),
        read_table(spark, root, "customer_profiles"), read_table(spark, root, "price_rows"), flatten_quotes(market.classified(spark, root)))
    return hindsight.compare_answers(then, _recommendations(spark, root))
