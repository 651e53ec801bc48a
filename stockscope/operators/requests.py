"""Advice requests: resolution, evidence gathering, preference fit and the verdict rule.

A table of "should this customer buy this stock?" requests is answered in one
plan: resolve the ticker and customer, attach the customer's profile, summarise
the price history, find the newest quote and analyst summary as of the
request's date, score five signals and label Buy, Hold or Sell.  Every lookup
is a join on a reduced input (one row per id, per window or per day), so a
popular ticker or customer is reduced before it meets the request table.

The rule is a fixed, transparent scoring and not financial advice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.parsing import norm_text
from stockscope.operators import history
from stockscope.operators.asof import asof_lookup
from stockscope.sources.profiles import latest_profile_rows

TOKEN_PATTERN = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}])"
WORD_PATTERN = r"^[\p{L}\p{Nd}]"
CUSTOMER_ID_PATTERN = r"(?i)(?:customer|cliente|client)[ :=]*(?:_?id)?[ :=]*([0-9]+)"

STALE_AFTER_DAYS = 30


# ------------------------------------------------------------ resolution

def name_dictionary(securities: DataFrame) -> DataFrame:
    """Every trimmed, lower-cased ticker and alias with its tokens and the tickers it names."""
    names = securities.select(
        "ticker",
        F.explode(F.array_union(F.array(F.col("ticker")), F.coalesce(F.col("aliases"), F.array()))).alias("n"))
    names = names.select(F.lower(F.trim("n")).alias("name"), "ticker").where(
        F.col("name").isNotNull() & (F.col("name") != "") & F.col("ticker").isNotNull()).distinct()
    tokens = F.regexp_extract_all("name", F.lit(TOKEN_PATTERN), 1)
    return names.groupBy("name").agg(
        F.countDistinct("ticker").alias("n_tickers"), F.min("ticker").alias("name_ticker")
    ).select("name", "n_tickers", "name_ticker", F.element_at(tokens, 1).alias("first_token"),
             F.size(tokens).alias("n_tokens"))


def text_matches(questions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(request_id, pos, name, ...) for every dictionary name found in a question.

    The question is lower-cased and split into letter/digit runs and single
    other characters.  From every token on, the next n tokens are put together for
    each n that some name has, and one join on that text finds the names.  No
    letter/digit run may touch either end of a match.  The work grows with the
    text times the distinct lengths of names.
    """
    lengths = [row[0] for row in dictionary.select("n_tokens").distinct().collect()]
    tokens = F.regexp_extract_all(F.lower(F.col("question")), F.lit(TOKEN_PATTERN), 1)
    split = questions.select("request_id", tokens.alias("tokens"))

    def is_word(place: Column) -> Column:
        return F.coalesce(F.get("tokens", place).rlike(WORD_PATTERN), F.lit(False))

    def from_token(_: Column, pos: Column) -> Column:
        stretches = F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: F.when(~is_word(pos + n), F.struct(
            pos.alias("pos"), F.array_join(F.slice("tokens", pos + 1, n), "").alias("name"), n.alias("n_tokens"))))
        return F.when(~is_word(pos - 1), F.array_compact(stretches))

    found = split.select("request_id", F.explode(F.flatten(F.array_compact(F.transform("tokens", from_token)))).alias("at"))
    return found.select("request_id", "at.*").join(dictionary.drop("first_token"), ["name", "n_tokens"]).select(
        "request_id", "pos", "name", "n_tickers", "name_ticker")


def resolve_requests(requests: DataFrame, securities: DataFrame) -> DataFrame:
    """Ticker and customer id of every request, from its fields or its question, never invented.

    Given ticker: trimmed and upper-cased (source 'given').  Otherwise the
    question is searched for every ticker and alias; the earliest match wins,
    then the longest, and a name shared by several tickers is 'ambiguous'.
    The customer id is the column, else an id stated after 'customer',
    'client' or 'cliente'.
    """
    given = F.upper(F.nullif(F.trim(F.col("ticker")), F.lit("")))
    base = requests.select("request_id", "question", "as_of", "years", "customer_id",
                           given.alias("given_ticker"))
    dictionary = name_dictionary(securities)
    matches = text_matches(base.where(F.col("given_ticker").isNull()), dictionary)
    best = matches.groupBy("request_id").agg(
        F.min(F.struct(F.col("pos"), (-F.length("name")).alias("neg_len"), F.col("n_tickers"),
                       F.col("name_ticker"))).alias("m"))
    out = base.join(best, "request_id", "left")
    text_ticker = F.when(F.col("m.n_tickers") == 1, F.col("m.name_ticker"))
    source = (F.when(F.col("given_ticker").isNotNull(), F.lit("given"))
              .when(F.col("m").isNull(), F.lit("none"))
              .when(F.col("m.n_tickers") > 1, F.lit("ambiguous"))
              .otherwise(F.lit("text")))
    stated_id = F.nullif(F.regexp_extract(F.col("question"), CUSTOMER_ID_PATTERN, 1), F.lit("")).try_cast("bigint")
    return out.select(
        "request_id",
        F.coalesce(F.col("given_ticker"), text_ticker).alias("ticker"),
        source.alias("ticker_source"),
        F.coalesce(F.col("customer_id"), stated_id).alias("customer_id"),
        "as_of", "years", "question")


def alias_collisions(requests: DataFrame, securities: DataFrame) -> DataFrame:
    """Names (tickers or aliases) that point at more than one ticker, with how often questions hit them.

    One row per shared name: the tickers it names and the number of requests
    whose question contains it as a whole word (the resolution rule's match),
    so ambiguous names can be reviewed by how much traffic they affect.
    """
    names = securities.select(
        "ticker",
        F.explode(F.array_union(F.array(F.col("ticker")), F.coalesce(F.col("aliases"), F.array()))).alias("n"))
    shared = (names.select(F.lower(F.trim("n")).alias("name"), "ticker")
              .where(F.col("name").isNotNull() & (F.col("name") != ""))
              .groupBy("name").agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
              .where(F.size("tickers") > 1))
    dictionary = name_dictionary(securities).join(shared.select("name"), "name")
    hits = text_matches(requests.select("request_id", "question"), dictionary) \
        .groupBy("name").agg(F.countDistinct("request_id").alias("n_requests"))
    return shared.join(hits, "name", "left").select(
        "name", "tickers", F.size("tickers").alias("n_tickers"),
        F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests"))


# ------------------------------------------------------------ profiles and fit

def profile_summary(profiles: DataFrame) -> DataFrame:
    """One row per customer id: n_versions and the latest row's fields as stored."""
    latest = latest_profile_rows(profiles)
    return latest.select("customer_id", "n_versions", "risk_tolerance", "preferred_industries",
                         "preferred_stock_types", F.col("updated_at").alias("profile_updated_at"))


def attach_profiles(requests: DataFrame, profiles: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Each request with its customer's current profile and a status.

    generic: no customer id; unknown: no profile; ambiguous: two or more
    distinct rows for the id; matched otherwise.  ``summary`` may pass a
    precomputed ``profile_summary``.
    """
    summary = summary if summary is not None else profile_summary(profiles)
    joined = requests.select("request_id", "customer_id").join(summary, "customer_id", "left")
    status = (F.when(F.col("customer_id").isNull(), F.lit("generic"))
              .when(F.col("n_versions").isNull(), F.lit("unknown"))
              .when(F.col("n_versions") >= 2, F.lit("ambiguous"))
              .otherwise(F.lit("matched")))
    return joined.select(
        "request_id", "customer_id", status.alias("profile_status"),
        F.coalesce(F.col("n_versions"), F.lit(0)).cast("bigint").alias("n_versions"),
        "risk_tolerance", "preferred_industries", "preferred_stock_types", "profile_updated_at")


def security_attributes(securities: DataFrame) -> DataFrame:
    """Per ticker: industry and stock type of its smallest security_id, trimmed and lower-cased."""
    first = F.min_by(F.struct(norm_text(F.col("industry")).alias("industry"),
                              norm_text(F.col("stock_type")).alias("stock_type")), F.col("security_id"))
    return securities.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(first.alias("s")) \
        .select("ticker", "s.industry", "s.stock_type")


def preference_matches() -> tuple[Column, Column]:
    """Whether a stock's industry and type are what a customer prefers; null where either is unknown."""
    prefs = F.transform(F.col("preferred_industries"), lambda x: F.lower(F.trim(x)))
    industry_match = F.when(F.col("industry").isNotNull() & F.col("preferred_industries").isNotNull(),
                            F.exists(prefs, lambda x: F.coalesce(x == F.col("industry"), F.lit(False))))
    pref_type = norm_text(F.col("preferred_stock_types"))
    return industry_match, F.when(F.col("stock_type").isNotNull() & pref_type.isNotNull(), F.col("stock_type") == pref_type)


def preference_fit(resolved: DataFrame, securities: DataFrame, profiles: DataFrame,
                   summary: DataFrame | None = None) -> DataFrame:
    """Whether the stock's industry and type match the customer's stated preferences."""
    attrs = security_attributes(securities)
    summary = summary if summary is not None else profile_summary(profiles)
    prof = summary.select("customer_id", "preferred_industries", "preferred_stock_types",
                                            "risk_tolerance")
    rows = resolved.select("request_id", "ticker", "customer_id") \
        .join(attrs, "ticker", "left").join(prof, "customer_id", "left")
    industry_match, type_match = preference_matches()
    return rows.select("request_id", "industry", "stock_type", industry_match.alias("industry_match"),
                       type_match.alias("type_match"),
                       norm_text(F.col("risk_tolerance")).alias("risk_tolerance"))


# ------------------------------------------------------------ evidence

def evidence_bundle(resolved: DataFrame, profiles: DataFrame, prices: DataFrame,
                    quote_events: DataFrame, insight_events: DataFrame,
                    summary: DataFrame | None = None) -> DataFrame:
    """One row per request with profile status, history summary, newest quote and insight.

    ``quote_events`` and ``insight_events`` are per-(symbol, day) reductions
    (see ``stockscope.operators.asof``); they are looked up as of each
    request's date.
    """
    req = resolved.select("request_id", "ticker", "customer_id", "years", "as_of")
    prof = attach_profiles(req, profiles, summary).select("request_id", "profile_status")
    hist = history.history_summary(req, prices, ticker=F.col("ticker")).select(
        "request_id", "n_bars", "last_date", "pct_change")
    quote_fields = ["fetch_id", "price", "trailing_pe", "rating", "change_52w_pct", "low_52w", "high_52w"]
    quotes = asof_lookup(req.select("request_id", "ticker", "as_of"), "ticker", "as_of", quote_events,
                         quote_fields).withColumnRenamed("fetch_id", "quote_fetch_id").drop("ticker", "as_of")
    insight = asof_lookup(req.select("request_id", "ticker", "as_of"), "ticker", "as_of", insight_events,
                          ["summary"]).select("request_id", F.col("summary").alias("insight"))
    out = req.join(prof, "request_id").join(hist, "request_id").join(quotes, "request_id") \
        .join(insight, "request_id")
    stale = (F.col("n_bars") == 0) | (F.datediff(F.col("as_of"), F.col("last_date")) > STALE_AFTER_DAYS)
    missing = F.array_compact(F.array(
        F.when(F.col("profile_status") == "unknown", F.lit("profile")),
        F.when(F.col("quote_fetch_id").isNull(), F.lit("quote")),
        F.when(F.col("insight").isNull(), F.lit("insight")),
        F.when(F.col("n_bars") == 0, F.lit("history"))))
    return out.select(
        "request_id", "ticker", "customer_id", "profile_status", "n_bars", "last_date", "pct_change",
        F.coalesce(stale, F.lit(True)).alias("stale"), "quote_fetch_id", "price", "trailing_pe", "rating",
        "change_52w_pct", "low_52w", "high_52w", "insight", missing.alias("missing"), "as_of")


# ------------------------------------------------------------ the rule

def _signal(pos: Column, neg: Column) -> Column:
    return F.when(pos, F.lit(1)).when(neg, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def stock_signals() -> dict[str, Column]:
    """The signals that depend on the stock and the day alone."""
    change = F.coalesce(F.col("change_52w_pct"), F.when(~F.col("stale"), F.col("pct_change")))
    return {"trend": _signal(change >= 10, change <= -10),
            "valuation": _signal((F.col("trailing_pe") > 0) & (F.col("trailing_pe") <= 15), F.col("trailing_pe") > 100),
            "rating_score": _signal(F.col("rating") <= 2.0, F.col("rating") >= 4.0)}


def customer_signals(volatile: Column) -> dict[str, Column]:
    """The signals that depend on the customer, too; ``volatile``: the 52-week high is more than twice the low."""
    return {"fit": _signal(F.col("industry_match") & F.col("type_match"), ~F.col("industry_match") & ~F.col("type_match")),
            "risk": F.when((F.col("risk_tolerance") == "low") & volatile, F.lit(-1)).otherwise(F.lit(0)).cast("int")}


def verdict_of_score(score: Column) -> Column:
    return F.when(score >= 2, F.lit("Buy")).when(score <= -2, F.lit("Sell")).otherwise(F.lit("Hold"))


def recommend(evidence: DataFrame, fit: DataFrame) -> DataFrame:
    """Score five signals per request and label Buy (>= 2), Sell (<= -2) or Hold.

    trend: 52-week change, else the history change unless stale (+1 at >= 10%,
    -1 at <= -10%); valuation: trailing P/E in (0, 15] +1, above 100 -1;
    rating: <= 2.0 +1, >= 4.0 -1; fit: industry and type both match +1, both
    differ -1; risk: -1 for a low-tolerance customer when the 52-week high is
    more than twice the low.  A missing input scores 0.
    """
    return score(evidence.join(fit.select("request_id", "industry", "industry_match", "type_match", "risk_tolerance"),
                               "request_id", "left"))


def score(rows: DataFrame) -> DataFrame:
    """``rows`` with the five signals of the rule (see ``recommend``), their sum and its verdict."""
    signals = stock_signals() | customer_signals(F.col("high_52w") > 2 * F.col("low_52w"))
    scored = rows.select("*", *[signal.alias(name) for name, signal in signals.items()])
    total = sum((F.col(name) for name in signals), F.lit(0)).cast("int")
    return scored.select("*", total.alias("score"), verdict_of_score(total).alias("verdict"))


def _num(c: Column, fmt: str = "%.2f") -> Column:
    return F.when(c.isNotNull(), F.format_string(fmt, c))


def answer_text(rec: DataFrame) -> Column:
    """Free text that starts with the bold verdict, quotes the numbers and names missing data."""
    subject = F.coalesce(F.col("ticker"), F.lit("the requested stock"))
    who = F.when(F.col("customer_id").isNotNull(),
                 F.concat(F.lit(" for customer "), F.col("customer_id").cast("string"))).otherwise(F.lit(""))
    parts = F.concat_ws(
        " ",
        F.concat(F.lit("Recommendation on "), subject, who, F.lit(":")),
        F.format_string("score %d (trend %d, valuation %d, analyst rating %d, preference fit %d, risk %d).",
                        F.col("score"), F.col("trend"), F.col("valuation"), F.col("rating_score"),
                        F.col("fit"), F.col("risk")),
        F.when(F.col("price").isNotNull(), F.concat(F.lit("Price "), _num(F.col("price")), F.lit("."))),
        F.when(F.col("trailing_pe").isNotNull(),
               F.concat(F.lit("Trailing P/E "), _num(F.col("trailing_pe")), F.lit("."))),
        F.when(F.col("rating").isNotNull(),
               F.concat(F.lit("Average analyst rating "), _num(F.col("rating"), "%.1f"), F.lit("."))),
        F.when(F.col("change_52w_pct").isNotNull(),
               F.concat(F.lit("52-week change "), _num(F.col("change_52w_pct")), F.lit("%."))),
        F.when(F.col("low_52w").isNotNull() & F.col("high_52w").isNotNull(),
               F.concat(F.lit("52-week range "), _num(F.col("low_52w")), F.lit(" to "),
                        _num(F.col("high_52w")), F.lit("."))),
        F.when(F.col("n_bars") > 0,
               F.concat(F.lit("History: "), F.col("n_bars").cast("string"), F.lit(" daily bars"),
                        F.when(F.col("pct_change").isNotNull(),
                               F.concat(F.lit(", change "), _num(F.col("pct_change")), F.lit("%")))
                        .otherwise(F.lit("")),
                        F.when(F.col("stale"), F.lit(", last bar more than 30 days old")).otherwise(F.lit("")),
                        F.lit("."))),
        F.when(F.col("industry_match").isNotNull() | F.col("type_match").isNotNull(),
               F.concat(F.lit("Industry match: "), F.coalesce(F.col("industry_match").cast("string"), F.lit("unknown")),
                        F.lit(", stock type match: "), F.coalesce(F.col("type_match").cast("string"), F.lit("unknown")),
                        F.lit("."))),
        F.when(F.col("insight").isNotNull(), F.concat(F.lit("Analyst view: "), F.col("insight"))),
        F.when(F.size("missing") > 0,
               F.concat(F.lit("Missing data: "), F.array_join(F.col("missing"), ", "), F.lit("."))),
        F.lit("This is not financial advice."),
    )
    return F.concat(F.lit("**"), F.col("verdict"), F.lit("**\n\n"), parts)


def answer_requests(rec: DataFrame) -> DataFrame:
    return rec.select("request_id", "ticker", "customer_id", "profile_status", "score", "verdict", "missing",
                      answer_text(rec).alias("answer"))


# ------------------------------------------------------------ reports

def verdict_mix_by_segment(rec: DataFrame) -> DataFrame:
    """Buy, Hold and Sell counts by industry and risk tolerance, with subtotals and a total."""
    agg = rec.rollup("industry", "risk_tolerance").agg(
        F.count_if(F.col("verdict") == "Buy").alias("n_buy"),
        F.count_if(F.col("verdict") == "Hold").alias("n_hold"),
        F.count_if(F.col("verdict") == "Sell").alias("n_sell"),
        F.grouping("industry").alias("_gi"), F.grouping("risk_tolerance").alias("_gr"))
    return agg.select(
        F.when(F.col("_gi") == 1, F.lit("ALL")).otherwise(F.col("industry")).alias("industry"),
        F.when(F.col("_gr") == 1, F.lit("ALL")).otherwise(F.col("risk_tolerance")).alias("risk_tolerance"),
        "n_buy", "n_hold", "n_sell")


def top_requested_tickers(resolved: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested tickers per month (ties by ticker)."""
    counts = resolved.where(F.col("ticker").isNotNull()).groupBy(
        F.trunc("as_of", "month").alias("month"), "ticker").agg(F.count(F.lit(1)).alias("n_requests"))
    w = Window.partitionBy("month").orderBy(F.desc("n_requests"), F.asc("ticker"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "ticker", "n_requests")


def approx_distinct_customers(resolved: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests and an approximate count of distinct customers per ticker (HyperLogLog++)."""
    rows = resolved.where(F.col("ticker").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def request_data_gaps(evidence: DataFrame) -> DataFrame:
    """Monthly counts of requests lacking each evidence source, stale or generic."""
    def has(item):
        return F.count_if(F.array_contains("missing", item))

    return evidence.groupBy(F.trunc("as_of", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("ticker").isNull()).alias("n_no_ticker"),
        has("profile").alias("n_missing_profile"), has("quote").alias("n_missing_quote"),
        has("insight").alias("n_missing_insight"), has("history").alias("n_missing_history"),
        F.count_if("stale").alias("n_stale"),
        F.count_if(F.col("profile_status") == "generic").alias("n_generic"))
