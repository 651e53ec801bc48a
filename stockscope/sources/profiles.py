"""Customer profiles: lookups, the agent tool's declared types, cleaning and versioning.

Profiles are loaded repeatedly, so a customer id can have several rows: newer
versions (ordered by ``updated_at``) and exact duplicate copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.jsontext import is_object, vnumber
from stockscope.functions.parsing import norm_text, strict_bigint, strict_double

PROFILE_COLUMNS = [
    "customer_id", "age", "gender", "income_range", "risk_tolerance", "investment_horizon",
    "investment_goals", "preferred_industries", "preferred_stock_types", "average_investment_amount",
    "trading_frequency", "holding_period", "historical_performance", "special_requirements",
]

# The industries a customer can prefer.
INDUSTRIES = ["tech", "healthcare", "energy", "finance", "consumer goods"]


def customer_profile(profiles: DataFrame, customer_id: int) -> DataFrame:
    """Every stored row of one customer id, exactly as stored, without the load time."""
    return profiles.where(F.col("customer_id") == F.lit(customer_id)).select(*PROFILE_COLUMNS)


def _python_list_text(arr: Column) -> Column:
    """An array of strings written as Python list text, e.g. ['tech', 'energy']."""
    def quoted(x):
        dq = F.concat(F.lit('"'), x, F.lit('"'))
        sq = F.concat(F.lit("'"), F.replace(x, F.lit("\\"), F.lit("\\\\")), F.lit("'"))
        return F.coalesce(F.when(F.instr(x, "'") > 0, dq).otherwise(sq), F.lit("None"))

    return F.when(arr.isNotNull(),
                  F.concat(F.lit("["), F.array_join(F.transform(arr, quoted), ", "), F.lit("]")))


def declared_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles coerced to the profile tool's declared result types.

    Frequency, holding period and performance are declared numeric, so their
    stored words and JSON text become null; industries become Python list
    text; an empty requirement becomes null.
    """
    return profiles.select(
        "customer_id", "age", "gender", "income_range", "risk_tolerance", "investment_horizon",
        "investment_goals",
        _python_list_text(F.col("preferred_industries")).alias("preferred_industries"),
        "preferred_stock_types", "average_investment_amount",
        strict_bigint(F.col("trading_frequency")).alias("trading_frequency"),
        strict_bigint(F.col("holding_period")).alias("holding_period"),
        strict_double(F.col("historical_performance")).alias("historical_performance"),
        F.nullif(F.col("special_requirements"), F.lit("")).alias("special_requirements"),
    )


def performance_fields(text: Column) -> tuple[Column, Column, Column]:
    """(avg_return, volatility, parsed) from performance JSON text; non-numeric fields give null."""
    doc = F.try_parse_json(text)
    parsed = is_object(doc)
    avg_return = F.when(parsed, vnumber(doc, "$.avg_return"))
    volatility = F.when(parsed, vnumber(doc, "$.volatility"))
    return avg_return, volatility, parsed


def performance_text(avg_return: Column, volatility: Column) -> Column:
    """Typed performance fields back to the stored JSON text (null fields written as JSON null)."""
    return F.to_json(F.struct(avg_return.cast("double").alias("avg_return"),
                              volatility.cast("double").alias("volatility")), {"ignoreNullFields": "false"})


def profile_performance(profiles: DataFrame) -> DataFrame:
    avg_return, volatility, parsed = performance_fields(F.col("historical_performance"))
    return profiles.select("customer_id", "updated_at", avg_return.alias("avg_return"),
                           volatility.alias("volatility"), parsed.alias("parsed"))


def clean_industries(arr: Column) -> Column:
    """Trimmed, lower-cased known industries, duplicates removed, first-seen order kept."""
    known = F.array(*[F.lit(i) for i in INDUSTRIES])
    cleaned = F.filter(F.transform(arr, lambda x: F.lower(F.trim(x))),
                       lambda x: F.array_contains(known, x))
    return F.when(arr.isNotNull(), F.array_distinct(cleaned))


def _gender(g: Column) -> Column:
    key = F.lower(F.regexp_replace(g, r"\s", ""))
    return F.when(key == "male", F.lit("Male")).when(key == "female", F.lit("Female"))


def latest_profile_rows(profiles: DataFrame) -> DataFrame:
    """Per customer id: its row with the latest updated_at and ``n_versions``, its distinct rows.

    Exact copies collapse in a partial aggregation first; the per-id step then
    sees one row per version, so a hot id costs its versions, not its copies.
    """
    cols = PROFILE_COLUMNS + ["updated_at"]
    distinct_rows = profiles.select(*cols).groupBy(*cols).agg(F.lit(1).alias("_one")).drop("_one")
    latest = F.max_by(F.struct(*[F.col(c) for c in cols if c != "customer_id"]), F.col("updated_at"))
    agg = distinct_rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_versions"), latest.alias("p"))
    return agg.select("customer_id", "p.*", "n_versions")


def land_profiles(profiles: DataFrame) -> DataFrame:
    """One clean, typed current profile per customer id."""
    latest = latest_profile_rows(profiles)
    avg_return, volatility, _ = performance_fields(F.col("historical_performance"))
    return latest.select(
        "customer_id",
        F.when(F.col("age").between(18, 75), F.col("age")).alias("age"),
        _gender(F.col("gender")).alias("gender"),
        *[norm_text(F.col(c)).alias(c) for c in ["income_range", "risk_tolerance", "investment_horizon",
                                                 "investment_goals"]],
        clean_industries(F.col("preferred_industries")).alias("preferred_industries"),
        norm_text(F.col("preferred_stock_types")).alias("preferred_stock_types"),
        "average_investment_amount",
        norm_text(F.col("trading_frequency")).alias("trading_frequency"),
        norm_text(F.col("holding_period")).alias("holding_period"),
        avg_return.alias("avg_return"), volatility.alias("volatility"),
        F.nullif(F.trim(F.col("special_requirements")), F.lit("")).alias("special_requirements"),
        "updated_at", "n_versions",
    )


def profile_issues(profiles: DataFrame) -> DataFrame:
    """Loaded rows whose performance text is malformed or whose age is impossible."""
    _, _, parsed = performance_fields(F.col("historical_performance"))
    issue = (F.when(F.col("historical_performance").isNotNull() & ~parsed, F.lit("malformed_performance"))
             .when(F.col("age").isNotNull() & ~F.col("age").between(18, 75), F.lit("impossible_age")))
    return profiles.select("customer_id", "updated_at", "age", "historical_performance",
                           issue.alias("issue")).where(F.col("issue").isNotNull())


def profile_change_history(profiles: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Versioned history per customer with validity intervals, merging new loads into ``history``.

    The stored versions (their profile columns and ``valid_from``) and the new
    loads are combined as distinct rows ordered by updated_at per customer; a
    row whose profile columns equal the previous row's continues that version,
    and a newer load closes the version before it.  The window is per
    customer and bounded by that customer's distinct versions.
    """
    cols = PROFILE_COLUMNS + ["updated_at"]
    rows = profiles.select(*cols)
    if history is not None:
        rows = rows.unionByName(history.select(*PROFILE_COLUMNS, F.col("valid_from").alias("updated_at")))
    rows = rows.distinct()
    profile = F.struct(*[F.col(c) for c in PROFILE_COLUMNS])
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    marked = rows.select("*", profile.alias("_p"), F.lag(profile).over(w).alias("_prev"))
    versions = marked.where(F.col("_prev").isNull() | ~F.col("_p").eqNullSafe(F.col("_prev")))
    nxt = F.lead("updated_at").over(w)
    out = versions.select(
        "customer_id", F.row_number().over(w).cast("int").alias("version_no"),
        F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        *[c for c in PROFILE_COLUMNS if c != "customer_id"])
    return out.select("customer_id", "version_no", "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), *[c for c in PROFILE_COLUMNS if c != "customer_id"])


def customer_segment_cube(current: DataFrame) -> DataFrame:
    """Customer counts and mean investment amount over every subset of three segments."""
    dims = ["risk_tolerance", "investment_horizon", "income_range"]
    agg = current.cube(*dims).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("average_investment_amount").alias("avg_amount"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    return agg.select(*[F.when(F.col(f"_g_{d}") == 1, F.lit("ALL")).otherwise(F.col(d)).alias(d) for d in dims],
                      "n_customers", "avg_amount")


def industry_preference_counts(current: DataFrame) -> DataFrame:
    """Customers preferring each industry, by risk tolerance."""
    rows = current.select("customer_id", "risk_tolerance",
                          F.explode("preferred_industries").alias("industry"))
    return rows.groupBy("industry", "risk_tolerance").agg(F.countDistinct("customer_id").alias("n_customers"))
