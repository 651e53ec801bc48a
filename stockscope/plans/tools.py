"""Tool envelope jobs: pack history results, unpack logged results, replay logged calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.functions.jsontext import is_object, vpath, vtext, vtype
from stockscope.functions.parsing import short_tool_name, utc_day
from stockscope.operators import envelopes, history
from stockscope.operators.asof import asof_lookup, latest_per_day
from stockscope.plans import conversations, market
from stockscope.plans import prices as price_jobs
from stockscope.sources import payloads as pl
from stockscope.sources.profiles import declared_profiles
from stockscope.sources.tables import read_table, write_table

REPLAY_TABLE = "replayed_tool_results"
# Tool name aliases seen in logs, mapped to the tool they call.
TOOL_ALIASES = {"get_historical_closing_price": "get_hist_closing_price"}
# Argument each tool requires.
TOOL_KEY_ARGUMENT = {
    "get_hist_closing_price": "stock_ticker",
    "cust_investment_pref": "customerID",
    "finance_stock_quote": "query",
    "finance_insight_api": "query",
}


def pack_results(spark: SparkSession, root: str, max_rows: int = 100) -> DataFrame:
    """Every request's history rows folded into the envelope the history tool returns."""
    requests = read_table(spark, root, "advice_requests")
    row = envelopes.history_row_json(F.col("trade_date"), F.col("close_price"), F.col("volume"))
    rows = history.batch_price_history(requests, price_jobs.current(spark, root), first=max_rows, row=row)
    return envelopes.pack_history(requests, rows, "request_id", max_rows)


def unpack_results(spark: SparkSession, root: str) -> DataFrame:
    return envelopes.unpack_results(conversations.current(spark, root))


def _arg(args: Column, name: str) -> Column:
    field = vpath(args, f"$.{name}")
    return F.when(vtype(field).isNotNull() & (vtype(field) != "VOID"), vtext(field))


def _tool(name: Column) -> Column:
    short = short_tool_name(name)
    expr = F.when(F.lit(False), short)
    for alias, tool in TOOL_ALIASES.items():
        expr = expr.when(short == alias, F.lit(tool))
    return expr.otherwise(short)


def classify_calls(current: DataFrame) -> DataFrame:
    """Every logged tool call with its tool, status, parsed arguments and as-of date."""
    calls = current.select("conv_id", "turn", "logged_at", F.posexplode("tool_calls").alias("call_index", "c"))
    args = F.try_parse_json(F.col("c.arguments"))
    rows = calls.select("conv_id", "turn", "call_index", F.col("c.id").alias("call_id"),
                        _tool(F.col("c.name")).alias("tool"), args.alias("args"),
                        utc_day("logged_at").alias("as_of"))
    obj = is_object(F.col("args"))
    status = F.when(F.col("tool").isNull() | ~F.col("tool").isin(*TOOL_KEY_ARGUMENT), F.lit("unknown_tool"))
    for tool, key in TOOL_KEY_ARGUMENT.items():
        status = status.when((F.col("tool") == tool) & ~(obj & _arg(F.col("args"), key).isNotNull()),
                             F.lit("bad_arguments"))
    return rows.select("*", status.otherwise(F.lit("ok")).alias("status"),
                       F.concat_ws(":", "conv_id", "turn", "call_index").alias("call_key"))


def _cell(value: Column) -> Column:
    """A value of any type as JSON text."""
    listed = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return F.when(value.isNull(), F.lit("null")).otherwise(listed.substr(F.lit(2), F.length(listed) - 2))


def _output_envelope(output: Column) -> Column:
    return F.concat(F.lit('{"is_truncated": false, "columns": ["output"], "rows": [['), _cell(output), F.lit("]]}"))


def replay_tool_calls(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged call again from the landed tables and store both envelopes.

    History calls become per-call windows over the current prices (one
    equi-join on ticker and date bucket); profile calls count the stored rows
    of the id; quote and insight calls look up the newest landed payload as of
    the call's date.
    """
    cur = conversations.current(spark, root)
    calls = classify_calls(cur).cache()
    prices = price_jobs.current(spark, root)

    hist = calls.where((F.col("status") == "ok") & (F.col("tool") == "get_hist_closing_price")).select(
        "call_key", _arg(F.col("args"), "stock_ticker").alias("ticker"),
        F.coalesce(F.try_variant_get("args", "$.yr_duration", "bigint"), F.lit(1)).alias("years"),
        "as_of")
    windows = hist.select("call_key", "ticker", F.col("as_of").alias("end_date"),
                          F.date_sub("as_of", history.lookback_days(F.col("years"))).alias("start_date"))
    hist_rows = history.window_join(windows, prices, ["close_price", "volume"])
    hist_env = envelopes.pack_history(windows, hist_rows, "call_key", max_rows=None)

    prof = calls.where((F.col("status") == "ok") & (F.col("tool") == "cust_investment_pref")).select(
        "call_key", F.try_variant_get("args", "$.customerID", "bigint").alias("customer_id"))
    called = read_table(spark, root, "customer_profiles").join(prof.select("customer_id").distinct(), "customer_id", "left_semi")
    declared = declared_profiles(called)
    row = F.concat(F.lit("["), F.concat_ws(", ", *[_cell(F.col(c)) for c in declared.columns]), F.lit("]"))
    packed = declared.select("customer_id", row.alias("row")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.array_join(F.sort_array(F.collect_list("row")), ", ").alias("rows"))
    prof_env = prof.join(packed, "customer_id", "left").select(
        "call_key", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"),
        F.concat(F.lit('{"is_truncated": false, "columns": '), F.to_json(F.array(*[F.lit(c) for c in declared.columns])),
                 F.lit(', "rows": ['), F.coalesce("rows", F.lit("")), F.lit("]}")).alias("envelope"))

    cls = market.classified(spark, root)
    quotes = pl.flatten_quotes(cls)
    quote_days = latest_per_day(quotes, "symbol", utc_day("fetched_at"),
                                [F.col("fetched_at"), F.col("fetch_id"), -F.col("position")], ["quote_json"])
    insight_days = market.insight_days(spark, root)
    lookups = calls.where((F.col("status") == "ok") & F.col("tool").isin("finance_stock_quote", "finance_insight_api")) \
        .select("call_key", "tool", _arg(F.col("args"), "query").alias("query"), "as_of")
    q = asof_lookup(lookups.where(F.col("tool") == "finance_stock_quote"), "query", "as_of", quote_days,
                    ["quote_json"]).select("call_key", _output_envelope(F.col("quote_json")).alias("envelope"))
    i = asof_lookup(lookups.where(F.col("tool") == "finance_insight_api"), "query", "as_of", insight_days,
                    ["summary"]).select(
        "call_key", _output_envelope(F.when(F.col("summary").isNotNull(), F.to_json(F.array("summary")))
                                     .otherwise(F.lit("[]"))).alias("envelope"))
    api_env = q.unionByName(i).select("call_key", F.lit(1).cast("bigint").alias("n_rows"), "envelope")

    replayed = hist_env.unionByName(prof_env).unionByName(api_env)
    logged = cur.where(F.col("role") == "tool").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), F.col("content").alias("logged_envelope")) \
        .dropDuplicates(["conv_id", "call_id"])
    out = calls.join(replayed, "call_key", "left").join(logged, ["conv_id", "call_id"], "left")
    stored = write_table(out.select("conv_id", "call_id", "tool", "status", "as_of", "n_rows",
                                    "logged_envelope", F.col("envelope").alias("replayed_envelope")),
                         REPLAY_TABLE)
    calls.unpersist()
    return stored.select("conv_id", "call_id", "tool", "status", "as_of",
                         F.when(F.col("status") == "ok", F.col("n_rows")).alias("n_rows"))
