"""Whether answers say which data the tools could not provide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.jsontext import is_json_null, is_object, parse_body, varray, vpath, vtext
from stockscope.functions.parsing import short_tool_name
from stockscope.operators import messages as ms

#: What each tool provides.
SOURCE_OF_TOOL = {"cust_investment_pref": "profile", "finance_stock_quote": "quote", "finance_insight_api": "insight",
                  "get_hist_closing_price": "history", "get_historical_closing_price": "history"}
#: Words by which an answer mentions a source, in the order in which sources are listed.
WORDS_OF_SOURCE = {"profile": ["profile", "preference"], "quote": ["quote", "market price"],
                   "insight": ["insight", "analyst"], "history": ["histor"]}


def _source(tool_name: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in SOURCE_OF_TOOL.items() for x in pair])
    return F.try_element_at(known, short_tool_name(tool_name))


def last_answers(segments: DataFrame) -> DataFrame:
    """(``conv_id``, ``seg``, ``answer_turn``, ``answer``): the last assistant text after each user message, before the next."""
    texts = segments.where("role = 'assistant' AND turn > seg").select(
        "conv_id", "seg", "turn", "message_id", ms.answer_text(F.col("content")).alias("answer")).where("answer != ''")
    return texts.groupBy("conv_id", "seg").agg(F.max(F.struct("turn", "message_id", "answer")).alias("a")).select(
        "conv_id", "seg", F.col("a.turn").alias("answer_turn"), "a.answer")


def calls_with_data(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``calls`` (``conv_id``, ``call_id``, ``source``, ...) with ``has_data``, once per result, or once without any.

    A result holds data if it is an object with rows.  The first cell of a quote
    must also read as an object with a symbol or quotes, that of an insight as a
    list with entries.
    """
    found = calls.join(results, ["conv_id", "call_id"], "left").withColumn("doc", F.try_parse_json("content"))
    rows = F.coalesce(F.size(varray(F.col("doc"), "$.rows")), F.lit(0)) > 0
    cell = F.when(F.col("source").isin("quote", "insight"), vtext(vpath(F.col("doc"), "$.rows[0][0]")))
    found = found.select(*calls.columns, (is_object(F.col("doc")) & rows).alias("has_rows"), cell.alias("cell"))
    body, _ = parse_body(F.col("cell"))
    found = found.withColumn("body", body)
    quotes = is_object(F.col("body")) & (~is_json_null(vpath(F.col("body"), "$.symbol"))
                                         | (F.size(varray(F.col("body"), "$.quoteResponse.result")) > 0))
    readable = F.when(F.col("source") == "quote", quotes).when(F.col("source") == "insight", F.size(varray(F.col("body"), "$")) > 0) \
        .otherwise(F.lit(True))
    return found.select(*calls.columns, F.coalesce(F.col("has_rows") & readable, F.lit(False)).alias("has_data"))


def unstated_missing_data(current: DataFrame) -> DataFrame:
    """Per question that tools were called for and that has an answer: sources without data, and those the answer leaves out.

    A customer's profile is only missed where a call names a customer.  An answer
    mentions a source by any of its words, in any case.
    """
    segments = ms._segments(current)
    answers = last_answers(segments)
    blocks = ms.extract_tool_blocks(current)
    inline = blocks.where("kind = 'call'").join(segments.select("conv_id", "turn", "seg").distinct(), ["conv_id", "turn"]).select(
        "conv_id", "seg", "turn", "call_id", "name", "arguments")
    logged = segments.select("conv_id", "seg", "turn", F.explode("tool_calls").alias("c")).select(
        "conv_id", "seg", "turn", F.col("c.id").alias("call_id"), F.col("c.name").alias("name"), F.col("c.arguments").alias("arguments"))
    given = F.try_parse_json("arguments")
    calls = logged.unionByName(inline).join(answers.drop("answer"), ["conv_id", "seg"]).where("turn <= answer_turn").select(
        "conv_id", "seg", "call_id", _source(F.col("name")).alias("source"),
        (is_object(given) & ~is_json_null(vpath(given, "$.customerID"))).alias("names_customer"))
    results = current.where("role = 'tool'").select("conv_id", F.col("tool_call_id").alias("call_id"), "content").unionByName(
        blocks.where("kind = 'result'").select("conv_id", "call_id", "content"))

    def is_missing(source: str) -> Column:
        of_source = F.col("source") == source
        called = of_source & F.col("names_customer") if source == "profile" else of_source
        return F.coalesce(F.bool_or(called), F.lit(False)) & ~F.coalesce(F.bool_or(of_source & F.col("has_data")), F.lit(False))

    per_question = calls_with_data(calls, results).groupBy("conv_id", "seg").agg(
        F.array_compact(F.array(*[F.when(is_missing(source), F.lit(source)) for source in WORDS_OF_SOURCE])).alias("missing"))
    text = F.lower("answer")
    stated = F.array_compact(F.array(*[F.when(text.rlike("|".join(words)), F.lit(source))
                                       for source, words in WORDS_OF_SOURCE.items()]))
    return per_question.join(answers, ["conv_id", "seg"]).select(
        "conv_id", F.col("seg").alias("turn"), "missing", F.array_except("missing", stated).alias("unstated"))
