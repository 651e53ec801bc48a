"""Conversation logs as tables: current state, rendering, tool blocks and evaluation.

A chat log holds one row per message version.  ``merge_messages`` reduces it
to the current messages (one per message id, in the position the id first
took); every other job here reads that current state.  Per-conversation work
is grouped by ``conv_id``, whose size is bounded by a conversation's length;
nothing pairs messages with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.jsontext import is_object, json_obj, vpath, vtext
from stockscope.functions.parsing import short_tool_name, utc_day

# Inline tool blocks: either tag style, calls and results; the body is the
# shortest text up to the matching closing tag.
BLOCK_PATTERN = r"(?s)<(uc_function_call|tool_call_result|tool_call|uc_function_result)>(.*?)</\1>"
LEADING_SPACE = r"(?U)^\s+"
VERDICTS = ["Buy", "Hold", "Sell"]
# The four tools a complete recommendation calls.
REQUIRED_TOOLS = ["get_hist_closing_price", "cust_investment_pref", "finance_stock_quote", "finance_insight_api"]

MESSAGE_FIELDS = ["seq", "role", "content", "tool_calls", "tool_call_id", "logged_at"]


def merge_messages(log: DataFrame) -> DataFrame:
    """Current messages: per (conv_id, message_id) the first turn and the latest version."""
    latest = F.max_by(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), F.col("seq")).alias("m")
    agg = log.groupBy("conv_id", "message_id").agg(F.min("turn").alias("turn"), latest)
    return agg.select("conv_id", "message_id", "turn", *[F.col(f"m.{c}").alias(c) for c in MESSAGE_FIELDS])


def call_text(call: Column) -> Column:
    """``<tool_call>{"id", "name", "arguments"}</tool_call>``; arguments default to '{}'."""
    body = json_obj(("id", call["id"]), ("name", call["name"]),
                    ("arguments", F.coalesce(call["arguments"], F.lit("{}"))))
    return F.concat(F.lit("<tool_call>"), body, F.lit("</tool_call>"))


def result_text(call_id: Column, content: Column) -> Column:
    """``<tool_call_result>{"id", "content"}</tool_call_result>``."""
    return F.concat(F.lit("<tool_call_result>"), json_obj(("id", call_id), ("content", content)),
                    F.lit("</tool_call_result>"))


def render_tool_calls(current: DataFrame) -> DataFrame:
    rows = current.select("conv_id", "turn", F.posexplode("tool_calls").alias("call_index", "c"))
    return rows.select("conv_id", "turn", F.col("call_index").cast("int").alias("call_index"),
                       F.col("c.id").alias("call_id"), call_text(F.col("c")).alias("text"))


def render_tool_results(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("role") == "tool")
    return rows.select("conv_id", "turn", "tool_call_id",
                       result_text(F.col("tool_call_id"), F.col("content")).alias("text"))


def message_piece(role: Column, content: Column, tool_calls: Column, tool_call_id: Column) -> Column:
    """One message as the output formatter writes it, followed by a blank line."""
    calls = F.array_join(F.transform(tool_calls, call_text), "")
    piece = (F.when(role == "tool", result_text(tool_call_id, content))
             .when(F.coalesce(F.size(tool_calls), F.lit(0)) > 0, calls)
             .otherwise(F.coalesce(content, F.lit(""))))
    return F.concat(piece, F.lit("\n\n"))


def render_transcripts(current: DataFrame) -> DataFrame:
    """One text per conversation, its messages rendered in turn order."""
    pieces = current.select("conv_id", "turn", "message_id",
                            message_piece(F.col("role"), F.col("content"), F.col("tool_calls"),
                                          F.col("tool_call_id")).alias("piece"))
    agg = pieces.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sort_array(F.collect_list(F.struct("turn", "message_id", "piece"))).alias("p"))
    return agg.select("conv_id", "n_messages",
                      F.array_join(F.transform("p", lambda x: x["piece"]), "").alias("transcript"))


def extract_tool_blocks(current: DataFrame) -> DataFrame:
    """Tool calls and results inlined in message text, in either tag style."""
    blocks = current.select(
        "conv_id", "turn",
        F.arrays_zip(F.regexp_extract_all("content", F.lit(BLOCK_PATTERN), 1).alias("tag"),
                     F.regexp_extract_all("content", F.lit(BLOCK_PATTERN), 2).alias("body")).alias("b"))
    rows = blocks.select("conv_id", "turn", F.posexplode("b").alias("block_no", "x"))
    doc = F.try_parse_json(F.col("x.body"))
    is_call = ~F.col("x.tag").endswith("result")
    parsed = is_object(doc)
    return rows.select(
        "conv_id", "turn", F.col("block_no").cast("int").alias("block_no"),
        F.when(is_call, F.lit("call")).otherwise(F.lit("result")).alias("kind"),
        F.when(F.col("x.tag").startswith("uc_"), F.lit("uc")).otherwise(F.lit("plain")).alias("tag_style"),
        parsed.alias("parsed"),
        F.when(parsed, vtext(vpath(doc, "$.id"))).alias("call_id"),
        F.when(parsed & is_call, vtext(vpath(doc, "$.name"))).alias("name"),
        F.when(parsed & is_call, vtext(vpath(doc, "$.arguments"))).alias("arguments"),
        F.when(parsed & ~is_call, vtext(vpath(doc, "$.content"))).alias("content"))


def _calls(current: DataFrame) -> DataFrame:
    return current.select("conv_id", "turn", "logged_at", F.posexplode("tool_calls").alias("call_index", "c")) \
        .select("conv_id", "turn", "logged_at", "call_index", F.col("c.id").alias("call_id"),
                F.col("c.name").alias("name"), F.col("c.arguments").alias("arguments"))


def _pairs(current: DataFrame) -> DataFrame:
    calls = _calls(current).select("conv_id", "call_id", F.col("name").alias("tool_name"),
                                   F.col("turn").alias("call_turn"), F.col("logged_at").alias("call_logged_at"))
    results = current.where(F.col("role") == "tool").select(
        F.col("conv_id").alias("r_conv"), F.col("tool_call_id"), F.col("turn").alias("result_turn"),
        F.col("logged_at").alias("result_logged_at"))
    cond = (calls["conv_id"] == results["r_conv"]) & (calls["call_id"] == results["tool_call_id"])
    joined = calls.join(results, cond, "full_outer")
    status = (F.when(F.col("call_turn").isNotNull() & F.col("result_turn").isNotNull(), F.lit("paired"))
              .when(F.col("call_turn").isNotNull(), F.lit("call_only"))
              .otherwise(F.lit("result_only")))
    return joined.select(
        F.coalesce("conv_id", "r_conv").alias("conv_id"),
        F.when(F.col("call_turn").isNotNull(), F.col("call_id")).otherwise(F.col("tool_call_id")).alias("call_id"),
        "tool_name", "call_turn", "result_turn", status.alias("status"), "call_logged_at", "result_logged_at")


def pair_calls_results(current: DataFrame) -> DataFrame:
    return _pairs(current).drop("call_logged_at", "result_logged_at")


def tool_latency(current: DataFrame) -> DataFrame:
    """Seconds from call logging to result logging, per tool."""
    paired = _pairs(current).where(F.col("status") == "paired")
    latency = (F.unix_micros("result_logged_at") - F.unix_micros("call_logged_at")) / F.lit(1e6)
    rows = paired.select(short_tool_name(F.col("tool_name")).alias("tool"), latency.alias("latency"))
    return rows.groupBy("tool").agg(
        F.count(F.lit(1)).alias("n_paired"), F.avg("latency").alias("avg_latency_s"),
        F.max("latency").alias("max_latency_s"), F.count_if(F.col("latency") < 0).alias("n_negative"))


def tool_usage_by_name(current: DataFrame) -> DataFrame:
    rows = _calls(current).select(short_tool_name(F.col("name")).alias("tool"),
                                  utc_day("logged_at").alias("call_date"), "conv_id")
    return rows.groupBy("tool", "call_date").agg(
        F.count(F.lit(1)).alias("n_calls"), F.countDistinct("conv_id").alias("n_conversations"))


def conversation_status(current: DataFrame) -> DataFrame:
    """'continue' when the last message asks for tools, else 'end'."""
    last = F.max(F.struct("turn", "message_id", "role",
                          F.coalesce(F.size("tool_calls"), F.lit(0)).alias("n_calls"))).alias("m")
    agg = current.groupBy("conv_id").agg(last)
    return agg.select("conv_id", F.col("m.turn").alias("last_turn"), F.col("m.role").alias("last_role"),
                      F.when(F.col("m.n_calls") > 0, F.lit("continue")).otherwise(F.lit("end")).alias("status"))


def prepend_system_prompt(current: DataFrame, prompt: str) -> DataFrame:
    """Every current message plus a system message in front of each conversation."""
    cols = ["conv_id", "message_id", "turn", "seq", "role", "content"]
    existing = current.select(*cols)
    if not prompt:
        return existing
    firsts = current.groupBy("conv_id").agg((F.min("turn") - 1).alias("turn"))
    added = firsts.select("conv_id", F.lit("system-prompt").alias("message_id"), "turn",
                          F.lit(0).cast("bigint").alias("seq"), F.lit("system").alias("role"),
                          F.lit(prompt).alias("content"))
    return existing.unionByName(added)


def answer_text(content: Column) -> Column:
    """Message text without tool blocks and leading white space."""
    return F.regexp_replace(F.regexp_replace(content, BLOCK_PATTERN, ""), LEADING_SPACE, "")


def verdict_of(text: Column) -> Column:
    """'Buy', 'Hold' or 'Sell' when the text starts with it in bold; 'none' otherwise; null without text."""
    v = F.lit(None).cast("string")
    expr = F.when(text.isNull(), v)
    for name in VERDICTS:
        expr = expr.when(text.startswith(f"**{name}**"), F.lit(name))
    return expr.otherwise(F.lit("none"))


def _answers(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("role") == "assistant").select(
        "conv_id", "turn", "message_id", answer_text(F.col("content")).alias("answer"))
    return rows.where(F.col("answer").isNotNull() & (F.col("answer") != ""))


def final_answers(current: DataFrame) -> DataFrame:
    """Each conversation's last non-empty assistant answer: ``conv_id``, ``turn``, ``message_id``, ``answer``."""
    return _answers(current).groupBy("conv_id").agg(F.max(F.struct("turn", "message_id", "answer")).alias("a")).select("conv_id", "a.*")


def conversation_verdicts(current: DataFrame) -> DataFrame:
    """The verdict of each conversation's final non-empty assistant answer."""
    best = final_answers(current).select("conv_id", F.struct("turn", "answer").alias("a"))
    convs = current.select("conv_id").distinct()
    out = convs.join(best, "conv_id", "left")
    verdict = verdict_of(F.col("a.answer"))
    return out.select("conv_id", F.col("a.turn").alias("answer_turn"), verdict.alias("verdict"),
                      F.coalesce(verdict.isin(*VERDICTS), F.lit(False)).alias("verdict_first"))


def build_eval_set(current: DataFrame) -> DataFrame:
    """One example per user message: every message up to and including its turn.

    The example list is inherently quadratic in a conversation's length; it
    is built with a running window per conversation.
    """
    w = (Window.partitionBy("conv_id").orderBy("turn")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    msgs = current.select("conv_id", "turn", "role",
                          F.collect_list(F.struct(F.col("role").alias("role"), F.col("content").alias("content")))
                          .over(w).alias("messages"))
    users = msgs.where(F.col("role") == "user")
    return users.select("conv_id", "turn", F.size("messages").cast("int").alias("n_messages"), "messages",
                        F.lit(None).cast("string").alias("expected_response"))


def _segments(current: DataFrame) -> DataFrame:
    """Messages with ``seg``, the turn of the latest user message at or before them; earlier ones are left out."""
    user_turn = F.when(F.col("role") == "user", F.col("turn"))
    w = (Window.partitionBy("conv_id").orderBy("turn")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return current.select("*", F.max(user_turn).over(w).alias("seg")).where(F.col("seg").isNotNull())


def _responses(seg: DataFrame) -> DataFrame:
    """The first assistant answer after each user message, as the struct ``r``."""
    answers = seg.where((F.col("role") == "assistant") & (F.col("turn") > F.col("seg"))).select(
        "conv_id", "seg", "turn", answer_text(F.col("content")).alias("answer"), "message_id")
    return answers.where(F.col("answer") != "").groupBy("conv_id", "seg").agg(
        F.min(F.struct("turn", "answer", "message_id")).alias("r"))


def corrected_responses(log: DataFrame, current: DataFrame) -> DataFrame:
    """Examples whose response was edited after it was logged: the last version is what was expected.

    (``conv_id``, ``turn``, ``expected_response``, ``response``), texts without tool blocks.
    """
    versions = log.groupBy("conv_id", "message_id").agg(
        F.min_by("content", "seq").alias("response"), F.max_by("content", "seq").alias("expected_response"),
        (F.max("seq") > F.min("seq")).alias("edited")).where("edited")
    examples = _responses(_segments(current)).select("conv_id", F.col("seg").alias("turn"), F.col("r.message_id").alias("message_id"))
    return examples.join(versions, ["conv_id", "message_id"]).select(
        "conv_id", "turn", answer_text(F.col("expected_response")).alias("expected_response"),
        answer_text(F.col("response")).alias("response"))


def score_responses(examples: DataFrame) -> DataFrame:
    """Compare responses with expected ones: the same verdict, and the F1 score of their words.

    ``examples`` has one row per (``conv_id``, ``turn``) with ``expected_response``
    and ``response``; rows without an expected response are left out.  Words are
    runs of letters and digits in lower case; each counts as often as both texts
    hold it, in any order.  Two texts without words agree fully.
    """
    key = ["conv_id", "turn"]
    examples = examples.where(F.col("expected_response").isNotNull())
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.coalesce(side, F.lit("")).alias("text"))
                      for side in ("expected_response", "response")])
    words = examples.select(*key, F.inline(sides)).select(
        *key, "side", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{Nd}]+)"), 1)).alias("word"))
    expected = F.count_if(F.col("side") == "expected_response")
    shared = (words.groupBy(*key, "word").agg(F.least(expected, F.count("*") - expected).alias("both"), F.count("*").alias("n"))
              .groupBy(key).agg((2 * F.sum("both") / F.sum("n")).alias("word_f1")))

    def verdict(text: str) -> Column:
        return F.coalesce(verdict_of(F.col(text)), F.lit("none"))

    return examples.join(shared, key, "left").select(
        *key, verdict("expected_response").alias("expected_verdict"), verdict("response").alias("response_verdict"),
        (verdict("expected_response") == verdict("response")).alias("verdict_match"), F.coalesce("word_f1", F.lit(1.0)).alias("word_f1"))


def evaluate_responses(current: DataFrame) -> DataFrame:
    """Per example: response present, verdict first, four tools called, no invented customer id.

    Every message is assigned to the segment of the latest user turn at or
    before it, so each example reads only its own segment: the response is the
    segment's first later assistant answer and the calls are those from the
    user turn up to the response.
    """
    seg = _segments(current)
    responses = _responses(seg)
    inline = extract_tool_blocks(seg.select("conv_id", "turn", "content")).where(
        (F.col("kind") == "call") & F.col("parsed")).select("conv_id", "turn", "name", "arguments")
    logged = _calls(seg).select("conv_id", "turn", "name", "arguments")
    calls = logged.unionByName(inline)
    turns = seg.select("conv_id", "turn", "seg").distinct()
    calls = calls.join(turns, ["conv_id", "turn"]).join(responses, ["conv_id", "seg"], "left") \
        .where(F.col("r").isNull() | (F.col("turn") <= F.col("r.turn")))
    args = F.try_parse_json(F.col("arguments"))
    cust = F.when(is_object(args), vtext(vpath(args, "$.customerID")))
    call_agg = calls.groupBy("conv_id", "seg").agg(
        F.collect_set(short_tool_name(F.col("name"))).alias("tools"),
        F.collect_set(cust).alias("customer_ids"))
    examples = seg.where(F.col("role") == "user").select(
        "conv_id", F.col("turn").alias("seg"),
        F.regexp_extract_all(F.coalesce("content", F.lit("")), F.lit(r"([0-9]+)"), 1).alias("digits"))
    out = examples.join(responses, ["conv_id", "seg"], "left").join(call_agg, ["conv_id", "seg"], "left")
    tools = F.coalesce(F.col("tools"), F.array().cast("array<string>"))
    ids = F.coalesce(F.col("customer_ids"), F.array().cast("array<string>"))
    four = F.size(F.array_except(F.array(*[F.lit(t) for t in REQUIRED_TOOLS]), tools)) == 0
    no_invented = F.size(F.array_except(ids, F.col("digits"))) == 0
    verdict_first = F.coalesce(verdict_of(F.col("r.answer")).isin(*VERDICTS), F.lit(False))
    return out.select(
        "conv_id", F.col("seg").alias("turn"), F.col("r").isNotNull().alias("has_response"),
        verdict_first.alias("verdict_first"), four.alias("four_tools"), no_invented.alias("no_invented_id"),
        (verdict_first & four & no_invented).alias("passed"))


def eval_pass_rates(evaluated: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))

    def rate(c):
        return F.when(n > 0, F.count_if(c) / n)

    return evaluated.agg(
        n.alias("n_examples"), rate("has_response").alias("rate_has_response"),
        rate("verdict_first").alias("rate_verdict_first"), rate("four_tools").alias("rate_four_tools"),
        rate("no_invented_id").alias("rate_no_invented_id"), rate("passed").alias("rate_passed"))
