"""Conversation logs: current state, rendering laws, tool blocks, envelopes and evaluation."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from stockscope.operators import envelopes
from stockscope.operators import messages as ms

SCHEMA = ("conv_id bigint, turn bigint, message_id string, seq bigint, role string, content string, "
          "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string, "
          "logged_at timestamp")
T = dt.datetime(2025, 2, 7, 12, 0, 0)


def _t(sec):
    return T + dt.timedelta(seconds=sec)


# A made-up chat log: quotes, newlines and non-ASCII in content, several calls in one message,
# a missing arguments text, a null call id, an orphan result and a replaced message id.
LOG = [
    (1, 0, "u1", 0, "user", "would Tesla suit customer id 5501?", None, None, _t(0)),
    (1, 1, "a1", 0, "assistant", "", [("c1", "cat.sch.get_hist_closing_price",
                                               '{"stock_ticker": "TSLA", "yr_duration": 1}'),
                                              ("c2", "cust_investment_pref", '{"customerID": 5501}'),
                                              ("c3", "finance_stock_quote", None),
                                              (None, "finance_insight_api", '{"query": "TSLA"}')], None, _t(1)),
    (1, 2, "t1", 0, "tool", 'rows "quoted"\nline two — café', None, "c1", _t(3)),
    (1, 3, "t2", 0, "tool", "{}", None, "c2", _t(2)),
    (1, 4, "t9", 0, "tool", "orphan", None, "zz", _t(5)),
    (1, 5, "a2", 0, "assistant", "draft answer", None, None, _t(6)),
    (1, 9, "a2", 1, "assistant", "  **Hold**\n\nTesla looks expensive.", None, None, _t(7)),
    (1, 9, "a2", 1, "assistant", "  **Hold**\n\nTesla looks expensive.", None, None, _t(7)),
    (2, 0, "u2", 0, "user", "good morning, anyone there?", None, None, _t(0)),
    (2, 1, "a3", 0, "assistant",
     'I can help. <uc_function_call>{"id": "x1", "name": "finance_stock_quote", "arguments": "{\\"query\\": '
     '\\"AMZN\\"}"}</uc_function_call>\n<tool_call_result>{"id": "x1", "content": "ok"}</tool_call_result>'
     '<tool_call>not json</tool_call>', None, None, _t(1)),
]


def _current(spark):
    return ms.merge_messages(spark.createDataFrame(LOG, SCHEMA))


def test_merge_keeps_first_turn_and_latest_version(spark):
    cur = {(r.conv_id, r.message_id): r for r in _current(spark).collect()}
    assert len(cur) == 8
    a2 = cur[(1, "a2")]
    assert (a2.turn, a2.seq, a2.content.strip()[:8]) == (5, 1, "**Hold**")


def test_render_then_extract_returns_the_fields(spark):
    cur = _current(spark)
    calls = ms.render_tool_calls(cur)
    results = ms.render_tool_results(cur)
    as_messages = calls.select("conv_id", F.col("call_index").cast("bigint").alias("turn"),
                               F.col("text").alias("content")).unionByName(
        results.select("conv_id", (F.col("turn") + 100).alias("turn"), F.col("text").alias("content")))
    blocks = {(r.conv_id, r.turn): r for r in ms.extract_tool_blocks(as_messages).collect()}
    logged = {}
    for msg in cur.where("role = 'assistant'").collect():
        for idx, call in enumerate(msg.tool_calls or []):
            logged[(msg.conv_id, idx)] = call
    assert len(logged) == 4
    for key, call in logged.items():
        got = blocks[key]
        assert got.kind == "call" and got.parsed and got.tag_style == "plain"
        assert (got.call_id, got.name, got.arguments) == (call.id, call.name, call.arguments or "{}")
    tools = {r.turn + 100: r for r in cur.where("role = 'tool'").collect()}
    for turn, msg in tools.items():
        got = blocks[(1, turn)]
        assert got.kind == "result" and (got.call_id, got.content) == (msg.tool_call_id, msg.content)


def test_extract_both_tag_styles(spark):
    got = sorted(ms.extract_tool_blocks(_current(spark).where("conv_id = 2")).collect(), key=lambda r: r.block_no)
    assert [(r.kind, r.tag_style, r.parsed) for r in got] == [("call", "uc", True), ("result", "plain", True),
                                                               ("call", "plain", False)]
    assert got[0].arguments == '{"query": "AMZN"}' and got[1].content == "ok" and got[2].name is None


def test_transcript_layout(spark):
    t = {r.conv_id: r for r in ms.render_transcripts(_current(spark)).collect()}[1].transcript
    pieces = t.split("\n\n")
    assert pieces[0] == LOG[0][5]
    assert pieces[1].startswith("<tool_call>") and pieces[1].count("<tool_call>") == 4
    first = json.loads(pieces[1][len("<tool_call>"):pieces[1].index("</tool_call>")])
    assert first == {"id": "c1", "name": "cat.sch.get_hist_closing_price",
                     "arguments": '{"stock_ticker": "TSLA", "yr_duration": 1}'}
    assert t.endswith("**Hold**\n\nTesla looks expensive.\n\n")


def test_pairs_status_and_latency(spark):
    pairs = {(r.call_id, r.status) for r in ms.pair_calls_results(_current(spark)).collect()}
    assert ("c1", "paired") in pairs and ("c3", "call_only") in pairs and ("zz", "result_only") in pairs
    assert (None, "call_only") in pairs
    lat = {r.tool: r for r in ms.tool_latency(_current(spark)).collect()}
    assert lat["get_hist_closing_price"].avg_latency_s == 2.0 and lat["cust_investment_pref"].n_negative == 0


def test_status_verdicts_and_evaluation(spark):
    cur = _current(spark)
    status = {r.conv_id: r.status for r in ms.conversation_status(cur).collect()}
    assert status == {1: "end", 2: "end"}
    verdicts = {r.conv_id: (r.verdict, r.verdict_first) for r in ms.conversation_verdicts(cur).collect()}
    assert verdicts == {1: ("Hold", True), 2: ("none", False)}
    ev = {r.conv_id: r for r in ms.evaluate_responses(cur).collect()}
    assert ev[1].has_response and ev[1].verdict_first and ev[1].four_tools and ev[1].no_invented_id
    assert ev[2].has_response and not ev[2].verdict_first and not ev[2].four_tools
    examples = {r.conv_id: r for r in ms.build_eval_set(cur).collect()}
    assert examples[1].n_messages == 1 and examples[1].expected_response is None


def test_prepend_system_prompt(spark):
    rows = ms.prepend_system_prompt(_current(spark), "Be brief.").where("message_id = 'system-prompt'").collect()
    assert sorted((r.conv_id, r.turn) for r in rows) == [(1, -1), (2, -1)]
    assert ms.prepend_system_prompt(_current(spark), "").count() == _current(spark).count()


def test_pack_then_unpack_gives_rows_back(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2024, 1, 4 + i), Decimal("237.93") + i, 1000 * i) for i in range(5)]
        + [(2, dt.date(2024, 1, 4), None, None)],
        "request_id bigint, trade_date date, close_price decimal(18,6), volume bigint")
    keys = spark.createDataFrame([(1,), (2,), (3,)], "request_id bigint")
    packed = {r.request_id: r for r in envelopes.pack_history(keys, rows, "request_id", 3).collect()}
    assert packed[1].n_rows == 5 and json.loads(packed[1].envelope)["is_truncated"] is True
    assert json.loads(packed[3].envelope) == {"is_truncated": False, "columns": ["Date", "Close", "Volume"],
                                              "rows": []}
    msgs = spark.createDataFrame([(r.request_id, r.envelope) for r in packed.values()], "conv_id bigint, content string") \
        .select("conv_id", F.lit(0).cast("bigint").alias("turn"), F.lit("tool").alias("role"), "content")
    cells = envelopes.unpack_results(msgs).collect()
    got = {}
    for c in cells:
        got.setdefault((c.conv_id, c.row_no), {})[c.column] = c.value
    assert got[(1, 0)] == {"Date": "2024-01-04", "Close": "237.93", "Volume": "0"}
    assert got[(2, 0)] == {"Date": "2024-01-04", "Close": None, "Volume": None}
    assert len([k for k in got if k[0] == 1]) == 3


def test_scores_against_expected_responses(spark):
    rows = [(1, 0, "**Buy** it, now!", "**Buy** NOW: it"), (1, 1, "**Sell** a a b", "a c"), (1, 2, "...", None), (1, 3, None, "x"),
            (1, 4, "é 1", "")]
    found = ms.score_responses(spark.createDataFrame(rows, "conv_id long, turn long, expected_response string, response string"))
    assert {r.turn: tuple(r)[2:] for r in found.collect()} == {
        0: ("Buy", "Buy", True, 1.0), 1: ("Sell", "none", False, 2 / 6), 2: ("none", "none", True, 1.0), 4: ("none", "none", True, 0.0)}


def test_corrected_response_is_the_expected_one(spark):
    # a made-up log whose answer was edited twice
    log = [(1, 0, "u", 0, "user", "well?", None, None, _t(0)), (1, 1, "a", 0, "assistant", " first", None, None, _t(1)),
           (1, 1, "a", 2, "assistant", "last", None, None, _t(2)), (1, 1, "a", 1, "assistant", "middle", None, None, _t(3)),
           (1, 2, "u2", 0, "user", "and?", None, None, _t(4)), (1, 3, "b", 0, "assistant", "same", None, None, _t(5))]
    log = spark.createDataFrame(log, SCHEMA)
    assert [tuple(r) for r in ms.corrected_responses(log, ms.merge_messages(log)).collect()] == [(1, 0, "last", "first")]
