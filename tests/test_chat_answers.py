"""Questions found in chats and missing data in answers, on chat turns made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from stockscope.operators.chat_questions import chat_questions
from stockscope.operators.missing_data import unstated_missing_data
from stockscope.plans import advice

AT = dt.datetime(2024, 3, 5, 12, 0)
MESSAGES = ("conv_id long, turn long, message_id string, role string, content string, tool_call_id string, "
            "tool_calls array<struct<id: string, name: string, arguments: string>>, logged_at timestamp")


def messages(spark, rows):
    """Rows of (conversation, turn, role, content, calls or call id)."""
    return spark.createDataFrame([(c, t, f"m{t}", role, text, extra if role == "tool" else None, extra if role != "tool" else None, AT)
                                  for c, t, role, text, extra in rows], MESSAGES)


def test_later_questions_keep_the_stock_but_not_the_customer(spark):
    securities = spark.createDataFrame([("ABC", ["Alpha", "Twin"]), ("xyz", ["Twin"])], "ticker string, aliases array<string>")
    texts = ["hello", "Customer 7: is ALPHA good?", "thanks", "and for client 8?", "what about twin", "for customer 9?", "Buy xyz?", None]
    asked = messages(spark, [(1, t, "user", text, None) for t, text in enumerate(texts)]
                     + [(1, 20, "assistant", "alpha", None), (2, 0, "user", "customer 5 here", None)])
    found = {(r.conv_id, r.message_id): (r.ticker, r.carried, r.customer_id) for r in chat_questions(asked, securities).collect()}
    assert found == {(1, "m1"): ("ABC", False, 7), (1, "m3"): ("ABC", True, 8), (1, "m4"): (None, False, None), (1, "m5"): (None, False, 9),
                     (1, "m6"): ("xyz", False, None), (2, "m0"): (None, False, 5)}


def test_every_question_is_answered(spark, sf_mid):
    rows = advice.answer_chat_questions(spark, sf_mid).collect()
    assert rows and len({(r.conv_id, r.message_id) for r in rows}) == len(rows)
    assert all(r.verdict in ("Buy", "Hold", "Sell") and r.as_of for r in rows) and any(r.ticker for r in rows)


def envelope(*rows):
    return json.dumps({"is_truncated": False, "columns": ["output"], "rows": rows})


def test_sources_without_data_that_the_answer_leaves_out(spark):
    def calls(*named):
        return [(call_id, f"main.tools.{tool}", arguments) for call_id, tool, arguments in named]

    quote, insight, history, profile = "finance_stock_quote", "finance_insight_api", "get_hist_closing_price", "cust_investment_pref"
    inline = json.dumps({"id": "i", "name": insight, "arguments": "{}"})
    rows = [
        # no source has data; the answer names two of them
        (1, 0, "user", "q", None), (1, 1, "assistant", None, calls(("a", quote, "{}"), ("b", history, "{}"), ("c", profile, '{"customerID": 4}'))),
        (1, 2, "tool", envelope(["{'quoteResponse': {'result': []}}"]), "a"), (1, 3, "tool", envelope(), "b"), (1, 4, "tool", "failed", "c"),
        (1, 5, "assistant", f"<tool_call>{inline}</tool_call>", None),
        (1, 6, "assistant", "**Hold** No Preferences and no HISTORY.", None),
        # all have data; a customer who wasn't named is not missed
        (1, 7, "user", "q", None), (1, 8, "assistant", None, calls(("d", quote, "{}"), ("e", insight, "{}"), ("f", profile, '{"customerID": null}'))),
        (1, 9, "tool", envelope(["{'symbol': 'A'}"]), "d"), (1, 10, "tool", envelope(["['Fine.']"]), "e"), (1, 11, "assistant", "**Buy**", None),
        # no answer, no calls
        (2, 0, "user", "q", None), (2, 1, "assistant", None, calls(("a", quote, "{}"))), (2, 2, "user", "q", None), (2, 3, "assistant", "**Buy**", None),
        # calls after the answer don't count, an empty list of insights holds no data
        (3, 0, "user", "q", None), (3, 1, "assistant", "**Buy**", calls(("a", insight, "{}"))), (3, 2, "tool", envelope(["[]"]), "a"),
        (3, 3, "assistant", None, calls(("b", quote, "{}"))),
    ]
    found = {(r.conv_id, r.turn): (r.missing, r.unstated) for r in unstated_missing_data(messages(spark, rows)).collect()}
    assert found == {(1, 0): (["profile", "quote", "insight", "history"], ["quote", "insight"]), (1, 7): ([], []), (3, 0): (["insight"], ["insight"])}
