"""Quoted figures against tool results: units, percentages, rounding and the order of messages."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from stockscope.operators.figures import check_quoted_figures
from stockscope.plans import conversations

SCHEMA = "conv_id long, turn long, message_id string, role string, content string"


def checked(spark, answer: str, *results: str, inline: str = "") -> list[tuple[str, bool]]:
    """A made-up conversation with these tool results, one later result and an answer."""
    rows = [(1, i, f"m{i}", "tool", text) for i, text in enumerate(results)]
    rows += [(1, 50, "a", "assistant", inline + answer), (1, 60, "late", "tool", "777.5")]
    found = check_quoted_figures(spark.createDataFrame(rows, SCHEMA)).orderBy("figure_no").collect()
    assert [r.figure_no for r in found] == list(range(len(found)))
    return [(r.figure, r.in_tools) for r in found]


@pytest.mark.parametrize("answer,results,want", [
    ("up 12.3% to $101 in 2024, 5 days", ["12.345", "100.5"], [("12.3", True), ("101", True)]),
    ("3.5% and 4% or 8%", ["0.0354", "-0.035", "0.0851"], [("3.5", True), ("4", True), ("8", False)]),
    ("$1.2 trillion, $3 Billion, 1,250 thousand", ["1249999999999", "2499999999.99", "1250499"],
     [("1.2", True), ("3", False), ("1,250", True)]),
    ("1.25 and 1.25", ["1.245", "1.2550"], [("1.25", True), ("1.25", True)]),
    ("1.25", ["1.2550000000000000000000000000000000000000001"], [("1.25", False)]),
    ("1,2345 1,234,567.8 12,34", ["1234567.84"], [("1,234,567.8", True)]),
    ("777.5 now 0.004", ["0.00449", "x"], [("777.5", False), ("0.004", True)]),
    ("none 12 of 5", ["12"], []),
])
def test_figures_and_their_support(spark, answer, results, want):
    assert checked(spark, answer, *results) == want


def test_inline_results_count(spark):
    block = '<tool_call_result>{"id": "c", "content": "close 45.678"}</tool_call_result>'
    assert checked(spark, "It closed at 45.68.", inline=block) == [("45.68", True)]


def test_whole_log_agrees_with_comparing_every_pair(spark, sf_small):
    """Every figure against every number of its conversation, in exact decimals."""
    current = conversations.current(spark, sf_small)
    found = conversations.check_quoted_figures(spark, sf_small).collect()
    numbers: dict[int, list] = {}
    for r in current.where("role = 'tool'").collect():
        numbers.setdefault(r.conv_id, []).extend((r.turn, Decimal(n)) for n in re.findall(r"[0-9]+(?:\.[0-9]+)?", r.content or ""))
    answers = {r.conv_id: r for r in conversations.figures.final_answers(current).collect()}
    seen = 0
    for r in found:
        answer = answers[r.conv_id]
        if "%" in answer.answer or re.search("illion|thousand", answer.answer) or r.conv_id not in numbers:
            continue
        figure = Decimal(r.figure.replace(",", ""))
        half = Decimal(5).scaleb(figure.as_tuple().exponent - 1)
        assert r.in_tools == any(abs(n - figure) <= half for turn, n in numbers[r.conv_id] if turn <= answer.turn)
        seen += 1
    assert seen or found
