"""The conversation trie, compared with one built from all prefixes of made-up conversations."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from stockscope.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def made_up_turns() -> list[tuple]:
    """Invented chat turns: shared openings, copies, one very long conversation, nulls, equal turn numbers."""
    rng = random.Random(4)
    rows = []
    for conv in [*range(60), 9000, 9001]:
        for turn in range(rng.randint(1, 12) if conv != 7 else 900):
            text = rng.choice(["yes", "no thanks", " well \n then"]) if turn > 1 else "Hi there"
            rows.append((conv, turn, ["user", "assistant"][turn % 2], text))
    rows += [(9002, turn, role, text) for conv, turn, role, text in rows if conv == 3]
    rows += [(-5, None, None, None), (-5, 0, "user", ""), (-5, 0, "user", "Hi there"), (-5, 0, "tool", None), (None, 1, "user", "x")]
    return rows + rows[:3]


def trie_by_definition(rows: list[tuple], others: list[int]) -> set[tuple]:
    whole = collections.defaultdict(list, {conv: [] for conv in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            whole[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv in sorted(whole):
        turns = tuple((role, text) for _, _, role, text in sorted(whole[conv]))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, convs in members.items()}


@pytest.mark.parametrize("height", [8, 3])
def test_trie_matches_its_definition(spark, height):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    silent = spark.createDataFrame([(5,), (20_000,), (20_000,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, silent, height).collect()
    want = trie_by_definition(rows, [20_000])
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_without_conversations_there_is_no_node(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
