"""Periodic runs, compared with a search of every start and period on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from stockscope.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_definition(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """For every period, the longest stretches in which it holds; of equal stretches the smallest period."""
    smallest: dict[tuple[int, int], int] = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(shortest, 2 * period):
                    smallest[start, i] = period
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in smallest.items())


def thue_morse(n: int) -> list[str]:
    return ["ab"[bin(i).count("1") % 2] for i in range(n)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n", "one", "same " * 700, "\ta b " * 9 + "a", " ".join(thue_morse(3000))]
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts.append(" ".join(fibonacci[-1]))
    for _ in range(150):
        words = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 250))
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words)), rng.choice([1, 2, 5, 6, 7, 13, 14, 40])
            block = words[start:start + period]
            words[start:start] = block * rng.randint(1, 4) + block[:rng.randrange(period)]
        texts.append(rng.choice(["", " ", "\n\n"]) + "".join(w + rng.choice([" ", "\n", "\t "]) for w in words))
    return texts


@pytest.mark.parametrize("shortest", [12, 2, 31])
def test_runs_match_their_definition(spark, shortest):
    texts = made_up_texts()
    rows = [(i, text, 3, "x") for i, text in enumerate(texts)] + [(None, texts[5], 3, "x"), (5, texts[5], 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string").repartition(3)
    found = periodic_runs.collapse_runs(docs, shortest=shortest).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[5 if r.doc_id is None else r.doc_id]
        words = WORD.findall(text or "")
        want = runs_by_definition(words, shortest)
        assert [tuple(run) for run in r.runs] == want and r.n_words == len(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert WORD.findall(r.text or "") == [w for i, w in enumerate(words) if i not in gone]
        assert want or r.text == text


def test_an_empty_table_has_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
