"""Find stretches of text that repeat with a fixed period, and keep one period of each.

A run is a stretch of words in which words one period apart are equal, at least
two periods long and as long as possible.  All texts of an Arrow batch are
searched together in numpy by seeds on diagonals:

* Words of a run agree with the words one period later over at least half the
  run.  So one of a few regularly spaced k-grams (seeds) inside it also occurs
  exactly one period later.  Short k-grams serve short periods, and k doubles
  with the period.
* Only pairs of occurrences in one document whose distance fits k are listed:
  a seed has few of them unless it is periodic itself, so a text of n words has
  O(n log n) pairs, whatever it repeats.
* Seeds that follow each other at one distance cover one stretch; only the ends
  of what they cover are extended, by less than k words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stockscope.llm.words import Words, mix, text_slices, word_hashes

SHORTEST = 12
STEP = np.uint64(0x9E3779B97F4A7C15)
SPACE = b" \t\n\v\f\r"
RUN_TYPES = "array<struct<start: long, length: long, period: long>>"


class Runs(NamedTuple):
    """Runs as places in the words of a batch, by start, then period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _seed_pairs(names: np.ndarray, places: np.ndarray, spacing: int, nearest: int, furthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds (``places`` divisible by ``spacing``) and their distances to equal k-grams ahead, within the given limits."""
    order = np.lexsort((places, names))
    names, places = names[order], places[order]
    group = np.cumsum(np.concatenate([[0], names[1:] != names[:-1]]))
    room = int(places.max()) + furthest + 2
    keys = group * room + places
    seeds = np.flatnonzero(places % spacing == 0)
    first = np.searchsorted(keys, keys[seeds] + nearest)
    count = np.searchsorted(keys, keys[seeds] + furthest, "right") - first
    ahead = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    seed = np.repeat(places[seeds], count)
    return seed, places[ahead] - seed


def _extend(levels: list[np.ndarray], seed: np.ndarray, period: np.ndarray, spacing: int) -> Runs:
    """Stretches around seeds in which words ``period`` apart agree.

    Seeds of one period that follow each other at ``spacing`` touch, so each such
    row of seeds is one stretch.  The k-gram beyond either end did not match, so
    the ends move by less than k words: by powers of two from k / 2 down.
    """
    order = np.lexsort((seed, period))
    seed, period = seed[order], period[order]
    opens = np.ones(len(seed), dtype=bool)
    opens[1:] = (period[1:] != period[:-1]) | (seed[1:] != seed[:-1] + spacing)
    start, end = seed[opens], seed[np.append(opens[1:], True)] + (1 << (len(levels) - 1))
    period = period[opens]
    for level in reversed(range(len(levels) - 1)):
        names, size = levels[level], 1 << level
        before, after = np.maximum(start - size, 0), np.minimum(end + period, len(names) - 1)
        start = start - size * ((start >= size) & (names[before] == names[before + period]))
        end = end + size * ((end + period < len(names)) & (names[after - period] == names[after]))
    return Runs(start, end + period, period)


def _covered(size: int) -> int:
    """How long a stretch must be to hold a whole seed of ``size`` words wherever it starts."""
    return size + _spacing(size) - 1


def _spacing(size: int) -> int:
    return max(1, size - 1)


def find_runs(words: Words, shortest: int = SHORTEST) -> Runs:
    """All runs of at least ``shortest`` words and two periods, each with its smallest period."""
    if not len(words.doc):
        return Runs(*[np.empty(0, np.int64)] * 3)
    # a document's number is part of its words' names, so nothing matches across documents
    levels = [mix(word_hashes(words) + words.doc.astype(np.uint64) * STEP)]
    repeated = np.ones(len(words.doc), dtype=bool)
    found: list[Runs] = []
    size, nearest = 1, 1
    while True:
        furthest = _covered(2 * size) - 1
        if furthest >= -(-shortest // 2):  # words and words one period later agree over half the run or more
            repeated &= pd.Series(levels[-1]).duplicated(keep=False).to_numpy()
            places = np.flatnonzero(repeated)
            if not len(places):
                break
            seed, period = _seed_pairs(levels[-1][places], places, _spacing(size), nearest, furthest)
            if len(seed):
                found.append(_extend(levels, seed, period, _spacing(size)))
            nearest = furthest + 1
        names = levels[-1]
        if len(names) <= size:
            break
        levels.append(mix(names[:-size] * STEP + names[size:]))
        repeated = repeated[:-size] & repeated[size:]
        size *= 2
    if not found:
        return Runs(*[np.empty(0, np.int64)] * 3)
    runs = Runs(*map(np.concatenate, zip(*found)))
    runs = _take(runs, runs.end - runs.start >= np.maximum(shortest, 2 * runs.period))
    # a run also turns up with multiples of its period, after the smallest here
    runs = _take(runs, np.lexsort((runs.period, runs.end, runs.start)))
    new = np.ones(len(runs.start), dtype=bool)
    new[1:] = (np.diff(runs.start) != 0) | (np.diff(runs.end) != 0)
    runs = _take(runs, new)
    return _take(runs, np.lexsort((runs.period, runs.start)))


def _take(runs: Runs, which: np.ndarray) -> Runs:
    return Runs(*(column[which] for column in runs))


def _without(text: bytes, start: np.ndarray, end: np.ndarray, dropped: np.ndarray) -> bytes:
    """A text without its dropped words and the white space before them; the other words are at ``start`` to ``end``."""
    base = int(start[0]) - (len(text) - len(text.lstrip(SPACE)))
    bounds = np.flatnonzero(np.diff(dropped, prepend=False, append=False)).reshape(-1, 2)
    parts, at = [], 0
    for a, b in bounds.tolist():  # the first word of a run is always kept, so a > 0
        parts.append(text[at:int(end[a - 1]) - base])
        at = int(end[b - 1]) - base
    return b"".join([*parts, text[at:]])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Find the runs of every text and drop their words after the first period.

    Returns one row per input row: the id, ``n_words``, ``runs`` (first word from
    0, length and period in words; by start, then period) and ``text``.  A word
    goes if any run has it after its first period; other words and the white
    space around them stay.  Null texts stay null and, like empty ones, have no
    words.  Words compare exactly.  Other columns are ignored, repeated rows are
    handled each by itself, and an empty table gives an empty result.  A text is
    searched as a whole, with about 8 bytes a word per doubling of the longest
    repeated stretch.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_slices(batch.column(1)):
                runs = find_runs(words, shortest)
                part = batch.slice(words.first_row, words.rows)
                bounds = np.searchsorted(words.doc, np.arange(words.rows + 1))
                owner = words.doc[runs.start]
                edges = np.zeros(len(words.doc) + 1, dtype=np.int64)
                np.add.at(edges, runs.start + runs.period, 1)
                np.add.at(edges, runs.end, -1)
                dropped = np.cumsum(edges[:-1]) > 0
                texts = part.column(1)
                if len(owner):
                    texts = texts.to_pylist()
                    for row in np.unique(owner).tolist():
                        own = slice(bounds[row], bounds[row + 1])
                        texts[row] = _without(texts[row].encode(), words.start[own], words.end[own], dropped[own]).decode()
                    texts = pa.array(texts, part.column(1).type)
                fields = [runs.start - bounds[owner], runs.end - runs.start, runs.period]
                listed = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(words.rows + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(field, pa.int64()) for field in fields], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds), pa.int64()), listed, texts],
                                                 names=[id_col, "n_words", "runs", "text"])

    return docs.select(id_col, text_col).mapInArrow(collapse, f"`{id_col}` {kind}, n_words long, runs {RUN_TYPES}, text string")
