"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions, gives every
byte position a probability per language, and the document gets the mean over
all its positions.  It is trained here with numpy by backpropagation through
time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from stockscope.llm.columns import free_name, with_results

HIDDEN = 8
SPAN = 64
LANES = 4096
SAMPLE_DOCS = 3000
SAMPLE_CHARS = 1024
UNDETERMINED = "und"


class Direction(NamedTuple):
    """Weights of one reading direction; the gates (update, reset, candidate) are stacked."""

    byte: np.ndarray       # (3 * hidden, 256): what each byte adds to the gates, bias included
    state: np.ndarray      # (3 * hidden, hidden)
    output: np.ndarray     # (languages, hidden)


class Network(NamedTuple):
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray       # (languages, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place; by tanh, which cannot overflow."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _read(way: Direction, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[tuple]]:
    """States after each byte, (span, hidden, lanes), of ``codes`` (span, lanes); with ``keep`` what training needs."""
    hidden = way.state.shape[1]
    states = np.empty((len(codes), hidden, codes.shape[1]), dtype=np.float32)
    before, kept = np.zeros_like(states[0]), []
    for t, row in enumerate(codes):
        given = np.take(way.byte, row, axis=1)
        recalled = way.state @ before
        gates = _sigmoid(given[:2 * hidden] + recalled[:2 * hidden])
        update, reset = gates[:hidden], gates[hidden:]
        new = np.tanh(given[2 * hidden:] + reset * recalled[2 * hidden:])
        np.subtract(before, new, out=states[t])
        states[t] *= update
        states[t] += new
        if keep:
            kept.append((before, update, reset, new, recalled[2 * hidden:]))
        before = states[t]
    return states, kept


def _gradient(way: Direction, codes: np.ndarray, kept: list[tuple], states: np.ndarray, wrong: np.ndarray) -> Direction:
    """Gradient of one direction by backpropagation through time; ``wrong`` is (span, languages, lanes)."""
    span, lanes = codes.shape
    hidden = way.state.shape[1]
    carry = np.zeros((hidden, lanes), dtype=np.float32)
    by_state = np.zeros_like(way.state)
    by_gate = np.empty((span, 3 * hidden, lanes), dtype=np.float32)
    for t in range(span - 1, -1, -1):
        before, update, reset, new, recalled = kept[t]
        carry = carry + way.output.T @ wrong[t]
        to_new = carry * (1 - update) * (1 - new * new)
        gate = by_gate[t]
        gate[:hidden] = carry * (before - new) * update * (1 - update)
        gate[hidden:2 * hidden] = to_new * recalled * reset * (1 - reset)
        gate[2 * hidden:] = to_new
        through = gate.copy()
        through[2 * hidden:] *= reset
        by_state += through @ before.T
        carry = carry * update + way.state.T @ through
    seen = np.zeros((span * lanes, 256), dtype=np.float32)
    seen[np.arange(span * lanes), codes.ravel()] = 1
    by_byte = by_gate.transpose(1, 0, 2).reshape(3 * hidden, -1) @ seen
    by_output = np.einsum("tlb,thb->lh", wrong, states, optimize=True)
    return Direction(by_byte, by_state, by_output)


def _fold(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z, so that shouting does not look like another language."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def position_probabilities(net: Network, codes: np.ndarray) -> np.ndarray:
    """Probability of every language at every position: (span, languages, lanes)."""
    ahead, _ = _read(net.forward, codes)
    behind, _ = _read(net.backward, codes[::-1])
    odds = net.forward.output @ ahead + net.backward.output @ behind[::-1] + net.bias
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, span: int = SPAN, steps: int = 300,
          lanes: int = 256, rate: float = 0.02, seed: int = 1) -> Network:
    """Fit a network to labelled texts; every language is drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    pools = [[np.frombuffer(t, dtype=np.uint8) for t, at in zip(texts, labels) if at == lang and t] for lang in languages]

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    parts = [weights(3 * hidden, 256), weights(3 * hidden, hidden), weights(len(languages), hidden),
             weights(3 * hidden, 256), weights(3 * hidden, hidden), weights(len(languages), hidden),
             np.zeros((len(languages), 1), dtype=np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    choices = [i for i, pool in enumerate(pools) if pool]
    for step in range(1, steps + 1 if len(choices) > 1 else 1):
        target = rng.choice(choices, lanes)
        codes = np.full((span, lanes), 32, dtype=np.uint8)
        for lane, lang in enumerate(target):
            text = pools[lang][rng.integers(len(pools[lang]))]
            at = rng.integers(max(1, len(text) - span + 1))
            codes[:len(text[at:at + span]), lane] = text[at:at + span]
        codes = _fold(codes)
        ahead, back = Direction(*parts[:3]), Direction(*parts[3:6])
        states, kept = _read(ahead, codes, keep=True)
        reverse, kept_back = _read(back, codes[::-1], keep=True)
        odds = ahead.output @ states + back.output @ reverse[::-1] + parts[6]
        wrong = np.exp(odds - odds.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[:, target, np.arange(lanes)] -= 1
        wrong /= np.float32(span * lanes)
        slopes = [*_gradient(ahead, codes, kept, states, wrong),
                  *_gradient(back, codes[::-1], kept_back, reverse, wrong[::-1]),
                  wrong.sum(axis=(0, 2))[:, None]]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for part, slope, (mean, square) in zip(parts, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            part -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Network(languages, Direction(*parts[:3]), Direction(*parts[3:6]), parts[6])


def document_probabilities(net: Network, column: pa.Array, span: int = SPAN, lanes: int = LANES) -> np.ndarray:
    """Mean probability of every language over all positions of each text, (texts, languages); 0 without text."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    sizes = np.diff(offsets)
    spans = -(-sizes // span)
    doc = np.repeat(np.arange(len(sizes)), spans)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(spans) - spans, spans)
    start = offsets[:-1][doc] + nth * span
    length = np.minimum(span, offsets[1:][doc] - start)
    total = np.zeros((len(sizes), len(net.languages)))
    steps = np.arange(span)[:, None]
    for first in range(0, len(doc), lanes):
        part = slice(first, first + lanes)
        inside = steps < length[part]
        codes = np.where(inside, data[np.minimum(start[part] + steps, len(data) - 1)], 32).astype(np.uint8)
        odds = position_probabilities(net, _fold(codes))
        pooled = np.einsum("tlb,tb->bl", odds, inside.astype(np.float32), optimize=True)
        for lang in range(len(net.languages)):
            total[:, lang] += np.bincount(doc[part], pooled[:, lang], minlength=len(sizes))
    return total / np.maximum(sizes, 1)[:, None]


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Network:
    """Train on about ``sample_docs`` labelled rows, evenly over the languages, ``sample_chars`` of each.

    The sample depends on the ids only.  Rows without text or language are not used.
    """
    usable = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = {row[0]: row[1] for row in usable.groupBy(lang_col).count().collect()}
    if not counts:
        empty = Direction(np.zeros((3, 256), np.float32), np.zeros((3, 1), np.float32), np.zeros((0, 1), np.float32))
        return Network([], empty, empty, np.zeros((0, 1), np.float32))
    each = max(1, sample_docs // len(counts))
    chance = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])[F.col(lang_col)]
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(11)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    at = 1 + F.pmod(F.xxhash64(F.col(id_col)), F.greatest(F.lit(1), F.length(text_col) - sample_chars + 1)).cast("int")
    sample = usable.filter((draw < chance) | (chance >= 1)).select(
        id_col, F.col(lang_col).alias("lang"), F.substring(F.col(text_col), at, F.lit(sample_chars)).alias("part"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        net = train([part.encode() for part in rows["part"]], list(rows["lang"]))
        yield pd.DataFrame({"languages": [net.languages], "weights": [[part.tobytes() for part in (*net.forward, *net.backward, net.bias)]]})

    # one task trains on the sorted sample, which is bounded
    languages, weights = sample.orderBy(id_col).coalesce(1).mapInPandas(fit, "languages array<string>, weights array<binary>").first()
    parts = [np.frombuffer(raw, dtype=np.float32) for raw in weights]
    forward, backward = (Direction(byte.reshape(-1, 256), state.reshape(len(byte) // 256, -1), output.reshape(len(languages), -1))
                         for byte, state, output in (parts[:3], parts[3:6]))
    return Network(list(languages), forward, backward, parts[6].reshape(-1, 1))


def predict_languages(docs: DataFrame, net: Network, text_col: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``keep`` (default: all columns), reading every whole text.

    Texts that are null or hold no letter are ``und`` with score 0.  Rows are never dropped.
    Without ``keep``, input columns called ``lang_pred`` or ``score`` are replaced.
    """
    keep = keep or [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    result = docs.select(*keep)
    names = result.columns
    kept = docs.select(*keep, F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias(free_name(result, "text_with_letters")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                text = batch.column(len(names))
                if net.languages:
                    chances = document_probabilities(net, text)
                    best = chances.argmax(axis=1)
                    score = np.minimum(chances[np.arange(len(best)), best], 1.0)
                else:
                    best, score = np.zeros(len(text), dtype=int), np.zeros(len(text))
                known = np.asarray(text.is_valid()) & bool(net.languages)
                langs = [net.languages[i] if ok else UNDETERMINED for i, ok in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(np.where(known, score, 0.0))],
                    names=[*names, "lang_pred", "score"])

    return kept.mapInArrow(predict, with_results(result, lang_pred=StringType(), score=DoubleType()))
