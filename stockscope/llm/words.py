"""Words and word windows of Arrow text columns, hashed in bulk with numpy.

A word is a run of bytes outside space, tab, newline, vertical tab, form feed
and carriage return.  All texts of a batch are handled as one byte array, so
no Python code runs per word.  Hashes are sums of random byte values times
powers of an odd constant modulo 2**64; prefix sums give the hash of any span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROW_BITS = 12
_LANES = 2  # two independent 64-bit hashes make a 128-bit identity


class Words(NamedTuple):
    """Words of consecutive documents: ``doc`` is the row, ``start``/``end`` are byte positions in ``data``."""

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first_row: int
    rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.rows).astype(np.int64)


def _odd_constants() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20160104)
    values = rng.integers(1, 2**63, size=(_LANES, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    bases = rng.integers(1, 2**62, size=2 * _LANES, dtype=np.uint64) * np.uint64(4) + np.uint64(3)
    return values, bases


_POWERS: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``n`` of each."""
    key = (int(base), max(1 << 16, 1 << (n - 1).bit_length()))
    if key not in _POWERS:
        for old in [k for k in _POWERS if k[0] == key[0] and k[1] < key[1]]:
            del _POWERS[old]
        bigger = [v for k, v in _POWERS.items() if k[0] == key[0]]
        if bigger:
            return bigger[0]
        inverse = np.uint64(pow(int(base), -1, 2**64))
        pair = []
        for factor in (base, inverse):
            steps = np.full(key[1], factor, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        _POWERS[key] = (pair[0], pair[1])
    return _POWERS[key]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of them do not cancel."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Split a text column into words, a few documents (about ``slice_bytes``, at most 4096 rows) at a time.

    Null texts have no words.  A single longer text makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        last = min(last, n, first + (1 << SLICE_ROW_BITS))
        data = raw[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        inside = ~space[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(bounds))
        heads, tails = bounds[filled], bounds[filled + 1] - 1
        begins[heads] = inside[heads]
        ends[tails] = inside[tails]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        doc = np.searchsorted(bounds, start, "right") - 1
        yield Words(data, doc, start, end, first, last - first)
        first = last


def word_hashes(words: Words, lane: int = 0, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of every word; with ``fold_case`` A-Z count as a-z.  Lanes are independent hashes."""
    values, bases = _odd_constants()
    table = values[lane].copy()
    if fold_case:
        table[65:91] = table[97:123]
    up, down = _powers(bases[lane], len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.take(table, words.data, out=sums[1:], mode="clip")  # in place, as arrays of this size add up in every worker
    sums[1:] *= up[:len(words.data)]
    np.cumsum(sums[1:], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * down[words.start])


def window_hashes(hashes: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive words, by the position of the first (across documents too)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(_odd_constants()[1][_LANES + lane], len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])
