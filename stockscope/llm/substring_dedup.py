"""Remove passages that occur earlier in the corpus, found as repeated windows of words.

1. Every partition sketches how often its windows occur (a count-min sketch whose
   counters stop at two).  Merged sketches never estimate a count too low.
2. Only windows estimated to repeat are compared exactly, by a 128-bit hash of
   their words; each one but the first in the corpus is removed.

A window is sketched under its anchor, the ten words in it with the smallest hash.
Neighbouring windows share anchors, so there are about six times fewer anchors
than windows, and an anchor occurs at least as often as each of its windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stockscope.llm.columns import free_name, with_results
from stockscope.llm.words import Words, mix, text_slices, window_hashes, word_hashes

WINDOW = 20
ANCHOR = 10
MAX_COUNTERS = 1 << 31
SEGMENT = 1 << 16
FLUSH = 1 << 20
BLOCK_BYTES = 12 << 20
PLACES = np.dtype([("doc", "<i8"), ("start", "<i4")])


def _sliding(values: np.ndarray, width: int, better: np.ufunc) -> np.ndarray:
    """``better`` (minimum or maximum) over every ``width`` consecutive values."""
    reach, best = 1, values
    while 2 * reach <= width:
        best = better(best[:-reach], best[reach:])
        reach *= 2
    rest = width - reach
    return better(best[:len(best) - rest], best[rest:]) if rest else best


def window_anchors(words: Words, hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all windows within one document, the anchor of each, and all anchors once per place."""
    none = np.empty(0, dtype=np.uint64)
    if len(hashes) < window:
        return np.empty(0, dtype=np.int64), none, none
    grams = window_hashes(hashes, anchor)
    span = window - anchor + 1
    smallest = _sliding(grams, span, np.minimum)
    within = words.doc[:len(smallest)] == words.doc[window - 1:]
    edge = np.zeros(span - 1, dtype=np.uint64)
    reached = _sliding(np.concatenate([edge, np.where(within, smallest, 0), edge]), span, np.maximum)
    at = np.flatnonzero(within)
    return at, smallest[at], grams[(reached == grams) & (grams > 0)]


def counter_positions(anchors: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each anchor in both rows of the sketch (``counters`` is a power of two)."""
    half = np.uint64(counters // 2 - 1)
    return (anchors & half).astype(np.int64), ((mix(anchors) >> np.uint64(20)) & half).astype(np.int64) + counters // 2


def _saturated(positions: np.ndarray) -> np.ndarray:
    """Sorted positions, those given more than once twice."""
    positions = np.sort(positions)
    return positions[np.concatenate([[True] * min(2, len(positions)), positions[2:] != positions[:-2]])]


def repeated_counters(docs: DataFrame, text_col: str, counters: int, window: int = WINDOW, anchor: int = ANCHOR) -> np.ndarray:
    """Bitmap of the sketch counters that reach two over the whole corpus (``counters`` / 8 bytes, on the driver)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            positions = _saturated(np.concatenate(held))
            cuts = np.flatnonzero(np.diff(positions // SEGMENT, prepend=-1))
            parts = np.split((positions % SEGMENT).astype("<u2"), cuts[1:])
            return pa.RecordBatch.from_arrays(
                [pa.array(positions[cuts] // SEGMENT, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                names=["segment", "offsets"])

        for batch in batches:
            for words in text_slices(batch.column(0)):
                anchors = window_anchors(words, word_hashes(words), window, anchor)[2]
                held += counter_positions(anchors, counters)
                size += 2 * len(anchors)
                if size > 4 * FLUSH:
                    yield rows()
                    held, size = [], 0
        if size:
            yield rows()

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        """Counts of several sketches added up, still stopping at two."""
        sizes = [len(offsets) // 2 for offsets in group["offsets"]]
        positions = np.repeat(group["segment"].to_numpy(np.int64), sizes) * SEGMENT + np.frombuffer(
            b"".join(group["offsets"]), dtype="<u2")
        positions = _saturated(positions)
        cuts = np.flatnonzero(np.diff(positions // SEGMENT, prepend=-1))
        parts = np.split((positions % SEGMENT).astype("<u2"), cuts[1:])
        return pd.DataFrame({"segment": positions[cuts] // SEGMENT, "offsets": [p.tobytes() for p in parts]})

    def twice(group: pd.DataFrame) -> pd.DataFrame:
        whole = merged(group)
        bits = []
        for offsets in whole["offsets"]:
            offsets = np.frombuffer(offsets, dtype="<u2")
            flags = np.zeros(SEGMENT, dtype=np.uint8)
            flags[offsets[1:][offsets[1:] == offsets[:-1]]] = 1
            bits.append(np.packbits(flags, bitorder="little").tobytes())
        return pd.DataFrame({"segment": whole["segment"], "bits": bits})

    several = F.floor(F.col("segment") / 64)
    sketches = docs.select(text_col).mapInArrow(sketch, "segment int, offsets binary").withColumn(
        "part", F.pmod(F.spark_partition_id(), F.lit(8)))
    found = (sketches.groupBy(several, "part").applyInPandas(merged, "segment int, offsets binary")
             .groupBy(several).applyInPandas(twice, "segment int, bits binary"))
    bitmap = np.zeros((max(1, counters // SEGMENT), SEGMENT // 8), dtype=np.uint8)
    for segment, bits in found.toLocalIterator():
        bitmap[segment] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.ravel()


def _pack(doc: np.ndarray, start: np.ndarray) -> bytes:
    """Places in document order as compressed differences."""
    places = np.empty(len(doc), dtype=PLACES)
    places["doc"], places["start"] = np.diff(doc, prepend=0), np.diff(start, prepend=0)
    return zlib.compress(places["doc"].tobytes() + places["start"].tobytes(), 1)


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    docs, starts = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int32)]
    for raw in map(zlib.decompress, packed):
        n = len(raw) // PLACES.itemsize
        docs.append(np.cumsum(np.frombuffer(raw, dtype="<i8", count=n)))
        starts.append(np.cumsum(np.frombuffer(raw, dtype="<i4", offset=8 * n), dtype=np.int32))
    return np.concatenate(docs), np.concatenate(starts)


def _document_block(doc: np.ndarray, blocks: int) -> np.ndarray:
    """The block that collects all places of each document."""
    return (mix(doc.astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % blocks


def _later(first: np.ndarray, second: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which places hold a window that also starts at an earlier place of the same arrays."""
    order = np.lexsort((start, doc, second, first))
    same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    later = np.zeros(len(order), dtype=bool)
    later[order[1:][same]] = True
    return later


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                    anchor: int = ANCHOR, counters: int | None = None) -> DataFrame:
    """Word ranges covered by windows that start earlier in the corpus: (id, ``ranges``), int32 pairs of from and to.

    Documents without such a window have no row.  The sketch takes four counters
    per expected anchor, up to ``MAX_COUNTERS`` (a bitmap of 256 MB); a fuller
    sketch only sends more windows to the exact comparison.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    if counters is None:
        counters = min(MAX_COUNTERS, max(1 << 20, 1 << int(size / 9).bit_length()))
    blocks = max(1, round(size / BLOCK_BYTES))
    bitmap = spark.sparkContext.broadcast(repeated_counters(docs, text_col, counters, window, anchor))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        repeated = bitmap.value

        def rows() -> pa.RecordBatch:
            """The first of each window goes to the block of its hash; what repeats here needs no hash and goes by document."""
            first, second, doc, start = map(np.concatenate, zip(*held))
            later = _later(first, second, doc, start)
            block = np.where(later, _document_block(doc, blocks), (first >> np.uint64(33)).astype(np.int64) % blocks)
            order = np.lexsort((later, block))
            groups = np.split(order, np.flatnonzero(np.diff(2 * block[order] + later[order])) + 1)
            return pa.RecordBatch.from_arrays(
                [pa.array([int(block[g[0]]) for g in groups], pa.int32()),
                 pa.array([b"" if later[g[0]] else first[g].tobytes() + second[g].tobytes() for g in groups], pa.binary()),
                 pa.array([_pack(doc[g], start[g]) for g in groups], pa.binary())],
                names=["block", "hashes", "places"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in text_slices(batch.column(1)):
                hashes = word_hashes(words)
                at, anchors, _ = window_anchors(words, hashes, window, anchor)
                change = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
                likely = np.ones(len(change), dtype=bool)
                for position in counter_positions(anchors[change], counters):
                    likely &= (repeated[position >> 3] >> (position & 7).astype(np.uint8) & 1).astype(bool)
                at = at[np.repeat(likely, np.diff(change, append=len(anchors)))]
                if not len(at):
                    continue
                heads = np.concatenate([[0], np.cumsum(words.counts())])
                rank = at - heads[words.doc[at]]
                held.append((window_hashes(hashes, window)[at], window_hashes(word_hashes(words, 1), window, 1)[at],
                             ids[words.first_row + words.doc[at]], rank.astype(np.int32)))
                size += len(at)
                if size >= FLUSH:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """All places of this block's windows but the first of each, dealt out by document."""
        hashes = [np.frombuffer(raw, dtype=np.uint64) for raw in group["hashes"]]
        open_rows = group["hashes"].str.len() > 0
        doc, start = _unpack(list(group["places"][open_rows]))
        first = np.concatenate([np.empty(0, np.uint64), *(h[:len(h) // 2] for h in hashes)])
        second = np.concatenate([np.empty(0, np.uint64), *(h[len(h) // 2:] for h in hashes)])
        later = _later(first, second, doc, start)
        known_doc, known_start = _unpack(list(group["places"][~open_rows]))
        doc, start = np.concatenate([doc[later], known_doc]), np.concatenate([start[later], known_start])
        target = _document_block(doc, blocks)
        order = np.lexsort((start, doc, target))
        groups = np.split(order, np.flatnonzero(np.diff(target[order])) + 1) if len(order) else []
        return pd.DataFrame({"block": [int(target[g[0]]) for g in groups], "places": [_pack(doc[g], start[g]) for g in groups]})

    def cover(group: pd.DataFrame) -> pd.DataFrame:
        """The words that a document's repeated windows cover together."""
        doc, start = _unpack(list(group["places"]))
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        opens = np.ones(len(doc), dtype=bool)
        opens[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + window)
        closes = np.append(opens[1:], True)
        ranges = np.stack([start[opens], start[closes] + window], axis=1).astype("<i4")
        owner = doc[opens]
        cuts = np.flatnonzero(np.diff(owner)) + 1
        return pd.DataFrame({"id": owner[np.concatenate([[0], cuts])], "ranges": [r.tobytes() for r in np.split(ranges, cuts)]})

    return (docs.select(id_col, text_col).mapInArrow(candidates, "block int, hashes binary, places binary")
            .groupBy("block").applyInPandas(compare, "block int, places binary")
            .groupBy("block").applyInPandas(cover, "id long, ranges binary")
            .withColumnRenamed("id", id_col))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             anchor: int = ANCHOR, counters: int | None = None) -> DataFrame:
    """``docs`` without the words of passages that occur earlier in the corpus.

    A word goes when it lies in ``window`` consecutive words that also start at an
    earlier place: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the given texts, not on what is left of them.  White
    space between kept words stays.  All rows and columns are returned, with
    ``n_words`` and ``n_removed`` added.  Null texts stay null and have no words;
    texts shorter than ``window`` words stay whole.  Ids are unique integers.
    Input columns called ``n_words`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    ranges = repeated_ranges(docs, id_col, text_col, window, anchor, counters).select(F.col(id_col).alias("_id"), "ranges")
    joined = docs.join(ranges, docs[id_col] == ranges["_id"], "left").select(
        *[docs[c] for c in docs.columns], ranges["ranges"].alias(free_name(docs, "ranges")))
    names, text_at = docs.columns, docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_at)
            counts, removed, new = [np.empty(0, np.int64)], np.zeros(batch.num_rows, dtype=np.int64), {}
            touched = np.asarray(batch.column(len(names)).is_valid())
            for words in text_slices(column):
                counts.append(words.counts())
                heads = np.concatenate([[0], np.cumsum(counts[-1])])
                for row in np.flatnonzero(touched[words.first_row:words.first_row + words.rows]):
                    whole = words.first_row + int(row)
                    spans = np.frombuffer(batch.column(len(names))[whole].as_py(), dtype="<i4").reshape(-1, 2)
                    start, end = (x[heads[row]:heads[row + 1]] for x in (words.start, words.end))
                    text = column[whole].as_py().encode()
                    base, parts, at = int(start[0]) - (len(text) - len(text.lstrip(b" \t\n\v\f\r"))), [], 0
                    for a, b in spans.tolist():
                        parts.append(text[at:int(start[a]) - base])
                        at = int(end[b - 1]) - base
                    new[whole] = b"".join([*parts, text[at:]]).decode()
                    removed[whole] = int((spans[:, 1] - spans[:, 0]).sum())
            if new:
                texts = column.to_pylist()
                for row, text in new.items():
                    texts[row] = text
                column = pa.array(texts, column.type)
            columns = batch.columns[:-1]
            columns[text_at] = column
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(counts)), pa.array(removed)],
                                             names=[*names, "n_words", "n_removed"])

    return joined.mapInArrow(cut, with_results(docs, n_words=LongType(), n_removed=LongType()))
