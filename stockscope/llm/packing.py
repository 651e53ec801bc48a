"""Pack tokenized documents into fixed-length training sequences by the sum-of-squares rule.

Documents become token ids, longer ones are cut into full pieces, and every
piece goes into the open sequence for which the squared counts of open
sequences per free length stay smallest.  That keeps gaps of all lengths in
stock, so later pieces find a sequence that they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.llm.batches import row_batches
from stockscope.llm.words import text_slices, word_hashes
from stockscope.sources.tables import materialize

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 32_768
CACHED_WORDS = 500_000
SLICE_BYTES = 1 << 20
#: ASCII punctuation without the apostrophe, which also begins contractions.
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Byte-level vocabularies write the bytes that Latin-1 doesn't print as the letters from U+0100 on, in turn.
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
PIECE_TYPES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _split(ids: list[int], bounds: list[int]) -> list[bytes]:
    """Stretches of ``ids`` between ``bounds``, as little-endian 32-bit integers."""
    raw = np.array(ids, dtype="<u4").tobytes()
    return [raw[4 * a:4 * b] for a, b in pairwise(bounds)]


class WordTokenizer:
    """Token ids of texts, for lower-casing tokenizers that never join characters across a space.

    A text's ids are then those of its words in turn, so ids are kept per word.
    At most ``cached_words`` words are kept, by 64-bit hash; others are encoded when they occur.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS) -> None:
        from tokenizers import Tokenizer

        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cached_words = cached_words
        self.known: dict[int, bytes] = {}

    @classmethod
    def of_worker(cls, path: str) -> WordTokenizer:
        """The tokenizer of this Python worker; Spark reuses workers, so words stay known from task to task."""
        if getattr(cls, "in_worker", None) is None or cls.in_worker.path != path:
            cls.in_worker = cls(path)
        return cls.in_worker

    def id_width(self, end_id: int) -> int:
        """Bytes that hold any id: 2 for vocabularies of up to 65,536 ids, else 4."""
        return 2 if max(end_id + 1, self.tokenizer.get_vocab_size()) <= 1 << 16 else 4

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, given in lower case, as little-endian 32-bit integers."""
        tokenize, ids, bounds, rest = self.model.tokenize, [], [0], []
        for place, word in enumerate(words):
            letters = word
            if not word.isalpha():
                text = word.decode()
                if text.isalpha() and text.lower() == text and is_normalized("NFC", text):
                    letters = word.decode("latin-1").translate(BYTE_LETTERS).encode()
                else:
                    rest.append(place)
                    letters = b""
            if letters:  # needs no normalizing or splitting, which take most of the time
                ids += [token.id for token in tokenize(letters.decode())]
            bounds.append(len(ids))
        found = _split(ids, bounds)
        if rest:
            encoded = self.tokenizer.encode([words[i].decode() for i in rest], is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(rest)), "right").tolist()
            for place, part in zip(rest, _split(encoded.ids, [0, *ends])):
                found[place] = part
        return found

    def ids_of(self, hashes: list[int], spelling: Callable[[int], bytes]) -> list[bytes]:
        """Ids of distinct words, given their hashes; ``spelling`` gives the lower-case word at a place."""
        found = list(map(self.known.get, hashes))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            # a run of punctuation after a letter or digit is split off by the tokenizer, too
            words = [spelling(i) for i in missing]
            stems = [word.rstrip(PUNCTUATION) for word in words]
            stems = [stem if stem[-1:].isalnum() else word for stem, word in zip(stems, words)]
            tails = [word[len(stem):] for stem, word in zip(stems, words)]
            kinds = [*set(tails)]
            tail_ids = dict(zip(kinds, self.encode_words(kinds)))
            for i, ids, tail in zip(missing, self.encode_words(stems), tails):
                found[i] = ids + tail_ids[tail]
            room = self.cached_words - len(self.known)
            self.known.update((hashes[i], found[i]) for i in missing[:max(0, room)])
        return found

    def encode_column(self, column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
        """Ids of every text of a column, null being empty, as little-endian 32-bit integers.

        Each distinct word of a stretch of documents is encoded once; numpy puts the
        ids of all its occurrences together.  Only A-Z are lower-cased here; the
        tokenizer does the rest word by word.
        """
        for words in text_slices(column, SLICE_BYTES):
            which, distinct = pd.factorize(word_hashes(words, fold_case=True))
            first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))
            data, start, end = words.data.tobytes(), words.start[first].tolist(), words.end[first].tolist()
            parts = self.ids_of(distinct.tolist(), lambda i: data[start[i]:end[i]].lower())
            sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            count = sizes[which]
            through = np.concatenate([[0], np.cumsum(count)])
            place = np.repeat((np.cumsum(sizes) - sizes)[which] - through[:-1], count) + np.arange(through[-1])
            ids = ids[place]
            bounds = through[np.searchsorted(words.doc, np.arange(words.rows + 1))].tolist()
            special = b"<|" in data
            for row in range(words.rows):
                text = column[words.first_row + row].as_py() if special else None
                if text and "<|" in text:  # special tokens are matched before lower-casing
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
                else:
                    yield ids[bounds[row]:bounds[row + 1]].tobytes()


def narrowed(ids: bytes, width: int) -> bytes:
    """Little-endian 32-bit ids with ``width`` bytes each."""
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def default_tokenizer() -> str:
    """The word vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_pieces(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                    end_id: int = END_ID, keep_ids: bool = False, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and ``ids`` on demand.

    ``end_id`` closes every document, so null and empty texts give one piece of
    one token.  Only documents of more than ``capacity`` tokens are cut, into
    full pieces and a rest.  ``ids`` are little-endian unsigned integers of two
    bytes (four for vocabularies of over 65,536 ids); ``ids_crc32`` is their checksum as
    32-bit integers.  ``tokenizer_path`` defaults to the word
    vocabulary in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or default_tokenizer()
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    schema = pa.schema(kinds | ({"ids": pa.binary()} if keep_ids else {}))
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = WordTokenizer.of_worker(path)
        for batch in batches:
            for doc, ids in zip(batch.column(0), tokenizer.encode_column(batch.column(1))):
                ids += end
                for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[first:first + 4 * capacity]
                    row = (doc.as_py(), piece, first // 4, len(part) // 4, zlib.crc32(part))
                    yield (*row, narrowed(part, tokenizer.id_width(end_id))) if keep_ids else row

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(rows(batches), schema)

    return docs.select(id_col, text_col).mapInArrow(pieces, PIECE_TYPES + ", ids binary" * keep_ids)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, placed in the order given.

    ``open_at[g]`` counts sequences with ``g`` free tokens.  Moving a sequence
    from gap ``g`` to ``g - n`` changes the sum of squared counts by
    ``2 * (open_at[g - n] - open_at[g] + 1)``; full sequences are not counted.
    Ties go to the tightest gap, and a new sequence is opened only when that
    gives a smaller sum.
    """
    open_at = np.zeros(capacity + 1, dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened, never = 0, np.int64(1) << 60
    for i, n in enumerate(lengths.tolist()):
        gap = capacity
        if n < capacity:
            here, after = open_at[n:capacity], open_at[:capacity - n]
            change = np.where(here > 0, 2 * (after - here + 1), never)
            change[0] -= here[0] > 0
            best = int(change.argmin())
            if change[best] <= 2 * open_at[capacity - n] + 1:
                gap = best + n
        if gap == capacity:
            sequence[i] = opened
            opened += 1
        else:
            sequence[i] = waiting[gap].pop()
            open_at[gap] -= 1
        offset[i] = capacity - gap
        left = gap - n
        if left:
            waiting[left].append(sequence[i])
            open_at[left] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``piece_key`` unique, ``length``, any other columns).

    Pieces are dealt by hash into groups of about ``group_pieces``, and each
    group is packed by one task, longest pieces first.  Offsets leave no gap
    within a sequence.  The input is read several times and must not change
    between reads.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.select("piece_key", "length", F.pmod(F.xxhash64("piece_key"), F.lit(groups)).alias("part"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "piece_key"], ascending=[False, True])
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece_key": group["piece_key"], "sequence_id": sequence * groups + group["part"], "offset": offset})

    placed = dealt.groupBy("part").applyInPandas(pack, "piece_key long, sequence_id long, offset long")
    return pieces.join(placed, "piece_key")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents; one row per piece with its place, and its ids when asked for.

    Rows that repeat a document are packed as often as they occur.
    """
    pieces = tokenize_pieces(docs, tokenizer_path, capacity, keep_ids=keep_ids)
    return pack_pieces(materialize(pieces.withColumn("piece_key", F.monotonically_increasing_id())), capacity).drop("piece_key")
