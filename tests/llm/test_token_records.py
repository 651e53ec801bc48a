"""Token record files: exact round trips, reads by the index, and damage."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from stockscope.llm import token_records

SCHEMA = "doc_id long, text string, offset string, file int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["Word,", "other.", "the", "1984", "don't", "naïve", "\t<|endoftext|>", "漢字"]
    return [None, "", " \n ", "a " * 30_000, *[" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(300)]]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the word vocabulary")
def test_records_hold_all_ids_in_order_and_can_be_read_by_index(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = made_up_texts()
    rows = [(i * 7919 % 1009, text, "x", 1) for i, text in enumerate(texts)]
    odd = [(None, "no id", "x", 1), (5000, "twice", "x", 1), (5000, "twice", "x", 1)]
    path = str(tmp_path / "tokens")
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(6)
    token_records.write_token_records(table, path, file_bytes=20_000)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = [], 0
    for doc, text, _, _ in sorted(rows + odd, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc, start, ids))
        start += len(ids)

    index = spark.read.parquet(f"{path}/index").collect()
    assert len({r.file for r in index}) > 5
    random.Random(1).shuffle(index)
    found = []
    for r in index:
        with open(r.file.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            payload, end = token_records.read_frame(memoryview(file.read(r.size)), 0)
        assert end == r.size
        doc_id, ids = token_records.unpack_document(payload)
        found.append((doc_id, r.start, ids.tolist()))
    assert sorted(found, key=lambda r: r[1]) == want
    again = token_records.with_starts(token_records.read_token_records(spark, path)).collect()
    assert sorted(((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in again), key=lambda r: r[1]) == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the word vocabulary")
def test_an_empty_table_gives_an_empty_index(spark, tmp_path):
    token_records.write_token_records(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert spark.read.parquet(str(tmp_path / "none" / "index")).count() == 0


def test_every_damaged_byte_is_noticed():
    data = token_records.frame(b"sixteen bytes...") + token_records.frame(b"")
    payload, after = token_records.read_frame(memoryview(data), 0)
    assert bytes(payload) == b"sixteen bytes..." and token_records.read_frame(memoryview(data), after) == (b"", len(data))
    for at in range(after):
        broken = bytearray(data)
        broken[at] ^= 4
        with pytest.raises(ValueError):
            token_records.read_frame(memoryview(bytes(broken)), 0)
    with pytest.raises(ValueError):
        token_records.read_frame(memoryview(data[:after - 1]), 0)
