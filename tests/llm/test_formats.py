"""Conversations, archives, packing, language identification and vector search on small made-up tables."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockscope.llm import chat, language, nearest, packing, warc

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")

#: Invented texts built from pieces of the template's control strings.
TEXT = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "<s>", "[REPLY] ", "[SYS]", "[ROLE=", "\\", "[", "<", "]", " ", "a", "é\n"])).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool]x%<"]), TEXT)))
def test_conversations_survive_the_template(turns):
    formatted, spans = chat.format_turns([chat.Turn(*t) for t in turns])
    assert chat.parse_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def test_best_path_of_a_reply_tree(spark):
    tree = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "thanks", 0.5), (1, 5, 3, "user", None, None), (2, 1, 99, None, "alone", None),
            (3, 1, 2, "user", "cycle", 1.0), (3, 2, 1, "user", "cycle", 1.0)]
    tree += [(4, i, i - 1, "user", str(i), 1.0) for i in range(1, 38)]
    messages = spark.createDataFrame([(*row, "x") for row in tree], "tree_id long, message_id long, parent_id long, "
                                     "role string, text string, score double, position string")
    best = {r.tree_id: r for r in chat.best_conversations(messages).collect()}
    assert sorted(best) == [1, 2, 4]
    assert [t.text for t in chat.parse_turns(best[1].formatted)] == ["q", "good", "thanks"]
    assert chat.parse_turns(best[2].formatted) == [("", "alone")]
    assert [t.text for t in chat.parse_turns(best[4].formatted)] == [str(i) for i in range(1, 38)]
    assert chat.best_conversations(messages, per_tree=5).filter("tree_id = 1").count() == 3
    assert chat.best_conversations(messages.limit(0)).collect() == []


def test_best_paths_of_random_trees(spark):
    """Invented trees: bushy ones, long ones, replies to missing messages, many equal scores."""
    rng = random.Random(8)
    rows = [(tree, i, rng.randrange(max(0, i - width), i) if i else None, "user", str(i), rng.choice([None, 0.0, 0.25, 0.5]))
            for tree, width in enumerate([1, 2, 3, 9, 60]) for i in range(60) if rng.random() > 0.02]
    want = set()
    for tree in range(5):
        nodes = {i: (up, score or 0.0) for t, i, up, _, _, score in rows if t == tree}
        ranked = []
        for leaf in nodes.keys() - {up for up, _ in nodes.values()}:
            path = [leaf]
            while nodes[path[-1]][0] in nodes:
                path.append(nodes[path[-1]][0])
            ranked.append((-sum(nodes[i][1] for i in path) / len(path), leaf, tuple(map(str, reversed(path)))))
        want |= {(tree, leaf, -score, path) for score, leaf, path in sorted(ranked)[:3]}
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = chat.best_conversations(messages, per_tree=3).collect()
    assert {(r.tree_id, r.leaf_id, r.path_score, tuple(t.text for t in chat.parse_turns(r.formatted))) for r in found} == want


def test_messages_without_a_tree_make_up_their_own(spark):
    # invented chat turns
    rows = [(None, 1, None, "user", "q", 0.0), (None, 2, 1, "assistant", "a", 0.1), (7, 1, None, "user", "other", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    best = {r.tree_id: [t.text for t in chat.parse_turns(r.formatted)] for r in chat.best_conversations(messages).collect()}
    assert best == {None: ["q", "a"], 7: ["other"]}


def pages(spark):
    """Invented pages: equal payloads above and below the size for revisits, null html, odd addresses, an archive in a page."""
    long = "<p>é" + "x" * 200
    return spark.createDataFrame(
        [(5, "http://a/1", long), (3, "http://a/2", long), (9, None, long), (1, "http://a/b c\r\nd", "short"), (2, "u", "short"),
         (4, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"), (8, "u", "y" * 300_000)],
        "page_id long, url string, html string").withColumn("digest", F.lit(1))


def test_archives_round_trip(spark, tmp_path):
    warc.write_archives(pages(spark), f"{tmp_path}/a", archive_bytes=400)
    found = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    for r in pages(spark).collect():
        payload = (r.html or "").encode()
        assert (found[r.page_id].payload_bytes, found[r.page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert found[r.page_id].payload == (b"" if r.page_id in (5, 9) else payload)
    warc.write_archives(pages(spark).limit(0), f"{tmp_path}/none")


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives_are_salvaged(packed):
    """The damage is made up for the test: overwritten, cut-off and foreign bytes."""
    records = [warc.record_bytes(i, f"u{i}", f"payload {i} ".encode() * 50, "0", None, "2020-01-01T00:00:00Z") for i in range(6)]
    if packed:
        packers = [zlib.compressobj(6, zlib.DEFLATED, 31) for _ in records]
        records = [p.compress(r) + p.flush() for p, r in zip(packers, records)]
    middle = len(records[1]) // 2
    records[1] = records[1][:middle] + b"\0\0\0" + records[1][middle + 3:]
    records[3] = b"junk" + records[3]
    records[5] = records[5][:-30]
    found = list(warc.salvage(b"".join(records)))
    kept = [item.fields["warc-target-uri"] for _, item in found if isinstance(item, warc.Record)]
    gaps = [(at, item.size) for at, item in found if isinstance(item, warc.Gap)]
    starts = np.cumsum([0, *map(len, records)]).tolist()
    assert kept == ["u0", "u2", "u3", "u4"]
    assert gaps == [(starts[1], len(records[1])), (starts[3], 4), (starts[5], len(records[5]))]


@needs_tokenizers
def test_packing_fills_sequences(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = [None, "", "It's 3.5, naïve. <|endoftext|> <|STARTOFTEXT|>", "ΣΑΣ\x1cx\x85y İ,", "a " * 9000]
    texts += [" ".join(rng.choices(["Word,", "other.", "the", "1984", "don't", "..,"], k=rng.randint(1, 900))) for _ in range(200)]
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(5, texts[5], 0)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int"), keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, dtype="<u2")
        assert zlib.crc32(ids.astype("<u4").tobytes()) == r.ids_crc32 and len(ids) == r.length
        whole[r.doc_id][r.start] = ids.tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert sum((whole[i][at] for at in sorted(whole[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    assert len(sequences) <= sum(r.length for r in found) / packing.CAPACITY + 2


def test_sum_of_squares_rule_matches_its_definition():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 21, 300)
    sequence, offset = packing.sum_of_squares(lengths, 20)
    used: dict[int, int] = {}
    for n, seq, at in zip(lengths.tolist(), sequence.tolist(), offset.tolist()):
        def total(gap: int) -> int:
            gaps = collections.Counter(20 - u for u in used.values() if u < 20)
            gaps[gap] -= gap < 20
            gaps[gap - n] += 1
            return sum(count**2 for left, count in gaps.items() if left)

        options = {20 - u for u in used.values() if 20 - u >= n} | {20}
        assert at == used.get(seq, 0) and total(20 - at) == min(map(total, options))
        used[seq] = at + n


def test_language_model_learns_from_labels(spark):
    """Two invented languages that differ in their syllables."""
    rng = random.Random(1)
    syllables = {"xa": ["ka", "to", "mi"], "yb": ["sch", "lö", "ü"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    rows = [(i, text(lang, rng.choice([3, 30, 400])), lang) for i in range(300) for lang in [("xa", "yb")[i % 2]]]
    odd = [(900, None, "xa"), (901, "", "yb"), (902, "12 34!", None), (903, text("xa", 20_000), None), (904, text("yb", 20).upper(), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("best", F.lit(0))
    net = language.fit_languages(docs.filter("doc_id < 200"))
    found = {r.doc_id: r for r in language.predict_languages(docs, net).collect()}
    assert len(found) == len(rows) + len(odd)
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if i >= 200]) > 0.95
    assert [found[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "xa", "yb"]
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = language.predict_languages(docs, language.fit_languages(docs.filter("lang IS NULL")))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    way = language.Direction(*(rng.standard_normal(shape) * 0.5 for shape in ((9, 256), (9, 3), (2, 3))))
    codes = rng.integers(97, 103, (5, 4)).astype(np.uint8)
    wrong = rng.standard_normal((5, 2, 4)).astype(np.float32)

    def loss(parts) -> float:
        return float((wrong * (parts.output @ language._read(parts, codes)[0])).sum())

    states, kept = language._read(way, codes, keep=True)
    slopes = language._gradient(way, codes, kept, states, wrong)
    for which, place in ((0, (1, 98)), (0, (7, 99)), (1, (2, 1)), (1, (5, 0)), (1, (8, 2)), (2, (1, 1))):
        up, down = ([part.copy() for part in way] for _ in range(2))
        up[which][place] += 0.05
        down[which][place] -= 0.05
        assert (loss(language.Direction(*up)) - loss(language.Direction(*down))) / 0.1 == pytest.approx(slopes[which][place], abs=0.02)


def test_nearest_vectors_match_comparing_all(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    vectors = [(i, (centres[i % 6] + rng.standard_normal(16) * 0.2).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(8)]
    odd = [(2000, None), (2005, [1.0, None] * 8), (2010, [float("nan")] * 16), (2015, [float("inf")] * 16), (2020, [1.0, 2.0]), (2025, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    ids, whole = np.array([i for i, _ in vectors]), np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    want = set()
    for i, vector in zip(ids, whole):
        if i % 5 == 0:
            scores = whole @ vector
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            want |= {(int(i), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    for block in (64, 4096):
        found = nearest.exact_top_k(table, F.col("vec_id") % 5 == 0, query_block=block, vector_block=block)
        assert {tuple(r) for r in found.collect()} == want
    assert nearest.exact_top_k(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []
