"""Retrieval, de-duplication, recency lookups and alias components against brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from stockscope.operators import graph
from stockscope.operators import retrieval as rt
from stockscope.sources.tables import read_table


def _brute_top_k(q, d, k):
    out = {}
    for qid, qv in q:
        qv = np.asarray(qv, dtype=np.float64)
        if not np.linalg.norm(qv):
            continue
        scored = []
        for did, dv in d:
            if dv is None:
                continue
            dv = np.asarray(dv, dtype=np.float64)
            if not np.linalg.norm(dv):
                continue
            scored.append((-(qv @ dv) / (np.linalg.norm(qv) * np.linalg.norm(dv)), did))
        out[qid] = [did for _, did in sorted(scored)[:k]]
    return out


def test_exact_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    docs = [(i, rng.normal(size=4).round(1).tolist()) for i in range(40)]
    docs += [(100, docs[0][1]), (101, docs[0][1]), (102, [0.0] * 4), (103, None)]  # copies, zero, missing
    queries = [(1, docs[0][1]), (2, rng.normal(size=4).tolist()), (3, [0.0] * 4)]
    qdf = spark.createDataFrame(queries, "query_id bigint, embedding array<float>")
    ddf = spark.createDataFrame(docs, "doc_id bigint, embedding array<float>")
    got = {}
    for r in rt.exact_top_k(qdf, ddf, k=5, block_rows=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.doc_id)
    f32 = [(i, None if v is None else np.asarray(v, dtype=np.float32).tolist()) for i, v in docs]
    want = _brute_top_k([(i, np.asarray(v, dtype=np.float32).tolist()) for i, v in queries], f32, 5)
    assert got == want
    assert got[1][:3] == [0, 100, 101]


def test_large_blocks_are_scored_in_small_tasks(spark):
    """Workers get one pair of blocks at a time, never many of them in one batch."""
    rng = np.random.default_rng(8)
    notes = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 4)).round(1))]
    table = spark.createDataFrame(notes, "id bigint, embedding array<float>")
    queries, docs = table.withColumnRenamed("id", "query_id"), table.withColumnRenamed("id", "doc_id")
    pairs = rt.blocked_top_k(queries, docs, 3, block_rows=10)
    assert "collect_list" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    found = {}
    for r in rt.top_k_rank(pairs, 3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.doc_id)
    f32 = [(i, np.asarray(v, dtype=np.float32).tolist()) for i, v in notes]
    scores = {i: sorted((-round(float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)), 12), j) for j, b in f32) for i, a in f32}
    assert found == {i: [j for _, j in best[:3]] for i, best in scores.items()}


def test_approximate_search_pairs_no_rows(spark, sf_small):
    queries, docs = read_table(spark, sf_small, "search_queries"), read_table(spark, sf_small, "research_docs")
    found = rt.approx_top_k(queries, docs, k=5)
    assert "Join Inner, (query_id" not in found._jdf.queryExecution().optimizedPlan().toString()
    exact = {(r.query_id, r.doc_id): r.score for r in rt.exact_top_k(queries, docs, k=docs.count()).collect()}
    rows = found.collect()
    assert rows and all(abs(r.score - exact[r.query_id, r.doc_id]) < 1e-9 for r in rows)


def test_approximate_top_k_recall(spark, sf_mid):
    queries = read_table(spark, sf_mid, "search_queries")
    docs = read_table(spark, sf_mid, "research_docs")
    exact = rt.exact_top_k(queries, docs, k=5).collect()
    approx = rt.approx_top_k(queries, docs, k=5).collect()
    fifth = {r.query_id: r.score for r in exact if r.rank == 5}
    want = {}
    for r in exact:
        want.setdefault(r.query_id, set()).add(r.doc_id)
    hits = {}
    for r in approx:
        ok = r.doc_id in want.get(r.query_id, set()) or abs(r.score - fifth.get(r.query_id, 9)) < 1e-9
        hits[r.query_id] = hits.get(r.query_id, 0) + int(ok)
    recall = np.mean([hits.get(q, 0) / len(ids) for q, ids in want.items()])
    assert recall >= 0.9, recall


def test_dedupe_groups_white_space_copies(spark):
    # made-up note bodies
    docs = spark.createDataFrame([(5, "Growth  is\tstrong. "), (3, " Growth is strong."), (7, "growth is strong."),
                                  (9, "Growth is\nstrong.")], "doc_id bigint, body string")
    got = {r.doc_id: (r.canonical_doc_id, r.n_copies) for r in rt.dedupe_docs(docs).collect()}
    assert got == {3: (3, 3), 5: (3, 3), 9: (3, 3), 7: (7, 1)}


def test_latest_docs_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 9)
    rng = np.random.default_rng(5)
    docs = []
    for i in range(60):
        t = base + dt.timedelta(days=int(rng.integers(0, 20)), hours=int(rng.integers(0, 3)))
        docs.append((i, "AAA" if i % 3 else "BBB", t, "p", f"title {i}"))
    docs.append((99, "AAA", docs[5][2], "p", "same time as 5"))
    reqs = [(r, "AAA" if r % 2 else "BBB", dt.date(2024, 1, 1) + dt.timedelta(days=r)) for r in range(25)]
    reqs.append((100, None, dt.date(2024, 1, 10)))
    ddf = spark.createDataFrame(docs, "doc_id bigint, ticker string, published_at timestamp, provider string, "
                                      "title string")
    rdf = spark.createDataFrame(reqs, "request_id bigint, ticker string, as_of date")
    got = {}
    for r in rt.latest_docs(rdf, ddf, k=3).collect():
        got.setdefault(r.request_id, {})[r.rank] = r.doc_id
    want = {}
    for rid, tick, as_of in reqs:
        cands = sorted((-d[2].timestamp(), d[0]) for d in docs if d[1] == tick and d[2].date() <= as_of)
        if cands:
            want[rid] = {i + 1: c[1] for i, c in enumerate(cands[:3])}
    assert got == want


def test_alias_components_match_union_find(spark):
    rows = [(1, ["a", "b"]), (2, [" B "]), (3, ["c"]), (4, ["c", "d"]), (5, ["d", "e"]), (6, ["e"]), (7, []),
            (8, None), (9, ["", "z"]), (10, ["z"])]
    df = spark.createDataFrame(rows, "security_id bigint, aliases array<string>")
    got = {r.security_id: (r.component_id, r.component_size) for r in graph.alias_components(df).collect()}
    parent = {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    owner = {}
    for i, aliases in rows:
        for a in aliases or []:
            a = a.strip().lower()
            if not a:
                continue
            if a in owner:
                ra, rb = find(owner[a]), find(i)
                parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[a] = i
    comps = {}
    for i, _ in rows:
        comps.setdefault(find(i), []).append(i)
    want = {i: (min(m), len(m)) for m in comps.values() for i in m}
    assert got == want


def test_alias_components_on_tables(spark, data_dir):
    df = read_table(spark, os.path.join(data_dir, "sf0.1"), "securities")
    out = graph.alias_components(df).collect()
    assert len(out) == df.count()
