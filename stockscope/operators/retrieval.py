"""Research-note retrieval: exact and approximate nearest notes, de-duplication, recency.

Exact top-k is a blocked matrix product: queries and notes are dealt by hash into
blocks of bounded size (per group when retrieval is restricted, e.g. to one
ticker).  Every pair of a query block and a note block of the same group is one
small task, which scores it a few queries at a time and emits only the k best
notes per query.  A final window keeps the k best of those partial lists.  No
pair of rows is materialised, nothing passes through the driver, and the work
divides evenly whichever side is large.

Approximate top-k is an inverted-file index: notes are dealt to the nearest of
many k-means centres (cosine), each query visits its nearest lists only, and
those are scored by the same matrix products, list by list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.operators.asof import asof_lookup, latest_per_day
from stockscope.functions.parsing import utc_day

BLOCK_ROWS = 4096
#: Queries that are scored at a time within a block.
SLAB_ROWS = 256
#: Centres are fitted on so many notes per list, chosen by a hash of their id; every note is indexed.
FIT_NOTES_PER_LIST = 64
MAX_LISTS = 1024


def vector_norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, x: acc + x)


def usable(df: DataFrame, vec: str = "embedding") -> DataFrame:
    """Rows whose embedding is present and not all zero."""
    return df.where(F.col(vec).isNotNull() & (vector_norm(F.col(vec)) > 0))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as the rows of a matrix, each divided by its length."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_of_block(queries: np.ndarray, notes: np.ndarray, note_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``notes`` for every query, ties by smaller id, as (query row, note row, score)."""
    found = []
    whole = np.isfinite(queries).all() and np.isfinite(notes).all()
    for first in range(0, len(queries), SLAB_ROWS):
        scores = queries[first:first + SLAB_ROWS] @ notes.T
        if not whole:
            scores[np.isnan(scores)] = -np.inf
        floor = np.partition(scores, -k, axis=1)[:, -k:].min(axis=1) if scores.shape[1] > k else np.full(len(scores), -np.inf)
        query, note = np.nonzero(scores >= floor[:, None] - 1e-12)
        # summed pair by pair, so that equal notes score the same wherever they stand in the block
        score = (queries[first + query] * notes[note]).sum(axis=1)
        order = np.lexsort((note_ids[note], -score, query))
        query, note, score = query[order], note[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((first + query[best], note[best], score[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def top_k_rank(candidates: DataFrame, k: int, part: str = "query_id") -> DataFrame:
    """Keep the k best (score desc, doc_id asc) per query; the limit runs before the shuffle."""
    w = Window.partitionBy(part).orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def blocked_top_k(queries: DataFrame, docs: DataFrame, k: int, block_rows: int = BLOCK_ROWS,
                  grouped: bool = False) -> DataFrame:
    """(query_id, doc_id, score) candidates holding each query's exact top k.

    ``queries`` has (query_id, embedding) and ``docs`` (doc_id, embedding);
    with ``grouped`` both also carry ``grp`` and only same-group pairs are
    scored.  Queries and notes are dealt into blocks of about ``block_rows``
    (a large group just gets more blocks; per-group block counts come from
    one aggregation).  A task holds one pair of blocks at a time.
    """
    keys = ["grp"] if grouped else []
    q = usable(queries).select(F.col("query_id").alias("id"), *keys, "embedding")
    d = usable(docs).select(F.col("doc_id").alias("id"), *keys, "embedding")

    def blocks(rows: Column) -> Column:
        return F.ceil(rows / block_rows).cast("int")

    if grouped:
        sizes = q.groupBy("grp").agg(blocks(F.count("*")).alias("n_qb")).join(d.groupBy("grp").agg(blocks(F.count("*")).alias("n_db")), "grp")
        q, d = q.join(sizes, "grp"), d.join(sizes, "grp")
    else:
        sizes = {"n_qb": F.lit(max(1, math.ceil(q.count() / block_rows))), "n_db": F.lit(max(1, math.ceil(d.count() / block_rows)))}
        q, d = q.withColumns(sizes), d.withColumns(sizes)

    def dealt(rows: DataFrame, own: str, other: str):
        return rows.select(*keys, "id", "embedding", F.pmod(F.xxhash64("id"), F.col(f"n_{own}")).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(other)).groupBy(*keys, "qb", "db")

    def search(asked: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or notes.empty:
            return pd.DataFrame({"query_id": [], "doc_id": [], "score": []})
        query_ids, note_ids = asked["id"].to_numpy(), notes["id"].to_numpy()
        query, note, score = best_of_block(unit_rows(asked["embedding"]), unit_rows(notes["embedding"]), note_ids, k)
        return pd.DataFrame({"query_id": query_ids[query], "doc_id": note_ids[note], "score": score})

    return dealt(q, "qb", "db").cogroup(dealt(d, "db", "qb")).applyInPandas(search, "query_id bigint, doc_id bigint, score double")


def exact_top_k(queries: DataFrame, docs: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, doc_id, score): the k notes of highest cosine per query, ties by doc_id."""
    top = blocked_top_k(queries.select("query_id", "embedding"), docs.select("doc_id", "embedding"), k, block_rows)
    return top_k_rank(top, k).select("query_id", "rank", "doc_id", "score")


def retrieve_top_k(queries: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    top = exact_top_k(queries, docs, k)
    return top.join(docs.select("doc_id", "uri", "body"), "doc_id").select(
        "query_id", "rank", "doc_id", "score", "uri", "body")


def nearest_lists(rows: DataFrame, centers: np.ndarray, n: int) -> DataFrame:
    """``rows`` (an id and ``embedding``) once for each of the ``n`` centres most similar to them, named in ``grp``."""
    id_col = rows.columns[0]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[first:first + BLOCK_ROWS]
                similar = unit_rows(part["embedding"]) @ centers.T
                lists = np.argsort(-similar, axis=1, kind="stable")[:, :n] if n > 1 else similar.argmax(axis=1)[:, None]
                yield pd.DataFrame({id_col: part[id_col], "embedding": part["embedding"], "grp": list(lists.astype(np.int32))})

    chosen = rows.select(id_col, "embedding").mapInPandas(choose, f"{id_col} bigint, embedding array<float>, grp array<int>")
    return chosen.withColumn("grp", F.explode("grp"))


def approx_top_k(queries: DataFrame, docs: DataFrame, k: int = 5, n_lists: int | None = None,
                 probe_fraction: float = 0.25, min_candidates_per_k: int = 50, seed: int = 7) -> DataFrame:
    """Inverted-file approximate top-k with exact cosine scores for the probed candidates.

    About sqrt(n) k-means lists, up to ``MAX_LISTS``; each query probes its
    nearest lists until they hold roughly ``probe_fraction`` of the notes (and at
    least ``min_candidates_per_k * k`` of them, so a small corpus is searched
    nearly exhaustively).  The centres are fitted on at most
    ``FIT_NOTES_PER_LIST`` notes per list.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    d = usable(docs).select("doc_id", "embedding")
    q = usable(queries).select("query_id", "embedding")
    n_d = d.count()
    if n_d == 0:
        return exact_top_k(queries, docs, k)
    lists = min(n_lists or max(1, min(int(math.sqrt(n_d)), MAX_LISTS)), n_d)
    wanted = max(probe_fraction * n_d, float(min_candidates_per_k * k))
    fitted = d
    if n_d > lists * FIT_NOTES_PER_LIST:
        fitted = d.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_d)) < lists * FIT_NOTES_PER_LIST)
    model = KMeans(k=lists, distanceMeasure="cosine", seed=seed, maxIter=20).fit(fitted.select(array_to_vector("embedding").alias("features")))
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)
    probes = min(len(centers), max(1, math.ceil(len(centers) * wanted / n_d)))
    found = blocked_top_k(nearest_lists(q, centers, probes), nearest_lists(d, centers, 1), k, grouped=True)
    return top_k_rank(found, k).select("query_id", "rank", "doc_id", "score")


def normalize_body(body: Column) -> Column:
    """Trimmed text with every run of white space replaced by one space."""
    return F.regexp_replace(F.regexp_replace(body, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def dedupe_docs(docs: DataFrame) -> DataFrame:
    """Per note: the smallest doc_id among its exact copies (after white-space cleanup) and the group size."""
    keyed = docs.select("doc_id", F.sha2(normalize_body(F.col("body")), 256).alias("body_key"))
    groups = keyed.groupBy("body_key").agg(F.min("doc_id").alias("canonical_doc_id"),
                                           F.count(F.lit(1)).alias("n_copies"))
    return keyed.join(groups, "body_key").select("doc_id", "canonical_doc_id", "n_copies")


def latest_docs(requests: DataFrame, docs: DataFrame, k: int = 3) -> DataFrame:
    """The k newest notes on each request's ticker published on or before its as-of date.

    Notes are first cut to the k newest per (ticker, day) -- any other note of
    that day has k newer ones -- and numbered per ticker in time order; a
    request's answer is the k numbers ending at the last note on or before its
    day, found by an as-of lookup.  Windows are bounded by days, not notes.
    """
    day = utc_day("published_at")
    per_day_w = Window.partitionBy("ticker", day).orderBy(F.desc("published_at"), F.asc("doc_id"))
    reduced = docs.where(F.col("ticker").isNotNull()).select(
        "ticker", "doc_id", "published_at", "provider", "title", day.alias("pub_day"),
        F.row_number().over(per_day_w).alias("r")).where(F.col("r") <= k)
    seq_w = Window.partitionBy("ticker").orderBy("published_at", F.desc("doc_id"))
    numbered = reduced.withColumn("idx", F.row_number().over(seq_w))
    per_day = latest_per_day(numbered, "ticker", F.col("pub_day"), [F.col("idx")], ["idx"])
    found = asof_lookup(requests.select("request_id", "ticker", "as_of"), "ticker", "as_of", per_day, ["idx"])
    wanted = found.where(F.col("idx").isNotNull()).select(
        "request_id", "ticker", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"), "idx")
    wanted = wanted.select("request_id", "ticker", F.col("rank").cast("int").alias("rank"),
                           (F.col("idx") - F.col("rank") + 1).alias("want_idx")).where(F.col("want_idx") >= 1)
    return wanted.join(numbered.select("ticker", F.col("idx").alias("want_idx"), "doc_id", "published_at",
                                       "provider", "title"), ["ticker", "want_idx"]) \
        .select("request_id", "rank", "doc_id", "published_at", "provider", "title")


def restricted_top_k(queries: DataFrame, docs: DataFrame, k: int = 3) -> DataFrame:
    """Per query (with a ``ticker``), the k best notes of that ticker by cosine, ties by doc_id.

    Scored block-wise within each ticker, so a ticker with many notes and
    queries is split into block pairs instead of pairing every query with
    every note as rows.
    """
    q = queries.where(F.col("ticker").isNotNull()).select("query_id", F.col("ticker").alias("grp"), "embedding")
    d = docs.where(F.col("ticker").isNotNull()).select("doc_id", F.col("ticker").alias("grp"), "embedding")
    top = top_k_rank(blocked_top_k(q, d, k, grouped=True), k)
    return top.join(q.select("query_id", F.col("grp").alias("ticker")), "query_id") \
        .select("query_id", "ticker", "rank", "doc_id", "score")
