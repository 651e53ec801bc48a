"""Exact top-k inner-product search with segment statistics at several resolutions.

Vectors are cut into equal segments.  From the mean and deviation of every
segment, |q - v|**2 >= |q|**2 + |v|**2 - 2 * sum(n * (mean_q * mean_v + dev_q * dev_v)),
so the sum bounds the inner product from above.  Few long segments are tried
first, then more and shorter ones; only vectors whose bound still reaches the
k-th best score found so far are scored exactly.  The bounds never lose a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
VECTOR_BLOCK = 4096
SLAB = 256
RESOLUTIONS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` runs of components, scaled so that a dot product bounds the inner product."""
    parts = [part for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)]
    means = np.stack([part.mean(axis=1) * np.sqrt(part.shape[1]) for part in parts], axis=1)
    deviations = np.stack([part.std(axis=1) * np.sqrt(part.shape[1]) for part in parts], axis=1)
    return np.hstack([means, deviations])


def top_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 resolutions: tuple[int, ...] = RESOLUTIONS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``vectors`` for every query, itself excluded, as (query row, vector row, score).

    Ties go to the smaller id.  Components are whole numbers, so scores are exact.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in resolutions]
    found = []
    for row in range(len(queries)):
        if row % SLAB == 0:
            coarse = levels[0][0][row:row + SLAB] @ levels[0][1].T
        bound = coarse[row % SLAB]
        bound[ids == query_ids[row]] = -np.inf
        probe = np.argpartition(-bound, min(4 * k, len(bound) - 1))[:4 * k]
        probe = probe[bound[probe] > -np.inf]
        floor = np.sort(vectors[probe] @ queries[row])[-k] if len(probe) >= k else -np.inf
        slack = 1e-9 * (1 + abs(floor)) if np.isfinite(floor) else 0.0
        left = np.flatnonzero((bound >= floor - slack) & (bound > -np.inf))
        for query_stats, vector_stats in levels[1:]:
            if 4 * len(left) < len(ids):  # scoring the rest directly costs no more than another bound
                break
            left = left[vector_stats[left] @ query_stats[row] >= floor - slack]
        scores = vectors[left] @ queries[row]
        best = np.lexsort((left, -scores))[:k]
        found.append((np.full(len(best), row), order[left[best]], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows with every component as floor(scale * x); rows that are null or hold a null or non-finite component go."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                vector_col: str = "embedding", query_block: int = QUERY_BLOCK, vector_block: int = VECTOR_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``is_query`` is a condition on ``vectors``.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; fewer than ``k`` rows where fewer vectors exist.
    Only vectors of equal length are compared, and empty ones score 0.  Scores
    are exact while they stay below 2**53.  Copies of a vector are separate
    results.  Other columns are ignored.

    Queries and vectors are dealt by hash into blocks; each pair of blocks is one
    matrix task that returns at most ``k`` rows per query.
    """
    queries = whole_vectors(vectors.filter(is_query), id_col, vector_col, scale)
    rows = whole_vectors(vectors, id_col, vector_col, scale)
    query_blocks = max(1, -(-queries.count() // query_block))
    vector_blocks = max(1, -(-rows.count() // vector_block))

    def in_blocks(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
                .groupBy("query_block", "vector_block", F.size("vector").alias("width")))

    left = in_blocks(queries, "query_block", query_blocks, "vector_block", vector_blocks)
    right = in_blocks(rows, "vector_block", vector_blocks, "query_block", query_blocks)

    def search(wanted: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, ids = wanted["id"].to_numpy(), stored["id"].to_numpy()
        if not len(wanted["vector"].iloc[0]):
            wanted, stored = wanted.assign(vector=[[0.0]] * len(wanted)), stored.assign(vector=[[0.0]] * len(stored))
        q, v, score = top_of_block(query_ids, np.stack(wanted["vector"]), ids, np.stack(stored["vector"]), k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": score.astype(np.int64)})

    best = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
