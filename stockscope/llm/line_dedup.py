"""Remove lines that many sites repeat: menus, banners, licence texts and other boilerplate.

How many distinct sites hold a line is first estimated with a small HyperLogLog
sketch per line hash; sketches are built where the lines are and merged by the
aggregation.  Only lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from stockscope.llm.columns import free_name, with_results
from stockscope.llm.skew import join_group_values
from stockscope.sources.tables import materialize

MIN_SITES = 4
MIN_WORDS = 3
MIN_LETTERS = 8
SKETCH_ERROR = 0.2
KEY = ["_hash", "_check"]


def hashed_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str, min_words: int) -> DataFrame:
    """One row per line of at least ``min_words`` words or ``MIN_LETTERS`` letters: id, site, position and a 96-bit hash of the trimmed line."""
    lines = docs.select(F.col(id_col).alias("_id"), F.col(site_col).cast("string").alias("_site"),
                        F.posexplode(F.split(text_col, "\n")).alias("_line", "_text"))
    trimmed = lines.withColumn("_text", F.trim(F.regexp_replace("_text", r"[\x09-\x0D]", " ")))
    long_enough = (F.size(F.split("_text", " +")) >= min_words) | F.col("_text").rlike(rf"(?:\p{{L}}[^\p{{L}}]*+){{{MIN_LETTERS}}}")
    return trimmed.filter(long_enough).select(
        "_id", "_site", "_line", F.xxhash64("_text").alias("_hash"), F.crc32("_text").alias("_check"))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES, error: float = SKETCH_ERROR) -> DataFrame:
    """Hashes of lines that occur on at least ``min_sites`` distinct sites, with the first place of each.

    Estimates within five standard errors of the threshold are replaced by exact
    counts.  Null sites count as none.
    """
    first = F.min(F.struct("_id", "_line")).alias("_first")
    spread = materialize(lines.groupBy(KEY).agg(F.approx_count_distinct("_site", error).alias("_sites"), first)
                         .filter(F.col("_sites") >= min_sites / (1 + 5 * error)))
    clear = F.col("_sites") > min_sites * (1 + 5 * error)
    near = spread.filter(~clear)
    counted = (join_group_values(lines.select(*KEY, "_id", "_site"), near.select(KEY), KEY, F.col("_id"), how="inner")
               .groupBy(*KEY, "_site").agg(F.lit(1).alias("_one"))
               .groupBy(KEY).agg(F.count("_site").alias("_exact")).filter(F.col("_exact") >= min_sites))
    return spread.filter(clear).select(*KEY, "_first").unionByName(near.join(counted, KEY).select(*KEY, "_first"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                       text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` without repeats of lines that at least ``min_sites`` sites share.

    The first occurrence (smallest id, then line) of such a line stays, so no
    content is lost altogether.  Lines of fewer than ``min_words`` words are
    never removed, as they repeat by chance, unless they have ``MIN_LETTERS``
    letters: many scripts put no spaces between words.  All rows and columns are returned,
    with ``lines_removed`` added; a document of which every line goes has the
    empty text, and null texts stay null.  Lines are compared without white
    space at their ends.  Ids must be unique and not null.  An input column
    called ``lines_removed`` is replaced.
    """
    docs = docs.drop("lines_removed")
    lines = hashed_lines(docs, id_col, text_col, site_col, min_words)
    repeats = (join_group_values(lines, boilerplate_lines(lines, min_sites), KEY, F.col("_id"), how="inner")
               .filter((F.col("_first._id") != F.col("_id")) | (F.col("_first._line") != F.col("_line")))
               .groupBy("_id").agg(F.collect_list("_line").alias("_gone")))
    marked = docs.join(repeats, docs[id_col] == repeats["_id"], "left").select(
        *[docs[c] for c in docs.columns], repeats["_gone"].alias(free_name(docs, "gone")))
    text_at = docs.columns.index(text_col)

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(text_at).to_pylist(), np.zeros(batch.num_rows, dtype=np.int32)
            gone = batch.column(batch.num_columns - 1)
            for row in np.flatnonzero(np.asarray(gone.is_valid())):
                drop = set(gone[int(row)].as_py())
                texts[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in drop)
                removed[row] = len(drop)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], names=[*docs_names, "lines_removed"])

    docs_names = docs.columns
    return marked.mapInArrow(without, with_results(docs, lines_removed=IntegerType()))
