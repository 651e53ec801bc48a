"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Only DataFrame functions are used.  Length and prefix are compared first; a
full-content digest is computed only for texts whose length and prefix occur
more than once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.llm.skew import join_group_values

PREFIX_CHARS = 128
FILTER_SLOTS = 1 << 20


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = PREFIX_CHARS, filter_slots: int = FILTER_SLOTS,
                     digest_all: bool = False) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z; the largest id of a group stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (of the folded text; null for texts found unique before
    their content was hashed, unless ``digest_all``).  Null counts as the empty
    text, so null and empty texts form one group.  Other columns are ignored.
    An empty table gives an empty result.  Ids must be unique and not null.

    The set of repeated (length, prefix) pairs is folded into at most
    ``filter_slots`` integers and broadcast; two pairs that share a slot only
    cost an extra digest, never a wrong group.
    """
    source = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    size = F.octet_length("_text")
    prefix = F.xxhash64(fold_ascii_case(F.substring("_text", 1, prefix_chars)))

    def slot(length: str) -> Column:
        return F.pmod(F.xxhash64(F.col(length), F.col("_prefix")), F.lit(filter_slots)).cast("int")

    lengths = source.groupBy(size.alias("_length")).agg(F.count("*").alias("_n")).filter("_n > 1").select(
        F.pmod(F.xxhash64("_length"), F.lit(filter_slots)).cast("int").alias("_length_slot")).distinct()
    of_length = F.pmod(F.xxhash64(size), F.lit(filter_slots)).cast("int")
    refined = (source.withColumn("_length_slot", of_length)
               .join(F.broadcast(lengths), "_length_slot", "left_semi")
               .select(size.alias("_length"), prefix.alias("_prefix"))
               .groupBy("_length", "_prefix").agg(F.count("*").alias("_n")).filter("_n > 1")
               .select(slot("_length").alias("_slot"), F.lit(True).alias("_repeated")).distinct())

    digest = F.sha2(fold_ascii_case(F.col("_text")), 256)
    hashed = (source.withColumn("_length", size).withColumn("_prefix", prefix).withColumn("_slot", slot("_length"))
              .join(F.broadcast(refined), "_slot", "left")
              .select("_id", F.coalesce("_repeated", F.lit(False)).alias("_repeated"),
                      (digest if digest_all else F.when(F.col("_repeated"), digest)).alias("text_sha256")))
    groups = (hashed.filter("_repeated").groupBy("text_sha256")
              .agg(F.max("_id").alias("_keep"), F.count("*").alias("_size")).filter("_size > 1"))
    found = join_group_values(hashed, groups, ["text_sha256"], F.col("_id"))
    return found.select(
        F.col("_id").alias(id_col),
        F.coalesce("_keep", "_id").alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("_keep", "_id") == F.col("_id")).alias("kept"),
        "text_sha256")
