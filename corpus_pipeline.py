"""Turn raw documents into a packed training corpus.

Every stage takes the documents its predecessor kept, and its result is written
as Parquet before the next one reads it.  All but the last return documents
with their original columns; the last returns the token ids of every document
piece and its place in the training sequences.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.llm import language, line_dedup, mixing, near_dedup, packing
from stockscope.session import warehouse_dir
from stockscope.sources.tables import read_table

LANGUAGE_ODDS = 3.0
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Let a stage see only the columns it knows; others travel in one struct, so their names can't clash with its own."""

    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*[c for c in docs.columns if c in COLUMNS], F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns"))
        done = stage(spark, packed, sf_dir)
        return done.select(*[F.col(c) if c in COLUMNS else F.col("other_columns").getField(c).alias(c) for c in docs.columns])

    return apply


def least_score(languages: int) -> float:
    """The score at ``LANGUAGE_ODDS`` times the odds of a guess among ``languages``; 0 where there is no choice."""
    return LANGUAGE_ODDS / (LANGUAGE_ODDS + languages - 1) if languages > 1 else 0.0


@keeping_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language; name the language where it is missing.

    Where no document names its language, all with letters stay, as undetermined.
    """
    net = language.fit_languages(docs)
    tagged = language.predict_languages(docs, net)
    fits = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least_score(len(net.languages)))
    known = tagged.filter(fits if net.languages else F.col("text").rlike(r"\p{L}"))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@keeping_columns
def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeats of lines that several sources share, and documents that consisted of nothing else."""
    cleaned = line_dedup.remove_boilerplate(docs)
    left = cleaned.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_dedup.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


@keeping_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target share."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents, repeats included, in training sequences."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", identify_language),
    ("shared_lines", remove_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results are written to a new folder under the warehouse."""
    docs = read_table(spark, sf_dir, "documents")
    path = f"{warehouse_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
