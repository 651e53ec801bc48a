"""The language stage of the training corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from stockscope.sources.tables import read_table


def test_documents_stay_where_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "some words", "und")]


def test_held_out_documents_stay_and_unlearned_languages_can_go(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents").select("doc_id", "text", "lang").filter("lang IS NOT NULL AND text rlike '[a-z]'")
    hidden = (F.col("lang") == "fr") | (F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    given = docs.withColumn("lang", F.when(~hidden, F.col("lang")))
    kept = corpus_pipeline.identify_language(spark, given, "").select("doc_id", F.lit(1).alias("kept"))
    share = {r.french: r.share for r in docs.filter(hidden).join(kept, "doc_id", "left").groupBy((F.col("lang") == "fr").alias("french"))
             .agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[False] > 0.99 and share[True] < 0.9, share
