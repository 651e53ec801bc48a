"""Training-data jobs over the tables of a data folder.

Every function takes ``(spark, root)``, or a table where its rows come from
elsewhere, applies one operator of this package to the whole of it and returns
compact rows (digests and counts instead of texts), so results of different
runs can be compared.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockscope.llm import chat, exact_dedup, language, line_dedup, mixing, near_dedup, nearest, packing, periodic_runs, \
    prefix_trie, substring_dedup, token_records, warc
from stockscope.session import warehouse_dir
from stockscope.sources.tables import read_table


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group equal documents; of each group the newest (largest id) stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"), digest_all=True)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix takes of every document, sources weighted 3, 1, 2 in turn."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def boilerplate_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines removed from every document because many sites share them, with a digest of the text that is left."""
    cleaned = line_dedup.remove_boilerplate(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "source", "lines_removed", F.length("text").cast("long").alias("kept_chars"),
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document because 20 in a row occur earlier, with a digest of the words that are left."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by a similarity of 0.8 or more of their four-word shingles; the smallest id of a group stays."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), shingle=4, similarity=0.8)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and report what can be read back.

    Rows of a conversation reply to each other in the order of ``turn`` (equal
    turns by role and text), so each conversation is a tree with one path.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.withColumn("message_id", F.row_number().over(in_order)).select(
        F.col("conv_id").alias("tree_id"), "message_id", (F.col("message_id") - 1).alias("parent_id"), "role", "text",
        F.lit(1.0).alias("score"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [chat.parse_turns(text) for text in batch["formatted"]]
            learned = ["".join(chat.unescape(text[span["start"]:span["end"]]) for span in spans)
                       for text, spans in zip(batch["formatted"], batch["loss_spans"])]
            yield pd.DataFrame({
                "conv_id": batch["tree_id"], "n_turns": [len(t) for t in turns],
                "turns_sha256": [_sha256("".join(f"{t.role}\n{t.text}\n" for t in ts)) for ts in turns],
                "loss_chars": [len(text) for text in learned], "loss_sha256": [_sha256(text) for text in learned],
                "formatted_chars": [len(text) for text in batch["formatted"]]})

    return chat.best_conversations(messages).mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, among all others, of every fiftieth embedding."""
    return nearest.exact_top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them, by checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    net = language.fit_languages(docs.filter(~F.col("held_out")))
    return language.predict_languages(docs, net, keep=[F.col("doc_id"), F.col("held_out")])


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into web archives under the warehouse folder, read them back and report every record."""
    path = f"{warehouse_dir(spark)}/page_archives/{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, root, "pages"), path)
    records = warc.read_archives(spark, path).filter("record_type != 'gap'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_records_read_back(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to record files under the warehouse folder and report what they hold."""
    path = f"{warehouse_dir(spark)}/token_records/{uuid.uuid4().hex}"
    token_records.write_token_records(read_table(spark, root, "documents"), path)
    records = token_records.read_token_records(spark, path).select("file", "offset", F.crc32("ids").alias("ids_crc32"))
    index = spark.read.parquet(f"{path}/index")
    return index.join(records, ["file", "offset"]).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Runs of periodic words in every document: their number, the longest one, and digests of all runs and of the words kept."""
    found = periodic_runs.collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length"), (-F.col("_longest.col3")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.col3")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(words, 256).alias("collapsed_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all conversation openings, with the words that storing each shared turn once would save."""
    return prefix_trie.prefix_trie(turns, conversations)
