"""Streaming jobs.  Each reads its table as a stream, runs to the end of the available
input (``availableNow``) with a checkpoint, and returns the final table.

A rerun with the same checkpoint resumes where the last run stopped; the
sinks are exactly-once (file sink) or idempotent per micro-batch (a change
log whose batch folders are overwritten on replay), so a restart neither
loses nor doubles rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from stockscope.session import stream_checkpoint, warehouse_dir
from stockscope.sources import payloads as pl
from stockscope.sources import price_files
from stockscope.sources.tables import path_exists, write_table
from stockscope.functions.jsontext import vpath, vtext
from stockscope.streaming import events as ev
from stockscope.streaming import state as st
from stockscope.streaming.sinks import ChangeLog
from stockscope.streaming.sources import run_to_end, table_stream
from stockscope.functions.parsing import utc_minute_micros


def _tag(root: str) -> str:
    return format(zlib.crc32(root.rstrip("/").encode()), "08x")


# Bumped whenever a stream's state or sink layout changes, so old checkpoints are not reused.
LAYOUT_VERSION = 4


def _names(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    key = f"{name}_v{LAYOUT_VERSION}_{_tag(root)}"
    return stream_checkpoint(spark, key), f"{warehouse_dir(spark)}/streams/{key}"


class StreamTable(NamedTuple):
    """The change log of a stream that revises earlier results, and how its current rows become the stream's table."""

    folder: str
    schema: str
    keys: list[str]
    table: Callable[[DataFrame], DataFrame]


def _change_log(spark: SparkSession, root: str, name: str) -> ChangeLog:
    stream = STREAM_TABLES[name]
    return ChangeLog(spark, f"{_names(spark, name, root)[1]}/{stream.folder}", stream.schema, stream.keys)


def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current table of a stream."""
    return STREAM_TABLES[name].table(_change_log(spark, root, name).read())


# ---------------------------------------------------------------- prices

def stream_price_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep the current prices table merged from a stream of landed lines.

    A streaming aggregation keeps, per (ticker, trade_date), the latest
    delivery (ingested_at, then file_path, then line_no) as checkpointed keyed
    state, and emits only the keys a micro-batch changed.  Each micro-batch
    writes its changed rows to its own folder of a change log (overwritten on
    replay, so a restart neither loses nor doubles rows) and its lines without
    a ticker to the quarantine.  The current table is the newest change per
    key, so the work per micro-batch follows the batch, not the table.
    """
    checkpoint, base = _names(spark, "stream_price_ingest", root)
    changes = _change_log(spark, root, "stream_price_ingest")
    quarantine = f"{base}/quarantine"
    lines = table_stream(spark, root, "price_rows")
    winner = F.max(F.struct("ingested_at", "file_path", "line_no", "close_price", "volume")).alias("w")
    current = (price_files.ingest_price_files(lines).where(F.col("trade_date").isNotNull())
               .groupBy("ticker", "trade_date").agg(winner))

    def quarantine_batch(batch: DataFrame, batch_id: int) -> None:
        price_files.quarantine_price_rows(batch).where(F.col("reason") == "no_ticker") \
            .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    run_to_end(current.writeStream.outputMode("update").foreachBatch(changes.write), checkpoint + "/merge")
    run_to_end(lines.writeStream.foreachBatch(quarantine_batch), checkpoint + "/quarantine")
    return _current(spark, root, "stream_price_ingest")


# ---------------------------------------------------------------- quotes

def stream_latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Keep the newest quote per symbol as payloads stream in.

    A streaming aggregation holds, per symbol, the maximum of (fetched_at,
    fetch_id, -position) with the quote's fields -- checkpointed keyed state
    that a fetch logged twice cannot change.  Updated symbols go to the
    latest-quote change log, read back as one row per symbol.
    """
    checkpoint, _ = _names(spark, "stream_latest_quotes", root)
    log = _change_log(spark, root, "stream_latest_quotes")
    quotes = pl.flatten_quotes(pl.classify_payloads(table_stream(spark, root, "api_payloads")))
    best = quotes.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max(F.struct("fetched_at", "fetch_id", (-F.col("position")).alias("neg_pos"), "price", "trailing_pe",
                       "rating")).alias("b"))
    updates = best.select("symbol", "b.fetch_id", "b.fetched_at", "b.price", "b.trailing_pe", "b.rating")

    run_to_end(updates.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    return _current(spark, root, "stream_latest_quotes")


# ---------------------------------------------------------------- agent events

EVENT_SCHEMA = "event_id long, conv_id long, seq long, emitted_at timestamp, received_at timestamp, event string"
LATE_MINUTES = 30


def _events(spark: SparkSession, root: str) -> DataFrame:
    """The agent event stream with each event id once, from a log that all event jobs share.

    There is no watermark: files may land in any order and a conversation may be
    resumed at any time.  Each micro-batch adds the events that no other batch of
    the log holds, of several copies the one received first; only the id column
    of the log is read for that.
    """
    checkpoint, base = _names(spark, "agent_events_deduplicated", root)
    log = f"{base}/log"
    names = [part.split()[0] for part in EVENT_SCHEMA.split(", ")]

    def append(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("received_at", "emitted_at", "conv_id", "seq", "event")).alias("first")
        new = batch.groupBy("event_id").agg(first).select("event_id", "first.*").select(names)
        if path_exists(spark, log):
            known = batch.sparkSession.read.schema("event_id long, batch int").parquet(log)
            new = new.join(known.where(F.col("batch") != batch_id), "event_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    run_to_end(table_stream(spark, root, "agent_events").writeStream.foreachBatch(append), checkpoint)
    return spark.readStream.schema(f"{EVENT_SCHEMA}, batch int").parquet(log).select(names)


def stream_render_events(spark: SparkSession, root: str) -> DataFrame:
    """Render each message of each event as an output chunk, appended exactly once.

    Events whose JSON does not parse go to a quarantine sink.
    """
    checkpoint, base = _names(spark, "stream_render_events", root)
    parsed = ev.parse_events(_events(spark, root))
    chunks = ev.explode_items(parsed, ["event_id", "conv_id", "seq"]).select(
        "event_id", "conv_id", "seq", F.col("msg_index").cast("int").alias("msg_index"),
        ev.render_item(F.col("item")).alias("chunk"))
    bad = parsed.where(F.col("doc").isNull()).select("event_id", "conv_id", "seq", "received_at", "event")
    run_to_end(chunks.writeStream.format("parquet").option("path", f"{base}/chunks").outputMode("append"),
         checkpoint + "/chunks")
    run_to_end(bad.writeStream.format("parquet").option("path", f"{base}/quarantine").outputMode("append"),
         checkpoint + "/quarantine")
    return spark.read.parquet(f"{base}/chunks")


def stream_tool_calls_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Events and tool calls per minute of event time; events that arrive more than ``LATE_MINUTES`` after
    the window's end are counted as dropped instead.

    The stream's state is keyed by event and keeps its earliest arrival, so a busy
    minute spreads over all tasks.  Windows are counted once
    all input of the run is in, so each is given out once.
    """
    checkpoint, _ = _names(spark, "stream_tool_calls_per_minute", root)
    log = _change_log(spark, root, "stream_tool_calls_per_minute")
    calls = F.coalesce(ev.count_tool_calls(F.try_parse_json("event")), F.lit(0)).alias("n_calls")
    window = F.timestamp_micros(utc_minute_micros("emitted_at")).alias("window_start")
    arrivals = (table_stream(spark, root, "agent_events").groupBy("event_id")
                .agg(F.min(F.struct("received_at", window, calls)).alias("first")))
    run_to_end(arrivals.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    return _current(spark, root, "stream_tool_calls_per_minute")


def _minute_windows(arrivals: DataFrame) -> DataFrame:
    kept = F.col("received_at") <= F.col("window_start") + F.make_dt_interval(mins=F.lit(LATE_MINUTES + 1))
    return (arrivals.select("first.*").groupBy("window_start")
            .agg(F.count_if(kept).alias("n_events"), F.coalesce(F.sum(F.when(kept, F.col("n_calls"))), F.lit(0)).alias("n_tool_calls"),
                 F.count_if(~kept).alias("n_dropped")).where(F.col("n_events") > 0))


def stream_session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per agent session, split by idle gaps of more than 30 minutes."""
    checkpoint, _ = _names(spark, "stream_session_activity", root)
    log = _change_log(spark, root, "stream_session_activity")
    rows = _events(spark, root).select(
        "conv_id", F.unix_micros("emitted_at").alias("emitted_us"),
        F.coalesce(ev.count_tool_calls(F.try_parse_json("event")), F.lit(0)).alias("n_calls"))
    sessions = rows.groupBy("conv_id").applyInPandasWithState(
        st.activity_sessions(), st.SESSIONS_SCHEMA, st.STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    out = sessions.select("conv_id", F.timestamp_micros("start_us").alias("session_start"),
                          F.timestamp_micros("end_us").alias("session_end"), "n_events", "n_tool_calls")

    # every update re-emits all sessions of its conversation, so the newest batch per conversation is whole
    run_to_end(out.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    return _current(spark, root, "stream_session_activity")


def stream_conversation_state(spark: SparkSession, root: str) -> DataFrame:
    """Per agent session: distinct messages, the last message's type, continue or end.

    The stream keeps the newest version of every message of a session.  A null
    message id stands for the session itself, so one without messages is listed too.
    """
    checkpoint, _ = _names(spark, "stream_conversation_state", root)
    log = _change_log(spark, root, "stream_conversation_state")
    parsed = ev.parse_events(_events(spark, root))
    items = F.filter(F.transform(F.coalesce(ev.event_items(F.col("doc")), F.array()), lambda item, i: F.struct(
        item["is_msg"].alias("is_msg"), vtext(vpath(item["v"], "$.id")).alias("msg_id"), i.alias("position"),
        vtext(vpath(item["v"], "$.type")).alias("type"), F.size(ev.tool_calls_of(item["v"])).alias("n_calls"))),
        lambda m: m["is_msg"] & m["msg_id"].isNotNull())
    messages = parsed.select("conv_id", "seq", F.explode_outer(items).alias("m")).groupBy("conv_id", "m.msg_id").agg(
        F.max(F.struct("seq", "m.position", "m.type", "m.n_calls")).alias("newest"))
    run_to_end(messages.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    return _current(spark, root, "stream_conversation_state")


def _conversation_states(messages: DataFrame) -> DataFrame:
    last = F.max(F.when(F.col("msg_id").isNotNull(), F.col("newest")))
    return (messages.groupBy("conv_id").agg(F.count("msg_id").alias("n_messages"), last.alias("last"))
            .select("conv_id", "n_messages", F.col("last.type").alias("last_type"),
                    F.when(F.col("last.n_calls") > 0, "continue").otherwise("end").alias("status")))


# ---------------------------------------------------------------- compaction

STREAM_TABLES = {
    "stream_price_ingest": StreamTable(
        "changes", "ticker string, trade_date date, w struct<ingested_at:timestamp, file_path:string, line_no:bigint, "
                   "close_price:decimal(18,6), volume:bigint>", ["ticker", "trade_date"],
        lambda rows: rows.select("ticker", "trade_date", "w.close_price", "w.volume", "w.file_path", "w.ingested_at")),
    "stream_latest_quotes": StreamTable(
        "latest", "symbol string, fetch_id bigint, fetched_at timestamp, price double, trailing_pe double, rating double",
        ["symbol"], lambda rows: rows),
    "stream_conversation_state": StreamTable(
        "messages", "conv_id bigint, msg_id string, newest struct<seq: bigint, position: int, type: string, n_calls: int>",
        ["conv_id", "msg_id"], _conversation_states),
    "stream_session_activity": StreamTable(
        "sessions", "conv_id bigint, session_start timestamp, session_end timestamp, n_events bigint, n_tool_calls bigint",
        ["conv_id"], lambda rows: rows),
    "stream_tool_calls_per_minute": StreamTable(
        "events", "event_id bigint, first struct<received_at: timestamp, window_start: timestamp, n_calls: int>",
        ["event_id"], _minute_windows),
}
CURRENT_COLUMNS = [
    "stream", "ticker", "trade_date", "symbol", "conv_id", "session_start", "window_start", "fetch_id", "fetched_at", "price",
    "trailing_pe", "rating", "n_messages", "last_type", "status", "session_end", "n_events", "n_tool_calls", "n_dropped",
    "close_price", "volume", "file_path", "ingested_at"]


def compact_stream_change_logs(spark: SparkSession, root: str) -> DataFrame:
    """Fold the change logs of all revising streams and write their current rows as one table.

    Each stream first takes in what has landed.  Folding adds the changes logged
    since the last run to that run's snapshot; later reads of the stream start
    from there.  Changes logged meanwhile stay in the log for the next run.
    Columns that a stream lacks are null.
    """
    for consume in (stream_price_ingest, stream_latest_quotes, stream_conversation_state, stream_session_activity,
                    stream_tool_calls_per_minute):
        consume(spark, root)
    for name in STREAM_TABLES:
        _change_log(spark, root, name).fold()
    tables = [_current(spark, root, name).withColumn("stream", F.lit(name)) for name in STREAM_TABLES]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return write_table(whole.select(CURRENT_COLUMNS), "stream_results")
