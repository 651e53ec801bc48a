"""Streaming jobs: final tables equal their batch statements, and a rerun changes nothing."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockscope.plans import streams
from stockscope.sources import payloads as pl
from stockscope.sources import price_files as pf
from stockscope.sources.tables import read_table
from stockscope.streaming import sources
from stockscope.streaming.sinks import ChangeLog


@pytest.fixture(scope="module")
def root(data_dir):
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_price_stream_equals_batch_merge_and_restarts_cleanly(spark, root):
    batch = pf.current_prices(read_table(spark, root, "price_rows")).select(
        "ticker", "trade_date", "close_price", "volume", "file_path", "ingested_at")
    first = _rows(streams.stream_price_ingest(spark, root))
    assert first == _rows(batch)
    assert _rows(streams.stream_price_ingest(spark, root)) == first


def test_latest_quote_stream_equals_batch(spark, root):
    quotes = pl.flatten_quotes(pl.classify_payloads(read_table(spark, root, "api_payloads")))
    best = quotes.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max(F.struct("fetched_at", "fetch_id", (-F.col("position")).alias("p"), "price", "trailing_pe",
                       "rating")).alias("b")).select("symbol", "b.fetch_id", "b.fetched_at", "b.price",
                                                     "b.trailing_pe", "b.rating")
    assert _rows(streams.stream_latest_quotes(spark, root)) == _rows(best)
    assert _rows(streams.stream_latest_quotes(spark, root)) == _rows(best)


def _events(spark, root) -> pd.DataFrame:
    pdf = read_table(spark, root, "agent_events").toPandas()
    return pdf.sort_values("received_at").drop_duplicates("event_id", keep="first")


def _lists(event: str):
    doc = json.loads(event)
    if not isinstance(doc, dict):
        return []
    if "messages" in doc:
        return [doc["messages"]]
    return [v["messages"] for k, v in sorted(doc.items()) if isinstance(v, dict) and "messages" in v]


def _parse(event):
    try:
        return _lists(event)
    except (ValueError, TypeError):
        return None


def test_render_stream_one_chunk_per_message_without_duplicates(spark, root):
    chunks = streams.stream_render_events(spark, root)
    keys = [(r.event_id, r.msg_index) for r in chunks.select("event_id", "msg_index").collect()]
    assert len(keys) == len(set(keys))
    expected = 0
    for event in _events(spark, root)["event"]:
        lists = _parse(event)
        if lists is None:
            continue
        expected += sum(len(v) if isinstance(v, list) else 1 for v in lists)
    assert len(keys) == expected
    again = streams.stream_render_events(spark, root)
    assert again.count() == len(keys)


def _calls(event) -> int:
    lists = _parse(event) or []
    return sum(len(m.get("tool_calls") or []) for v in lists if isinstance(v, list) for m in v if isinstance(m, dict))


def test_minute_counts_equal_brute_force(spark, root):
    ev = _events(spark, root)
    ev["window"] = ev["emitted_at"].dt.floor("min")
    ev["late"] = ev["received_at"] > ev["window"] + pd.Timedelta(minutes=31)
    ev["calls"] = ev["event"].map(_calls)
    want = {}
    for w, g in ev.groupby("window"):
        kept = g[~g["late"]]
        if len(kept):
            want[w.to_pydatetime().replace(tzinfo=None)] = (len(kept), int(kept["calls"].sum()), int(g["late"].sum()))
    got = {r.window_start: (r.n_events, r.n_tool_calls, r.n_dropped)
           for r in streams.stream_tool_calls_per_minute(spark, root).collect()}
    assert got == want


def test_sessions_equal_brute_force(spark, root):
    ev = _events(spark, root).sort_values("emitted_at")
    ev["calls"] = ev["event"].map(_calls)
    want = set()
    for conv, g in ev.groupby("conv_id"):
        start = prev = None
        n = calls = 0
        for t, c in zip(g["emitted_at"], g["calls"]):
            if prev is not None and (t - prev) > pd.Timedelta(minutes=30):
                want.add((conv, start, prev, n, calls))
                start, n, calls = None, 0, 0
            start = t if start is None else start
            n += 1
            calls += c
            prev = t
        want.add((conv, start, prev, n, calls))
    want = {(c, s.to_pydatetime().replace(tzinfo=None), e.to_pydatetime().replace(tzinfo=None), n, k)
            for c, s, e, n, k in want}
    got = {tuple(r) for r in streams.stream_session_activity(spark, root).collect()}
    assert got == want


def test_conversation_state_equals_brute_force(spark, root):
    ev = _events(spark, root)
    state = {}
    for conv, seq, event in zip(ev["conv_id"], ev["seq"], ev["event"]):
        lists = _parse(event)
        msgs = state.setdefault(conv, {})
        if not lists:
            continue
        pos = 0
        for v in lists:
            if not isinstance(v, list):
                pos += 1
                continue
            for m in v:
                mid = m.get("id") if isinstance(m, dict) else None
                if mid is not None:
                    rank = (int(seq), pos)
                    if mid not in msgs or rank > msgs[mid][0]:
                        msgs[mid] = (rank, m.get("type"), len(m.get("tool_calls") or []))
                pos += 1
    want = {}
    for conv, msgs in state.items():
        if msgs:
            last = max(msgs.values(), key=lambda x: x[0])
            want[conv] = (len(msgs), last[1], "continue" if last[2] else "end")
        else:
            want[conv] = (0, None, "end")
    got = {r.conv_id: (r.n_messages, r.last_type, r.status)
           for r in streams.stream_conversation_state(spark, root).collect()}
    assert got == want


def test_late_and_redelivered_events(spark):
    import datetime as dt
    import tempfile

    folder = tempfile.mkdtemp(prefix="stockscope-events-")
    t0 = dt.datetime(2025, 2, 7, 12, 0, 10)
    call = '{"agent": {"messages": [{"id": "m1", "type": "assistant", "tool_calls": [{"id": "c", "name": "x"}]}]}}'
    text = '{"messages": [{"id": "m2", "type": "assistant", "content": "**Hold**"}]}'
    # events made up for the test: an on-time event, a redelivery of it, a late one and one in a later minute
    rows = [
        (1, 7, 0, t0, t0 + dt.timedelta(seconds=1), call),
        (1, 7, 0, t0, t0 + dt.timedelta(minutes=50), call),
        (2, 7, 1, t0 + dt.timedelta(seconds=20), t0 + dt.timedelta(minutes=45), text),
        (3, 7, 2, t0 + dt.timedelta(minutes=2), t0 + dt.timedelta(minutes=2, seconds=1), "not json"),
    ]
    spark.createDataFrame(rows, "event_id bigint, conv_id bigint, seq bigint, emitted_at timestamp, "
                                "received_at timestamp, event string") \
        .coalesce(1).write.parquet(os.path.join(folder, "agent_events.parquet"))
    counts = {r.window_start: (r.n_events, r.n_tool_calls, r.n_dropped)
              for r in streams.stream_tool_calls_per_minute(spark, folder).collect()}
    assert counts == {dt.datetime(2025, 2, 7, 12, 0): (1, 1, 1), dt.datetime(2025, 2, 7, 12, 2): (1, 0, 0)}
    chunks = streams.stream_render_events(spark, folder).collect()
    assert sorted((r.event_id, r.msg_index) for r in chunks) == [(1, 0), (2, 0)]
    state = {r.conv_id: (r.n_messages, r.last_type, r.status) for r in streams.stream_conversation_state(spark, folder).collect()}
    assert state == {7: (2, "assistant", "end")}


EVENT_JOBS = [streams.stream_render_events, streams.stream_tool_calls_per_minute, streams.stream_session_activity,
              streams.stream_conversation_state]


def test_event_tables_do_not_depend_on_file_layout(spark, sf_mid, tmp_path, monkeypatch):
    """One file, four shuffled files read one by one, and four separate runs give the same tables."""
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)
    table = read_table(spark, sf_mid, "agent_events")
    parts = [part.cache() for part in table.randomSplit([1.0] * 4, seed=5)]
    table.coalesce(1).write.parquet(f"{tmp_path}/one/agent_events.parquet")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/four/agent_events.parquet")
    results = [[_rows(job(spark, f"{tmp_path}/{layout}")) for job in EVENT_JOBS] for layout in ("one", "four")]
    for part in reversed(parts):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/runs/agent_events.parquet")
        results.append([_rows(job(spark, f"{tmp_path}/runs")) for job in EVENT_JOBS])
    assert results[0] == results[1] == results[-1] and all(results[0])


def test_resumed_conversation_keeps_its_past(spark, tmp_path):
    """Made-up events: a conversation goes on five days later, in a later run."""
    import datetime as dt

    start = dt.datetime(2025, 2, 7, 12)
    text = '{"messages": [{"id": "%s", "type": "assistant", "content": "x"}]}'
    for i, t in enumerate([start, start + dt.timedelta(minutes=1), start + dt.timedelta(days=5)]):
        spark.createDataFrame([(i, 7, i, t, t, text % f"m{i}")], streams.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/agent_events.parquet")
        sessions = streams.stream_session_activity(spark, str(tmp_path)).orderBy("session_start").collect()
        state = streams.stream_conversation_state(spark, str(tmp_path)).collect()
    assert [(r.session_start, r.n_events) for r in sessions] == [(start, 2), (start + dt.timedelta(days=5), 1)]
    assert [tuple(r) for r in state] == [(7, 3, "assistant", "end")]


def test_folded_logs_hold_the_current_tables_whatever_the_batches(spark, sf_small, tmp_path):
    """Land the event and price tables in three parts, folding in between; the result is that of a single run."""
    keys = ["stream", "ticker", "trade_date", "symbol", "conv_id", "session_start", "window_start"]

    def rows(df):
        return sorted((tuple(map(str, r)) for r in df.collect()))

    whole = rows(streams.compact_stream_change_logs(spark, sf_small))
    land = {name: read_table(spark, sf_small, name).repartition(3) for name in ("price_rows", "api_payloads", "agent_events")}
    for part in range(3):
        for name, table in land.items():
            table.where(F.abs(F.xxhash64(*table.columns)) % 3 == part).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        last = streams.compact_stream_change_logs(spark, str(tmp_path))
    assert rows(last) == whole
    assert last.select(keys).distinct().count() == len(whole)
    assert {r.stream for r in last.select("stream").distinct().collect()} == set(streams.STREAM_TABLES)


def test_reads_start_from_the_snapshot_and_unfinished_folds_are_ignored(spark, tmp_path):
    log = ChangeLog(spark, f"{tmp_path}/log", "k long, v long", ["k"])

    def write(batch: int, rows: list[tuple]) -> None:
        log.write(spark.createDataFrame(rows, "k long, v long"), batch)

    def current() -> list[tuple]:
        return _rows(log.read())

    assert current() == []
    log.fold()
    write(0, [(1, 1), (2, 1)])
    write(1, [(2, 2), (2, 3)])
    log.fold()
    log.fold()
    assert current() == [(1, 1), (2, 2), (2, 3)] and not [f for f in log.read().inputFiles() if "/log/batch" in f]
    write(2, [(1, 9)])
    assert current() == [(1, 9), (2, 2), (2, 3)]
    assert {f.split("/log/")[1].split("/")[0] for f in log.read().inputFiles() if "/log/" in f} == {"batch=2"}
    spark.createDataFrame([(7, 7, 2)], "k long, v long, batch int").write.parquet(f"{tmp_path}/log_folded/upto=2")
    os.remove(f"{tmp_path}/log_folded/upto=2/_SUCCESS")  # a fold that stopped halfway
    assert current() == [(1, 9), (2, 2), (2, 3)]
    log.fold()
    assert current() == [(1, 9), (2, 2), (2, 3)]
