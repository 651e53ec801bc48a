"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["price_rows", "securities", "customer_profiles", "advice_requests", "api_payloads", "chat_messages",
          "agent_events", "research_docs", "search_queries"]


def duck_connection(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _canon(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    return v


def canonical_rows(rows) -> Counter:
    return Counter(tuple(_canon(x) for x in r) for r in rows)


def _sort_key(row):
    return tuple((0, "") if x is None else ((1, round(x, 4)) if isinstance(x, float) else (2, str(x))) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(got, want) -> bool:
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    return len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Return (ok, message). Rows compare as multisets unless ``ordered``."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    want_rows = res.fetchall()
    if len(spark_df.columns) != len(res.description):
        return False, f"column count {len(spark_df.columns)} vs {len(res.description)}"
    if ordered:
        got = [tuple(_canon(x) for x in r) for r in got_rows]
        want = [tuple(_canon(x) for x in r) for r in want_rows]
        if not (len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want))):
            return False, f"ordered rows differ: {len(got)} vs {len(want)}"
        return True, ""
    got, want = canonical_rows(got_rows), canonical_rows(want_rows)
    if got == want or rows_match(list(got.elements()), list(want.elements())):
        return True, ""
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; extra {extra}; missing {missing}"
