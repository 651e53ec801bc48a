"""Price CSV files and profile performance text: exact round trips on small files the test writes."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from stockscope.sources import price_files as pf
from stockscope.sources import profiles as pr


def test_price_csv_reads_back_as_landed_lines(spark):
    folder = tempfile.mkdtemp(prefix="stockscope-csv-")
    # price files made up for the test, in two header layouts
    layouts = {
        "TSLA_prices.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-04,1,2,0.5,237.93,237.93,102629300\n"
                           "2024-01-05,1,2,0.5,237.49,237.49,92379400\n",
        "GOOGL_prices.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-04,1,2,0.5,138.04,138.04,3000000000.0\n",
    }
    for name, text in layouts.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    reordered = os.path.join(folder, "other")
    os.makedirs(reordered)
    with open(os.path.join(reordered, "BRK.B_prices.csv"), "w") as fh:
        fh.write("Close,Date,Volume\n412.5,2024-01-04,10\n")
    lines = pf.union_price_feeds(pf.read_price_csv(spark, [os.path.join(folder, n) for n in layouts]),
                                 pf.read_price_csv(spark, [os.path.join(reordered, "BRK.B_prices.csv")]))
    typed = {(r.ticker, r.trade_date): r for r in pf.ingest_price_files(lines).collect()}
    assert set(typed) == {("TSLA", dt.date(2024, 1, 4)), ("TSLA", dt.date(2024, 1, 5)),
                          ("GOOGL", dt.date(2024, 1, 4)), ("BRK.B", dt.date(2024, 1, 4))}
    assert str(typed[("TSLA", dt.date(2024, 1, 4))].close_price) == "237.930000"
    assert typed[("GOOGL", dt.date(2024, 1, 4))].volume == 3_000_000_000
    assert str(typed[("BRK.B", dt.date(2024, 1, 4))].close_price) == "412.500000"


def test_performance_text_round_trip(spark):
    # performance texts made up for the test, some deliberately malformed
    rows = [('{"avg_return": 2.84, "volatility": 2.77}',), ('{"avg_return": "2.8", "volatility": 1}',),
            ("{'avg_return': 1.0}",), ('{"avg_return": 1.5',), (None,), ('[1, 2]',)]
    df = spark.createDataFrame(rows, "historical_performance string")
    avg, vol, parsed = pr.performance_fields(F.col("historical_performance"))
    out = df.select(avg.alias("a"), vol.alias("v"), parsed.alias("p")).collect()
    assert [(r.a, r.v, r.p) for r in out] == [(2.84, 2.77, True), (None, 1.0, True), (None, None, False),
                                              (None, None, False), (None, None, False), (None, None, False)]
    back = df.limit(1).select(pr.performance_text(avg, vol).alias("t")).first().t
    assert json.loads(back) == {"avg_return": 2.84, "volatility": 2.77}
