"""Stored tables survive writes that stop halfway, and errors are not taken for missing tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockscope.sources import tables


def test_a_write_that_fails_leaves_the_old_version(spark):
    tables.write_table(spark.range(5), "halfway")
    broken = spark.range(1000).repartition(4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        tables.write_table(broken, "halfway")
    assert tables.read_output(spark, "halfway").count() == spark.table("halfway").count() == 5
    assert tables.write_table(spark.range(7), "halfway").count() == spark.table("halfway").count() == 7


def test_a_table_can_be_replaced_by_what_is_read_from_it(spark):
    tables.write_table(spark.range(3), "grown")
    assert tables.write_table(tables.read_output(spark, "grown").union(spark.range(2)), "grown").count() == 5


def test_only_a_missing_table_counts_as_missing(spark, monkeypatch):
    assert not tables.table_exists(spark, "never_written")
    monkeypatch.setattr(tables, "warehouse_dir", lambda _: "nosuchscheme://x")
    with pytest.raises(Exception, match="nosuchscheme"):
        tables.table_exists(spark, "never_written")
