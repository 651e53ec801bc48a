"""Joins that give every row of a group a value of its group, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def join_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], spread_by: Column,
                      salts: int = SALTS, how: str = "left") -> DataFrame:
    """Join ``groups`` (one row per key) to ``rows``, dealing each key's rows over ``salts`` parts.

    Every group row is repeated once per part, so a key that holds a large share
    of ``rows`` is still joined by many tasks.  ``spread_by`` picks the part of a
    row, usually its id.  Null keys match nothing.
    """
    part = "_part"
    left = rows.withColumn(part, F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    right = groups.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, [*keys, part], how).drop(part)
