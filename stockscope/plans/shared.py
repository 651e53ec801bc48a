"""Session-scoped reuse of derived inputs that many jobs read.

Several jobs start from the same derived frames -- the current price table,
the classified payloads, the current chat messages, the resolved requests.
Within one session each is computed once and persisted (memory, spilling to
disk), keyed by the input files' paths, sizes and modification times, so a
changed input is recomputed.  A lost executor's blocks are recomputed from
lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CACHE: dict[tuple, DataFrame] = {}


def input_state(spark: SparkSession, root: str, tables: tuple[str, ...]) -> tuple:
    """Sizes and modification times of input tables: what changes when they do."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append((table, None))
            continue
        total, newest = 0, 0
        for status in fs.listStatus(path):
            total += status.getLen()
            newest = max(newest, status.getModificationTime())
        parts.append((table, total, newest))
    return tuple(parts)


def reuse(spark: SparkSession, root: str, name: str, tables: tuple[str, ...],
          build: Callable[[], DataFrame]) -> DataFrame:
    """The persisted result of ``build`` for these input tables, built once per session and input state."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), name)
    stamp = input_state(spark, root, tables)
    hit = _CACHE.get(key)
    if hit is not None and getattr(hit, "_stockscope_stamp", None) == stamp:
        return hit
    if hit is not None:
        hit.unpersist()
    df = build().persist(StorageLevel.MEMORY_AND_DISK)
    df._stockscope_stamp = stamp
    _CACHE[key] = df
    return df


def forget() -> None:
    """Release everything that was kept for reuse."""
    while _CACHE:
        _CACHE.popitem()[1].unpersist()
