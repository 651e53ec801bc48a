"""Session helpers: a tuned local session, output locations and checkpoints.

Jobs never invent machine-local scratch folders.  Tables are written under the
session's warehouse directory (``spark.sql.warehouse.dir``, or
``stockscope.warehouse`` when set), and lineage is cut with ``checkpoint()``
into the folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent (for example in a local test session) do we choose a
checkpoint folder ourselves, under the warehouse.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "stockscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    base = spark.conf.get("stockscope.warehouse", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set one under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    target = conf_dir or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location of a named streaming query, inside the shared checkpoint folder."""
    base = spark.conf.get("stockscope.stream_checkpoints", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/streams"
    return f"{base.rstrip('/')}/{name}"
