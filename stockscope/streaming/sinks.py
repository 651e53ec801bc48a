"""Idempotent, restartable sink for update-mode streams: a change log read as a current table.

Micro-batch ``n`` writes the rows it changed to its own folder ``batch=n``,
overwriting that folder on replay, so a restart neither loses nor doubles
rows.  Readers take, per key, the rows of the newest batch that wrote that
key.  Work per micro-batch follows the batch size, not the table size.

``fold`` writes the current rows as a snapshot named for the last batch in it.
Readers then start from the newest complete snapshot and open only later
batches.  A fold that stops halfway leaves a snapshot that nobody reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockscope.sources.tables import listed, path_exists


class ChangeLog:
    """``keys`` name the columns whose newest batch counts."""

    def __init__(self, spark: SparkSession, base: str, schema: str, keys: list[str]):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.keys = keys

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.base}/batch={batch_id}")

    def _complete(self, folder: str, prefix: str, after: int = -1) -> list[int]:
        """Numbers of the folder's completely written parts above ``after``, in order."""
        numbers = (int(name.removeprefix(prefix)) for name in listed(self.spark, folder, prefix))
        return sorted(n for n in numbers if n > after and path_exists(self.spark, f"{folder}/{prefix}{n}/_SUCCESS"))

    def _snapshot(self) -> int:
        """The last batch of the newest snapshot, or -1."""
        return max(self._complete(f"{self.base}_folded", "upto="), default=-1)

    def _versions(self) -> DataFrame:
        """Newest rows of every key with the ``batch`` that wrote them."""
        upto = self._snapshot()
        schema = f"{self.schema}, batch int"
        parts = [self.spark.read.schema(schema).parquet(f"{self.base}_folded/upto={upto}")] if upto >= 0 else []
        later = [f"{self.base}/batch={n}" for n in self._complete(self.base, "batch=", upto)]
        if later:
            parts.append(self.spark.read.option("basePath", self.base).schema(schema).parquet(*later))
        if not parts:
            return self.spark.createDataFrame([], schema)
        if parts[1:] or len(later) > 1:
            newest = F.max("batch").over(Window.partitionBy(*self.keys))
            rows = reduce(DataFrame.unionByName, parts).withColumn("_newest", newest)
            return rows.where(F.col("batch") == F.col("_newest")).drop("_newest")
        return parts[0]

    def read(self) -> DataFrame:
        """Current rows: for every key, the rows written by the newest batch that wrote it."""
        return self._versions().drop("batch")

    def fold(self) -> None:
        """Write a snapshot of the current rows; does nothing if no batch was added since the last one."""
        upto = self._snapshot()
        batches = self._complete(self.base, "batch=", upto)
        if batches:
            rows = self._versions().where(F.col("batch") <= batches[-1])
            rows.write.mode("overwrite").parquet(f"{self.base}_folded/upto={batches[-1]}")
