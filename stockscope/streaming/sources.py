"""Input tables read as file streams, and streams run to the end of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# How much of a table one micro-batch takes.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, root: str, table: str, at_once: bool = False) -> DataFrame:
    """A table of ``root`` read as a file stream (new files are picked up as they land).

    A table stored as a folder of Parquet files is streamed from that folder;
    a table stored as one file is streamed from its parent folder, filtered to
    that file name.  With ``at_once`` one micro-batch takes all that is new.
    """
    folder = root.rstrip("/")
    path = f"{folder}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    is_folder = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()
    reader = spark.readStream.schema(schema)
    if not at_once:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process what the stream's input holds now, from where the checkpoint says the last run stopped."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
