"""Table access: read the raw input tables and write named output tables.

Input tables are Parquet files named ``<root>/<table>.parquet``.  Output tables
are written under the warehouse folder and registered in the session catalog
under their name, so SQL can reach them.  Every write makes a new version of
the table, which takes over only when it is complete.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from stockscope.session import checkpoint_dir, warehouse_dir


KEPT_VERSIONS = 2
PARTS_FILE = "parts.json"
#: Version folders that this process wrote, by table folder.
_WRITTEN: dict[str, list[str]] = {}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path object and its file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists; any other trouble with the file system is an error."""
    where, files = _file_system(spark, path)
    return files.exists(where)


def listed(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names in a folder that start with ``prefix``, in order; none if there is no such folder."""
    where, files = _file_system(spark, path)
    if not files.exists(where):
        return []
    return sorted(name for name in (status.getPath().getName() for status in files.listStatus(where)) if name.startswith(prefix))


def _versions(spark: SparkSession, name: str) -> list[str]:
    """Folders of all versions of a table, oldest first, unfinished ones included."""
    path = table_path(spark, name)
    return [f"{path}/{version}" for version in listed(spark, path, "v")]


def _current(spark: SparkSession, name: str) -> str | None:
    """The newest version whose write was committed."""
    return next((v for v in reversed(_versions(spark, name)) if path_exists(spark, f"{v}/_SUCCESS")), None)


def _next_version(spark: SparkSession, name: str) -> str:
    last = _versions(spark, name)[-1:]
    number = int(last[0].rpartition("/v")[2]) + 1 if last else 1
    return f"{table_path(spark, name)}/v{number:08d}"


def _drop_old_versions(spark: SparkSession, name: str, newest: str) -> None:
    """Remove all but the newest versions that this process wrote; versions of other runs are not ours to remove."""
    own = _WRITTEN.setdefault(table_path(spark, name), [])
    own.append(newest)
    while len(own) > KEPT_VERSIONS:
        where, files = _file_system(spark, own.pop(0))
        files.delete(where, True)


def write_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the new version of the named table and return it as read back.

    Each version has a folder of its own, and readers take the newest committed
    one, so a write that stops halfway leaves the table as it was.  The catalog
    name is then moved to the new version.  Of the versions that this process
    wrote, the last ``KEPT_VERSIONS`` stay on disk for readers that still use them.
    """
    spark = df.sparkSession
    path = _next_version(spark, name)
    df.write.format(fmt).save(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    _drop_old_versions(spark, name, path)
    return spark.read.format(fmt).load(path)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether ``write_table`` has ever completed for this name."""
    return _current(spark, name) is not None


def read_output(spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a table written by ``write_table``."""
    path = _current(spark, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has not been written")
    return spark.read.format(fmt).load(path)


def _parts(spark: SparkSession, name: str) -> dict[str, str]:
    """The folder of every part of a table written by ``replace_parts``."""
    for version in reversed(_versions(spark, name)):
        if path_exists(spark, f"{version}/{PARTS_FILE}"):
            where, files = _file_system(spark, f"{version}/{PARTS_FILE}")
            content = files.open(where)
            try:
                return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(content, "UTF-8"))
            finally:
                content.close()
    return {}


def replace_parts(df: DataFrame, name: str, part: str) -> None:
    """Replace the parts of a table that occur in column ``part`` of ``df``; files of other parts stay as they are.

    The new parts are written first; then a list of where every part lies takes
    over, so a stop halfway leaves the table as it was.
    """
    spark = df.sparkSession
    parts, path = _parts(spark, name), _next_version(spark, name)
    df.write.partitionBy(part).parquet(path)
    parts |= {folder.partition("=")[2]: f"{path}/{folder}" for folder in listed(spark, path, f"{part}=")}
    draft, files = _file_system(spark, f"{path}/{PARTS_FILE}.draft")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(parts).encode()))
    stream.close()
    files.rename(draft, _file_system(spark, f"{path}/{PARTS_FILE}")[0])


def read_parts(spark: SparkSession, name: str, parts: list | None = None) -> DataFrame | None:
    """The rows of a table's parts (all, or those named) without the part column; None if there are none yet."""
    folders = _parts(spark, name)
    chosen = [folder for part, folder in folders.items() if parts is None or part in map(str, parts)]
    return spark.read.parquet(*chosen) if chosen else None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
