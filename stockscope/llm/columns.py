"""Working and result columns beside input columns of any name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or that with underscores behind it, so that no column of ``rows`` is called so."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_results(rows: DataFrame, **results: DataType) -> StructType:
    """The schema of ``rows`` with result columns behind it."""
    return StructType([*rows.schema.fields, *(StructField(name, kind) for name, kind in results.items())])
