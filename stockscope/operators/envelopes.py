"""Tool result envelopes: fold rows into ``{is_truncated, columns, rows}`` and back.

The agent's tools return their rows wrapped in a JSON envelope.  Packing and
unpacking are inverse, row-parallel jobs: packing keeps at most ``max_rows``
rows per call (the window limit runs before the shuffle), unpacking explodes
each logged envelope into one row per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.jsontext import is_object, vtext, vtype

HISTORY_COLUMNS = ["Date", "Close", "Volume"]


def _json_number(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def history_row_json(date: Column, close: Column, volume: Column) -> Column:
    """One history row as a JSON array: [date text, close number, volume number]."""
    date_text = F.when(date.isNotNull(), F.concat(F.lit('"'), F.date_format(date, "yyyy-MM-dd"), F.lit('"'))) \
        .otherwise(F.lit("null"))
    return F.concat(F.lit("["), date_text, F.lit(", "), _json_number(close), F.lit(", "), _json_number(volume),
                    F.lit("]"))


def pack_history(keys: DataFrame, rows: DataFrame, key: str, max_rows: int | None) -> DataFrame:
    """Per key: the full row count and the envelope holding the first ``max_rows`` rows by date (None: all).

    ``rows`` has one row per key and date, or comes folded, with ``n_rows`` and the
    first rows as JSON texts in ``head`` for every key.
    """
    max_rows = 2**31 - 1 if max_rows is None else max_rows
    if "head" in rows.columns:
        return rows.select(key, "n_rows", _envelope(F.col("n_rows"), F.col("head"), max_rows).alias("envelope"))
    row = F.struct("trade_date", history_row_json(F.col("trade_date"), F.col("close_price"), F.col("volume")).alias("j"))
    packed = (rows.select(key, row.alias("row"), F.row_number().over(Window.partitionBy(key).orderBy("trade_date")).alias("rn"))
              .groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.sort_array(F.collect_list(F.when(F.col("rn") <= max_rows, F.col("row")))).alias("r")))
    out = keys.select(key).join(packed, key, "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return out.select(key, n.alias("n_rows"), _envelope(n, F.transform("r", lambda x: x["j"]), max_rows).alias("envelope"))


def _envelope(n: Column, rows: Column, max_rows: int) -> Column:
    """The envelope of ``n`` history rows, of which ``rows`` holds the kept ones as JSON texts (null: none)."""
    return F.concat(
        F.lit('{"is_truncated": '), F.when(n > max_rows, F.lit("true")).otherwise(F.lit("false")),
        F.lit(', "columns": '), F.to_json(F.array(*[F.lit(c) for c in HISTORY_COLUMNS])),
        F.lit(', "rows": ['), F.coalesce(F.array_join(rows, ", "), F.lit("")), F.lit("]}"))


def unpack_results(current: DataFrame) -> DataFrame:
    """One row per cell of every tool message whose content is a valid envelope."""
    tools = current.where(F.col("role") == "tool").select(
        "conv_id", "turn", F.try_parse_json("content").alias("doc"))
    cols = F.try_variant_get("doc", "$.columns", "array<variant>")
    rows = F.try_variant_get("doc", "$.rows", "array<array<variant>>")
    valid = tools.where(is_object(F.col("doc")) & cols.isNotNull() & rows.isNotNull()).select(
        "conv_id", "turn", cols.alias("cols"), rows.alias("rows"),
        F.try_variant_get("doc", "$.is_truncated", "boolean").alias("is_truncated"))
    per_row = valid.select("conv_id", "turn", "cols", "is_truncated", F.posexplode("rows").alias("row_no", "cells"))
    per_cell = per_row.select("conv_id", "turn", "cols", "is_truncated", "row_no",
                              F.posexplode("cells").alias("col_no", "cell"))
    name = F.try_element_at(F.col("cols"), F.col("col_no") + 1)
    return per_cell.select(
        "conv_id", "turn", F.col("row_no").cast("int").alias("row_no"), F.col("col_no").cast("int").alias("col_no"),
        F.when(vtype(name) == "STRING", vtext(name)).alias("column"), vtext(F.col("cell")).alias("value"),
        "is_truncated")
