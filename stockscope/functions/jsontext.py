"""JSON helpers: strict parsing, typed field access and Python-literal bodies.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``, which
accepts strict JSON only.  A small Arrow-batched helper converts Python-literal
text (single quotes, True, False, None) to JSON; Spark sends it only the
bodies that failed the strict parse, so almost every row stays in the JVM.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _plain_value(value) -> bool:
    """True when a literal holds only dicts, lists, strings, numbers, booleans and None."""
    stack = [value]
    while stack:
        item = stack.pop()
        if item is None or isinstance(item, (bool, int, float, str)):
            continue
        if isinstance(item, list):
            stack.extend(item)
            continue
        if isinstance(item, dict):
            for key, inner in item.items():
                if not isinstance(key, str):
                    return False
                stack.append(inner)
            continue
        return False
    return True


def literal_to_json_text(text: str | None) -> str | None:
    """Python-literal text to JSON text, or None when it is not such a literal."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not _plain_value(value):
        return None
    try:
        return json.dumps(value, ensure_ascii=False, allow_nan=False)
    except (ValueError, TypeError, RecursionError):
        return None


def reread_text(text: str | None) -> tuple[str | None, bool]:
    """(JSON text, legacy) for a body Spark's strict parser rejected.

    JSON that Spark refuses (repeated keys, for instance) is re-encoded and
    is not legacy; otherwise a Python literal is converted and is legacy.
    """
    if text is None:
        return None, False
    try:
        return json.dumps(json.loads(text), ensure_ascii=False), False
    except (ValueError, TypeError, RecursionError):
        pass
    converted = literal_to_json_text(text)
    return converted, converted is not None


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("legacy", T.BooleanType())]))
def _reread(texts: pd.Series) -> pd.DataFrame:
    pairs = [reread_text(t) if isinstance(t, str) else (None, False) for t in texts]
    return pd.DataFrame(pairs, columns=["text", "legacy"])


def parse_body(body: Column) -> tuple[Column, Column]:
    """Return (document VARIANT, legacy flag) for a payload text column.

    Strict JSON parses in the JVM.  Only texts that fail it reach the Python
    helper (others are passed as null), which reads Python literals.
    """
    strict = F.try_parse_json(body)
    fallback = _reread(F.when(strict.isNull() & body.isNotNull(), body))
    reparsed = F.try_parse_json(fallback["text"])
    doc = F.coalesce(strict, reparsed)
    legacy = strict.isNull() & reparsed.isNotNull() & F.coalesce(fallback["legacy"], F.lit(False))
    return doc, legacy


def vtype(v: Column) -> Column:
    """Spark type name of a VARIANT value (null for SQL null)."""
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def vpath(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def is_json_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def vnumber(v: Column, path: str, to: str = "double") -> Column:
    """A numeric field; a missing, null or non-numeric field gives null."""
    field = vpath(v, path)
    return F.when(vtype(field).rlike(_NUMERIC_VARIANT), F.try_variant_get(field, "$", to))


def vstring(v: Column, path: str) -> Column:
    """A string field; anything else gives null."""
    field = vpath(v, path)
    return F.when(vtype(field) == F.lit("STRING"), F.try_variant_get(field, "$", "string"))


def vbool(v: Column, path: str) -> Column:
    field = vpath(v, path)
    return F.when(vtype(field) == F.lit("BOOLEAN"), F.try_variant_get(field, "$", "boolean"))


def vtext(v: Column) -> Column:
    """A value as text: strings as they are, other values as JSON, JSON null as null.

    Fractional numbers are written in plain digits, whole ones among them with
    one decimal (3.0 stays "3.0").
    """
    digits = F.try_variant_get(v, "$", "double").cast("string")
    plain = F.to_json(v)
    fraction = F.when(~digits.contains("E"), digits).when(plain.rlike("^-?[0-9]+$"), F.concat(plain, F.lit(".0"))).otherwise(plain)
    return (F.when(is_json_null(v), F.lit(None).cast("string"))
            .when(vtype(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
            .when(vtype(v).rlike("^(DECIMAL|DOUBLE|FLOAT)"), fraction)
            .otherwise(F.to_json(v)))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def varray(v: Column, path: str) -> Column:
    """A list field as ``array<variant>``; null when missing or not a list."""
    return F.try_variant_get(v, path, "array<variant>")


def json_obj(*pairs: tuple[str, Column]) -> Column:
    """JSON object text with the given keys, nulls written as JSON null."""
    fields = []
    for key, value in pairs:
        fields.extend([F.lit(key), value])
    return F.to_json(F.named_struct(*fields), {"ignoreNullFields": "false"})
