"""Arrow batches of bounded size from rows that are made one at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

MAX_ROWS = 1000
MAX_BYTES = 4 << 20


def row_batches(rows: Iterable[tuple], schema: pa.Schema, max_rows: int = MAX_ROWS, max_bytes: int = MAX_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most ``max_rows`` rows; a batch also ends once its texts and byte strings fill ``max_bytes``."""
    wide = [i for i, kind in enumerate(schema.types) if kind in (pa.binary(), pa.string())]
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(row[i] or b"") for i in wide)
        if len(held) == max_rows or size >= max_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)
