"""Token ids in length-delimited binary records, with an offset index for reads in any order.

A record file is a row of frames and one closing zero byte:

=====  ==========================================================
bytes  content
=====  ==========================================================
8      length of the payload, little-endian
4      masked checksum of those eight bytes
n      payload: the document's id (8 bytes), the width of a token id (4 bytes:
       2 for vocabularies of up to 65,536 ids, else 4), then the token ids
4      masked checksum of the payload
=====  ==========================================================

Checksums are CRC-32, rotated and shifted by a constant, so that the checksum of
data that holds checksums stays meaningful.  The index lists the file, offset,
size and first token of every record, so a training job can fetch records in
shuffled order (``read_frame`` on those bytes) without going through whole files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockscope.llm.batches import row_batches
from stockscope.llm.packing import END_ID, WordTokenizer, default_tokenizer, narrowed

FILE_BYTES = 32 << 20
HEAD, DOCUMENT, CHECKSUM = "<QI", "<qI", "<I"
HEAD_BYTES, DOCUMENT_BYTES, CHECKSUM_BYTES = 12, 12, 4
NO_ID = -(1 << 63)
RECORD_TYPES = "file string, offset long, size long, doc_id long, n_tokens long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A payload between its length and its checksum."""
    length = len(payload).to_bytes(8, "little")
    return length + struct.pack(CHECKSUM, masked_checksum(length)) + payload + struct.pack(CHECKSUM, masked_checksum(payload))


def read_frame(data: memoryview, at: int) -> tuple[memoryview, int]:
    """The payload of the frame at ``at`` and the position after it; ValueError if a check fails."""
    if at + HEAD_BYTES > len(data):
        raise ValueError(f"record at {at} is cut off")
    length, head_sum = struct.unpack_from(HEAD, data, at)
    if head_sum != masked_checksum(data[at:at + 8]):
        raise ValueError(f"length of the record at {at} is damaged")
    start = at + HEAD_BYTES
    payload = data[start:start + length]
    if start + length + CHECKSUM_BYTES > len(data) or struct.unpack_from(CHECKSUM, data, start + length)[0] != masked_checksum(payload):
        raise ValueError(f"record at {at} is damaged or cut off")
    return payload, start + length + CHECKSUM_BYTES


def pack_document(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """A record's payload from little-endian 32-bit token ids."""
    return struct.pack(DOCUMENT, NO_ID if doc_id is None else doc_id, width) + narrowed(ids, width)


def unpack_document(payload: memoryview) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of a record's payload."""
    doc_id, width = struct.unpack_from(DOCUMENT, payload)
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload[DOCUMENT_BYTES:], f"<u{width}")


def write_token_records(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID,
                        file_bytes: int = FILE_BYTES, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize documents and write them in ascending id order to ``path``/records, their index to ``path``/index.

    The index has the columns of ``read_token_records`` without ids, and ``start``
    (see ``with_starts``).  ``end_id`` closes every document, so null and empty texts have one token.
    Null ids come first; rows that share an id are all written, next to each
    other.  Files hold about ``file_bytes``, a longer document fills one of its
    own.  An empty table gives an empty index.  Other columns are ignored.

    Texts are dealt by ranges of ids and tokenized where they arrive.  Spark's text
    writer stores every file as one row, so any file system that Spark reaches
    will do and lost tasks are written again.
    """
    vocabulary = tokenizer_path or default_tokenizer()
    end = end_id.to_bytes(4, "little")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of_worker(vocabulary)
        width = tokenizer.id_width(end_id)
        frames: list[bytes] = []
        size = 0
        for batch in batches:
            for doc, ids in zip(batch.column(0), tokenizer.encode_column(batch.column(1))):
                record = frame(pack_document(doc.as_py(), ids + end, width))
                if frames and size + len(record) > file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["content"])
                    frames, size = [], 0
                frames.append(record)
                size += len(record)
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["content"])

    in_order = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (in_order.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(f"{path}/records"))
    records = read_token_records(docs.sparkSession, path, keep_ids=False)
    with_starts(records).write.parquet(f"{path}/index")


def read_token_records(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """All records written to ``path``: ``file``, ``offset``, ``size``, ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit integers.  Every checksum is tested; a damaged
    file fails with the place of the damage.
    """
    fields = [("file", pa.string()), *[(name, pa.int64()) for name in ("offset", "size", "doc_id", "n_tokens")]]
    schema = pa.schema(fields + [("ids", pa.binary())] * keep_ids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                data, at = memoryview(content.as_buffer()), 0
                while at < len(data) - 1:
                    payload, after = read_frame(data, at)
                    doc_id, ids = unpack_document(payload)
                    row = (name.as_py(), at, after - at, doc_id, len(ids))
                    yield (*row, ids.astype("<u4").tobytes()) if keep_ids else row
                    at = after

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(rows(batches), schema)

    files = spark.read.format("binaryFile").load(f"{path}/records").select("path", "content")
    return files.mapInArrow(records, RECORD_TYPES + ", ids binary" * keep_ids)


def with_starts(records: DataFrame) -> DataFrame:
    """Add ``start``: the tokens of all records before each one, over all files in the order of their ids."""
    in_file = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file, so this order needs no more room than the list of files
    totals = records.groupBy("file").agg(F.sum("n_tokens").alias("_tokens"), F.min("doc_id").alias("_first"),
                                         F.max("doc_id").alias("_last"))
    earlier = Window.orderBy(F.col("_first").asc_nulls_first(), F.col("_last").asc_nulls_first(), "file") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("file", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before"))
    within = records.withColumn("_within", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    return within.join(before, "file").withColumn("start", F.col("_before") + F.col("_within")).drop("_before", "_within")
