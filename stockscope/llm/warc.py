"""Web archives (WARC) of pages: writing with revisit records, and a reader that salvages damaged files.

Every record is a gzip member of its own.  The reader checks each record's
length and digest; after a failure it looks for the next valid member or version
line, goes on from there and reports the bytes it had to leave out.
"""

from __future__ import annotations

import hashlib
import re
import urllib.parse
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.llm.batches import row_batches
from stockscope.llm.skew import join_group_values

VERSION = b"WARC/1.1"
ARCHIVE_BYTES = 32 << 20
MIN_REVISIT_BYTES = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
FEED_BYTES = 1 << 16
ROW_TYPES = ("archive string, position long, record_type string, page_id long, url string, refers_to long, "
             "payload_digest string, payload_bytes long, payload binary, gap_bytes long, reason string")


class Record(NamedTuple):
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    size: int
    reason: str


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit has no payload but keeps the payload's digest and length."""
    block = b"" if refers_to is not None else HTTP_HEAD % len(payload) + payload
    target = urllib.parse.quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("WARC-Payload-Length", len(payload)), ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes, at: int) -> tuple[Record, int]:
    """The plain record at ``at`` and the position after it; ValueError if a check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or head_end < 0:
        raise ValueError("no record header")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    start = head_end + 4
    end = start + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[start:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:] != hashlib.sha256(block).hexdigest():
        raise ValueError("block digest differs")
    return Record(fields, block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block), end + 4


def read_member(data: bytes, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at ``at`` and the position after it; ValueError if it is damaged."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut off")
        try:
            parts.append(member.decompress(data[at:at + FEED_BYTES]))
        except zlib.error as error:
            raise ValueError("gzip member is damaged") from error
        at = min(len(data), at + FEED_BYTES)
    return b"".join(parts), at - len(member.unused_data)


def salvage(data: bytes) -> Iterator[tuple[int, Record | Gap]]:
    """Records of an archive with their positions, and the gaps between them that hold no valid record."""
    at, gap_at, reason = 0, -1, ""
    while at < len(data):
        found: list[Record] = []
        try:
            if data.startswith(b"\x1f\x8b", at):
                content, after = read_member(data, at)
                inner = 0
                while inner < len(content):
                    record, inner = read_record(content, inner)
                    found.append(record)
            else:
                record, after = read_record(data, at)
                found.append(record)
        except ValueError as error:
            if not found and gap_at < 0 and not data[at:].strip(b"\0"):
                return  # padding after the last record
            if gap_at < 0:
                gap_at, reason = at, str(error)
            following = RECORD_START.search(data, at + 1)
            after = following.start() if following else len(data)
            if found:  # the member's first records are sound
                yield from ((at, record) for record in found)
        else:
            if gap_at >= 0:
                yield gap_at, Gap(at - gap_at, reason)
                gap_at = -1
            yield from ((at, record) for record in found)
        at = after
    if gap_at >= 0:
        yield gap_at, Gap(len(data) - gap_at, reason)


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add payload digest, size and, for repeats of an earlier payload, the page they refer to.

    Of pages with equal payloads of at least ``min_bytes``, that with the
    smallest id is stored and the others refer to it.  Null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    groups = (known.filter(F.octet_length("html") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    return join_group_values(known, groups, ["digest"], F.col("page_id")).withColumn(
        "refers_to", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))).drop("first_id")


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzip archives of about ``archive_bytes`` into a new folder.

    Spark's text writer stores each archive as one row and one file, so any file
    system that Spark reaches will do and lost tasks are written again.  The
    writer ends a row with a zero byte, which gzip readers take as padding.
    An empty table gives a folder without archives.  Other columns are ignored.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: list[bytes] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(batch.num_columns))):
                page_id, url, html, digest, refers_to = (value.as_py() for value in row)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record_bytes(page_id, url, html.encode(), digest, refers_to, date))
                members += [member, packer.flush()]
                size += len(members[-2]) + len(members[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["archive"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["archive"])

    marked = mark_revisits(pages, min_bytes).select("page_id", "url", "html", "digest", "refers_to")
    (marked.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, and one row of type ``gap`` per damaged stretch.

    A gap row has the position, ``gap_bytes`` and ``reason``; the rows around it
    are the records that could be recovered.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ROW_TYPES.split(", "))])

    def page(uri: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
        return int(found[1]) if found else None

    def row(archive: str, at: int, item: Record | Gap) -> tuple:
        if isinstance(item, Gap):
            return (archive, at, "gap", *[None] * 6, item.size, item.reason)
        fields, payload = item
        revisit = fields.get("warc-type") == "revisit"
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
        size = int(fields.get("warc-payload-length", 0)) if revisit else len(payload)
        return (archive, at, fields.get("warc-type"), page(fields.get("warc-record-id")), fields.get("warc-target-uri"),
                page(fields.get("warc-refers-to")), digest, size, payload, None, None)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches((row(archive.as_py(), at, item) for batch in batches for archive, content in zip(*batch.columns)
                            for at, item in salvage(content.as_py())), schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, ROW_TYPES)
