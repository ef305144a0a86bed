"""Web archives packaged as ZIP files: written in tasks, read by ranges without extraction.

A package holds ``archive/data.warc`` and ``indexes/index.cdxj`` as stored (uncompressed)
members. A reader parses the central directory, in its ZIP64 form where there is one, finds
the members, and then reads each record that the index names at its own offset. It needs a
function ``read(offset, size)`` alone, so it works on a file that can seek and on bytes.
Packages travel as rows (path, content), the form in which Spark's ``binaryFile`` source
reads files from any store.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import settle, table

WARC_MEMBER = "archive/data.warc"
INDEX_MEMBER = "indexes/index.cdxj"
PACKAGE_BYTES = 32 << 20
_RECORD_ID = "urn:page:"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC/1.1 response, or a revisit of page ``refers_to`` with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_RECORD_ID}{'' if page_id is None else page_id}>", "WARC-Date": _UNKNOWN_DATE}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))))
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>"}
    fields |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in fields.items()], "\r\n"]).encode() + block + b"\r\n\r\n"


def package(records: list[tuple[int | None, bytes]]) -> bytes:
    """A ZIP file of the given (page_id, record) pairs and their index."""
    out, at, lines = io.BytesIO(), 0, []
    for page_id, data in records:
        lines.append(json.dumps({"page": page_id, "offset": at, "length": len(data)}))
        at += len(data)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        for name, parts in ((WARC_MEMBER, [data for _, data in records]), (INDEX_MEMBER, ["\n".join(lines).encode()])):
            with file.open(name, "w", force_zip64=True) as member:
                for part in parts:
                    member.write(part)
    return out.getvalue()


@dataclass
class Member:
    """A stored member: where its bytes lie in the package."""

    offset: int
    size: int


def members(read: Callable[[int, int], bytes], size: int) -> dict[str, Member]:
    """Stored members by name, from the central directory of a ZIP file of ``size`` bytes."""
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        where = struct.unpack("<4xIQI", read(tail_at + end - 20, 20))[1]  # the ZIP64 locator stands right before
        count, length, start = struct.unpack("<QQQ", read(where, 56)[32:56])
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode("utf-8")
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:  # ZIP64 values stand in this order, each only where its field is full
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            local = read(header, 30)
            found[name] = Member(header + 30 + sum(struct.unpack_from("<HH", local, 26)), full)
        at += 46 + names + extras + comment
    return found


def parse_record(data: bytes) -> dict:
    """The columns of RECORD_SCHEMA from the bytes of one record. Digests of responses are computed, not copied."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(text) if (text := fields.get(name, "<>")[1 + len(_RECORD_ID):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    stated = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:])
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(stated["Content-Length"]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload), "payload": None if revisit else payload}


def records(read: Callable[[int, int], bytes], size: int) -> Iterator[dict]:
    """All records of a package, each read by its range."""
    found = members(read, size)
    archive, index = found[WARC_MEMBER], found[INDEX_MEMBER]
    for line in read(index.offset, index.size).splitlines():
        entry = json.loads(line)
        yield parse_record(read(archive.offset + entry["offset"], entry["length"]))


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def packed() -> pa.RecordBatch:
        content = package(waiting)
        return pa.RecordBatch.from_arrays([pa.array([f"{hashlib.sha1(content).hexdigest()}.wacz"]), pa.array([content])], ["path", "content"])

    for batch in batches:
        for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
            data = record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py())
            if waiting and size + len(data) > PACKAGE_BYTES:
                yield packed()
                waiting, size = [], 0
            waiting.append((page_id.as_py(), data))
            size += len(data)
    if waiting:
        yield packed()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column(0):
            data = memoryview(content.as_buffer())
            rows, size = [], 0
            for row in records(lambda at, n, data=data: bytes(data[at:at + n]), len(data)):
                rows.append(row)
                size += row["payload_bytes"]
                if size > PACKAGE_BYTES // 4:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def write_packages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Packages (path, content) with a record per row of ``pages`` (page_id, url, html; other columns are ignored).

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    page_id is a response and the others are revisits of it. A null html is an empty payload.
    Rows without page_id are responses, as are repeated rows of a first page. An empty table
    gives no package.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    first = settle(rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    return rows.join(first, "sha1", "left").select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(_write, "path string, content binary")


def read_packages(files: DataFrame) -> DataFrame:
    """The records in ``files`` (content), with the columns of RECORD_SCHEMA."""
    return files.select("content").mapInArrow(_read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to packages, and list the records read back from them."""
    files = settle(write_packages(table(spark, folder, "pages")))
    return read_packages(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
