"""Web archives (WARC) of pages, and a reader that salvages damaged ones.

Payloads that occur in several pages are stored once, as the response of the
largest page id; the other pages become revisit records. Every record is a gzip
member of its own. The reader checks each member and record; after a failed
check it looks for the next place where a valid record begins, and reports the
bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.storage import scratch_path
from paddock.sources.tables import read_table

#: Pages and bytes in one archive file at most: a file is read as one value.
FILE_RECORDS, FILE_BYTES = 2_000, 1 << 30
_FEED = 1 << 16
_BEGIN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_RECORD = "file string, offset long, length long, gap string, page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string"


def _pack(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _record(page_id, url: str | None, payload: bytes, first) -> bytes:
    """One gzip member: a response with its payload, or a revisit of page ``first``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = first is not None and first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]+', '', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return _pack("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url``, ``html`` as archives into the folder ``path``.

    A null html is an empty payload. Repeated rows of the page that holds a
    payload are all responses. Files have fewer pages where the largest page asks for it.
    """
    largest = pages.agg(F.max(F.octet_length(F.col("html").cast("string"))), F.max(F.octet_length(F.col("url").cast("string")))).first()
    records = max(1, min(FILE_RECORDS, FILE_BYTES // (1000 + sum(n or 0 for n in largest))))
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    firsts = pages.groupBy("digest").agg(F.max("page_id").alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500).to_pylist()
                members = [_record(r["page_id"], r["url"], r["payload"], r["first"]) for r in rows]
                # The last byte of a member is the top byte of its size: zero but for records over 16 MB.
                members = [m if m[-1] == 0 else m + _pack(b"") for m in members]
                yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in members], pa.binary())], names=["member"])

    members = pages.join(firsts.hint("merge"), "digest").select("page_id", "url", "payload", "first").mapInArrow(run, "member binary")
    # Text files hold any bytes; that last zero byte is written as the line's end.
    writer = members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0")
    writer.option("maxRecordsPerFile", records).text(path)


def _member(content: memoryview, at: int) -> tuple[bytes, int]:
    """The unpacked gzip member that begins at ``at``, and where it ends."""
    unpack, parts, fed = zlib.decompressobj(31), [], at
    while not unpack.eof:
        if fed >= len(content):
            raise ValueError("cut off")
        parts.append(unpack.decompress(content[fed : fed + _FEED]))
        fed = min(fed + _FEED, len(content))
    return b"".join(parts), fed - len(unpack.unused_data)


def _parse(data: bytes | memoryview, at: int) -> tuple[dict, int]:
    """The record that begins at ``at`` and where it ends; ValueError if any check fails."""
    size = _FEED
    head = bytes(data[at : at + size])
    if not re.match(rb"WARC/1\.[01]\r\n", head):
        raise ValueError("no record")
    while (end := head.find(b"\r\n\r\n")) < 0:  # a long address
        if at + size >= len(data):
            raise ValueError("no record")
        size *= 4
        head = bytes(data[at : at + size])
    fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", head[:end].decode("utf-8", "replace")))
    if not fields.get("Content-Length", "").isdigit():
        raise ValueError("no length")
    begin = at + end + 4
    stop = begin + int(fields["Content-Length"])
    if bytes(data[stop : stop + 4]) != b"\r\n\r\n":
        raise ValueError("wrong length")
    http, _, payload = bytes(data[begin:stop]).partition(b"\r\n\r\n")
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    kind = fields.get("WARC-Type", "")
    if kind == "response" and digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError("wrong digest")
    size = re.search(rb"(?i)content-length:[ \t]*(\d+)", http)
    page = lambda name: fields[name].removeprefix("<urn:page:").rstrip(">") or None if name in fields else None
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "payload_bytes": int(size[1]) if size and kind == "revisit" else len(payload),
        "payload_digest": digest or None,
        "refers_to": page("WARC-Refers-To"),
    }, stop + 4


def salvage(content: bytes) -> Iterator[dict]:
    """Records of one archive, packed or plain, and a row with ``gap`` for each stretch of lost bytes."""
    view, at, gap, why = memoryview(content), 0, None, ""
    while at < len(view):
        try:
            if view[at : at + 2] == b"\x1f\x8b":
                data, end = _member(view, at)
                records, inner = [], 0
                while inner < len(data):
                    record, inner = _parse(data, inner)
                    records.append(record)
            else:
                record, end = _parse(view, at)
                records = [record]
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, why = at, str(error)
            following = _BEGIN.search(content, at + 1)
            at = following.start() if following else len(view)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "gap": why}
            gap = None
        for record in records:
            yield record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(view) - gap, "gap": why}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder; rows with ``gap`` report quarantined bytes and the failed check."""
    names = [c.split()[0] for c in _RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("offset", "length", "payload_bytes") else pa.string()) for n in names])
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows = [{"file": file.as_py()} | r for r in salvage(content.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table and list what the archives hold."""
    pages, path = read_table(spark, root, "pages"), scratch_path(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).where("gap is null").select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
