"""Web archives (WARC 1.1): written with revisit records for equal payloads, read as a stream.

Every record is a gzip member of its own. A reader task holds one record at a
time, however large the archive is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
CHUNK = 1 << 16
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("problem", pa.string()),
    ]
)
RECORD_SQL = (
    "page_id bigint, record_type string, url string, payload binary, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, problem string"
)


def _record_id(page_id: int | None) -> str:
    """A page id as a record id; all ones stand for null."""
    return f"<{uuid.UUID(int=(1 << 128) - 1 if page_id is None else page_id % (1 << 64)).urn}>"


def _page_id(record_id: str | None) -> int | None:
    if not record_id:
        return None
    n = uuid.UUID(record_id.strip("<>")).int
    return None if n >= 1 << 64 else n - (1 << 64) * (n >> 63)


def _headers(first: str, fields: dict) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    revisit = refers_to is not None
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Refers-To": _record_id(refers_to) if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_headers("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write one archive per partition of (``page_id``, ``url``, ``html``) below ``folder``; returns their number.

    Of records with equal payloads of ``MIN_REVISIT_BYTES`` or more, that with
    the largest page id is a response and the others revisit it. A null html is
    an empty payload. ``folder`` must be shared by all executors. A task writes
    under a name of its own and renames the file when it is complete, so a
    repeated task replaces what it wrote before.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
    copies = copies.agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    older = F.when(F.col("page_id") < F.col("newest"), F.col("newest"))
    rows = rows.join(copies, "digest", "left").select("page_id", "url", "payload", "digest", older.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        name = f"pages-{task.partitionId():06d}.warc.gz"
        unfinished = f"{root}/.{name}.{task.taskAttemptId()}"
        n = 0
        with files.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    out.write(_record(*(v.as_py() for v in row), date))
                    n += 1
        files.move(unfinished, f"{root}/{name}")
        yield pa.RecordBatch.from_pydict({"records": [n]})

    return rows.mapInArrow(write, "records bigint").count()


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator of unpacked chunks to be read to its end."""
    rest = b""

    def unpacked() -> Iterator[bytes]:
        nonlocal rest
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            rest = rest or stream.read(CHUNK)
            had = bool(rest)
            chunk = member.decompress(rest, CHUNK)
            rest = member.unused_data if member.eof else member.unconsumed_tail
            if chunk:
                yield chunk
            elif not had and not member.eof:
                raise EOFError("the archive ends inside a record")

    while rest := rest or stream.read(CHUNK):
        yield unpacked()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _parse(chunks: Iterator[bytes]) -> dict:
    """One record. Its length comes from the header, and its payload must match the digest."""
    data = bytearray()
    while (end := data.find(b"\r\n\r\n")) < 0:
        if (chunk := next(chunks, None)) is None:
            raise ValueError("a record has no end of header")
        data += chunk
    fields = _fields(bytes(data[:end]))
    size = int(fields["content-length"])
    del data[: end + 4]
    for chunk in chunks:
        data += chunk
    if len(data) != size + 4 or data[size:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its header")
    http, _, payload = bytes(data[:size]).partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    written = base64.b32decode(fields.get("warc-payload-digest", "").removeprefix("sha1:")).hex()
    matches = revisit or hashlib.sha1(payload).hexdigest() == written
    return {
        "page_id": _page_id(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
        "payload_digest": written,
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "problem": None if matches else "the payload does not match its digest",
    }


def read_records(stream) -> Iterator[dict]:
    """The records of an archive in order.

    In place of one that can't be read stands a row that says why. Where the
    compression is damaged, the next record can't be told, and the archive ends.
    """
    unread = lambda e: dict.fromkeys(RECORD.names) | {"problem": f"{type(e).__name__}: {e}"}
    try:
        for member in _members(stream):
            try:
                record = _parse(member)
            except (ValueError, KeyError) as e:
                record = unread(e)
                for _ in member:
                    pass
            yield record
    except (EOFError, zlib.error) as e:
        yield unread(e)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the ``*.warc.gz`` files of ``folder``.

    ``payload`` is null for revisits, whose size and digest are those of the
    full payload. ``problem`` is null for sound records. A file is read by one
    task as a stream.
    """
    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            files, name = _open(path)
            with files.open_input_stream(name, compression=None) as stream:
                for record in read_records(stream):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)

    return paths.mapInArrow(read, RECORD_SQL)
