"""Web archives: write pages as gzipped WARC records and read them in parallel.

Every record is a gzip member of its own, so an archive can be read from any
record on.  A reading task takes a range of bytes, looks for the first member
that starts in it, and reads every record that starts in its range, the last
one to its end even if that lies beyond.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read, stored
from eventlens.session import job_folder

#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: Bytes of an archive that one task reads.
RANGE_BYTES = 64 << 20

MAGIC = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
FILES = "file string, bytes long, records long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload string")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, local or in a store."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its page but no payload."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda page_id: f"<urn:x-page:{'' if page_id is None else page_id}>"
    head = {
        "WARC-Type": "revisit" if page["revisit"] else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
    }
    if page["url"] is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if page["revisit"]:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = name(page["keeper"])
    block = http if page["revisit"] else http + payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + END


def member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def archive_writer(folder: str, date: str) -> Callable:
    """A function for mapInArrow: writes its rows to one new file and names it.

    A repeated attempt writes another file; only files that a finished task has
    named are ever read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in range(len(batch)):
                    data = member(record(batch.slice(row, 1).to_pylist()[0], date))
                    out.write(data)
                    size, count = size + len(data), count + 1
        if count:
            yield pa.RecordBatch.from_pylist([{"file": name, "bytes": size, "records": count}])
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files; returns (file, bytes, records).

    Of pages with equal payloads of ``REVISIT_BYTES`` or more the largest
    page_id is stored in full and the others refer to it.  A null html is an
    empty payload.  Rows without an id, and rows that repeat the stored page's
    id, are stored in full.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"),
                          (F.octet_length(html) >= REVISIT_BYTES).alias("large"))
    repeated = stored(hashed.where("large").groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("pages")).where("pages > 1")
        .select("digest", F.lit(True).alias("large"), "keeper"), "warc-repeats")
    revisit = F.coalesce(F.col("keeper") != F.col("page_id"), F.lit(False))
    rows = hashed.join(repeated, ["digest", "large"], "left").select(
        "page_id", "url", "html", "digest", "keeper", revisit.alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(archive_writer(folder, date), FILES), "warc-files")


def unpack(file: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and where it ends; None if there is none."""
    file.seek(at)
    unpacker, parts, taken = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        data = file.read(1 << 14)
        if not data:
            return None
        taken += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if len(parts) == 1 and not b"WARC/1.".startswith(parts[0][:7]):
            return None
    return b"".join(parts), at + taken - len(unpacker.unused_data)


def first_member(file: io.BufferedReader, start: int, end: int) -> int | None:
    """Where the first record from ``start`` on begins, if before ``end``.

    The magic bytes also occur inside compressed data.  A find counts when it
    unpacks to a whole record and another member or the file's end follows.
    """
    at = start
    while at < end:
        file.seek(at)
        data = file.read(min(1 << 20, end - at + len(MAGIC) - 1))
        found = data.find(MAGIC)
        if found < 0:
            at += max(1, len(data) - len(MAGIC) + 1)
            continue
        at += found
        if at < end and (whole := unpack(file, at)):
            file.seek(whole[1])
            if file.read(len(MAGIC)) in (MAGIC, b""):
                return at
        at += 1
    return None


def headers(block: bytes) -> dict[str, str]:
    """The fields after the first line."""
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def parse(data: bytes) -> dict:
    """A record as a row; the payload must agree with its digest."""
    head, _, rest = data.partition(END)
    fields = headers(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(END)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    number = lambda name: int(name[len("<urn:x-page:"):-1]) if name and name != "<urn:x-page:>" else None
    url = fields.get("WARC-Target-URI")
    return {"page_id": number(fields["WARC-Record-ID"]), "payload_digest": digest,
            "url": url and re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
            "payload_bytes": int(headers(http)["Content-Length"]), "record_type": fields["WARC-Type"],
            "refers_to": number(fields.get("WARC-Refers-To")), "payload": None if revisit else payload.decode()}


def range_reader(folder: str, payloads: bool) -> Callable:
    """A function for mapInArrow: the records that start in (file, start, stop)."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(store.open_input_file(f"{path}/{part['file']}"), 1 << 20) as file:
                at, rows, size = first_member(file, part["start"], part["stop"]), [], 0
                while at is not None and at < part["stop"]:
                    whole = unpack(file, at)
                    if whole is None:
                        raise ValueError(f"damaged record at byte {at} of {part['file']}")
                    row = parse(whole[0])
                    rows.append(row if payloads else row | {"payload": None})
                    at, size = whole[1], size + len(whole[0])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                    file.seek(at)
                    if not file.read(1):
                        break
                yield pa.RecordBatch.from_pylist(rows, schema)
    return scan


def read_archives(files: DataFrame, folder: str, payloads: bool = True,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``files`` (file, bytes) under ``folder``, one row each.

    Returns page_id, url, payload_bytes, payload_digest (hex SHA-1), record_type,
    refers_to and payload (null for revisits, or without ``payloads``).
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.where("bytes > 0").select("file", "bytes", start.alias("start")).select(
        "file", "start", F.least("bytes", F.col("start") + range_bytes).alias("stop"))
    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / range_bytes))).first()[0]
    return ranges.repartition(max(1, int(tasks or 0))).mapInArrow(range_reader(folder, payloads), RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and read the archives back: what each record says of its page."""
    folder = job_folder(spark, "warc")
    files = write_archives(read(spark, tables, "pages", "page_id", "url", "html"), folder)
    return read_archives(files, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
