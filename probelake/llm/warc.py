"""Web archives: gzipped WARC files written by tasks and read in byte ranges.

Every record is a gzip member of its own.  A reading task gets a range of bytes,
looks for the gzip magic in it, takes a hit for a record only if it decodes to a
WARC header, and owns the records that begin in its range, wherever they end.  One
large archive is thus read by many tasks without an index.  Payloads that are
archives themselves would hold such headers, too; store those uncompressed members
elsewhere.

Files are opened through Arrow's file systems, which know local paths, HDFS, S3 and
Google storage by the path's scheme.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.config import new_run_folder
from probelake.llm.text import map_rows, settled

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"

# Bytes of an archive that one task scans, and that it reads at a time.
RANGE_BYTES = 64 << 20
READ_BYTES = 1 << 20

# Shorter payloads are stored again rather than referred to.
LEAST_REFERRED = 100

RECORD = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system of a path; it knows S3 by one of the names that Spark uses."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        # Control characters would break the header.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition and return ``path`` and ``bytes`` of each.

    ``pages`` has ``record_id``, ``url``, ``payload`` (binary), ``digest`` and
    ``refers_to``.  A task writes under a name of its own and moves the finished file
    to the partition's name, so a repeated task replaces its file as a whole.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, base = opened(folder)
        store.create_dir(base, recursive=True)
        name = f"{base}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        trial = f"{base}/_{uuid.uuid4().hex}"
        size = 0
        with store.open_output_stream(trial, compression=None) as out:
            for batch in batches:
                for values in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "digest", "refers_to"))):
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = pack.compress(record(*(v.as_py() for v in values), date)) + pack.flush()
                    out.write(member)
                    size += len(member)
        store.move(trial, name)
        yield folder.rstrip("/") + name[len(base):], size

    return settled(map_rows(pages, rows, "path string, bytes long"))


class Archive:
    """An open archive, read forward through a window of bytes."""

    def __init__(self, path: str):
        store, name = opened(path)
        self.file = store.open_input_file(name)
        self.size = self.file.size()
        self.start, self.data = 0, b""

    def at(self, position: int) -> memoryview:
        """Bytes from a position on: at least three, unless the file ends."""
        offset = position - self.start
        if not 0 <= offset <= len(self.data) - len(MAGIC):
            self.file.seek(position)
            self.start, self.data, offset = position, self.file.read(READ_BYTES), 0
        return memoryview(self.data)[offset:]

    def magic(self, position: int, end: int) -> int:
        """Next gzip magic that begins before ``end``, or -1."""
        while position < min(end, self.size - len(MAGIC)):
            data = bytes(self.at(position))
            hit = data.find(MAGIC)
            if hit >= 0:
                return position + hit if position + hit < end else -1
            position += max(len(data) - len(MAGIC) + 1, 1)
        return -1

    def member(self, position: int) -> tuple[bytes, int] | None:
        """Content and end of the gzip member at a position if it is a whole WARC record."""
        unpack, parts, checked = zlib.decompressobj(31), [], False
        while not unpack.eof:
            data = self.at(position) if position < self.size else b""
            if not len(data):
                return None
            try:
                parts.append(unpack.decompress(data))
            except zlib.error:
                return None
            position += len(data) - len(unpack.unused_data)
            if not checked and sum(map(len, parts)) >= 5:
                parts, checked = [b"".join(parts)], True
                if not parts[0].startswith(b"WARC/"):
                    return None
        return (b"".join(parts), position) if checked else None


def parsed(content: bytes) -> tuple:
    """The fields of a record, in the order of RECORD."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return (fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], fields.get("WARC-Target-URI"),
            fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
            int(length[1]) if revisit and length else len(payload), digest, None if revisit else payload)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives that ``files`` lists by ``path`` and ``bytes``.

    Columns: ``record_id, record_type, url, refers_to, payload_bytes, payload_digest,
    payload``.  A revisit has no payload; its length and digest are those of the
    payload it refers to.  Bytes that are no record are passed over.
    """
    ranges = files.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                archive, end = Archive(path), start + range_bytes
                position = archive.magic(start, end)
                while position >= 0:
                    found = archive.member(position)
                    if found:
                        yield parsed(found[0])
                    position = archive.magic(found[1] if found else position + 1, end)

    return map_rows(ranges.repartition("path", "start"), rows, RECORD, 200)


def pages_to_archive(pages: DataFrame) -> DataFrame:
    """Records to write for ``page_id``, ``url`` and ``html``: equal payloads once.

    Of equal payloads of at least 100 bytes the page with the smallest id is stored and
    the others refer to it.  A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long = pages.where(F.octet_length("payload") >= LEAST_REFERRED).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = long.join(first, "digest").where("page_id != first").select("page_id", "first").distinct()
    urn = F.lit("urn:page:")
    return pages.join(again, "page_id", "left").select(
        F.concat(urn, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), "url", "payload", "digest",
        F.concat(urn, F.col("first").cast("string")).alias("refers_to"))


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive the pages below the shared working folder and list what the archives hold."""
    files = write_archives(pages_to_archive(pages), new_run_folder(spark, "archives"))

    def number(urn: str) -> F.Column:
        return F.nullif(F.substring_index(urn, ":", -1), F.lit("")).cast("long")

    return read_archives(files).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                       number("refers_to").alias("refers_to"))
