"""Write web pages as WARC archives and read archives in parallel.

Every record is a gzip member of its own, so reading can start at any of them.  A reading task gets
a range of bytes, looks for the mark that starts a gzip member, accepts a place only if a WARC
header unpacks there, and reads every record that starts inside its range, to its end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.llm.common import file_system, part_name, stored, strings

MAGIC = b"\x1f\x8b\x08"
_RECORD = "<urn:page:{}>"
_READ = 1 << 20


def revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """(page_id, refers_to) of pages whose payload an archive needn't hold again.

    Of equal payloads of at least ``min_bytes`` bytes the largest page_id keeps its own.
    """
    payload = F.coalesce("html", F.lit(""))
    marks = stored(pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1(payload).alias("digest")), "payload-digests")
    kept = stored(marks.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    return marks.join(kept, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, uncompressed: an HTTP response, or for a revisit its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_RECORD.format(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_RECORD.format(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 1000, level: int = 5) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives' (path, size).

    A NULL html is an empty payload; a NULL url is replaced by the page_id.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root)
        name = f"{root}/{part_name('warc.gz')}"
        size = 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(
                        batch.column("page_id").to_pylist(), batch.column("url").to_pylist(), strings(batch.column("html")), batch.column("refers_to").to_pylist()):
                    size += out.write(gzip.compress(record(page_id, url, payload, refers_to, date), level, mtime=0))
        yield pa.RecordBatch.from_pydict({"path": [name], "size": [size]})

    rows = pages.select("page_id", "url", "html").join(stored(revisits(pages, min_bytes), "revisits"), "page_id", "left")
    return stored(rows.mapInArrow(write, "path string, size long"), "archives")


class _Source:
    """Bytes of a file from any place on, read in large steps."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.at, self.data = file, 0, b""

    def get(self, start: int, least: int = 1) -> bytes:
        """At least ``least`` bytes from ``start`` on unless the file ends before; up to about ``_READ``."""
        if not self.at <= start <= self.at + len(self.data) - least:
            self.file.seek(start)
            self.at, self.data = start, self.file.read(_READ)
        return self.data[start - self.at:]


def _unpack(source: _Source, start: int) -> tuple[bytes, int] | None:
    """The member that starts at ``start``, if a WARC record does, and where it ends."""
    packer, parts, at = zlib.decompressobj(31), [], start
    try:
        while not packer.eof:
            data = source.get(at)
            if not data:
                return None
            parts.append(packer.decompress(data))
            at += len(data) - len(packer.unused_data)
            if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    raw = b"".join(parts)
    return (raw, at) if raw.startswith(b"WARC/") else None


def records(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Records of an archive that start in the bytes from ``start`` to before ``end``."""
    source, at = _Source(file), start
    while at < end:
        data = source.get(at, len(MAGIC))
        if len(data) < len(MAGIC):
            return
        if not data.startswith(MAGIC):
            found = data.find(MAGIC)
            # A mark may lie across the end of what was read.
            at += found if found >= 0 else len(data) - len(MAGIC) + 1
            continue
        member = _unpack(source, at)
        if member is None:
            at += 1
        else:
            yield member[0]
            at = member[1]


def parse(raw: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of a record."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    kind = fields["WARC-Type"]
    if kind == "revisit":
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    else:
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, page("WARC-Refers-To"), size, digest, None if kind == "revisit" else payload


_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(archives: DataFrame, folder: str, split_bytes: int = 16 << 20) -> DataFrame:
    """The records of ``archives`` (path, size) in ``folder``, one row each.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest`` (SHA-1 in hex) and
    ``payload`` (NULL for a revisit, whose other fields describe the payload it refers to).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        for batch in batches:
            for path, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end"))):
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for raw in records(file, start, end):
                        rows.append(parse(raw))
                        size += len(raw)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)

    splits = archives.where("size > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start")) \
        .withColumn("end", F.col("start") + split_bytes)
    tasks = max(1, splits.count())
    dealt = splits.repartitionByRange(tasks, "path", "start")
    return dealt.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
