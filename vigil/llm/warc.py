"""Web archives: write pages as WARC files, normalise their compression, read records back.

An archive compressed as one gzip stream can only be read from its start.
``normalise`` inflates such a stream once and writes every record as a gzip
member of its own, beside an index of where each member lies, so that readers
can fetch single records.

Files are written through pyarrow's file systems, under names that depend on
their content's place only, and moved into place when complete; a repeated task
replaces its own files. The folder must be one that all executors share.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.storage import stored

_ARCHIVE_BYTES = 64 << 20
_CHUNK = 1 << 18
_GZIP = 31  # zlib's window setting for gzip streams


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class _NewFile:
    """A file that gets its name once it is complete."""

    def __init__(self, path: str):
        self.system, self.path = _opened(path)
        self.system.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.draft = f"{self.path}.{uuid.uuid4().hex}"
        self.out, self.size = self.system.open_output_stream(self.draft), 0

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        self.out.close()
        self.system.move(self.draft, self.path)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record without a body that refers to the response with an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = "".join((url or "").split())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}


def records(source: BinaryIO) -> Iterator[bytes]:
    """Whole records of an archive, inflated in one pass whether it is one gzip stream or many."""
    inflate, held, needed = zlib.decompressobj(_GZIP), bytearray(), 0
    while chunk := source.read(_CHUNK):
        while chunk:
            held += inflate.decompress(chunk)
            chunk = inflate.unused_data if inflate.eof else b""
            if inflate.eof:
                inflate = zlib.decompressobj(_GZIP)
        while len(held) >= needed:
            if not needed:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                needed = end + 8 + int(_headers(bytes(held[:end]))["content-length"])
                continue
            yield bytes(held[:needed])
            del held[:needed]
            needed = 0
    if held:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page (page_id, url, html, digest, refers_to) into archives of one gzip stream each.

    An archive ends after about 64 MB of records. Returns the path and the
    number of records of each.
    """
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, out, size, n = TaskContext.get().partitionId(), 0, None, 0, 0

        def close() -> pa.RecordBatch:
            out.write(deflate.flush())
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                page, url, html, digest, refers_to = (x.as_py() for x in row)
                if out is None:
                    path = f"{folder}/whole-{run}/{part:06d}-{number:06d}.warc.gz"
                    out, deflate, size, n = _NewFile(path), zlib.compressobj(6, zlib.DEFLATED, _GZIP), 0, 0
                data = record(page, url, (html or "").encode(), digest, refers_to)
                out.write(deflate.compress(data))
                size, n = size + len(data), n + 1
                if size >= _ARCHIVE_BYTES:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    return pages.mapInArrow(write, "path string, records long")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in ``path`` with one gzip member a record, and an index file beside it.

    The index has a JSON line for each record: its id, type, offset and length.
    Returns path, index (the index file's path) and records.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, own = _opened(path)
                to = f"{folder}/members/{hashlib.sha1(path.encode()).hexdigest()}.warc.gz"
                out, index, n = _NewFile(to), _NewFile(f"{to}.idx"), 0
                with system.open_input_stream(own, compression=None) as source:
                    for data in records(source):
                        head = _headers(data[:data.index(b"\r\n\r\n")])
                        packed = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = packed.compress(data) + packed.flush()
                        index.write(json.dumps({"id": head["warc-record-id"], "type": head["warc-type"], "offset": out.size,
                                                "length": len(member)}).encode() + b"\n")
                        out.write(member)
                        n += 1
                out.close()
                index.close()
                yield pa.RecordBatch.from_pydict({"path": [to], "index": [f"{to}.idx"], "records": [n]})

    return archives.mapInArrow(rewrite, "path string, index string, records long")


def read_records(archives: DataFrame) -> DataFrame:
    """Read every record of normalised archives (path, index) by its place in the index.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and
    html, which is null for revisits. A payload that does not have its record's
    digest is an error.
    """
    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch.column("path").to_pylist(), batch.column("index").to_pylist()):
                system, own = _opened(path)
                with system.open_input_stream(_opened(index)[1], compression=None) as lines:
                    entries = [json.loads(x) for x in lines.read().splitlines()]
                with system.open_input_file(own) as source:
                    rows, size = [], 0
                    for entry in entries:
                        data = zlib.decompress(source.read_at(entry["length"], entry["offset"]), _GZIP)
                        head, _, rest = data.partition(b"\r\n\r\n")
                        http, _, rest = rest.partition(b"\r\n\r\n")
                        fields, digest = _headers(head), _headers(head)["warc-payload-digest"].removeprefix("sha1:")
                        payload = rest[:-4] if fields["warc-type"] == "response" else None
                        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: {fields['warc-record-id']} does not have its digest")
                        rows.append((number(fields["warc-record-id"]), int(_headers(http)["content-length"]), digest,
                                     fields["warc-type"], number(fields.get("warc-refers-to")),
                                     None if payload is None else payload.decode()))
                        size += len(data)
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return archives.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                     "refers_to long, html string")


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, least: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as normalised archives below ``folder``; returns path, index and records.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest page_id is stored and the others refer to it. A null html is empty.
    Rows without a page_id are stored and never referred to.
    """
    from vigil.operators.joins import broadcast_if_small

    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha1(payload).alias("digest"),
                           F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= least)
    repeated = stored(digests.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where(
        "n > 1 and kept is not null").select("digest", "kept"), folder, "repeated")
    marked = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html",
                          F.sha1(payload).alias("digest")).join(broadcast_if_small(repeated), "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("kept"), F.col("kept")))
    whole = stored(write_archives(marked, folder), folder, "whole_archives")
    n = max(1, min(whole.count(), 4096))
    return stored(normalise(whole.repartition(n), folder), folder, "archives")
