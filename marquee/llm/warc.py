"""Web archives in WARC format: written with an index, read back by coalesced byte ranges.

Each task writes archives of gzip members, one per record, and notes offset,
length, URL and digest of each. That index alone says what the archives hold:
files of failed attempts are in the folder but not in the index. Reading starts
from the index, sorts the wanted records by place, and joins near ranges into
one read. The folder may be any URI that ``pyarrow.fs`` opens on all executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import checkpointed

INDEX = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("digest", pa.string())])
RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
INDEX_DDL = "page_id long, url string, file string, offset long, length long, digest string"
RECORD_DDL = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
ARCHIVE_BYTES = 1 << 30
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# URL characters that stay as they are in a header.
URL_SAFE = ":/?#[]@!$&'()*+,;=%~"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI; ``s3a`` is Hadoop's name for ``s3``."""
    return fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, captured: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, whose length names the full payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {captured}"]
    head += [f"WARC-Target-URI: {quote(url, safe=URL_SAFE)}"] if url else []
    head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if revisit else []
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from one WARC record; the payload of a response is checked."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, number = fields["WARC-Payload-Digest"].removeprefix("sha1:"), lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    if fields["WARC-Type"] == "response" and (len(payload) != size or sha1_base32(payload) != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload if fields["WARC-Type"] == "response" else None}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, captured: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the stored index.

    Of equal payloads, the one with the smallest ``page_id`` is a response and
    the others revisit it; rows that repeat that id are responses too. Null
    html is an empty payload, and a null URL leaves its header out.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.unhex(F.sha2(html, 256)).alias("content"))
    # Stored first ids let the join see plain shuffles on both sides, which Spark splits where one payload is hot.
    firsts = checkpointed(pages.groupBy("content").agg(F.min("page_id").alias("first_id")))
    known = pages.join(firsts, "content").select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or offset > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = html.encode()
                digest = sha1_base32(payload)
                member = gzip.compress(record_bytes(page_id, url, payload, digest, refers_to, captured), 6, mtime=0)
                out.write(member)
                rows.append((page_id, url, name, offset, len(member), digest))
                offset += len(member)
            yield pa.RecordBatch.from_pylist([dict(zip(INDEX.names, r, strict=True)) for r in rows], INDEX)
        if out:
            out.close()

    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    return checkpointed(known.mapInArrow(write, INDEX_DDL))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all or some rows of it) names: the fields of ``RECORD``."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        """Records of a file whose gaps are small, as one range to read."""
        name, run = "", []
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if run and (file != name or offset - sum(run[-1]) > GAP_BYTES or offset + length - run[0][0] > READ_BYTES):
                    yield name, run
                    run = []
                name = file
                run.append((offset, length))
        if run:
            yield name, run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, source = "", None
        for file, run in ranges(batches):
            if file != name:
                name, source = file, store.open_input_file(f"{path}/{file}")
            start = run[0][0]
            data = source.read_at(sum(run[-1]) - start, start)
            members = (data[offset - start : offset - start + length] for offset, length in run)
            yield pa.RecordBatch.from_pylist([parse_record(gzip.decompress(m)) for m in members], RECORD)

    wanted = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(read, RECORD_DDL)
