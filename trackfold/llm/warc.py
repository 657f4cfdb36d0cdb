"""Archive crawled pages as WARC files, and read such files record by record.

Every record is a gzip member of its own.  The reader goes through a file in
order with one decompressor at a time: it parses a record's header, takes as
many bytes as the header announces and checks them against the digests there, if any.
It also reads the archives of public crawls: their information, request and
metadata records, SHA-1 digests and identifiers of other kinds.
Files are written to and read from any file system that Arrow knows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.storage import read, written
from trackfold.plans.storage import scratch_path

#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100
#: Compressed bytes after which a task begins another archive, and bytes read at a time.
ARCHIVE_BYTES, BLOCK_BYTES = 1 << 30, 1 << 20


@dataclass
class Record:
    """One record: its named fields, the HTTP header inside its block, and the payload (None for a revisit).

    Without an HTTP header the payload is the whole block.
    """

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes | None


def _header(first: str, fields: dict[str, str | int | None]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def _fields(header: bytes) -> dict[str, str]:
    """Named fields below the first line, by lower-case name; a line that begins with white space goes on with the one before."""
    lines = header.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _check(content: bytes, digest: str | None, what: str) -> None:
    """Compare content with a digest such as ``sha1:...``, in hexadecimal or base 32; others than SHA and MD5 are not checked."""
    name, _, value = (digest or "").partition(":")
    name = name.strip().lower().replace("-", "")
    if name in ("md5", "sha1", "sha256", "sha384", "sha512"):
        own = hashlib.new(name, content)
        spelt = (own.hexdigest(), base64.b32encode(own.digest()).decode().rstrip("=").lower())
        if value.strip().rstrip("=").lower() not in spelt:
            raise ValueError(f"damaged {what}")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    """The page that a record's identifier names, if it is one of ``record_id``."""
    number = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdecimal() else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A gzip member with the page's response, or with a revisit of ``refers_to`` that leaves the payload out."""
    revisit = refers_to is not None
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(wbits=31)
    return packer.compress(_header("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """The content of a file's gzip members, one after another, without ever holding the file."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._packed, self._plain, self._ended = stream, b"", bytearray(), True

    def begin(self) -> bool:
        """Go to the next member, if there is one."""
        self._packed = self._packed or self._stream.read(BLOCK_BYTES)
        self._unpack, self._plain, self._ended = zlib.decompressobj(wbits=31), bytearray(), False
        return bool(self._packed)

    def _more(self) -> None:
        if self._ended:
            raise ValueError("a record is shorter than announced")
        self._packed = self._packed or self._stream.read(BLOCK_BYTES)
        if not self._packed:
            raise ValueError("the archive ends within a record")
        self._plain += self._unpack.decompress(self._packed, BLOCK_BYTES)
        self._packed = self._unpack.unused_data if self._unpack.eof else self._unpack.unconsumed_tail
        self._ended = self._unpack.eof

    def take(self, size: int) -> bytes:
        while len(self._plain) < size:
            self._more()
        taken = bytes(self._plain[:size])
        del self._plain[:size]
        return taken

    def take_header(self) -> bytes:
        seen = 0
        while (end := self._plain.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self._plain)
            self._more()
        return self.take(end + 4)

    def finish(self) -> None:
        if self.take(4) != b"\r\n\r\n" or self._plain:
            raise ValueError("a record is longer than announced")
        while not self._ended:
            self._more()


def records(stream: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order; a damaged one raises ValueError."""
    members = _Members(stream)
    while members.begin():
        fields = _fields(members.take_header())
        block = members.take(int(fields["content-length"]))
        members.finish()
        name = fields.get("warc-record-id", "a record without identifier")
        _check(block, fields.get("warc-block-digest"), f"block in {name}")
        http, payload = {}, block
        if fields.get("content-type", "").lower().startswith("application/http"):
            header, _, payload = block.partition(b"\r\n\r\n")
            http = _fields(header)
        if fields.get("warc-type") == "revisit":
            payload = None
        else:
            _check(payload, fields.get("warc-payload-digest"), f"payload in {name}")
        yield Record(fields, http, payload)


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, path = uri.partition(":")
    return fs.FileSystem.from_uri(f"file://{path if colon else uri}" if scheme == "file" and not path.startswith("//") else uri)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns the written files (``file``, ``n_records``).

    Of pages with the same payload of 100 bytes or more, the one with the
    smallest ``page_id`` is written as a response, the others as revisits of
    it.  A null ``html`` is an empty payload.  Repeated rows are written again
    each.  A task that is run again writes files of new names, and the result
    names only those of the run that counted.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = hashed.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    firsts = written(shared.where("n > 1").select("digest", "first_id"), "shared-payloads")
    linked = hashed.join(firsts, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        done, out, size = [], None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    done.append([f"{uuid.uuid4().hex}.warc.gz", 0])
                    out, size = system.open_output_stream(f"{path}/{done[-1][0]}", compression=None), 0
                member = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"])
                out.write(member)
                size += len(member)
                done[-1][1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done]), pa.array([n for _, n in done], pa.int64())], ["file", "n_records"])

    return written(linked.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "file string, n_records bigint"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """What the archives named in ``files`` (``file``) hold of each page: one row for each response and revisit.

    ``page_id`` and ``refers_to`` are null in archives that other programs
    wrote.  The digest of a response is computed if the archive has none in
    SHA-256; that of a revisit is the announced one.  ``payload_bytes`` is null
    for a revisit that does not tell.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                system, path = _file_system(file)
                rows = []
                with system.open_input_stream(path, compression=None) as stream:
                    for r in records(stream):
                        if r.fields.get("warc-type") not in ("response", "revisit"):
                            continue
                        size = r.http.get("content-length", "") if r.payload is None else len(r.payload)
                        digest = r.fields.get("warc-payload-digest") or ""
                        if r.payload is not None and not digest.startswith("sha256:"):
                            digest = hashlib.sha256(r.payload).hexdigest()
                        rows.append({
                            "page_id": page_of(r.fields.get("warc-record-id")),
                            "payload_bytes": int(size) if str(size).isdecimal() else None,
                            "payload_digest": digest.removeprefix("sha256:") or None,
                            "record_type": r.fields["warc-type"],
                            "refers_to": page_of(r.fields.get("warc-refers-to")),
                            "url": r.fields.get("warc-target-uri"),
                        })
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RESULT)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, RESULT)

    text = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string"
    return files.select("file").repartition(max(1, files.count())).mapInArrow(scan, text)


RESULT = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
])


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all crawled pages and read the archives back."""
    return read_archives(write_archives(read(spark, base_dir, "pages"), scratch_path(spark, "warc")))
