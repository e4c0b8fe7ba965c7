"""Web archives (WARC): writing pages, and making whole-file gzip archives seekable.

Many tools compress an archive as one gzip stream, which can only be read from
its start.  ``normalise`` inflates each such file once, as a stream, writes every
record as a gzip member of its own, and adds an index of where each member lies.
So a single record can be read later without the rest.

The result folder holds ``file=<part>-<number>.warc.gz`` and, beside each,
``file=<part>-<number>.index.gz`` with a line ``offset length record-id`` per
record.  All files are valid gzip; each ends with an empty member.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.binary_files import read_binary, write_binary

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(33, 127)))
# An archive file is closed once its members have so many bytes.
FILE_BYTES = 16 << 20
STEP_BYTES = 1 << 15


def _member(content: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


EMPTY_MEMBER = _member(b"")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A response record with the payload, or a revisit record that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
              "WARC-Target-URI": quote(url or "about:blank", safe=PRINTABLE), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + body + b"\r\n\r\n"


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields with names in lower case, and the block."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[:int(fields["content-length"])]


def write_whole_file_archives(pages: DataFrame, path: str, revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as WARC files that are one gzip stream each.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with
    the smallest id is a response and the others revisit it.  A NULL page text is
    an empty payload.  Rows that repeat the smallest id are all responses; a NULL
    id comes after all others.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= revisit_from).select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = (digests.join(first, "digest").where("first < page_id OR page_id IS NULL AND first IS NOT NULL")
                .select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "first").distinct())
    marked = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("revisit_id"))
                        & (F.sha1(F.encode("html", "UTF-8")) == F.col("revisit_digest")), "left")

    def run(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "first")), strict=True)
            # The writer ends each record with the line feed that is cut off here.
            records = [record(k, url, html.encode(), first, first is not None, date)[:-1] for k, url, html, first in rows]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["content"])

    write_binary(marked.select("page_id", "url", "html", "first").mapInArrow(run, "content binary"), path, compression="gzip")


def _records(pieces):
    """Whole records, each with its closing line feeds, from pieces of one inflated archive."""
    held = bytearray()
    need = 0
    for piece in pieces:
        held += piece
        while held and len(held) >= need:
            head = held.find(b"\r\n\r\n")
            if head < 0:
                break
            fields = bytes(held[:head]).lower().split(b"\r\ncontent-length:", 1)
            need = head + 8 + int(fields[1].split(b"\r\n")[0])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def normalise(spark: SparkSession, source: str, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the archives in ``source``, one gzip stream each, as archives of one member per record.

    A task reads a file from start to end and holds one record and one output
    file of about ``file_bytes`` at a time.
    """
    # Spark inflates a gzip file as one stream; cut at line feeds, the lines give back every byte.
    lines = (spark.read.option("lineSep", "\n").text(source)
             .select(F.col("_metadata.file_path").alias("source"), F.col("value").cast("binary").alias("line")))

    def run(batches):
        part, number, members, index, size = TaskContext.get().partitionId(), 0, [], [], 0

        def closed():
            name = f"{part:05d}-{number:05d}"
            yield pa.RecordBatch.from_pydict({"file": [f"{name}.warc.gz", f"{name}.index.gz"],
                                              "content": [b"".join(members), _member("".join(index).encode())]})

        for content in _each_file(batches):
            for whole in _records(content):
                member = _member(whole)
                index.append(f"{size} {len(member)} {parse_record(whole)[0].get('warc-record-id', '-')}\n")
                members.append(member)
                size += len(member)
                if size >= file_bytes:
                    yield from closed()
                    members, index, size, number = [], [], 0, number + 1
        if members:
            yield from closed()

    write_binary(lines.mapInArrow(run, "file string, content binary"), path, end=EMPTY_MEMBER, folder="file")


def _each_file(batches):
    """For each source file in turn, an iterator over pieces of its content."""
    runs = ((name, piece) for batch in batches for name, piece in _runs(batch))
    ahead = next(runs, None)
    while ahead:
        name = ahead[0]

        def pieces(name=name):
            nonlocal ahead
            while ahead and ahead[0] == name:
                yield ahead[1]
                ahead = next(runs, None)

        yield pieces()


def _runs(batch: pa.RecordBatch):
    names, lines, start = batch.column("source").to_pylist(), batch.column("line").to_pylist(), 0
    for end in range(1, len(names) + 1):
        if end == len(names) or names[end] != names[start]:
            yield names[start], b"\n".join(lines[start:end]) + b"\n"
            start = end


def members(content: bytes):
    """``(offset, length, inflated)`` of every gzip member that is not empty."""
    start = 0
    while start < len(content):
        inflater, at, found = zlib.decompressobj(31), start, []
        while not inflater.eof:
            if at >= len(content):
                raise ValueError("the file ends within a member")
            found.append(inflater.decompress(content[at:at + STEP_BYTES]))
            at += STEP_BYTES
        end = min(at, len(content)) - len(inflater.unused_data)
        if any(found):
            yield start, end - start, b"".join(found)
        start = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """What the records of normalised archives say, one row each.

    ``page_id, url, payload_bytes, payload_digest, record_type, refers_to`` and
    ``html``, which is NULL for revisits.  Raises ValueError if a payload does not
    have the digest in its header.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]

    def row(content):
        fields, block = parse_record(content)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
        if kind == "response" and payload_digest(payload) != digest:
            raise ValueError(f"{fields['warc-record-id']} has a wrong payload")
        page, refers_to = (int(v) if (v := fields.get(k, "").removeprefix("<urn:x-page:")[:-1]) else None
                           for k in ("warc-record-id", "warc-refers-to"))
        length = int(http.lower().split(b"content-length: ")[1].split(b"\r\n")[0])
        return page, fields["warc-target-uri"], length, digest, kind, refers_to, payload.decode() if kind == "response" else None

    def run(batches):
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for content in batch.column("content"):
                if rows := [row(inflated) for _, _, inflated in members(content.as_py())]:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return read_binary(spark, path).where("path LIKE '%.warc.gz/%'").select("content").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
