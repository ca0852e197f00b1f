"""WARC archives: writing pages with revisit records, and a reader that salvages damaged files."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.tables import stored

VERSION, MEMBER, BREAK = b"WARC/1.", b"\x1f\x8b\x08", b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
# The text writer closes every row with a separator. An empty gzip member adds
# nothing to the archive's content.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def record(page_id, url, payload: bytes, digest: str, first, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the page ``first`` instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    lines = [
        "WARC/1.0", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", *([f"WARC-Target-URI: {' '.join(url.split())}"] if url else []), f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {SAME_PAYLOAD}"] if first is not None else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode("utf-8", "replace") + BREAK + block + BREAK


@dataclass
class Record:
    """A record that passed its checks, or a gap of ``length`` quarantined bytes with the reason in ``fault``."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_length: int = 0
    length: int = 0
    fault: str | None = None


def _plain(data: bytes, at: int, head: int) -> tuple[Record, int]:
    """The record at ``at``, whose headers end at ``head``, and where it ends; ValueError if a check fails."""
    if not data.startswith(VERSION, at) or head == len(data):
        raise ValueError("no version line or header end")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no content length")
    start, end = head + 4, head + 4 + int(size)
    if data[end:end + 4] != BREAK:
        raise ValueError("record does not end where its length says")
    block = data[start:end]
    http, _, payload = block.partition(BREAK) if "http" in headers.get("content-type", "") else (b"", b"", block)
    length = len(payload)
    if headers.get("warc-type") == "revisit":
        length = next((int(v) for k, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if k.lower() == b"content-length"), 0)
    elif headers.get("warc-payload-digest", "").startswith("sha256:"):
        if hashlib.sha256(payload).hexdigest() != headers["warc-payload-digest"][7:]:
            raise ValueError("payload digest differs")
    return Record(at, headers, payload, length, end + 4 - at), end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``at`` holds, where it ends, and its fault if it is damaged.

    Of a damaged member, all that can be unpacked before the fault is returned.
    """
    unpack, out, fed, step, fault = zlib.decompressobj(31), [], at, 1 << 16, None
    while step and not unpack.eof and fed < len(data):
        before = unpack.copy()
        try:
            out.append(unpack.decompress(data[fed:fed + step]))
            fed = min(len(data), fed + step)
        except zlib.error as problem:
            # An error takes the whole piece with it; smaller ones bring out the rest.
            unpack, step, fault = before, step // 2, f"gzip member: {problem}"
    if not unpack.eof:
        return b"".join(out), fed, fault or "gzip member is cut off"
    return b"".join(out), fed - len(unpack.unused_data), None


def _packed_length(data: bytes, at: int, size: int) -> int:
    """How many bytes of the gzip member at ``at`` hold its first ``size`` unpacked bytes."""
    unpack, fed = zlib.decompressobj(31), at
    while size:
        piece = data[fed:fed + (1 << 16)]
        size -= len(unpack.decompress(piece, size))
        fed += len(piece) - len(unpack.unconsumed_tail)
    return fed - at


def _records_at(data: bytes, at: int, head: int) -> tuple[list[Record], int, str | None]:
    """Records of the member or plain record at ``at``, where the last one ends, and what is wrong behind it."""
    if not data.startswith(MEMBER, at):
        try:
            one, end = _plain(data, at, head)
        except ValueError as problem:
            return [], at, str(problem)
        return [one], end, None
    content, end, fault = _member(data, at)
    found = list(salvage(content))
    if fault:
        if "incorrect" in fault and not any(r.fault for r in found):
            # The checksum tells of a damage that no record shows, so any header may be wrong.
            return [], at, fault
        while found and found[-1].fault:
            found.pop()
        # Short of the last byte, as the unpacker looks ahead and may meet the fault.
        end = at + _packed_length(data, at, found[-1].offset + found[-1].length - 1) if found else at
    for r in found:
        r.offset, r.length = at, end - at
    return found, end, fault


def salvage(data: bytes) -> Iterator[Record]:
    """All sound records of an archive, and a gap for each stretch of bytes that is not part of one.

    After a failed check the next gzip member or version line is searched and
    tried, until one is sound. A damaged gzip member still gives the records
    that pass their own checks, unless its checksum alone tells of the damage;
    the gap starts behind the last of them. Offsets
    and lengths count the file's own bytes; records of one member share its.
    """
    at, gap, fault = 0, None, ""
    places: dict[bytes, int] = {}

    def following(marker: bytes, start: int) -> int:
        """Where ``marker`` stands next; searched again only once its last place is passed."""
        if places.get(marker, -1) < start:
            place = data.find(marker, start)
            places[marker] = place if place >= 0 else len(data)
        return places[marker]

    while at < len(data):
        found, end, problem = _records_at(data, at, following(BREAK, at))
        if gap is not None and (found or not problem):
            yield Record(gap, length=at - gap, fault=fault)
            gap = None
        yield from found
        if problem:
            if gap is None:
                gap, fault = end, problem
            end = min(following(marker, max(end, at + 1)) for marker in (MEMBER, VERSION))
        at = end
    if gap is not None and gap < len(data):
        yield Record(gap, length=len(data) - gap, fault=fault)


def write_archives(pages: DataFrame, path: str, least_revisit: int = 100, date: str = "1970-01-01T00:00:00Z", chunk: int = 1 << 20) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) into gzipped WARC files, a member for each.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest ``page_id`` is a response and the others revisit it. NULL
    html is an empty payload. Rows that repeat the smallest ``page_id`` are all
    responses. A chunk of about ``chunk`` bytes is one row for
    the writer; a file holds 32.
    """
    text = F.coalesce("html", F.lit(""))
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", text.alias("html"), F.sha2(text, 256).alias("digest"))
    repeated = stored(
        own.where(F.octet_length("html") >= least_revisit).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    marked = own.join(repeated, "digest", "left").withColumn("first", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")))

    def archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            columns = [batch.column(n) for n in ("page_id", "url", "html", "digest", "first")]
            for row in zip(*columns):
                page, url, html, digest, first = (v.as_py() for v in row)
                held.append(gzip.compress(record(page, url, html.encode("utf-8", "replace"), digest, first, date), 5, mtime=0))
                size += len(held[-1])
                if size >= chunk:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["value"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["value"])

    (
        marked.select("page_id", "url", "html", "digest", "first").mapInArrow(archive, "value binary").select(F.col("value").cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("maxRecordsPerFile", 32).text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives (plain or gzipped) in a folder.

    ``file``, ``offset``, ``length``; for records ``record_type``, ``record_id``,
    ``target_uri``, ``refers_to``, ``payload_digest`` as written, ``payload``
    and ``payload_length`` (of a revisit, that of the page's full payload); for
    gaps only ``fault``.
    """
    text = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest"]
    names = ["warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to", "warc-payload-digest"]
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), *((t, pa.string()) for t in text),
                        ("payload", pa.binary()), ("payload_length", pa.int64()), ("fault", pa.string())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for r in salvage(data.as_py()):
                    whole = None if r.fault else (r.payload, r.payload_length)
                    rows.append((file, r.offset, r.length, *(r.headers.get(n) for n in names), *(whole or (None, None)), r.fault))
                    size += len(r.payload)
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("path", "content")
    kinds = {"offset": "long", "length": "long", "payload": "binary", "payload_length": "long"}
    return files.mapInArrow(read, ", ".join(f"{f.name} {kinds.get(f.name, 'string')}" for f in schema))
