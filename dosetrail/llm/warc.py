"""Write web pages as WARC archives and read archives back, damaged ones too.

Each record is a gzip member of its own, as crawlers write them. Spark's text writer lays the members
into files, parted by an empty member, so that archives go wherever Spark can write.

The reader checks every member and record. After a failed check it searches for the next place where
a member or a version line starts a sound record, goes on from there, and reports the bytes in
between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetrail.llm.arrays import slices
from dosetrail.plans.storage import materialize

#: A gzip member without content; readers pass over it.
_EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00" + bytes(8)
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "path string, start long, length long, problem string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_digest string, payload binary"
)


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 100) -> DataFrame:
    """``pages`` with payload (binary), payload_digest (SHA-256) and refers_to.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the smallest id is
    stored; the others refer to it. Elsewhere refers_to is null. A null payload is empty.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    full = pages.withColumns({"payload": payload, "payload_digest": F.sha2(payload, 256)})
    first = full.where(F.length("payload") >= min_bytes).groupBy("payload_digest").agg(
        F.min(id_col).alias("_first"), F.count("*").alias("_n")
    )
    first = first.where("_n > 1").drop("_n")
    refers = F.when((F.col("_first") != F.col(id_col)) & (F.length("payload") >= min_bytes), F.col("_first"))
    return full.join(first, "payload_digest", "left").withColumn("refers_to", refers).drop("_first")


def write_archives(
    pages: DataFrame, path: str, id_col: str, url_col: str, records_per_file: int = 4000, date: datetime | None = None
) -> None:
    """Write one record per row of ``with_revisits`` into the new folder ``path``.

    Record ids are ``<urn:page:ID>``. Rows whose id is null are left out, as nothing could name them.
    Line breaks in an URL are escaped; a page without URL is named by its record id.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"), "payload", "payload_digest",
        F.col("refers_to").cast("string").alias("refers_to"),
    )

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "payload"):
            packed = [_member(_record(stamp=stamp, **row)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["member"])

    (
        rows.mapInArrow(members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", _EMPTY_MEMBER.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, and the gaps between them, in the columns of RECORD_SCHEMA.

    start and length are bytes in the file. A gap has its problem and no record; a record has no
    problem. payload is the body of an HTTP response, or the block of other records;
    payload_digest is the SHA-256 of it, and for revisits that of the page they refer to. A file is
    read as a whole by one task, so archives should stay well below a task's memory.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                held, size = [], 0
                for found in salvage(content.as_buffer()):
                    held.append({"path": name} | found)
                    size += len(found.get("payload") or b"")
                    if size > 4_000_000 or len(held) >= 2000:
                        yield _table(held)
                        held, size = [], 0
                yield _table(held)

    return files.mapInArrow(read, RECORD_SCHEMA)


_FIELDS = [
    ("path", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary()),
]


def _table(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema(_FIELDS))


def _record(id: str, url: str | None, payload: bytes, payload_digest: str, refers_to: str | None, stamp: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{id}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{id}>",
        "WARC-Date": stamp,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def salvage(content: bytes) -> Iterator[dict]:
    """Records and gaps of one archive in the order of their bytes.

    Records saved from a damaged gzip member have the place of its gap, as only the member's own is known.
    """
    view = memoryview(content).cast("B")
    at, lost, problem, saved = 0, None, "", []
    while at < len(view):
        try:
            records, end = _unit(view, at)
        except (ValueError, zlib.error) as error:
            if lost is None:
                lost, problem = at, str(error)
            saved += getattr(error, "saved", [])
            later = _START.search(view, at + 1)
            at = later.start() if later else len(view)
            continue
        if lost is not None:
            for row in (*saved, {"problem": problem}):
                yield {"start": lost, "length": at - lost} | row
            lost, saved = None, []
        for record in records:
            yield {"start": at, "length": end - at} | record
        at = end
    if lost is not None:
        for row in (*saved, {"problem": problem}):
            yield {"start": lost, "length": len(view) - lost} | row


class _DamagedMember(ValueError):
    """A gzip member that cannot be read to its end, with the records ``saved`` from it."""

    def __init__(self, problem: str, rows: list[dict]):
        super().__init__(problem)
        self.saved = [row for row in rows if "problem" not in row]


def _unit(view: memoryview, at: int) -> tuple[list[dict], int]:
    """The records and gaps of the gzip member, or the plain record, that starts at ``at``, and its end."""
    if view[at : at + 2] != b"\x1f\x8b":
        record, end = _parse(view, at)
        return [record], end
    unpacker, parts, end = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        chunk = view[end : end + 65536]
        if not chunk:
            problem = "the archive ends inside a member"
            raise _DamagedMember(problem, _inside(b"".join(parts), True))
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error as error:
            raise _DamagedMember(str(error), _inside(_until_error(view[at : end + len(chunk)]), False)) from error
        end += len(chunk)
    end -= len(unpacker.unused_data)
    rows = _inside(b"".join(parts), True)
    if rows and all("problem" in row for row in rows):
        raise ValueError(rows[0]["problem"])
    return rows, end


def _until_error(packed: memoryview) -> bytes:
    """What a damaged gzip member holds before the first byte that cannot be unpacked."""
    unpacker, parts = zlib.decompressobj(31), []
    for at in range(0, len(packed), 65536):
        before, chunk = unpacker.copy(), packed[at : at + 65536]
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            try:
                for i in range(len(chunk)):
                    parts.append(before.decompress(chunk[i : i + 1]))
            except zlib.error:
                break
    return b"".join(parts)


def _inside(content: bytes, sound: bool) -> list[dict]:
    """Records and gaps of unpacked bytes; unless they are ``sound``, only records that a digest proves."""
    plain, rows, place, problem = memoryview(content), [], 0, None
    while place < len(plain):
        try:
            record, end = _parse(plain, place, sound)
        except ValueError as error:
            problem = problem or str(error)
            later = re.compile(rb"WARC/1\.[01]\r\n").search(plain, place + 1)
            place = later.start() if later else len(plain)
            continue
        if problem:
            rows.append({"problem": problem})
        rows.append(record)
        place, problem = end, None
    return [*rows, {"problem": problem}] if problem else rows


def _parse(view: memoryview, at: int, sound: bool = True) -> tuple[dict, int]:
    """One record and where it ends; ValueError if a check fails, or if nothing proves bytes that may not be sound."""
    if not re.match(rb"WARC/1\.[01]\r\n", view[at : at + 10]):
        raise ValueError("no record starts here")
    stop = re.compile(rb"\r\n\r\n").search(view, at)
    if not stop:
        raise ValueError("the header has no end")
    lines = bytes(view[at : stop.start()]).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit() or not fields.get("warc-type") or not fields.get("warc-record-id"):
        raise ValueError("the header lacks a field")
    begin, end = stop.end(), stop.end() + int(fields["content-length"])
    if view[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the block does not end where its length says")
    payload = bytes(view[begin:end])
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind, named = fields["warc-type"], fields.get("warc-payload-digest", "")
    digest = named.removeprefix("sha256:") if kind == "revisit" else hashlib.sha256(payload).hexdigest()
    if kind != "revisit" and named.startswith("sha256:") and named != f"sha256:{digest}":
        raise ValueError("the payload does not match its digest")
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode() if not sound else ""
    if not sound and (kind == "revisit" or named not in (f"sha256:{digest}", sha1)):
        raise ValueError("no digest proves the record")
    record = {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload": None if kind == "revisit" else payload,
    }
    return record, end + 4


def page_records(records: DataFrame) -> DataFrame:
    """Per page read back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Both payload columns describe the full page; for a revisit they come from the page it refers to.
    """
    number = F.regexp_extract("record_id", r"^urn:page:(-?\d+)$", 1).cast("long")
    target = F.regexp_extract("refers_to", r"^urn:page:(-?\d+)$", 1)
    light = records.where("problem is null").select(
        number.alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), target.cast("long")).alias("refers_to"),
    )
    light = materialize(light, "page-records")
    named = light.where("refers_to is not null").select("refers_to").distinct()
    sizes = light.where("refers_to is null").join(named.toDF("page_id"), "page_id").groupBy("page_id").agg(F.max("payload_bytes"))
    return light.join(sizes.toDF("refers_to", "_bytes"), "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
