"""Write pages as compressed WARC archives and read archives back, damaged ones included.

Every record is a gzip member of its own, so a damaged record does not spoil the next. The
reader checks each record; where a check fails it searches for the next gzip member or version
line that starts a sound record, reads on from there and reports the bytes it left out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
# A header ends within so many bytes, and members are unpacked from blocks of this size.
HEADER_BYTES = 1 << 20
BLOCK_BYTES = 1 << 16
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION = 6
# A gzip member ends with the high byte of its length, which is zero below 16 MB. The text writer
# puts that byte after each row, so archives can be written by Spark's own file writer.
MEMBER_END = "\0"
# Algorithms of fixed length by their label without hyphens.
DIGESTS = {name.replace("_", ""): name for name in hashlib.algorithms_guaranteed if not name.startswith("shake")}
PART_ROWS = 64
PART_BYTES = 4 << 20

RECORDS = ("archive string, offset long, length long, problem string, record_id string, record_type string, "
           "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digest_fits(value: str, payload: bytes) -> bool:
    """Whether a labelled digest such as ``sha256:...`` is that of the payload.

    The digest may be in hexadecimal, base32 or base64; without a label it is a SHA-1. A digest
    of an unknown algorithm cannot be checked and fits.
    """
    label, _, digest = value.rpartition(":")
    name = DIGESTS.get(re.sub("[-_]", "", label.strip().lower()) or "sha1")
    if name is None:
        return True
    raw, digest = hashlib.new(name, payload, usedforsecurity=False).digest(), digest.strip().rstrip("=")
    return digest.lower() == raw.hex() or digest.upper() == base64.b32encode(raw).decode().rstrip("=") \
        or digest.replace("-", "+").replace("_", "/") == base64.b64encode(raw).decode().rstrip("=")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    member = packer.compress(data) + packer.flush()
    if member[-1]:
        member += _member(b"")
    return member


def _header_value(value: str) -> str:
    """Characters that would break a header line are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    lines = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
             ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", _header_value(uri or record_id)),
             ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("WARC-Payload-Length", len(payload)),
             ("Content-Type", "application/http; msgtype=response")]
    block = HTTP_HEAD
    if refers_to:
        lines += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    else:
        block += payload
    lines.append(("Content-Length", len(block)))
    head = b"".join(f"{name}: {value}\r\n".encode("utf-8", "surrogatepass") for name, value in lines)
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per page to archives in the new folder ``path``.

    Record ids are ``urn:page:<id>``. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes the one with the largest id is a response; the others are
    revisits that refer to it and carry no payload. A null payload is empty and a null url is
    replaced by the record id. Rows with a null id are left out, and of rows that repeat an id
    and a payload each gets its own record. Further columns are ignored; no rows make an empty folder.

    Each task writes one archive, so an archive is as large as a partition. A lost task is
    written again by Spark's committer and leaves no partial archive.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("uri"), payload.alias("payload"),
        F.sha1(payload).alias("digest"))
    keepers = rows.where(F.octet_length("payload") >= min_revisit_bytes) \
        .groupBy("digest").agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marked = rows.join(keepers, "digest", "left").select("id", "uri", "payload", "keeper")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PART_ROWS):
                part = batch.slice(start, PART_ROWS).to_pydict()
                members = [
                    _member(_record(f"urn:page:{i}", uri, data, None if keeper in (None, i) else f"urn:page:{keeper}"))
                    for i, uri, data, keeper in zip(part["id"], part["uri"], part["payload"], part["keeper"])]
                yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in members], pa.binary())], names=["member"])

    marked.mapInArrow(records, "member binary").select(F.col("member").cast("string").alias("value")) \
        .write.option("lineSep", MEMBER_END).text(path)


def _parse(data: bytes, at: int = 0) -> tuple[dict | None, int, str]:
    """The record at ``at`` in ``data``, its length, and what is wrong with it, if anything."""
    if not _VERSION_LINE.match(data, at):
        return None, 0, "no version line"
    head_end = data.find(b"\r\n\r\n", at, at + HEADER_BYTES)
    if head_end < 0:
        return None, 0, "unfinished header"
    head = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon and not line.startswith((b" ", b"\t")):
            return None, 0, "broken header line"
        head[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    if not head.get(b"content-length", "").isdigit():
        return None, 0, "no content length"
    start = head_end + 4
    end = start + int(head[b"content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return None, 0, "wrong content length"
    block = data[start:end]
    if head.get(b"content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    labelled = head.get(b"warc-payload-digest", "")
    digest = labelled.removeprefix("sha1:")
    revisit = head.get(b"warc-type") == "revisit"
    if digest and not revisit and not _digest_fits(labelled, block):
        return None, 0, "wrong payload digest"
    length = head.get(b"warc-payload-length", "")
    return {
        "record_id": head.get(b"warc-record-id", "").strip("<>"), "record_type": head.get(b"warc-type"),
        "target_uri": head.get(b"warc-target-uri"), "refers_to": head.get(b"warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest or payload_digest(block),
        "payload_bytes": (int(length) if length.isdigit() else None) if revisit else len(block),
        "payload": None if revisit else block,
    }, end + 4 - at, ""


def _read_member(data: bytes, start: int) -> tuple[dict | None, int, str]:
    """Like ``_parse`` for the gzip member at ``start``; an empty member is padding."""
    unpacker, parts, end = zlib.decompressobj(31), [], start
    try:
        while not unpacker.eof and end < len(data):
            parts.append(unpacker.decompress(data[end:end + BLOCK_BYTES]))
            end = min(end + BLOCK_BYTES, len(data))
    except zlib.error:
        return None, 0, "broken gzip member"
    if not unpacker.eof:
        return None, 0, "unfinished gzip member"
    raw, length = b"".join(parts), end - start - len(unpacker.unused_data)
    if not raw:
        return {}, length, ""
    record, size, problem = _parse(raw)
    return (record, length, "") if record and size == len(raw) else (None, 0, problem or "bytes after the record")


def _next_start(data: bytes, start: int) -> int:
    """The next place from ``start`` on that looks like a gzip member or a version line."""
    found = _START.search(data, start)
    return found.start() if found else len(data)


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive in order, and the gaps between them.

    Yields ``offset``, ``length`` and ``problem``; a record has no problem and the fields of its
    header and payload, a gap names the first failed check and covers all bytes up to the next
    sound record or the end. Every byte belongs to one record or gap, or to padding.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        compressed = data.startswith(_MEMBER, at)
        record, length, wrong = _read_member(data, at) if compressed else _parse(data, at)
        if record is None:
            if gap is None:
                gap, problem = at, wrong
            at = _next_start(data, at + 1)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        if record:
            yield record | {"offset": at, "length": length, "problem": None}
        at += length
    if gap is not None:
        yield {"offset": gap, "length": at - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives in the folder ``path``.

    One row per record (``problem`` is null) or gap (only ``archive``, ``offset``, ``length`` and
    ``problem`` are set). Archives may be compressed by record or plain. A revisit has no payload
    of its own; its ``payload_bytes`` come from its header. Archives are read one at a time and
    each must fit into a task's memory; an empty folder gives no rows.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"archive": archive.as_py()} | row)
                    size += len(row.get("payload") or b"")
                    if size >= PART_BYTES or len(rows) >= 16 * PART_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORDS)
