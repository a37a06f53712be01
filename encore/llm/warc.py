"""Conversion of legacy ARC archives to WARC, and reading WARC archives back.

An ARC file starts with a version block, whose third line names the fields of all later
record headers: five in version 1, ten in version 2.  Each record is one header line and
as many bytes as it declares.  The converter parses both versions and synthesises what a
WARC record needs: a type, an identifier (a name-based UUID, so a repeated run gives the
same one), an ISO timestamp and SHA-1 digests of block and payload.

Records with equal payloads are stored once: the one with the smallest order is a
``response`` and the others are ``revisit`` records that refer to it.  Only digests are
grouped to find them.

Archives are written by Spark's text writer.  Each value is a whole record without its
last newline, so that a part file is a valid sequence of WARC records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.runtime import write_table

#: Records per written archive file, which bounds what a reader holds.
FILE_RECORDS = 4000
#: Payloads shorter than this are always stored in full.
LEAST_SHARED = 0

ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}

_RECORD = "url string, ip string, date string, record_id string, http string, payload binary, payload_digest string"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard's name space for URLs


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _timestamp(date: str) -> str:
    """``YYYYMMDDhhmmss``, possibly cut short, as an ISO timestamp."""
    d = (date + "00000101000000"[len(date) :])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, the version block left out.

    Raises ``ValueError`` for a header that doesn't fit the declared version, or a record
    shorter than its declared length.
    """
    at, version = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip("\r")
        at = end + 1 if end >= 0 else len(content)
        if not line:
            continue  # records are set apart by an empty line
        fields = ARC_FIELDS[version or "1"]
        values = line.split(" ")
        if len(values) < len(fields) or not values[-1].isdigit():
            raise ValueError(f"not an ARC record header of version {version or '1'}: {line[:200]!r}")
        spare = len(values) - len(fields)  # spaces within the URL
        record = dict(zip(fields, [" ".join(values[: spare + 1]), *values[spare + 1 :]], strict=True))
        body = content[at : at + int(record["length"])]
        if len(body) != int(record["length"]):
            raise ValueError(f"record of {record['url'][:200]} ends after {len(body)} of {record['length']} bytes")
        at += len(body)
        if version is None and record["url"].startswith("filedesc:"):
            version = body.split(b" ", 1)[0].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            continue
        yield record | {"body": body}


def _synthesised(record: dict, at: int) -> tuple:
    """Fields of the equivalent WARC record."""
    head, mark, payload = record["body"].partition(b"\r\n\r\n")
    if not mark or not head.startswith(b"HTTP/"):
        head, payload = b"", record["body"]
    digest = base32_sha1(payload)
    name = f"{record['url']} {record['date']} {at} {base32_sha1(head)} {digest}"
    return record["url"], record["ip"], _timestamp(record["date"]), f"<urn:uuid:{uuid.uuid5(_NAMESPACE, name)}>", head.decode("utf-8", "replace"), payload, digest


def convert_arc(archives: DataFrame, content: str = "content") -> DataFrame:
    """One row per ARC record with the fields of its WARC equivalent.

    ``archives`` has one row per ARC file; a null or empty file has no records.  Returns
    ``url``, ``ip``, ``date``, ``record_id``, ``http`` (the captured response's header),
    ``payload`` and ``payload_digest``.  A malformed archive raises an error that names the record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = [_synthesised(r, at) for at, r in enumerate(parse_arc(batch.column(0)[i].as_py() or b""))]
                if rows:
                    kinds = [pa.string()] * 5 + [pa.binary(), pa.string()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["url", "ip", "date", "record_id", "http", "payload", "payload_digest"])

    return archives.select(content).mapInArrow(run, _RECORD)


def mark_revisits(records: DataFrame, order: str, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Add ``refers_to``: for all but the first record of a payload, the first one's ``record_id``.

    ``order`` ranks records of equal payload; equal ranks go by ``record_id``, null ranks last.  Payloads under
    ``least_shared`` bytes get null.  Only identifiers and digests are grouped.
    """
    slim = records.where(F.octet_length("payload") >= least_shared).select("record_id", "payload_digest", F.expr(order).alias("order"))
    slim = write_table(slim, "warc_digests")  # read twice, and small beside the payloads
    first = slim.groupBy("payload_digest").agg(F.min_by("record_id", F.struct(F.isnull("order"), "order", "record_id")).alias("first"), F.count("*").alias("n"))
    repeats = slim.join(first.where("n > 1"), "payload_digest").where("record_id != first").select("record_id", F.col("first").alias("refers_to")).distinct()
    return records.join(repeats, "record_id", "left")


def _warc_record(url: str, ip: str, date: str, record_id: str, http: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    head = http.encode() + b"\r\n\r\n" if http else b""
    block = head if refers_to else head + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-IP-Address: {ip}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response" if http else "Content-Type: application/octet-stream",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        lines[2:2] = [f"WARC-Refers-To: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, path: str, file_records: int = FILE_RECORDS) -> None:
    """Write records, as ``mark_revisits`` returns them, as gzipped WARC files of at most ``file_records`` each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([_warc_record(*r)[:-1] for r in rows], pa.binary())], ["value"])

    ordered = records.select("url", "ip", "date", "record_id", "http", "payload", "payload_digest", "refers_to")
    written = ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
    written.write.option("maxRecordsPerFile", file_records).option("compression", "gzip").text(path)


_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)
_READ = "record_id string, record_type string, refers_to string, url string, date string, http string, payload binary, payload_bytes bigint, payload_digest string"


def parse_warc(content: bytes) -> Iterator[tuple]:
    """Records of one WARC file, by their declared lengths; checks each block's digest."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        head = content[at:end]
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        size = int(_LENGTH.search(head)[1])
        block = content[end + 4 : end + 4 + size]
        if fields["WARC-Block-Digest"] != f"sha1:{base32_sha1(block)}":
            raise ValueError(f"block of {fields['WARC-Record-ID']} differs from its digest")
        at = end + 4 + size + 4
        http, _, payload = block.partition(b"\r\n\r\n") if "http" in fields["Content-Type"] else (b"", b"", block)
        full = fields["WARC-Type"] != "revisit"
        yield (
            fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"), fields["WARC-Target-URI"], fields["WARC-Date"], http.decode("utf-8", "replace"),
            payload if full else None, len(payload) if full else int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``; a revisit's ``payload`` is null, its length and digest are those of the full payload."""
    import gzip

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _READ.split(", ")]
        kinds = [pa.string()] * 6 + [pa.binary(), pa.int64(), pa.string()]
        for batch in batches:
            for i in range(batch.num_rows):
                rows = list(parse_warc(gzip.decompress(batch.column(0)[i].as_py())))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _READ)
