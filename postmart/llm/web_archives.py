"""Web archives in ZIP packages: WARC records read by byte range, without unpacking.

A package is a ZIP file whose members are stored, not compressed: one WARC file
of separately gzipped records, and an index with the place of every record. The
reader finds the central directory from the end of the file (the ZIP64 one where
there is one), looks up the members there, and then reads only the bytes of the
records it is asked for.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.llm.storage import new_file, open_folder, stored
from postmart.session import new_work_dir

ARCHIVE_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.jsonl"
#: Bytes of payload in one batch of rows.
BATCH_BYTES = 8 << 20

_INDEX = "package string, position long, length long, record_id string, url string, record_type string"
_RECORD = ("record_id string, url string, record_type string, payload_digest string, payload_bytes long, "
           "refers_to string, payload binary")


class Member(NamedTuple):
    method: int  # 0: stored
    header: int  # position of the local header
    size: int


def directory(source) -> dict[str, Member]:
    """The members of a ZIP file, from its central directory. ``source`` can seek, read and tell its size."""
    size = source.size()
    tail_at = max(0, size - 22 - 65535 - 20)
    source.seek(tail_at)
    tail = source.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20):end][:4] == b"PK\x06\x07":
        source.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", source.read(56), 40)
    source.seek(start)
    entries, at, members = source.read(length), 0, {}
    while at + 46 <= len(entries) and entries[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", entries, at + 20)
        header, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46:at + 46 + n_name].decode("utf-8")
        extra = entries[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand here for the fields that overflow, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        members[name] = Member(method, header, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def member_start(source, member: Member) -> int:
    """Position of a stored member's first byte."""
    if member.method:
        raise ValueError("only stored members can be read by range")
    source.seek(member.header)
    n_name, n_extra = struct.unpack_from("<HH", source.read(30), 26)
    return member.header + 30 + n_name + n_extra


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the equal response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(body)))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record. Raises if a response's payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != length or digest(payload) != stated):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    return {"record_id": fields["WARC-Record-ID"][1:-1], "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload_digest": stated, "payload_bytes": length,
            "refers_to": refers_to and refers_to[1:-1], "payload": payload if response else None}


def mark_revisits(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``captures`` (record_id long, url, payload binary) with ``refers_to``, the response each one revisits.

    Of captures with equal payloads of at least ``min_bytes`` bytes, that with the
    largest id is the response. Captures without an id only ever revisit. Payloads
    are compared by digest, so only digests are grouped, and only digests that
    repeat are joined back.
    """
    hashed = captures.withColumn("_sha1", F.unhex(F.sha1("payload")))
    repeated = stored(hashed.where(F.octet_length("payload") >= min_bytes)
                      .groupBy("_sha1").agg(F.max("record_id").alias("_response"), F.count("*").alias("_copies"))
                      .where("_copies > 1").drop("_copies"), "repeated-payloads")
    return (hashed.join(repeated, "_sha1", "left")
            .withColumn("refers_to", F.when(~F.col("_response").eqNullSafe(F.col("record_id")), F.col("_response")))
            .drop("_sha1", "_response"))


def write_packages(captures: DataFrame, id_prefix: str = "urn:capture:") -> DataFrame:
    """Write ``captures`` (record_id long, url, payload binary, refers_to long) as ZIP packages, one per task.

    Returns one row per package: ``folder``, ``path``, ``n_records``. Only packages
    with a row count: what a lost task leaves behind is unread.
    """
    folder = new_work_dir(captures.sparkSession, "web-archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = new_file(folder, f"{uuid.uuid4().hex}.wacz")
        index = []
        with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
                at = 0
                for batch in batches:
                    for number, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        target = None if refers_to is None else f"{id_prefix}{refers_to}"
                        name = f"{id_prefix}{'' if number is None else number}"
                        data = gzip.compress(record(name, url, payload or b"", target), 1, mtime=0)
                        archive.write(data)
                        index.append(json.dumps({"position": at, "length": len(data), "record_id": name, "url": url,
                                                 "record_type": "revisit" if target else "response"}))
                        at += len(data)
            with package.open(INDEX_MEMBER, "w", force_zip64=True) as listing:
                listing.write("\n".join(index).encode())
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [len(index)]})

    rows = captures.select("record_id", "url", "payload", "refers_to")
    return stored(rows.mapInArrow(write, "path string, n_records long").withColumn("folder", F.lit(folder)), "packages")


def read_index(packages: DataFrame) -> DataFrame:
    """The index entries of ``packages``: where each record lies in its file, its id, URL and type."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, _ = open_folder(row["folder"])
                with system.open_input_file(row["path"]) as source:
                    members = directory(source)
                    base = member_start(source, members[ARCHIVE_MEMBER])
                    source.seek(member_start(source, members[INDEX_MEMBER]))
                    lines = source.read(members[INDEX_MEMBER].size).decode().splitlines()
                    for first in range(0, len(lines), 10_000):
                        entries = [json.loads(line) for line in lines[first:first + 10_000]]
                        yield pa.RecordBatch.from_pylist(
                            [e | {"folder": row["folder"], "package": row["path"], "position": base + e["position"]}
                             for e in entries],
                            pa.schema([("folder", pa.string()), ("package", pa.string()), ("position", pa.int64()),
                                       ("length", pa.int64()), ("record_id", pa.string()), ("url", pa.string()),
                                       ("record_type", pa.string())]))

    return packages.select("folder", "path").mapInArrow(read, f"folder string, {_INDEX}")


def read_records(index: DataFrame) -> DataFrame:
    """The records at the places that ``index`` lists: only their bytes are read."""
    schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("refers_to", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            found, waiting = [], 0
            for folder, package, position, length in zip(*(c.to_pylist() for c in batch.columns)):
                if package != opened:
                    if source is not None:
                        source.close()
                    opened, source = package, open_folder(folder)[0].open_input_file(package)
                source.seek(position)
                found.append(parse_record(gzip.decompress(source.read(length))))
                waiting += found[-1]["payload_bytes"]
                if waiting > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, waiting = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)
        if source is not None:
            source.close()

    places = index.select("folder", "package", "position", "length")
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartitionByRange(parts, "package", "position").sortWithinPartitions("package", "position") \
        .mapInArrow(read, _RECORD)
