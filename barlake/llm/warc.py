"""WARC archives: writing with revisit records, and a splittable reader.

Archives are gzip files with one member per record, so a reader can start at
any record.  The reader cuts every archive into byte ranges and gives each
range to a task.  A task looks for gzip magic numbers in its range, accepts a
candidate only when it inflates to a WARC header, and owns the records that
start inside its range, reading past the end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.files import create, open_file, saved
from barlake.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
CRLF = b"\r\n"
#: Records carry the id of their source row in this form.
URN = "urn:record:"

_SCAN = 1 << 20
_READ = 1 << 16
_FILES = "path string, bytes long, records long"
_RECORDS = ("record_id string, record_type string, uri string, refers_to string, "
            "payload_bytes long, payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1 of a payload, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record(row_id, uri, payload: bytes, digest: str, refers_to) -> bytes:
    """One gzip member.  A revisit keeps the HTTP headers and drops the body."""
    http = CRLF.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8",
                      b"Content-Length: %d" % len(payload), b"", b""])
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{URN}{row_id}>"),
        ("WARC-Target-URI", " ".join((uri or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields.insert(2, ("WARC-Refers-To", f"<{URN}{refers_to}>"))
    head = b"WARC/1.1\r\n" + b"".join(f"{k}: {v}\r\n".encode() for k, v in fields) + CRLF
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head + block + CRLF + CRLF) + packer.flush()


def revisits(pages: DataFrame, row_id: str, payload: Column, least_bytes: int) -> DataFrame:
    """``row_id`` and ``refers_to`` of every page whose payload an earlier page has.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    smallest id keeps its body.  Only digests are grouped, combined before
    the shuffle.
    """
    body = F.coalesce(payload, F.lit("")).cast("binary")
    keys = pages.select(F.col(row_id).alias("row_id"), F.sha2(body, 256).alias("digest"),
                        F.octet_length(body).alias("bytes"))
    keys = saved(keys.filter(F.col("bytes") >= least_bytes).drop("bytes"), "payload-digests")
    repeated = (keys.groupBy("digest").agg(F.min("row_id").alias("refers_to"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    return keys.join(repeated, "digest").filter("row_id > refers_to").select("row_id", "refers_to")


def write_warc(pages: DataFrame, folder: str, row_id: str = "page_id", uri: str = "url",
               payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages``; returns the archives (path, bytes, records).

    A null payload is an empty one; a null URI is written empty.  Rows must
    have distinct, non-null ids.  One archive is written per task.
    """
    seen = revisits(pages, row_id, F.col(payload), least_bytes)
    rows = (pages.select(F.col(row_id).alias("row_id"), F.col(uri).alias("uri"), F.col(payload).alias("payload"))
            .join(seen, "row_id", "left")
            .select(F.col("row_id").cast("string"), "uri", F.col("payload").cast("binary"),
                    F.col("refers_to").cast("string")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = out = None
        size = records = 0
        for batch in batches:
            for row, target, body, refers_to in batch.itertuples(index=False):
                if out is None:
                    path, out = create(folder, ".warc.gz")
                body = bytes(body) if body is not None else b""
                member = _record(row, target, body, payload_digest(body), refers_to)
                out.write(member)
                size, records = size + len(member), records + 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size], "records": [records]})

    return saved(rows.mapInPandas(write, _FILES), "archives")


def _header(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _starts_record(data: bytes) -> bool:
    """Whether a gzip member that inflates to a WARC header starts at ``data``."""
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/")
    except zlib.error:
        return False


def _first_record(source, start: int, end: int) -> int | None:
    """Offset of the first record that starts in ``[start, end)``."""
    at = start
    while at < end:
        source.seek(at)
        data = source.read(_SCAN)
        found = data.find(MAGIC)
        while 0 <= found < end - at:
            source.seek(at + found)
            if _starts_record(source.read(512)):
                return at + found
            found = data.find(MAGIC, found + 1)
        if len(data) < _SCAN:
            return None
        at += len(data) - len(MAGIC) + 1  # a magic number may span two reads
    return None


def _members(source, start: int, end: int) -> Iterator[bytes]:
    """Inflated records that start in ``[start, end)``."""
    at = _first_record(source, start, end)
    while at is not None and at < end:
        source.seek(at)
        data = b""
        try:
            while at < end:
                inflate, parts, used = zlib.decompressobj(31), [], 0
                while not inflate.eof:
                    data = data or source.read(_READ)
                    if not data:
                        raise zlib.error("the record is cut off")
                    parts.append(inflate.decompress(data))
                    used += len(data) - len(inflate.unused_data)
                    data = inflate.unused_data
                yield b"".join(parts)
                at += used
        except zlib.error:
            at = _first_record(source, at + 1, end)


def parse_record(data: bytes) -> tuple | None:
    """Row of one response or revisit record; None for other record types.

    A revisit has no body; its payload length is that of its HTTP headers.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _header(head)
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    block = block[:int(fields.get("content-length", len(block)))]
    http, _, payload = block.partition(b"\r\n\r\n")
    name = lambda key: fields[key].strip("<>").removeprefix(URN) if key in fields else None
    length = int(_header(http).get("content-length", len(payload))) if kind == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else payload_digest(payload)
    return (name("warc-record-id"), kind, fields.get("warc-target-uri"), name("warc-refers-to"), length, digest,
            payload if kind == "response" else None)


def read_warc(spark: SparkSession, archives: DataFrame, split_bytes: int = 64 << 20,
              with_payload: bool = True) -> DataFrame:
    """Records of ``archives`` (path, bytes), read in ranges of ``split_bytes``.

    Damaged stretches are skipped up to the next sound record.  A response's
    digest is computed from the payload read, not taken from its header.
    """
    ranges = archives.filter("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = ranges.select("path", "start", (F.col("start") + split_bytes).alias("end"))
    tasks = ranges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "start")
    names = [field.split()[0] for field in _RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in batch.itertuples(index=False):
                rows, held = [], 0
                with open_file(path) as source:
                    for member in _members(source, start, min(end, source.size())):
                        row = parse_record(member)
                        if row is None:
                            continue
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(member) if with_payload else 100
                        if held >= 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return tasks.mapInPandas(read, _RECORDS)


def archived_pages(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` as WARC and report each record as read back."""
    archives = write_warc(pages, scratch_path(spark, "warc"), least_bytes=least_bytes)
    records = read_warc(spark, archives, with_payload=False)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))
