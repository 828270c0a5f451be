"""Web archives: writing WARC records in segments, and putting them together again.

A payload travels as a chunked HTTP response. One that is longer than a
segment is cut into a first record and continuation records, which may stand
anywhere in any file. A payload stored before is not stored again: its record
refers to the one that holds it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martstar.llm.shared import in_tasks

PAGE_URN = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 4096) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (payload[k : k + size] for k in range(0, len(payload), size))]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; chunk extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        if len(body) < end + 4 + size:
            raise ValueError("a chunk ends early")
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def warc_record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(headers["content-length"])
        if data[end + 4 + size : end + 8 + size] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} has not the length it states")
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def _records(segment_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, html, stored in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "stored_id"))):
                payload = (html or "").encode()
                name = f"<{PAGE_URN}{page}>"
                url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
                headers = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": DATE, "WARC-Target-URI": url, "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
                if stored != page:
                    revisit = {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{PAGE_URN}{stored}>"}
                    out.append(warc_record(headers | revisit, HTTP_HEAD))
                    continue
                block = HTTP_HEAD + chunked(payload)
                if len(block) <= segment_bytes:
                    out.append(warc_record(headers, block))
                    continue
                out.append(warc_record(headers | {"WARC-Segment-Number": 1}, block[:segment_bytes]))
                for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
                    more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{PAGE_URN}{page}:{number}>", "WARC-Date": DATE, "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}
                    if start + segment_bytes >= len(block):
                        more["WARC-Segment-Total-Length"] = len(block)
                    out.append(warc_record(more, block[start : start + segment_bytes]))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, segment_bytes: int = 16_384, records_per_file: int = 4_000) -> None:
    """Writes a record per page to gzipped archive files in ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    page_id stores it and the others refer to it. Null html is an empty payload.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    stored = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.join(stored, "digest", "left").withColumn("stored_id", F.coalesce("stored_id", "page_id")).drop("digest")
    # The text writer puts the bytes of a string as they are and ends each with a line feed, which is every record's own last byte.
    records = in_tasks(rows, _records(segment_bytes), "record binary").select(F.expr("cast(substring(record, 1, length(record) - 1) as string)").alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(folder)


def _page_of(name: str | None) -> int | None:
    return int(name.strip("<>").removeprefix(PAGE_URN)) if name else None


FOUND = "page_id long, record_type string, refers_to long, digest string, payload_bytes long, number int, total_length long, block binary"


def _found(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
    names = [c.split()[0] for c in FOUND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def _checked(block: bytes, digest: str) -> int:
    """The size of the payload in an HTTP response; an error if it has another digest."""
    payload = unchunked(block[block.index(b"\r\n\r\n") + 4 :])
    if payload_digest(payload) != digest:
        raise ValueError(f"a payload has not the digest {digest} of its record")
    return len(payload)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            out = []
            for headers, block in parse_records(gzip.decompress(content.as_py())):
                number = int(headers.get("warc-segment-number", 0))
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                if headers["warc-type"] == "continuation":
                    total = headers.get("warc-segment-total-length")
                    out.append((_page_of(headers["warc-segment-origin-id"]), "continuation", None, None, None, number, total and int(total), block))
                elif number:
                    out.append((_page_of(headers["warc-record-id"]), headers["warc-type"], None, digest, None, number, None, block))
                else:
                    kind = headers["warc-type"]
                    size = _checked(block, digest) if kind == "response" else None
                    out.append((_page_of(headers["warc-record-id"]), kind, _page_of(headers.get("warc-refers-to")), digest, size, 0, None, None))
            yield _found(out)


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, digest, total, segments in zip(*(batch.column(c).to_pylist() for c in ("page_id", "digest", "total_length", "segments"))):
            parts = {s["number"]: s["block"] for s in segments}
            block = b"".join(parts[k] for k in sorted(parts))
            if sorted(parts) != list(range(1, len(parts) + 1)) or len(block) != total:
                raise ValueError(f"segments of page {page} are missing: {len(block)} of {total} bytes")
            out.append((page, "response", None, digest, _checked(block, digest), 0, None, None))
        yield _found(out)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive files in ``folder`` hold, one row per page.

    Continuations are grouped by the record they continue, put in order and
    checked against the stated total length; every payload is checked against its
    digest, and any fault fails the run. Returns page_id, payload_bytes and
    payload_digest (of the whole payload, also where another record stores it),
    record_type and refers_to. Records of equal page_id count once.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = in_tasks(files, _read, FOUND)
    whole = records.where("number = 0")
    segments = records.where("number > 0").groupBy("page_id").agg(F.max("digest").alias("digest"), F.max("total_length").alias("total_length"), F.collect_list(F.struct("number", "block")).alias("segments"))
    found = whole.union(in_tasks(segments, _join_segments, FOUND)).select("page_id", "record_type", "refers_to", "digest", "payload_bytes").dropDuplicates(["page_id"])
    sizes = found.where("record_type = 'response'").groupBy("digest").agg(F.max("payload_bytes").alias("stored_bytes"))
    return found.join(sizes, "digest", "left").select("page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
