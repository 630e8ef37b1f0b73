"""Web archives (WARC) written from pages and read back.

Pages are written as HTTP responses in chunked framing. A block longer than a
segment is continued in further records, which may lie in any file. Pages whose
payload another page has too are written once; the others refer to it. Reading
groups continuation records by their origin, orders them by segment number,
checks the total length and takes the chunked framing off.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm.key_filter import may_match
from stationstats.llm.words import smaller_batches
from stationstats.sources.storage import run_folder

_BETWEEN = "\r\n\r\n"  # ends the headers of a record, and the record itself
_VERSION = "WARC/1.1"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def _chunked(payload: bytes, size: int = 1 << 16) -> bytes:
    out = []
    for part in _segments(payload, size):
        out += (b"%x\r\n" % len(part), part, b"\r\n")
    return b"".join([*out, b"0\r\n\r\n"])


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        if len(out[-1]) < size:
            raise ValueError("a chunk is shorter than it says")
        at = line + 2 + size + 2


def _segments(block: bytes, size: int) -> list[bytes]:
    """``block`` in parts of about ``size`` bytes, cut between characters."""
    parts, at = [], 0
    while at < len(block):
        end = min(at + size, len(block))
        while end < len(block) and block[end] & 0xC0 == 0x80:
            end += 1
        parts.append(block[at:end])
        at = end
    return parts


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [_VERSION, *(f"{name}: {value}" for name, value in headers if value is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _BETWEEN.encode() + block


def _page_records(own: str, url: str | None, payload: bytes, original: str | None, fetched: int, segment: int) -> list[bytes]:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = None if url is None else _CONTROL.sub(lambda x: f"%{ord(x[0]):02X}", url)
    date = ("WARC-Date", dt.datetime.fromtimestamp(fetched, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http = ("Content-Type", "application/http; msgtype=response")
    about = [("WARC-Record-ID", f"<{own}>"), date, ("WARC-Target-URI", target), ("WARC-Payload-Digest", digest), http]
    if original is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record([("WARC-Type", "revisit"), *about, ("WARC-Profile", profile), ("WARC-Refers-To", f"<{original}>")], block)]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    parts = _segments(head + _chunked(payload), segment)
    if len(parts) == 1:
        return [_record([("WARC-Type", "response"), *about], parts[0])]
    total = sum(map(len, parts))
    out = [_record([("WARC-Type", "response"), *about, ("WARC-Segment-Number", 1)], parts[0])]
    for k, part in enumerate(parts[1:], 2):
        headers = [
            ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{own}:{k}>"), date, ("WARC-Segment-Origin-ID", f"<{own}>"),
            ("WARC-Segment-Number", k), ("WARC-Segment-Total-Length", total if k == len(parts) else None),
        ]
        out.append(_record(headers, part))
    return out


def write_archives(
    pages: DataFrame, folder: str, segment: int = 1 << 16, revisit_from: int = 0, compression: str = "gzip",
    file_bytes: int = 256 << 20, fetched_col: str | None = None,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write a record for each row of ``pages`` to WARC files in the new folder ``folder``.

    Among pages with the same payload of at least ``revisit_from`` bytes, the one
    with the largest id is the response and the others revisit it. A null html is
    an empty payload; rows without id or url are written without it; of rows
    repeated with one id, one is the response. Blocks of over ``segment`` bytes
    are continued in further records, and a file holds at most about
    ``file_bytes`` before compression. ``fetched_col`` names the timestamp of
    each page's capture; without it, or where it is null, records carry the time of writing.

    The pages are numbered and stored first, since another reading of them
    could number them differently.
    """
    now = int(time.time())
    fetched = F.lit(now) if fetched_col is None else F.coalesce(F.unix_seconds(F.col(fetched_col).cast("timestamp")), F.lit(now))
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.monotonically_increasing_id()).alias("own"),
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
        fetched.cast("bigint").alias("fetched"), F.when(F.octet_length(html) >= revisit_from, F.sha1(html)).alias("digest"),
    )
    numbered = run_folder(pages.sparkSession, "numbered-pages")
    rows.write.parquet(numbered)
    rows = pages.sparkSession.read.parquet(numbered)
    shared = rows.where("digest is not null").groupBy("digest").agg(F.max(F.struct("id", "own")).alias("last"), F.count("*").alias("n"))
    shared = shared.where("n > 1").select("digest", F.col("last.own").alias("original"))
    copied = may_match(shared, "digest")  # only pages that may share their payload are shuffled
    placed = rows.where(copied).join(shared, "digest", "left").select(
        "own", "url", "html", F.when(F.col("original") != F.col("own"), F.col("original")).alias("original"), "fetched"
    )
    placed = placed.union(rows.where(~copied).select("own", "url", "html", F.lit(None).cast("string"), "fetched"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, 2):
            pages = zip(*(c.to_pylist() for c in batch.columns))
            found = [r.decode() for own, url, html, *rest in pages for r in _page_records(own, url, html.encode(), *rest, segment)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])

    written = placed.mapInArrow(records, "value string").write.option("lineSep", _BETWEEN).option("maxRecordsPerFile", max(1, file_bytes // segment))
    written.text(folder, compression=compression)


_PAGES = ("response", "revisit")
_RAW = (
    "record_type string, record_id string, refers_to string, url string, digest string, "
    "origin string, segment int, total bigint, block binary"
)


def _parsed(file: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive one by one, without those of other types that are no part of a segmented record."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} ends after {len(block)} of {size} bytes")
        ids = [headers.get(x, "").strip("<>") or None for x in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id")]
        number, total = (int(headers[x]) if x in headers else None for x in ("warc-segment-number", "warc-segment-total-length"))
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        origin = ids[2] or (ids[0] if number else None)
        if number or headers.get("warc-type") in _PAGES:
            yield headers.get("warc-type"), ids[0], ids[1], headers.get("warc-target-uri"), digest, origin, number, total, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``record_type, record_id, refers_to, url, digest, payload_bytes, payload`` of each response and revisit.

    All files in ``folder`` are read, whatever their names, but for those that
    start with a dot or an underscore. They may be plain or gzip, and each is
    unpacked record by record in one task. Records of other types, such as
    requests, are left out. Segments of one record are put together wherever they
    lie. ``payload`` is null for revisits, whose size is the one they state. A record
    with a missing segment or a wrong total length, or a payload that differs
    from its digest, fails the read. An empty archive gives no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.string()) for n in ("record_type", "record_id", "refers_to", "url", "digest", "origin")]
            + [("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
        )

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            for value in batch.column(0):
                content = io.BytesIO(value.as_py())
                packed = content.getbuffer()[:2] == b"\x1f\x8b"
                rows, size = [], 0
                for row in _parsed(gzip.open(content) if packed else content):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, out = [], []
            for kind, own, digest, blocks in zip(*(batch.column(k).to_pylist() for k in (0, 1, 4, 5))):
                numbers, total = [x["segment"] for x in blocks], blocks[-1]["total"]
                block = b"".join(x["block"] for x in blocks)
                if numbers != [None] and (numbers != list(range(1, len(blocks) + 1)) or total != len(block)):
                    raise ValueError(f"record {own} is not complete: segments {numbers}, {len(block)} of {total} bytes")
                head, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                fields = {a.strip().lower(): b.strip() for a, _, b in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
                if kind == "revisit":
                    sizes.append(int(fields.get(b"content-length", 0)))
                    out.append(None)
                    continue
                body = _unchunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
                if digest and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                    raise ValueError(f"the payload of record {own} differs from its digest")
                sizes.append(len(body))
                out.append(body)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sizes, pa.int64()), pa.array(out, pa.binary())],
                ["record_type", "record_id", "refers_to", "url", "digest", "payload_bytes", "payload"],
            )

    files = spark.read.format("binaryFile").load(folder).select("content")
    raw = files.mapInArrow(parse, _RAW)
    about = ["record_type", "record_id", "refers_to", "url", "digest"]
    part = F.struct("segment", "total", "block")
    whole = raw.where("segment is null").select(*about, F.array(part).alias("blocks"))
    split = raw.where("segment is not null").groupBy("origin").agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about], F.sort_array(F.collect_list(part)).alias("blocks")
    )
    split = split.where(F.col("record_type").isNull() | F.col("record_type").isin(*_PAGES))  # without a first segment the read fails
    return whole.union(split.select(*about, "blocks")).mapInArrow(
        payloads, "record_type string, record_id string, refers_to string, url string, digest string, payload_bytes bigint, payload binary"
    )
