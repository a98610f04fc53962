"""WARC archives: write pages as records, read archives back and reassemble segmented records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 64 << 10  # longer blocks are continued in further records
CHUNK_BYTES = 16 << 10  # of the chunked transfer framing
OUT_BYTES = 4 << 20  # per Arrow batch handed back to Spark
SLICE_ROWS = 100  # of an incoming batch that become Python objects at a time

_RECORDS = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                      ("digest", pa.string()), ("origin_id", pa.string()), ("segment", pa.int32()),
                      ("total_length", pa.int64()), ("block", pa.binary())])
_RECORDS_DDL = ("record_id string, type string, uri string, refers_to string, digest string, origin_id string, "
                "segment int, total_length long, block binary")
_PAYLOADS = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                       ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_PAYLOADS_DDL = "record_id string, type string, uri string, refers_to string, digest string, payload_bytes long, payload binary"


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def _frame(payload: bytes) -> bytes:
    """Chunked transfer framing."""
    chunks = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def _unframe(body: bytes) -> bytes:
    at, out = 0, []
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _write_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for batch in _slices(batches):
        for row_id, uri, digest, first, length, payload in zip(*(c.to_pylist() for c in batch.columns)):
            uri = re.sub(r"\s", "%20", uri or "")
            named = base64.b32encode(bytes.fromhex(digest)).decode()
            common = [("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{named}"),
                      ("Content-Type", "application/http; msgtype=response")]
            own = f"<urn:page:{row_id}:{digest}>"
            if payload is None:
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
                fields = [("WARC-Type", "revisit"), ("WARC-Record-ID", own), ("WARC-Refers-To", f"<urn:page:{first}:{digest}>"),
                          ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
                out.append(_record(fields + common, block))
            else:
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + _frame(payload)
                parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
                fields = [("WARC-Type", "response"), ("WARC-Record-ID", own)]
                out.append(_record(fields + [("WARC-Segment-Number", 1)] * (len(parts) > 1) + common, parts[0]))
                for n, part in enumerate(parts[1:], 2):
                    last = [("WARC-Segment-Total-Length", len(block))] * (n == len(parts))
                    out.append(_record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{row_id}:{digest}:{n}>"),
                                        ("WARC-Segment-Origin-ID", own), ("WARC-Segment-Number", n), *last, *common[:2]], part))
            size += len(block)
            if size >= OUT_BYTES:
                yield pa.record_batch([pa.array(out, pa.binary())], names=["value"])
                out, size = [], 0
    yield pa.record_batch([pa.array(out, pa.binary())], names=["value"])


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per row of `pages` into compressed archives under `path`.

    Of the rows whose payloads are equal and have at least `min_revisit_bytes` bytes, those
    with the smallest id are responses; the others are revisits that refer to it and carry
    no payload. Each partition becomes one archive. A null payload is empty, a null id is named "null" and never referred to by
    rows with an id. Repeated rows get a record each.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    digests = rows.select("id", F.sha1("payload").alias("digest"), F.length("payload").cast("long").alias("length"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"))
    ids = digests.distinct().join(first, "digest")
    same = rows.withColumn("digest", F.sha1("payload")).alias("r").join(
        ids.alias("i"), F.col("r.id").eqNullSafe(F.col("i.id")) & (F.col("r.digest") == F.col("i.digest")))
    revisit = (F.col("length") >= min_revisit_bytes) & ~F.col("r.id").eqNullSafe(F.col("first"))
    (same.select("r.id", "url", "r.digest", "first", "length", F.when(~revisit, F.col("payload")).alias("payload"))
     .withColumn("id", F.coalesce(F.col("id").cast("string"), F.lit("null"))).withColumn("first", F.col("first").cast("string"))
     .mapInArrow(_write_rows, "value binary").select(F.col("value").cast("string"))
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of plain archives and of compressed ones, whether these are one gzip member or one for each record."""
    for batch in batches:
        for value in batch.column(0):
            data, rows, size = io.BytesIO(value.as_buffer()), [], 0
            if data.getbuffer()[:2] == b"\x1f\x8b":
                data = gzip.GzipFile(fileobj=data)
            while line := data.readline():
                if not line.startswith(b"WARC/"):
                    continue
                fields = {}
                while line := data.readline().decode().strip():
                    name, _, text = line.partition(":")
                    fields[name] = text.strip()
                block = data.read(int(fields["Content-Length"]))
                segment, total = fields.get("WARC-Segment-Number"), fields.get("WARC-Segment-Total-Length")
                rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To"),
                             fields.get("WARC-Payload-Digest"), fields.get("WARC-Segment-Origin-ID"),
                             int(segment) if segment else None, int(total) if total else None, block))
                size += len(block)
                if size >= OUT_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(_RECORDS.names, r)) for r in rows], _RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(_RECORDS.names, r)) for r in rows], _RECORDS)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in _slices(batches):
        for r in batch.to_pylist():
            parts = [p["block"] for p in r["parts"]]
            block = b"".join(parts)
            wrong = r["total_length"] is not None and (
                r["total_length"] != len(block) or [p["segment"] for p in r["parts"]] != list(range(1, len(parts) + 1)))
            head, _, body = block.partition(b"\r\n\r\n")
            payload, length = None, None
            if r["type"] == "revisit":
                found = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", head)
                length = int(found[1]) if found else None
            elif not wrong:
                payload = _unframe(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body
                length = len(payload)
                digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if r["digest"] not in (None, digest):
                    payload, length = None, None
                r["digest"] = digest
            rows.append({n: r.get(n) for n in _PAYLOADS.names} | {"payload": payload, "payload_bytes": length})
            size += len(block)
            if size >= OUT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _PAYLOADS)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _PAYLOADS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of all archives under `path`, with whole decoded payloads.

    Continuation records may lie in other archives than their origin. They are grouped by
    origin, ordered by segment number and joined; the result must have the announced total
    length. A record archived several times with one id comes back as often. A record that is incomplete, or whose payload differs from its digest, comes
    back with a null payload. A revisit has the length that its HTTP header states.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_parse, _RECORDS_DDL)
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "block")
    whole = records.where("segment IS NULL").select(
        "record_id", "type", "uri", "refers_to", "digest", "total_length", F.array(part).alias("parts"))
    first = F.col("segment") == 1
    pick = lambda name: F.max(F.when(first, F.col(name))).alias(name)
    joined = (records.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
              .agg(pick("type"), pick("uri"), pick("refers_to"), pick("digest"),
                   F.coalesce(F.max("total_length"), F.lit(-1).cast("long")).alias("total_length"), F.sort_array(F.collect_set(part)).alias("parts"),
                   F.count_if(first).alias("times"))
              .withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("times", F.lit(1).cast("long"))))).drop("time", "times"))
    return whole.union(joined).mapInArrow(_decode, _PAYLOADS_DDL)
