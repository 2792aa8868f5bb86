"""Web archives: pages written as WARC records, and captures put together
from the records of archives.

A capture is what one visit to an address left: the request, the response (or
a revisit record, which points to an earlier response with the same payload)
and metadata. The request and metadata records name the response they belong
to by its record id in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pages that go to one archive file, at most. Files are gzip-compressed.
PAGES_PER_FILE = 2_000
_LINE = "\r\n"
_RECORD_END = "\r\n\r\n"
_RECORDS = "record_id string, type string, target string, concurrent_to string, refers_to string, payload_digest string, payload_bytes long, block binary, fields map<string,string>"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_bytes: int = 0) -> None:
    """Write each page's request, response and metadata record to gzip files.

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with the
    largest id gets a response record and the others get revisit records that
    refer to it. Pages that share this largest id all get responses. Null
    payloads are empty, null addresses are left out of the records.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("sha1"), F.expr("uuid()").alias("capture"),
    )
    latest = pages.select(F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"), F.col(id_col).alias("page")).where(F.col("size") >= revisit_bytes)
    latest = latest.groupBy("sha1").agg(F.max("page").alias("latest"))
    rows = rows.join(latest, "sha1", "left").withColumn("revisit", F.coalesce((F.col("size") >= revisit_bytes) & ~F.col("page").eqNullSafe(F.col("latest")), F.lit(False)))
    # Base 32 from hexadecimal digits: five bytes make eight digits.
    fives = [F.lpad(F.conv(F.substring("sha1", i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    digest = F.translate(F.upper(F.concat(*fives)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    def record(kind: str | object, suffix: str, block, *more) -> object:
        identity = F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), "capture", F.lit(f"{suffix}>"))
        lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), identity, F.lit("WARC-Date: 2024-01-01T00:00:00Z"), F.when(F.col("url") != "", F.concat(F.lit("WARC-Target-URI: "), "url")), *more]
        return F.concat(F.concat_ws(_LINE, *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))), F.lit(_RECORD_END), block)

    belongs = F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), "capture", F.lit("-response>"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(_RECORD_END))
    records = F.array(
        record(F.lit("request"), "-request", F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1\r\n\r\n")), belongs),
        record(
            F.when(F.col("revisit"), "revisit").otherwise("response"), "-response", F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload")),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
            F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To-Target-URI: urn:page:"), F.col("latest").cast("string"))),
            F.when(F.col("revisit"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ),
        record(F.lit("metadata"), "-metadata", F.concat(F.lit("page: "), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(_LINE)), belongs),
    )
    text = rows.select(F.explode(records).alias("value"))
    text.write.option("lineSep", _RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", 3 * PAGES_PER_FILE).text(folder)


class _Unzipped(io.RawIOBase):
    """A gzip file's bytes as they are needed."""

    def __init__(self, data: bytes):
        self.source, self.unzip, self.ready = memoryview(data), zlib.decompressobj(47), b""

    def take(self, size: int) -> bytes:
        parts, missing = [], size
        while missing:
            if not self.ready and not self._more():
                break
            parts.append(self.ready[:missing])
            self.ready = self.ready[missing:]
            missing -= len(parts[-1])
        return b"".join(parts)

    def head(self) -> bytes:
        """Up to an empty line, which is left out."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                head, self.ready = self.ready, b""
                return head
        head, self.ready = self.ready[:end], self.ready[end + 4 :]
        return head

    def _more(self) -> bool:
        while True:
            if self.unzip.eof:
                rest = self.unzip.unused_data
                if not rest and not self.source:
                    return False
                self.source, self.unzip = memoryview(rest + bytes(self.source)), zlib.decompressobj(47)
            if not self.source and not self.unzip.unconsumed_tail:
                return False
            data = self.unzip.unconsumed_tail or self.source[: 1 << 16]
            if not self.unzip.unconsumed_tail:
                self.source = self.source[1 << 16 :]
            if out := self.unzip.decompress(data, 1 << 20):
                self.ready += out
                return True


def parse_records(data: bytes, with_block: bool = True) -> Iterator[dict]:
    """All records of one gzip archive file. The payload's size and digest are
    taken from the payload itself; for a revisit, from its headers."""
    stream = _Unzipped(data)
    while True:
        head = stream.head().lstrip(b"\r\n")
        if not head:
            return
        fields = {}
        for line in head.decode("utf-8", "replace").split(_LINE)[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.take(int(fields.get("content-length", 0)))
        stream.take(4)
        kind = fields.get("warc-type")
        http, _, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", block)
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if kind == "revisit":
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            lengths = [line.split(b":")[1] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
            size = int(lengths[0]) if lengths else None
        strip = lambda name: fields.get(name, "").removeprefix("<urn:uuid:").removesuffix(">") or None
        yield {
            "record_id": strip("warc-record-id"), "type": kind, "target": fields.get("warc-target-uri"), "concurrent_to": strip("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to-target-uri"), "payload_digest": digest, "payload_bytes": size,
            "block": payload if with_block or kind == "metadata" else None, "fields": fields if with_block else None,
        }


def read_records(spark, folder: str, with_block: bool = True) -> DataFrame:
    """One row per record of all archives in ``folder``. Without blocks, only
    metadata records keep theirs."""
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("target", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("block", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                held, size = [], 0
                for record in parse_records(file.as_py(), with_block):
                    record["fields"] = list((record["fields"] or {}).items())
                    held.append(record)
                    size += len(record["block"] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(run, _RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: nested ``response`` (or revisit), ``request`` and
    ``metadata``. Either of the latter is null where no record names the
    response; of several that name it, the one with the smallest id is taken.
    Records that name no existing response are left out.
    """
    whole = F.struct(*(f"`{c}`" for c in records.columns))
    responses = records.where("type in ('response', 'revisit')").select(F.col("record_id").alias("capture_id"), whole.alias("response"))
    others = records.where("type in ('request', 'metadata') and concurrent_to is not null")
    part = lambda kind: F.min_by(F.when(F.col("type") == kind, whole), F.when(F.col("type") == kind, F.col("record_id"))).alias(kind)
    joined = others.groupBy(F.col("concurrent_to").alias("capture_id")).agg(part("request"), part("metadata"))
    return responses.join(joined, "capture_id", "left")
