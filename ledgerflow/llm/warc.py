"""Web archives: writing captures as WARC records and assembling them again.

Each capture becomes three records (request, response or revisit, metadata)
that name each other through WARC-Concurrent-To.  Reading parses the archives
file by file and joins the records of a capture into one nested row.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE, GAP = "\r\n", "\r\n\r\n"
# Captures in one archive file, so that a reader's task stays small.
CAPTURES_PER_FILE = 4_000
# Bytes decompressed, and records handed on, at a time.
READ_BYTES, RECORDS_PER_BATCH = 1 << 20, 256

RECORD = (
    "record_id string, concurrent_to string, type string, target_uri string, "
    "header_digest string, block_digest string, block_bytes long, fields map<string,string>, payload binary"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of the text's UTF-8 bytes."""
    digest = F.sha1(text.cast("binary"))
    # Ten hexadecimal digits are forty bits, or eight base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), BASE32_DIGITS, BASE32_LETTERS)


def _urn(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("\n", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: str, record_id: Column, uri: Column, date: str, content_type: str, block: Column, *more: tuple) -> Column:
    """One record without the gap that ends it; headers whose value is null are left out."""
    headers = [("WARC-Type", F.lit(kind)), ("WARC-Record-ID", record_id), ("WARC-Target-URI", uri), ("WARC-Date", F.lit(date))]
    headers += [*more, ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(GAP), block)


def choose_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """`pages` (page_id, url, html) with payload, digest and refers_to.

    Of captures with equal payloads of at least `min_bytes` bytes, the one with the
    largest page_id is stored; the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    # Only digests that occur twice matter.  Written out, both sides of the join get shuffles of their own,
    # which lets Spark split a payload that very many pages share.
    stored = (
        hashed.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("captures"))
        .where("captures > 1")
        .select("digest", "stored_id")
        .checkpoint()
    )
    return hashed.join(stored, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("stored_id"), F.col("stored_id"))
    )


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write request, response or revisit, and metadata records of each page as gzipped archives.

    A null html is an empty payload, a null url an empty one; control
    characters in a url are left out of the headers.  Rows with the same page_id and
    payload are one capture.  `date` is the capture time given to all
    records, as the pages carry none.  Fails if `path` exists.
    """
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"\p{Cntrl}", "")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    main = _urn(F.lit("response"), page, F.col("digest"))
    stored = _urn(F.lit("response"), F.col("refers_to").cast("string"), F.col("digest"))
    link = ("WARC-Concurrent-To", main)
    http = F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{GAP}")
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    answer = F.when(
        F.col("refers_to").isNull(),
        _record("response", main, uri, date, "application/http;msgtype=response", F.concat(http, "payload"), digest),
    ).otherwise(
        _record(
            "revisit", main, uri, date, "application/http;msgtype=response", http, digest,
            ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", stored),
        )
    )
    target = F.regexp_extract(uri, r"^[^:/?#]*://[^/?#]*([^#]*)", 1)
    host = F.regexp_extract(uri, r"^[^:/?#]*://([^/?#]*)", 1)
    request = F.concat(
        F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)),
        F.lit(f" HTTP/1.1{LINE}Host: "), host, F.lit(GAP),
    )
    facts = {"page-id": page, "payload-bytes": F.octet_length("payload"), "refers-to-page": F.col("refers_to")}
    fields = F.concat_ws(LINE, *[F.concat(F.lit(f"{k}: "), v.cast("string")) for k, v in facts.items()], F.lit(""))
    records = F.array(
        _record("request", _urn(F.lit("request"), main), uri, date, "application/http;msgtype=request", request, link),
        answer,
        _record("metadata", _urn(F.lit("metadata"), main), uri, date, "application/warc-fields", fields, link),
    )
    (
        choose_revisits(pages, min_bytes)
        .select(F.explode(records).alias("value"))
        .write.option("lineSep", GAP)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE)
        .text(path)
    )


def _unzipped(content: memoryview) -> Iterator[bytes]:
    """The archive's bytes in pieces, whether it is plain, one gzip member or one member per record."""
    if bytes(content[:2]) != b"\x1f\x8b":
        yield from (bytes(content[i : i + READ_BYTES]) for i in range(0, len(content), READ_BYTES))
        return
    rest = bytes(content)
    while rest:
        member = zlib.decompressobj(31)
        while not member.eof:
            piece = member.decompress(rest, READ_BYTES)
            rest = member.unused_data if member.eof else member.unconsumed_tail
            if not piece and not member.eof:
                raise ValueError("truncated archive")
            yield piece


def parse_records(content: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Lower-cased headers and block of each record, framed by Content-Length."""
    buffer, at, pieces, gap = bytearray(), 0, _unzipped(content), GAP.encode()
    while True:
        while at < len(buffer) and buffer[at] in b"\r\n":
            at += 1
        end = buffer.find(gap, at)
        if end >= 0:
            lines = buffer[at:end].decode().split(LINE)
            headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
            stop = end + len(gap) + int(headers["content-length"])
        if end < 0 or stop > len(buffer):
            piece = next(pieces, None)
            if piece is None:
                if at < len(buffer):
                    raise ValueError("truncated record")
                return
            del buffer[:at]
            at = 0
            buffer += piece
            continue
        yield headers, bytes(buffer[end + len(gap) : stop])
        at = stop


def _row(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    kind = headers["warc-type"]
    body = block.partition(GAP.encode())[2] if kind == "response" else b""
    fields = [line.partition(": ")[::2] for line in block.decode().split(LINE) if line] if kind == "metadata" else None
    return {
        "record_id": headers["warc-record-id"],
        "concurrent_to": headers.get("warc-concurrent-to"),
        "type": kind,
        "target_uri": headers.get("warc-target-uri"),
        "header_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "block_digest": base64.b32encode(hashlib.sha1(body).digest()).decode() if kind == "response" else None,
        "block_bytes": len(body) if kind == "response" else None,
        "fields": fields,
        "payload": body if payloads and kind == "response" else None,
    }


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under `path`, one row each."""
    schema = to_arrow_schema(spark.createDataFrame([], RECORD).schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for content in batch["content"]:
                for headers, block in parse_records(memoryview(content.as_buffer())):
                    rows.append(_row(headers, block, payloads))
                    if len(rows) == RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id and the nested request, response (or revisit) and metadata.

    Records belong together when they are concurrent to the same response.  A
    missing record is null; records repeated in the archives count once.
    """
    record = F.struct("type", "record_id", "target_uri", "header_digest", "block_digest", "block_bytes", "fields", "payload")
    part = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), record), ignorenulls=True)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"),
        part("response", "revisit").alias("response"),
        part("metadata").alias("metadata"),
    )
